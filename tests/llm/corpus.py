"""Builders for small test corpora. All texts, insults, credentials and benchmark items are synthetic."""

import random
import zlib
from collections.abc import Iterable, Mapping
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.rows import create_arrow_table, create_df
from txnrisk.schemas import BIGINT, INT, STRING, schema_of, types_of

DOCUMENT_SCHEMA = schema_of(
    doc_id=BIGINT, text=STRING, lang=STRING, source=STRING, n_chars=BIGINT
)

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = "key doc group range size Score hits spans secrets n_words stays part _salt _slices new_text a.b".split()

TABLE_SCHEMAS = {
    "documents": schema_of(
        **types_of(DOCUMENT_SCHEMA), **dict.fromkeys(CONFLICTING_COLUMNS, STRING)
    ),
    "labels": schema_of(doc_id=BIGINT, quality=INT, toxic=INT),
    "benchmark": schema_of(item_id=BIGINT, text=STRING),
}

INSULTS = ("blockhead", "nitwit", "dunderpate", "lummox", "dummkopf", "crétin")
PASSWORD = "Zq8x-4Lk29_vWm7c"


def prose(seed: int, words: int = 80) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ne", "su", "ta", "ré", "vo", "ßa", "pe", "do", "ga"]
    separators = [" "] * 20 + [", ", ". ", ". ", ".\n"]
    return "".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) + rng.choice(separators)
        for _ in range(words)
    )


def abusive(seed: int) -> str:
    """Generate toxic text containing three insults."""
    insults = random.Random(seed).sample(INSULTS, 3)
    return "".join(
        f"{prose(1000 * seed + i, 25)}{insult} " for i, insult in enumerate(insults)
    )


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or None,
    }


def create_documents_df(
    spark: SparkSession, texts: Iterable[str | Mapping | None]
) -> DataFrame:
    """Create a DataFrame from document dicts or plain texts. Plain texts get their index as `doc_id`."""
    rows = [
        text if isinstance(text, Mapping) else make_document(doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return create_df(spark, rows, DOCUMENT_SCHEMA)


@cache
def odd_tables() -> dict[str, list[dict]]:
    """Generate a labelled corpus of clean, low-quality and toxic documents, followed by edge-case rows."""
    generators = [
        abusive,
        lambda seed: prose(seed).upper().replace(" ", "$$$ "),
        prose,
        prose,
        prose,
        prose,
    ]
    rows = [
        make_document(
            i, generators[i % 6](i), source=["web", "web", "Zine", "ärchiv"][i % 4]
        )
        for i in range(240)
    ]
    labels = [
        {"doc_id": i, "toxic": int(i % 6 == 0), "quality": int(i % 6 != 1)}
        for i in range(240)
    ]
    items = [
        (2, prose(700, 14)),
        (10, prose(700, 11)),
        (3, "Two WORDS"),
        (3, "again three"),
        (4, "?!"),
        (5, None),
    ]

    edge_case_texts = [
        None,
        "",
        " \t\x0b\r\n",
        "one",
        "two, Words",
        "İ \U0001f4b8 É É a\x1fb a\x85b   \x00",
        "same line\nsame line\n \n \nsame line\r\n" * 20,
        prose(2).swapcase(),
        prose(3),
        prose(500, 60_000),
        prose(500, 60_000) + " more",
        f"{prose(501)}\U0001f4b8 PassWord = '{PASSWORD}' AKIA{'Q7' * 9} token:{'3fa9c01d' * 4}",
        f"{prose(502)}{prose(700, 14)}{prose(503)} nameless item, again three",
    ]
    rows += [make_document(1000 + i, text) for i, text in enumerate(edge_case_texts)]
    rows += [
        make_document(None, prose(600)),
        make_document(None, prose(601), None, None),
        make_document(None, None, None, None),
    ]
    rows += [
        make_document(-7, prose(602), None, None),
        make_document(-7, prose(603), "fr", ""),
    ]
    rows += [
        make_document(2000, "", source="void"),
        rows[4],
        rows[4],
        rows[251],
        rows[252],
    ]
    return {
        "documents": [row | dict.fromkeys(CONFLICTING_COLUMNS, "mine") for row in rows],
        "labels": [
            *labels,
            labels[6],
            {"doc_id": None, "toxic": 1},
            {"doc_id": 1000},
            {"doc_id": 1001, "quality": 7},
        ],
        "benchmark": [
            {"item_id": item_id, "text": text}
            for item_id, text in [*items, (None, "nameless item")]
        ],
    }


def write_corpus(folder: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write each table to the corpus folder as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(folder: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def get_fold(doc_id: int | None, num_folds: int) -> int:
    return zlib.crc32(b"" if doc_id is None else str(doc_id).encode()) % num_folds


def ascii_lower(text: str | None) -> str:
    return "".join(char.lower() if "A" <= char <= "Z" else char for char in text or "")
