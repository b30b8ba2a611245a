"""Test decontamination against a brute-force n-gram index. All benchmark items are synthetic."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from tests.comparison import assert_rows
from tests.llm.corpus import (
    TABLE_SCHEMAS,
    ascii_lower,
    make_document,
    create_documents_df,
    read_rows,
)
from tests.rows import create_df
from txnrisk.llm import decontamination
from txnrisk.llm.decontamination import (
    WindowIndex,
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from txnrisk.llm.queries import benchmark_overlap


def split_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def brute_force_contamination(docs, items, window=10):
    """Yield each document's ID, word count, matched word count and sorted IDs of matching benchmark items."""
    index = defaultdict(set)
    for item in items:
        words = split_words(item["text"])
        for start in range(max(1, len(words) - window + 1) if words else 0):
            index[words[start : start + window]].add(
                "" if item["item_id"] is None else str(item["item_id"])
            )
    sizes = set(map(len, index))
    for row in docs:
        words = split_words(row["text"])
        spans = [
            (i, i + size)
            for size in sizes
            for i in range(len(words) - size + 1)
            if words[i : i + size] in index
        ]
        item_ids = sorted(
            {item_id for start, end in spans for item_id in index[words[start:end]]}
        )
        yield row["doc_id"], len(words), len(
            {position for span in spans for position in range(*span)}
        ), item_ids


def test_overlap_matches_brute_force(spark, corpus_dir):
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in brute_force_contamination(
            read_rows(corpus_dir), read_rows(corpus_dir, "benchmark")
        )
    ]
    assert_rows(benchmark_overlap(spark, corpus_dir), expected)


@pytest.mark.parametrize("max_bytes", [150, 10**6])
def test_overlapping_windows_match_brute_force_with_single_or_multiple_broadcasts(
    spark, max_bytes
):
    rng = random.Random(0)

    def generate_text(n_words):
        return "".join(
            rng.choice(["a", "B", "é", "7", "ab"]) + rng.choice(" _-\n")
            for _ in range(n_words)
        )

    items = [
        {"item_id": i % 20, "text": generate_text(rng.randint(3, 7))} for i in range(25)
    ]
    docs = [make_document(i, generate_text(rng.randint(0, 40))) for i in range(100)]
    docs += docs[:10]
    result_df = find_contamination(
        create_documents_df(spark, docs),
        create_df(spark, items, TABLE_SCHEMAS["benchmark"]),
        4,
        max_bytes,
    )
    assert_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids"),
        brute_force_contamination(docs, items, 4),
    )


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(decontamination, "_MULTIPLIER", np.uint64(0))
    index = WindowIndex([("x", b"a b c"), ("y", b"c b a")], window=3)
    assert index.scan(b"b a c a b c") == (6, [(6, 11, 3, 6)], ["x"])


def test_removes_contaminated_spans_or_documents(spark):
    benchmark_df = create_df(
        spark,
        [{"item_id": 1, "text": "what is two plus two"}],
        TABLE_SCHEMAS["benchmark"],
    )
    clean_docs = [make_document(1, "what is two plus three"), make_document(2, None)]
    docs_df = create_documents_df(
        spark,
        [
            make_document(0, "\U0001f4b8 Quiz: What is two, plus TWO? Four."),
            *clean_docs,
        ],
    )
    assert_rows(
        drop_contaminated(docs_df, benchmark_df), [row.values() for row in clean_docs]
    )
    redacted_doc = make_document(0, "\U0001f4b8 Quiz: [REMOVED]? Four.")
    assert_rows(
        remove_contaminated_spans(docs_df, benchmark_df),
        [row.values() for row in [redacted_doc, *clean_docs]],
    )
