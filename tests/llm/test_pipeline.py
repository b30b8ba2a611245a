"""Test the pipeline stages on a synthetic corpus with known cases for each stage."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import CONFLICTING_COLUMNS, PASSWORD, read_rows
from txnrisk.runtime import session_settings

TOXIC_DOC_IDS = set(range(0, 240, 6))
CONTAMINATED_DOC_IDS = {1004, 1012}


@pytest.mark.parametrize(
    ("name", "removed"),
    [
        ("toxicity", sorted(TOXIC_DOC_IDS)),
        ("near_duplicates", [4, 4, 1001, 1002, 1008, 1010, 1011, 1012, 2000, None]),
        ("decontamination", [1004, 1012, 1012]),
    ],
)
def test_filter_stage_removes_expected_rows_and_preserves_others(
    spark, odd_corpus, name, removed
):
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, odd_corpus.documents, odd_corpus.root
    )
    assert result_df.dtypes == odd_corpus.documents.dtypes
    before = Counter(odd_corpus.documents.collect())
    after = Counter(result_df.collect())
    assert not after - before and Counter(
        row.doc_id for row in (before - after).elements()
    ) == Counter(removed)


def test_secrets_stage_modifies_only_texts_with_secrets(spark, odd_corpus):
    result_df = corpus_pipeline.hide_secrets(
        spark, odd_corpus.documents, odd_corpus.root
    )
    assert result_df.dtypes == odd_corpus.documents.dtypes and result_df.count() == len(
        read_rows(odd_corpus.root)
    )
    ((redacted_row, count),) = (
        Counter(result_df.collect()) - Counter(odd_corpus.documents.collect())
    ).items()
    assert (
        redacted_row.text.endswith("PassWord = '<SECRET>' <SECRET> token:<SECRET>")
        and count == 2
    )
    assert redacted_row.n_chars == len(redacted_row.text)


def test_final_mix_reflects_all_stages_with_broadcast_disabled(
    spark, odd_corpus_dir, monkeypatch
):
    monkeypatch.setattr("txnrisk.llm.documents.MAX_BROADCAST_BYTES", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        rows = corpus_pipeline.run(spark, odd_corpus_dir).collect()
    assert len(rows) > 100 and not {row.doc_id for row in rows} & (
        TOXIC_DOC_IDS | CONTAMINATED_DOC_IDS | {1008, 1010}
    )
    assert not [row for row in rows if PASSWORD in row.text]
    assert max(Counter((row.text, row.epoch) for row in rows).values()) == 1
    assert all(
        row[column] == "mine"
        for row in rows
        for column in CONFLICTING_COLUMNS
        if column != "size"
    )


def test_empty_corpus_returns_empty_mix(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).collect() == []
