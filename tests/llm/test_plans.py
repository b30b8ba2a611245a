"""Test physical plan properties that determine performance at scale."""

import re

import pytest

from txnrisk.llm import queries
from txnrisk.llm.corpus_folder import CorpusFolder
from txnrisk.llm.mixing import mix_sources
from txnrisk.llm.preferences import format_preferences
from txnrisk.llm.secret_scan import redact_secrets
from txnrisk.runtime import session_settings


@pytest.mark.usefixtures("explained_writes")
def test_secrets_and_preferences_avoid_python_workers_and_cross_joins(
    spark, sample_dir, capsys
):
    corpus = CorpusFolder(spark, sample_dir)
    redact_secrets(corpus.documents).explain()
    format_preferences(corpus.conversations, corpus.conversations).explain()
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", capsys.readouterr().out
    )


@pytest.mark.parametrize(
    "query",
    [queries.word_piece_counts, queries.benchmark_overlap, queries.quality_scores],
)
def test_scans_evaluate_udf_once_without_shuffle(spark, odd_corpus_dir, query, capsys):
    query(spark, odd_corpus_dir).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("over_texts(") == plan.count("ArrowEvalPython") == 1
        and "Exchange" not in plan
    )
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_mixing_does_not_shuffle_text(spark, sample_dir, capsys):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        mix_sources(
            CorpusFolder(spark, sample_dir).documents, queries.MIX_CONFIG
        ).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("Exchange")
        == plan.count("BroadcastExchange")
        == plan.count("regexp_extract_all")
        == 1
    )
