"""Test that the CLI writes operator results and never overwrites existing output."""

import pytest
from pyspark.errors import AnalysisException

from tests.comparison import assert_rows
from txnrisk.llm.cli import main
from txnrisk.llm.queries import benchmark_overlap


def test_writes_report_and_fails_if_output_exists(spark, odd_corpus_dir, tmp_path):
    args = ["benchmark_overlap", odd_corpus_dir, str(tmp_path / "overlap")]
    main(args)
    with pytest.raises(AnalysisException, match="already exists"):
        main(args)
    assert_rows(spark.read.parquet(args[-1]), benchmark_overlap(spark, odd_corpus_dir))


def test_builds_preference_pairs_from_two_tables(spark, sample_dir, tmp_path):
    chosen = f"{sample_dir}/conversations.parquet"
    rejected = str(tmp_path / "rejected")
    output = str(tmp_path / "out")
    spark.read.parquet(chosen).filter("turn = 0").write.parquet(rejected)
    main(["preference_pairs", chosen, rejected, output])
    assert_rows(
        spark.read.parquet(output).select("n_prompt_turns", "rejected").distinct(),
        [(1, "")],
    )
