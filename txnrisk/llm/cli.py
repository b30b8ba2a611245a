"""Run one corpus operator with its production settings, and write the result to a new Parquet folder."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from txnrisk.llm import queries
from txnrisk.llm.preferences import format_preferences

REPORTS = (
    queries.toxicity_scores,
    queries.near_duplicate_groups,
    queries.benchmark_overlap,
    queries.secret_findings,
    queries.source_mix,
    queries.quality_scores,
    queries.quality_verdicts,
    queries.language_model_scores,
    queries.word_piece_counts,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. The cluster and all other Spark settings come from `spark-submit`."""
    args = _build_parser().parse_args(argv)
    builder = SparkSession.builder.appName(args.command).config(
        "spark.ui.enabled", args.spark_ui
    )
    args.run(builder.getOrCreate(), *args.inputs).write.parquet(args.output)


def preference_pairs(
    spark: SparkSession, chosen_path: str, rejected_path: str
) -> DataFrame:
    """Format each pair of chosen and rejected conversations as a prompt and two masked completions."""
    return format_preferences(
        spark.read.parquet(chosen_path), spark.read.parquet(rejected_path)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("python -m txnrisk.llm", description=__doc__)
    parser.add_argument(
        "--spark-ui",
        action="store_true",
        help="serve Spark's web page while the job runs",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for handler, input_names in [
        *((report, ["corpus"]) for report in REPORTS),
        (preference_pairs, ["chosen", "rejected"]),
    ]:
        subparser = subparsers.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for name in input_names:
            subparser.add_argument("inputs", metavar=name, action="append")
        subparser.add_argument("output", help="folder to create")
    return parser
