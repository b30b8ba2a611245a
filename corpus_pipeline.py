"""Turn a raw corpus into a training mix.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage takes the Spark session, the previous stage's output, and the corpus folder containing the labels and
benchmark items. All stages except the last preserve the input schema, including extra columns. Stages handle edge
cases as described in `txnrisk.llm` and return an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from txnrisk.llm.corpus_folder import CorpusFolder
from txnrisk.llm.decontamination import drop_contaminated
from txnrisk.llm.mixing import mix_sources
from txnrisk.llm.queries import MIX_CONFIG, toxicity_model
from txnrisk.llm.secret_scan import redact_secrets
from txnrisk.llm.simhash import drop_near_duplicates
from txnrisk.llm.toxicity import drop_toxic
from txnrisk.runtime import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels."""
    return drop_toxic(docs, toxicity_model(CorpusFolder(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document per near-duplicate group. Identical rows and empty texts are also deduplicated."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item."""
    return drop_contaminated(docs, CorpusFolder(spark, sf_dir).benchmark)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials found in only a few sources. Widely copied examples are kept, and no rows are dropped."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its word budget, adding `epoch` and `size` columns."""
    return mix_sources(docs, MIX_CONFIG)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", hide_secrets),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each stage's output as Parquet for the next to read."""
    docs = CorpusFolder(spark, sf_dir).documents
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Write the mix of a corpus folder to a new Parquet folder."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="folder to create")
    parser.add_argument(
        "--spark-ui",
        action="store_true",
        help="serve Spark's web page while the job runs",
    )
    args = parser.parse_args()
    spark = (
        SparkSession.builder.appName("corpus-pipeline")
        .config("spark.ui.enabled", args.spark_ui)
        .getOrCreate()
    )
    run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
