"""Run all five jobs in order, from raw CSV input to the scored table and its report."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from txnrisk.jobs.prepare import prepare_from_landing
from txnrisk.jobs.publish import publish_payments
from txnrisk.jobs.report import report
from txnrisk.jobs.score import start_scoring
from txnrisk.jobs.train import train
from txnrisk.schemas import LABEL_COLUMN
from txnrisk.sources import files
from txnrisk.sources.csv_lines import land_files, land_lines
from txnrisk.sources.events import add_transaction_id
from txnrisk.sources.tables import open_scored_table
from txnrisk.sources.topic import EARLIEST, FolderTopic
from txnrisk.streaming.runner import Run


@dataclass(frozen=True)
class PipelineResult:
    """The scored table with each row's `line_id` and ground-truth label, and the dashboard panels."""

    scored: DataFrame
    panels: DataFrame


def run_all(
    spark: SparkSession, source: str | DataFrame, workspace: str
) -> PipelineResult:
    """Prepare, train, publish, score and report. Intermediate outputs go to `workspace`, which must be empty.

    `source` is a path to CSV files or a DataFrame of numbered CSV lines. Every well-formed record is
    published and scored, including those that cleaning excluded from training.
    """
    if files.children(spark, workspace):
        raise ValueError(f"the workspace {workspace} is not empty")
    training_set_path = f"{workspace}/training_set"
    model_path = f"{workspace}/model"
    topic = FolderTopic(spark, f"{workspace}/topic")
    table = open_scored_table(spark, f"{workspace}/scored")

    ingest = partial(land_files, spark) if isinstance(source, str) else land_lines
    records = prepare_from_landing(
        ingest(source, f"{workspace}/landing"), training_set_path
    ).landing.records
    train(spark, training_set_path, model_path)
    namespace = publish_payments(records, topic, ["line_id"])
    run_config = Run(f"{workspace}/checkpoint")
    quarantine_path = f"{workspace}/dead_letters"
    start_scoring(
        spark,
        topic.path,
        model_path,
        table,
        run_config,
        quarantine_path=quarantine_path,
        start=EARLIEST,
    ).awaitTermination()
    panels = report(spark, table, f"{workspace}/report")

    source_labels = add_transaction_id(
        records.select("line_id", LABEL_COLUMN), ["line_id"], namespace
    )
    return PipelineResult(table.read().join(source_labels, "transaction_id"), panels)
