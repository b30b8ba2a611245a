"""Job 4: score the event stream into the scored table, or batch score a ledger."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from txnrisk.functions.numbers import quoted
from txnrisk.model.scoring import score
from txnrisk.model.store import load_model
from txnrisk.runtime import write_and_read
from txnrisk.sources.folder_table import FolderTable
from txnrisk.sources.tables import Table, open_scored_table
from txnrisk.sources.topic import LATEST, Start, open_topic
from txnrisk.streaming.dead_letters import DEAD_LETTER_SCHEMA
from txnrisk.streaming.runner import Run
from txnrisk.streaming.scorer import BatchReport, Scorer


def start_scoring(
    spark: SparkSession,
    source: str,
    model_path: str,
    table: str | Table,
    run: Run,
    *,
    quarantine_path: str | None,
    start: Start = LATEST,
    follow_model: bool = False,
    batch_limit: int | None = None,
    on_batch: Callable[[BatchReport], None] | None = None,
) -> StreamingQuery:
    """Score the Kafka topic or message folder at `source` into a database or folder table, created if missing.

    The model is loaded once at startup. With `follow_model`, the current version at `model_path` is reloaded
    before each micro-batch. Unscorable messages go to the dead-letter table at `quarantine_path`; if that
    is None, the stream fails on the first unscorable message.
    """
    initial_model = load_model(spark, model_path)
    scorer = Scorer(
        model_for_batch=(
            partial(load_model, spark, model_path)
            if follow_model
            else lambda: initial_model
        ),
        table=open_scored_table(spark, table),
        quarantine=(
            FolderTable(spark, quarantine_path, DEAD_LETTER_SCHEMA)
            if quarantine_path
            else None
        ),
        on_batch=on_batch,
    )
    return scorer.start(
        open_topic(spark, source, batch_limit).stream(start, run.checkpoint), run
    )


def score_ledger(
    ledger: DataFrame, model_path: str, output_path: str, columns: Sequence[str]
) -> DataFrame:
    """Score every row with the saved model, write `columns` and the scores to Parquet, and return the written table."""
    scored = score(ledger, load_model(ledger.sparkSession, model_path))
    output_rows = scored.select(
        *map(quoted, columns), "margin", "fraud_probability", "prediction"
    )
    return write_and_read(output_rows, output_path, "scored-ledger")
