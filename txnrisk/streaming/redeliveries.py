"""Deduplicate broker redeliveries so that each event is scored once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery

from txnrisk.model.logistic import LogisticModel
from txnrisk.model.scoring import decode_scorable_events, score
from txnrisk.schemas import EVENT_SCHEMA
from txnrisk.sources.tables import Table
from txnrisk.streaming.runner import LARGE_STATE_SETTINGS, Run, start_stream


def start_deduplicating_scorer(
    messages: DataFrame, model: LogisticModel, table: Table, run: Run
) -> StreamingQuery:
    """Score each distinct scorable event and append it to `table` when it first arrives.

    Messages are duplicates if they have an id and match on all event fields. Corrections (same id, different
    values) are kept, as are messages without an id, which cannot be matched. Redeliveries can be arbitrarily
    late, so there is no watermark, and the state holds one entry per event.
    """
    deduplicated_df = _deduplicate_events(decode_scorable_events(messages))
    return start_stream(
        score(deduplicated_df, model),
        lambda batch: table.append(batch.rows, batch.name),
        run,
        "update",
        LARGE_STATE_SETTINGS,
    )


def _deduplicate_events(events_df: DataFrame) -> DataFrame:
    """Return the distinct events not seen in any earlier micro-batch. Requires update output mode.

    `dropDuplicates` would send all duplicates of an event to one task, whereas an aggregation combines them
    before the shuffle. The current timestamp is fixed per micro-batch, even on replay.
    """
    fallback_key = expr(
        "CASE WHEN transaction_id IS NULL THEN message_id END AS unmatchable"
    )
    seen_times_df = (
        events_df.withColumn("batch_time", current_timestamp())
        .groupBy(*EVENT_SCHEMA.names, fallback_key)
        .agg(
            F.min("batch_time").alias("first_seen"),
            F.max("batch_time").alias("last_seen"),
        )
    )
    return seen_times_df.filter("first_seen = last_seen")
