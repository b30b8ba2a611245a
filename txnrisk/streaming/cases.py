"""Sessionize each recipient's alerts into cases separated by an inactivity gap.

The stream aggregates alerts by recipient and time slot. A slot is no longer than the gap, so all its alerts
belong to one case, and each case is a sequence of slots. A late alert therefore updates a single stored row even
if it merges two cases, and a high-volume recipient has at most one row per slot.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lag, lit, try_subtract
from pyspark.sql.streaming import StreamingQuery

from txnrisk.functions.figures import is_alert, row_count
from txnrisk.functions.numbers import floor_div
from txnrisk.model.logistic import LogisticModel
from txnrisk.model.scoring import decode_scorable_events, score
from txnrisk.schemas import BIGINT, DOUBLE, PUBLISHED_EVENT_SCHEMA, STRING, schema_of
from txnrisk.sources.folder_table import KeyedTable
from txnrisk.streaming.runner import LARGE_STATE_SETTINGS, Run, keep_up_to_date

_SLOT_SCHEMA = schema_of(
    nameDest=STRING,
    slot=BIGINT,
    first_timestamp=BIGINT,
    last_timestamp=BIGINT,
    alerts=BIGINT,
    total_amount=DOUBLE,
    max_probability=DOUBLE,
)


class AlertCases:
    """Alert cases stored at `path`. A new case starts after more than `gap_seconds` without an alert."""

    def __init__(self, spark: SparkSession, path: str, gap_seconds: int = 1800) -> None:
        self._slots = KeyedTable(spark, path, _SLOT_SCHEMA, ["nameDest", "slot"])
        self._quiet_seconds = gap_seconds

    def start(
        self, messages: DataFrame, model: LogisticModel, run: Run
    ) -> StreamingQuery:
        """Start a stream that scores messages and aggregates the alerts that have a recipient and a timestamp."""
        scored = score(
            decode_scorable_events(messages, PUBLISHED_EVENT_SCHEMA.names), model
        )
        alerts = scored.filter(
            is_alert() & expr("nameDest IS NOT NULL AND timestamp IS NOT NULL")
        )
        slot_aggregates = alerts.groupBy(
            "nameDest", floor_div(col("timestamp"), self._quiet_seconds).alias("slot")
        ).agg(
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
            row_count("alerts"),
            F.sum("amount").alias("total_amount"),
            F.max("fraud_probability").alias("max_probability"),
        )
        return keep_up_to_date(slot_aggregates, self._slots, run, LARGE_STATE_SETTINGS)

    def read(self) -> DataFrame:
        """Return one row per case, including open cases."""
        recipient_window = Window.partitionBy("nameDest").orderBy("slot")
        preceding_gap = try_subtract(
            col("first_timestamp"), lag("last_timestamp").over(recipient_window)
        )
        is_new_case = coalesce(preceding_gap > self._quiet_seconds, lit(True))
        sessionized = self._slots.read().withColumn(
            "case_number", count_if(is_new_case).over(recipient_window)
        )
        cases = sessionized.groupBy("nameDest", "case_number").agg(
            F.min("first_timestamp").alias("first_timestamp"),
            F.max("last_timestamp").alias("last_timestamp"),
            F.sum("alerts").alias("alerts"),
            F.sum("total_amount").alias("total_amount"),
            F.max("max_probability").alias("max_probability"),
        )
        return cases.drop("case_number")
