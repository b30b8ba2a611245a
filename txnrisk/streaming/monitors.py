"""Real-time monitoring metrics. The aggregations also work in batch; `runner.keep_up_to_date` persists them from a stream.

None uses a watermark: their state grows with the number of types and elapsed hours rather than event volume,
so they can include arbitrarily late events.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from txnrisk.functions.figures import (
    fraud_count,
    fraud_rate,
    fraud_volume,
    is_alert,
    row_count,
)
from txnrisk.functions.numbers import floor_div
from txnrisk.functions.periods import SECONDS_PER_HOUR, hour_start
from txnrisk.reports.alerts import DEFAULT_ALERT_LIMIT, get_top_alerts
from txnrisk.schemas import INT, SCORED_SCHEMA, schema_of, types_of
from txnrisk.sources.events import decode_events
from txnrisk.sources.folder_table import KeyedTable
from txnrisk.streaming.runner import MicroBatch, Run, start_stream

TOP_ALERT_SCHEMA = schema_of(
    position=INT, **types_of(SCORED_SCHEMA, "timestamp", "step")
)


def aggregate_metrics_by_type(scored: DataFrame) -> DataFrame:
    """Compute summary metrics and the latest timestamp per `type`, including the null type."""
    last_timestamp = F.max("timestamp").alias("last_timestamp")
    totals_df = scored.groupBy("type").agg(
        row_count(), fraud_count(), fraud_volume(), last_timestamp
    )
    return totals_df.select(
        "type",
        "transactions",
        "fraud_count",
        fraud_rate(),
        "fraud_volume",
        "last_timestamp",
    )


def aggregate_metrics_by_window(
    scored: DataFrame, window_seconds: int = SECONDS_PER_HOUR, slide_seconds: int = 900
) -> DataFrame:
    """Compute summary metrics per `window_start`, for windows of `window_seconds` that slide by `slide_seconds`.

    Windows are computed on epoch seconds, so an out-of-range timestamp cannot overflow a conversion and fail the query.
    """
    if window_seconds % slide_seconds:
        raise ValueError("the window's length must be a multiple of its slide")
    slotted_df = scored.filter("timestamp IS NOT NULL").withColumn(
        "slot", floor_div(col("timestamp"), slide_seconds)
    )
    starts_sql = ", ".join(
        f"try_multiply(slot - {offset}, {slide_seconds})"
        for offset in range(window_seconds // slide_seconds)
    )
    windows = slotted_df.withColumn(
        "window_start", expr(f"explode(array({starts_sql}))")
    ).groupBy("window_start")
    totals_df = windows.agg(row_count(), fraud_count(), fraud_volume())
    return totals_df.select(
        "window_start", "transactions", "fraud_count", fraud_rate(), "fraud_volume"
    )


def aggregate_delays_by_hour(
    messages: DataFrame, tolerance_seconds: int = 60
) -> DataFrame:
    """Count late, early and missing-timestamp messages per `topic_partition` and `hour_start` of arrival."""
    events_df = decode_events(messages, ["timestamp"]).withColumn(
        "arrival", unix_seconds("broker_time")
    )
    return events_df.groupBy("topic_partition", hour_start(col("arrival"))).agg(
        row_count("messages"),
        expr("count_if(timestamp IS NULL) AS untimed"),
        expr(f"count_if(timestamp < arrival - {tolerance_seconds}) AS late"),
        expr("count_if(timestamp > arrival) AS early"),
        expr("max(try_subtract(arrival, timestamp)) AS max_delay"),
    )


def start_top_alerts(
    scored: DataFrame, table: KeyedTable, run: Run, size: int = DEFAULT_ALERT_LIMIT
) -> StreamingQuery:
    """Maintain the highest-probability fraud alerts from a scored stream in `table`, keyed by `position`.

    The stored ranking is the only state: each micro-batch is merged with the previous batch's ranking.
    """

    def upsert_top_alerts(batch: MicroBatch) -> None:
        previous_df = table.read(before_batch=batch.id).drop("position")
        candidates_df = batch.rows.select(*previous_df.columns).union(previous_df)
        table.upsert(
            get_top_alerts(candidates_df, ["transaction_id", "type", "amount"], size),
            batch.id,
        )

    return start_stream(scored.filter(is_alert()), upsert_top_alerts, run)
