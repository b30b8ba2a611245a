"""Run the streaming jobs until the stored topic is drained, and return their output."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from txnrisk.jobs.score import start_scoring
from txnrisk.jobs.watch import TopicViews, StreamingView, top_alerts
from txnrisk.model.store import load_model
from txnrisk.plans import shared_sql as sql
from txnrisk.runtime import scratch_path
from txnrisk.schemas import MODEL_INPUTS, SCORED_SCHEMA, TRACED_SCORED_SCHEMA
from txnrisk.sources import files
from txnrisk.sources.data_folder import DataFolder
from txnrisk.sources.folder_table import FolderTable
from txnrisk.sources.topic import EARLIEST, FolderTopic, Start
from txnrisk.streaming.runner import Run


def _score_topic(data: DataFolder, table: FolderTable, start: Start) -> DataFrame:
    config = Run(scratch_path(data.spark, "checkpoint"))
    quarantine_path = scratch_path(data.spark, "dead-letters")
    start_scoring(
        data.spark,
        data.topic_path,
        data.model_path,
        table,
        config,
        quarantine_path=quarantine_path,
        start=start,
    ).awaitTermination()
    return table.read()


def _create_topic_views(spark: SparkSession, data_dir: str) -> TopicViews:
    data = DataFolder(spark, data_dir)
    return TopicViews(FolderTopic(spark, data.topic_path), data.model_path)


def _drain_and_read_view(
    spark: SparkSession, view_factory: Callable[[str], StreamingView]
) -> DataFrame:
    view = view_factory(scratch_path(spark, "view"))
    view.start(Run(scratch_path(spark, "checkpoint"))).awaitTermination()
    return view.read()


def stream_score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and score the event stream from the earliest message, and return the scored table."""
    table = FolderTable(spark, scratch_path(spark, "scored"), SCORED_SCHEMA)
    return _score_topic(DataFolder(spark, data_dir), table, EARLIEST)


STREAM_SCORE_TRANSACTIONS_SQL = f"SELECT {sql.SCORED_COLUMNS} FROM {sql.SCORED_EVENTS}"


def stream_score_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the event stream from the time the current model was saved, skipping the earlier backlog."""
    data = DataFolder(spark, data_dir)
    table = FolderTable(spark, scratch_path(spark, "scored"), TRACED_SCORED_SCHEMA)
    return _score_topic(
        data, table, Start("latest", load_model(spark, data.model_path).saved_at)
    ).drop("model_id")


STREAM_SCORE_FROM_LATEST_SQL = f"""
SELECT message_id, {sql.SCORED_COLUMNS} FROM {sql.SCORED_EVENTS} WHERE broker_time >= model.saved_at
"""


def quarantine_bad_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divert every message that cannot be scored to a dead-letter table. Returns the reasons."""
    return _drain_and_read_view(
        spark, _create_topic_views(spark, data_dir).unscorable
    ).drop("broker_time", "value")


QUARANTINE_BAD_EVENTS_SQL = f"""
SELECT message_id, topic_partition,
       CASE WHEN payload IS NOT NULL THEN 'bad_field' WHEN octet_length(value) > 0 THEN 'not_an_object'
            ELSE 'empty' END AS reason,
       [name FOR name, place IN {list(MODEL_INPUTS)}
        IF payload IS NOT NULL AND isfinite([{", ".join(MODEL_INPUTS)}][place]) IS NOT TRUE] AS bad_fields,
       coalesce(octet_length(value), 0) AS payload_bytes
FROM {sql.EVENTS} WHERE NOT ({sql.IS_SCORABLE})
"""


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered events so that each is scored once, and return the scored table."""
    return _drain_and_read_view(
        spark, _create_topic_views(spark, data_dir).deduplicated
    )


STREAM_DEDUP_EVENTS_SQL = f"""
SELECT {sql.SCORED_COLUMNS} FROM {sql.SCORED_EVENTS}
QUALIFY transaction_id IS NULL OR row_number() OVER (PARTITION BY {sql.EVENT_COLUMNS}) = 1
"""


def stream_live_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the dashboard KPIs for each type directly from the event stream."""
    return _drain_and_read_view(spark, _create_topic_views(spark, data_dir).figures)


STREAM_LIVE_KPIS_SQL = f"""
SELECT type, count(*) AS transactions, {sql.FRAUD_METRICS}, max(timestamp) AS last_timestamp
FROM {sql.SCORED_EVENTS} GROUP BY type
"""


def stream_windowed_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the predicted fraud rate over one-hour event-time windows that slide every 15 minutes."""
    return _drain_and_read_view(spark, _create_topic_views(spark, data_dir).windows)


STREAM_WINDOWED_FRAUD_RATE_SQL = f"""
SELECT window_start, count(*) AS transactions, {sql.FRAUD_METRICS}
FROM (SELECT *, (floor(timestamp / 900)::BIGINT - unnest(range(4))) * 900 AS window_start
      FROM {sql.SCORED_EVENTS} WHERE timestamp IS NOT NULL)
GROUP BY window_start
"""


def stream_event_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay between event time and broker arrival time by partition and hour."""
    return _drain_and_read_view(spark, _create_topic_views(spark, data_dir).delays)


STREAM_EVENT_DELAYS_SQL = f"""
SELECT topic_partition, floor(arrival / 3600)::BIGINT * 3600 AS hour_start, count(*) AS messages,
       count(*) - count(delay) AS untimed, count(*) FILTER (delay > 60) AS late, count(*) FILTER (delay < 0) AS early,
       max(delay) AS max_delay
FROM (SELECT *, arrival - timestamp AS delay FROM {sql.EVENTS}) GROUP BY topic_partition, hour_start
"""


def stream_top_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top 20 alerts by fraud probability as scored rows arrive."""
    scored_stream = files.stream_parquet_recursive(
        spark, SCORED_SCHEMA, DataFolder(spark, data_dir).scored_path
    )
    return _drain_and_read_view(spark, partial(top_alerts, scored_stream))


STREAM_TOP_ALERTS_SQL = """
SELECT row_number() OVER (ORDER BY isnan(fraud_probability), fraud_probability DESC, transaction_id DESC, type DESC,
                                   amount DESC)::INT AS position,
       transaction_id, type, amount, fraud_probability
FROM scored_transactions WHERE prediction = 1 QUALIFY position <= 20
"""


def stream_alert_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each recipient's alerts into cases that close after 30 minutes of inactivity."""
    return _drain_and_read_view(spark, _create_topic_views(spark, data_dir).cases)


STREAM_ALERT_CASES_SQL = f"""
WITH gaps AS (
    SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY nameDest ORDER BY timestamp) AS gap
    FROM {sql.SCORED_EVENTS} WHERE prediction = 1 AND nameDest IS NOT NULL AND timestamp IS NOT NULL)
SELECT nameDest, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp, count(*) AS alerts,
       sum(amount) AS total_amount, max(fraud_probability) AS max_probability
FROM (SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY nameDest ORDER BY timestamp) AS earlier_cases FROM gaps)
GROUP BY nameDest, earlier_cases
"""


def stream_transfer_cashout_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfers whose recipient cashes out the same amount within an hour."""
    return _drain_and_read_view(spark, _create_topic_views(spark, data_dir).cashouts)


STREAM_TRANSFER_CASHOUT_PAIRS_SQL = f"""
WITH events AS MATERIALIZED (SELECT * FROM {sql.EVENTS} WHERE isfinite(amount))
SELECT transfer.message_id AS transfer_message_id, cashout.message_id AS cashout_message_id,
       transfer.nameDest AS account, transfer.amount, cashout.timestamp - transfer.timestamp AS seconds_between
FROM events transfer JOIN events cashout ON transfer.nameDest = cashout.nameOrig AND transfer.amount = cashout.amount
WHERE transfer.type = 'TRANSFER' AND cashout.type = 'CASH_OUT' AND seconds_between BETWEEN 0 AND 3600
"""
