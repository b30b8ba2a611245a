"""Publish events to the topic, decode them, and run delivery checks."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.jobs.publish import publish, publish_payments
from txnrisk.plans import shared_sql as sql
from txnrisk.reports import delivery
from txnrisk.runtime import scratch_path, write_and_read
from txnrisk.schemas import (
    BIGINT,
    EVENT_SCHEMA,
    PUBLISHED_EVENT_SCHEMA,
    schema_of,
    types_of,
)
from txnrisk.sources import events
from txnrisk.sources.csv_lines import land_lines
from txnrisk.sources.data_folder import DataFolder
from txnrisk.sources.topic import FolderTopic


def strip_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger without the fraud label and legacy rule flag, so they cannot leak into scoring."""
    return events.strip_labels(DataFolder(spark, data_dir).ledger)


STRIP_LABELS_SQL = "SELECT * EXCLUDE (isFraud, isFlaggedFraud) FROM raw_transactions"


def stamp_transaction_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a deterministic transaction ID for each ledger row."""
    return events.add_transaction_id(
        DataFolder(spark, data_dir).ledger.select("row_id"), ["row_id"]
    )


STAMP_TRANSACTION_ID_SQL = """
SELECT row_id, concat_ws('-', hex[1:8], hex[9:12], '3' || hex[14:16], '8' || hex[18:20], hex[21:32]) AS transaction_id
FROM (SELECT row_id, md5(json_object('row_id', row_id)::VARCHAR) AS hex FROM raw_transactions)
"""


def stamp_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive an event timestamp from each message's broker time, as a fallback for payloads without one."""
    messages = DataFolder(spark, data_dir).messages
    return events.stamp_timestamp(messages, "broker_time").select(
        "message_id", "timestamp"
    )


STAMP_TIMESTAMP_SQL = "SELECT message_id, floor(epoch(broker_time))::BIGINT AS timestamp FROM topic_messages"


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each ledger row, without its labels, to a JSON payload string."""
    payloads = events.encode_events(
        events.strip_labels(DataFolder(spark, data_dir).ledger)
    )
    return payloads.selectExpr("string(value) AS payload")


def publish_transaction_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw ledger to a folder-backed topic, then read back and return the decoded events."""
    ledger_path = DataFolder(spark, data_dir).path("raw_transactions")
    topic_path = scratch_path(spark, "topic")
    publish(spark, ledger_path, topic_path, input_format="parquet")
    messages = FolderTopic(spark, topic_path).read()
    return events.decode_events(messages, PUBLISHED_EVENT_SCHEMA.names).select(
        PUBLISHED_EVENT_SCHEMA.names
    )


def publish_csv_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw CSV delivery, quarantine malformed lines, and return the events with their `line_id`."""
    landing = land_lines(
        DataFolder(spark, data_dir).csv_lines, scratch_path(spark, "landing")
    )
    topic = FolderTopic(spark, scratch_path(spark, "topic"))
    publish_payments(landing.records, topic, ["line_id"])
    traced_schema = schema_of(line_id=BIGINT, **types_of(PUBLISHED_EVENT_SCHEMA))
    return events.decode_events(
        topic.read(), traced_schema.names, traced_schema
    ).select(traced_schema.names)


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic and write it as a typed table, tolerating malformed payloads."""
    decoded = events.decode_events(DataFolder(spark, data_dir).messages)
    return write_and_read(
        decoded.select("message_id", *EVENT_SCHEMA.names),
        scratch_path(spark, "events"),
        "event-table",
    )


DECODE_EVENTS_SQL = f"SELECT message_id, {sql.EVENT_COLUMNS} FROM {sql.EVENTS}"


def event_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the topic's payload fields, their JSON types and when they were seen, to detect schema drift."""
    return delivery.profile_event_fields(DataFolder(spark, data_dir).messages)


EVENT_FIELD_CENSUS_SQL = f"""
SELECT entry.key AS field,
       CASE entry.type WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'decimal'
                       WHEN 'VARCHAR' THEN 'string' ELSE lower(entry.type) END AS json_type,
       count(*) AS messages, min(arrival) AS first_seen, max(arrival) AS last_seen, field IN {EVENT_SCHEMA.names} AS in_schema
FROM {sql.EVENTS} events, json_each(events.payload) entry GROUP BY field, json_type
"""


def replayed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate payments sent under different transaction IDs."""
    return delivery.find_replays(DataFolder(spark, data_dir).messages)


REPLAYED_TRANSACTIONS_SQL = f"""
SELECT min(message_id) AS first_message_id, step, type, amount, count(DISTINCT transaction_id) AS ids,
       count(*) AS messages, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM {sql.IDENTIFIED_EVENTS} GROUP BY {sql.PAYMENT_KEY} HAVING ids > 1
"""


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per hour, the topic's events that are missing, stored once or duplicated in the scored table."""
    data = DataFolder(spark, data_dir)
    return delivery.reconcile_deliveries(data.messages, data.scored)


DELIVERY_RECONCILIATION_SQL = f"""
SELECT floor(first_arrival / 3600)::BIGINT * 3600 AS hour_start, count(*) AS ids,
       count(*) FILTER (sent > 1) AS redelivered, count(*) FILTER (copies IS NULL) AS not_stored,
       count(*) FILTER (copies = 1) AS stored_once, count(*) FILTER (copies > 1) AS stored_repeatedly
FROM (SELECT transaction_id, min(arrival) AS first_arrival, count(*) AS sent FROM {sql.IDENTIFIED_EVENTS} GROUP BY ALL)
LEFT JOIN (SELECT transaction_id, count(*) AS copies FROM scored_transactions GROUP BY ALL) USING (transaction_id)
GROUP BY hour_start
"""


def conflicting_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions stored with conflicting scores, which make reports inconsistent."""
    return delivery.find_conflicting_scores(DataFolder(spark, data_dir).scored)


CONFLICTING_SCORES_SQL = """
SELECT transaction_id, count(*) AS copies, min(score) AS least_probability, max(score) AS greatest_probability,
       count(DISTINCT prediction) > 1 AS decision_differs
FROM (SELECT *, if(isnan(fraud_probability), NULL, fraud_probability) AS score FROM scored_transactions)
WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(DISTINCT score) > 1
"""


def scoring_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message ID ranges that were never scored and need to be replayed."""
    data = DataFolder(spark, data_dir)
    return delivery.find_outages(data.messages, data.scored)


SCORING_OUTAGES_SQL = f"""
WITH placed AS (
    SELECT topic_partition, message_id, transaction_id,
           row_number() OVER (PARTITION BY topic_partition ORDER BY message_id DESC) AS from_end
    FROM {sql.IDENTIFIED_EVENTS}),
lost AS (
    SELECT *, from_end - row_number() OVER (PARTITION BY topic_partition ORDER BY message_id DESC) AS run
    FROM placed ANTI JOIN scored_transactions USING (transaction_id))
SELECT topic_partition, min(message_id) AS first_message_id, max(message_id) AS last_message_id,
       count(*) AS messages, min(from_end) = 1 AS open_ended
FROM lost GROUP BY topic_partition, run
"""
