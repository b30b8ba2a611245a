"""Topic health reports: schema drift, duplicate deliveries, and events missing from the scored table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    unix_seconds,
)

from txnrisk.functions.figures import row_count
from txnrisk.functions.periods import hour_start
from txnrisk.model.scoring import decode_scorable_events
from txnrisk.operators.running import running_totals, with_range_blocks
from txnrisk.operators.skew import prefilter_by_keys, salted_join
from txnrisk.runtime import materialize
from txnrisk.schemas import EVENT_SCHEMA, PAYMENT_KEY
from txnrisk.sources.events import explode_fields


def get_events_with_id(messages: DataFrame) -> DataFrame:
    """Return the scorable events that have a transaction ID and can therefore be traced."""
    return decode_scorable_events(messages).filter("transaction_id IS NOT NULL")


def profile_event_fields(messages: DataFrame) -> DataFrame:
    """Profile each top-level key and JSON type: message count, first and last seen, and whether the key is in the schema."""
    fields = explode_fields(
        messages.select(unix_seconds("broker_time").alias("arrival"), "value")
    )
    field_stats = fields.groupBy("field", "json_type").agg(
        row_count("messages"),
        F.min("arrival").alias("first_seen"),
        F.max("arrival").alias("last_seen"),
    )
    return field_stats.withColumn("in_schema", col("field").isin(EVENT_SCHEMA.names))


def find_replays(messages: DataFrame) -> DataFrame:
    """Find payments sent under multiple transaction IDs, which are double-counted in reports."""
    payments = (
        get_events_with_id(messages)
        .groupBy(*PAYMENT_KEY)
        .agg(
            F.min("message_id").alias("first_message_id"),
            count_distinct("transaction_id").alias("ids"),
            row_count("messages"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
    )
    return payments.filter("ids > 1").select(
        "first_message_id",
        "step",
        "type",
        "amount",
        "ids",
        "messages",
        "first_timestamp",
        "last_timestamp",
    )


def reconcile_deliveries(messages: DataFrame, scored: DataFrame) -> DataFrame:
    """Count the transaction IDs that were redelivered, lost, stored once or duplicated, by hour of first arrival.

    Uses a union and one aggregation instead of a join, so hot keys are partially aggregated before the shuffle.
    """
    sent_ids = get_events_with_id(messages).selectExpr(
        "transaction_id", "unix_seconds(broker_time) AS arrival"
    )
    stored_ids = scored.filter("transaction_id IS NOT NULL").selectExpr(
        "transaction_id", "NULL AS arrival"
    )
    counts_by_id = (
        sent_ids.union(stored_ids)
        .groupBy("transaction_id")
        .agg(
            F.min("arrival").alias("first_arrival"),
            count("arrival").alias("sent"),
            count_if(isnull("arrival")).alias("stored"),
        )
    )
    return (
        counts_by_id.filter("sent > 0")
        .groupBy(hour_start(col("first_arrival")))
        .agg(
            row_count("ids"),
            expr("count_if(sent > 1) AS redelivered"),
            expr("count_if(stored = 0) AS not_stored"),
            expr("count_if(stored = 1) AS stored_once"),
            expr("count_if(stored > 1) AS stored_repeatedly"),
        )
    )


def find_conflicting_scores(scored: DataFrame) -> DataFrame:
    """Find transactions stored with more than one distinct score, and flag whether their predictions also differ."""
    score = expr("nanvl(fraud_probability, NULL)")
    score_stats = (
        scored.filter("transaction_id IS NOT NULL")
        .groupBy("transaction_id")
        .agg(
            row_count("copies"),
            F.min(score).alias("least_probability"),
            F.max(score).alias("greatest_probability"),
            (F.min("prediction") != F.max("prediction")).alias("decision_differs"),
        )
    )
    return score_stats.filter("least_probability < greatest_probability")


def find_outages(messages: DataFrame, scored: DataFrame) -> DataFrame:
    """Find runs of consecutive events missing from the scored table, per topic partition. Ignores events without an ID.

    Events in the same run share the same running count of stored events. The count is computed over blocks
    of message IDs, so a large topic partition is not processed by a single task.
    """
    events = get_events_with_id(messages).select(
        "topic_partition", "message_id", "transaction_id"
    )
    events = materialize(events, "events")
    stored_ids = prefilter_by_keys(
        scored.select("transaction_id"), events, ["transaction_id"]
    )
    stored_ids = stored_ids.distinct().withColumn("stored", lit(1))
    joined = salted_join(
        with_range_blocks(events, "message_id"),
        stored_ids,
        ["transaction_id"],
        "message_id",
        "left",
    )
    stored_flags = joined.selectExpr(
        "topic_partition", "block", "message_id", "coalesce(stored, 0) AS stored"
    )
    return (
        running_totals(stored_flags, ["topic_partition"], "message_id", ["stored"])
        .filter("stored = 0")
        .groupBy("topic_partition", "stored_through")
        .agg(
            F.min("message_id").alias("first_message_id"),
            F.max("message_id").alias("last_message_id"),
            row_count("messages"),
            expr("stored_through = max(stored_total) AS open_ended"),
        )
        .drop("stored_through")
    )
