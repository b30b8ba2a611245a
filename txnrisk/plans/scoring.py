"""Score payments with the saved models, and explain the alerts."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.jobs.score import score_ledger
from txnrisk.model import explanation, scoring
from txnrisk.model.precedents import find_precedents
from txnrisk.model.store import load_model, load_model_versions
from txnrisk.plans import shared_sql as sql
from txnrisk.runtime import scratch_path
from txnrisk.schemas import SCORED_SCHEMA
from txnrisk.sources.data_folder import DataFolder


def batch_score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full ledger with the current model and write it to a table. Unscorable rows get null scores."""
    data = DataFolder(spark, data_dir)
    return score_ledger(
        data.ledger,
        data.model_path,
        scratch_path(spark, "scores"),
        ["row_id", "type", "amount"],
    )


BATCH_SCORE_TRANSACTIONS_SQL = f"""
SELECT row_id, t.type, t.amount, margin, fraud_probability, prediction
FROM raw_transactions t LEFT JOIN {sql.scored("raw_transactions")} USING (row_id)
"""


def scored_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch score the topic's events and select the scored table's columns, without writing the result."""
    data = DataFolder(spark, data_dir)
    scored_df = scoring.score(
        scoring.decode_scorable_events(data.messages),
        load_model(spark, data.model_path),
    )
    return scored_df.select(SCORED_SCHEMA.names)


SCORED_PROJECTION_SQL = f"SELECT {sql.SCORED_COLUMNS} FROM {sql.SCORED_EVENTS}"


def alert_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three features by score contribution for each predicted fraud in the ledger."""
    data = DataFolder(spark, data_dir)
    reasons_df = explanation.explain_alerts(
        data.ledger, load_model(spark, data.model_path)
    )
    return reasons_df.select(
        "row_id", "position", "feature", "contribution", "fraud_probability"
    )


ALERT_REASONS_SQL = f"""
SELECT row_id, row_number() OVER (PARTITION BY row_id ORDER BY contribution DESC, place)::INT AS position,
       feature, contribution, fraud_probability
FROM {sql.contributions(sql.scored("raw_transactions"))} WHERE prediction = 1
QUALIFY position <= 3
"""


def alert_precedents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five similar training examples and their labels for each predicted fraud in the ledger."""
    data = DataFolder(spark, data_dir)
    return find_precedents(
        data.ledger, data.training, load_model(spark, data.model_path)
    )


def score_with_model_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each event with the latest model version as of its event time, for auditing."""
    data = DataFolder(spark, data_dir)
    scored_df = scoring.score_as_of(
        scoring.decode_scorable_events(data.messages),
        load_model_versions(spark, data.model_path),
    )
    return scored_df.select(
        "message_id",
        "transaction_id",
        "timestamp",
        "model_id",
        "prediction",
        "fraud_probability",
    )


_MODEL_IN_FORCE_SQL = "(SELECT arg_max(m, (saved_at, model_id)) FROM saved_models m WHERE epoch(saved_at) <= timestamp)"

SCORE_WITH_MODEL_IN_FORCE_SQL = f"""
SELECT message_id, transaction_id, timestamp, model.model_id, prediction, fraud_probability
FROM {sql.scored(sql.EVENTS, _MODEL_IN_FORCE_SQL)}
"""
