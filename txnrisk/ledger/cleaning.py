"""Ledger cleaning: drop incomplete records, then deduplicate payments, keeping the first occurrence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, count_if, min_by

from txnrisk.functions.features import is_fraud
from txnrisk.functions.figures import row_count
from txnrisk.functions.numbers import any_missing
from txnrisk.ledger.balancing import LEGITIMATE_PER_FRAUD, with_majority_target
from txnrisk.operators.dedup import keep_first
from txnrisk.operators.skew import prefilter_by_keys
from txnrisk.schemas import LABEL_COLUMN, PAYMENT_KEY


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with null or NaN in any column, even one that the model ignores. Infinite values are kept."""
    return df.filter(~any_missing(*df.schema))


def clean(ledger: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate complete records on `PAYMENT_KEY`, keeping the lowest ID. The key excludes account names and labels."""
    return keep_first(drop_incomplete(ledger), PAYMENT_KEY, [id_column])


def audit_cleaning(
    ledger: DataFrame, id_column: str, ratio: float = LEGITIMATE_PER_FRAUD
) -> DataFrame:
    """Return a one-row summary of rows removed by each `clean` step, the remaining class counts and `can_balance`."""
    flagged = ledger.withColumn("complete", ~any_missing(*ledger.schema))
    payments = flagged.groupBy("complete", *PAYMENT_KEY).agg(
        row_count("copies"), min_by(LABEL_COLUMN, id_column).alias("label")
    )
    counts = payments.selectExpr(
        "coalesce(sum(copies), 0) AS rows_read",
        "coalesce(sum(copies) FILTER (WHERE NOT complete), 0) AS incomplete_removed",
        "coalesce(sum(copies - 1) FILTER (WHERE complete), 0) AS duplicates_removed",
        "count_if(complete) AS rows_kept",
        "count_if(complete AND label = 1) AS frauds",
        "count_if(complete AND label = 0) AS legitimate",
    )
    return with_majority_target(counts, ratio)


def find_label_conflicts(ledger: DataFrame, id_column: str) -> DataFrame:
    """Find payments whose complete duplicates have conflicting labels, with the row ID and label that `clean` keeps."""
    payments = (
        drop_incomplete(ledger)
        .groupBy(*PAYMENT_KEY)
        .agg(
            F.min(id_column).alias("kept_row_id"),
            min_by(LABEL_COLUMN, id_column).alias("kept_label"),
            row_count("copies"),
            count_if(is_fraud()).alias("fraud_copies"),
            count_distinct("nameDest").alias("recipients"),
            (F.min(LABEL_COLUMN) != F.max(LABEL_COLUMN)).alias("disputed"),
        )
    )
    return payments.filter("disputed").select(
        "kept_row_id",
        "step",
        "type",
        "amount",
        "kept_label",
        "copies",
        "fraud_copies",
        "recipients",
    )


def new_payments(incoming: DataFrame, existing: DataFrame, id_column: str) -> DataFrame:
    """Clean the materialized table `incoming` and return the records whose payment key is not in `existing`."""
    existing_keys = prefilter_by_keys(
        existing.select(*PAYMENT_KEY), incoming, PAYMENT_KEY
    ).distinct()
    return (
        clean(incoming, id_column)
        .join(existing_keys, list(PAYMENT_KEY), "left_anti")
        .select(*incoming.columns)
    )
