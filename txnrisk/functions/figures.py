"""Aggregate expressions for report metrics. In reports, "fraud" always refers to the prediction, not the label."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count, count_if, expr

from txnrisk.functions.numbers import sum_where


def is_alert() -> Column:
    """True if the model predicted fraud."""
    return expr("prediction = 1")


def row_count(alias: str = "transactions") -> Column:
    """Count rows and name the result `alias`."""
    return count("*").alias(alias)


def fraud_count() -> Column:
    """Count predicted frauds."""
    return count_if(is_alert()).alias("fraud_count")


def fraud_volume() -> Column:
    """Sum the amounts of predicted frauds, ignoring missing amounts."""
    return sum_where(is_alert(), col("amount")).alias("fraud_volume")


def fraud_rate(total_column: str = "transactions") -> Column:
    """Return the aggregated `fraud_count` as a percentage of `total_column`, or 0 if there are no rows."""
    return expr(
        f"coalesce(try_divide(100D * fraud_count, {total_column}), 0D) AS fraud_rate"
    )
