"""Data profiling for raw payment tables. Each profile takes one scan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    expr,
    inline,
    lit,
    posexplode,
)

from txnrisk.functions.constants import constant
from txnrisk.functions.features import balance_errors, is_labelled, is_scorable
from txnrisk.functions.figures import row_count
from txnrisk.functions.numbers import any_missing
from txnrisk.schemas import FEATURES, LABEL_COLUMN

# A balance reconciles if it is off by no more than half a cent.
BALANCE_TOLERANCE = 0.005


def shape(df: DataFrame) -> DataFrame:
    """Return a single row with the row count, column count and column names."""
    return df.agg(
        row_count("row_count"),
        lit(len(df.columns)).alias("column_count"),
        constant(df.columns, "array<string>").alias("column_names"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, null/NaN count and the table's shape, even for an empty table."""
    missing_counts = array(*[count_if(any_missing(field)) for field in df.schema])
    counts = df.agg(row_count("row_count"), missing_counts.alias("missing"))
    return counts.select(
        "row_count", posexplode("missing").alias("index", "missing_count")
    ).select(
        constant(df.columns, "array<string>")[col("index")].alias("column_name"),
        expr("index + 1 AS position"),
        "row_count",
        lit(len(df.columns)).alias("column_count"),
        "missing_count",
    )


def summarize_balance_errors(
    ledger: DataFrame, tolerance: float = BALANCE_TOLERANCE
) -> DataFrame:
    """Compute balance mismatch counts and mean absolute errors for scorable rows, per type and label."""
    errors = balance_errors()
    sender_error = F.abs(errors["errorBalanceOrig"])
    recipient_error = F.abs(errors["errorBalanceDest"])
    return (
        ledger.filter(is_scorable())
        .groupBy("type", LABEL_COLUMN)
        .agg(
            row_count(),
            count_if(sender_error > tolerance).alias("sender_mismatches"),
            count_if(recipient_error > tolerance).alias("recipient_mismatches"),
            avg(sender_error).alias("mean_sender_error"),
            avg(recipient_error).alias("mean_recipient_error"),
        )
    )


def describe_features(ledger: DataFrame) -> DataFrame:
    """Compute each numeric feature's range, mean, sample standard deviation and label correlation over labelled rows."""

    def build_stats_expr(feature: str) -> str:
        has_variance = f"min({feature}) < max({feature}) AND min({LABEL_COLUMN}) < max({LABEL_COLUMN})"
        correlation = f"try_divide(covar_samp({feature}, {LABEL_COLUMN}), stddev({feature}) * stddev({LABEL_COLUMN}))"
        return f"""struct('{feature}' AS feature, count(*) AS transactions,
                          double(min({feature})) AS minimum, double(max({feature})) AS maximum,
                          avg({feature}) AS mean, stddev({feature}) AS stddev,
                          CASE WHEN {has_variance} THEN {correlation} END AS label_correlation)"""

    labelled = ledger.filter(is_labelled()).withColumns(balance_errors())
    stats = labelled.selectExpr(
        f"array({', '.join(map(build_stats_expr, FEATURES))}) AS features"
    )
    return stats.select(inline("features"))
