"""Approximate aggregations with known error bounds. Each takes one scan and shuffles only sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    map_from_arrays,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from txnrisk.functions.constants import constant
from txnrisk.functions.figures import row_count
from txnrisk.functions.numbers import all_finite
from txnrisk.functions.periods import STEPS_PER_DAY, ledger_period
from txnrisk.operators.sketches import (
    frequent_values,
    with_merge_buckets,
    limit_sketch_count,
)
from txnrisk.schemas import LABEL_COLUMN

# The sketch retains the 2**14 smallest hashes. Counts are exact below that, with a 0.8% standard error above.
_THETA_SKETCH_LG_ENTRIES = 14


def estimate_amount_quantiles(
    ledger: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 95, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate percentiles of finite amounts per type and label, with ranks accurate to within `rank_error`."""
    quantiles = percentile_approx(
        "amount", [percentile / 100 for percentile in percentiles], int(1 / rank_error)
    )
    grouped = limit_sketch_count(ledger.filter(all_finite("amount"))).groupBy(
        "type", LABEL_COLUMN
    )
    amount_by_percentile = map_from_arrays(
        constant(list(percentiles), "array<int>"), "amounts"
    )
    return (
        grouped.agg(row_count(), quantiles.alias("amounts"))
        .select("*", explode(amount_by_percentile).alias("percent", "amount"))
        .select("type", LABEL_COLUMN, "percent", "transactions", "amount")
    )


def estimate_active_accounts(ledger: DataFrame) -> DataFrame:
    """Estimate distinct senders and recipients per `ledger_day`, plus a grand total row with a null day.

    A theta sketch depends only on the set of names, so duplicates, row order and partitioning do not affect it.
    The total is the union of the daily sketches, which avoids a second scan.
    """
    role_columns = {"senders": "nameOrig", "recipients": "nameDest"}
    # Hash the names first because the sketch skips empty strings.
    sketches = [
        theta_sketch_agg(
            when(isnotnull(column), xxhash64(column)), _THETA_SKETCH_LG_ENTRIES
        ).alias(role)
        for role, column in role_columns.items()
    ]
    merge_aggs = [
        F.sum("transactions").alias("transactions"),
        *[
            theta_union_agg(role, _THETA_SKETCH_LG_ENTRIES).alias(role)
            for role in role_columns
        ],
    ]
    return (
        with_merge_buckets(ledger.filter("step IS NOT NULL"))
        .groupBy(ledger_period(STEPS_PER_DAY).alias("ledger_day"), "lot")
        .agg(row_count(), *sketches)
        .groupBy("ledger_day")
        .agg(*merge_aggs)
        .rollup("ledger_day")
        .agg(*merge_aggs)
        .withColumns({role: theta_sketch_estimate(role) for role in role_columns})
    )


def estimate_heavy_recipients(
    ledger: DataFrame, min_share: float = 0.002, error: float = 0.00025
) -> DataFrame:
    """Find heavy hitters: all recipients with at least `min_share` of payments, and none below `min_share - 2 * error`."""
    candidates = frequent_values(
        ledger.filter("nameDest IS NOT NULL"), col("nameDest"), error
    )
    return candidates.filter(
        col("estimate") >= col("total") * (min_share - error)
    ).selectExpr(
        "value AS nameDest", "estimate AS transactions", "total AS total_transactions"
    )
