"""Fraud alert lists for analysts. Every ranking uses a total ordering, so results are deterministic."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, get, isnotnull

from txnrisk.functions.constants import constant
from txnrisk.functions.figures import is_alert
from txnrisk.functions.numbers import all_finite
from txnrisk.functions.periods import epoch_day
from txnrisk.operators.quantiles import exact_quantiles
from txnrisk.operators.ranking import rank_top_n, rank_top_n_per_group

DEFAULT_ALERT_LIMIT = 20


def probability_desc() -> Column:
    """Return a sort expression for descending fraud probability, with NaN and null last."""
    return expr("nanvl(fraud_probability, NULL)").desc_nulls_last()


def get_top_alerts(
    scored: DataFrame, tie_breakers: Sequence[str], limit: int = DEFAULT_ALERT_LIMIT
) -> DataFrame:
    """Return the highest-probability alerts with their `position`. Ties are sorted by `tie_breakers`, descending."""
    return rank_top_n(
        scored.filter(is_alert()), [probability_desc(), *map(desc, tie_breakers)], limit
    )


def get_latest_alerts(scored: DataFrame, limit: int = DEFAULT_ALERT_LIMIT) -> DataFrame:
    """Return the most recent alerts by timestamp, with their `position`."""
    alerts = scored.filter(is_alert() & isnotnull("timestamp"))
    order_by = [
        desc(name)
        for name in (
            "timestamp",
            "transaction_id",
            "fraud_probability",
            "amount",
            "type",
        )
    ]
    return rank_top_n(
        alerts.select(
            "transaction_id", "timestamp", "type", "amount", "fraud_probability"
        ),
        order_by,
        limit,
    )


def build_daily_review_queues(
    scored: DataFrame, limit: int = DEFAULT_ALERT_LIMIT
) -> DataFrame:
    """Return the highest-probability alerts per day and type, excluding rows without a timestamp or score."""
    alerts = scored.filter(
        is_alert() & expr("timestamp IS NOT NULL AND NOT isnan(fraud_probability)")
    )
    columns = ("transaction_id", "amount", "fraud_probability")
    order_by = [
        desc(name) for name in ("fraud_probability", "transaction_id", "amount")
    ]
    daily_alerts = alerts.select(epoch_day(col("timestamp")), "type", *columns)
    return rank_top_n_per_group(
        daily_alerts, ["epoch_day", "type"], order_by, limit
    ).select("epoch_day", "type", "position", *columns)


def compute_budget_cutoffs(
    scored: DataFrame, permilles: Sequence[int] = (1, 5, 10, 50, 100)
) -> DataFrame:
    """Compute the exact score cutoff for each alert budget, given in thousandths of the rows with a finite score.

    `alerts` and `alert_volume` cover all rows at or above the cutoff, so ties can exceed the budget.
    """
    negated_scores = scored.filter(all_finite("fraud_probability")).selectExpr(
        "-fraud_probability AS place", "coalesce(nanvl(amount, 0D), 0D) AS amount"
    )
    cutoffs = exact_quantiles(
        negated_scores,
        ["place"],
        [Fraction(permille, 1000) for permille in permilles],
        ["amount"],
    )
    budget = get(constant(list(permilles), "array<int>"), "fraction_index")
    return cutoffs.withColumn("budget_permille", budget).selectExpr(
        "budget_permille",
        "rank AS budget_rows",
        "0 - value AS cutoff",
        "rows_through AS alerts",
        "amount_through AS alert_volume",
    )
