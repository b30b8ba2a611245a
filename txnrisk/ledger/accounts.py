"""Account-level analysis: recipient history, pass-through accounts, fraud rings and risk propagation."""

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lag, lit, when

from txnrisk.functions.features import is_fraud
from txnrisk.functions.figures import row_count
from txnrisk.functions.numbers import all_finite, sum_where
from txnrisk.functions.periods import STEPS_PER_DAY, ledger_period
from txnrisk.operators.graph import connected_components, personalised_pagerank
from txnrisk.operators.skew import HotKeys, salted_join
from txnrisk.runtime import materialize
from txnrisk.schemas import LABEL_COLUMN

# A recipient is a hot key unless this many of its size fit in an average shuffle partition. A window buffers one
# recipient's recent payments in memory, and recipients are hash-partitioned, so each must be a small part of its task.
_RECIPIENTS_PER_TASK = 16


def with_recipient_history(
    ledger: DataFrame, id_column: str, steps: int = STEPS_PER_DAY
) -> DataFrame:
    """Add the recipient's activity over the preceding `steps` to each payment with a non-null recipient and step.

    Adds `prior_count`, `prior_amount` (finite amounts only) and `steps_since_last`, which has an unbounded
    lookback. Payments are shuffled once and their history is computed with a window. For hot keys, the window runs
    over per-step aggregates instead, and the result is joined back so their payments stay distributed across tasks.
    """
    payments = ledger.filter("nameDest IS NOT NULL AND step IS NOT NULL")
    hot_payments, other_payments = HotKeys.find(
        payments, ["nameDest"], _RECIPIENTS_PER_TASK
    ).split(payments)
    return _with_history_by_join(hot_payments, id_column, steps).unionByName(
        _with_history_by_window(other_payments, steps)
    )


def _with_history_by_join(payments: DataFrame, id_column: str, steps: int) -> DataFrame:
    step_totals = payments.groupBy("nameDest", "step").agg(
        row_count("payments"),
        sum_where(all_finite("amount"), col("amount")).alias("received"),
    )
    history = _with_hour(step_totals).select(
        "nameDest", "step", *_history_columns(col("payments"), col("received"), steps)
    )
    # Each partition has only a few hot keys, so its history grows with the number of steps rather than
    # the number of payments. A shuffle hash join avoids sorting the payments.
    return salted_join(
        payments, history, ["nameDest", "step"], id_column, hint="shuffle_hash"
    )


def _with_history_by_window(payments: DataFrame, steps: int) -> DataFrame:
    # Sum each step separately and store the total on its first row. This matches the rounding of the hot-key path
    # and keeps a large payment reversed within its step from erasing earlier small amounts through precision loss.
    is_first_in_step = ~lag("_hour").over(_recipient_window()).eqNullSafe(col("_hour"))
    step_total = F.sum(when(all_finite("amount"), col("amount"))).over(
        _recipient_window().rangeBetween(0, 0)
    )
    with_totals = _with_hour(payments).withColumn(
        "_received", when(is_first_in_step, step_total)
    )
    return with_totals.select(
        "*", *_history_columns(lit(1), col("_received"), steps)
    ).drop("_hour", "_received")


def _with_hour(df: DataFrame) -> DataFrame:
    return df.withColumn("_hour", col("step").cast("bigint"))


def _recipient_window() -> WindowSpec:
    return Window.partitionBy("nameDest").orderBy("_hour")


def _history_columns(
    payment_count: Column, received_amount: Column, steps: int
) -> list[Column]:
    lookback_window = _recipient_window().rangeBetween(-steps, -1)
    unbounded_window = _recipient_window().rangeBetween(Window.unboundedPreceding, -1)
    return [
        coalesce(F.sum(payment_count).over(lookback_window), lit(0)).alias(
            "prior_count"
        ),
        coalesce(F.sum(received_amount).over(lookback_window), lit(0.0)).alias(
            "prior_amount"
        ),
        (col("_hour") - F.max("_hour").over(unbounded_window)).alias(
            "steps_since_last"
        ),
    ]


def find_pass_through_accounts(ledger: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Find possible mule accounts, whose outflow matches their inflow on some ledger day within a relative `tolerance`.

    Returns each such `account` with its `active_days`, its `pass_through_days`, and the amount and number of
    labelled frauds it received on pass-through days. Only finite, positive amounts between different accounts
    are included.
    """
    payments = ledger.filter(
        all_finite("amount")
        & expr("amount > 0 AND step IS NOT NULL AND nameOrig != nameDest")
    )
    legs_expr = f"""struct(nameOrig AS account, 0D AS received, amount AS sent, false AS fraud),
                struct(nameDest AS account, amount AS received, 0D AS sent, {LABEL_COLUMN} = 1 AS fraud)"""
    daily_totals = (
        payments.select(
            ledger_period(STEPS_PER_DAY).alias("day"),
            expr(f"inline(array({legs_expr}))"),
        )
        .groupBy("account", "day")
        .agg(
            F.sum("received").alias("received"),
            F.sum("sent").alias("sent"),
            count_if("fraud").alias("frauds"),
        )
    )
    is_pass_through = (
        F.abs(col("sent") - col("received")) <= col("received") * tolerance
    )
    accounts = daily_totals.groupBy("account").agg(
        row_count("active_days"),
        count_if(is_pass_through).alias("pass_through_days"),
        sum_where(is_pass_through, col("received")).alias("passed_amount"),
        F.sum(when(is_pass_through, col("frauds"))).alias("frauds_received"),
    )
    return accounts.filter("pass_through_days > 0")


def find_fraud_rings(ledger: DataFrame) -> DataFrame:
    """Find connected components of accounts linked by fraudulent payments. A ring's ID is its minimum account name."""
    frauds = ledger.filter(is_fraud())
    edges = materialize(
        _group_by_account_pair(frauds).agg(row_count("payments")), "links"
    )
    sent_counts = edges.groupBy(col("source").alias("node")).agg(
        F.sum("payments").alias("sent")
    )
    members = materialize(
        connected_components(edges).join(sent_counts, "node", "left"), "members"
    )
    rings = members.groupBy("component").agg(
        F.min("node").alias("ring"),
        row_count("ring_accounts"),
        F.sum("sent").alias("ring_transactions"),
    )
    return salted_join(members, rings, ["component"], "node").selectExpr(
        "node AS account", "ring", "ring_accounts", "ring_transactions"
    )


def propagate_risk(
    ledger: DataFrame, damping: float = 0.85, iterations: int = 10
) -> DataFrame:
    """Propagate risk from known fraud recipients along outgoing payments using amount-weighted personalised PageRank.

    Only payments with a finite, positive amount are included. An initial risk of 1 is split evenly across the known
    recipients. Returns every `account` in those payments with its `known_fraud` flag and final `risk`.
    """
    payments = ledger.filter(all_finite("amount") & (col("amount") > 0))
    edges = _group_by_account_pair(payments).agg(
        F.sum("amount").alias("weight"), count_if(is_fraud()).alias("frauds")
    )
    edges = materialize(edges, "flows")

    fraud_recipients = materialize(
        edges.filter("frauds > 0").selectExpr("target AS node").distinct(), "known"
    )
    seeds = fraud_recipients.withColumn(
        "score", lit(1 / max(1, fraud_recipients.count()))
    )
    risk_scores = personalised_pagerank(edges, seeds, damping, iterations).withColumn(
        "known_fraud", lit(False)
    )

    endpoints_expr = "struct(source AS node, false AS known_fraud), struct(target AS node, frauds > 0 AS known_fraud)"
    accounts = edges.selectExpr(f"inline(array({endpoints_expr}))", "0D AS score")
    return (
        accounts.unionByName(risk_scores)
        .groupBy(col("node").alias("account"))
        .agg(F.max("known_fraud").alias("known_fraud"), F.sum("score").alias("risk"))
    )


def _group_by_account_pair(payments: DataFrame) -> GroupedData:
    valid_payments = payments.filter("nameOrig IS NOT NULL AND nameDest IS NOT NULL")
    return valid_payments.groupBy(
        col("nameOrig").alias("source"), col("nameDest").alias("target")
    )
