"""Trace each transfer across accounts until the funds are cashed out or no longer forwarded."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, floor, log, sequence, struct

from txnrisk.functions.numbers import all_finite
from txnrisk.functions.periods import STEPS_PER_DAY
from txnrisk.operators.graph import find_terminal_nodes
from txnrisk.operators.skew import salted_join
from txnrisk.operators.succession import next_in_range
from txnrisk.runtime import materialize

# A payment forwards a transfer if its amount is between this fraction and 100% of the transfer amount.
MIN_SHARE = 0.9


def trace_transfers(
    ledger: DataFrame, min_share: float = MIN_SHARE, max_steps: int = STEPS_PER_DAY
) -> DataFrame:
    """Return the number of `payments` in each transfer's trail, with details of the trail's final payment.

    A transfer's successor is its recipient's next transfer or cash-out that forwards it within `max_steps`. Only
    payments with a step, both account names and a finite, positive amount are used, ordered by step and `row_id`.
    """
    is_eligible = "type IN ('TRANSFER', 'CASH_OUT') AND amount > 0"
    payments = (
        ledger.filter(is_eligible)
        .filter(all_finite("amount"))
        .dropna(subset=["step", "nameOrig", "nameDest"])
    )
    terminal_nodes = find_terminal_nodes(
        materialize(
            _build_successor_edges(payments, min_share, max_steps), "successors"
        )
    )

    transfers = payments.filter("type = 'TRANSFER'").selectExpr(
        "row_id AS source", "step AS first_step"
    )
    trails = transfers.join(terminal_nodes, "source", "left").withColumn(
        "last_row_id", coalesce("target", "source")
    )
    payment_details = payments.withColumnRenamed("row_id", "last_row_id")
    return salted_join(
        materialize(trails, "trails"), payment_details, ["last_row_id"], "source"
    ).selectExpr(
        "source AS row_id",
        "coalesce(hops, 0) + 1 AS payments",
        "last_row_id",
        "nameDest AS last_recipient",
        "amount AS last_amount",
        "bigint(step) - first_step AS steps_elapsed",
        "type = 'CASH_OUT' AS cashed_out",
    )


def _build_successor_edges(
    payments: DataFrame, min_share: float, max_steps: int
) -> DataFrame:
    """Build an edge from each transfer's `row_id` to its successor's `row_id`, if it has a successor."""
    if not 0 < min_share < 1:
        raise ValueError(f"min_share must lie between 0 and 1, not {min_share}")

    def bucketize(amount_column: str) -> Column:
        """Assign log-scale buckets slightly narrower than a transfer's match range, so no range fits inside one."""
        return floor(log(amount_column) / (-0.99 * math.log(min_share)))

    events = payments.withColumns(
        {"moment": struct("step", "row_id"), "low": col("amount") * min_share}
    )
    outgoing = events.withColumns(
        {
            "account": col("nameOrig"),
            "value": col("amount"),
            "band": bucketize("amount"),
        }
    )
    incoming = events.filter("type = 'TRANSFER'").withColumns(
        {"account": col("nameDest"), "high": col("amount")}
    )
    incoming = incoming.withColumn(
        "band", explode(sequence(bucketize("low"), bucketize("high")))
    )

    first_matches = (
        next_in_range(incoming, outgoing, ["account", "band"])
        .groupBy("moment")
        .agg(F.min("found").alias("next"))
    )
    successors = first_matches.filter(f"bigint(next.step) - moment.step <= {max_steps}")
    return successors.selectExpr("moment.row_id AS source", "next.row_id AS target")
