"""Unsupervised anomaly scoring of each payment relative to its type.

Implements the histogram-based outlier score (HBOS; Goldstein and Dengel, 2012). HBOS sums per-feature scores
assuming independence, so the features describe how balances change rather than their magnitudes, which would
only count the amount multiple times.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, struct, when

from txnrisk.functions.features import is_scorable
from txnrisk.functions.figures import row_count
from txnrisk.functions.periods import STEPS_PER_DAY
from txnrisk.ledger.profile import BALANCE_TOLERANCE
from txnrisk.operators.skew import lookup_join
from txnrisk.runtime import materialize

ANOMALY_FEATURES = ("size", "sender_balance", "recipient_balance", "hour_of_day")

# Pseudo-count for smoothing each type's histogram towards the global one, so rare types have a baseline.
PRIOR_PAYMENTS = 20


def score_anomalies(ledger: DataFrame, id_column: str) -> DataFrame:
    """Add `anomaly_score` and `rarest_trait` to every payment. Both are null if it is not scorable.

    A feature's surprisal is the negative log of its value's relative frequency within the payment type. The
    score is the sum of the surprisals, so an increase of 2.3 means a payment is ten times rarer.
    """
    # The prefix gives null types their own join key without colliding with a real type.
    type_key = F.expr("coalesce(concat('=', type), '')")
    payments = ledger.withColumns(
        {"_type": type_key, "_traits": when(is_scorable(), _traits())}
    )
    scored = lookup_join(
        payments,
        materialize(_build_histograms(payments), "histograms"),
        ["_type"],
        id_column,
    )

    surprisal_columns = {
        feature: f"_surprise_{feature}" for feature in ANOMALY_FEATURES
    }
    scored = scored.selectExpr(
        "*",
        *[
            f"_of_{feature}[_traits.{feature}] AS {name}"
            for feature, name in surprisal_columns.items()
        ],
    )
    when_clauses = " ".join(
        f"WHEN {name} THEN '{feature}'" for feature, name in surprisal_columns.items()
    )
    return scored.selectExpr(
        *ledger.columns,
        f"{' + '.join(surprisal_columns.values())} AS anomaly_score",
        f"CASE greatest({', '.join(surprisal_columns.values())}) {when_clauses} END AS rarest_trait",
    )


def _traits() -> Column:
    """Encode `ANOMALY_FEATURES` as a struct of small integers. Amounts are bucketed by sign and log2 magnitude."""
    exprs = [
        "int(sign(amount) * floor(log2(1 + abs(amount))))",
        _balance_change_expr("oldbalanceOrg", "newbalanceOrig"),
        _balance_change_expr("oldbalanceDest", "newbalanceDest"),
        f"pmod(step, {STEPS_PER_DAY})",
    ]
    return struct(
        *[F.expr(expr).alias(feature) for feature, expr in zip(ANOMALY_FEATURES, exprs)]
    )


def _balance_change_expr(before: str, after: str) -> str:
    """Build SQL encoding a balance change's direction, whether it matches the amount, and whether it ends at zero."""
    delta = f"({after} - {before})"
    category = f"""CASE WHEN abs({delta}) <= {BALANCE_TOLERANCE} THEN 0
                    WHEN abs({delta} + amount) <= {BALANCE_TOLERANCE} THEN 1
                    WHEN abs({delta} - amount) <= {BALANCE_TOLERANCE} THEN 2 WHEN {delta} < 0 THEN 3 ELSE 4 END"""
    return f"2 * {category} + int({after} = 0)"


def _build_histograms(payments: DataFrame) -> DataFrame:
    """Return one row per `_type`, with an `_of_<feature>` map from each feature value to its surprisal."""
    grouped = (
        payments.filter("_traits IS NOT NULL")
        .select("_type", "_traits.*")
        .groupBy("_type", *ANOMALY_FEATURES)
    )
    unpivoted = grouped.agg(row_count("payments")).unpivot(
        ["_type", "payments"], ANOMALY_FEATURES, "trait", "value"
    )
    counts = unpivoted.groupBy("_type", "trait", "value").agg(
        F.sum("payments").alias("payments")
    )

    # Features are small integers, so the global histogram has at most a few thousand rows.
    global_freqs = counts.groupBy("trait", "value").agg(
        F.sum("payments").alias("alike")
    )
    global_freqs = global_freqs.selectExpr(
        "trait",
        "value",
        "alike / sum(alike) OVER (PARTITION BY trait) AS overall_share",
    )
    type_total = "sum(payments) OVER (PARTITION BY _type, trait)"
    smoothed_freq = f"(payments + {PRIOR_PAYMENTS} * overall_share) / ({type_total} + {PRIOR_PAYMENTS})"
    joined = counts.join(broadcast(global_freqs), ["trait", "value"]).repartition(
        "_type"
    )
    surprisals = joined.selectExpr(
        "_type", "trait", f"struct(value, -ln({smoothed_freq})) AS entry"
    )
    return surprisals.groupBy("_type").agg(
        *[
            F.expr(
                f"map_from_entries(collect_list(entry) FILTER (WHERE trait = '{name}')) AS _of_{name}"
            )
            for name in ANOMALY_FEATURES
        ]
    )
