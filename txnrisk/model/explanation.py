"""Model explainability: per-alert feature contributions and ledger-wide feature importance."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    expr,
    get,
    lit,
    posexplode_outer,
)

from txnrisk.functions.constants import constant
from txnrisk.functions.features import is_labelled
from txnrisk.functions.figures import is_alert, row_count
from txnrisk.model.logistic import LogisticModel
from txnrisk.model.scoring import CONTRIBUTION_FEATURES, with_contributions
from txnrisk.schemas import LABEL_COLUMN


def explain_alerts(
    payments: DataFrame, model: LogisticModel, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` contributors to each alert's log odds, as `position`, `feature` and `contribution`.

    Ties are broken by feature order, with the type last.
    """
    candidates_sql = ", ".join(
        f"struct(contributions.{name} AS contribution, {-index} AS precedence, '{name}' AS feature)"
        for index, name in enumerate(CONTRIBUTION_FEATURES)
    )
    alerts = with_contributions(payments, model).filter(is_alert())
    top_features_sql = f"posexplode_outer(slice(sort_array(array({candidates_sql}), false), 1, {top_n})) AS (_index, _reason)"
    return alerts.selectExpr("*", top_features_sql).selectExpr(
        *payments.columns,
        "_index + 1 AS position",
        "_reason.feature",
        "_reason.contribution",
        "fraud_probability",
    )


def compute_feature_importance(ledger: DataFrame, model: LogisticModel) -> DataFrame:
    """Measure each feature's importance on the labelled rows by replacing its contribution with the mean.

    `mean_shift` is the mean absolute change in log odds. The counts are the alerts that would be lost, the
    true frauds among them, and the alerts that would be gained. Requires two scans and no refitting.
    """
    explained = with_contributions(ledger.filter(is_labelled()), model)
    means = explained.agg(
        *[
            coalesce(avg(f"contributions.{name}"), lit(0.0))
            for name in CONTRIBUTION_FEATURES
        ]
    ).first()
    shifts = array(
        *[
            lit(mean) - col(f"contributions.{name}")
            for name, mean in zip(CONTRIBUTION_FEATURES, means)
        ]
    )
    shifted = explained.select(
        LABEL_COLUMN, "margin", posexplode_outer(shifts).alias("input", "shift")
    )
    importance = shifted.groupBy("input").agg(
        row_count(),
        expr("avg(abs(shift)) AS mean_shift"),
        expr("count_if(margin > 0 AND margin + shift <= 0) AS alerts_lost"),
        expr(
            f"count_if(margin > 0 AND margin + shift <= 0 AND {LABEL_COLUMN} = 1) AS frauds_lost"
        ),
        expr("count_if(margin <= 0 AND margin + shift > 0) AS alerts_gained"),
    )
    return importance.select(
        get(constant(list(CONTRIBUTION_FEATURES), "array<string>"), "input").alias(
            "feature"
        ),
        "*",
    ).drop("input")
