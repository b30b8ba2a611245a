"""Monitor a model on unlabelled live traffic."""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    get,
    posexplode_outer,
)

from txnrisk.functions.constants import constant, create_literal_df
from txnrisk.functions.features import balance_errors, is_scorable
from txnrisk.functions.figures import is_alert, row_count
from txnrisk.model.logistic import LogisticModel
from txnrisk.model.scoring import score, score_with_all_models
from txnrisk.operators.quantiles import exact_quantiles
from txnrisk.schemas import BIGINT, FEATURES, INT, schema_of

_BASELINE_BIN_SCHEMA = schema_of(index=INT, bin=INT, baseline=BIGINT)


def compare_model_versions(
    events: DataFrame, previous: Sequence[LogisticModel], current: LogisticModel
) -> DataFrame:
    """Compare each previous model's alerts and probabilities with the current model's on the scorable events."""
    current_scores = score(events.filter(is_scorable()), current).withColumns(
        {"current_alert": is_alert(), "current_probability": col("fraud_probability")}
    )
    previous_alert = is_alert()
    current_alert = col("current_alert")
    count_exprs = {
        "events": count("*"),
        "both_alert": count_if(previous_alert & current_alert),
        "only_this_alerts": count_if(previous_alert & ~current_alert),
        "only_current_alerts": count_if(~previous_alert & current_alert),
    }
    difference = F.expr("abs(fraud_probability - current_probability)")
    comparison = (
        score_with_all_models(current_scores, previous)
        .groupBy("model_id")
        .agg(
            *[expr.alias(name) for name, expr in count_exprs.items()],
            avg(difference).alias("mean_difference"),
            F.max(difference).alias("max_difference"),
        )
    )
    ids = create_literal_df(
        events.sparkSession,
        [{"model_id": m.model_id} for m in previous],
        schema_of(model_id=BIGINT),
    )
    return ids.join(comparison, "model_id", "left").fillna(0, list(count_exprs))


def measure_drift(baseline: DataFrame, live: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute each feature's population stability index (PSI) between baseline and live payments.

    Bins are right-inclusive, with edges at the baseline's exact quantiles. Add-one smoothing keeps the logarithm
    finite for empty bins. Only scorable rows are used, and the result is empty if either input has none.
    """
    fractions = [Fraction(k, n_bins) for k in range(1, n_bins)]
    quantiles = sorted(
        exact_quantiles(_select_features(baseline), FEATURES, fractions).collect()
    )
    edges = [
        [edge for edge in quantiles if edge.column_index == index]
        for index in range(len(FEATURES))
    ]

    baseline_counts = create_literal_df(
        baseline.sparkSession, _baseline_bins(edges), _BASELINE_BIN_SCHEMA
    )
    counts = baseline_counts.join(
        _count_live_bins(_select_features(live), edges), ["index", "bin"], "left"
    )
    return _population_stability_index(counts.fillna(0), n_bins)


def _select_features(payments: DataFrame) -> DataFrame:
    scorable = payments.filter(is_scorable()).withColumns(balance_errors())
    return scorable.selectExpr(
        *[f"double({feature}) AS {feature}" for feature in FEATURES]
    )


def _baseline_bins(edges: Sequence[Sequence[Row]]) -> Iterator[dict[str, int]]:
    """Yield baseline row counts per feature and bin, derived from the bin edge ranks to avoid another scan."""
    for index, feature_edges in enumerate(edges):
        if feature_edges:
            cumulative_counts = [
                0,
                *(edge.rows_through for edge in feature_edges),
                feature_edges[0].rows_total,
            ]
            for bin_index, (start, end) in enumerate(pairwise(cumulative_counts)):
                yield {"index": index, "bin": bin_index, "baseline": end - start}


def _count_live_bins(
    features_df: DataFrame, edges: Sequence[Sequence[Row]]
) -> DataFrame:
    bin_indices = [
        F.expr(
            " + ".join(
                [
                    "0",
                    *(
                        f"int({feature} > double('{edge.value}'))"
                        for edge in feature_edges
                    ),
                ]
            )
        )
        for feature, feature_edges in zip(FEATURES, edges)
    ]
    binned = features_df.select(
        posexplode_outer(array(*bin_indices)).alias("index", "bin")
    )
    return binned.groupBy("index", "bin").agg(row_count("live"))


def _population_stability_index(counts: DataFrame, n_bins: int) -> DataFrame:
    window = Window.partitionBy("index")
    with_totals = counts.withColumns(
        {f"{side}_rows": F.sum(side).over(window) for side in ("baseline", "live")}
    )
    expected, observed = (
        f"(({side} + 1) / ({side}_rows + {n_bins}))" for side in ("baseline", "live")
    )
    feature = get(constant(list(FEATURES), "array<string>"), "index").alias("feature")
    return (
        with_totals.filter("baseline_rows > 0 AND live_rows > 0")
        .groupBy(feature, "baseline_rows", "live_rows")
        .agg(
            F.expr(
                f"sum(({observed} - {expected}) * ln({observed} / {expected})) AS stability_index"
            )
        )
    )
