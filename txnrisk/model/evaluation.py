"""Evaluate scores against ground-truth labels. All metrics are computed on scored rows labelled 0 or 1."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, try_divide, when

from txnrisk.functions.constants import create_literal_df
from txnrisk.functions.features import is_fraud, is_labelled
from txnrisk.functions.figures import is_alert, row_count
from txnrisk.functions.numbers import sum_where
from txnrisk.model.logistic import LogisticModel
from txnrisk.model.scoring import score, score_with_all_models
from txnrisk.operators.ranking import rank_top_n_per_group
from txnrisk.operators.running import running_totals, with_range_blocks
from txnrisk.schemas import BIGINT, BOOLEAN, INT, RULE_FLAG_COLUMN, schema_of

# Assumed cost per alert in dollars, covering analyst time and the disruption caused by holding a payment.
REVIEW_COST = 500.0


def score_labelled_rows(ledger: DataFrame, model: LogisticModel) -> DataFrame:
    """Score the labelled, scorable rows, producing the input for the other evaluation functions."""
    return score(ledger.filter(is_labelled()), model)


def confusion_matrix(scored: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix, precision, recall and missed fraud amount for each group."""
    alert, fraud = is_alert(), is_fraud()
    outcomes = scored.groupBy(*group_columns).agg(
        count_if(alert & fraud).alias("true_positives"),
        count_if(alert & ~fraud).alias("false_positives"),
        count_if(~alert & fraud).alias("false_negatives"),
        count_if(~alert & ~fraud).alias("true_negatives"),
        sum_where(~alert & fraud, col("amount")).alias("missed_amount"),
    )
    return outcomes.selectExpr(
        "* EXCEPT (missed_amount)",
        "try_divide(true_positives, true_positives + false_positives) AS precision",
        "try_divide(true_positives, true_positives + false_negatives) AS recall",
        "missed_amount",
    )


def compare_with_rule(scored: DataFrame) -> DataFrame:
    """Aggregate payments and frauds for all four combinations of the fixed rule's and the model's alert flags."""
    counts = scored.groupBy(
        expr(f"{RULE_FLAG_COLUMN} <=> 1 AS rule_alert"), is_alert().alias("model_alert")
    ).agg(row_count(), *_fraud_aggregates())
    combinations = [
        {"rule_alert": rule, "model_alert": model}
        for rule in (False, True)
        for model in (False, True)
    ]
    all_groups = create_literal_df(
        scored.sparkSession,
        combinations,
        schema_of(rule_alert=BOOLEAN, model_alert=BOOLEAN),
    )
    return _fill_missing_groups(counts, all_groups)


def sweep_thresholds(scored: DataFrame) -> DataFrame:
    """Compute the alert count, true positives, precision and recall at each threshold from 1% to 99%.

    Each row is counted once, at the highest threshold it exceeds, and the counts are then summed cumulatively.
    """
    counts = scored.groupBy(_max_exceeded_threshold()).agg(
        row_count("rows"), *_fraud_aggregates()
    )
    thresholds = [{"threshold_percent": percent} for percent in range(1, 100)]
    counts = _fill_missing_groups(
        counts,
        create_literal_df(
            scored.sparkSession, thresholds, schema_of(threshold_percent=INT)
        ),
    )

    cumulative_window = Window.orderBy(desc("threshold_percent"))
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    alerts = F.sum("rows").over(cumulative_window)
    true_positives = F.sum("frauds").over(cumulative_window)
    return counts.select(
        "threshold_percent",
        alerts.alias("alerts"),
        true_positives.alias("true_positives"),
        F.sum("fraud_amount").over(cumulative_window).alias("caught_amount"),
        try_divide(true_positives, alerts).alias("precision"),
        try_divide(true_positives, F.sum("frauds").over(full_window)).alias("recall"),
    ).filter("threshold_percent >= 1")


def find_min_cost_thresholds(
    scored: DataFrame, review_cost: float = REVIEW_COST
) -> DataFrame:
    """Find the threshold from 0% to 100% that minimizes review costs plus missed fraud losses for each type.

    Ties go to the highest threshold. `current_cost` is the cost of the model's current predictions.
    """
    current_cost = (
        when(is_alert(), review_cost).when(is_fraud(), col("amount")).otherwise(0.0)
    )
    counts = scored.groupBy("type", _max_exceeded_threshold().alias("exceeded")).agg(
        row_count("rows"), *_fraud_aggregates(), F.sum(current_cost).alias("own_cost")
    )
    threshold_costs = (
        counts.repartition("type")
        .withColumn("threshold_percent", expr("explode(sequence(0, 100))"))
        .groupBy("type", "threshold_percent")
        .agg(
            expr("sum(if(exceeded >= threshold_percent, rows, 0)) AS alerts"),
            expr(
                "sum(if(exceeded < threshold_percent, fraud_amount, 0)) AS missed_amount"
            ),
            F.sum("own_cost").alias("current_cost"),
        )
        .withColumn("cost", col("alerts") * review_cost + col("missed_amount"))
    )
    best_thresholds = rank_top_n_per_group(
        threshold_costs, ["type"], [F.round("cost", 2), desc("threshold_percent")], 1
    )
    return best_thresholds.select(
        "type", "threshold_percent", "alerts", "missed_amount", "cost", "current_cost"
    )


def compute_ranking_metrics(
    scored: DataFrame, group_column: str, score_column: str
) -> DataFrame:
    """Compute the exact ROC AUC and average precision per group. Both are null unless both classes are present.

    Tied scores are aggregated first, and the score range is split into blocks that are processed in parallel.
    """
    rows = scored.select(
        group_column, (-col(score_column)).alias("place"), is_fraud().alias("fraud")
    )
    by_score = with_range_blocks(rows, "place").groupBy(group_column, "block", "place")
    counts = by_score.agg(row_count("rows"), count_if("fraud").alias("frauds"))
    cumulative_counts = running_totals(
        counts, [group_column], "place", ["rows", "frauds"]
    )

    negatives_below_sql = (
        "(rows_total - frauds_total) - (rows_through - frauds_through)"
    )
    sums = cumulative_counts.groupBy(group_column).agg(
        F.sum("rows").alias("transactions"),
        F.sum("frauds").alias("frauds"),
        expr(
            f"sum(frauds * ({negatives_below_sql} + (rows - frauds) / 2)) AS pairs_in_order"
        ),
        expr("sum(frauds * (frauds_through / rows_through)) AS precisions"),
    )
    return sums.selectExpr(
        group_column,
        "transactions",
        "frauds",
        "try_divide(pairs_in_order, double(frauds) * (transactions - frauds)) AS roc_auc",
        "CASE WHEN frauds < transactions THEN try_divide(precisions, frauds) END AS average_precision",
    )


def compute_model_ranking_metrics(
    ledger: DataFrame, models: Sequence[LogisticModel]
) -> DataFrame:
    """Run `compute_ranking_metrics` on each model's margin over the labelled rows of the ledger."""
    metrics = compute_ranking_metrics(
        score_with_all_models(ledger.filter(is_labelled()), models),
        "model_id",
        "margin",
    )
    model_ids = create_literal_df(
        ledger.sparkSession,
        [{"model_id": m.model_id} for m in models],
        schema_of(model_id=BIGINT),
    )
    return model_ids.join(metrics, "model_id", "left").fillna(
        0, ["transactions", "frauds"]
    )


def _fraud_aggregates() -> list[Column]:
    """Return aggregate expressions for the count and total amount of labelled frauds."""
    return [
        count_if(is_fraud()).alias("frauds"),
        sum_where(is_fraud(), col("amount")).alias("fraud_amount"),
    ]


def _max_exceeded_threshold() -> Column:
    """Return the highest integer percentage that the row's probability exceeds, or -1 if there is none."""
    rounded_percent_sql = "int(rint(nanvl(fraud_probability, 0) * 100))"
    return expr(
        f"{rounded_percent_sql} - int(nanvl(fraud_probability, 0) <= {rounded_percent_sql} / 100) AS threshold_percent"
    )


def _fill_missing_groups(totals: DataFrame, groups: DataFrame) -> DataFrame:
    """Add a zero-filled row for each group in `groups` that is missing from `totals`."""
    metric_columns = [name for name in totals.columns if name not in groups.columns]
    combined = totals.unionByName(groups, allowMissingColumns=True)
    return combined.groupBy(*groups.columns).agg(
        *[expr(f"coalesce(sum({m}), 0) AS {m}") for m in metric_columns]
    )
