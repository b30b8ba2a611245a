"""Calibrate scores to observed fraud rates. A model trained on 40% fraud overestimates the risk of normal traffic."""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, get, lit

from txnrisk.functions.constants import constant
from txnrisk.functions.features import is_fraud
from txnrisk.functions.figures import is_alert, row_count
from txnrisk.functions.numbers import sum_where, unit_interval_bin
from txnrisk.functions.periods import epoch_day
from txnrisk.ledger.balancing import LEGITIMATE_PER_FRAUD
from txnrisk.model.training import LabelCounts
from txnrisk.runtime import materialize

# A calibration map has one entry per score bin of width 0.001.
CALIBRATION_MAP_BINS = 1000


def tabulate_calibration(
    scored: DataFrame, num_bins: int = 10, training_ratio: float = LEGITIMATE_PER_FRAUD
) -> DataFrame:
    """Return the observed fraud rate and the mean raw and corrected scores for each score bin of labelled rows.

    Prior correction rescales each row's odds from the training class ratio to the class ratio of `scored`. The
    corrected score is null unless both classes are present.
    """
    counts = LabelCounts.of(scored)
    probability = col("fraud_probability")
    corrected = lit(None).cast("double")
    if counts.has_both_labels:
        odds_factor = training_ratio * counts.frauds / (counts.rows - counts.frauds)
        corrected = (
            odds_factor * probability / (odds_factor * probability + (1 - probability))
        )
    return scored.groupBy(unit_interval_bin(probability, num_bins).alias("bin")).agg(
        row_count(),
        count_if(is_fraud()).alias("frauds"),
        avg(is_fraud().cast("double")).alias("observed_rate"),
        avg(probability).alias("mean_probability"),
        avg(corrected).alias("mean_corrected"),
    )


def fit_calibration_map(scored: DataFrame) -> DataFrame:
    """Fit an isotonic regression of the label on `score_permille`, returning one row per bin with labelled rows.

    Rows are pre-aggregated into at most 1,000 bins, which gives the same fit.
    """
    by_bin = scored.groupBy(
        unit_interval_bin(col("fraud_probability"), CALIBRATION_MAP_BINS).alias(
            "score_permille"
        )
    )
    counts = by_bin.agg(row_count(), count_if(is_fraud()).alias("frauds")).filter(
        "score_permille IS NOT NULL"
    )
    points = materialize(counts.repartition(1), "calibration").selectExpr(
        "*", "double(score_permille) AS features", "frauds / transactions AS label"
    )
    if points.isEmpty():
        return points.selectExpr(*counts.columns, "label AS calibrated_probability")
    regression = IsotonicRegression(
        weightCol="transactions", predictionCol="calibrated_probability"
    )
    return regression.fit(points).transform(points).drop("features", "label")


def apply_calibration_map(scored: DataFrame, calibration_map: DataFrame) -> DataFrame:
    """Add `calibrated_probability`. Bins missing from the map are forward-filled; leading gaps use the first entry."""
    entries = dict(
        calibration_map.select("score_permille", "calibrated_probability").take(
            CALIBRATION_MAP_BINS
        )
    )
    if not entries:
        raise ValueError("the calibration map is empty")
    bin_probabilities = [entries[min(entries)]]
    for permille in range(1, CALIBRATION_MAP_BINS):
        bin_probabilities.append(entries.get(permille, bin_probabilities[-1]))
    calibrated = get(
        constant(bin_probabilities, "array<double>"),
        unit_interval_bin(col("fraud_probability"), CALIBRATION_MAP_BINS),
    )
    return scored.withColumn("calibrated_probability", calibrated)


def estimate_expected_losses(
    scored: DataFrame, calibration_map: DataFrame
) -> DataFrame:
    """Estimate fraud counts and losses per day and type from the calibrated scores of unlabelled events.

    Labels take weeks to arrive, and alert counts overestimate fraud. `unreviewed_loss` is the expected loss
    from payments that did not trigger an alert.
    """
    expected_loss = col("calibrated_probability") * col("amount")
    return (
        apply_calibration_map(scored, calibration_map)
        .groupBy(epoch_day(col("timestamp")), "type")
        .agg(
            row_count(),
            count_if(is_alert()).alias("alerts"),
            F.sum("calibrated_probability").alias("expected_frauds"),
            F.sum(expected_loss).alias("expected_loss"),
            sum_where(~is_alert(), expected_loss).alias("unreviewed_loss"),
        )
    )
