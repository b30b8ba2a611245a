"""Evaluate the saved models against the ledger labels and monitor them on live events."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.model import calibration, evaluation, explanation, monitoring
from txnrisk.model.scoring import decode_scorable_events, score
from txnrisk.model.store import load_model, load_model_versions
from txnrisk.plans import shared_sql as sql
from txnrisk.runtime import scratch_path, write_and_read
from txnrisk.schemas import MODEL_INPUTS
from txnrisk.sources.data_folder import DataFolder
from txnrisk.sources.events import decode_events

_SCORED_LEDGER_SQL = sql.scored(sql.LABELLED_LEDGER)


def _score_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    data = DataFolder(spark, data_dir)
    return evaluation.score_labelled_rows(
        data.ledger, load_model(spark, data.model_path)
    )


def confusion_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's confusion matrix for each transaction type."""
    return evaluation.confusion_matrix(_score_ledger(spark, data_dir), ["type"])


CONFUSION_BY_TYPE_SQL = f"""
SELECT type, count(*) FILTER (prediction = 1 AND isFraud = 1) AS true_positives,
       count(*) FILTER (prediction = 1 AND isFraud = 0) AS false_positives,
       count(*) FILTER (prediction = 0 AND isFraud = 1) AS false_negatives,
       count(*) FILTER (prediction = 0 AND isFraud = 0) AS true_negatives,
       avg(isFraud) FILTER (prediction = 1) AS precision, avg(prediction) FILTER (isFraud = 1) AS recall,
       coalesce(sum(amount) FILTER (prediction = 0 AND isFraud = 1), 0) AS missed_amount
FROM {_SCORED_LEDGER_SQL} GROUP BY type
"""


def flag_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fraud detected by the model and by the legacy `isFlaggedFraud` rule."""
    return evaluation.compare_with_rule(_score_ledger(spark, data_dir))


FLAG_RULE_COMPARISON_SQL = f"""
SELECT rule_alert, model_alert, count(row_id) AS transactions, count(*) FILTER (isFraud = 1) AS frauds,
       coalesce(sum(amount) FILTER (isFraud = 1), 0) AS fraud_amount
FROM (VALUES (false, false), (false, true), (true, false), (true, true)) verdicts(rule_alert, model_alert)
LEFT JOIN {_SCORED_LEDGER_SQL} ON rule_alert = coalesce(isFlaggedFraud = 1, false) AND model_alert = (prediction = 1)
GROUP BY rule_alert, model_alert
"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the alert count, detected fraud, precision and recall at each decision threshold."""
    return evaluation.sweep_thresholds(_score_ledger(spark, data_dir))


THRESHOLD_SWEEP_SQL = f"""
WITH scored AS MATERIALIZED (SELECT * FROM {_SCORED_LEDGER_SQL})
SELECT threshold_percent::INT AS threshold_percent, count(row_id) AS alerts,
       count(*) FILTER (isFraud = 1) AS true_positives, coalesce(sum(amount) FILTER (isFraud = 1), 0) AS caught_amount,
       avg(isFraud) AS precision, true_positives / (SELECT nullif(sum(isFraud), 0) FROM scored) AS recall
FROM range(1, 100) thresholds(threshold_percent) LEFT JOIN scored ON fraud_probability > threshold_percent / 100
GROUP BY threshold_percent
"""


def cheapest_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the decision threshold that minimizes the cost of reviews and missed fraud for each type."""
    return evaluation.find_min_cost_thresholds(_score_ledger(spark, data_dir))


CHEAPEST_THRESHOLDS_SQL = f"""
SELECT type, threshold_percent::INT AS threshold_percent,
       count(*) FILTER (fraud_probability > threshold_percent / 100) AS alerts,
       coalesce(sum(amount * isFraud) FILTER (fraud_probability <= threshold_percent / 100), 0) AS missed_amount,
       alerts * {evaluation.REVIEW_COST} + missed_amount AS cost,
       sum(if(prediction = 1, {evaluation.REVIEW_COST}, amount * isFraud)) AS current_cost
FROM (SELECT *, unnest(range(101)) AS threshold_percent FROM {_SCORED_LEDGER_SQL}) GROUP BY type, threshold_percent
QUALIFY row_number() OVER (PARTITION BY type ORDER BY round(cost, 2), threshold_percent DESC) = 1
"""


def input_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's feature importance on the ledger."""
    data = DataFolder(spark, data_dir)
    return explanation.compute_feature_importance(
        data.ledger, load_model(spark, data.model_path)
    )


INPUT_IMPORTANCE_SQL = f"""
SELECT feature, count(*) AS transactions, avg(abs(shift)) AS mean_shift,
       count(*) FILTER (margin > 0 AND margin + shift <= 0) AS alerts_lost,
       count(*) FILTER (margin > 0 AND margin + shift <= 0 AND isFraud = 1) AS frauds_lost,
       count(*) FILTER (margin <= 0 AND margin + shift > 0) AS alerts_gained
FROM (SELECT *, avg(contribution) OVER (PARTITION BY feature) - contribution AS shift
      FROM {sql.contributions(_SCORED_LEDGER_SQL)})
GROUP BY feature
"""


def model_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC and average precision of every saved model."""
    data = DataFolder(spark, data_dir)
    return evaluation.compute_model_ranking_metrics(
        data.ledger, load_model_versions(spark, data.model_path)
    )


MODEL_RANKING_QUALITY_SQL = f"""
WITH ranked AS (
    SELECT model.model_id, isFraud, avg(isFraud) OVER (PARTITION BY model.model_id ORDER BY margin DESC) AS precision,
           sum(1 - isFraud) OVER (PARTITION BY model.model_id ORDER BY margin)
               - sum(1 - isFraud) OVER (PARTITION BY model.model_id, margin) / 2 AS legitimate_below
    FROM {sql.scored(sql.LABELLED_LEDGER, sql.ALL_MODELS)})
SELECT model_id, count(isFraud) AS transactions, count(*) FILTER (isFraud = 1) AS frauds,
       avg(legitimate_below) FILTER (isFraud = 1) / nullif(transactions - frauds, 0) AS roc_auc,
       if(frauds < transactions, avg(precision) FILTER (isFraud = 1), NULL) AS average_precision
FROM saved_models LEFT JOIN ranked USING (model_id) GROUP BY model_id
"""


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scores with observed fraud rates, before and after correcting for the training class prior."""
    return calibration.tabulate_calibration(_score_ledger(spark, data_dir))


CALIBRATION_TABLE_SQL = f"""
SELECT least(floor(10 * p), 9)::INT AS bin, count(*) AS transactions, count(*) FILTER (isFraud = 1) AS frauds,
       avg(isFraud) AS observed_rate, avg(p) AS mean_probability, avg(k * p / (k * p + 1 - p)) AS mean_corrected
FROM (SELECT isFraud, fraud_probability AS p, avg(isFraud) OVER () AS r, if(r IN (0, 1), NULL, 1.5 * r / (1 - r)) AS k
      FROM {_SCORED_LEDGER_SQL})
GROUP BY bin
"""


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save an isotonic calibration map from the current model's scores to observed fraud rates."""
    calibration_map = calibration.fit_calibration_map(_score_ledger(spark, data_dir))
    return write_and_read(
        calibration_map, scratch_path(spark, "calibration-map"), "calibration-map"
    )


# Max-min formula for isotonic regression: fit[i] = max over start <= i of (min over end >= i of mean(start..end)).
CALIBRATE_SCORES_SQL = f"""
WITH steps AS MATERIALIZED (
    SELECT least(floor(1000 * fraud_probability), 999)::INT AS score_permille, count(*) AS transactions,
           count(*) FILTER (isFraud = 1) AS frauds
    FROM {_SCORED_LEDGER_SQL} GROUP BY score_permille),
means AS (
    SELECT opening.score_permille AS start, closing.*,
           sum(closing.frauds) OVER span / sum(closing.transactions) OVER span AS mean
    FROM steps opening JOIN steps closing ON opening.score_permille <= closing.score_permille
    WINDOW span AS (PARTITION BY opening.score_permille ORDER BY closing.score_permille))
SELECT score_permille, transactions, frauds, max(least_mean) AS calibrated_probability
FROM (SELECT *, min(mean) OVER (PARTITION BY start ORDER BY score_permille DESC) AS least_mean FROM means)
GROUP BY score_permille, transactions, frauds
"""


def expected_fraud_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fraud counts and losses for the topic's events by day and type, using the saved calibration map."""
    data = DataFolder(spark, data_dir)
    scored_df = score(
        decode_scorable_events(data.messages), load_model(spark, data.model_path)
    )
    return calibration.estimate_expected_losses(
        scored_df, calibrate_scores(spark, data_dir)
    )


EXPECTED_FRAUD_LOSSES_SQL = f"""
WITH calibration AS MATERIALIZED ({CALIBRATE_SCORES_SQL}),
events AS (
    SELECT timestamp, type, amount, prediction,
           coalesce(calibrated_probability, (SELECT min(calibrated_probability) FROM calibration)) AS chance
    FROM (SELECT *, floor(1000 * fraud_probability)::INT AS permille FROM {sql.SCORED_EVENTS})
    ASOF LEFT JOIN calibration ON permille >= score_permille)
SELECT floor(timestamp / 86400)::BIGINT AS epoch_day, type, count(*) AS transactions, {sql.FRAUD_COUNT} AS alerts,
       sum(chance) AS expected_frauds, sum(chance * amount) AS expected_loss,
       sum(chance * amount * (1 - prediction)) AS unreviewed_loss
FROM events GROUP BY epoch_day, type
"""


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each previous model's predictions on the topic's events with the current model's."""
    data = DataFolder(spark, data_dir)
    *previous_models, current_model = load_model_versions(spark, data.model_path)
    return monitoring.compare_model_versions(
        decode_events(data.messages), previous_models, current_model
    )


MODEL_DISAGREEMENT_SQL = f"""
WITH paired AS (
    SELECT this.model.model_id, this.prediction AS this_alert, newest.prediction AS current_alert,
           abs(this.fraud_probability - newest.fraud_probability) AS difference
    FROM {sql.scored(sql.EVENTS, sql.ALL_MODELS)} this JOIN {sql.SCORED_EVENTS} newest USING (message_id))
SELECT model_id, count(difference) AS events, count(*) FILTER (this_alert + current_alert = 2) AS both_alert,
       count(*) FILTER (this_alert > current_alert) AS only_this_alerts,
       count(*) FILTER (this_alert < current_alert) AS only_current_alerts,
       avg(difference) AS mean_difference, max(difference) AS max_difference
FROM saved_models LEFT JOIN paired USING (model_id)
WHERE model_id < (SELECT max(model_id) FROM saved_models) GROUP BY model_id
"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift from the ledger to the topic using the population stability index (PSI)."""
    data = DataFolder(spark, data_dir)
    return monitoring.measure_drift(
        data.ledger, decode_events(data.messages, MODEL_INPUTS)
    )


FEATURE_DRIFT_SQL = f"""
WITH points AS MATERIALIZED (
    UNPIVOT (SELECT *, {sql.BALANCE_ERRORS}
             FROM (SELECT false AS live, {", ".join(MODEL_INPUTS)} FROM raw_transactions
                   UNION ALL SELECT true, {", ".join(MODEL_INPUTS)} FROM {sql.EVENTS})
             WHERE {sql.IS_SCORABLE})
    ON {sql.FEATURES} INTO NAME feature VALUE x),
deciles AS (
    SELECT feature, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM (SELECT feature, list(x ORDER BY x) AS sorted FROM points WHERE NOT live GROUP BY feature)),
binned AS (SELECT feature, live, len([e FOR e IN edges IF e < x]) AS bin FROM points JOIN deciles USING (feature)),
counts AS (
    SELECT feature, count(*) FILTER (NOT live) AS in_baseline, count(*) FILTER (live) AS in_live
    FROM (SELECT feature, unnest(range(10)) AS bin FROM deciles) LEFT JOIN binned USING (feature, bin)
    GROUP BY feature, bin),
shares AS (
    SELECT feature, sum(in_baseline) OVER (PARTITION BY feature)::BIGINT AS baseline_rows,
           sum(in_live) OVER (PARTITION BY feature)::BIGINT AS live_rows,
           (in_baseline + 1) / (baseline_rows + 10) AS b, (in_live + 1) / (live_rows + 10) AS l
    FROM counts)
SELECT feature, baseline_rows, live_rows, sum((l - b) * ln(l / b)) AS stability_index
FROM shares WHERE live_rows > 0 GROUP BY feature, baseline_rows, live_rows
"""
