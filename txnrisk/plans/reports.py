"""Metrics and alert reports over the full scored table."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.functions.figures import is_alert
from txnrisk.operators.ranking import frequency_ranking
from txnrisk.plans import shared_sql as sql
from txnrisk.reports import alerts, totals
from txnrisk.reports.dashboard import SNAPSHOT_SIZE
from txnrisk.sources.data_folder import DataFolder


def fraud_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fraud KPIs over the full scored table rather than the dashboard snapshot."""
    return totals.headline_figures(DataFolder(spark, data_dir).scored)


FRAUD_KPIS_SQL = f"SELECT count(*) AS total_transactions, {sql.FRAUD_METRICS} FROM scored_transactions"


def sampled_kpi_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fraud KPIs with a margin of error from a random sample the size of the dashboard snapshot."""
    return totals.estimate_from_sample(
        DataFolder(spark, data_dir).scored, SNAPSHOT_SIZE
    )


def type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of scored transactions for each type."""
    return frequency_ranking(DataFolder(spark, data_dir).scored, "type")


TYPE_DISTRIBUTION_SQL = """
SELECT type, count(*) AS transactions, count(*) / sum(count(*)) OVER () AS share,
       row_number() OVER (ORDER BY count(*) DESC, type)::INT AS position
FROM scored_transactions WHERE type IS NOT NULL GROUP BY type
"""


def fraud_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transactions predicted as fraud."""
    return DataFolder(spark, data_dir).scored.filter(is_alert())


FRAUD_FILTER_SQL = "SELECT * FROM scored_transactions WHERE prediction = 1"


def fraud_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predicted frauds by transaction type."""
    return totals.count_frauds_by_type(DataFolder(spark, data_dir).scored)


FRAUD_BY_TYPE_SQL = f"""
SELECT type, count(*) AS fraud_count FROM ({FRAUD_FILTER_SQL}) WHERE type IS NOT NULL GROUP BY type
"""


def daily_fraud_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fraud KPIs by day and type, with subtotals and a grand total."""
    return totals.roll_up_by_day_and_type(DataFolder(spark, data_dir).scored)


DAILY_FRAUD_ROLLUP_SQL = f"""
SELECT ['day_type', 'day', 'type', 'total'][1 + grouping(epoch_day, type)] AS level, epoch_day, type,
       count(*) AS transactions, {sql.FRAUD_METRICS}
FROM (SELECT *, floor(timestamp / 86400)::BIGINT AS epoch_day FROM scored_transactions)
GROUP BY CUBE (epoch_day, type) HAVING count(*) > 0
"""


def hourly_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hour's predicted fraud rate with the preceding 24 hours to detect fraud spikes."""
    return totals.hourly_trend(DataFolder(spark, data_dir).scored)


HOURLY_FRAUD_TREND_SQL = f"""
WITH hours AS (
    SELECT floor(timestamp / 3600)::BIGINT * 3600 AS hour_start, count(*) AS transactions, {sql.FRAUD_METRICS}
    FROM scored_transactions WHERE timestamp IS NOT NULL GROUP BY hour_start)
SELECT *, fraud_rate / nullif(baseline_rate, 0) AS lift
FROM (SELECT * EXCLUDE (fraud_volume),
             (SELECT 100 * sum(fraud_count) / sum(transactions) FROM hours earlier
              WHERE this.hour_start - earlier.hour_start BETWEEN 3600 AND 86400) AS baseline_rate
      FROM hours this)
"""


def probability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of the stored fraud probabilities for each type."""
    return totals.score_histogram(DataFolder(spark, data_dir).scored)


PROBABILITY_HISTOGRAM_SQL = f"""
SELECT type, if(isfinite(p) AND p BETWEEN 0 AND 1, least(floor(20 * p), 19), NULL)::INT AS bin,
       count(*) AS transactions, {sql.FRAUD_COUNT} AS fraud_count
FROM (SELECT *, fraud_probability AS p FROM scored_transactions) GROUP BY type, bin
"""


def latest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent fraud alerts."""
    return alerts.get_latest_alerts(DataFolder(spark, data_dir).scored)


LATEST_ALERTS_SQL = f"""
SELECT row_number() OVER (ORDER BY timestamp DESC, transaction_id DESC, fraud_probability DESC, amount DESC,
                                   type DESC)::INT AS position,
       transaction_id, timestamp, type, amount, fraud_probability
FROM ({FRAUD_FILTER_SQL}) WHERE timestamp IS NOT NULL QUALIFY position <= 20
"""


def daily_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 alerts by fraud probability per day and type, for analyst review."""
    return alerts.build_daily_review_queues(DataFolder(spark, data_dir).scored)


DAILY_REVIEW_QUEUE_SQL = f"""
SELECT floor(timestamp / 86400)::BIGINT AS epoch_day, type,
       row_number() OVER (PARTITION BY epoch_day, type
                          ORDER BY fraud_probability DESC, transaction_id DESC, amount DESC)::INT AS position,
       transaction_id, amount, fraud_probability
FROM ({FRAUD_FILTER_SQL}) WHERE timestamp IS NOT NULL AND NOT isnan(fraud_probability) QUALIFY position <= 20
"""


def alert_budget_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact score cutoffs for alert budgets of 0.1% to 10% of transactions."""
    return alerts.compute_budget_cutoffs(DataFolder(spark, data_dir).scored)


ALERT_BUDGET_CUTOFFS_SQL = """
WITH ranked AS (
    SELECT fraud_probability AS cutoff, row_number() OVER descending AS budget_rows, count(*) OVER descending AS alerts,
           coalesce(sum(amount) FILTER (NOT isnan(amount)) OVER descending, 0) AS alert_volume,
           count(*) OVER () AS total
    FROM scored_transactions WHERE isfinite(fraud_probability) WINDOW descending AS (ORDER BY fraud_probability DESC))
SELECT budget_permille, budget_rows, cutoff, alerts, alert_volume
FROM (SELECT unnest([1, 5, 10, 50, 100]) AS budget_permille)
JOIN ranked ON budget_rows = (total * budget_permille + 999) // 1000
"""
