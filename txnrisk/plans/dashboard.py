"""Dashboard queries: a snapshot of the scored table and the panels derived from it."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.jobs.report import report
from txnrisk.plans import shared_sql as sql
from txnrisk.reports.dashboard import Dashboard, take_snapshot
from txnrisk.runtime import scratch_path
from txnrisk.schemas import SCORED_SCHEMA
from txnrisk.sources.data_folder import DataFolder


def report_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5,000 scored rows with the highest transaction IDs."""
    return take_snapshot(DataFolder(spark, data_dir).scored)


REPORT_SNAPSHOT_SQL = f"""
SELECT row_number() OVER (ORDER BY {", ".join(f"{name} DESC NULLS FIRST" for name in SCORED_SCHEMA.names)})::INT AS position, *
FROM scored_transactions QUALIFY position <= 5000
"""


def snapshot_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four dashboard KPIs over the snapshot."""
    return Dashboard(report_snapshot(spark, data_dir)).kpis()


SNAPSHOT_KPIS_SQL = f"SELECT count(*) AS total_transactions, {sql.FRAUD_METRICS} FROM ({REPORT_SNAPSHOT_SQL})"


def probability_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 500 data points for the dashboard's fraud probability chart."""
    return Dashboard(report_snapshot(spark, data_dir)).series()


PROBABILITY_SERIES_SQL = f"""
SELECT row_number() OVER (ORDER BY transaction_id IS NULL, snapshot.position)::INT AS position,
       transaction_id, fraud_probability, prediction, amount, type
FROM ({REPORT_SNAPSHOT_SQL}) snapshot ORDER BY 1 LIMIT 500
"""


def top_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot's top 20 predicted frauds by fraud probability."""
    return Dashboard(report_snapshot(spark, data_dir)).alerts()


TOP_ALERTS_SQL = f"""
SELECT row_number() OVER (ORDER BY isnan(fraud_probability), fraud_probability DESC,
                                   snapshot.position)::INT AS position,
       transaction_id, type, amount, fraud_probability
FROM ({REPORT_SNAPSHOT_SQL}) snapshot WHERE prediction = 1 ORDER BY 1 LIMIT 20
"""


def raw_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 rows of the snapshot."""
    return Dashboard(report_snapshot(spark, data_dir)).preview()


RAW_PREVIEW_SQL = f"SELECT * FROM ({REPORT_SNAPSHOT_SQL}) WHERE position <= 100"


def dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all dashboard panels from a single snapshot and return each panel's items and values."""
    panels = report(
        spark, DataFolder(spark, data_dir).scored_path, scratch_path(spark, "report")
    )
    return panels.select("panel", "position", "item", "figure")


DASHBOARD_REPORT_SQL = f"""
WITH typed AS (SELECT * FROM ({REPORT_SNAPSHOT_SQL}) WHERE type IS NOT NULL)
SELECT 'kpi' AS panel, unnest([1, 2, 3, 4]) AS position,
       unnest(['total_transactions', 'fraud_count', 'fraud_rate', 'fraud_volume']) AS item,
       unnest([total_transactions, fraud_count, fraud_rate, fraud_volume]) AS figure
FROM ({SNAPSHOT_KPIS_SQL})
UNION ALL SELECT 'types', row_number() OVER (ORDER BY count(*) DESC, type)::INT, type, count(*) FROM typed GROUP BY type
UNION ALL SELECT 'fraud_types', row_number() OVER (ORDER BY type)::INT, type, count(*)
          FROM typed WHERE prediction = 1 GROUP BY type
UNION ALL SELECT 'series', position, transaction_id, fraud_probability FROM ({PROBABILITY_SERIES_SQL})
UNION ALL SELECT 'alerts', position, transaction_id, fraud_probability FROM ({TOP_ALERTS_SQL})
UNION ALL SELECT 'preview', position, transaction_id, amount FROM ({RAW_PREVIEW_SQL})
"""
