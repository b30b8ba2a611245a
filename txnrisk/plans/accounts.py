"""Queries that detect suspicious accounts and payments in the ledger without a trained model."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.ledger import accounts, anomalies, estimates, trails
from txnrisk.plans import shared_sql as sql
from txnrisk.sources.data_folder import DataFolder


def recipient_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment with its recipient's activity over the previous 24 steps."""
    payments = accounts.with_recipient_history(
        DataFolder(spark, data_dir).ledger, "row_id"
    )
    return payments.select("row_id", "prior_count", "prior_amount", "steps_since_last")


RECIPIENT_VELOCITY_SQL = """
WITH received AS (
    SELECT nameDest, step::BIGINT AS hour, count(*) AS payments, sum(amount) FILTER (isfinite(amount)) AS total
    FROM raw_transactions GROUP BY ALL)
SELECT row_id, coalesce(sum(payments) FILTER (step - hour <= 24), 0)::BIGINT AS prior_count,
       coalesce(sum(total) FILTER (step - hour <= 24), 0) AS prior_amount, min(step - hour) AS steps_since_last
FROM raw_transactions p LEFT JOIN received r ON r.nameDest = p.nameDest AND hour < step
WHERE p.nameDest IS NOT NULL AND step IS NOT NULL GROUP BY row_id
"""


def pass_through_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible money mules: accounts whose outflow roughly matched their inflow on at least one day."""
    return accounts.find_pass_through_accounts(DataFolder(spark, data_dir).ledger)


PASS_THROUGH_ACCOUNTS_SQL = """
WITH payments AS (
    SELECT *, floor((step::BIGINT - 1) / 24) AS day FROM raw_transactions
    WHERE isfinite(amount) AND amount > 0 AND step IS NOT NULL AND nameOrig != nameDest),
days AS (
    SELECT *, abs(sent - received) <= 0.1 * received AS passes_on
    FROM (SELECT nameOrig AS account, day, sum(amount) AS sent FROM payments GROUP BY ALL)
    FULL JOIN (SELECT nameDest AS account, day, sum(amount) AS received, count(*) FILTER (isFraud = 1) AS frauds
               FROM payments GROUP BY ALL) USING (account, day))
SELECT account, count(*) AS active_days, count(*) FILTER (passes_on) AS pass_through_days,
       sum(received) FILTER (passes_on) AS passed_amount, sum(frauds) FILTER (passes_on)::BIGINT AS frauds_received
FROM days GROUP BY account HAVING pass_through_days > 0
"""


def transfer_money_trails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each transfer's funds through subsequent payments to their final recipient."""
    return trails.trace_transfers(DataFolder(spark, data_dir).ledger)


TRANSFER_MONEY_TRAILS_SQL = """
WITH RECURSIVE
    moves AS (
        SELECT * FROM raw_transactions
        WHERE type IN ('TRANSFER', 'CASH_OUT') AND step IS NOT NULL AND nameOrig IS NOT NULL AND nameDest IS NOT NULL
              AND isfinite(amount) AND amount > 0),
    successors AS (
        SELECT t.row_id AS passed, arg_min(n.row_id, (n.step, n.row_id)) AS successor
        FROM moves t JOIN moves n ON n.nameOrig = t.nameDest
        WHERE t.type = 'TRANSFER' AND (n.step, n.row_id) > (t.step, t.row_id) AND n.step::BIGINT - t.step <= 24
              AND n.amount BETWEEN 0.9::DOUBLE * t.amount AND t.amount
        GROUP BY passed),
    trails(start, payments, reached) AS (
        SELECT row_id, 1::BIGINT, row_id FROM moves WHERE type = 'TRANSFER'
        UNION ALL SELECT start, payments + 1, successor FROM trails JOIN successors ON passed = reached)
SELECT start AS row_id, payments, reached AS last_row_id, z.nameDest AS last_recipient, z.amount AS last_amount,
       z.step::BIGINT - a.step AS steps_elapsed, z.type = 'CASH_OUT' AS cashed_out
FROM trails JOIN moves a ON a.row_id = start JOIN moves z ON z.row_id = reached
QUALIFY payments = max(payments) OVER (PARTITION BY start)
"""


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into fraud rings, the connected components of the graph of fraudulent payments."""
    return accounts.find_fraud_rings(DataFolder(spark, data_dir).ledger)


FRAUD_RINGS_SQL = """
WITH RECURSIVE
    links AS (SELECT * FROM raw_transactions WHERE isFraud = 1 AND nameOrig IS NOT NULL AND nameDest IS NOT NULL),
    neighbours(one, other) AS (SELECT nameOrig, nameDest FROM links UNION SELECT nameDest, nameOrig FROM links),
    reached(account, origin) AS (
        SELECT one, one FROM neighbours
        UNION SELECT other, origin FROM reached JOIN neighbours ON one = account WHERE origin < other),
    members AS (SELECT account, min(origin) AS ring FROM reached GROUP BY account)
SELECT account, ring, count(*) OVER (PARTITION BY ring) AS ring_accounts,
       sum((SELECT count(*) FROM links WHERE nameOrig = account)) OVER (PARTITION BY ring)::BIGINT AS ring_transactions
FROM members
"""


def account_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account by propagating risk from known fraud through the payment graph."""
    return accounts.propagate_risk(DataFolder(spark, data_dir).ledger)


ACCOUNT_RISK_PROPAGATION_SQL = """
WITH RECURSIVE
    flows AS (
        SELECT nameOrig, nameDest, isFraud, amount / sum(amount) OVER (PARTITION BY nameOrig) AS share
        FROM raw_transactions WHERE nameOrig IS NOT NULL AND nameDest IS NOT NULL AND isfinite(amount) AND amount > 0),
    bases AS (
        SELECT account, account IN (SELECT nameDest FROM flows WHERE isFraud = 1) AS known_fraud
        FROM (SELECT nameOrig AS account FROM flows UNION SELECT nameDest FROM flows)),
    starts AS (SELECT *, if(known_fraud, 1 / count(*) FILTER (known_fraud) OVER (), 0) AS base FROM bases),
    risks(iteration, account, known_fraud, base, risk) AS (
        SELECT 0, account, known_fraud, base, base FROM starts
        UNION ALL
        SELECT iteration + 1, account, known_fraud, base, 0.15 * base + 0.85 * coalesce(inflow, 0)
        FROM risks LEFT JOIN (SELECT nameDest, sum(risk * share) AS inflow
                              FROM risks JOIN flows ON nameOrig = account GROUP BY nameDest) ON nameDest = account
        WHERE iteration < 10)
SELECT account, known_fraud, risk FROM risks WHERE iteration = 10
"""


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's anomaly score relative to its type, and its most anomalous feature."""
    scores = anomalies.score_anomalies(DataFolder(spark, data_dir).ledger, "row_id")
    return scores.select("row_id", "type", "amount", "anomaly_score", "rarest_trait")


_MOVEMENT_SQL = """concat(CASE WHEN abs({1} - {0}) <= 0.005 THEN 'stays'
    WHEN abs({1} - {0} + amount) <= 0.005 THEN 'debited' WHEN abs({1} - {0} - amount) <= 0.005 THEN 'credited'
    WHEN {1} < {0} THEN 'falls' ELSE 'rises' END, {1} = 0)"""

TRANSACTION_ANOMALY_SCORES_SQL = f"""
WITH traits AS (
    UNPIVOT (SELECT row_id, type, (sign(amount) * floor(log2(1 + abs(amount))))::INT::VARCHAR AS size,
                    {_MOVEMENT_SQL.format("oldbalanceOrg", "newbalanceOrig")} AS sender_balance,
                    {_MOVEMENT_SQL.format("oldbalanceDest", "newbalanceDest")} AS recipient_balance,
                    ((step % 24 + 24) % 24)::VARCHAR AS hour_of_day
             FROM raw_transactions WHERE {sql.IS_SCORABLE})
    ON {", ".join(anomalies.ANOMALY_FEATURES)} INTO NAME trait VALUE kind),
surprises AS (
    SELECT row_id, trait,
           count(*) OVER (PARTITION BY trait, kind) / count(*) OVER (PARTITION BY trait) AS overall_share,
           -ln((count(*) OVER (PARTITION BY trait, type, kind) + {anomalies.PRIOR_PAYMENTS} * overall_share)
               / (count(*) OVER (PARTITION BY trait, type) + {anomalies.PRIOR_PAYMENTS})) AS surprise
    FROM traits)
SELECT row_id, type, amount, sum(surprise) AS anomaly_score,
       first(trait ORDER BY surprise DESC, list_position({list(anomalies.ANOMALY_FEATURES)}, trait)) AS rarest_trait
FROM raw_transactions LEFT JOIN surprises USING (row_id) GROUP BY row_id, type, amount
"""


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles by type and label."""
    return estimates.estimate_amount_quantiles(DataFolder(spark, data_dir).ledger)


def approx_distinct_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct senders and recipients per day and overall."""
    return estimates.estimate_active_accounts(DataFolder(spark, data_dir).ledger)


def approx_heavy_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts that receive at least 0.2% of all payments, with estimated counts."""
    return estimates.estimate_heavy_recipients(DataFolder(spark, data_dir).ledger)
