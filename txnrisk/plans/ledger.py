"""Profile, clean, balance and split the raw ledger."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.ledger import balancing, cleaning, profile
from txnrisk.operators.dedup import keep_first
from txnrisk.operators.ranking import frequency_ranking
from txnrisk.operators.sampling import split_train_test
from txnrisk.plans import shared_sql as sql
from txnrisk.schemas import LABEL_COLUMN, LEDGER_SCHEMA, PAYMENT_KEY
from txnrisk.sources.data_folder import DataFolder


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger's row count, column count and column names."""
    return profile.shape(DataFolder(spark, data_dir).ledger.drop("row_id"))


TABLE_SHAPE_SQL = f"""
SELECT count(*) AS row_count, {len(LEDGER_SCHEMA)} AS column_count, {LEDGER_SCHEMA.names} AS column_names FROM raw_transactions
"""


def profile_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger's shape and the missing value count for each column."""
    return profile.profile_columns(DataFolder(spark, data_dir).ledger.drop("row_id"))


PROFILE_TRANSACTIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {position} AS position, count(*) AS row_count, {len(LEDGER_SCHEMA)} AS column_count,
               count(*) FILTER ({sql.missing(name)}) AS missing_count FROM raw_transactions"""
    for position, name in enumerate(LEDGER_SCHEMA.names, 1)
)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ledger's label distribution to show class imbalance."""
    return frequency_ranking(DataFolder(spark, data_dir).ledger, LABEL_COLUMN)


CLASS_DISTRIBUTION_SQL = """
SELECT isFraud, count(*) AS transactions, count(*) / sum(count(*)) OVER () AS share,
       row_number() OVER (ORDER BY count(*) DESC, isFraud)::INT AS position
FROM raw_transactions WHERE isFraud IS NOT NULL GROUP BY isFraud
"""


def drop_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop ledger rows with missing values (the first cleaning step only)."""
    return cleaning.drop_incomplete(DataFolder(spark, data_dir).ledger)


DROP_NULLS_SQL = f"SELECT * FROM raw_transactions WHERE {sql.IS_COMPLETE}"


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by payment key, keeping the first row even if incomplete (the second cleaning step only)."""
    return keep_first(DataFolder(spark, data_dir).ledger, PAYMENT_KEY, ["row_id"])


DEDUP_KEEP_FIRST_SQL = f"""
SELECT * FROM raw_transactions WHERE row_id IN (SELECT min(row_id) FROM raw_transactions GROUP BY {sql.PAYMENT_KEY})
"""


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop incomplete ledger rows, then deduplicate by payment key, keeping the first row."""
    return cleaning.clean(DataFolder(spark, data_dir).ledger, "row_id")


CLEAN_TRANSACTIONS_SQL = f"SELECT * FROM {sql.cleaned('raw_transactions', 'row_id')}"


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of rows removed by each cleaning step and the size of the balanced training set."""
    return cleaning.audit_cleaning(DataFolder(spark, data_dir).ledger, "row_id")


CLEANING_AUDIT_SQL = f"""
SELECT rows_read, rows_read - complete AS incomplete_removed, complete - rows_kept AS duplicates_removed,
       rows_kept, frauds, legitimate, frauds * 3 // 2 AS majority_target,
       frauds > 0 AND legitimate >= frauds * 3 // 2 AS can_balance
FROM (SELECT (SELECT count(*) FROM raw_transactions) AS rows_read,
             (SELECT count(*) FROM ({DROP_NULLS_SQL})) AS complete, count(*) AS rows_kept,
             count(*) FILTER (isFraud = 1) AS frauds, count(*) FILTER (isFraud = 0) AS legitimate
      FROM ({CLEAN_TRANSACTIONS_SQL}))
"""


def duplicate_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates with conflicting labels, where keeping the first row determines the training label."""
    return cleaning.find_label_conflicts(DataFolder(spark, data_dir).ledger, "row_id")


DUPLICATE_LABEL_CONFLICTS_SQL = f"""
SELECT min(row_id) AS kept_row_id, step, type, amount, arg_min(isFraud, row_id) AS kept_label, count(*) AS copies,
       count(*) FILTER (isFraud = 1) AS fraud_copies, count(DISTINCT nameDest) AS recipients
FROM ({DROP_NULLS_SQL}) GROUP BY {sql.PAYMENT_KEY} HAVING count(DISTINCT isFraud) > 1
"""


def majority_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw ledger's class counts and the target majority class size for undersampling."""
    return balancing.count_classes(DataFolder(spark, data_dir).ledger)


MAJORITY_TARGET_SQL = """
SELECT count(*) AS transactions, count(*) FILTER (isFraud = 1) AS frauds, count(*) FILTER (isFraud = 0) AS legitimate,
       frauds * 3 // 2 AS majority_target, frauds > 0 AND legitimate >= majority_target AS can_balance
FROM raw_transactions
"""


def undersample_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undersample the raw ledger, keeping all fraud rows and exactly 1.5 times as many legitimate rows."""
    balanced_df, _ = balancing.balance(DataFolder(spark, data_dir).ledger, "row_id")
    return balanced_df


def label_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder the ledger columns to match the training set schema, with the label last."""
    return balancing.move_label_last(DataFolder(spark, data_dir).ledger)


LABEL_LAST_SQL = f"SELECT row_id, {sql.TRAINING_COLUMNS} FROM raw_transactions"


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ledger rows to 'train' and 'test' in a deterministic 80/20 split."""
    return split_train_test(
        DataFolder(spark, data_dir).ledger.select("row_id", LABEL_COLUMN), ["row_id"]
    )
