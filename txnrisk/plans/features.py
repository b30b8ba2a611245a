"""Derive, describe and encode the model's features."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.functions.features import balance_errors, numeric_label
from txnrisk.ledger.profile import describe_features, summarize_balance_errors
from txnrisk.model import encoding
from txnrisk.plans import shared_sql as sql
from txnrisk.runtime import scratch_path, write_and_read
from txnrisk.schemas import FEATURES
from txnrisk.sources.data_folder import DataFolder

_TYPE_LABELS_SQL = """(
    SELECT coalesce(list(type ORDER BY transactions DESC, type), [])
    FROM (SELECT type, count(*) AS transactions FROM training_transactions GROUP BY type))"""

_INDEXED_LEDGER_SQL = f"""(
    SELECT *, coalesce(list_position(labels, type) - 1, len(labels))::INT AS type_index,
           [(place = type_index)::DOUBLE FOR place IN range(len(labels))] AS type_indicators
    FROM (SELECT *, {sql.BALANCE_ERRORS}, {_TYPE_LABELS_SQL} AS labels FROM raw_transactions))"""


def balance_error_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the two balance error features and the numeric label for every ledger row."""
    derived_columns = {**balance_errors(), "label": numeric_label()}
    return (
        DataFolder(spark, data_dir)
        .ledger.withColumns(derived_columns)
        .select("row_id", *derived_columns)
    )


BALANCE_ERROR_FEATURES_SQL = f"SELECT row_id, {sql.BALANCE_ERRORS}, isFraud::DOUBLE AS label FROM raw_transactions"


def balance_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sender and recipient balance mismatches by type and label."""
    return summarize_balance_errors(DataFolder(spark, data_dir).ledger)


BALANCE_ERROR_SUMMARY_SQL = f"""
SELECT type, isFraud, count(*) AS transactions,
       count(*) FILTER (abs(errorBalanceOrig) > 0.005) AS sender_mismatches,
       count(*) FILTER (abs(errorBalanceDest) > 0.005) AS recipient_mismatches,
       avg(abs(errorBalanceOrig)) AS mean_sender_error, avg(abs(errorBalanceDest)) AS mean_recipient_error
FROM (SELECT *, {sql.BALANCE_ERRORS} FROM raw_transactions WHERE {sql.IS_SCORABLE}) GROUP BY type, isFraud
"""


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's range, mean, standard deviation and correlation with the fraud label."""
    return describe_features(DataFolder(spark, data_dir).ledger)


FEATURE_STATISTICS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS feature, count(*) AS transactions, min({name})::DOUBLE AS minimum,
               max({name})::DOUBLE AS maximum, avg({name}) AS mean, stddev_samp({name}) AS stddev,
               nullif(corr({name}, isFraud), 'NaN') AS label_correlation
        FROM (SELECT *, {sql.BALANCE_ERRORS} FROM {sql.LABELLED_LEDGER})"""
    for name in FEATURES
)


def type_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each type's fitted index and row counts, to identify ledger types unseen in training."""
    data = DataFolder(spark, data_dir)
    return encoding.compare_type_vocabularies(data.training, data.ledger)


TYPE_INDEX_SQL = f"""
SELECT type, coalesce(list_position({_TYPE_LABELS_SQL}, type) - 1, len({_TYPE_LABELS_SQL}))::INT AS type_index,
       count(*) FILTER (trains) AS training_rows, count(*) FILTER (NOT trains) AS ledger_rows
FROM (SELECT type, true AS trains FROM training_transactions UNION ALL SELECT type, false FROM raw_transactions)
GROUP BY type
"""


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index and one-hot encode each ledger row's type using the vocabulary fitted on the training set."""
    data = DataFolder(spark, data_dir)
    type_labels = encoding.fit_type_labels(data.training)
    indexed_df = data.ledger.select(
        "row_id", "type", encoding.encode_type_index(type_labels)
    )
    return indexed_df.select("*", encoding.type_indicators(type_labels))


ONE_HOT_SQL = (
    f"SELECT row_id, type, type_index, type_indicators FROM {_INDEXED_LEDGER_SQL}"
)


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ledger feature vectors using the training set's type encoding, and quarantine unscorable rows."""
    data = DataFolder(spark, data_dir)
    write_and_read(
        encoding.unscorable(data.ledger),
        scratch_path(spark, "unscorable"),
        "unscorable-rows",
    )
    encoded_df = encoding.encode(data.ledger, encoding.fit_type_labels(data.training))
    return encoded_df.select("row_id", "type_index", "features")


FEATURE_VECTORS_SQL = f"""
SELECT row_id, type_index, [{sql.FEATURES}]::DOUBLE[] || type_indicators AS features
FROM {_INDEXED_LEDGER_SQL} WHERE {sql.IS_SCORABLE}
"""
