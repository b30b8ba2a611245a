"""Encode payments as feature vectors: the numeric features followed by the one-hot encoded type."""

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.ml.feature import SQLTransformer, StringIndexerModel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    assert_true,
    coalesce,
    col,
    concat,
    desc,
    expr,
    least,
    lit,
    struct,
    to_json,
)

from txnrisk.functions.constants import constant, lookup_index
from txnrisk.functions.features import balance_errors, is_scorable
from txnrisk.functions.figures import row_count
from txnrisk.model.logistic import TYPE_TERM_SQL, TYPE_PREFIX
from txnrisk.operators.ranking import with_positions
from txnrisk.schemas import FEATURES, MODEL_INPUTS


def count_types(training: DataFrame, *aggregates: Column) -> list[Row]:
    """Collect `transactions` and `aggregates` per `type`, including null: most frequent first, ties by code point.

    Each type becomes a model weight, so the collected list is bounded by the size of the model.
    """
    counts = training.groupBy("type").agg(row_count(), *aggregates).collect()
    return sorted(counts, key=lambda row: (-row.transactions, row.type or ""))


def fit_type_labels(training: DataFrame) -> tuple[str, ...]:
    """Return the non-null types in `count_types` order."""
    return tuple(row.type for row in count_types(training) if row.type is not None)


def type_indexing_stages(labels: Sequence[str]) -> list[Transformer]:
    """Build `encode_type_index` as MLlib stages. MLlib requires a label, so empty `labels` get an unused placeholder."""
    terms = [TYPE_PREFIX + label for label in labels or [""]]
    indexer = StringIndexerModel.from_labels(
        terms, "type_term", "type_index", handleInvalid="keep"
    )
    return [SQLTransformer(statement=TYPE_TERM_SQL), indexer]


def encode_type_index(labels: Sequence[str]) -> Column:
    """Return the zero-based index of the row's type in `labels`. Null and unknown types map to `len(labels)`."""
    return coalesce(
        lookup_index(labels, "string", col("type")), lit(len(labels))
    ).alias("type_index")


def type_indicators(labels: Sequence[str]) -> Column:
    """One-hot encode `type_index` with one element per label. An unknown type is encoded as all zeros."""
    zeros = [0.0] * len(labels)
    padded_one_hot = constant([*zeros, 1.0, *zeros], "array<double>")
    return F.slice(
        padded_one_hot, len(labels) + 1 - col("type_index"), len(labels)
    ).alias("type_indicators")


def encode(
    payments: DataFrame, labels: Sequence[str], *, fail_on_unscorable: bool = False
) -> DataFrame:
    """Add the balance errors, `type_index` and the `features` array to the scorable rows.

    Other rows are dropped (see `unscorable`), or fail the job if `fail_on_unscorable` is set.
    """
    predicate = is_scorable()
    if fail_on_unscorable:
        error_message = concat(
            lit("unscorable payment: "), to_json(struct(*MODEL_INPUTS))
        )
        predicate = assert_true(predicate, error_message).isNull()
    numeric_features = array(*[col(feature).cast("double") for feature in FEATURES])
    return (
        payments.filter(predicate)
        .withColumns({**balance_errors(), "type_index": encode_type_index(labels)})
        .withColumn("features", concat(numeric_features, type_indicators(labels)))
    )


def unscorable(payments: DataFrame) -> DataFrame:
    """Return the rows that `encode` drops."""
    return payments.filter(~is_scorable())


def compare_type_vocabularies(training: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return every type in either table, with its row count in each and the `type_index` assigned in training."""
    combined = training.selectExpr("type", "true AS trains").union(
        ledger.selectExpr("type", "false AS trains")
    )
    counts = combined.groupBy("type").agg(
        expr("count_if(trains) AS training_rows"),
        expr("count_if(NOT trains) AS ledger_rows"),
    )
    is_known = expr("type IS NOT NULL AND training_rows > 0")
    ranked = with_positions(counts, [~is_known, desc("training_rows"), asc("type")])
    index = least(col("position") - 1, lit(ranked.filter(is_known).count())).cast("int")
    return ranked.select(
        "type", index.alias("type_index"), "training_rows", "ledger_rows"
    )
