"""Shared helpers for reading document text and adding operator results to the original columns."""

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    expr,
    length,
    lit,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

from txnrisk.operators.ranking import with_positions
from txnrisk.operators.skew import MAX_BROADCAST_BYTES, lookup_join
from txnrisk.runtime import materialize, distribute_package

# ASCII whitespace, for use in a regex character class. Matches the default delimiters of `bytes.split`.
WHITE_SPACE = r"\x20\x09-\x0D"

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "4m"


def configure_workers(spark: SparkSession) -> None:
    """Distribute the package to executors and set a small Arrow batch size, unless one is already configured.

    Each task holds several batches off-heap, and Spark's default lets text batches grow to 64 MB.
    """
    distribute_package(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_SIZE)


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def row_key() -> Column:
    """Build a join key shared only by duplicate rows, even with null or reused ids. It sorts by id, nulls last."""
    doc_id = col("doc_id")
    return struct(
        doc_id.isNull().alias("no_id"),
        doc_id,
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def map_text_batches(
    spark: SparkSession,
    func: Callable[[Iterator[bytes]], Sequence],
    return_type: str,
    column: str = "text",
) -> Column:
    """Apply `func` to each Arrow batch of UTF-8 texts. It must return one value of `return_type` per text."""
    configure_workers(spark)
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    @arrow_udf(data_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array(func(text.as_py() for text in texts), arrow_type)

    return process_batch(text_or_empty(column).cast("binary"))


def map_texts(
    spark: SparkSession,
    func: Callable[[bytes], Any],
    return_type: str,
    column: str = "text",
) -> Column:
    """Apply `func` to each UTF-8 text individually, using `map_text_batches`."""
    return map_text_batches(
        spark, lambda texts: list(map(func, texts)), return_type, column
    )


def pack_documents(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest all input columns in a `doc` struct and add `extra_columns` alongside it, avoiding name collisions."""
    return docs.select(
        struct("*").alias("doc"),
        *[column.alias(name) for name, column in extra_columns.items()]
    )


def join_by_row_key(
    packed_df: DataFrame, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join a materialized lookup on `key`, a `row_key`. Documents are shuffled only if it is too large to broadcast."""
    return lookup_join(packed_df, lookup_df, ["key"], None, how, MAX_BROADCAST_BYTES)


def unpack_documents(packed_df: DataFrame, **results: Column) -> DataFrame:
    """Reverse `pack_documents`. Each result overwrites the document column of the same name, or is appended."""
    columns = {
        name.lower(): col("doc")[name].alias(name)
        for name in packed_df.schema["doc"].dataType.names
    }
    columns.update({name: result.alias(name) for name, result in results.items()})
    return packed_df.select(*columns.values())


def unpack_with_text(
    packed_df: DataFrame, new_text: Column, **results: Column
) -> DataFrame:
    """Unpack documents, updating `text` (and `n_chars`, if present) wherever `new_text` is not null."""
    updates = {"text": coalesce("new_text", "doc.text")}
    if "n_chars" in packed_df.schema["doc"].dataType.names:
        updates["n_chars"] = coalesce(length("new_text"), "doc.n_chars")
    return unpack_documents(
        packed_df.withColumn("new_text", new_text), **updates, **results
    )


def with_group_row_number(
    df: DataFrame, group_col: str, order: Sequence[Column]
) -> DataFrame:
    """Add `number`, a zero-based row number within each non-null group. Large groups are spread across tasks."""
    ranked_df = with_positions(df, [col(group_col), *order])
    offsets_df = materialize(
        ranked_df.groupBy(group_col).agg(F.min("position").alias("first")), "firsts"
    )
    numbered_df = lookup_join(
        ranked_df, offsets_df, [group_col], "position"
    ).withColumn("number", expr("position - first"))
    return numbered_df.drop("position", "first")


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each `[start, end)` span of `text`, measured in code points, with `replacement`.

    Spans may be unsorted, and overlapping spans are merged. Runs in time linear in the text length.
    """
    segment_starts = array_prepend(sort_array(spans["end"]), 0)
    segment_ends = array_append(sort_array(spans["start"]), length(text))

    def rebuild_text(characters: Column) -> Column:
        def extract_segment(start: Column, end: Column) -> Column:
            return when(
                start <= end,
                array_join(F.slice(characters, start + 1, end - start), ""),
            )

        return array_join(
            zip_with(segment_starts, segment_ends, extract_segment), replacement
        )

    # Passing the characters as a lambda argument splits the text once, not once per span.
    return transform(array(split(text, "")), rebuild_text)[0]
