"""Embed small Python values, such as model weights, in a query plan as literals."""

import json
import zlib
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    crc32,
    from_json,
    get,
    inline,
    lit,
    nullif,
)
from pyspark.sql.types import ArrayType, DataType, StructType

# Lists up to this length use a linear search. Longer lists are hashed into buckets of about this size.
_MAX_LINEAR_SEARCH_VALUES = 16


def constant(value: list | dict, data_type: DataType | str) -> Column:
    """Return a nested list or dictionary as one typed literal, constant-folded before any row is read.

    Avoid map types: map literals never compare equal, which prevents exchange reuse across plan branches.
    """
    return from_json(lit(json.dumps(value)), data_type)


def lookup_index(
    values: Iterable[str | int], element_type: str, value: Column
) -> Column:
    """Return the zero-based index of `value` in a list of strings or integers, or null if it is null or not found.

    The lookup cost per row does not grow with the list.
    """
    values = list(values)
    if len(values) <= _MAX_LINEAR_SEARCH_VALUES:
        return _linear_search(constant(values, f"array<{element_type}>"), value)
    indices_by_bucket = [
        [] for _ in range(len(values) // _MAX_LINEAR_SEARCH_VALUES + 1)
    ]
    for index, element in enumerate(values):
        indices_by_bucket[
            zlib.crc32(str(element).encode()) % len(indices_by_bucket)
        ].append(index)
    bucket = (crc32(value.cast("string")) % len(indices_by_bucket)).cast("int")
    values_by_bucket = constant(
        [[values[index] for index in indices] for indices in indices_by_bucket],
        f"array<array<{element_type}>>",
    )
    return get(
        get(constant(indices_by_bucket, "array<array<int>>"), bucket),
        _linear_search(get(values_by_bucket, bucket), value),
    )


def _linear_search(values: Column, value: Column) -> Column:
    return nullif(array_position(values, value), lit(0)).cast("int") - 1


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from literal rows, so it can be read without a Python worker."""
    return spark.range(1, numPartitions=1).select(
        inline(constant(list(rows), ArrayType(schema)))
    )
