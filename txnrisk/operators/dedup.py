"""Deduplicate rows by key.

Both operators use aggregation, so each task reduces its duplicates to one row per key before the shuffle.
Keys are compared by value with null-safe equality.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, xxhash64

from txnrisk.functions.numbers import is_floating, quoted


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key in ascending `order_by` order. Null sorts first and NaN sorts last."""
    return _deduplicate(df, keys, order_by, F.min)


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the last row per key in ascending `order_by` order. Null sorts first and NaN sorts last."""
    return _deduplicate(df, keys, order_by, F.max)


def _deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[..., Column],
) -> DataFrame:
    # Grouping normalises -0.0 to 0.0, so only non-floating-point keys are guaranteed to keep their original values.
    exact_keys = {
        field.name
        for field in df.schema
        if field.name in keys and not is_floating(field)
    }
    value_cols = [
        *order_by,
        *(name for name in df.columns if name not in {*order_by, *exact_keys}),
    ]
    # Spark sorts by the grouping columns here, and a leading hash short-circuits nearly every comparison. Skip the
    # hash for a single key so that the result stays partitioned and sorted for a join on that key.
    group_cols = [xxhash64(*keys), *keys] if len(keys) > 1 else keys
    deduped = df.groupBy(*group_cols).agg(
        agg_fn(struct(*map(quoted, value_cols))).alias("_kept")
    )
    return deduped.selectExpr(
        *[
            f"_kept.{quoted(name)}" if name in value_cols else quoted(name)
            for name in df.columns
        ]
    )
