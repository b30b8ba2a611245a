"""Top-N queries and frequency rankings."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    get,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from txnrisk.functions.constants import constant
from txnrisk.functions.figures import row_count
from txnrisk.runtime import materialize, get_shuffle_partitions

# Maximum number of candidate rows a task should receive when merging partial top-N results.
MAX_MERGED_ROWS = 2_000_000

# monotonically_increasing_id() stores the row index within a partition in these low bits, below the partition ID.
_ROW_BITS = 33


def top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """Return the first `n` rows in the given order without shuffling the full table.

    Each task computes a partial top-N. If the session has too many shuffle partitions for one task to merge
    the partial results, they are merged with a tree reduction.
    """
    num_partitions = get_shuffle_partitions(df)
    fan_in = max(2, MAX_MERGED_ROWS // max(1, n))
    while num_partitions > fan_in:
        df = _top_n_per_partition(
            _top_n_per_partition(df, order, n).repartition(num_partitions), order, n
        )
        num_partitions = math.ceil(num_partitions / fan_in)
    return df.coalesce(fan_in).orderBy(*order).limit(n)


def _top_n_per_partition(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    indexed_df = df.sortWithinPartitions(*order).withColumn(
        "_place", monotonically_increasing_id() % 2**_ROW_BITS
    )
    return indexed_df.filter(col("_place") < n).drop("_place")


def rank_top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """Return `top_n` with a 1-based `position` as the first column. Duplicate rows get distinct positions."""
    position = row_number().over(Window.orderBy(*order))
    return top_n(df, order, n).select(position.alias("position"), "*")


def rank_top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with their `position`.

    Spark pushes limits of up to 1,000 below the shuffle, so large groups do not cause skew.
    """
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("position", position).filter(col("position") <= n)


def with_positions(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add `position`, a global 1-based row number. Uses a range-partitioned sort and collects only partition sizes."""
    sorted_df = materialize(
        df.orderBy(*order).withColumn("position", monotonically_increasing_id()),
        "positions",
    )
    partition_id = shiftright("position", _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate((sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1)
    )
    offset = get(constant(offsets, "array<bigint>"), partition_id)
    return sorted_df.withColumn("position", offset + col("position") % 2**_ROW_BITS)


def frequency_ranking(df: DataFrame, category_col: str) -> DataFrame:
    """Return each non-null category's count, share and position, ranked by descending count and then by category."""
    counts = (
        df.filter(col(category_col).isNotNull()).groupBy(category_col).agg(row_count())
    )
    ranked_df = with_positions(counts, [desc("transactions"), asc(category_col)])
    share = col("transactions") / ranked_df.agg(F.sum("transactions")).scalar()
    return ranked_df.select(
        category_col, "transactions", share.alias("share"), col("position").cast("int")
    )
