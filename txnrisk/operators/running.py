"""Running totals over orders that are too long for one task."""

import math
from collections.abc import Iterable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from txnrisk.operators.sketches import sampled_quantiles
from txnrisk.runtime import get_shuffle_partitions

# Blocks go to tasks by their hash, so it takes many per task to even out the load.
_BLOCKS_PER_TASK = 16
_MAX_BLOCKS = 65_536
_SAMPLED_ROWS_PER_BLOCK = 50


def bucket_bounds(points: Iterable[float]) -> list[float]:
    """Bounds for a `Bucketizer` that cut the whole number line at the given points, or else at 0."""
    return [
        -math.inf,
        *(sorted({point + 0.0 for point in points if math.isfinite(point)}) or [0.0]),
        math.inf,
    ]


def with_range_blocks(df: DataFrame, column: str) -> DataFrame:
    """Add `block`, which never falls as the numeric `column` rises and cuts the rows into even parts."""
    blocks = min(_BLOCKS_PER_TASK * get_shuffle_partitions(df), _MAX_BLOCKS)
    fractions = [i / blocks for i in range(1, blocks)]
    (cuts,) = sampled_quantiles(
        df, [column], fractions, _SAMPLED_ROWS_PER_BLOCK * blocks, 0.25 / blocks
    )
    bucketizer = Bucketizer(
        splits=bucket_bounds(cuts),
        inputCol="_point",
        outputCol="block",
        handleInvalid="keep",
    )
    # Adding zero turns -0.0 into 0.0, which keeps equal values in one block.
    placed = bucketizer.transform(df.withColumn("_point", col(column) + 0.0))
    return placed.drop("_point").withColumn("block", col("block").cast("int"))


def running_totals(
    df: DataFrame, groups: Sequence[str], order: str, measures: Sequence[str]
) -> DataFrame:
    """Per measure, add `<measure>_through`, its sum up to this row, and `<measure>_total` for the group.

    `order` must be unique within a group, groups must not be null, and `df` needs a whole number `block` that
    cuts the order into consecutive ranges. Each block is summed on its own and then shifted by the sums of the
    blocks before it, so only one row per block passes through a window over the whole group.
    """
    keys = [*groups, "block"]
    # Both branches below share this shuffle only if they ask the same of it. So both read `order`, and `block` is
    # declared to be filled, or else the join would add a filter for that to one of them.
    blocks = df.select(
        *groups, coalesce("block", lit(0)).alias("block"), order, *measures
    ).repartition(*keys)

    in_group = Window.partitionBy(*groups).orderBy("block", "_start")
    earlier = in_group.rowsBetween(Window.unboundedPreceding, -1)
    whole = in_group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sums = blocks.groupBy(*keys).agg(
        F.min(order).alias("_start"), *[F.sum(m).alias(m) for m in measures]
    )
    offsets = sums.select(
        *keys,
        *[
            coalesce(F.sum(m).over(earlier), lit(0)).alias(f"_{m}_before")
            for m in measures
        ],
        *[F.sum(m).over(whole).alias(f"{m}_total") for m in measures],
    )

    in_block = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        blocks.withColumns({f"{m}_through": F.sum(m).over(in_block) for m in measures})
        .join(offsets, keys)
        .withColumns(
            {
                f"{m}_through": col(f"_{m}_before") + col(f"{m}_through")
                for m in measures
            }
        )
        .drop(*[f"_{m}_before" for m in measures])
    )
