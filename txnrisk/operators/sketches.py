"""Fixed-size sketches that approximate frequencies and quantiles without counting every distinct value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, count, lit, spark_partition_id

from txnrisk.runtime import materialize

# Each task builds a partial sketch per group. These are merged into this many buckets first, then across buckets.
NUM_MERGE_BUCKETS = 256

# Spark's percentile sketches do not support a two-stage merge, so their number is capped instead.
MAX_SKETCHES = 16_384

# All quantiles of a uniform sample of 16 / e**2 rows are within rank error e, with failure probability below
# 1e-13 (the Dvoretzky-Kiefer-Wolfowitz inequality).
_SAMPLE_FACTOR = 16


def with_merge_buckets(df: DataFrame) -> DataFrame:
    """Add `lot`, the partition's merge bucket. Pre-aggregating by it avoids merging all sketches in one task."""
    return df.withColumn("lot", spark_partition_id() % NUM_MERGE_BUCKETS)


def limit_sketch_count(df: DataFrame) -> DataFrame:
    """Coalesce to at most `MAX_SKETCHES` partitions, regardless of the number of input files."""
    return df.coalesce(MAX_SKETCHES)


def frequent_values(df: DataFrame, column: Column, relative_error: float) -> DataFrame:
    """Return heavy-hitter candidates for a non-null column: `value`, `estimate` and the exact row count `total`.

    Estimates are off by at most `relative_error * total`, and every value more frequent than that is included. The
    bound on the number of candidates depends only on `relative_error`, not on the table size.
    """
    k = int(2 / relative_error) + 1
    # A frequent-items sketch that tracks m values has a count error below 3 / m of the rows. That uses half of a
    # bucket's error budget, and truncating to the top k values uses the other half.
    top = call_function("approx_top_k", column, lit(k), lit(3 * k))
    buckets = materialize(
        with_merge_buckets(df)
        .groupBy("lot")
        .agg(top.alias("top"), count("*").alias("rows")),
        "lots",
    )
    counts = (
        buckets.selectExpr("inline(top) AS (value, estimate)")
        .groupBy("value")
        .agg(F.sum("estimate").alias("estimate"))
    )
    return counts.withColumn("total", buckets.agg(F.sum("rows")).scalar())


def sample_size_for(rank_error: float) -> int:
    """Return the sample size needed to estimate quantiles within `rank_error`."""
    return int(_SAMPLE_FACTOR / rank_error**2)


def sampled_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    fractions: Sequence[float],
    sample_size: int,
    sketch_error: float,
) -> list[list[float]]:
    """Estimate each column's quantiles from about `sample_size` random rows. An empty input returns empty lists.

    A single task merges all partial sketches, and sampling keeps that cost independent of the table size.
    """
    sample_rate = min(1.0, sample_size / max(1, df.count()))
    return (
        df.select(*columns)
        .sample(sample_rate, seed=0)
        .approxQuantile(list(columns), list(fractions), sketch_error)
    )
