"""Deterministic sampling based on each row's key and the seed, independent of row order and partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, shiftright, shiftrightunsigned, when

from txnrisk.functions.identifiers import seeded_hash
from txnrisk.runtime import get_shuffle_partitions

DEFAULT_SEED = 42

# Number of bits of the cutoff hash resolved by each radix selection pass.
_BITS_PER_PASS = 10

# Radix selection switches to a sort once at most this many candidates remain.
MAX_SORTED_CANDIDATES = 200_000

# Duplicates of a row are indexed in chunks of this size.
_COPIES_PER_RUN = 65_536


def exact_sample_condition(
    df: DataFrame,
    key_cols: Sequence[str],
    sample_size: int,
    *,
    population: int,
    seed: int = DEFAULT_SEED,
) -> Column:
    """Return a predicate that uniformly samples exactly `sample_size` of the `population` rows in `df`.

    `key_cols` must form a unique key. The sample consists of the rows with the smallest hashes, so once the
    cutoff hash is known it is a simple filter that needs no shuffle.
    """
    if not 0 <= sample_size <= population:
        raise ValueError(f"cannot draw {sample_size} rows from {population}")
    if sample_size == 0:
        return lit(False)
    key_hash = seeded_hash(key_cols, seed, "sample")
    return key_hash <= _nth_smallest_hash(
        df.select(key_hash.alias("draw")), sample_size, population
    )


def _nth_smallest_hash(hashes: DataFrame, rank: int, num_candidates: int) -> int:
    """Find the hash at `rank` by radix selection on hash prefix histograms. A trillion rows take three passes."""
    remaining_bits = 64
    while num_candidates > MAX_SORTED_CANDIDATES:
        if remaining_bits < _BITS_PER_PASS:
            raise ValueError("the sampling key is not unique")
        remaining_bits -= _BITS_PER_PASS
        leading_bits = shiftright("draw", remaining_bits)
        for bucket, bucket_size in sorted(
            hashes.groupBy(leading_bits).count().collect()
        ):
            if rank <= bucket_size:
                hashes = hashes.filter(leading_bits == bucket)
                num_candidates = bucket_size
                break
            rank -= bucket_size
    return hashes.orderBy("draw").limit(rank).agg(F.max("draw")).first()[0]


def with_duplicate_index(df: DataFrame) -> DataFrame:
    """Add `copy`, a 0-based index among duplicate rows, so that a table without a key gets a deterministic one.

    Duplicates are pre-aggregated before the shuffle, and heavily duplicated rows are re-expanded across many tasks.
    """
    counts = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    first_chunks = counts.withColumn("_first", lit(0).cast("bigint"))
    overflow_chunks = counts.filter(f"_copies > {_COPIES_PER_RUN}").selectExpr(
        "*",
        f"explode(sequence({_COPIES_PER_RUN}L, _copies - 1, {_COPIES_PER_RUN}L)) AS _first",
    )
    chunks = first_chunks.union(
        overflow_chunks.repartition(get_shuffle_partitions(df), "_first", *df.columns)
    )
    last_index_sql = f"least(_first + {_COPIES_PER_RUN}, _copies) - 1"
    return chunks.select(
        *df.columns, expr(f"explode(sequence(_first, {last_index_sql})) AS copy")
    )


def split_train_test(
    df: DataFrame,
    key_cols: Sequence[str],
    train_share: float = 0.8,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add `split`: 'train' with probability `train_share`, else 'test'. Rows with the same key get the same split."""
    if not 0 <= train_share <= 1:
        raise ValueError(f"train_share must be between 0 and 1, not {train_share}")
    normalized_hash = shiftrightunsigned(
        seeded_hash(key_cols, seed, "split"), 11
    ) / float(2**53)
    return df.withColumn(
        "split", when(normalized_hash < train_share, "train").otherwise("test")
    )
