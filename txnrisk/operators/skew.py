"""Skew-aware joins that distribute hot keys across tasks.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle, which excludes
the common case where one side was just aggregated by the join key. Salting works for any plan.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    expr,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from txnrisk.functions.constants import create_literal_df
from txnrisk.runtime import get_shuffle_partitions
from txnrisk.schemas import BIGINT, INT, schema_of

# Hot keys are detected from a sample. The sample affects only partitioning, never the result.
SKEW_SAMPLE_FRACTION = 0.02
_MIN_SAMPLED_ROWS = 20

# Broadcast threshold for lookup tables, measured as their size when serialized to JSON.
MAX_BROADCAST_BYTES = 32 * 1024 * 1024

# Maximum row count for which a table's 64-bit key hashes are broadcast.
MAX_BROADCAST_HASHES = 2_000_000

_HOT_KEY_SCHEMA = schema_of(_hot_key=BIGINT, _slices=INT)


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task. `slices` maps each key's hash to its number of salt buckets."""

    columns: Sequence[str]
    slices: Mapping[int, int]

    @classmethod
    def find(
        cls, df: DataFrame, columns: Sequence[str], per_task: int = 2
    ) -> "HotKeys":
        """Detect hot keys from a sample of `df`."""
        sample_df = df.select(xxhash64(*columns).alias("key")).sample(
            SKEW_SAMPLE_FRACTION, seed=0
        )
        counts = sample_df.groupBy("key").agg(count("*").alias("rows"))
        total = counts.agg(F.sum("rows")).scalar()
        return cls.among(
            counts.filter(f"rows >= {_MIN_SAMPLED_ROWS}"), total, columns, per_task
        )

    @classmethod
    def among(
        cls,
        counts: DataFrame,
        total: Column | int,
        columns: Sequence[str],
        per_task: int = 2,
    ) -> "HotKeys":
        """Select keys whose `rows` exceed 1 / `per_task` of an average shuffle partition, given `total` rows overall.

        `key` is the XXH64 hash of the key columns. The number of hot keys is less than `per_task` times the number
        of partitions, which bounds the data collected and broadcast.
        """
        num_salts = ceil(
            col("rows") * per_task * get_shuffle_partitions(counts) / total
        )
        return cls(
            columns,
            dict(
                counts.select("key", num_salts.alias("slices"))
                .filter("slices > 1")
                .collect()
            ),
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into hot-key rows and all other rows. Rows with the same key stay together."""
        is_hot = xxhash64(*self.columns).isin(list(self.slices))
        return df.filter(is_hot), df.filter(~is_hot)

    def scatter(
        self, df: DataFrame, salt_by: str | Column, salt_col: str = "_salt"
    ) -> DataFrame:
        """Salt each row by hashing `salt_by`, which must vary within a key and be deterministic across retries."""
        return (
            self._with_slices(df)
            .withColumn(salt_col, pmod(F.hash(salt_by), col("_slices")))
            .drop("_slices")
        )

    def replicate(self, df: DataFrame, salt_col: str = "_salt") -> DataFrame:
        """Replicate each row once per salt bucket of its key. Only hot-key rows are duplicated."""
        return (
            self._with_slices(df)
            .withColumn(salt_col, expr("explode(sequence(0, _slices - 1))"))
            .drop("_slices")
        )

    def _with_slices(self, df: DataFrame) -> DataFrame:
        if not self.slices:
            return df.withColumn("_slices", lit(1))
        rows = [
            dict(zip(_HOT_KEY_SCHEMA.names, entry)) for entry in self.slices.items()
        ]
        hot_keys_df = broadcast(
            create_literal_df(df.sparkSession, rows, _HOT_KEY_SCHEMA)
        )
        joined_df = df.join(
            hot_keys_df, xxhash64(*self.columns) == col("_hot_key"), "left"
        )
        return joined_df.withColumn("_slices", coalesce("_slices", lit(1))).drop(
            "_hot_key"
        )

    def join(
        self,
        skewed: DataFrame,
        other: DataFrame,
        salt_by: str | Column,
        how: str = "inner",
        hint: str | None = None,
    ) -> DataFrame:
        """Join on the key columns, salting hot keys. Supports inner, left, semi and anti joins; `skewed` is the left.

        `hint` is a join hint for `other`. A hint set directly on `other` would be lost during salting.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a {how} join cannot be salted")
        salt_cols = []
        if self.slices:
            skewed = self.scatter(skewed, salt_by)
            other = self.replicate(other)
            salt_cols = ["_salt"]
        return skewed.join(
            other.hint(hint) if hint else other, [*self.columns, *salt_cols], how
        ).drop(*salt_cols)


def salted_join(
    skewed: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    salt_by: str | Column,
    how: str = "inner",
    hint: str | None = None,
) -> DataFrame:
    """Compute `skewed.join(other, on, how)`, salting the hot keys of `skewed`. Join key types must match."""
    return HotKeys.find(skewed, on).join(skewed, other, salt_by, how, hint)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_by: str | Column | None,
    how: str = "left",
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join a stored or cached lookup table, broadcasting it if it fits in `max_bytes` and salting otherwise.

    Set `salt_by` to None when the join keys of `df` are nearly unique, to skip hot key detection and salting.
    """
    size_bytes = (
        lookup_df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    if size_bytes <= max_bytes:
        return df.join(broadcast(lookup_df), list(on), how)
    return (
        df.join(lookup_df, list(on), how)
        if salt_by is None
        else salted_join(df, lookup_df, on, salt_by, how)
    )


def prefilter_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    on: Sequence[str],
    max_rows: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """Drop rows of `df` that cannot match the stored or cached table `keys_df`. Join key types must match.

    This keeps a downstream join from shuffling the full history for one small batch. If `keys_df` has too many
    rows to broadcast, `df` is returned unchanged.
    """
    if keys_df.count() > max_rows:
        return df
    hashes = keys_df.select(xxhash64(*on).alias("_wanted"))
    return df.join(broadcast(hashes), xxhash64(*on) == col("_wanted"), "left_semi")


def salted_inner_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    salt_left_by: str,
    salt_right_by: str,
) -> DataFrame:
    """Inner join, salting the hot keys of both sides. A key that is hot on both sides is salted in two dimensions."""
    hot_left = HotKeys.find(left, on)
    hot_right = HotKeys.find(right, on)
    salt_cols = []
    if hot_left.slices:
        left = hot_left.scatter(left, salt_left_by, "_row")
        right = hot_left.replicate(right, "_row")
        salt_cols.append("_row")
    if hot_right.slices:
        left = hot_right.replicate(left, "_column")
        right = hot_right.scatter(right, salt_right_by, "_column")
        salt_cols.append("_column")
    return left.join(right, [*on, *salt_cols]).drop(*salt_cols)
