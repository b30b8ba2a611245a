"""Deterministic pseudorandom numbers and ids, derived from a row's key and independent of partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    md5,
    regexp_replace,
    struct,
    to_json,
    xxhash64,
)


def seeded_hash(key_columns: Sequence[str], seed: int, salt: str) -> Column:
    """Return a uniform 64-bit hash of the key. Different salts give independent hashes for the same seed.

    For a single bigint key the mapping is one-to-one, so distinct keys never collide.
    """
    return xxhash64(lit(f"{salt}:{seed}"), *key_columns)


def deterministic_uuid(key_columns: Sequence[str], namespace: str) -> Column:
    """Return a name-based (MD5, version 3) UUID that is stable and unique per key and namespace."""
    digest = md5(concat(lit(namespace), to_json(struct(*key_columns))))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
