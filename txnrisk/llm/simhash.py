"""Group near-duplicate documents by the Hamming distance between their 64-bit SimHash fingerprints.

Fingerprints within d bits of each other agree in at least 8 - d of their 8 bytes. An inverted index keyed by
(position, byte) counts the bytes that each pair shares, and only pairs that reach this minimum are verified.

A single global index would have only 2,048 posting lists, each growing linearly with the corpus, so it is sharded.
A near-duplicate pair differs in at most d // 2 bytes in one of its halves, so each fingerprint is routed to one shard
per combination of 4 - d // 2 bytes in each half. Every such pair therefore shares at least one shard, where the
remaining byte positions are indexed. Sharding introduces no false negatives.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    sort_array,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from txnrisk.llm.documents import (
    join_by_row_key,
    pack_documents,
    map_texts,
    row_key,
    unpack_documents,
)
from txnrisk.operators.graph import connected_components
from txnrisk.operators.skew import lookup_join, salted_join
from txnrisk.runtime import materialize, distribute_package

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# Shards with more fingerprints than this are split into blocks, and each pair of blocks is indexed together.
BLOCK_SIZE = 4096

# Approximate chunk sizes within a task: fingerprints indexed at a time, and shared bytes counted at a time.
_INDEXED_AT_ONCE = 50_000
_TALLIED_AT_ONCE = 1_000_000


def shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    """Hash each shingle of `shingle_words` words with XXH64. Shorter text yields one shingle; empty text yields none.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    return np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a signed 64-bit fingerprint made of the bits set in more than half of the text's `shingle_hashes`."""
    hashes = shingle_hashes(text, shingle_words)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id` and `fingerprint`, with the `component_id` and `component_size` of its group.

    A group is a connected component of the similarity graph, identified by its minimum non-null id. Texts without
    words have fingerprint 0, so they are grouped together. Other columns are not returned.
    """
    return _assign_components(docs, shingle_words, max_distance).select(
        "key.doc_id",
        "fingerprint",
        col("keeper.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the minimum id in each near-duplicate group, unchanged. Ties are broken by hash."""
    grouped = _assign_components(docs, shingle_words, max_distance).filter(
        "component_size > 1"
    )
    key_counts = grouped.groupBy(
        "key", (col("key") == col("keeper")).alias("stays")
    ).count()
    duplicate_keys = materialize(
        key_counts.filter("NOT stays OR count > 1").drop("count"), "duplicates"
    )

    flagged = join_by_row_key(pack_documents(docs, key=row_key()), duplicate_keys)
    deduplicated = flagged.filter("stays IS NULL").select("doc")
    if not duplicate_keys.filter("stays").isEmpty():
        canonical_doc = min_by("doc", xxhash64(to_json("doc"))).alias("doc")
        deduplicated = deduplicated.union(
            flagged.filter("stays").groupBy("key").agg(canonical_doc).select("doc")
        )
    return unpack_documents(deduplicated)


def build_similarity_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Build (`source`, `target`) edges connecting near-duplicates in a materialized table of distinct fingerprints.

    Each shard emits a spanning forest, which preserves connectivity with a few edges per member instead of all pairs.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError(f"max_distance must be from 0 to 6, not {max_distance}")
    masks = lit(_shard_masks(max_distance)).cast("array<bigint>")
    sharded = fingerprints.select("fingerprint", explode(masks).alias("mask"))
    sharded = sharded.withColumn("shard", expr("fingerprint & mask"))

    block_counts = sharded.groupBy("mask", "shard").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    oversized_shards = materialize(block_counts.filter("blocks > 1"), "crowded")
    blocked = lookup_join(
        sharded, oversized_shards, ["mask", "shard"], "fingerprint"
    ).fillna({"blocks": 1})
    replicated = blocked.selectExpr(
        "*",
        "pmod(xxhash64(fingerprint), blocks) AS own",
        "explode(sequence(0, blocks - 1)) AS other",
    )
    block_pairs = replicated.groupBy(
        "mask", "shard", least("own", "other"), greatest("own", "other")
    )
    members = block_pairs.agg(
        sort_array(collect_list("fingerprint")).alias("members")
    ).filter("size(members) > 1")

    distribute_package(fingerprints.sparkSession)
    build_edges = partial(_build_shard_edges, max_distance=max_distance)
    return (
        members.select("mask", "members")
        .mapInArrow(build_edges, "source bigint, target bigint")
        .distinct()
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `key` and `fingerprint`, its component's minimum key as `keeper`, and `component_size`."""
    fingerprint = map_texts(
        docs.sparkSession, partial(simhash, shingle_words=shingle_words), "bigint"
    )
    fingerprinted = materialize(
        docs.select(row_key().alias("key"), fingerprint.alias("fingerprint")),
        "fingerprints",
    )
    # Deduplicate identical fingerprints before any pairwise comparison.
    distinct = fingerprinted.groupBy("fingerprint").agg(
        F.min("key").alias("key"), count("*").alias("rows")
    )
    distinct = materialize(distinct, "distinct")

    components = connected_components(
        materialize(build_similarity_edges(distinct, max_distance), "links")
    )
    assigned = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    assigned = materialize(
        assigned.withColumn("component", coalesce("component", "fingerprint")),
        "components",
    )
    groups = assigned.groupBy("component").agg(
        F.min("key").alias("keeper"), F.sum("rows").alias("component_size")
    )
    component_lookup = salted_join(
        assigned.select("fingerprint", "component"),
        groups,
        ["component"],
        "fingerprint",
    )
    return salted_join(fingerprinted, component_lookup, ["fingerprint"], "key")


def _shard_masks(max_distance: int) -> list[int]:
    """Return byte-aligned masks such that any two fingerprints within `max_distance` bits match under at least one."""
    subsets = [
        subset
        for half in (range(4), range(4, 8))
        for subset in combinations(half, 4 - max_distance // 2)
    ]
    return [
        int.from_bytes(
            [255 * (byte in subset) for byte in range(8)], "big", signed=True
        )
        for subset in subsets
    ]


def _build_shard_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in _chunk_by_size(
            batch["members"].value_lengths().to_numpy(), _INDEXED_AT_ONCE
        ):
            members = batch["members"][chunk]
            fingerprints = members.flatten().to_numpy()
            shards = members.value_parent_indices().to_numpy()
            masks = batch["mask"][chunk].to_numpy()[shards]
            roots = np.arange(len(fingerprints))
            for left, right in _find_candidate_pairs(
                fingerprints, shards, masks, min_shared=8 - max_distance
            ):
                is_match = (
                    np.bitwise_count(
                        (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                    )
                    <= max_distance
                )
                _union_pairs(roots, left[is_match], right[is_match])
            non_roots = np.flatnonzero(roots != np.arange(len(roots)))
            yield pa.record_batch(
                {
                    "source": fingerprints[roots[non_roots]],
                    "target": fingerprints[non_roots],
                }
            )


def _find_candidate_pairs(
    fingerprints: np.ndarray, shards: np.ndarray, masks: np.ndarray, min_shared: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of same-shard fingerprints that share at least `min_shared` bytes, including the mask bytes."""
    n_rows = len(fingerprints)
    row_ids, positions = np.nonzero(masks.view(np.uint8).reshape(n_rows, 8) == 0)
    n_indexed_bytes = len(row_ids) // n_rows
    keys = (shards[row_ids] * 8 + positions) * 256 + fingerprints.view(
        np.uint8
    ).reshape(n_rows, 8)[row_ids, positions]

    # Sort postings by key to build the inverted index. Each posting pairs with the later entries in its posting list.
    order = np.argsort(keys, kind="stable")
    index = row_ids[order]
    list_ends = np.searchsorted(keys[order], keys, side="right")
    pairs_per_posting = list_ends - np.argsort(order) - 1
    for chunk in _chunk_by_size(
        pairs_per_posting.reshape(n_rows, n_indexed_bytes).sum(axis=1), _TALLIED_AT_ONCE
    ):
        postings = slice(chunk.start * n_indexed_bytes, chunk.stop * n_indexed_bytes)
        sizes = pairs_per_posting[postings]
        offsets = np.repeat(list_ends[postings] - np.cumsum(sizes), sizes) + np.arange(
            sizes.sum()
        )
        pairs, n_shared = np.unique(
            np.repeat(row_ids[postings], sizes) * n_rows + index[offsets],
            return_counts=True,
        )
        yield np.divmod(pairs[8 - n_indexed_bytes + n_shared >= min_shared], n_rows)


def _chunk_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split `sizes` into consecutive slices that each sum to roughly `target_size`."""
    starts = np.flatnonzero(
        np.diff(np.cumsum(sizes) // target_size, prepend=-1)
    ).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(sizes)])]


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's sets with union-find, updating `roots` in place to hold the minimum index of each set."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
