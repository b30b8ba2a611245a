"""Compute the corpus-wide counts of the n-grams ending at each token.

Neither the vocabulary nor the counts need to fit on one machine, and no n-gram is pruned. Documents are stored in
blocks with a bounded token count. Each block pre-aggregates its n-grams and sends the counts to the shards that own
them, which respond with the totals in the same order. A shard therefore receives even the most frequent n-gram at
most once per block. N-grams are identified by 64-bit hashes.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from enum import IntEnum
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, size, spark_partition_id
from xxhash import xxh64_intdigest

from txnrisk.llm.documents import configure_workers, text_or_empty
from txnrisk.llm.packed_numbers import pack_runs, unpack_runs
from txnrisk.runtime import materialize, session_settings, get_shuffle_partitions

# A block is flushed at this many tokens, and each shard handles roughly as many. This bounds per-task memory.
BLOCK_TOKENS = 1_500_000

# Delete each order's shuffle files once its counts are materialized, so shuffle disk usage does not grow with the order.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Let workers reuse freed memory across blocks. Reallocating it can cost as much as the computation itself.
_ALLOCATOR_ENV = {
    "MALLOC_MMAP_THRESHOLD_": str(32 * 1024 * 1024),
    "MALLOC_TRIM_THRESHOLD_": str(256 * 1024 * 1024),
    "ARROW_DEFAULT_MEMORY_POOL": "system",
}

_BLOCK_SCHEMA = """place int, part int, tokens bigint, doc_ids array<bigint>, lengths array<bigint>,
            vocabulary binary, words binary"""
_REQUEST_SCHEMA = "block int, part int, shard int, size bigint, first bigint, gaps binary, counts binary"
_RESPONSE_SCHEMA = "block int, part int, shard int, size bigint, pooled binary, retained binary, kinds bigint"


class CorpusSplit(IntEnum):
    """The split a document belongs to. Pooled counts cover the retained and deleted (held-out) splits."""

    RETAINED = 0
    DELETED = 1
    UNCOUNTED = 2


@dataclass(frozen=True)
class Block:
    """Documents from one split, with their token hashes concatenated."""

    part: CorpusSplit
    doc_ids: pa.Array
    lengths: np.ndarray
    tokens: np.ndarray

    @classmethod
    def read(cls, table: pa.Table | pa.RecordBatch, row_index: int = 0) -> "Block":
        """Deserialize a block from one row of the blocks table."""
        vocabulary = np.frombuffer(table["vocabulary"][row_index].as_py(), np.uint64)
        byte_planes = np.frombuffer(
            zstandard.decompress(table["words"][row_index].as_py()), np.uint8
        ).reshape(4, -1)
        token_ids = np.stack(byte_planes, axis=1).view("<u4").ravel()
        doc_ids = table["doc_ids"][row_index].values
        lengths = table["lengths"][row_index].values.to_numpy()
        return cls(
            CorpusSplit(table["part"][row_index].as_py()),
            doc_ids,
            lengths,
            vocabulary[token_ids],
        )

    @property
    def starts(self) -> np.ndarray:
        """The offset of each document's first token."""
        return np.cumsum(self.lengths) - self.lengths

    def preceding(self, values: np.ndarray, at_start: int) -> np.ndarray:
        """Lag `values` by one token, using `at_start` for the first token of each document."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = at_start
        return shifted

    def ngrams(self, order: int) -> np.ndarray:
        """Hash the n-gram of length `order` ending at each token. Documents are left-padded."""
        if order == 1:
            return self.tokens
        context = self.preceding(self.ngrams(order - 1), at_start=1) * np.uint64(
            0x9E3779B97F4A7C15
        )
        return (context ^ (context >> 32)) + self.tokens


class CountedCorpus:
    """Materialized blocks of `docs` and their n-gram counts up to `order`. `part` gives each row's `CorpusSplit`."""

    def __init__(
        self,
        docs: DataFrame,
        part: Column,
        order: int,
        block_tokens: int = BLOCK_TOKENS,
    ) -> None:
        configure_workers(docs.sparkSession)
        sc = docs.sparkSession.sparkContext
        sc.environment = _ALLOCATOR_ENV | sc.environment
        # Splitting on the appended space yields a trailing empty string, which is the end-of-document token.
        text = concat(text_or_empty(), lit(" ")).alias("text")
        texts_df = docs.select(col("doc_id").cast("bigint"), part.alias("part"), text)
        blocks_df = texts_df.mapInArrow(
            partial(_build_blocks, block_tokens=block_tokens), _BLOCK_SCHEMA
        )
        blocks_df = materialize(
            blocks_df.withColumn("task", spark_partition_id()), "blocks"
        )

        split_stats = (
            blocks_df.groupBy("part")
            .agg(F.sum(size("lengths")), F.sum("tokens"), F.max("task") + 1)
            .collect()
        )
        self.documents = dict.fromkeys(CorpusSplit, 0) | {
            CorpusSplit(row[0]): row[1] for row in split_stats
        }
        self.tokens = dict.fromkeys(CorpusSplit, 0) | {
            CorpusSplit(row[0]): row[2] for row in split_stats
        }
        num_write_tasks = max((row[3] for row in split_stats), default=0)
        self._blocks = blocks_df.withColumn(
            "block", col("place") * num_write_tasks + col("task")
        )

        num_partitions = get_shuffle_partitions(docs)
        shards = num_partitions * max(
            1, math.ceil(sum(self.tokens.values()) / block_tokens / num_partitions)
        )
        counts_by_order = [self._count(n, shards) for n in range(1, order + 1)]
        self._answers = reduce(DataFrame.union, counts_by_order)
        self.vocabulary_size = counts_by_order[0].agg(F.sum("kinds")).first()[0] or 0

    def map_all(
        self, func: Callable[[Block, Iterator[np.ndarray]], pa.Table], schema: str
    ) -> DataFrame:
        """Apply `func` to every block and its pooled per-token n-gram counts, lowest order first."""
        return self._map(lit(True), "pooled", func, schema)

    def map_deleted(
        self, func: Callable[[Block, Iterator[np.ndarray]], pa.Table], schema: str
    ) -> DataFrame:
        """Like `map_all`, but for held-out blocks only, using counts from the retained split."""
        return self._map(
            col("part") == CorpusSplit.DELETED.value, "retained", func, schema
        )

    def _count(self, order: int, shards: int) -> DataFrame:
        requests_df = self._blocks.mapInArrow(
            partial(_build_count_requests, order=order, shards=shards), _REQUEST_SCHEMA
        )
        with session_settings(requests_df.sparkSession, _SHUFFLE_CLEANUP_CONF):
            responses_df = materialize(
                _group_round_robin(requests_df, "shard").applyInArrow(
                    _aggregate_shard_counts, _RESPONSE_SCHEMA
                ),
                "counts",
            )
        return responses_df.withColumn("order", lit(order))

    def _map(
        self,
        condition: Column,
        counts_col: str,
        func: Callable[..., pa.Table],
        schema: str,
    ) -> DataFrame:
        def process_block(blocks: pa.Table, responses: pa.Table) -> pa.Table:
            block = Block.read(blocks)
            return func(block, _counts_by_token(block, responses))

        responses_df = self._answers.filter(condition).select(
            "block", "order", "shard", "size", col(counts_col).alias("counts")
        )
        return (
            _group_round_robin(self._blocks.filter(condition), "block")
            .cogroup(_group_round_robin(responses_df, "block"))
            .applyInArrow(process_block, schema)
        )


def _group_round_robin(df: DataFrame, id_col: str) -> GroupedData:
    """Group by `id_col`, partitioning groups round-robin. They are few and large, so hashing would cause skew."""
    return df.repartitionById(get_shuffle_partitions(df), id_col).groupBy(id_col)


def _build_blocks(
    batches: Iterator[pa.RecordBatch], block_tokens: int
) -> Iterator[pa.RecordBatch]:
    buffers, block_indices = {}, count()
    for batch in batches:
        for part in pc.unique(batch["part"]).to_pylist():
            rows = batch.filter(pc.equal(batch["part"], part))
            tokens = pc.ascii_split_whitespace(
                pc.ascii_ltrim_whitespace(pc.ascii_lower(rows["text"]))
            )
            docs = pa.table(
                {
                    "doc_id": rows["doc_id"],
                    "tokens": tokens,
                    "length": tokens.value_lengths(),
                }
            )
            docs = pa.concat_tables([buffers.get(part, docs[:0]), docs])
            while (
                block_end := np.cumsum(docs["length"].to_numpy()).searchsorted(
                    block_tokens
                )
                + 1
            ) <= len(docs):
                yield _as_row(docs[:block_end], next(block_indices), part)
                docs = docs[block_end:]
            buffers[part] = docs
    yield from (
        _as_row(docs, next(block_indices), part)
        for part, docs in sorted(buffers.items())
        if len(docs)
    )


def _as_row(docs: pa.Table, block_index: int, part: int) -> pa.RecordBatch:
    """Serialize a block to one row. Token ids are ranked by frequency and split into byte planes to compress well."""
    encoded = pc.list_flatten(docs["tokens"]).combine_chunks().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    frequency_order = np.argsort(-np.bincount(encoded.indices), kind="stable")
    token_ids = np.argsort(frequency_order).astype("<u4")[encoded.indices.to_numpy()]
    return pa.record_batch(
        {
            "place": pa.array([block_index], pa.int32()),
            "part": pa.array([part], pa.int32()),
            "tokens": [len(token_ids)],
            "doc_ids": pa.ListArray.from_arrays(
                [0, len(docs)], docs["doc_id"].combine_chunks()
            ),
            "lengths": [docs["length"].to_numpy().astype(np.int64)],
            "vocabulary": [
                np.fromiter(map(xxh64_intdigest, vocabulary), np.uint64)[
                    frequency_order
                ].tobytes()
            ],
            "words": [
                zstandard.compress(
                    token_ids.view(np.uint8).reshape(-1, 4).T.copy(), level=1
                )
            ],
        }
    )


def _build_count_requests(
    batches: Iterator[pa.RecordBatch], order: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per block and shard. Each shard owns a hash range; hashes are delta-encoded as `first` and `gaps`."""
    range_width = np.uint64((2**64 - 1) // shards)
    for batch in batches:
        for row_index in range(len(batch)):
            hashes, counts = np.unique(
                Block.read(batch, row_index).ngrams(order), return_counts=True
            )
            shard_ids = (hashes // range_width).astype(np.int32)
            starts = np.flatnonzero(np.diff(shard_ids, prepend=np.int32(-1)))
            sizes = np.diff(starts, append=len(hashes))
            yield pa.record_batch(
                {
                    **{
                        name: pa.repeat(batch[name][row_index], len(starts))
                        for name in ("block", "part")
                    },
                    "shard": shard_ids[starts],
                    "size": sizes,
                    "first": hashes[starts].view(np.int64),
                    "gaps": pack_runs(np.diff(hashes, prepend=hashes[:1]), sizes),
                    "counts": pack_runs(counts, sizes),
                }
            )


def _aggregate_shard_counts(requests: pa.Table) -> pa.Table:
    """Return a shard's totals for each request. The first row's `kinds` is the number of distinct n-grams counted."""
    sizes = requests["size"].to_numpy()
    splits = requests["part"].to_numpy()
    hashes = np.cumsum(unpack_runs(requests["gaps"], sizes))
    hashes += np.repeat(
        requests["first"].to_numpy().view(np.uint64) - hashes[np.cumsum(sizes) - sizes],
        sizes,
    )
    ngram_ids = dense_ranks(hashes)
    counts = unpack_runs(requests["counts"], sizes).astype(float)
    pooled_counts = np.bincount(
        ngram_ids, counts * np.repeat(splits != CorpusSplit.UNCOUNTED, sizes)
    )
    retained_counts = np.bincount(
        ngram_ids, counts * np.repeat(splits == CorpusSplit.RETAINED, sizes)
    )
    return pa.table(
        {
            **{name: requests[name] for name in ("block", "part", "shard", "size")},
            "pooled": pack_runs(pooled_counts[ngram_ids], sizes),
            "retained": pc.if_else(
                splits == CorpusSplit.DELETED,
                pack_runs(retained_counts[ngram_ids], sizes),
                None,
            ),
            "kinds": (np.arange(len(sizes)) == 0) * np.count_nonzero(pooled_counts),
        }
    )


def _counts_by_token(block: Block, responses: pa.Table) -> Iterator[np.ndarray]:
    for order in range(1, pc.max(responses["order"]).as_py() + 1):
        sorted_responses = responses.filter(
            pc.equal(responses["order"], order)
        ).sort_by("shard")
        counts = unpack_runs(
            sorted_responses["counts"], sorted_responses["size"].to_numpy()
        )
        yield counts.astype(float)[dense_ranks(block.ngrams(order))]


def dense_ranks(hashes: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each hash.

    `np.sort` is several times faster than `np.argsort`, so the indices are packed into the low bits of the hashes.
    A second sort corrects the few entries that this leaves out of order.
    """
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    nearly_sorted = hashes[order]
    correction = np.argsort(nearly_sorted, kind="stable")
    ranks = np.zeros(len(hashes), np.int64)
    ranks[order[correction[1:]]] = np.cumsum(np.diff(nearly_sorted[correction]) > 0)
    return ranks
