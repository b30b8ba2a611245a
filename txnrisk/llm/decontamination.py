"""Detect benchmark contamination in training documents, and remove the matching spans or documents.

Words are sequences of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is an n-gram of
`window` words from a benchmark item, or the whole item if it is shorter. Window hashes are broadcast, every document
n-gram is looked up against them, and each match is verified word by word. Documents are never shuffled.
"""

import re
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import repeat

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    greatest,
    lit,
    sort_array,
    when,
    zip_with,
)

from txnrisk.llm.documents import (
    join_by_row_key,
    pack_documents,
    map_texts,
    replace_spans,
    row_key,
    unpack_documents,
    unpack_with_text,
    text_or_empty,
)
from txnrisk.runtime import materialize

WINDOW_WORDS = 10

# Maximum benchmark text per broadcast. Larger benchmarks are sharded, and each extra shard costs another corpus scan.
MAX_INDEXED_BYTES = 32 * 1024 * 1024

REMOVAL = "[REMOVED]"

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMALISE = bytes(
    byte if _WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SCAN = "n_words bigint, spans array<struct<start: int, end: int, start_word: int, end_word: int>>, items array<string>"


class WindowIndex:
    """A hash index of benchmark n-grams that also stores the items' word IDs to rule out hash collisions."""

    def __init__(self, items: Sequence[tuple[str, bytes]], window: int) -> None:
        self._item_ids = [item_id for item_id, _ in items]
        self._numbers: dict[bytes, int] = {}
        encoded_items = [
            np.array(
                [
                    self._numbers.setdefault(word, len(self._numbers) + 1)
                    for word in _words(text)
                ],
                np.uint32,
            )
            for _, text in items
        ]
        item_lengths = np.array([len(word_ids) for word_ids in encoded_items], np.int64)
        self._words = np.concatenate([*encoded_items, np.zeros(window, np.uint32)])
        self._item_ends = np.cumsum(item_lengths)

        remaining_words = np.repeat(self._item_ends, item_lengths) - np.arange(
            item_lengths.sum()
        )
        window_size = np.repeat(np.minimum(item_lengths, window), item_lengths)
        self._windows: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for size, hashes in _iter_ngram_hashes(self._words, window):
            starts = np.flatnonzero(
                (window_size == size) & (remaining_words >= size)
            ).astype(np.int32)
            if len(starts):
                starts = starts[np.argsort(hashes[starts])]
                self._windows[size] = hashes[starts], starts

        # A bitmap indexed by hash prefix rejects most n-grams with a single lookup.
        prefix_bits = max(20, (4 * len(self._words)).bit_length())
        self._shift = np.uint64(64 - prefix_bits)
        self._occupied = np.zeros(1 << prefix_bits, bool)
        for hashes, _ in self._windows.values():
            self._occupied[hashes >> self._shift] = True

    def scan(
        self, text: bytes
    ) -> tuple[int, list[tuple[int, int, int, int]], list[str]]:
        """Return the text's word count, its maximal spans of matched words, and the matching benchmark item IDs."""
        words = _words(text)
        word_ids = np.fromiter(
            map(self._numbers.get, words, repeat(0)), np.uint32, len(words)
        )
        hit_mask = np.zeros(len(words), bool)
        matched_items = set()
        for size, hashes in _iter_ngram_hashes(word_ids, max(self._windows, default=0)):
            match_cache = {}
            for offset, starts in self._candidates(size, hashes):
                ngram = word_ids[offset : offset + size]
                if (key := ngram.tobytes()) not in match_cache:
                    match_starts = starts[
                        (sliding_window_view(self._words, size)[starts] == ngram).all(
                            axis=1
                        )
                    ]
                    matched_items.update(
                        np.searchsorted(
                            self._item_ends, match_starts, side="right"
                        ).tolist()
                    )
                    match_cache[key] = len(match_starts) > 0
                hit_mask[offset : offset + size] |= match_cache[key]
        return (
            len(words),
            _find_hit_spans(text, hit_mask) if matched_items else [],
            [self._item_ids[i] for i in matched_items],
        )

    def _candidates(
        self, size: int, hashes: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the offset of each n-gram whose hash is indexed, with the start offsets of the windows sharing that hash."""
        if size not in self._windows:
            return
        indexed_hashes, starts = self._windows[size]
        offsets = np.flatnonzero(self._occupied[hashes >> self._shift])
        lows, highs = (
            indexed_hashes.searchsorted(hashes[offsets], side)
            for side in ("left", "right")
        )
        for i in np.flatnonzero(lows < highs):
            yield offsets[i], starts[lows[i] : highs[i]]


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALISE).split()


def _iter_ngram_hashes(
    word_ids: np.ndarray, max_size: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram size up to `max_size` with the hashes of all n-grams of that size."""
    hashes = np.zeros(len(word_ids) + 1, np.uint64)
    for size in range(1, min(max_size, len(word_ids)) + 1):
        hashes = (hashes[:-1] + word_ids[size - 1 :]) * _MULTIPLIER
        yield size, hashes


def _find_hit_spans(
    text: bytes, hit_mask: np.ndarray
) -> list[tuple[int, int, int, int]]:
    char_spans = [word.span() for word in _WORD.finditer(text.decode(errors="replace"))]
    hit_ranges = (
        np.flatnonzero(np.diff(hit_mask, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    )
    return [
        (char_spans[start][0], char_spans[end - 1][1], start, end)
        for start, end in hit_ranges
    ]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_bytes: int = MAX_INDEXED_BYTES,
) -> DataFrame:
    """Add `n_words`, `n_hit` (matched word count), the matched `spans`, and the sorted `item_ids` as strings.

    `benchmark` must have `item_id` and `text` columns. Items without words never match, duplicate IDs are listed
    once, and a null ID is listed as the empty string.
    """
    starts, ends = (
        sort_array(col("spans")[bound]) for bound in ("start_word", "end_word")
    )
    # Spans from different benchmark shards may overlap, so clamp each start to the previous end to avoid double counting.
    span_lengths = zip_with(
        ends,
        zip_with(starts, array_prepend(ends, 0), _pairwise_max),
        lambda end, start: end - start,
    )
    return unpack_documents(
        _with_hits(docs, benchmark, window, max_bytes),
        n_words=col("n_words"),
        n_hit=aggregate(
            array_compact(span_lengths),
            lit(0).cast("bigint"),
            lambda acc, length: acc + length,
        ),
        spans=sort_array("spans"),
        item_ids=sort_array(array_distinct("items")),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_bytes: int = MAX_INDEXED_BYTES,
) -> DataFrame:
    """Drop documents that contain a benchmark n-gram, leaving the rest unchanged."""
    return unpack_documents(
        _with_hits(docs, benchmark, window, max_bytes).filter(F.size("spans") == 0)
    )


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_bytes: int = MAX_INDEXED_BYTES,
) -> DataFrame:
    """Replace every contaminated span with `REMOVAL`. Documents without matches are returned unchanged."""
    cleaned_text = when(
        F.size("spans") > 0, replace_spans(col("doc.text"), col("spans"), REMOVAL)
    )
    return unpack_with_text(
        _with_hits(docs, benchmark, window, max_bytes), cleaned_text
    )


def _pairwise_max(left: Column, right: Column) -> Column:
    return greatest(left, right)


def _with_hits(
    docs: DataFrame, benchmark: DataFrame, window: int, max_bytes: int
) -> DataFrame:
    """Return the packed documents with `n_words`, plus `spans` and `items` merged across all benchmark shards."""
    if window < 1:
        raise ValueError(f"a window needs at least one word, not {window}")
    first_scan, *extra_scans = (
        _scan_column(docs.sparkSession, WindowIndex(shard, window))
        for shard in _shares(benchmark, max_bytes)
    )
    scanned = pack_documents(docs, key=row_key(), scan=first_scan).select(
        "doc", "key", "scan.*"
    )
    if not extra_scans:
        return scanned

    shard_results = (
        docs.select(row_key().alias("key"), scan.alias("scan")) for scan in extra_scans
    )
    hits = reduce(
        DataFrame.union, (materialize(df, "scan") for df in shard_results)
    ).filter("size(scan.spans) > 0")
    hit_aggs = [
        flatten(collect_list(f"scan.{name}")).alias(f"more_{name}")
        for name in ("spans", "items")
    ]
    extra_hits = materialize(hits.distinct().groupBy("key").agg(*hit_aggs), "hits")
    merged_columns = {
        name: concat(name, coalesce(f"more_{name}", array()))
        for name in ("spans", "items")
    }
    return join_by_row_key(scanned, extra_hits).withColumns(merged_columns)


def _scan_column(spark: SparkSession, index: WindowIndex) -> Column:
    broadcast_index = spark.sparkContext.broadcast(index)
    return map_texts(spark, lambda text: broadcast_index.value.scan(text), _SCAN)


def _shares(benchmark: DataFrame, max_bytes: int) -> Iterator[list[tuple[str, bytes]]]:
    """Yield benchmark shards of at most `max_bytes`, or one oversized item each. Always yields at least one shard."""
    id_expr = coalesce(col("item_id").cast("string"), lit(""))
    shard, shard_bytes = [], 0
    for item_id, text in benchmark.select(
        id_expr, text_or_empty().cast("binary")
    ).toLocalIterator():
        size = len(item_id) + len(text) + 1
        if shard and shard_bytes + size > max_bytes:
            yield shard
            shard, shard_bytes = [], 0
        shard.append((item_id, bytes(text)))
        shard_bytes += size
    yield shard
