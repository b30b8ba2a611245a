"""Approximate nearest neighbour search for low-dimensional data, using shifted Z-order curves.

Points that are close in space are close on at least one of several randomly shifted curves (Zhang, Li and Jestes,
"Efficient parallel kNN joins for large data in MapReduce", 2012). Each query is therefore compared with a fixed number
of candidates per curve, regardless of how many points there are or how many share the same coordinates.

Sampled boundary rows (`fences`) split each curve into ranges, and consecutive ranges form a block. Rows are shuffled to
their block once per curve, and each block also receives the points just outside its bounds. A block emits only the
top k candidates per query. The sample affects partitioning only and never changes the result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    col,
    collect_list,
    flatten,
    lit,
    sort_array,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from txnrisk.operators.sampling import DEFAULT_SEED
from txnrisk.runtime import materialize, distribute_package, get_shuffle_partitions
from txnrisk.schemas import DOUBLE, INT, schema_of, types_of

# Each query is compared with two runs of `RUN_POINTS` consecutive points on each of the `CURVES` curves.
CURVES, RUN_POINTS = 8, 32

# Target number of rows a task holds at once. Blocks only grow beyond this when each is already a single range.
BLOCK_ROWS = 100_000

_STRETCHES_PER_BLOCK, _MAX_FENCES = 32, 50_000

# Maximum offset along a curve, in points, between a query and its candidates.
_MARGIN = RUN_POINTS + RUN_POINTS // 2

# Maximum number of queries per vectorised distance computation.
_QUERY_BATCH_SIZE = 2048

# Coordinates are clipped to this magnitude and quantised to 32 bits for Z-ordering.
_REACH = 4096.0


def nearest_neighbours(
    queries: DataFrame,
    points: DataFrame,
    n_dims: int,
    k: int,
    seed: int = DEFAULT_SEED,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find up to `k` approximate nearest neighbours of each query within its `group`.

    Both inputs must have a unique `id`, a non-null `group` and a `point` array of standardised coordinates.
    Returns the query `id`, the `neighbour`, its rank (`position`) and the exact Euclidean `distance`.
    """
    if k > RUN_POINTS // 2:
        raise ValueError(
            f"at most {RUN_POINTS // 2} neighbours can be asked for, not {k}"
        )
    distribute_package(queries.sparkSession)
    df = queries.withColumn("is_query", lit(True)).unionByName(
        points.withColumn("is_query", lit(False))
    )
    df = materialize(df.select("id", "group", "point", "is_query"), "points")
    n_rows, n_queries = df.selectExpr("count(*)", "count_if(is_query)").first()

    range_rows = max(
        1, block_rows // _STRETCHES_PER_BLOCK, math.ceil(n_rows / _MAX_FENCES)
    )
    boundaries = df.filter(xxhash64(*df.columns) % range_rows == 0).distinct().toArrow()
    curves = _ZOrderCurves(
        np.random.default_rng(seed).uniform(_REACH, 3 * _REACH, (CURVES, n_dims)),
        boundaries,
    )
    blocks = _CurveBlocks(
        curves,
        curves.points_before(df.filter("NOT is_query")),
        max(1, block_rows // range_rows),
    )

    def get_partition_count(size: int) -> int:
        return max(get_shuffle_partitions(df), math.ceil(CURVES * size / block_rows))

    def search_block(block: pa.Table) -> pa.Table:
        return blocks.search(block, k)

    id_type = df.schema["id"].dataType
    schema = schema_of(
        id=id_type, distance=ArrayType(DOUBLE), neighbour=ArrayType(id_type)
    )
    assigned = df.mapInArrow(blocks.deal, schema_of(**types_of(df.schema), block=INT))
    top_k = (
        assigned.repartitionById(get_partition_count(n_rows), "block")
        .groupBy("block")
        .applyInArrow(search_block, schema)
    )

    # Deduplicate candidates found on multiple curves so that each is ranked once.
    candidates = array_distinct(
        flatten(collect_list(arrays_zip("distance", "neighbour")))
    )
    merged = (
        top_k.repartition(get_partition_count(n_queries), "id")
        .groupBy("id")
        .agg(sort_array(candidates).alias("met"))
    )
    ranked = merged.selectExpr("id", "posexplode(met) AS (place, one)").filter(
        col("place") < k
    )
    return ranked.selectExpr(
        "id", "one.neighbour", "one.distance", "place + 1 AS position"
    )


@dataclass(frozen=True)
class _ZOrderCurves:
    """Shifted Z-order curves, one per row of `shifts`. Range ids are consecutive across all curves."""

    shifts: np.ndarray
    fences: pa.Table

    @property
    def stretches_each(self) -> int:
        return len(self.fences) + 1

    def order(self, rows: pa.Table, curve: int) -> np.ndarray:
        """Return the indices that sort rows along a curve. Ids break ties, so boundaries can split duplicate points."""
        z = _z_values(self.coordinates(rows), self.shifts[curve])
        keys = [*_fields(rows["group"]), z, *_fields(rows["id"]), rows["is_query"]]
        table = pa.table(keys, names=list(map(str, range(len(keys)))))
        sort_keys = [(name, "ascending") for name in table.column_names]
        return (
            pc.sort_indices(table, sort_keys, null_placement="at_start")
            .to_numpy()
            .astype(np.int64)
        )

    def coordinates(self, rows: pa.Table) -> np.ndarray:
        return (
            pc.list_flatten(rows["point"])
            .to_numpy()
            .reshape(len(rows), self.shifts.shape[1])
        )

    def locate(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Yield each batch once per curve, along with the range id of each row."""
        for batch in batches:
            combined = pa.concat_tables(
                [self.fences.cast(batch.schema), pa.table(batch)]
            ).combine_chunks()
            for curve in range(CURVES):
                order = self.order(combined, curve)
                range_ids = np.empty_like(order)
                range_ids[order] = curve * self.stretches_each + np.cumsum(
                    order < len(self.fences)
                )
                yield batch, range_ids[len(self.fences) :]

    def points_before(self, points: DataFrame) -> np.ndarray:
        """Return the cumulative point count before each range across all curves, followed by the total."""
        n_ranges = CURVES * self.stretches_each

        def count_by_range(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sizes = np.zeros(n_ranges, np.int64)
            for _, range_ids in self.locate(batches):
                np.add.at(sizes, range_ids, 1)
            yield pa.record_batch(
                {"stretch": np.flatnonzero(sizes), "size": sizes[sizes > 0]}
            )

        sizes = dict(
            points.mapInArrow(count_by_range, "stretch bigint, size bigint")
            .groupBy("stretch")
            .sum("size")
            .collect()
        )
        return np.cumsum([0, *(sizes.get(range_id, 0) for range_id in range(n_ranges))])


@dataclass(frozen=True)
class _CurveBlocks:
    """Curves partitioned into blocks of `width` ranges. `before` holds the cumulative point count before each range."""

    curves: _ZOrderCurves
    before: np.ndarray
    width: int

    def _bounds(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each block's first range id and the [low, high) bounds of the ranges that may hold its candidates."""
        ranges_per_curve = self.curves.stretches_each
        starts = (
            ranges_per_curve * np.arange(CURVES)[:, None]
            + np.arange(0, ranges_per_curve, self.width)
        ).ravel()
        ends = np.append(starts[1:], CURVES * ranges_per_curve)
        lows = np.searchsorted(self.before[1:], self.before[starts] - _MARGIN, "right")
        highs = np.searchsorted(self.before[:-1], self.before[ends] + _MARGIN)
        curve_starts = starts - starts % ranges_per_curve
        return (
            starts,
            np.maximum(lows, curve_starts),
            np.minimum(highs, curve_starts + ranges_per_curve),
        )

    def deal(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Assign rows to blocks by adding a `block` column.

        On each curve, a query goes to one block, while a point is replicated to every block where it may be a candidate.
        """
        starts, lows, highs = self._bounds()
        for batch, range_ids in self.curves.locate(batches):
            is_query = batch["is_query"].to_numpy(zero_copy_only=False)
            primary_block = np.searchsorted(starts, range_ids, "right") - 1
            first_block = np.where(
                is_query, primary_block, np.searchsorted(highs, range_ids, "right")
            )
            n_replicas = np.where(
                is_query, 1, np.searchsorted(lows, range_ids, "right") - first_block
            )
            for replica in range(n_replicas.max(initial=0)):
                indices = np.flatnonzero(n_replicas > replica)
                yield batch.take(indices).append_column(
                    "block", pa.array(first_block[indices] + replica, pa.int32())
                )

    def search(self, block: pa.Table, k: int) -> pa.Table:
        """Return lists of the distances and ids of the `k` nearest points in each query's two candidate runs."""
        block_id, (starts, lows, _) = block["block"][0].as_py(), self._bounds()
        rows = block.take(
            self.curves.order(block, starts[block_id] // self.curves.stretches_each)
        )
        ids = rows["id"].combine_chunks()
        is_query = rows["is_query"].to_numpy()
        axes = self.curves.coordinates(rows).T.copy()
        groups = _ranks(rows["group"])
        id_ranks = _ranks(rows["id"])
        queries = np.flatnonzero(is_query)
        points = np.flatnonzero(~is_query)
        block_offset = self.before[lows[block_id]]
        second_run_ids = (
            block_offset + np.cumsum(~is_query) + RUN_POINTS // 2
        ) // RUN_POINTS
        window_starts = (second_run_ids - 1) * RUN_POINTS - block_offset - 1

        def search_batch(batch: np.ndarray) -> pa.Table:
            positions = window_starts[batch, None] + np.arange(
                2 * RUN_POINTS if len(points) else 0
            )
            candidates = points.take(positions, mode="clip")
            with np.errstate(over="ignore", invalid="ignore"):
                distances = np.sqrt(
                    sum(
                        ((x[batch, None] - x[candidates]) ** 2 for x in axes),
                        np.zeros(candidates.shape),
                    )
                )
            valid = (
                (positions >= 0)
                & (positions < len(points))
                & (groups[candidates] == groups[batch, None])
            )
            offsets, selected = _select_k_nearest(
                distances, id_ranks[candidates], valid, k
            )
            distance_lists = pa.ListArray.from_arrays(offsets, distances[selected])
            neighbour_lists = pa.ListArray.from_arrays(
                offsets, ids.take(candidates[selected])
            )
            return pa.table(
                {
                    "id": ids.take(batch),
                    "distance": distance_lists,
                    "neighbour": neighbour_lists,
                }
            )

        return pa.concat_tables(
            map(
                search_batch,
                np.array_split(queries, len(queries) // _QUERY_BATCH_SIZE + 1),
            )
        )


def _select_k_nearest(
    distances: np.ndarray, ids: np.ndarray, valid: np.ndarray, k: int
) -> tuple[pa.Array, tuple]:
    """Return list offsets and indices of each row's `k` nearest distinct, valid entries, ordered by distance and id."""
    valid = valid.copy()
    valid[:, 1:] &= ~(
        valid[:, :-1]
        & (ids[:, 1:] == ids[:, :-1])
        & (distances[:, 1:] == distances[:, :-1])
    )
    top_k = np.lexsort((ids, distances, ~valid))[:, :k]
    mask = np.take_along_axis(valid, top_k, axis=1)
    return pa.array(np.append(0, mask.sum(axis=1).cumsum()), pa.int32()), (
        np.nonzero(mask)[0],
        top_k[mask],
    )


def _fields(column: pa.ChunkedArray) -> list[pa.ChunkedArray]:
    """Recursively flatten structs into leaf columns for use as sort keys."""
    if not pa.types.is_struct(column.type):
        return [column]
    return [leaf for field in column.flatten() for leaf in _fields(field)]


def _ranks(column: pa.ChunkedArray) -> np.ndarray:
    """Return the dense rank of each value, with nulls first."""
    ranks = np.zeros(len(column), np.int64)
    for field in _fields(column):
        field_ranks = (
            pc.rank(field, null_placement="at_start", tiebreaker="dense")
            .to_numpy()
            .astype(np.int64)
        )
        ranks = np.unique(ranks * (len(column) + 1) + field_ranks, return_inverse=True)[
            1
        ]
    return ranks


def _z_values(points: np.ndarray, shifts: np.ndarray) -> pa.Array:
    """Compute Z-order (Morton) codes by interleaving the bits of the shifted coordinates, most significant first."""
    shifted = np.clip(np.nan_to_num(points), -_REACH, _REACH) + shifts
    cells = (shifted * 2**32 / (4 * _REACH)).astype(">u4")
    bits = np.unpackbits(cells[..., None].view(np.uint8), axis=2).transpose(0, 2, 1)
    return pa.array(
        map(
            bytes, np.packbits(bits.reshape(len(points), 32 * points.shape[1]), axis=1)
        ),
        pa.binary(),
    )
