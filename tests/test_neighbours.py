"""Test that Z-order nearest-neighbour search is independent of block size and does not materialise rows per curve."""

import math
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from tests.comparison import assert_rows
from tests.rows import create_df
from txnrisk.operators.neighbours import (
    _REACH,
    CURVES,
    RUN_POINTS,
    _z_values,
    nearest_neighbours,
)
from txnrisk.runtime import scratch_path

POINT_SCHEMA = "id bigint, group string, point array<double>"


def generate_points(seed: int, size: int, groups: str) -> list[dict]:
    rng = random.Random(seed)
    points = [[float(rng.randrange(-4, 5)) for _ in range(6)] for _ in range(size)]
    return [
        {"id": i, "group": rng.choice(groups), "point": point}
        for i, point in enumerate(points)
    ]


def copies(size: int, coordinate: float) -> list[dict]:
    return [
        {"id": -1 - i, "group": "a", "point": [coordinate] * 6} for i in range(size)
    ]


def reference_curve_neighbours(
    queries: list[dict], points: list[dict], k: int, seed: int
) -> list[tuple]:
    rows = points + queries
    candidates_by_query = defaultdict(set)
    for curve, shift in enumerate(
        np.random.default_rng(seed).uniform(_REACH, 3 * _REACH, (CURVES, 6))
    ):
        z_values = _z_values(
            np.array([row["point"] for row in rows]), shift
        ).to_pylist()
        runs = defaultdict(list)
        query_runs = []
        rank = curve * len(points)
        for i in sorted(
            range(len(rows)),
            key=lambda i: (rows[i]["group"], z_values[i], rows[i]["id"]),
        ):
            if i < len(points):
                rank += 1
                runs[rows[i]["group"], rank // RUN_POINTS].append(rows[i])
            else:
                query_runs.append((rows[i], (rank + RUN_POINTS // 2) // RUN_POINTS))
        for query, run in query_runs:
            candidate_rows = runs[query["group"], run - 1] + runs[query["group"], run]
            candidates_by_query[query["id"]] |= {
                (math.dist(query["point"], candidate["point"]), candidate["id"])
                for candidate in candidate_rows
            }
    return [
        (query_id, position, *neighbour)
        for query_id, candidates in candidates_by_query.items()
        for position, neighbour in enumerate(sorted(candidates)[:k], 1)
    ]


def test_small_blocks_match_full_curve_search_with_ties_and_duplicates(spark):
    queries = generate_points(0, 100, "aaabd") + copies(150, 1.0)
    points = (
        generate_points(1, 400, "aaabc")
        + copies(100, 0.0)
        + generate_points(1, 400, "aaabc")[:40]
    )
    neighbours_df = nearest_neighbours(
        create_df(spark, queries, POINT_SCHEMA),
        create_df(spark, points, POINT_SCHEMA),
        6,
        5,
        seed=3,
        block_rows=64,
    )
    assert_rows(
        neighbours_df.select("id", "position", "distance", "neighbour"),
        reference_curve_neighbours(queries, points, 5, 3),
    )


def test_search_materialises_each_row_at_most_once(spark):
    queries = generate_points(0, 50, "ab")
    points = generate_points(1, 200, "ab")
    scratch_dir = Path(scratch_path(spark, "probe")).parent
    existing_tables = set(scratch_dir.iterdir())
    assert (
        nearest_neighbours(
            create_df(spark, queries, POINT_SCHEMA),
            create_df(spark, points, POINT_SCHEMA),
            6,
            5,
        ).count()
        == 50 * 5
    )
    new_files = [
        file
        for table in set(scratch_dir.iterdir()) - existing_tables
        for file in table.glob("*.parquet")
    ]
    assert sum(pq.read_metadata(file).num_rows for file in new_files) <= len(
        queries
    ) + len(points)
