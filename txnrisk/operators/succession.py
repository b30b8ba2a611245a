"""Forward as-of join with a value range condition that avoids a quadratic join on hot keys.

The rows of each key are sorted and indexed in a tree whose nodes store the min and max value of their subtree.
A query scans the rest of its own node, then searches the parent level for the next node that can contain a match. It
scans at most two nodes per level, and only queries on keys with many rows go beyond the first level.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, expr

from txnrisk.operators.ranking import with_positions
from txnrisk.operators.skew import salted_join
from txnrisk.runtime import materialize

NODE_SIZE = 128


def next_in_range(
    queries: DataFrame, df: DataFrame, keys: Sequence[str], node_size: int = NODE_SIZE
) -> DataFrame:
    """Match each query to the first later row of `df` with the same key and a value in the query's range.

    Returns the query's `moment` and the matching row's moment as `found`. Unmatched queries are dropped.

    Both inputs need non-null `keys` and a sortable `moment` that is unique per key. `df` has a `value`, and `queries`
    has a range from `low` to `high`. No range may lie strictly between two values of its key, so that a node's min and
    max determine whether it contains a match. Including a narrow value bucket in the key ensures this.
    """
    query_rows = queries.selectExpr(*keys, "moment", "true AS is_search", "low", "high")
    data_rows = df.selectExpr(
        *keys, "moment", "false AS is_search", "value AS low", "value AS high"
    )
    sorted_df = with_positions(
        query_rows.union(data_rows), [*map(asc, keys), asc("moment"), asc("is_search")]
    )

    key_bounds = sorted_df.groupBy(*keys).agg(
        F.min("position").alias("first"),
        expr("max(position) FILTER (WHERE NOT is_search) - min(position) AS last"),
    )
    indexed_df = salted_join(sorted_df, key_bounds, keys, "position").withColumn(
        "place", expr("position - first")
    )
    indexed_df = materialize(indexed_df.filter("last > 0").drop(*keys), "placed")
    pending_queries = indexed_df.filter("is_search").select(
        "moment", "first", "low", "high", "place", "last"
    )
    entries = indexed_df.filter("NOT is_search").selectExpr(
        "first", "last", "struct(place, low, high, moment) AS entry"
    )
    return _first_matches(pending_queries, entries, node_size).selectExpr(
        "moment", "entry.moment AS found"
    )


def _first_matches(queries: DataFrame, entries: DataFrame, node_size: int) -> DataFrame:
    """Match each query to the first `entry` after its `place` that overlaps its range. `first` is a surrogate key."""
    query_cols = ["moment", "first", "low", "high"]
    entries = entries.withColumn("node", expr(f"entry.place DIV {node_size}"))
    probes = queries.selectExpr(
        *query_cols, f"place DIV {node_size} AS node", "place AS after"
    )

    parent_queries = queries.selectExpr(
        *query_cols, f"place DIV {node_size} AS place", f"last DIV {node_size} AS last"
    )
    parent_queries = materialize(parent_queries.filter("place < last"), "searches")
    if not parent_queries.isEmpty():
        nodes = entries.filter(f"last >= {node_size}").groupBy(
            "first", expr(f"last DIV {node_size} AS last"), "node"
        )
        node_stats = nodes.agg(
            expr(
                "struct(node AS place, min(entry.low) AS low, max(entry.high) AS high) AS entry"
            )
        )
        parent_matches = _first_matches(
            parent_queries, materialize(node_stats, "nodes"), node_size
        )
        probes = probes.union(
            parent_matches.selectExpr(*query_cols, "entry.place AS node", "-1 AS after")
        )

    candidates = salted_join(probes, entries, ["first", "node"], "moment")
    matches = candidates.filter(
        "entry.place > after AND entry.high >= low AND entry.low <= high"
    )
    return materialize(
        matches.groupBy(*query_cols).agg(F.min("entry").alias("entry")), "matches"
    )
