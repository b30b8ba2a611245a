"""Graph algorithms over a table of edges with the non-null columns `source` and `target`."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from txnrisk.operators.skew import HotKeys, salted_join
from txnrisk.runtime import cached, materialize

# Nodes below this degree are not worth salting across tasks.
_MIN_HUB_DEGREE = 1000

# PageRank iterations between checkpoints, which limit recomputation after an executor is lost.
_CHECKPOINT_INTERVAL = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, identified by an arbitrary member. `edges` should be materialized.

    Each pass contracts every node into its minimum-hash neighbour, using a new hash seed, until no edges remain.
    When a node can also select itself, a pass removes a constant fraction of the nodes regardless of graph topology
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Alternate passes exclude the node
    itself, which collapses a star of any size in one step.
    """
    passes, n_edges = [], edges.count()
    while n_edges or not passes:
        mapping = materialize(
            _min_hash_neighbours(
                edges, seed=len(passes), may_stay=len(passes) % 2 == 0
            ),
            "merges",
        )
        degrees = mapping.filter(f"degree >= {_MIN_HUB_DEGREE}").selectExpr(
            "xxhash64(node) AS key", "degree AS rows"
        )
        hubs = HotKeys.among(degrees, n_edges, ["parent"])
        edges = materialize(_contract_edges(edges, mapping, hubs), "edges")
        passes = [*passes, (mapping, hubs)]
        n_edges = edges.count()

    components = passes.pop()[0].selectExpr("node", "parent AS component")
    for mapping, hubs in reversed(passes):
        parent_components = components.selectExpr("node AS parent", "component")
        relabelled = hubs.join(mapping, parent_components, "node", "left")
        components = relabelled.selectExpr(
            "node", "coalesce(component, parent) AS component"
        )
    return components


def _min_hash_neighbours(edges: DataFrame, seed: int, may_stay: bool) -> DataFrame:
    """Return each `node` with its `degree` and `parent`, the minimum-hash neighbour (including itself if `may_stay`)."""
    node_sql, neighbour_sql = (
        f"struct(xxhash64({seed}, {c}) AS priority, {c} AS node)"
        for c in ("node", "neighbour")
    )
    symmetric_sql = "array(struct(source AS node, target AS neighbour), struct(target AS node, source AS neighbour))"
    candidate = expr(
        f"least({node_sql}, {neighbour_sql})" if may_stay else neighbour_sql
    )
    by_node = edges.selectExpr(f"inline({symmetric_sql})").groupBy("node")
    return by_node.agg(
        F.min(candidate)["node"].alias("parent"), count("*").alias("degree")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame, hubs: HotKeys) -> DataFrame:
    """Replace each endpoint with its parent, then drop self-loops and duplicate edges."""
    joined = edges
    for endpoint, other_endpoint in (("source", "target"), ("target", "source")):
        parents = mapping.selectExpr(
            f"node AS {endpoint}", f"parent AS {endpoint}_parent"
        )
        joined = replace(hubs, columns=[endpoint]).join(joined, parents, other_endpoint)
    return (
        joined.filter("source_parent != target_parent")
        .selectExpr(
            "least(source_parent, target_parent) AS source",
            "greatest(source_parent, target_parent) AS target",
        )
        .distinct()
    )


def find_terminal_nodes(edges: DataFrame) -> DataFrame:
    """Find the terminal `target` of each `source` and the number of `hops` to reach it.

    The graph must be acyclic, with at most one outgoing edge per node. Pointer jumping doubles the distance covered
    in each pass.
    """
    paths = edges.selectExpr("source", "target", "1L AS hops", "false AS ended")
    while not (active_paths := paths.filter("NOT ended")).isEmpty():
        successors = paths.selectExpr(
            "source AS target", "struct(target, hops, ended) AS onward"
        )
        extended = salted_join(
            active_paths, successors, ["target"], "source", "left"
        ).selectExpr(
            "source",
            "coalesce(onward.target, target) AS target",
            "hops + coalesce(onward.hops, 0) AS hops",
            "coalesce(onward.ended, true) AS ended",
        )
        paths = materialize(
            paths.filter("ended").union(extended).hint("rebalance"), "paths"
        )
    return paths.drop("ended")


def personalised_pagerank(
    edges: DataFrame, seeds: DataFrame, damping: float, iterations: int
) -> DataFrame:
    """Run personalised PageRank, propagating each seed node's `score` along edges in proportion to `weight`.

    In each iteration a node gets `1 - damping` times its seed score plus `damping` times its incoming contributions.
    The scores of dangling nodes are not redistributed. Returns `node` and `score` for every node reached.
    """
    hubs = HotKeys.find(edges, ["source"])
    out_weights = hubs.replicate(
        edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    )
    restart_scores = seeds.select("node", (col("score") * (1 - damping)).alias("score"))

    # Shuffle and sort the edges once, so that each iteration only shuffles scores.
    keys = ["source", "_salt"]
    salted_edges = (
        hubs.scatter(edges, "target")
        .repartition(*keys)
        .join(out_weights, keys)
        .sortWithinPartitions(*keys)
    )
    with cached(
        salted_edges.selectExpr(*keys, "target", "weight / outflow AS share")
    ) as links:
        scores = seeds
        for iteration in range(1, iterations + 1):
            sources = hubs.replicate(scores.withColumnRenamed("node", "source"))
            contribs = links.join(sources, keys).selectExpr(
                "target AS node", f"{damping}D * score * share AS score"
            )
            scores = (
                contribs.unionByName(restart_scores)
                .groupBy("node")
                .agg(F.sum("score").alias("score"))
            )
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                scores = materialize(scores, "scores")
    return scores
