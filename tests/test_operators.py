"""Test the generic operators against brute-force results on skewed data."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count_distinct, desc, desc_nulls_last

from tests.comparison import assert_rows
from tests.rows import INF, NAN, create_df
from txnrisk.functions.numbers import floor_div
from txnrisk.operators import sampling
from txnrisk.operators.dedup import keep_first, keep_last
from txnrisk.operators.graph import connected_components, personalised_pagerank
from txnrisk.operators.quantiles import exact_quantiles
from txnrisk.operators.ranking import top_n, with_positions
from txnrisk.operators.running import running_totals, with_range_blocks
from txnrisk.operators.skew import (
    HotKeys,
    lookup_join,
    prefilter_by_keys,
    salted_inner_join,
    salted_join,
)
from txnrisk.runtime import session_settings


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 30,000 rows, a third of them with key 0 and some with a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 100 > 1 THEN id % 1000 END AS key"
    return spark.range(30_000).selectExpr("id", key_expr)


def test_floor_div_is_exact_for_negative_and_large_values(spark):
    numbers = [0, 23, 24, -1, -24, -25, 2**63 - 1, -(2**63)]
    actual_df = create_df(spark, [{"n": n} for n in numbers], "n bigint").select(
        "n", floor_div(col("n"), 24)
    )
    assert_rows(actual_df, [(n, n // 24) for n in numbers])


def test_deduplication_compares_keys_by_value_and_leaves_rows_unchanged(spark):
    rows = [(-0.0, 1.0), (0.0, NAN), (None, None), (None, -INF), (NAN, 3.0), (NAN, 2.0)]
    df = create_df(
        spark,
        [{"key": key, "order": order} for key, order in rows],
        "key double, order double",
    )
    assert {
        repr(tuple(row)) for row in keep_first(df, ["key"], ["order"]).collect()
    } == {
        "(-0.0, 1.0)",
        "(None, None)",
        "(nan, 2.0)",
    }
    assert_rows(
        keep_last(df, ["key"], ["order"]), [(0.0, NAN), (None, -INF), (NAN, 3.0)]
    )


@pytest.mark.parametrize(
    ("population", "size"),
    [(10, 0), (10, 10), (1000, 333), (500_000, 1), (500_000, 321_987)],
)
def test_exact_sample_has_requested_size_regardless_of_partitioning(
    spark, population, size
):
    checksums = []
    for num_partitions in (1, 7):
        df = spark.range(population, numPartitions=num_partitions)
        sample_df = df.filter(
            sampling.exact_sample_condition(df, ["id"], size, population=population)
        )
        checksums.append(sample_df.agg(F.count("*"), F.sum("id")).first())
    assert checksums[0] == checksums[1] and checksums[0][0] == size


def test_samples_are_uniform_and_independent_of_train_test_split(spark):
    df = spark.range(100_000)
    sample_df = df.filter(
        sampling.exact_sample_condition(df, ["id"], 10_000, population=100_000)
    )
    sampled_rows = sampling.split_train_test(sample_df, ["id"]).collect()
    assert all(
        abs(count - 1000) < 150
        for count in Counter(row.id // 10_000 for row in sampled_rows).values()
    )
    assert abs(sum(row.split == "train" for row in sampled_rows) - 8000) < 200

    reseeded_sample_df = df.filter(
        sampling.exact_sample_condition(df, ["id"], 10_000, population=100_000, seed=1)
    )
    assert sample_df.intersect(reseeded_sample_df).count() < 1200


def test_salting_splits_hot_key_into_buckets_smaller_than_average_partition(skewed):
    hot_keys = HotKeys.find(skewed, ["key"])
    assert len(hot_keys.slices) == 1
    max_bucket_size = (
        hot_keys.scatter(skewed, "id")
        .groupBy("key", "_salt")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_bucket_size < 30_000 / 8


def test_hot_key_split_preserves_all_rows(skewed):
    hot_df, remaining_df = HotKeys.find(skewed, ["key"]).split(skewed)
    assert_rows(hot_df, skewed.filter("key = 0"))
    assert_rows(remaining_df, skewed.filter("key != 0 OR key IS NULL"))


def test_low_frequency_key_is_hot_with_many_shuffle_partitions(spark):
    left_df = spark.range(2_000_000).selectExpr(
        "id", "if(id % 2000 < 3, -1, id) AS key"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "20000"}):
        hot_keys = HotKeys.find(left_df, ["key"])
    (num_salt_buckets,) = hot_keys.slices.values()
    assert num_salt_buckets > 0.0015 * 20_000

    right_df = spark.range(-1, 100).selectExpr("id AS key", "-id AS tag")
    assert_rows(hot_keys.join(left_df, right_df, "id"), left_df.join(right_df, "key"))


def test_duplicate_index_is_contiguous_for_any_group_size(spark):
    indexed_df = sampling.with_duplicate_index(
        spark.range(200_000).selectExpr("nullif(least(id DIV 2, 2), 0) AS value")
    )
    index_ranges_df = indexed_df.groupBy("value").agg(
        count_distinct("copy"), F.min("copy"), F.max("copy")
    )
    assert_rows(
        index_ranges_df, [(None, 2, 0, 1), (1, 2, 0, 1), (2, 199_996, 0, 199_995)]
    )


def test_top_n_with_multilevel_merge_matches_full_sort(skewed, monkeypatch):
    monkeypatch.setattr("txnrisk.operators.ranking.MAX_MERGED_ROWS", 100)
    order_by = [desc_nulls_last("key"), asc("id")]
    assert top_n(skewed, order_by, 50).collect() == skewed.orderBy(*order_by).take(50)


def test_positions_are_consecutive_across_partitions(spark):
    df = spark.range(5000).selectExpr("id * 7919 % 5000 AS value")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_df = with_positions(df, [desc("value")])
    assert_rows(ranked_df, [(value, 5000 - value) for value in range(5000)])
    assert with_positions(df.limit(0), [desc("value")]).collect() == []


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    right_df = spark.range(900).selectExpr("id DIV 2 AS key", "id AS tag")
    assert_rows(
        salted_join(skewed, right_df, ["key"], "id", how),
        skewed.join(right_df, "key", how),
    )


@pytest.mark.parametrize(
    ("max_bytes", "spread_by"), [(0, "id"), (0, None), (10**6, "id")]
)
def test_lookup_join_matches_left_join_regardless_of_broadcast_threshold(
    spark, skewed, max_bytes, spread_by
):
    lookup_df = spark.range(500).selectExpr("id AS key", "-id AS tag")
    joined_df = lookup_join(skewed, lookup_df, ["key"], spread_by, max_bytes=max_bytes)
    assert_rows(joined_df, skewed.join(lookup_df, "key", "left"))


def test_prefilter_keeps_all_potential_matches(spark):
    large_df = create_df(
        spark, [{"key": key} for key in (0.0, -0.0, NAN, 1.0, 1.0, 2.0)], "key double"
    )
    keys_df = create_df(
        spark, [{"key": key} for key in (-0.0, NAN, 1.0, 1.0)], "key double"
    )
    assert_rows(
        prefilter_by_keys(large_df, keys_df, ["key"]), large_df.filter("key != 2")
    )
    assert_rows(prefilter_by_keys(large_df, keys_df, ["key"], max_rows=3), large_df)


def test_salted_inner_join_keeps_all_pairs_when_both_sides_are_skewed(skewed):
    left_df = skewed.filter("id < 6000")
    right_df = left_df.withColumnRenamed("id", "other")
    checksum_exprs = [F.count("*"), F.sum(col("id") * col("other"))]
    joined_df = salted_inner_join(left_df, right_df, ["key"], "id", "other")
    assert (
        joined_df.agg(*checksum_exprs).first()
        == left_df.join(right_df, "key").agg(*checksum_exprs).first()
    )


def test_running_totals_match_cumulative_sum_and_reuse_exchange(spark, capsys):
    df = spark.range(3000).selectExpr(
        "id % 2 AS side", "double(id - 1000) * abs(id - 1000) AS place", "id % 7 AS n"
    )
    totals_df = running_totals(with_range_blocks(df, "place"), ["side"], "place", ["n"])
    totals_df = totals_df.select("side", "place", "n_through", "n_total")

    expected = []
    for side in (0, 1):
        ids = range(side, 3000, 2)
        cumulative_sums = list(accumulate(i % 7 for i in ids))
        expected += [
            (
                side,
                float((i - 1000) * abs(i - 1000)),
                running_total,
                cumulative_sums[-1],
            )
            for i, running_total in zip(ids, cumulative_sums)
        ]
    assert_rows(totals_df, expected)
    totals_df.explain()
    assert "ReusedExchange" in capsys.readouterr().out


def test_exact_quantiles_match_full_sort(spark):
    rng = random.Random(0)
    columns = {
        "smooth": [
            rng.lognormvariate(0, 5) * rng.choice([-1, 1]) for _ in range(20_000)
        ],
        "tied": [
            rng.choice([0.0, -0.0, 0.0, 1.0, rng.random(), INF, -INF])
            for _ in range(20_000)
        ],
        "constant": [4.0] * 20_000,
    }
    rows = [dict(zip(columns, values)) for values in zip(*columns.values())]
    df = create_df(spark, rows, ", ".join(f"{name} double" for name in columns))
    fractions = [
        Fraction(1, 10**6),
        Fraction(1, 7),
        Fraction(1, 2),
        Fraction(2, 3),
        Fraction(1),
    ]

    expected = []
    for column_index, values in enumerate(map(sorted, columns.values())):
        for fraction_index, fraction in enumerate(fractions):
            quantile = values[math.ceil(fraction * len(values)) - 1]
            expected.append(
                (
                    column_index,
                    fraction_index,
                    quantile,
                    sum(value <= quantile for value in values),
                )
            )
    quantiles_df = exact_quantiles(df, list(columns), fractions)
    assert_rows(
        quantiles_df.select("column_index", "fraction_index", "value", "rows_through"),
        expected,
    )


def test_quantiles_are_exact_when_table_exceeds_sample_size(spark):
    squares_df = spark.range(1, 6_000_001).selectExpr("double(id * id) AS square")
    quantiles_df = exact_quantiles(
        squares_df, ["square"], [Fraction(1, 6_000_000), Fraction(1, 3), Fraction(1)]
    )
    assert sorted(row.value for row in quantiles_df.collect()) == [1.0, 4e12, 36e12]


def test_connected_components_of_chain_star_and_self_loop(spark):
    chain = [(f"c{i}", f"c{i + 1}")[:: (-1) ** i] for i in range(100)]
    star = [(f"s{i}", "s0") for i in range(1, 3000)]
    pairs = [*chain, *star, *star[:10], ("loop", "loop"), ("", "empty")]
    edges_df = create_df(
        spark,
        [{"source": a, "target": b} for a, b in pairs],
        "source string, target string",
    )

    nodes_by_component = {}
    for node, component in connected_components(edges_df).collect():
        nodes_by_component.setdefault(component, []).append(node)
    expected = [
        [f"c{i}" for i in range(101)],
        [f"s{i}" for i in range(3000)],
        ["loop"],
        ["", "empty"],
    ]
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


def test_personalised_pagerank_with_hub_node_matches_power_iteration(spark):
    rng = random.Random(0)
    weights = {
        (rng.choice([0, rng.randrange(500)]), rng.randrange(5000)): rng.random()
        for _ in range(8000)
    }
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    seeds = scores = {0: 0.5, 7: 0.5}
    for _ in range(6):
        next_scores = Counter({node: 0.25 * score for node, score in seeds.items()})
        for (source, target), weight in weights.items():
            if source in scores:
                next_scores[target] += (
                    0.75 * scores[source] * weight / out_weights[source]
                )
        scores = next_scores

    edges = [
        {"source": source, "target": target, "weight": weight}
        for (source, target), weight in weights.items()
    ]
    edges = create_df(spark, edges, "source int, target int, weight double")
    seeds_df = create_df(
        spark,
        [{"node": node, "score": score} for node, score in seeds.items()],
        "node int, score double",
    )
    assert_rows(
        personalised_pagerank(edges, seeds_df, damping=0.75, iterations=6),
        scores.items(),
    )
