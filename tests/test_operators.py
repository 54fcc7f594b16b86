"""Tests that the scale-out operators exactly match Spark built-ins or brute-force reference implementations."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelyard.operators.components import connected_components
from reelyard.operators.distribution import order_statistics, value_positions
from reelyard.operators.grouping import first_per_key
from reelyard.operators.joins import skew_aware_join
from reelyard.operators.ordering import key_ranges_sql, tiles_sql, with_sliding_windows
from reelyard.operators.sets import (
    count_combinations,
    greedy_cover,
    intersections,
    sets_per_member,
)
from reelyard.operators.sizing import estimated_bytes
from tests import brute_force
from tests.support import assert_same_rows, create_df, settings, to_sorted_tuples


@pytest.fixture
def draw():
    return random.Random(3)


def test_salting_supports_map_columns(spark, as_on_a_cluster):
    df = spark.range(40).selectExpr(
        "0L AS key", "map('a', id) AS tags", "struct(id, array(map(id, 1))) AS nested"
    )

    assert skew_aware_join(df, spark.range(1).toDF("key"), ["key"]).count() == 40


def test_first_per_key_preserves_nulls_in_selected_row(spark):
    df = create_df(
        spark, key=[None, None, "a"], order=[2, 1, 3], value=["late", None, "x"]
    )

    assert to_sorted_tuples(first_per_key(df, ["key"], ["order"], n=F.count("*"))) == [
        (None, 1, None, 2),
        ("a", 3, "x", 1),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("small_side", ["right", "left", "neither"])
def test_skew_aware_join_matches_builtin_join(
    spark, as_on_a_cluster, how, nulls_match, small_side
):
    left_keys = (
        ["left hot"] * 30
        + ["both hot"] * 9
        + ["unmatched hot"] * 9
        + [None] * 9
        + ["right hot", "a", "b"]
    )
    right_keys = (
        ["right hot"] * 300
        + ["both hot"] * 9
        + ["left hot", None, "a", "a"]
        + [f"r{n}" for n in range(300)]
    )
    left = create_df(spark, key=left_keys, x=[n % 2 for n in range(len(left_keys))])
    right = create_df(spark, key=right_keys, y=range(len(right_keys)))
    broadcast_threshold = {
        "right": 10**9,
        "left": estimated_bytes(left),
        "neither": -1,
    }[small_side]
    skewed_side = "both" if small_side == "neither" else "left"
    expected = left.join(
        right,
        left.key.eqNullSafe(right.key) if nulls_match else left.key == right.key,
        how,
    )

    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(broadcast_threshold)}
    ):
        actual = skew_aware_join(
            left, right, ["key"], how, nulls_match=nulls_match, skewed=skewed_side
        )
        assert_same_rows(actual, expected.drop(right.key))


def test_skew_aware_join_rejects_mismatched_key_types_to_avoid_inconsistent_salting(
    spark,
):
    with pytest.raises(TypeError):
        skew_aware_join(create_df(spark, key=[7]), create_df(spark, key=[7.0]), ["key"])


@pytest.mark.parametrize(
    ("partitions", "columns"),
    [(32, ["key"]), (1, ["key", "id"])],
    ids=["copies", "one split"],
)
def test_skew_aware_join_spreads_hot_key_across_partitions(
    spark, as_on_a_cluster, partitions, columns
):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    left = spark.range(0, 9_000, 1, partitions).withColumn("key", key).select(*columns)
    right = spark.range(9_000).withColumnRenamed("id", "key")

    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = (
            skew_aware_join(left, right, ["key"])
            .groupBy(F.spark_partition_id())
            .count()
        )
        assert max(count for _, count in to_sorted_tuples(partition_sizes)) < 2_000


@pytest.mark.parametrize("few_values", [False, True])
def test_value_positions_match_window_ranks(spark, draw, few_values):
    values = [
        draw.choice([None, 0.0, 7.0, 7.001, -1e300, 1e300, draw.uniform(-50, 50)])
        for _ in range(300)
    ]
    df = create_df(
        spark, kind=[draw.choice(["a", "a", None]) for _ in values], value=values
    )
    kind_window = Window.partitionBy("kind")
    expected = df.withColumns(
        {
            "ties": F.count("*").over(Window.partitionBy("kind", "value")),
            "below": F.rank().over(kind_window.orderBy("value")) - 1,
            "above": F.rank().over(kind_window.orderBy(F.desc("value"))) - 1,
        }
    )

    assert_same_rows(
        value_positions(df, ["kind"], "value", few_values=few_values),
        expected.distinct(),
    )


def test_order_statistics_match_numpy_percentiles(spark, draw):
    groups = {
        size: [draw.randrange(1_000) for _ in range(size)]
        for size in (1, 2, 3, 4, 51, 101, 250)
    }
    df = create_df(
        spark,
        size=[size for size in groups for _ in groups[size]],
        value=sum(groups.values(), []),
    )
    expected = [
        (
            size,
            *[
                np.percentile(values, percent, method=method)
                for percent in (33, 50)
                for method in ("lower", "higher")
            ],
        )
        for size, values in groups.items()
    ]

    assert (
        to_sorted_tuples(order_statistics(df, ["size"], "value", [33, 50])) == expected
    )


@pytest.mark.parametrize("size", [1, 3, 6, 401])
def test_tiles_match_ntile(spark, size):
    df = spark.range(size).select(F.md5(F.col("id").cast("string")).alias("key"))

    actual = spark.sql(tiles_sql("{rows}", "key", 4, "tile"), rows=df)

    assert_same_rows(
        actual, df.withColumn("tile", F.ntile(4).over(Window.orderBy("key")))
    )


def test_key_ranges_stay_small_when_most_keys_share_a_prefix(spark):
    df = spark.range(40_000).select(
        F.concat(F.when(F.col("id") % 9 > 0, "hot").otherwise("cold"), "id").alias(
            "key"
        )
    )

    key_ranges_df = spark.sql(key_ranges_sql("{rows}", "key"), rows=df)
    range_sizes = [
        size for _, size in to_sorted_tuples(key_ranges_df.groupBy("key_range").count())
    ]

    assert 100 < len(range_sizes) < 400
    assert max(range_sizes) < 2_000


def test_sliding_windows_match_builtin_windows(spark, draw):
    keys = [f"{draw.random():.12f}" for _ in range(500)]
    df = create_df(
        spark,
        key=keys,
        kind=draw.choices(["a", "b", "rare", None], [60, 30, 2, 8], k=500),
        value=range(500),
    )

    def build_window_columns(window):
        return {
            "sum": F.sum("value").over(window().rowsBetween(-3, 2)),
            "sum_of_kind": F.sum("value").over(window("kind").rowsBetween(-3, 2)),
            "next_of_kind": F.lead("key").over(window("kind")),
        }

    expected = df.withColumns(
        build_window_columns(lambda *cols: Window.partitionBy(*cols).orderBy("key"))
    )

    assert_same_rows(
        with_sliding_windows(df, "key", build_window_columns, before=3, after=2),
        expected,
    )


@pytest.mark.parametrize("max_edges_in_a_task", [0, 40, 10_000])
def test_connected_components_handles_long_chains_and_large_stars(
    spark, draw, max_edges_in_a_task
):
    nodes = draw.sample(range(10**12), 460)
    chain = nodes[:300]
    star = nodes[300:458]
    pair = nodes[458:]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], leaf) for leaf in star],
        pair,
        pair[::-1],
        (5, 5),
        (6, None),
    ]

    nodes_by_component = defaultdict(set)
    labels = connected_components(
        create_df(spark, a=[a for a, _ in edges], b=[b for _, b in edges]),
        max_edges_in_a_task,
    )
    for node, component in to_sorted_tuples(labels):
        nodes_by_component[component].add(node)

    assert sorted(nodes_by_component.values(), key=len) == [
        set(pair),
        set(star),
        set(chain),
    ]


def generate_random_sets(rng, num_sets, num_members):
    return {
        f"set {n:03}": {
            0,
            *rng.sample(range(num_members), rng.choice([1, 3, 3, 8, 25])),
        }
        for n in range(num_sets)
    }


def count_set_combinations(spark, sets):
    pairs = [(name, member) for name, members in sets.items() for member in members] * 2
    df = create_df(
        spark, name=[name for name, _ in pairs], member=[member for _, member in pairs]
    )
    return count_combinations(sets_per_member(df, "member", "name"))


def test_intersections_handles_member_shared_by_many_sets(spark, draw):
    sets = generate_random_sets(draw, 150, 200)
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a]), len(sets[b]))
        for a, b in combinations(sets, 2)
    ]

    actual = intersections(count_set_combinations(spark, sets))

    assert (
        to_sorted_tuples(actual, "name_a", "name_b", "members", "size_a", "size_b")
        == expected
    )


@pytest.mark.parametrize("candidates_per_pass", [1, 4, 18])
def test_greedy_cover_is_independent_of_candidates_per_pass(
    spark, draw, candidates_per_pass
):
    sets = generate_random_sets(draw, 24, 70)

    assert greedy_cover(
        count_set_combinations(spark, sets), candidates_per_pass
    ) == brute_force.greedy_set_cover(sets)
