"""Sizes, intersections and greedy set cover for overlapping sets, such as titles per platform or genre.

Members that belong to exactly the same sets are pre-aggregated, so downstream work scales with the
number of distinct combinations rather than the number of members.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from reelyard.operators.sizing import shuffle_partitions
from reelyard.sources.scratch import materialize

_SETS_PER_SLICE = 64
# Each greedy set cover pass collects at most 2 ** CANDIDATES_PER_PASS counts to the driver.
CANDIDATES_PER_PASS = 18


def sets_per_member(memberships: DataFrame, member_col: str, set_col: str) -> DataFrame:
    """Return one row per member, with its sorted distinct set names in ``sets``."""
    return memberships.groupBy(member_col).agg(
        F.sort_array(F.collect_set(set_col)).alias("sets")
    )


def count_combinations(members: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Materialize one row per distinct ``sets`` array, with its ``members`` count and any extra aggregates."""
    agg_exprs = [expr.alias(name) for name, expr in extra_aggs.items()]
    return materialize(
        members.groupBy("sets").agg(F.count("*").alias("members"), *agg_exprs)
    )


def set_sizes(combinations: DataFrame) -> DataFrame:
    """Return the ``name`` and ``size`` of each set."""
    memberships = combinations.select(F.explode("sets").alias("name"), "members")
    return memberships.groupBy("name").agg(F.sum("members").alias("size"))


def intersections(combinations: DataFrame) -> DataFrame:
    """Return each pair of intersecting sets (``name_a`` < ``name_b``) with both set sizes and the summed columns.

    Pairs are aggregated map-side, and very long combinations are sliced across multiple tasks.
    """
    sum_exprs = [
        F.sum(name).alias(name) for name in combinations.columns if name != "sets"
    ]
    slices = (
        combinations.filter(F.size("sets") > 1)
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(1), F.size("sets") - 1, F.lit(_SETS_PER_SLICE))),
        )
        .repartition(shuffle_partitions(combinations), "sets", "start")
    )
    pair_totals = (
        slices.select(
            "*",
            F.posexplode(F.slice("sets", "start", _SETS_PER_SLICE)).alias(
                "index", "name_a"
            ),
        )
        .withColumn(
            "name_b",
            F.explode(
                F.slice("sets", F.col("start") + F.col("index") + 1, F.size("sets"))
            ),
        )
        .groupBy("name_a", "name_b")
        .agg(*sum_exprs)
    )
    sizes = set_sizes(combinations)
    return pair_totals.join(sizes.toDF("name_a", "size_a"), "name_a").join(
        sizes.toDF("name_b", "size_b"), "name_b"
    )


def greedy_cover(
    combinations: DataFrame, candidates_per_pass: int = CANDIDATES_PER_PASS
) -> list[tuple[str, int]]:
    """Run greedy set cover and return ``(set name, marginal gain)`` in selection order, breaking ties by name.

    Each pass computes multiple greedy steps exactly. It counts uncovered members by which top candidate sets
    contain them, then selects candidates while they beat the best excluded set, whose gain can only decrease.
    """
    steps: list[tuple[str, int]] = []
    uncovered = combinations
    while (
        top_sets := set_sizes(uncovered)
        .orderBy(F.desc("size"), "name")
        .take(candidates_per_pass + 1)
    ):
        candidates = sorted(row.name for row in top_sets[:candidates_per_pass])
        best_excluded = (
            top_sets[candidates_per_pass]
            if len(top_sets) > candidates_per_pass
            else None
        )
        selected = _run_greedy_steps(
            candidates, *_count_members_by_mask(uncovered, candidates), best_excluded
        )
        steps += selected
        if best_excluded is None:
            break
        uncovered = uncovered.filter(
            ~F.arrays_overlap("sets", F.lit([name for name, _ in selected]))
        )
    return steps


def _count_members_by_mask(
    combinations: DataFrame, names: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct bitmasks and their member counts, where bit i marks membership in ``names[i]``."""
    bits = [
        F.when(F.array_contains("sets", name), 1 << bit).otherwise(0)
        for bit, name in enumerate(names)
    ]
    masks, member_counts = (
        combinations.groupBy(sum(bits)).agg(F.sum("members")).toArrow().columns
    )
    return masks.to_numpy(), member_counts.to_numpy()


def _run_greedy_steps(
    names: list[str],
    masks: np.ndarray,
    member_counts: np.ndarray,
    best_excluded: Row | None,
) -> list[tuple[str, int]]:
    """Greedily select from the sorted ``names`` until no gain remains or ``best_excluded`` could be selected next."""
    selected = []
    while True:
        gains = [
            int(member_counts[masks & (1 << bit) != 0].sum())
            for bit in range(len(names))
        ]
        best = gains.index(max(gains))
        if gains[best] == 0 or (
            best_excluded is not None
            and (-best_excluded.size, best_excluded.name) < (-gains[best], names[best])
        ):
            return selected
        selected.append((names[best], gains[best]))
        is_uncovered = masks & (1 << best) == 0
        masks, member_counts = masks[is_uncovered], member_counts[is_uncovered]
