"""Corpus sampling that matches target token shares by source, language, topic or any other columns simultaneously.

Documents with the same values in those columns form a cell. Iterative proportional fitting (Deming and Stephan, 1940)
assigns a factor to every value of every column and rakes the columns in turn until all marginals match. A cell's
sampling probability is the product of its factors, capped at one, so no document is repeated.

The first column may have high cardinality, such as hosts, because it is raked in Spark. Only the totals per
combination of the other columns are collected to the driver, subject to a size limit.
"""

import warnings
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelyard.functions.columns import (
    as_column,
    bind,
    collection_literal,
    with_pushdown_barrier,
)
from reelyard.llm.columns import text_or_empty, unwrap_rows, split_words, wrap_rows
from reelyard.operators.joins import skew_aware_join
from reelyard.sources.scratch import materialize, scratch_scope

MAX_COMBINATIONS = 100_000
_MIN_FACTOR = 1e-12

# Lowercase keywords per topic, for corpora without topic labels. The first matching topic is used.
TOPIC_KEYWORDS = {
    "legal": ("license", "copyright"),
    "software": ("password", "token", "function"),
    "contact": ("@", "http"),
}


@dataclass(frozen=True)
class PowerScaledTarget:
    """Target shares proportional to token counts raised to ``power``: 1 keeps the corpus distribution, 0 is uniform."""

    power: float


# Unnormalized weights keyed by the value as a string, or a power scaling rule. Values without a weight are excluded.
Target = Mapping[str | None, float] | PowerScaledTarget


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling probabilities.

    ``cells`` has one row per cell, with its values as ``key_0``, ``key_1`` and so on, ``tokens`` and ``probability``.
    ``error`` is the maximum relative error between a value's expected token count and its target.
    """

    columns: tuple[str, ...]
    cells: DataFrame
    sweeps: int
    error: float


def keyword_topic(
    text: Column | str, keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> Column:
    """Return the first topic with a case-insensitive keyword match in the text, or ``general`` if none matches."""

    def match_topic(lowercase_text: Column) -> Column:
        matches = [
            F.when(reduce(or_, map(lowercase_text.contains, words)), topic)
            for topic, words in keywords.items()
        ]
        return F.coalesce(*matches, F.lit("general"))

    return bind(F.lower(text_or_empty(text)), match_topic)


def fit_mixture(
    docs: DataFrame,
    targets: Mapping[str, Target],
    fraction: float,
    tokens: Column | str | None = None,
    tolerance: float = 0.002,
    max_sweeps: int = 50,
) -> Mixture:
    """Fit sampling probabilities that keep ``fraction`` of all tokens and match each column's target distribution.

    ``tokens`` is a document's weight and defaults to its word count; null and negative weights count as zero. A null
    key is its own category. A value with too few tokens for its share is fully sampled, and the shortfall is
    redistributed. If the targets conflict with each other or the fraction, the first column's target is met and a
    warning reports the error.
    """
    if not targets or not 0 < fraction <= 1:
        raise ValueError(
            "There must be a target, and the fraction must be above 0 and at most 1"
        )
    first_target, *secondary_targets = targets.values()
    keys = _key_columns(targets)
    _, *secondary_keys = keys
    tokens = (
        F.size(split_words("text"))
        if tokens is None
        else F.greatest(as_column(tokens), F.lit(0))
    )

    with scratch_scope(docs.sparkSession) as keep:
        cells = (
            wrap_rows(docs, **keys, tokens=tokens.cast("double"))
            .groupBy(*keys)
            .agg(F.sum("tokens").alias("tokens"))
        )
        cells = cells.withColumn(
            "combination", F.to_json(F.array(*secondary_keys).cast("array<string>"))
        )
        cells = materialize(cells.withColumn("weight", _weight_column(first_target)))
        usable_tokens = F.sum(
            F.when(F.col("weight") > 0, F.col("tokens")).otherwise(0)
        ).alias("usable")
        totals = cells.groupBy("combination", *secondary_keys).agg(
            usable_tokens, F.sum("tokens").alias("all")
        )
        totals = totals.orderBy("combination").take(MAX_COMBINATIONS + 1)
        if len(totals) > MAX_COMBINATIONS:
            raise ValueError(
                f"Only the first column may have more than {MAX_COMBINATIONS} values or combinations"
            )

        budget = fraction * sum(row.all for row in totals)
        combinations = {
            row.combination: tuple(row[key] for key in secondary_keys) for row in totals
        }
        marginals = _SecondaryMarginals(
            secondary_targets,
            {combinations[row.combination]: row.usable for row in totals},
            budget,
        )

        def with_factors() -> DataFrame:
            factors = collection_literal(
                {key: marginals.factor(values) for key, values in combinations.items()},
                "map<string, double>",
            )
            return cells.withColumn("factor", factors[F.col("combination")])

        level = _water_filling_level(with_factors(), budget)
        for sweep in range(1, max_sweeps + 1):
            raked = _rake_first_column(with_factors(), level)
            expected = (
                raked.groupBy("combination")
                .agg(F.sum(F.col("tokens") * F.col("probability")))
                .collect()
            )
            error = marginals.rake(
                {combinations[key]: total for key, total in sorted(expected)}
            )
            if error <= tolerance:
                break
        else:
            warnings.warn(
                f"The targets cannot all be met: one is missed by {error:.1%}",
                stacklevel=2,
            )
        # Round off the floating-point noise caused by Spark's nondeterministic summation order.
        fitted = raked.select(
            *keys, "tokens", F.round("probability", 12).alias("probability")
        )
        return Mixture(tuple(targets), keep(fitted), sweep, error)


def sample_mixture(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Sample each document with its cell's probability, which is added as ``sample_probability``.

    Sampling hashes the seed, ``doc_id`` and ``text``, so it is deterministic and duplicate rows are kept or dropped
    together. Documents without tokens are sampled like any other. Documents whose cell is not in the mixture are dropped.
    """
    keys = _key_columns(mixture.columns)
    cell = with_pushdown_barrier(
        F.struct(*[column.alias(name) for name, column in keys.items()])
    )
    keyed_docs = wrap_rows(docs, cell=cell).select("row", "cell.*")
    joined = skew_aware_join(
        keyed_docs, mixture.cells.drop("tokens"), list(keys), "left", nulls_match=True
    )
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row.doc_id", "row.text"), 11)
        / 2**53
    )
    return unwrap_rows(
        joined.filter(uniform_draw < F.col("probability")),
        sample_probability=F.col("probability"),
    )


def _key_columns(columns: Sequence[str]) -> dict[str, Column]:
    return {
        f"key_{index}": F.col(name).cast("string") for index, name in enumerate(columns)
    }


def _weight_column(target: Target) -> Column:
    """Return the target weight of each cell's value in the first column."""
    if isinstance(target, PowerScaledTarget):
        available_tokens = F.sum("tokens").over(Window.partitionBy("key_0"))
        return F.when(
            available_tokens > 0, F.pow(available_tokens, target.power)
        ).otherwise(0.0)
    weight_map = collection_literal(
        {value: weight for value, weight in target.items() if value is not None},
        "map<string, double>",
    )
    weight = F.when(F.col("key_0").isNull(), target.get(None)).otherwise(
        F.try_element_at(weight_map, "key_0")
    )
    return F.coalesce(weight, F.lit(0.0))


def _water_filling_level(cells: DataFrame, budget: float) -> float:
    """Find the tokens per unit of weight that meet the budget, capping each first-column value at its available tokens."""
    eligible = (
        cells.filter("factor > 0 AND weight > 0")
        .groupBy("key_0", "weight")
        .agg(F.sum("tokens").alias("supply"))
    )
    level, prev_n_saturated = 0.0, -1
    while True:
        is_saturated = F.col("supply") <= level * F.col("weight")
        aggregations = [F.count_if(is_saturated)]
        aggregations += [
            F.sum(F.when(is_saturated, F.col("supply"))),
            F.sum(F.when(~is_saturated, F.col("weight"))),
        ]
        n_saturated, saturated_tokens, remaining_weight = eligible.agg(
            *aggregations
        ).first()
        if n_saturated <= prev_n_saturated or remaining_weight is None:
            return level
        level = (budget - (saturated_tokens or 0)) / remaining_weight
        prev_n_saturated = n_saturated


def _rake_first_column(cells: DataFrame, level: float) -> DataFrame:
    """Add the probabilities at which each value of the first column meets its target, given the other factors.

    Cells saturate at a probability of one in descending factor order. Each candidate saturation cutoff gives a lower
    bound on the scale for the remaining cells, so the correct scale is the maximum over all cutoffs.
    """
    key_window = Window.partitionBy("key_0")
    cumulative_window = key_window.orderBy("factor", "combination")
    tokens = F.when(F.col("factor") > 0, F.col("tokens")).otherwise(0)
    saturated_tokens = F.sum(tokens).over(key_window) - F.sum(tokens).over(
        cumulative_window
    )
    scale = F.try_divide(
        level * F.col("weight") - saturated_tokens,
        F.sum(tokens * F.col("factor")).over(cumulative_window),
    )
    max_scale = F.greatest(F.max("scale").over(key_window), F.lit(0.0))
    return cells.withColumn("scale", scale).withColumn(
        "probability", F.least(max_scale * F.col("factor"), F.lit(1.0))
    )


class _SecondaryMarginals:
    """Target marginals and raking factors for all columns after the first."""

    def __init__(
        self,
        targets: Sequence[Target],
        available_tokens: Mapping[tuple, float],
        budget: float,
    ):
        def has_positive_weights(combination: tuple) -> bool:
            return all(
                isinstance(t, PowerScaledTarget) or t.get(value, 0) > 0
                for t, value in zip(targets, combination)
            )

        available_tokens = {
            key: tokens
            for key, tokens in available_tokens.items()
            if tokens and has_positive_weights(key)
        }
        self._goals = [
            _allocate_budget(target, _marginal_totals(available_tokens, axis), budget)
            for axis, target in enumerate(targets)
        ]
        self._factors = [dict.fromkeys(quotas, 1.0) for quotas in self._goals]

    def factor(self, combination: tuple) -> float:
        product = 1.0
        for factors, value in zip(self._factors, combination):
            product *= factors.get(value, 0.0)
        return product

    def rake(self, expected: Mapping[tuple, float]) -> float:
        """Scale each column to its target in turn, and return the maximum relative error before scaling."""
        error = 0.0
        for axis, quotas in enumerate(self._goals):
            marginal = _marginal_totals(expected, axis)
            error = max(
                [
                    error,
                    *(
                        abs(marginal[value] / quota - 1)
                        for value, quota in quotas.items()
                    ),
                ]
            )
        for axis, (quotas, factors) in enumerate(zip(self._goals, self._factors)):
            ratios = {
                value: quotas[value] / total
                for value, total in _marginal_totals(expected, axis).items()
                if total
            }
            expected = {
                combination: total * ratios.get(combination[axis], 1)
                for combination, total in expected.items()
            }
            scaled = {
                value: factor * ratios.get(value, 1)
                for value, factor in factors.items()
            }
            max_factor = max(scaled.values(), default=1)
            factors.update(
                {
                    value: max(factor / max_factor, _MIN_FACTOR)
                    for value, factor in scaled.items()
                }
            )
        return error


def _marginal_totals(table: Mapping[tuple, float], axis: int) -> Counter:
    totals = Counter()
    for combination, tokens in table.items():
        totals[combination[axis]] += tokens
    return totals


def _allocate_budget(
    target: Target, available_tokens: Mapping[str | None, float], budget: float
) -> dict[str | None, float]:
    """Allocate the token budget in proportion to the weights, capping each value at its available tokens."""
    is_power_scaled = isinstance(target, PowerScaledTarget)
    weights = {
        value: tokens ** target.power if is_power_scaled else target[value]
        for value, tokens in available_tokens.items()
    }
    quotas = {}
    remaining_weight = sum(weights.values())
    for value in sorted(
        available_tokens, key=lambda value: available_tokens[value] / weights[value]
    ):
        quotas[value] = min(
            available_tokens[value], budget * weights[value] / remaining_weight
        )
        budget = budget - quotas[value]
        remaining_weight = remaining_weight - weights[value]
    return quotas
