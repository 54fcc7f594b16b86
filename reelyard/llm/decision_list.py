"""Decision lists of threshold rules, learned by sequential covering (Fürnkranz and Widmer, 1994; Cohen, 1995).

Each rule is grown on two thirds of the remaining examples, one threshold at a time by FOIL information gain, and pruned
on the held-out third. If it passes validation there, it is appended to the list and the examples it covers are removed.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Features = Mapping[str, np.ndarray]

# A rule can fail because of an unlucky grow/prune split, so only stop after this many consecutive failures.
_MAX_ATTEMPTS = 3


@dataclass(frozen=True)
class Threshold:
    feature: str
    is_above: bool
    value: float

    def holds(self, features: Mapping[str, np.ndarray | Column]) -> np.ndarray | Column:
        values = features[self.feature]
        return values > self.value if self.is_above else values <= self.value

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.is_above else '<='} {self.value!r}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of thresholds, with its support (examples covered) and precision (fraction of them positive)."""

    thresholds: tuple[Threshold, ...]
    support: int
    precision: float

    def __str__(self) -> str:
        return " AND ".join(map(str, self.thresholds))


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules for the positive class. Examples that match no rule are classified as negative."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build a single ``CASE`` expression that returns the text of the first matching rule, or null."""
        case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(_covers(rule.thresholds, features), str(rule))
        return case_expr


def learn_decision_list(
    features: Features,
    is_positive: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 3,
    max_rules: int = 32,
    seed: int = 0,
) -> DecisionList:
    """Learn rules that each cover at least ``min_support`` new examples and meet ``min_precision`` on held-out data."""
    rng = np.random.default_rng(seed)
    rules = []
    failures = 0
    while (
        is_positive.sum() >= min_support
        and len(rules) < max_rules
        and failures < _MAX_ATTEMPTS
    ):
        is_holdout = np.zeros(len(is_positive), bool)
        for class_mask in (is_positive, ~is_positive):
            is_holdout[rng.permutation(np.flatnonzero(class_mask))[2::3]] = True
        unpruned = _grow_rule(_subset(features, ~is_holdout), is_positive[~is_holdout])
        thresholds = _prune_rule(
            unpruned, _subset(features, is_holdout), is_positive[is_holdout]
        )

        covered = (
            _covers(thresholds, features)
            if thresholds
            else np.zeros(len(is_positive), bool)
        )
        holdout_labels = is_positive[covered & is_holdout]
        has_support = covered.sum() >= min_support and len(holdout_labels) > 0
        if (
            not has_support
            or min(holdout_labels.mean(), is_positive[covered].mean()) < min_precision
        ):
            failures += 1
            continue
        rules.append(
            Rule(
                tuple(thresholds),
                int(covered.sum()),
                float(is_positive[covered].mean()),
            )
        )
        features = _subset(features, ~covered)
        is_positive = is_positive[~covered]
        failures = 0
    return DecisionList(tuple(rules))


def _covers(
    thresholds: Sequence[Threshold], features: Mapping[str, np.ndarray | Column]
) -> np.ndarray | Column:
    return reduce(and_, [threshold.holds(features) for threshold in thresholds])


def _subset(features: Features, mask: np.ndarray) -> Features:
    return {name: values[mask] for name, values in features.items()}


def _grow_rule(features: Features, is_positive: np.ndarray) -> list[Threshold]:
    """Greedily add the highest-gain threshold until no negative examples are covered or no split has positive gain."""
    thresholds = []
    while is_positive.any() and not is_positive.all():
        splits = [
            split
            for name in features
            for split in _find_best_splits(name, features[name], is_positive)
        ]
        gain, threshold = max(splits, key=lambda split: split[0], default=(0, None))
        if gain <= 0:
            break
        thresholds.append(threshold)
        covered = threshold.holds(features)
        features, is_positive = _subset(features, covered), is_positive[covered]
    return thresholds


def _find_best_splits(
    name: str, values: np.ndarray, is_positive: np.ndarray
) -> list[tuple[float, Threshold]]:
    """Return the best ``>`` and ``<=`` splits on a feature as (gain, threshold) pairs."""
    uniques, inverse = np.unique(values, return_inverse=True)
    if len(uniques) < 2:
        return []
    cum_counts = np.cumsum(
        [np.bincount(inverse, is_positive), np.bincount(inverse)], axis=1
    )
    splits = []
    for is_above, (positives, totals) in (
        (True, cum_counts[:, -1:] - cum_counts[:, :-1]),
        (False, cum_counts[:, :-1]),
    ):
        gains = positives * np.log2(
            np.maximum(positives, 1) / totals / is_positive.mean()
        )
        best = int(gains.argmax())
        splits.append(
            (
                float(gains[best]),
                Threshold(
                    name, is_above, _round_split_value(*uniques[best : best + 2])
                ),
            )
        )
    return splits


def _round_split_value(low: float, high: float) -> float:
    """Pick a value with few significant digits from the middle half of the interval, to keep rules readable."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 16))
    return next(
        (
            value
            for value in rounded
            if abs(value - midpoint) < (high - low) / 4 and value < high
        ),
        float(low),
    )


def _prune_rule(
    thresholds: list[Threshold], features: Features, is_positive: np.ndarray
) -> list[Threshold]:
    """Return the shortest prefix of the thresholds that maximizes true positives minus false positives."""

    def score_prefix(length: int) -> int:
        covered_labels = is_positive[_covers(thresholds[:length], features)]
        return 2 * covered_labels.sum() - len(covered_labels)

    return thresholds[: max(range(1, len(thresholds) + 1), key=score_prefix, default=0)]
