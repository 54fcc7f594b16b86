"""Deterministic holdout splitting and model evaluation against a naive baseline."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelyard.sources.scratch import materialize

log = logging.getLogger(__name__)

SEED = 42
_FOLDS = 5


@dataclass(frozen=True)
class EvaluationResult:
    """Predictions with the model and baseline holdout scores. Scores are None if the holdout set is empty."""

    predictions: DataFrame
    score: float | None
    baseline: float | None


def hash_bucket(num_buckets: Column | int) -> Column:
    """Hash ``imdb_id`` to a uniformly distributed bucket in ``[0, num_buckets)`` that is stable across runs."""
    return F.pmod(F.xxhash64("imdb_id", F.lit(SEED)), F.lit(num_buckets)).cast("int")


def is_held_out() -> Column:
    """Return a predicate that selects the holdout set, about 20% of titles."""
    return hash_bucket(_FOLDS) == 0


def evaluate(
    predictions: DataFrame,
    held_out: Column,
    metric_name: str,
    score: Column,
    baseline: Column,
) -> EvaluationResult:
    """Materialize the predictions, then compute and log the model and baseline scores on the holdout set."""
    materialized_df = materialize(predictions)
    result = EvaluationResult(
        materialized_df, *materialized_df.filter(held_out).agg(score, baseline).first()
    )
    log.info(
        "Held-out %s: %s, against %s for the baseline",
        metric_name,
        result.score,
        result.baseline,
    )
    return result
