"""Deduplicate rows by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row per key, plus any named aggregates over all of the key's rows. Null keys compare equal.

    ``order_by`` must be unique within each key. Uses an aggregation rather than a window, so skewed keys are
    reduced to one row per task before the shuffle and unused columns can be pruned.
    """
    return _one_per_key(F.min_by, df, keys, order_by, aggregates)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row per key. See `first_per_key` for details."""
    return _one_per_key(F.max_by, df, keys, order_by, aggregates)


def _one_per_key(
    agg_func: Callable[[str, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    sort_key = F.struct(*order_by) if len(order_by) > 1 else F.col(order_by[0])
    retained_cols = [name for name in df.columns if name not in aggregates]
    value_exprs = [
        agg_func(name, sort_key).alias(name)
        for name in retained_cols
        if name not in keys
    ]
    aggregate_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return (
        df.groupBy(*keys)
        .agg(*value_exprs, *aggregate_exprs)
        .select(*retained_cols, *aggregates)
    )
