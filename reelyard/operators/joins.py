"""Skew-aware equi-joins that prevent a hot key from overloading a single task."""

import re
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from reelyard.operators.shaping import union_all
from reelyard.operators.sizing import find_hot_keys, fits_broadcast, shuffle_partitions

Skew = Literal["left", "both", "neither"]

_SALTS_PER_PARTITION = 4
_MAX_SALTS = 8_192


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
    skewed: Skew = "left",
) -> DataFrame:
    """Join on keys with matching names and types. ``how`` is inner, left, semi or anti; left columns come first.

    * If the right side is known to be small, it is broadcast.
    * Otherwise, if the left side is known to be small, its keys pre-filter the right side with a broadcast
      semi join, so a small batch never triggers a shuffle of a large stored table.
    * Otherwise, both sides are shuffled, with hot keys salted and their matching rows replicated for each
      salt. ``skewed`` names the sides that can have duplicate keys; only those are sampled for hot keys.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"Unsupported join type: {how}")
    if any(left.schema[key].dataType != right.schema[key].dataType for key in keys):
        raise TypeError(f"The keys {list(keys)} must have the same types on both sides")
    keys_only = how in ("semi", "anti")
    if keys_only:
        right = right.select(*keys)

    def deduplicate_if_keys_only(df: DataFrame) -> DataFrame:
        return df.distinct() if keys_only else df

    if fits_broadcast(right):
        return _join(
            left, F.broadcast(deduplicate_if_keys_only(right)), keys, how, nulls_match
        )
    if skewed != "both" and fits_broadcast(left):
        filtered_right = _join(
            right, F.broadcast(left.select(*keys).distinct()), keys, "semi", nulls_match
        )
        return _join(
            left, deduplicate_if_keys_only(filtered_right), keys, how, nulls_match
        )
    return salted_join(
        left,
        deduplicate_if_keys_only(right),
        keys,
        how,
        nulls_match=nulls_match,
        skewed=skewed,
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
    skewed: Skew = "left",
) -> DataFrame:
    """Join with hot keys salted. This is the `skew_aware_join` fallback; use it if size estimates are unreliable."""
    if not nulls_match:
        right = right.dropna(subset=list(keys))
    is_hot_left = find_hot_keys(left, keys) if skewed != "neither" else None
    is_hot_right = (
        find_hot_keys(right, keys)
        if skewed == "both" and how in ("inner", "left")
        else None
    )

    def salt_and_join(
        right_df: DataFrame, join_type: str, right_hot_condition: Column | None = None
    ) -> DataFrame:
        left_df, salt_cols = left, []
        if is_hot_left is not None:
            salt_cols.append("_left_salt")
            left_df, right_df = _salt_and_replicate(
                left_df, right_df, is_hot_left, salt_cols[-1]
            )
        if right_hot_condition is not None:
            salt_cols.append("_right_salt")
            right_df, left_df = _salt_and_replicate(
                right_df, left_df, right_hot_condition, salt_cols[-1]
            )
        return _join(
            left_df, right_df, [*keys, *salt_cols], join_type, nulls_match
        ).drop(*salt_cols)

    if is_hot_right is None or how == "inner":
        return salt_and_join(right, how, is_hot_right)
    # A replicated left row may have no match for some of its salts, so unmatched rows need a separate anti join.
    return union_all(
        [
            salt_and_join(right, "inner", is_hot_right),
            salt_and_join(right.select(*keys).distinct(), "anti"),
        ]
    )


def _salt_and_replicate(
    skewed_df: DataFrame, other_df: DataFrame, is_hot: Column, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    """Assign one salt to each hot-key row of ``skewed_df``, and replicate those of ``other_df`` for every salt.

    The salt hashes the row and its input partition ID, so identical rows are distributed too. Unlike a random
    number or a row counter, it is deterministic across task retries.
    """
    salt_count = F.when(
        is_hot, min(_SALTS_PER_PARTITION * shuffle_partitions(skewed_df), _MAX_SALTS)
    ).otherwise(1)
    hash_cols = [
        col
        for field in skewed_df.schema
        for col in _hashable_parts(F.col(f"`{field.name}`"), field.dataType)
    ]
    return (
        skewed_df.withColumn(
            salt_col, F.pmod(F.hash(F.spark_partition_id(), *hash_cols), salt_count)
        ),
        other_df.withColumn(salt_col, F.explode(F.sequence(F.lit(0), salt_count - 1))),
    )


def _hashable_parts(column: Column, data_type: DataType) -> list[Column]:
    """Flatten structs and drop fields that contain maps or variants, which Spark cannot hash."""
    if isinstance(data_type, StructType):
        return [
            col
            for field in data_type
            for col in _hashable_parts(column[field.name], field.dataType)
        ]
    return [] if re.search("map<|variant", data_type.simpleString()) else [column]


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, nulls_match: bool
) -> DataFrame:
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        (
            F.col(left_key).eqNullSafe(F.col(right_key))
            if nulls_match
            else F.col(left_key) == F.col(right_key)
        )
        for left_key, right_key in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )
