"""Exact ranks and quantiles, computed from value counts to avoid sorting a whole group in one partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelyard.operators.joins import skew_aware_join
from reelyard.operators.sizing import fits_broadcast, materialize_for_size_stats

# Bands are log-scale buckets 0.4% apart, so fewer than 400,000 of them cover the full double range.
_BANDS_PER_LOG_UNIT = 256


def value_positions_sql(
    source: str, group_cols: Sequence[str], value_col: str, *, few_values: bool = False
) -> str:
    """Build SQL that returns one row per group and distinct numeric value, with its position in the group.

    ``ties``, ``below`` and ``above`` count the rows with an equal, lower and higher value. Nulls sort lowest.
    Cumulative counts are computed within log-scale bands and then across bands. Set ``few_values`` to skip
    banding for columns known to have low cardinality.
    """

    def column_list(*names: str) -> str:
        return ", ".join([*group_cols, *names])

    def window_spec(order_by: str) -> str:
        return (
            f"PARTITION BY {column_list()} ORDER BY {order_by}"
            if group_cols
            else f"ORDER BY {order_by}"
        )

    counts_sql = f"SELECT {column_list(value_col)}, count(*) AS ties FROM {source} GROUP BY {column_list(value_col)}"
    if few_values:
        return f"""
            SELECT {column_list(value_col)}, ties,
                   sum(ties) OVER ({window_spec(value_col)}) - ties AS below,
                   sum(ties) OVER ({window_spec(f"{value_col} DESC")}) - ties AS above
            FROM ({counts_sql})"""

    join_condition = " AND ".join(
        f"banded.{name} <=> bands.{name}" for name in [*group_cols, "band"]
    )
    return f"""
        WITH banded AS (
            SELECT *, CAST(signum({value_col}) * log1p(abs(double({value_col}))) * {_BANDS_PER_LOG_UNIT} AS INT) AS band
            FROM ({counts_sql})
        ), bands AS (
            SELECT {column_list("band")},
                   sum(sum(ties)) OVER ({window_spec("band")}) - sum(ties) AS below_band,
                   sum(sum(ties)) OVER ({window_spec("band DESC")}) - sum(ties) AS above_band
            FROM banded GROUP BY {column_list("band")}
        )
        SELECT {column_list(value_col)}, ties,
               below_band + sum(ties) OVER (PARTITION BY {column_list("band")} ORDER BY {value_col}) - ties AS below,
               above_band + sum(ties) OVER (PARTITION BY {column_list("band")} ORDER BY {value_col} DESC) - ties AS above
        FROM (SELECT banded.*, below_band, above_band FROM banded JOIN bands ON {join_condition})"""


def ranks_sql(source: str, value_col: str, **group_cols_by_alias: Sequence[str]) -> str:
    """Build SQL computing ``rank() OVER (PARTITION BY group_cols ORDER BY value_col DESC)`` for each alias, with one
    row per group and distinct value. Intended for low-cardinality columns whose distinct values one task can sort.
    """
    key_sql = ", ".join(
        [
            *dict.fromkeys(
                name
                for group_cols in group_cols_by_alias.values()
                for name in group_cols
            ),
            value_col,
        ]
    )

    def rank_expr(group_cols: Sequence[str]) -> str:
        window = f"{'PARTITION BY' if group_cols else ''} {', '.join(group_cols)} ORDER BY {value_col} DESC"
        return f"sum(count(*)) OVER ({window}) - sum(count(*)) OVER ({window} RANGE CURRENT ROW) + 1"

    ranks = ", ".join(
        f"{rank_expr(group_cols)} AS {alias}"
        for alias, group_cols in group_cols_by_alias.items()
    )
    return f"SELECT {key_sql}, {ranks} FROM {source} GROUP BY {key_sql}"


def value_positions(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    *,
    few_values: bool = False,
) -> DataFrame:
    """Run `value_positions_sql` on a DataFrame."""
    return df.sparkSession.sql(
        value_positions_sql("{rows}", group_cols, value_col, few_values=few_values),
        rows=df,
    )


def with_position(
    df: DataFrame,
    reference_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    *,
    few_values: bool = False,
    **columns: Column,
) -> DataFrame:
    """Add columns derived from the ``below``, ``ties`` and ``above`` counts of each row's value in ``reference_df``."""
    join_keys = [*group_cols, value_col]
    positions = value_positions(
        reference_df, group_cols, value_col, few_values=few_values
    ).withColumns(columns)
    return skew_aware_join(
        df,
        materialize_for_size_stats(positions.select(*join_keys, *columns)),
        join_keys,
        "left",
        nulls_match=True,
    )


def order_statistics(
    df: DataFrame, group_cols: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return the two values that bracket each percentile in each group, ignoring nulls.

    ``lower_<p>`` and ``upper_<p>`` are the values at the floor and ceiling of the zero-based index ``p% * (n - 1)``.
    A value in the group is >= the interpolated percentile if and only if it is >= ``upper_<p>``.
    """
    bounds = [
        F.expr(
            f"max({value_col}) FILTER (WHERE below <= ({percentile} * (below + ties + above - 1) + {rounding_offset}) div 100)"
        ).alias(f"{side}_{percentile}")
        for percentile in percentiles
        for side, rounding_offset in (("lower", 0), ("upper", 99))
    ]
    non_null_df = df.select(*group_cols, value_col).filter(F.isnotnull(value_col))
    return (
        value_positions(
            non_null_df, group_cols, value_col, few_values=fits_broadcast(non_null_df)
        )
        .groupBy(*group_cols)
        .agg(*bounds)
    )
