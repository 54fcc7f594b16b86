"""Global ntile and sliding window functions that avoid a single-partition sort.

Rows are ordered by a unique string sort key. Sampled keys split the table into about sqrt(n) contiguous
ranges of about sqrt(n) rows, so both the size and the number of ranges stay small, however many rows
share a year or a rating. The sample depends only on the keys, so it is deterministic across task retries.
"""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reelyard.operators.shaping import union_all

# Binary search step sizes. These cap the number of ranges, and therefore the size of every broadcast.
_SEARCH_STEPS = tuple(2**power for power in reversed(range(17)))
_MAX_BOUNDARIES = sum(_SEARCH_STEPS)


def key_ranges_sql(source: str, sort_key: str) -> str:
    """Build SQL that adds ``sort_key`` and its range index, ``key_range``, to each source row."""
    # Spark inlines the boundaries instead of copying them into every row, because they are referenced once
    # and this generator isolates them in their own projection.
    keyed_sql = f"SELECT *, explode(array({sort_key})) AS sort_key FROM {source}"
    boundaries_sql = f"""
        SELECT struct(sort_array(collect_list(sort_key)) AS keys,
                      filter(array{_SEARCH_STEPS}, step -> step <= count(*)) AS steps)
        FROM (
            SELECT sort_key FROM ({keyed_sql})
            WHERE abs(xxhash64(sort_key) / pow(2, 63)) * (SELECT sqrt(count(*)) FROM {source}) < 1
            ORDER BY xxhash64(sort_key), sort_key LIMIT {_MAX_BOUNDARIES}
        )"""
    binary_search_sql = """
        transform(array(boundaries), search -> aggregate(search.steps, 0, (passed, step) ->
            if(get(search.keys, passed + step - 1) <= sort_key, passed + step, passed)))[0]"""
    return f"""
        SELECT * EXCEPT (boundaries), {binary_search_sql} AS key_range
        FROM (SELECT *, ({boundaries_sql}) AS boundaries FROM ({keyed_sql}))"""


def tiles_sql(source: str, sort_key: str, num_tiles: int, output_col: str) -> str:
    """Build SQL that adds the equivalent of ``ntile(num_tiles) OVER (ORDER BY sort_key)`` as ``output_col``."""
    offsets = [
        f"{tile} * (total div {num_tiles}) + least({tile}, total % {num_tiles})"
        for tile in range(1, num_tiles)
    ]
    tile_number_sql = " + ".join(
        ["1", *[f"int(rows_before >= {offset})" for offset in offsets]]
    )
    return f"""
        WITH ranged AS ({key_ranges_sql(source, sort_key)}),
        ranges AS (
            SELECT key_range, sum(count(*)) OVER (ORDER BY key_range) - count(*) AS range_start,
                   sum(count(*)) OVER () AS total
            FROM ranged GROUP BY key_range
        ), numbered AS (
            SELECT /*+ BROADCAST(ranges) */ ranged.*, total,
                   range_start + row_number() OVER (PARTITION BY ranged.key_range ORDER BY sort_key) - 1 AS rows_before
            FROM ranged LEFT JOIN ranges ON ranged.key_range = ranges.key_range
        )
        SELECT * EXCEPT (sort_key, key_range, total, rows_before), {tile_number_sql} AS {output_col} FROM numbered"""


def with_sliding_windows(
    df: DataFrame,
    sort_key: str,
    build_columns: Callable[[Callable[..., WindowSpec]], Mapping[str, Column]],
    *,
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Add window columns that read at most ``before`` preceding and ``after`` following rows in sort key order.

    ``sort_key`` is a SQL expression. ``build_columns`` receives a function that returns the window spec,
    either global or partitioned by the given columns::

        with_sliding_windows(titles, "imdb_id", lambda window: {"previous": F.lag("title").over(window())}, before=1)

    Each key range is evaluated independently, padded with copies of the rows just outside its boundaries.
    """
    window_specs: dict[tuple[str, ...], WindowSpec] = {}

    def get_window(*group_cols: str) -> WindowSpec:
        return window_specs.setdefault(
            group_cols, Window.partitionBy("key_range", *group_cols).orderBy("sort_key")
        )

    window_cols = dict(build_columns(get_window))
    ranged_df = df.sparkSession.sql(key_ranges_sql("{rows}", sort_key), rows=df)
    boundary_dfs = [
        _replicate_boundary_rows(
            ranged_df,
            group_cols,
            _finest_partitioning(group_cols, window_specs),
            overlap,
            forward,
        )
        for group_cols in window_specs
        for overlap, forward in ((before, True), (after, False))
        if overlap
    ]
    padded_df = ranged_df.withColumn("is_copy", F.lit(False))
    if boundary_dfs:
        replicated_df = union_all(boundary_dfs).distinct()
        padded_df = padded_df.unionByName(
            replicated_df.withColumn("is_copy", F.lit(True))
        )
    return (
        padded_df.withColumns(window_cols)
        .filter(~F.col("is_copy"))
        .drop("sort_key", "key_range", "is_copy")
    )


def _finest_partitioning(
    group_cols: tuple[str, ...], partitionings: Iterable[tuple[str, ...]]
) -> tuple[str, ...]:
    return max(
        (cols for cols in partitionings if set(group_cols) <= set(cols)), key=len
    )


def _replicate_boundary_rows(
    ranged_df: DataFrame,
    group_cols: tuple[str, ...],
    finest_cols: tuple[str, ...],
    overlap: int,
    forward: bool,
) -> DataFrame:
    """Return copies of each range's boundary rows, assigned to the other ranges whose window frames include them.

    A group's boundary rows are a subset of those of its ``finest_cols`` subgroups, so nested partitionings share
    one pass over the data.
    """
    sort_order, reverse_order = (F.asc, F.desc) if forward else (F.desc, F.asc)
    boundary_df = ranged_df
    for cols in dict.fromkeys([finest_cols, group_cols]):
        boundary_rank = F.row_number().over(
            Window.partitionBy("key_range", *cols).orderBy(reverse_order("sort_key"))
        )
        boundary_df = boundary_df.withColumn("from_edge", boundary_rank).filter(
            F.col("from_edge") <= overlap
        )
    lookahead_window = (
        Window.partitionBy(*group_cols)
        .orderBy(sort_order("sort_key"))
        .rowsBetween(1, overlap)
    )
    return (
        boundary_df.withColumn(
            "reached", F.collect_set("key_range").over(lookahead_window)
        )
        .withColumn(
            "key_range", F.explode(F.array_except("reached", F.array("key_range")))
        )
        .drop("from_edge", "reached")
    )
