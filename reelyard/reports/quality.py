"""Data quality checks for cleaned batches and stored tables."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelyard.functions.text import is_present
from reelyard.operators.joins import skew_aware_join
from reelyard.operators.shaping import union_all
from reelyard.transforms.loading import TABLE_KEYS
from reelyard.vocabulary import MOVIE, TV_SHOW

# Denormalized title attributes that are validated against the titles table.
_DENORMALIZED_COLUMNS = {
    "platforms": ["title", "content_type", "year", "imdb_rating", "genre_primary"],
    "genre_map": ["title", "content_type", "year", "imdb_rating"],
}


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's name (``tbl``) and row count (``rows``)."""
    return union_all(
        df.agg(F.lit(name).alias("tbl"), F.count("*").alias("rows"))
        for name, df in tables.items()
    )


def count_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Collect `table_counts` into a dictionary."""
    return dict(table_counts(tables).collect())


def value_counts(
    df: DataFrame, column: str, top_n: int | None = None, weight: Column | int = 1
) -> DataFrame:
    """Count a column's non-null values and rank them by descending frequency, optionally limited to ``top_n``."""
    sort_cols = [F.desc("cnt"), F.asc("value")]
    counts = (
        df.filter(F.isnotnull(column))
        .groupBy(F.col(column).alias("value"))
        .agg(F.sum(F.lit(weight)).alias("cnt"))
    )
    top_counts = counts if top_n is None else counts.orderBy(*sort_cols).limit(top_n)
    return top_counts.select(
        F.lit(column).alias("field"),
        "*",
        F.row_number().over(Window.orderBy(*sort_cols)).alias("position"),
    )


def quality_report(
    raw_titles: DataFrame, titles: DataFrame, offer_count: int, genre_rows: DataFrame
) -> DataFrame:
    """Summarize a cleaned batch in one row: duplicates removed, missing values and content statistics."""
    # Average as decimals so float error cannot round a mean like 6.645 down. Fall back if a rating overflows the cast.
    decimal_rating = F.col("imdb_rating").try_cast("decimal(20,12)")
    mean_rating = F.when(
        F.count(decimal_rating) == F.count("imdb_rating"), F.avg(decimal_rating)
    ).otherwise(F.avg("imdb_rating"))
    partial_metrics = union_all(
        [
            raw_titles.agg(F.count("*").alias("raw_rows")),
            titles.agg(
                F.count("*").alias("total_titles"),
                F.count_if(F.col("content_type") == MOVIE).alias("movies"),
                F.count_if(F.col("content_type") == TV_SHOW).alias("shows"),
                F.count_if(F.isnull("imdb_rating")).alias("missing_ratings"),
                F.count_if(F.isnull("runtime_min")).alias("missing_runtime"),
                F.count_if(F.isnull("genres")).alias("missing_genres"),
                F.min("year").alias("min_year"),
                F.max("year").alias("max_year"),
                F.round(mean_rating, 2).alias("avg_rating"),
                F.lit(offer_count).cast("bigint").alias("offer_rows"),
            ),
            genre_rows.agg(
                F.count("*").alias("genre_rows"),
                F.count_distinct("genre").alias("unique_genres"),
            ),
        ]
    )
    metrics = partial_metrics.agg(
        *[F.max(name).alias(name) for name in partial_metrics.columns]
    )
    duplicates_removed = (F.col("raw_rows") - F.col("total_titles")).alias(
        "duplicates_removed"
    )
    return metrics.select(
        "total_titles",
        duplicates_removed,
        *metrics.drop("raw_rows", "total_titles").columns,
    )


def describe_tables(
    spark: SparkSession, database: str, table_names: Iterable[str]
) -> DataFrame:
    """Profile each column of the given tables: object kind, data type, and row, null and distinct counts.

    The distinct count of ``created_at`` is omitted because it only reflects the number of loads.
    """
    column_metadata, unpivoted_dfs = [], []
    for name in table_names:
        table = f"`{database}`.{name}"
        kind = "view" if spark.catalog.getTable(table).tableType == "VIEW" else "table"
        dtypes = dict(spark.table(table).dtypes)
        column_metadata += [
            {"tbl": name, "column_name": c, "object_kind": kind, "data_type": dtypes[c]}
            for c in dtypes
        ]
        string_df = spark.table(table).select(
            *[F.col(column).cast("string") for column in dtypes]
        )
        unpivoted_dfs.append(
            string_df.unpivot([], None, "column_name", "value").withColumn(
                "tbl", F.lit(name)
            )
        )

    key_cols = ["tbl", "column_name"]
    column_stats = (
        union_all(unpivoted_dfs)
        .groupBy(*key_cols, "value")
        .count()
        .groupBy(*key_cols)
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.isnull("value"), F.col("count"))).alias("null_count"),
            F.count("value").alias("distinct_count"),
        )
    )
    profile = (
        spark.createDataFrame(pa.Table.from_pylist(column_metadata))
        .join(column_stats, key_cols, "left")
        .fillna(0)
    )
    return profile.withColumn(
        "distinct_count",
        F.when(F.col("column_name") != "created_at", F.col("distinct_count")),
    )


def integrity_audit(
    titles: DataFrame, platforms: DataFrame, genre_map: DataFrame
) -> DataFrame:
    """Count missing IDs, orphans, duplicates, stale denormalized rows and unreferenced titles for both child tables."""
    return _audit_table("platforms", platforms, titles).unionByName(
        _audit_table("genre_map", genre_map, titles)
    )


def _audit_table(table_name: str, df: DataFrame, titles: DataFrame) -> DataFrame:
    title_attrs = F.struct(*_DENORMALIZED_COLUMNS[table_name])
    child_rows = df.select(*TABLE_KEYS[table_name], *_DENORMALIZED_COLUMNS[table_name])
    joined = skew_aware_join(
        child_rows,
        titles.select("imdb_id", title_attrs.alias("current")),
        ["imdb_id"],
        "left",
    )
    counts_per_id = joined.groupBy("imdb_id").agg(
        F.count("*").alias("n"),
        F.count("current").alias("with_title"),
        F.count_if(
            F.isnotnull("current") & ~title_attrs.eqNullSafe(F.col("current"))
        ).alias("differing"),
        F.count_distinct(F.struct(TABLE_KEYS[table_name][-1])).alias("entries"),
    )
    checks = counts_per_id.withColumn("has_id", is_present("imdb_id")).selectExpr(
        "zeroifnull(sum(n) FILTER (WHERE NOT has_id)) AS missing_id",
        "zeroifnull(sum(n - with_title) FILTER (WHERE has_id)) AS orphan",
        "zeroifnull(sum(n - entries) FILTER (WHERE has_id)) AS repeated",
        "zeroifnull(sum(differing) FILTER (WHERE has_id)) AS stale",
        "count_if(has_id AND with_title > 0) AS covered_titles",
    )
    uncovered_count = titles.agg(F.count("*")).scalar() - F.col("covered_titles")
    return (
        checks.withColumns(
            {"uncovered_title": uncovered_count, "tbl": F.lit(table_name)}
        )
        .drop("covered_titles")
        .unpivot("tbl", None, "check_name", "violations")
    )
