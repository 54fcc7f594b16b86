"""Reports on genre performance, trends, co-occurrence and unmapped tags."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelyard.functions.columns import look_up
from reelyard.functions.genres import lowercase_rule_keys, split_tags
from reelyard.functions.measures import exact_sum, mean, percent, ratio
from reelyard.functions.text import is_known
from reelyard.operators.sets import count_combinations, intersections, sets_per_member
from reelyard.reports.catalog import era_order
from reelyard.reports.views import (
    PER_GENRE_AGGREGATES,
    PER_TITLE_AGGREGATES,
    genre_performance_sql,
)
from reelyard.sources.genre_rules import GenreRules
from reelyard.transforms.feeds import feed_tags
from reelyard.vocabulary import MOVIE, TV_SHOW


def genre_primary_counts(titles: DataFrame) -> DataFrame:
    """Count titles per primary genre exactly as stored, to show whether genres need repair."""
    return (
        titles.groupBy("genre_primary")
        .agg(F.count("*").alias("cnt"))
        .orderBy(F.desc("cnt"), "genre_primary")
    )


def genre_share(titles: DataFrame) -> DataFrame:
    """Return the title count, average scores and share per primary genre, excluding titles with an unknown genre."""
    return (
        titles.filter(is_known("genre_primary"))
        .groupBy(F.col("genre_primary").alias("genre"))
        .agg(
            F.count("*").alias("title_count"),
            mean("imdb_rating", 2).alias("avg_rating"),
            mean("vote_weighted_score", 2).alias("avg_weighted_score"),
        )
        .withColumn(
            "pct_of_total", percent("title_count", "sum(title_count) OVER ()", 1)
        )
        .orderBy(F.desc("title_count"), "genre")
    )


def genre_performance(genre_map: DataFrame) -> DataFrame:
    """Run the vw_genre_performance query on ``genre_map``. Filter the input first to get a single slice."""
    return genre_map.sparkSession.sql(genre_performance_sql("{rows}"), rows=genre_map)


def genre_unique_titles(genre_map: DataFrame) -> DataFrame:
    """Count distinct titles, movies and shows per genre. A title counts toward each of its genres."""
    return (
        genre_performance(genre_map)
        .select(
            "genre",
            F.col("total_titles").alias("unique_titles"),
            "avg_rating",
            "movies",
            "shows",
        )
        .orderBy(F.desc("unique_titles"), "genre")
    )


def genre_dominance(genre_map: DataFrame, min_titles: int = 3) -> DataFrame:
    """Rank genres with at least ``min_titles`` distinct titles by rating. ``movies`` and ``shows`` are row counts."""
    return (
        genre_map.filter(is_known("genre"))
        .groupBy("genre")
        .agg(
            F.count_distinct("imdb_id").alias("title_count"),
            mean("imdb_rating", 2).alias("avg_rating"),
            F.count_if(F.col("content_type") == MOVIE).alias("movies"),
            F.count_if(F.col("content_type") == TV_SHOW).alias("shows"),
        )
        .filter(F.col("title_count") >= min_titles)
        .orderBy(F.desc("avg_rating"), "genre")
    )


def genre_slice(genre_map: DataFrame) -> DataFrame:
    """Cube genre performance over the genre, type and year slicers, since distinct counts are not additive."""
    slicer_cols = "all_genres, all_types, all_years, genre, content_type, year"
    return genre_map.sparkSession.sql(
        f"""
        SELECT {slicer_cols}, {PER_GENRE_AGGREGATES}
        FROM (
            SELECT grouping(genre) = 1 AS all_genres, grouping(content_type) = 1 AS all_types,
                   grouping(year) = 1 AS all_years, genre, content_type, year, imdb_id, {PER_TITLE_AGGREGATES}
            FROM {{rows}} GROUP BY imdb_id, CUBE (genre, content_type, year)
        )
        GROUP BY {slicer_cols}""",
        rows=genre_map.filter(is_known("genre")),
    )


def genre_era_change(titles: DataFrame, *, chronological: bool = False) -> DataFrame:
    """Return the era-over-era change in each primary genre's rounded mean rating. Eras sort as strings by default."""
    era_sort_cols = era_order(chronological)
    return (
        titles.filter(is_known("genre_primary") & is_known("era"))
        .groupBy(F.col("genre_primary").alias("genre"), "era")
        .agg(
            mean("imdb_rating", 2).alias("avg_rating"),
            F.count("*").alias("title_count"),
        )
        .withColumn(
            "prev_era_avg",
            F.lag("avg_rating").over(
                Window.partitionBy("genre").orderBy(*era_sort_cols)
            ),
        )
        .withColumn(
            "era_rating_change", F.round(F.col("avg_rating") - F.col("prev_era_avg"), 2)
        )
        .orderBy("genre", *era_sort_cols)
    )


def genre_pairs(genre_map: DataFrame, titles: DataFrame) -> DataFrame:
    """Return the co-occurrence count, lift and average rating for each pair of genres or tags on stored titles."""
    tagged_titles = sets_per_member(
        genre_map.filter(is_known("genre")), "imdb_id", "genre"
    ).join(titles, "imdb_id")
    combinations = count_combinations(
        tagged_titles,
        rating_sum=exact_sum("imdb_rating"),
        ratings=F.count("imdb_rating"),
    )
    expected_count = (
        F.col("size_a") / combinations.agg(F.sum("members")).scalar() * F.col("size_b")
    )
    return intersections(combinations).select(
        F.col("name_a").alias("genre_a"),
        F.col("name_b").alias("genre_b"),
        F.col("members").alias("title_count"),
        (F.col("members") / expected_count).alias("lift"),
        ratio("rating_sum", "ratings").alias("avg_rating"),
    )


def unmapped_genre_tags(
    raw_titles: DataFrame, feed_records: DataFrame, rules: GenreRules
) -> DataFrame:
    """List the tags dropped by standardization per source, suggesting a genre from a case-insensitive lookup."""

    def count_unmapped_tags(
        df: DataFrame, source: Column, tags: Column, tag_to_genre: dict[str, str]
    ) -> DataFrame:
        return (
            df.select(
                source.alias("source"), F.explode(F.array_distinct(tags)).alias("tag")
            )
            .filter(look_up(tag_to_genre, "tag").isNull())
            .groupBy("source", "tag")
            .agg(F.count("*").alias("row_count"))
            .withColumn(
                "suggested_genre",
                look_up(lowercase_rule_keys(tag_to_genre), F.lower("tag")),
            )
        )

    unmapped_raw = count_unmapped_tags(
        raw_titles, F.lit("raw"), split_tags("genres"), rules.repair
    )
    return unmapped_raw.unionByName(
        count_unmapped_tags(feed_records, F.col("feed"), feed_tags(), rules.feed)
    )
