"""Clean raw titles: parse numbers, deduplicate, impute missing values, derive features and normalize text."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelyard.functions.features import (
    HIGH_TIER_PERCENT,
    MEDIUM_TIER_PERCENT,
    derived_columns,
    normalize_certificate,
)
from reelyard.functions.genres import primary_genre
from reelyard.functions.numbers import midpoint, to_bigint, to_double, to_int
from reelyard.functions.text import strip
from reelyard.operators.distribution import order_statistics
from reelyard.operators.grouping import first_per_key
from reelyard.operators.joins import skew_aware_join
from reelyard.schemas import TITLE_COLUMNS
from reelyard.sources.scratch import materialize

DEDUPLICATION_KEY = ["title", "year", "content_type"]


@dataclass(frozen=True)
class BatchStatistics:
    """Exact medians and vote thresholds for one batch of deduplicated titles."""

    median_rating: float | None
    medium_votes: float | None
    high_votes: float | None
    median_runtimes: DataFrame  # content_type, median_runtime


def parse_numbers(raw_titles: DataFrame) -> DataFrame:
    """Parse the five numeric columns. Unparseable values become null, except votes, which default to 0."""

    def cast_to_string(name: str) -> Column:
        return F.col(name).cast("string")

    return raw_titles.withColumns(
        {
            "rank": to_int(cast_to_string("rank")),
            "year": to_int(cast_to_string("year")),
            "imdb_rating": to_double(cast_to_string("imdb_rating")),
            "votes": F.coalesce(to_bigint(cast_to_string("votes")), F.lit(0)),
            "runtime_min": to_double(cast_to_string("runtime_min")),
        }
    )


def deduplicate(raw_titles: DataFrame) -> DataFrame:
    """Keep the first row per exact title, parsed year and content type, with the group's row count as ``copies``."""
    return first_per_key(
        parse_numbers(raw_titles), DEDUPLICATION_KEY, ["src_seq"], copies=F.count("*")
    )


def compute_batch_statistics(titles: DataFrame) -> BatchStatistics:
    """Compute statistics for deduplicated titles. Ratings, votes and runtimes are unpivoted to share a single pass."""
    unpivoted = titles.selectExpr(
        """stack(3, 'rating', NULL, double(imdb_rating),
                    'votes', NULL, double(votes),
                    'runtime', content_type, runtime_min) AS (measure, content_type, value)"""
    )
    percentiles = [MEDIUM_TIER_PERCENT, 50, HIGH_TIER_PERCENT]
    statistics = materialize(
        order_statistics(
            unpivoted, ["measure", "content_type"], "value", percentiles
        ).withColumn("median", midpoint(F.col("lower_50"), F.col("upper_50")))
    )
    is_runtime = F.col("measure") == "runtime"
    global_stats = {
        row.measure: row.asDict() for row in statistics.filter(~is_runtime).collect()
    }
    return BatchStatistics(
        median_rating=global_stats.get("rating", {}).get("median"),
        medium_votes=global_stats.get("votes", {}).get(f"upper_{MEDIUM_TIER_PERCENT}"),
        high_votes=global_stats.get("votes", {}).get(f"upper_{HIGH_TIER_PERCENT}"),
        median_runtimes=statistics.filter(is_runtime).select(
            "content_type", F.col("median").alias("median_runtime")
        ),
    )


def impute(titles: DataFrame, statistics: BatchStatistics) -> DataFrame:
    """Fill missing ratings with the batch median and missing runtimes with the median for their content type."""
    median_rating = F.lit(statistics.median_rating).cast("double")
    return (
        skew_aware_join(titles, statistics.median_runtimes, ["content_type"], "left")
        .withColumns(
            {
                "rating_imputed": F.isnull("imdb_rating") & median_rating.isNotNull(),
                "runtime_imputed": F.isnull("runtime_min")
                & F.isnotnull("median_runtime"),
                "imdb_rating": F.coalesce("imdb_rating", median_rating),
                "runtime_min": F.coalesce("runtime_min", "median_runtime"),
            }
        )
        .drop("median_runtime")
    )


def add_features(titles: DataFrame, statistics: BatchStatistics) -> DataFrame:
    return titles.withColumns(
        derived_columns(F.lit(statistics.medium_votes), F.lit(statistics.high_votes))
    )


def tidy_text(titles: DataFrame) -> DataFrame:
    return titles.withColumns(
        {
            "title": strip("title"),
            "plot": F.coalesce(strip("plot"), F.lit("")),
            "certificate": normalize_certificate("certificate"),
            "genre_primary": primary_genre("genres"),
        }
    )


def clean_titles(raw_titles: DataFrame) -> DataFrame:
    """Run all cleaning steps. Trimming runs last, so titles differing only in surrounding whitespace are both kept."""
    titles = deduplicate(raw_titles)
    statistics = compute_batch_statistics(titles)
    return (
        titles.transform(impute, statistics)
        .transform(add_features, statistics)
        .transform(tidy_text)
        .select("src_seq", *TITLE_COLUMNS)
    )
