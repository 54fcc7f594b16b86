"""Title counts and rating metrics for the catalog, overall and by content type, period, runtime and certificate."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelyard.functions.features import (
    HIGH_TIER_PERCENT,
    MEDIUM_TIER_PERCENT,
    era_ordinal,
)
from reelyard.functions.measures import mean, percent
from reelyard.functions.text import is_known
from reelyard.vocabulary import MOVIE, TV_SHOW

# The relative rank error of the quantile sketch is at most 1 / accuracy.
_SKETCH_ACCURACY = 10_000


def _avg_rating() -> Column:
    return mean("imdb_rating", 2).alias("avg_rating")


def _avg_weighted_score() -> Column:
    return mean("vote_weighted_score", 2).alias("avg_weighted_score")


def _avg_runtime() -> Column:
    return mean("runtime_min", 0).alias("avg_runtime_min")


def kpi_overall(titles: DataFrame) -> DataFrame:
    """Return catalog-wide KPIs as a single row. ``titles_post_2018`` sums ``is_recent``, so it includes 2018."""
    return titles.agg(
        F.count("*").alias("total_titles"),
        F.sum((F.col("content_type") == MOVIE).cast("int")).alias("total_movies"),
        F.sum((F.col("content_type") == TV_SHOW).cast("int")).alias("total_shows"),
        _avg_rating(),
        _avg_runtime(),
        F.min("year").alias("earliest_year"),
        F.max("year").alias("latest_year"),
        F.sum("is_recent").alias("titles_post_2018"),
    )


def kpi_by_type(titles: DataFrame) -> DataFrame:
    """Return the title count and rating metrics per content type."""
    return titles.groupBy("content_type").agg(
        F.count("*").alias("total"),
        _avg_rating(),
        F.max("imdb_rating").alias("highest_rating"),
        F.min("imdb_rating").alias("lowest_rating"),
        _avg_weighted_score(),
    )


def content_overview(titles: DataFrame) -> DataFrame:
    """Return the unrounded KPIs for the overview page."""
    return titles.agg(
        F.count("*").alias("total_titles"),
        mean("imdb_rating").alias("avg_rating"),
        percent("count_if(is_recent = 1)", "count(*)").alias("recent_pct"),
        percent(f"count_if(content_type = '{MOVIE}')", "count(*)").alias("movie_pct"),
        percent(f"count_if(content_type = '{TV_SHOW}')", "count(*)").alias("show_pct"),
    )


def era_summary(titles: DataFrame, *, chronological: bool = False) -> DataFrame:
    """Return the title count, rating metrics and alphabetically last title per known era.

    Eras are sorted lexicographically by default.
    """
    last_title = F.max(F.struct(F.collate("title", "UNICODE_CI_AI"), "title"))["title"]
    return (
        titles.filter(is_known("era"))
        .groupBy("era")
        .agg(
            F.count("*").alias("total_titles"),
            _avg_rating(),
            _avg_weighted_score(),
            last_title.alias("sample_title"),
        )
        .orderBy(*era_order(chronological))
    )


def era_order(chronological: bool) -> list[Column]:
    era = F.col("era")
    return [era_ordinal(era), era] if chronological else [era]


def yearly_trend(titles: DataFrame) -> DataFrame:
    """Return the title count and unrounded mean rating per release year."""
    return (
        titles.filter(F.isnotnull("year"))
        .groupBy("year")
        .agg(F.count("*").alias("title_count"), mean("imdb_rating").alias("avg_rating"))
    )


def cumulative_titles(titles: DataFrame) -> DataFrame:
    """Return the running total of titles by release year. The unpartitioned window has only one row per year."""
    return (
        yearly_trend(titles)
        .select("year", F.col("title_count").alias("titles_that_year"))
        .withColumn(
            "cumulative_titles", F.sum("titles_that_year").over(Window.orderBy("year"))
        )
        .withColumn(
            "cumulative_pct",
            percent("cumulative_titles", "sum(titles_that_year) OVER ()", 1),
        )
        .orderBy("year")
    )


def runtime_vs_rating(titles: DataFrame) -> DataFrame:
    """Return the mean rating per known runtime category, highest first."""
    return (
        titles.filter(is_known("runtime_category"))
        .groupBy("runtime_category")
        .agg(F.count("*").alias("title_count"), _avg_rating(), _avg_runtime())
        .orderBy(F.desc("avg_rating"), "runtime_category")
    )


def certificate_breakdown(titles: DataFrame) -> DataFrame:
    """Return the title count and mean rating per known age certificate, most common first."""
    return (
        titles.filter(is_known("certificate") & (F.col("certificate") != ""))
        .groupBy("certificate")
        .agg(F.count("*").alias("title_count"), _avg_rating())
        .orderBy(F.desc("title_count"), "certificate")
    )


def rating_histogram(
    titles: DataFrame, bucket_width: Decimal = Decimal("0.5")
) -> DataFrame:
    """Count rated titles per rating bucket, labeling each bucket by its lower bound."""
    bucket = (F.floor(F.col("imdb_rating") / bucket_width) * bucket_width).cast(
        "decimal(4,1)"
    )
    rating_counts = (
        titles.filter(F.isnotnull("imdb_rating")).groupBy("imdb_rating").count()
    )
    return rating_counts.groupBy(bucket.alias("rating_bucket")).agg(
        F.sum("count").alias("title_count")
    )


def rating_drivers(titles: DataFrame) -> DataFrame:
    """Compute the correlation and least-squares slope of rating on year, runtime and log votes per content type."""
    observations = titles.selectExpr(
        "content_type",
        "if(imdb_rating > 0, double(imdb_rating), NULL) AS rating",
        """stack(3, 'year', double(year), 'runtime', double(runtime_min), 'log_votes', log10(votes + 1D))
           AS (driver, value)""",
    )

    def has_variance(column: str, paired_column: str) -> Column:
        paired_values = F.when(F.isnotnull(paired_column), F.col(column))
        return F.min(paired_values) < F.max(paired_values)

    # Compare min and max to detect constant columns reliably; their computed variance may not be exactly 0.
    both_have_variance = has_variance("value", "rating") & has_variance(
        "rating", "value"
    )
    corr_numerator = F.regr_sxy("rating", "value")
    corr_denominator = F.sqrt(
        F.regr_sxx("rating", "value") * F.regr_syy("rating", "value")
    )
    return observations.groupBy("content_type", "driver").agg(
        F.regr_count("rating", "value").alias("title_count"),
        F.when(
            both_have_variance, F.try_divide(corr_numerator, corr_denominator)
        ).alias("correlation"),
        F.when(both_have_variance, F.regr_slope("rating", "value")).alias("slope"),
    )


def approx_vote_cuts(
    titles: DataFrame,
    percentiles: Sequence[int] = (MEDIUM_TIER_PERCENT, HIGH_TIER_PERCENT, 99),
) -> DataFrame:
    """Compute approximate vote percentiles per content type and overall (null ``content_type``).

    Runs in a single pass using fixed-size quantile sketches.
    """
    thresholds = F.percentile_approx(
        "votes", [percentile / 100 for percentile in percentiles], _SKETCH_ACCURACY
    )
    percentile_thresholds = F.arrays_zip(
        F.lit(list(percentiles)).alias("percent"), "votes_cut"
    )
    return (
        titles.filter(F.isnotnull("votes"))
        .rollup("content_type")
        .agg(F.count("*").alias("title_count"), thresholds.alias("votes_cut"))
        .select("content_type", "title_count", F.inline(percentile_thresholds))
        .select("content_type", "percent", "title_count", "votes_cut")
    )
