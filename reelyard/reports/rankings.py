"""Title-level rankings and comparisons between adjacent rows.

imdb_id is the tiebreaker wherever a result depends on the order of equal rows. It is also the last key of each
final sort, which lets Spark spread a large group of ties across tasks.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from reelyard.functions.measures import percent
from reelyard.functions.text import is_known
from reelyard.operators.distribution import value_positions, with_position
from reelyard.operators.joins import skew_aware_join
from reelyard.operators.ordering import with_sliding_windows
from reelyard.operators.sizing import materialize_for_size_stats
from reelyard.reports.views import RATING_DESCENDING_KEY, rating_quartiles_sql

# Fixed-width string sort key that preserves the order of the stored year.
_YEAR_KEY = "string(year + 50000)"


def title_ranks(titles: DataFrame) -> DataFrame:
    """Rank titles by weighted score, overall and within content type, and add their rating quartile."""
    columns = [
        "imdb_id",
        "title",
        "content_type",
        "year",
        "imdb_rating",
        "votes",
        "vote_weighted_score",
    ]
    df = titles.sparkSession.sql(
        rating_quartiles_sql("{rows}"), rows=titles.select(*columns)
    )
    # Attach both ranks in one join; a second join would recompute the quartiles during hot key detection.
    join_keys = ["content_type", "vote_weighted_score"]
    rank = F.col("above") + 1
    ranks = value_positions(titles, ["content_type"], "vote_weighted_score").select(
        *join_keys, rank.alias("rank_in_type")
    )
    ranks = with_position(
        materialize_for_size_stats(ranks),
        titles,
        [],
        "vote_weighted_score",
        overall_rank=rank,
    )
    df = skew_aware_join(
        df, materialize_for_size_stats(ranks), join_keys, "left", nulls_match=True
    )
    return df.select(
        *columns, "overall_rank", "rank_in_type", "rating_quartile"
    ).orderBy("overall_rank", "imdb_id")


def rank_in_genre(titles: DataFrame) -> DataFrame:
    """Rank titles by rating within their primary genre, excluding unknown genres."""
    columns = [
        "imdb_id",
        "genre",
        "title",
        "content_type",
        "year",
        "imdb_rating",
        "vote_weighted_score",
    ]
    df = _with_known_genre(titles).select(*columns)
    ranked = with_position(
        df,
        df,
        ["genre"],
        "imdb_rating",
        few_values=True,
        rank_in_genre=F.col("above") + 1,
    )
    return ranked.orderBy("genre", "rank_in_genre", "imdb_id")


def top_title_per_genre(titles: DataFrame) -> DataFrame:
    """Return the titles with the highest weighted score in each primary genre, including ties."""
    columns = [
        "imdb_id",
        "genre",
        "title",
        "year",
        "imdb_rating",
        "vote_weighted_score",
        "content_type",
    ]
    df = _with_known_genre(titles).select(*columns)
    max_scores = materialize_for_size_stats(
        df.groupBy("genre").agg(
            F.max("vote_weighted_score").alias("vote_weighted_score")
        )
    )
    # A global sort reads its input twice, so materialize the join to avoid recomputing it.
    top_titles = materialize_for_size_stats(
        skew_aware_join(df, max_scores, max_scores.columns, nulls_match=True)
    )
    return top_titles.orderBy(F.desc("vote_weighted_score"), "imdb_id")


def rating_percentile(titles: DataFrame) -> DataFrame:
    """Return each title's rating percentile within its content type, and its neighbors in descending rating order.

    The neighbor column names are swapped, but dashboards depend on them: ``next_lower_title`` is the preceding
    title, rated the same or higher, and ``next_higher_title`` is the following one.
    """
    columns = [
        "imdb_id",
        "title",
        "content_type",
        "year",
        "genre_primary",
        "imdb_rating",
        "votes",
    ]
    with_neighbors = with_sliding_windows(
        titles.select(*columns),
        f"concat({RATING_DESCENDING_KEY}, imdb_id)",
        lambda window: {
            "next_lower_title": F.lag("title").over(window("content_type")),
            "next_higher_title": F.lead("title").over(window("content_type")),
        },
        before=1,
        after=1,
    )
    percentile = F.coalesce(percent("below", "below + ties + above - 1", 1), F.lit(0.0))
    return (
        with_position(
            with_neighbors,
            titles,
            ["content_type"],
            "imdb_rating",
            few_values=True,
            rating_percentile=percentile,
        )
        .select(*columns, "rating_percentile", "next_lower_title", "next_higher_title")
        .orderBy("content_type", F.desc("imdb_rating"), "imdb_id")
    )


def rolling_rating(titles: DataFrame) -> DataFrame:
    """Compute a trailing three-title average rating in year order, overall and per content type. Skip null years."""
    titles_with_year = titles.filter(F.isnotnull("year")).select(
        "imdb_id", "year", "title", "content_type", "imdb_rating"
    )

    def rolling_avg(window: WindowSpec) -> Column:
        return F.round(F.avg("imdb_rating").over(window.rowsBetween(-2, 0)), 2).cast(
            "double"
        )

    with_averages = with_sliding_windows(
        titles_with_year,
        f"concat({_YEAR_KEY}, imdb_id)",
        lambda window: {
            "rolling_3_avg_rating": rolling_avg(window()),
            "rolling_avg_by_type": rolling_avg(window("content_type")),
        },
        before=2,
    )
    # Safe to broadcast: year is a smallint, so this has at most 65,536 rows.
    counts_per_year = F.broadcast(
        titles_with_year.groupBy("year").agg(F.count("*").alias("titles_same_year"))
    )
    return (
        with_averages.join(counts_per_year, "year")
        .select(*with_averages.columns, "titles_same_year")
        .orderBy("year", F.desc("imdb_rating"), "imdb_id")
    )


def previous_title_delta(titles: DataFrame) -> DataFrame:
    """Compare each title's rating with the previous title's, ordered by year and descending rating. Skip null years."""
    with_previous = with_sliding_windows(
        titles.filter(F.isnotnull("year")).select(
            "imdb_id", "year", "title", "imdb_rating"
        ),
        f"concat({_YEAR_KEY}, {RATING_DESCENDING_KEY}, imdb_id)",
        lambda window: {
            "prev_title": F.lag("title").over(window()),
            "prev_rating": F.lag("imdb_rating").over(window()),
        },
        before=1,
    )
    rating_delta = (F.col("imdb_rating") - F.col("prev_rating")).cast("double")
    return with_previous.withColumn("diff_from_prev", rating_delta).orderBy(
        "year", F.desc("imdb_rating"), "imdb_id"
    )


def hidden_gems(
    titles: DataFrame, min_rating: Decimal = Decimal("8.5"), count: int = 10
) -> DataFrame:
    """Return the ``count`` titles with the fewest votes among those rated at least ``min_rating``."""
    least_voted = (
        titles.filter(F.col("imdb_rating") >= min_rating)
        .orderBy("votes", "imdb_id")
        .limit(count)
    )
    return least_voted.select(
        "imdb_id",
        "title",
        "year",
        "genre_primary",
        "imdb_rating",
        "votes",
        "vote_weighted_score",
        "content_type",
    )


def _with_known_genre(titles: DataFrame) -> DataFrame:
    return titles.filter(is_known("genre_primary")).withColumnRenamed(
        "genre_primary", "genre"
    )
