"""Definitions of the three dashboard views.

They are written in SQL because only SQL-defined views are re-resolved on every query and so reflect later
changes to their source tables. Reports that expose the same metrics reuse this SQL.
"""

from pyspark.sql import DataFrame, SparkSession

from reelyard.functions.measures import exact_sum_sql, mean_sql, percent_sql, ratio_sql
from reelyard.operators.distribution import ranks_sql
from reelyard.operators.ordering import tiles_sql

# Fixed-width string sort key that orders stored ratings descending, nulls last.
RATING_DESCENDING_KEY = (
    "coalesce(string(2000 - int(rint(double(imdb_rating) * 10))), '9999')"
)

ENRICHED_COLUMNS = [
    "imdb_id",
    "title",
    "content_type",
    "year",
    "era",
    "decade",
    "is_recent",
    "imdb_rating",
    "votes",
    "vote_weighted_score",
    "popularity_tier",
    "runtime_min",
    "runtime_category",
    "genre_primary",
    "certificate",
]

# Pre-aggregate genre rows per title so that all three distinct counts need only one shuffle.
PER_TITLE_AGGREGATES = f"""
    {exact_sum_sql("imdb_rating")} AS rating_sum, count(imdb_rating) AS ratings,
    min(year) AS first_year, max(year) AS last_year,
    count_if(content_type = 'movie') AS movie_rows, count_if(content_type = 'tv_show') AS show_rows"""
PER_GENRE_AGGREGATES = f"""
    count(imdb_id) AS total_titles, {ratio_sql("sum(rating_sum)", "sum(ratings)", 2)} AS avg_rating,
    min(first_year) AS oldest_year, max(last_year) AS newest_year,
    count(imdb_id) FILTER (WHERE movie_rows > 0) AS movies, count(imdb_id) FILTER (WHERE show_rows > 0) AS shows"""


def genre_performance_sql(genre_map: str) -> str:
    """Build SQL for distinct title, movie and show counts, row-level mean rating and year range per known genre."""
    return f"""
        SELECT genre, {PER_GENRE_AGGREGATES}
        FROM (
            SELECT genre, imdb_id, {PER_TITLE_AGGREGATES}
            FROM {genre_map} WHERE lower(genre) != 'unknown' GROUP BY genre, imdb_id
        )
        GROUP BY genre"""


def platform_kpis_sql(platforms: str) -> str:
    """Build SQL for each major platform's size, ratings, genre diversity, recency and share among major platforms."""
    return f"""
        SELECT *, {percent_sql("total_titles", "sum(total_titles) OVER ()", 1)} AS platform_share_pct
        FROM (
            SELECT platform_group AS platform,
                   count(DISTINCT imdb_id) AS total_titles,
                   {mean_sql("imdb_rating", 2)} AS avg_rating,
                   {mean_sql("vote_weighted_score", 2)} AS avg_weighted_score,
                   count(DISTINCT genre_primary) AS genre_diversity,
                   sum(is_recent) AS recent_titles
            FROM {platforms}
            WHERE lower(platform_group) NOT IN ('', 'not available', 'other')
            GROUP BY platform_group
        )"""


def rating_quartiles_sql(titles: str) -> str:
    """Build SQL that adds ``rating_quartile`` to each title, where 1 is the highest-rated quartile."""
    return tiles_sql(
        titles, f"concat({RATING_DESCENDING_KEY}, imdb_id)", 4, "rating_quartile"
    )


def titles_enriched_sql(titles: str) -> str:
    """Build SQL that adds each title's score rank (overall and per type), rating rank per genre, and quartile.

    Only the quartile requires shuffling the titles. The ranks come from two aggregated count tables, which Spark
    broadcasts once their size is known at runtime.
    """
    quartiles_query = rating_quartiles_sql(
        f"(SELECT {', '.join(ENRICHED_COLUMNS)} FROM {titles})"
    )
    score_ranks_query = ranks_sql(
        titles, "vote_weighted_score", overall_rank=[], rank_in_type=["content_type"]
    )
    rating_ranks_query = ranks_sql(
        titles, "imdb_rating", rank_in_genre=["genre_primary"]
    )
    return f"""
        SELECT t.* EXCEPT (rating_quartile), overall_rank, rank_in_type, rank_in_genre, rating_quartile
        FROM ({quartiles_query}) t
        LEFT JOIN ({score_ranks_query}) s
            ON t.content_type <=> s.content_type AND t.vote_weighted_score <=> s.vote_weighted_score
        LEFT JOIN ({rating_ranks_query}) r ON t.genre_primary <=> r.genre_primary AND t.imdb_rating <=> r.imdb_rating"""


# View name -> (SQL builder, source table).
VIEWS = {
    "vw_genre_performance": (genre_performance_sql, "genre_map"),
    "vw_titles_enriched": (titles_enriched_sql, "titles"),
    "vw_platform_kpis": (platform_kpis_sql, "platforms"),
}


def create_view(spark: SparkSession, name: str, database: str | None = None) -> None:
    """Create or replace one of the `VIEWS` in ``database`` if given, else as a temp view over the session's table."""
    build_sql, table = VIEWS[name]
    if database:
        spark.sql(
            f"CREATE OR REPLACE VIEW `{database}`.{name} AS {build_sql(f'`{database}`.{table}')}"
        )
    else:
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {build_sql(table)}")


def create_view_from_dataframe(df: DataFrame, name: str) -> None:
    """Create or replace one of the `VIEWS` as a temp view over ``df``, without affecting the session's tables."""
    build_sql, _ = VIEWS[name]
    df.createOrReplaceTempView(f"{name}_source")
    df.sparkSession.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {build_sql(f'{name}_source')}"
    )
