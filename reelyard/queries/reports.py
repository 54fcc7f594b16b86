"""Reports and dashboard views over the stored catalog."""

from pyspark.sql import DataFrame, SparkSession

from reelyard.queries.inputs import load_genre_rules, read_catalog_tables
from reelyard.reports import (
    catalog,
    genres,
    platforms,
    quality,
    rankings,
    summary,
    views,
)
from reelyard.sources.tables import read_table


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each stored table."""
    return quality.table_counts(read_catalog_tables(spark, data_dir))


def catalog_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphans, duplicates and stale denormalized rows in the stored tables, which have no foreign keys."""
    return quality.integrity_audit(**read_catalog_tables(spark, data_dir))


def kpi_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog-wide KPIs as a single row."""
    return catalog.kpi_overall(read_table(spark, data_dir, "titles"))


def kpi_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ratings of movies and shows."""
    return catalog.kpi_by_type(read_table(spark, data_dir, "titles"))


def content_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overview page's title count, mean rating and percentages of recent titles, movies and shows."""
    return catalog.content_overview(read_table(spark, data_dir, "titles"))


def era_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return title counts and rating metrics per era."""
    return catalog.era_summary(read_table(spark, data_dir, "titles"))


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title count and mean rating per release year."""
    return catalog.yearly_trend(read_table(spark, data_dir, "titles"))


def cumulative_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running total of titles by release year."""
    return catalog.cumulative_titles(read_table(spark, data_dir, "titles"))


def runtime_vs_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating per runtime category."""
    return catalog.runtime_vs_rating(read_table(spark, data_dir, "titles"))


def certificate_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title count and mean rating per age certificate."""
    return catalog.certificate_breakdown(read_table(spark, data_dir, "titles"))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of ratings in half-point buckets."""
    return catalog.rating_histogram(read_table(spark, data_dir, "titles"))


def rating_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate ratings with release year, runtime and log votes for each content type."""
    return catalog.rating_drivers(read_table(spark, data_dir, "titles"))


def approx_vote_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the vote count thresholds between popularity tiers across the whole catalog."""
    return catalog.approx_vote_cuts(read_table(spark, data_dir, "titles"))


def genre_primary_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles per primary genre, using the stored values as is."""
    return genres.genre_primary_counts(read_table(spark, data_dir, "titles"))


def genre_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each primary genre's title count, rating metrics and share of the catalog."""
    return genres.genre_share(read_table(spark, data_dir, "titles"))


def genre_era_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the era-over-era change in each primary genre's mean rating."""
    return genres.genre_era_change(read_table(spark, data_dir, "titles"))


def genre_unique_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct movies and shows per genre."""
    return genres.genre_unique_titles(read_table(spark, data_dir, "genre_map"))


def genre_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return genres with at least three titles, ordered by mean rating."""
    return genres.genre_dominance(read_table(spark, data_dir, "genre_map"))


def genre_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of genre metrics over genre, content type and year for the dashboard slicers."""
    return genres.genre_slice(read_table(spark, data_dir, "genre_map"))


def genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurrence metrics and mean ratings for pairs of genres and tags."""
    return genres.genre_pairs(
        read_table(spark, data_dir, "genre_map"), read_table(spark, data_dir, "titles")
    )


def platform_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize every platform group, including unavailable titles and minor platforms."""
    return platforms.platform_summary(read_table(spark, data_dir, "platforms"))


def platform_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs for the major platforms, best first. Also registers them as the view vw_platform_kpis."""
    _publish_view(spark, data_dir, "vw_platform_kpis")
    return platforms.platform_kpis(read_table(spark, data_dir, "platforms"))


def platform_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairwise overlap between platform catalogs."""
    return platforms.platform_overlap(
        read_table(spark, data_dir, "platforms"), read_table(spark, data_dir, "titles")
    )


def platform_genre_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title count, exclusive title count and mean rating per platform and standard genre."""
    return platforms.platform_genre_mix(
        **read_catalog_tables(spark, data_dir), rules=load_genre_rules(spark, data_dir)
    )


def platform_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order subscriptions by greedy set cover, so that each adds the most titles not yet covered."""
    return platforms.platform_bundle(read_table(spark, data_dir, "platforms"))


def title_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all titles by weighted score, overall and within their content type, and assign rating quartiles."""
    return rankings.title_ranks(read_table(spark, data_dir, "titles"))


def rank_in_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank titles by rating within their primary genre."""
    return rankings.rank_in_genre(read_table(spark, data_dir, "titles"))


def top_title_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles with the highest weighted score in each primary genre."""
    return rankings.top_title_per_genre(read_table(spark, data_dir, "titles"))


def rating_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's rating percentile within its content type, and the adjacent titles in rating order."""
    return rankings.rating_percentile(read_table(spark, data_dir, "titles"))


def rolling_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling mean rating over a three-title window in release order, overall and per content type."""
    return rankings.rolling_rating(read_table(spark, data_dir, "titles"))


def previous_title_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating difference between each title and the previous one in release order."""
    return rankings.previous_title_delta(read_table(spark, data_dir, "titles"))


def hidden_gems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten titles with the fewest votes among those rated 8.5 or higher."""
    return rankings.hidden_gems(read_table(spark, data_dir, "titles"))


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-ranked genre, era and platforms."""
    return summary.executive_summary(**read_catalog_tables(spark, data_dir))


def vw_genre_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the dashboard view of each genre's title counts, mean rating and year range, and return its rows."""
    return _publish_view(spark, data_dir, "vw_genre_performance")


def vw_titles_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the dashboard view of every title with its ranks and rating quartile, and return its rows."""
    return _publish_view(spark, data_dir, "vw_titles_enriched")


def vw_platform_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the dashboard view that compares the major platforms, and return its rows."""
    return _publish_view(spark, data_dir, "vw_platform_kpis")


def _publish_view(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    _, source_table = views.VIEWS[name]
    views.create_view_from_dataframe(read_table(spark, data_dir, source_table), name)
    return spark.table(name)
