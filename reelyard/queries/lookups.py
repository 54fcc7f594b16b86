"""Streaming availability queries over API responses and raw offers."""

from pyspark.sql import DataFrame, SparkSession

from reelyard.plans.lookup import collect_offers
from reelyard.queries.inputs import responses, get_workspace
from reelyard.reports import crawl, history, platforms
from reelyard.sources.tables import read_table
from reelyard.transforms import lookups


def search_first_hit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID of the first search result for each searched title."""
    return lookups.search_first_hits(
        read_table(spark, data_dir, "search_responses")
    ).drop("is_readable")


def provider_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one offer per title and platform, preferring the India region and subscription offers."""
    return lookups.provider_offers(read_table(spark, data_dir, "provider_responses"))


def collect_title_offers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw offer file with the platforms of every scraped title, and return its rows."""
    raw_titles = read_table(spark, data_dir, "raw_titles")
    return collect_offers(
        raw_titles, responses(spark, data_dir), get_workspace(spark, output_dir)
    ).offers


def placeholder_offers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a raw offer file of placeholders, so downstream jobs can run without a provider source."""
    return collect_offers(
        read_table(spark, data_dir, "raw_titles"),
        None,
        get_workspace(spark, output_dir),
    ).offers


def regional_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each provider's availability by region and monetization type."""
    return platforms.regional_availability(
        read_table(spark, data_dir, "provider_responses")
    )


def offer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the availability periods for each title and platform."""
    return history.offer_history(read_table(spark, data_dir, "raw_offers"))


def approx_platform_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each platform's approximate distinct title count, per month and overall."""
    return platforms.approx_platform_reach(read_table(spark, data_dir, "raw_offers"))


def offer_lookup_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish scraped titles confirmed to have no offers from those whose lookup failed or never ran."""
    tables = [
        read_table(spark, data_dir, name)
        for name in ("raw_titles", "search_responses", "provider_responses")
    ]
    return lookups.lookup_outcomes(*tables)


def fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests, retries and persistent failures per day and source to detect a degraded crawl before a build."""
    tables = [
        read_table(spark, data_dir, name)
        for name in ("site_pages", "search_responses", "provider_responses")
    ]
    return crawl.fetch_health(*tables)


def platform_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find name variants of major platforms that are grouped as "Other", so the group mappings can be extended."""
    tables = [read_table(spark, data_dir, name) for name in ("raw_offers", "platforms")]
    return platforms.platform_name_variants(*tables)
