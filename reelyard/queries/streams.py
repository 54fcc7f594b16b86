"""Queries that stream all available data from a table and return the job's result table.

When rerun with the same ``output_dir``, each query resumes and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from reelyard.queries.inputs import get_workspace
from reelyard.sources.tables import read_table, stream_table
from reelyard.streaming.feeds import FeedIntake
from reelyard.streaming.offers import CurrentOffers, DailyOffers, PlatformKpis
from reelyard.streaming.titles import LookupDelays, NewTitles


def stream_new_titles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return scraped titles that are not yet in the catalog."""
    job_dir = get_workspace(spark, output_dir).stream("new_titles")
    job = NewTitles(spark, job_dir, read_table(spark, data_dir, "titles"))
    return job.catch_up(stream_table(spark, data_dir, "raw_titles"))


def stream_current_offers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the offers from each title's latest lookup."""
    job = CurrentOffers(
        spark, get_workspace(spark, output_dir).stream("current_offers")
    )
    return job.catch_up(stream_table(spark, data_dir, "raw_offers"))


def stream_daily_offers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count observed offers per day and platform group, with duplicate deliveries counted separately."""
    job = DailyOffers(spark, get_workspace(spark, output_dir).stream("daily_offers"))
    return job.catch_up(stream_table(spark, data_dir, "raw_offers"))


def stream_platform_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each platform's title counts and rating metrics over all catalog titles ever observed on it."""
    job_dir = get_workspace(spark, output_dir).stream("platform_kpis")
    job = PlatformKpis(spark, job_dir, read_table(spark, data_dir, "titles"))
    return job.catch_up(stream_table(spark, data_dir, "raw_offers"))


def stream_feed_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the ingestion log of distinct feed files, with a summary of their contents."""
    job = FeedIntake(spark, get_workspace(spark, output_dir).stream("feed_files"))
    return job.catch_up(stream_table(spark, data_dir, "feed_files"))


def stream_offer_lookup_delay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """For each scraped row, return the number of offer lookups in the next 24 hours and the delay to the first."""
    job = LookupDelays(spark, get_workspace(spark, output_dir).stream("lookup_delays"))
    titles = stream_table(spark, data_dir, "raw_titles")
    offers = stream_table(spark, data_dir, "raw_offers")
    return job.catch_up(job.events(titles, offers))
