"""Maintain stored tables: compact offers, find orphans and upsert scraped titles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelyard.operators.grouping import last_per_key
from reelyard.operators.joins import skew_aware_join
from reelyard.schemas import RATING
from reelyard.transforms.loading import filter_valid_titles
from reelyard.transforms.titles import (
    add_features,
    compute_batch_statistics,
    parse_numbers,
    tidy_text,
)

OFFER_KEY = ["imdb_id", "platform", "platform_group", "monetization", "presentation"]
DENORMALIZED_TITLE_COLUMNS = [
    "title",
    "content_type",
    "imdb_rating",
    "year",
    "genre_primary",
    "vote_weighted_score",
    "is_recent",
]
SCRAPE_UPDATE_COLUMNS = ["imdb_rating", "votes", "vote_weighted_score"]
MAX_STORED_VOTES = 2**31 - 1


def compact_offers(platforms: DataFrame, titles: DataFrame) -> DataFrame:
    """Deduplicate the offers of stored titles, refresh their denormalized title columns and add a ``copies`` count."""
    offers = platforms.groupBy(*OFFER_KEY).agg(
        F.min("created_at").alias("created_at"), F.count("*").alias("copies")
    )
    return skew_aware_join(
        offers,
        titles.select("imdb_id", *DENORMALIZED_TITLE_COLUMNS),
        ["imdb_id"],
        skewed="neither",
    ).select(*OFFER_KEY, *DENORMALIZED_TITLE_COLUMNS, "created_at", "copies")


def orphan_offers(platforms: DataFrame, titles: DataFrame) -> DataFrame:
    """Return the offers whose id is null or has no matching stored title."""
    return skew_aware_join(platforms, titles, ["imdb_id"], "anti")


def get_latest_scrapes(raw_titles: DataFrame) -> DataFrame:
    """Return the latest valid raw title per id among those with an in-range rating and vote count."""
    is_in_range = F.col("imdb_rating").between(1, 10) & F.col("votes").between(
        1, MAX_STORED_VOTES
    )
    valid_scrapes = parse_numbers(filter_valid_titles(raw_titles)).filter(is_in_range)
    latest_scrapes = last_per_key(valid_scrapes, ["imdb_id"], ["scraped_at", "src_seq"])
    return tidy_text(latest_scrapes).withColumn(
        "imdb_rating", F.col("imdb_rating").cast(RATING)
    )


def upsert_scrapes(titles: DataFrame, scrapes: DataFrame) -> DataFrame:
    """Upsert the output of `get_latest_scrapes` into the stored titles, returning every title with its ``action``.

    Inserts take all columns from the scrape. Updates apply when the rating or vote count has changed, and
    overwrite only those two columns and the derived weighted score.
    """
    scraped = add_features(scrapes, compute_batch_statistics(scrapes)).withColumn(
        "created_at", F.current_timestamp()
    )
    values_match = F.equal_null(
        "stored.imdb_rating", "scraped.imdb_rating"
    ) & F.equal_null("stored.votes", "scraped.votes")
    is_insert = F.isnull("stored.imdb_id")
    is_unchanged = F.isnull("scraped.imdb_id") | values_match

    def merge_column(name: str) -> Column:
        use_scraped = ~is_unchanged if name in SCRAPE_UPDATE_COLUMNS else is_insert
        return (
            F.when(use_scraped, F.col(f"scraped.{name}"))
            .otherwise(F.col(f"stored.{name}"))
            .alias(name)
        )

    action = (
        F.when(is_insert, "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    return (
        titles.alias("stored")
        .join(
            scraped.alias("scraped"),
            F.col("stored.imdb_id") == F.col("scraped.imdb_id"),
            "full",
        )
        .select(*map(merge_column, titles.columns), action.alias("action"))
    )
