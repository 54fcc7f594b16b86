"""Validate batch rows and select the ones to insert into the stored tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelyard.functions.text import is_present, strip
from reelyard.operators.grouping import first_per_key
from reelyard.operators.joins import skew_aware_join
from reelyard.vocabulary import CONTENT_TYPES, MOVIE

# Rows whose key already exists in the target table are skipped, which makes loads idempotent.
TABLE_KEYS = {
    "titles": ["imdb_id"],
    "platforms": ["imdb_id", "platform"],
    "genre_map": ["imdb_id", "genre"],
}

# Defaults for title columns missing from the batch schema. Other missing columns default to null.
TITLE_DEFAULTS = {"content_type": MOVIE, "is_recent": 0, "votes": 0}


def title_rejection_reason() -> Column:
    """Return the reason a title fails validation, or null if it is valid."""
    return (
        F.when(~is_present("imdb_id"), "missing_id")
        .when(~is_present(strip("title")), "missing_title")
        .when(
            F.isnull("content_type") | ~F.col("content_type").isin(*CONTENT_TYPES),
            "bad_content_type",
        )
    )


def filter_valid_titles(titles: DataFrame) -> DataFrame:
    return titles.filter(title_rejection_reason().isNull())


def find_new_rows(batch: DataFrame, stored: DataFrame, table: str) -> DataFrame:
    """Return the batch rows whose key is not in the table. Duplicates within the batch are retained."""
    return skew_aware_join(batch, stored, TABLE_KEYS[table], "anti", nulls_match=True)


def find_new_titles(
    batch: DataFrame, stored: DataFrame, order_by: Sequence[str] = ("src_seq",)
) -> DataFrame:
    """Return the first row for each id that is not already stored. The batch must not contain null ids."""
    return skew_aware_join(
        first_per_key(batch, ["imdb_id"], order_by),
        stored,
        ["imdb_id"],
        "anti",
        skewed="neither",
    )


def rejected_titles(cleaned_titles: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the cleaned titles that a load skips, each with its rejection ``reason``."""
    new_titles = find_new_titles(
        filter_valid_titles(cleaned_titles).select("imdb_id", "src_seq"), stored
    )
    reason = F.coalesce(
        title_rejection_reason(),
        F.when(F.isnull("added_seq"), "already_stored").when(
            F.col("src_seq") != F.col("added_seq"), "repeated_id"
        ),
    )
    return (
        skew_aware_join(
            cleaned_titles,
            new_titles.withColumnRenamed("src_seq", "added_seq"),
            ["imdb_id"],
            "left",
        )
        .withColumn("reason", reason)
        .filter(F.isnotnull("reason"))
        .drop("added_seq")
    )
