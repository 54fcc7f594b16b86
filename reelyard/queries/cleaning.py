"""Queries that expose each cleaning step for raw titles and offers."""

from pyspark.sql import DataFrame, SparkSession

from reelyard.operators.shaping import union_all
from reelyard.plans.clean import clean_and_save
from reelyard.plans.lookup import TOP_PLATFORMS
from reelyard.plans.raw_zone import TITLE_FILE, write_raw_titles
from reelyard.queries.inputs import load_genre_rules, load_raw_batch, get_workspace
from reelyard.reports import quality
from reelyard.sources.csv_files import read_csv
from reelyard.sources.scratch import materialize, scratch_scope
from reelyard.sources.tables import read_table
from reelyard.transforms import genres, matching, offers, titles


def csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the raw titles as movie and show CSV files, and read them back."""
    workspace = get_workspace(spark, output_dir)
    write_raw_titles(
        read_table(spark, data_dir, "raw_titles").drop("scraped_at"), workspace
    )
    return read_csv(spark, [workspace.raw_movies, workspace.raw_shows], TITLE_FILE)


def dedupe_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first raw row per title, year and content type, with numeric columns parsed."""
    return titles.deduplicate(
        read_table(spark, data_dir, "raw_titles").drop("scraped_at")
    )


def impute_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ratings and runtimes with medians, and flag the imputed values."""
    deduplicated = dedupe_titles(spark, data_dir)
    return titles.impute(
        deduplicated, titles.compute_batch_statistics(deduplicated)
    ).select(
        "src_seq",
        "content_type",
        "imdb_rating",
        "runtime_min",
        "rating_imputed",
        "runtime_imputed",
    )


def title_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the derived columns for each cleaned title."""
    return clean_titles(spark, data_dir).select(
        "src_seq",
        "decade",
        "era",
        "is_recent",
        "vote_weighted_score",
        "popularity_tier",
        "runtime_category",
    )


def clean_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, cast, impute, normalize and enrich the raw titles."""
    return titles.clean_titles(read_table(spark, data_dir, "raw_titles"))


def clean_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a platform group to each raw offer, and join the cleaned title attributes on ``imdb_id``."""
    return offers.clean_offers(
        read_table(spark, data_dir, "raw_offers"), _title_attributes(spark, data_dir)
    )


def offers_join_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `clean_offers`, but use ``title`` as the join key, for offer files without an ID column."""
    return offers.clean_offers_by_title(
        read_table(spark, data_dir, "raw_offers"), _title_attributes(spark, data_dir)
    )


def _title_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(clean_titles(spark, data_dir).select(*offers.TITLE_ATTRIBUTES))


def genre_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the cleaned titles into one row per title and genre tag."""
    return genres.explode_genres(clean_titles(spark, data_dir), "src_seq")


def standardize_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw title's subgenres and tags to an ordered list of standard genres."""
    return genres.standardize(
        read_table(spark, data_dir, "raw_titles"), load_genre_rules(spark, data_dir)
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for platform groups, standardized primary genres and the most frequent platforms."""
    raw_offers = read_table(spark, data_dir, "raw_offers")
    counts = offers.cleaned_offer_counts(raw_offers, dedupe_titles(spark, data_dir))
    return union_all(
        [
            quality.value_counts(counts, "platform_group", weight=counts.offers),
            quality.value_counts(standardize_genres(spark, data_dir), "genre_primary"),
            quality.value_counts(raw_offers, "platform", TOP_PLATFORMS),
        ]
    )


def clean_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the three cleaned files and return the data quality report."""
    with scratch_scope(spark):
        return clean_and_save(
            load_raw_batch(spark, data_dir), get_workspace(spark, output_dir)
        ).report


def title_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster raw rows that refer to the same movie or show, across renames and ID changes."""
    return matching.identity_clusters(read_table(spark, data_dir, "raw_titles"))
