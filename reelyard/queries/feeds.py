"""Queries over third-party catalog feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelyard.functions.platforms import file_platform
from reelyard.operators.shaping import conform_to_schema, union_all
from reelyard.plans import merge
from reelyard.queries.inputs import copy_catalog, load_genre_rules, get_workspace
from reelyard.reports import genres
from reelyard.schemas import GENRE_MAP, PLATFORMS
from reelyard.sources.deliveries import Deliveries
from reelyard.sources.scratch import materialize
from reelyard.sources.table_set import Snapshot
from reelyard.sources.tables import read_table
from reelyard.transforms import feed_files, feeds, matching
from reelyard.transforms.loading import find_new_titles
from reelyard.vocabulary import UNKNOWN

_ADAPTED = [
    "src_seq",
    "file_name",
    "imdb_id",
    "title",
    "content_type",
    "year",
    "imdb_rating",
    "votes",
    "runtime_min",
    "genres",
    "genre_primary",
    "certificate",
    "platform",
    "source",
]
_DERIVED = [
    "decade",
    "era",
    "is_recent",
    "vote_weighted_score",
    "popularity_tier",
    "runtime_category",
    "plot",
    "rank",
]
_FILE_KEY = ["feed", "file_name"]
_LOAD_ORDER = ["is_listed", "feed", "src_seq"]


def feed_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each feed file's platform from its name and its format from its header."""
    files = feed_files.classify_files(read_table(spark, data_dir, "feed_files"))
    return files.select("file_id", "file_name", "platform", "format", "header")


def feed_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse all feed files into one table of string fields, and report files with an unrecognized format."""
    files = read_table(spark, data_dir, "feed_files")
    merge.report_unrecognized_files(Deliveries(files), get_workspace(spark, output_dir))
    return feed_files.scan_records(files).select(
        "file_id", "record_no", "format", *feed_files.FIELD_NAMES
    )


def feed_scored_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the scored feed to the catalog's title columns, dropping unrated and low-rated titles."""
    records = feeds.scored_records(read_table(spark, data_dir, "feed_scored"))
    return feeds.normalize_records(records, load_genre_rules(spark, data_dir)).select(
        *_ADAPTED
    )


def feed_listed_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the listed feed to the catalog's title columns, using placeholder ratings since it has none."""
    records = feeds.listed_records(read_table(spark, data_dir, "feed_listed"))
    return feeds.normalize_records(records, load_genre_rules(spark, data_dir)).select(
        *_ADAPTED
    )


def feed_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the catalog's derived columns to both normalized feeds. Popularity tiers are computed per file."""
    normalized = feeds.normalize_records(
        _read_feed_records(spark, data_dir), load_genre_rules(spark, data_dir)
    )
    return feeds.enrich_titles(normalized, _FILE_KEY).select(
        "feed", *_ADAPTED, *_DERIVED
    )


def feed_new_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched feed rows whose title is not in the stored catalog yet."""
    return _new_titles(spark, data_dir).select(
        "feed",
        "src_seq",
        "imdb_id",
        "title",
        "content_type",
        "year",
        "imdb_rating",
        "votes",
        "popularity_tier",
        "genres",
        "platform",
    )


def feed_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive subscription offers from the new feed titles, conformed to the platforms schema."""
    return conform_to_schema(
        feeds.feed_offers(_new_titles(spark, data_dir)), PLATFORMS
    ).drop("created_at")


def genre_explode_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the genres of the new feed titles into genre_map rows."""
    return conform_to_schema(
        feeds.feed_genre_rows(_new_titles(spark, data_dir)), GENRE_MAP
    )


def union_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored titles with the new feed rows to preview a merge without modifying the catalog.

    A merge keeps one row per new ID; that row is flagged ``would_be_added``.
    """
    stored_titles = read_table(spark, data_dir, "titles")
    new_titles = materialize(_with_load_order(_new_titles(spark, data_dir)))
    added = find_new_titles(new_titles, stored_titles, _LOAD_ORDER)
    skipped = new_titles.join(added, ["feed", "src_seq"], "anti")
    previews = {
        False: feeds.merged_titles(stored_titles, skipped),
        True: feeds.merged_titles(added),
    }
    return union_all(
        df.withColumn("would_be_added", F.lit(flag)) for flag, df in previews.items()
    )


def feed_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match new feed titles against stored titles to find likely misspellings."""
    titles = read_table(spark, data_dir, "titles")
    normalized = feeds.normalize_records(
        _read_feed_records(spark, data_dir), load_genre_rules(spark, data_dir)
    )
    new_titles = feeds.drop_known_titles(
        normalized.select("feed", "src_seq", "title", "content_type", "year"), titles
    )
    matches = matching.near_matches(new_titles, titles)
    return matches.select(
        "feed", "src_seq", "title", "stored_id", "stored_title", "distance"
    )


def feed_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible, fixed-size random sample from each feed file."""
    sampled = feeds.sample(_read_feed_records(spark, data_dir), _FILE_KEY, ["src_seq"])
    return sampled.select(*_FILE_KEY, "draw", "eligible_rows", "src_seq", "title")


def unmapped_genre_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the scraped and feed tags dropped by standardization, so the genre rules can be extended."""
    raw_titles = read_table(spark, data_dir, "raw_titles")
    return genres.unmapped_genre_tags(
        raw_titles,
        _read_feed_records(spark, data_dir),
        load_genre_rules(spark, data_dir),
    )


def feed_fanout_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the new feed titles into all three catalog tables, scored feed first, and return the inserted rows."""
    new_titles = _with_load_order(_new_titles(spark, data_dir))
    load_result = merge.load_feed_titles(
        copy_catalog(spark, data_dir, output_dir), new_titles, _LOAD_ORDER
    )
    entry_columns = {
        "titles": F.lit(None).cast("string"),
        "platforms": F.col("platform"),
        "genre_map": F.col("genre"),
    }
    return union_all(
        df.select(
            F.lit(table).alias("tbl"),
            "feed",
            "src_seq",
            entry_columns[table].alias("entry"),
            "imdb_id",
            "title",
        )
        for table, df in load_result.additions.items()
    )


def merge_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all feed files into the stored catalog, and return the updated titles table."""
    snapshot = _run_merge(
        spark, data_dir, output_dir, read_table(spark, data_dir, "feed_files")
    )
    return snapshot.table("titles").drop("created_at")


def merge_named_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    platform: str = "Netflix",
) -> DataFrame:
    """Like `merge_feed`, but default to ``platform`` if a file name identifies none, and return the platforms table."""
    fallback_platform = F.when(file_platform("file_name") == UNKNOWN, platform)
    files = read_table(spark, data_dir, "feed_files").withColumn(
        "platform", fallback_platform
    )
    snapshot = _run_merge(spark, data_dir, output_dir, files)
    return snapshot.table("platforms").drop("created_at")


def link_feed_offers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Link stored titles to the platforms whose feeds list them, and return the inserted offers."""
    normalized = feeds.normalize_records(
        _read_feed_records(spark, data_dir), load_genre_rules(spark, data_dir)
    )
    return merge.link_feed_offers(copy_catalog(spark, data_dir, output_dir), normalized)


def _run_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None, files: DataFrame
) -> Snapshot:
    workspace = get_workspace(spark, output_dir)
    catalog = copy_catalog(spark, data_dir, workspace.root)
    merge.merge_feed_files(
        catalog, Deliveries(files), load_genre_rules(spark, data_dir), workspace
    )
    return catalog.snapshot()


def _with_load_order(feed_titles: DataFrame) -> DataFrame:
    return feed_titles.withColumn("is_listed", F.col("feed") == feed_files.LISTED)


def _read_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = feeds.scored_records(read_table(spark, data_dir, "feed_scored"))
    return scored.unionByName(
        feeds.listed_records(read_table(spark, data_dir, "feed_listed"))
    )


def _new_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.drop_known_titles(
        feed_enrich(spark, data_dir), read_table(spark, data_dir, "titles")
    )
