"""Transform third-party feed records into catalog rows.

`normalize_records` expects the same schema whether records come from the split feed tables or delivered files:
``feed`` (the source format), platform, feed_id, title, type, release_year, certificate, runtime, genres,
imdb_score and imdb_votes. Any other columns are passed through.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelyard.functions.features import (
    HIGH_TIER_PERCENT,
    MEDIUM_TIER_PERCENT,
    derived_columns,
)
from reelyard.functions.genres import (
    SEPARATOR,
    split_feed_tags,
    standardize_genres,
    strip_list_syntax,
)
from reelyard.functions.numbers import finite_or_null, to_double, to_int
from reelyard.functions.platforms import file_platform
from reelyard.functions.text import match_key, strip
from reelyard.operators.distribution import order_statistics
from reelyard.operators.joins import skew_aware_join
from reelyard.operators.shaping import conform_to_schema, union_all
from reelyard.operators.sizing import materialize_for_size_stats
from reelyard.schemas import STRING, TITLE_COLUMNS, TITLES, struct_of
from reelyard.sources.genre_rules import GenreRules
from reelyard.transforms.feed_files import LISTED, SCORED
from reelyard.transforms.genres import explode_genres
from reelyard.vocabulary import (
    FEED_ID_PREFIX,
    FEED_SOURCE,
    MOVIE,
    PLACEHOLDER_RATING,
    PLACEHOLDER_VOTES,
    SUBSCRIPTION,
    TV_SHOW,
    UNKNOWN,
)

MIN_SCORE = 5.0
SAMPLE_SIZES = {SCORED: 500, LISTED: 300}
SAMPLE_SEED = 42
_SAMPLE_BUCKETS = 256

_MERGED_TITLES_SCHEMA = struct_of(
    **{name: TITLES[name].dataType for name in TITLE_COLUMNS},
    platform=STRING,
    source=STRING,
)


def scored_records(feed_scored: DataFrame) -> DataFrame:
    return _records_from_table(
        feed_scored, SCORED, {"id": "feed_id", "age_certification": "certificate"}
    ).withColumns(
        {
            "imdb_score": finite_or_null("imdb_score"),
            "imdb_votes": finite_or_null("imdb_votes"),
        }
    )


def listed_records(feed_listed: DataFrame) -> DataFrame:
    column_mapping = {
        "show_id": "feed_id",
        "rating": "certificate",
        "listed_in": "genres",
    }
    null_double = F.lit(None).cast("double")
    return _records_from_table(feed_listed, LISTED, column_mapping).withColumns(
        {
            "runtime": null_double.cast("int"),
            "imdb_score": null_double,
            "imdb_votes": null_double,
        }
    )


def _records_from_table(
    df: DataFrame, feed: str, column_mapping: Mapping[str, str]
) -> DataFrame:
    return df.withColumnsRenamed(column_mapping).withColumns(
        {
            "feed": F.lit(feed),
            "platform": file_platform("file_name"),
            "feed_id": F.coalesce("feed_id", F.col("src_seq").cast("string")),
        }
    )


def parse_file_records(raw_records: DataFrame) -> DataFrame:
    """Parse the string fields from `feed_files.scan_records` into typed feed records."""
    return raw_records.withColumnRenamed("format", "feed").withColumns(
        {
            "feed_id": F.coalesce("feed_id", F.concat_ws("_", "file_id", "record_no")),
            "release_year": to_int("release_year"),
            "runtime": to_int("runtime"),
            "imdb_score": to_double("imdb_score"),
            "imdb_votes": to_double("imdb_votes"),
        }
    )


def is_usable() -> Column:
    """Return a predicate excluding unrated and low-rated scored records. Listed feeds have no score to filter on."""
    return (F.col("feed") == LISTED) | (F.col("imdb_score") >= MIN_SCORE)


def feed_tags() -> Column:
    genres = F.col("genres")
    return split_feed_tags(
        F.when(F.col("feed") == SCORED, strip_list_syntax(genres)).otherwise(genres)
    )


def normalize_records(records: DataFrame, rules: GenreRules) -> DataFrame:
    """Map usable records to the catalog's title columns, with placeholders for missing ratings and votes."""
    title_type = F.upper("type")
    is_show = F.when(
        F.col("feed") == SCORED, title_type.isin("SHOW", "TV SHOW")
    ).otherwise(title_type.contains("TV"))
    return (
        records.filter(is_usable())
        .withColumns(
            {
                "imdb_id": F.concat(F.lit(FEED_ID_PREFIX), "feed_id"),
                "title": F.coalesce(strip("title"), F.lit(UNKNOWN)),
                "content_type": F.when(is_show, TV_SHOW).otherwise(MOVIE),
                "imdb_rating": F.coalesce("imdb_score", F.lit(PLACEHOLDER_RATING)),
                "votes": F.coalesce(
                    F.col("imdb_votes").try_cast("bigint"), F.lit(PLACEHOLDER_VOTES)
                ),
                "genres": standardize_genres(feed_tags(), rules.feed),
                "certificate": F.coalesce(
                    F.nullif(strip("certificate"), F.lit("")), F.lit(UNKNOWN)
                ),
                "source": F.lit(FEED_SOURCE),
            }
        )
        .withColumn("genre_primary", F.substring_index("genres", SEPARATOR, 1))
        .withColumnsRenamed({"release_year": "year", "runtime": "runtime_min"})
        .drop("feed_id", "type", "imdb_score", "imdb_votes")
    )


def enrich_titles(feed_titles: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Add the catalog's derived columns. Popularity tiers are computed per file, identified by ``file_key``."""
    medium_col = f"upper_{MEDIUM_TIER_PERCENT}"
    high_col = f"upper_{HIGH_TIER_PERCENT}"
    thresholds = order_statistics(
        feed_titles, file_key, "votes", [MEDIUM_TIER_PERCENT, HIGH_TIER_PERCENT]
    )
    return (
        skew_aware_join(
            feed_titles,
            materialize_for_size_stats(
                thresholds.select(*file_key, medium_col, high_col)
            ),
            file_key,
            "left",
        )
        .withColumns(derived_columns(F.col(medium_col), F.col(high_col)))
        .withColumns({"plot": F.lit(""), "rank": F.lit(None).cast("int")})
        .drop(medium_col, high_col)
    )


def drop_known_titles(feed_titles: DataFrame, stored_titles: DataFrame) -> DataFrame:
    """Drop already stored titles, matching on trimmed, case-insensitive title as feeds share no ids with the catalog."""
    stored_keys = stored_titles.select(match_key("title").alias("title_key"))
    keyed_titles = feed_titles.withColumn("title_key", match_key("title"))
    return skew_aware_join(keyed_titles, stored_keys, ["title_key"], "anti").drop(
        "title_key"
    )


def merged_titles(*title_dfs: DataFrame) -> DataFrame:
    """Union stored and feed titles using the catalog's types. ``platform`` and ``source`` are null for stored titles."""
    return union_all(conform_to_schema(df, _MERGED_TITLES_SCHEMA) for df in title_dfs)


def feed_offers(feed_titles: DataFrame) -> DataFrame:
    """Build one subscription offer per title whose source file has a known platform."""
    return feed_titles.filter(F.col("platform") != UNKNOWN).withColumns(
        {
            "platform_group": F.col("platform"),
            "monetization": F.lit(SUBSCRIPTION),
            "presentation": F.lit(None).cast("string"),
        }
    )


def feed_genre_rows(feed_titles: DataFrame, *extra_columns: str) -> DataFrame:
    """Build one genre_map row per title and genre. Unlike scraped titles, feed titles without genres are dropped."""
    return explode_genres(
        feed_titles.filter(F.col("genres") != UNKNOWN), *extra_columns
    )


def sample(
    records: DataFrame,
    file_key: Sequence[str],
    record_key: Sequence[str],
    sizes: Mapping[str, int] = SAMPLE_SIZES,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Sample a fixed number of usable records per file, adding their rank (``draw``) and the file's ``eligible_rows``.

    Records with the lowest seeded key hash are selected, so the sample is independent of row order and partitioning.
    A top-N pass runs first within each bucket of input partitions, so no single task processes an entire large file.
    """
    eligible = records.filter(is_usable())
    hash_order = [F.xxhash64(F.lit(seed), *file_key, *record_key), *record_key]

    def take_top_n(df: DataFrame, *partition_by: str) -> DataFrame:
        ranked = df.withColumn(
            "draw",
            F.row_number().over(Window.partitionBy(*partition_by).orderBy(*hash_order)),
        )
        return ranked.filter(F.col("draw") <= max(sizes.values()))

    candidates = take_top_n(
        eligible.withColumn("lane", F.spark_partition_id() % _SAMPLE_BUCKETS),
        *file_key,
        "lane",
    )
    sample_size = F.coalesce(
        *[F.when(F.col("feed") == feed, count) for feed, count in sizes.items()]
    )
    counts = eligible.groupBy(*file_key).agg(F.count("*").alias("eligible_rows"))
    return (
        take_top_n(candidates, *file_key)
        .filter(F.col("draw") <= sample_size)
        .drop("lane")
        .join(counts, list(file_key))
    )
