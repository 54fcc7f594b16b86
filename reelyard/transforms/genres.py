"""Build the title-to-genre bridge table and repair scraped tags by mapping them to standard genres."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.functions.genres import SEPARATOR, split_tags, standardize_genres
from reelyard.functions.text import is_present
from reelyard.operators.grouping import last_per_key
from reelyard.operators.joins import skew_aware_join
from reelyard.schemas import GENRE_MAP
from reelyard.sources.genre_rules import GenreRules
from reelyard.vocabulary import UNKNOWN


def explode_genres(titles: DataFrame, *extra_columns: str) -> DataFrame:
    """Build one genre_map row per title and tag, numbered by ``position``. Missing genres default to "Unknown"."""
    tags = F.when(is_present("genres"), split_tags("genres")).otherwise(
        F.array(F.lit(UNKNOWN))
    )
    return titles.select("*", F.posexplode(tags).alias("index", "genre")).select(
        *extra_columns, (F.col("index") + 1).alias("position"), *GENRE_MAP.names
    )


def standardize(
    raw_titles: DataFrame, rules: GenreRules, *, ignore_case: bool = False
) -> DataFrame:
    """Map each raw title's tags to an ordered list of standard genres."""
    genres = standardize_genres(
        split_tags("genres"), rules.repair, ignore_case=ignore_case
    )
    return raw_titles.select("src_seq", "imdb_id", genres.alias("genres")).withColumn(
        "genre_primary", F.substring_index("genres", SEPARATOR, 1)
    )


def repair_titles(
    titles: DataFrame, raw_titles: DataFrame, rules: GenreRules
) -> DataFrame:
    """Update stored titles with the standard genres of their latest raw row, adding ``repaired`` and ``changed`` flags."""
    latest_raw_titles = last_per_key(
        raw_titles.filter(is_present("imdb_id")), ["imdb_id"], ["src_seq"]
    )
    repairs = standardize(latest_raw_titles, rules).select(
        "imdb_id",
        F.col("genres").alias("new_genres"),
        F.col("genre_primary").alias("new_primary"),
    )
    is_repaired = F.isnotnull("new_genres")
    genres_match = F.equal_null("genres", "new_genres") & F.equal_null(
        "genre_primary", "new_primary"
    )
    return (
        titles.join(repairs, "imdb_id", "left")
        .withColumns(
            {
                "repaired": is_repaired,
                "changed": is_repaired & ~genres_match,
                "genres": F.coalesce("new_genres", "genres"),
                "genre_primary": F.coalesce("new_primary", "genre_primary"),
            }
        )
        .drop("new_genres", "new_primary")
    )


def rebuild_genre_map(genre_map: DataFrame, repaired_titles: DataFrame) -> DataFrame:
    """Rebuild the bridge table rows for repaired titles, leaving all other rows unchanged."""
    repaired = repaired_titles.filter("repaired")
    unaffected = skew_aware_join(genre_map, repaired, ["imdb_id"], "anti")
    return unaffected.unionByName(explode_genres(repaired).drop("position"))


def repair_offers(platforms: DataFrame, repaired_titles: DataFrame) -> DataFrame:
    """Propagate each repaired title's primary genre to its stored offers."""
    repairs = repaired_titles.filter("repaired").select(
        "imdb_id", F.col("genre_primary").alias("new_primary")
    )
    return (
        skew_aware_join(platforms, repairs, ["imdb_id"], "left")
        .withColumn("genre_primary", F.coalesce("new_primary", "genre_primary"))
        .drop("new_primary")
    )
