"""Reports on platform catalogs: KPIs, overlap and combined coverage."""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelyard.functions.instants import utc_day
from reelyard.functions.measures import exact_sum, mean, percent, ratio
from reelyard.functions.platforms import is_valid_platform
from reelyard.functions.text import is_present, strip
from reelyard.operators.sets import (
    count_combinations,
    greedy_cover,
    intersections,
    sets_per_member,
)
from reelyard.reports.views import platform_kpis_sql
from reelyard.sources.genre_rules import GenreRules
from reelyard.transforms.lookups import (
    PROVIDER_KEY,
    parse_provider_responses,
    explode_provider_entries,
    filter_successful,
)
from reelyard.transforms.offers import group_platforms
from reelyard.vocabulary import (
    FILE_NAME_PLATFORMS,
    NOT_AVAILABLE,
    OTHER,
    PLATFORM_GROUPS,
    SUBSCRIPTION,
)

# 2^15 HyperLogLog registers give a standard error of about 0.6%.
_SKETCH_BITS = 15


def platform_summary(platforms: DataFrame) -> DataFrame:
    """Summarize all platform groups, including minor and unavailable ones. ``share_pct`` is based on offer rows."""
    return (
        platforms.groupBy(F.col("platform_group").alias("platform"))
        .agg(
            F.count_distinct("imdb_id").alias("titles"),
            mean("imdb_rating", 2).alias("avg_rating"),
            F.count("*").alias("offers"),
        )
        .withColumn("share_pct", percent("offers", "sum(offers) OVER ()", 1))
        .drop("offers")
        .orderBy(F.desc("titles"), "platform")
    )


def platform_kpis(platforms: DataFrame) -> DataFrame:
    """Return size, rating, recency and genre diversity KPIs per major platform, highest weighted score first."""
    return (
        platforms.sparkSession.sql(platform_kpis_sql("{rows}"), rows=platforms)
        .select(
            "platform",
            "total_titles",
            "avg_rating",
            "avg_weighted_score",
            "recent_titles",
            "genre_diversity",
            "platform_share_pct",
        )
        .orderBy(F.desc("avg_weighted_score"), "platform")
    )


def carried_titles(platforms: DataFrame, titles: DataFrame) -> DataFrame:
    """Return stored titles available on at least one platform, with those platforms in the ``sets`` column."""
    return sets_per_member(
        platforms.filter(is_valid_platform("platform")), "imdb_id", "platform"
    ).join(titles, "imdb_id")


def platform_overlap(platforms: DataFrame, titles: DataFrame) -> DataFrame:
    """Return the shared title count and Jaccard similarity for each platform pair with a title in common."""
    combinations = count_combinations(
        carried_titles(platforms, titles),
        rating_sum=exact_sum("imdb_rating"),
        ratings=F.count("imdb_rating"),
    )
    return intersections(combinations).select(
        F.col("name_a").alias("platform_a"),
        F.col("name_b").alias("platform_b"),
        F.col("size_a").alias("titles_a"),
        F.col("size_b").alias("titles_b"),
        F.col("members").alias("shared_titles"),
        F.expr("members / (size_a + size_b - members)").alias("overlap"),
        ratio("rating_sum", "ratings").alias("shared_avg_rating"),
    )


def platform_genre_mix(
    platforms: DataFrame, titles: DataFrame, genre_map: DataFrame, rules: GenreRules
) -> DataFrame:
    """Return the title count, exclusives, average rating and catalog share per platform and standard genre."""
    standard_genre_rows = genre_map.filter(F.col("genre").isin(*rules.standard))
    genres_per_title = standard_genre_rows.groupBy("imdb_id").agg(
        F.collect_set("genre").alias("standard_genres")
    )
    # Also count every title under a null genre to get each platform's total catalog size.
    genres_and_total = F.array_append(
        F.coalesce("standard_genres", F.array()), F.lit(None).cast("string")
    )
    return (
        carried_titles(platforms, titles)
        .join(genres_per_title, "imdb_id", "left")
        .select(
            "imdb_rating",
            "standard_genres",
            (F.size("sets") == 1).alias("exclusive"),
            "sets",
        )
        .withColumn("platform", F.explode("sets"))
        .withColumn("genre", F.explode(genres_and_total))
        .groupBy("platform", "genre")
        .agg(
            F.count("*").alias("title_count"),
            F.count_if("exclusive").alias("exclusive_titles"),
            mean("imdb_rating").alias("avg_rating"),
        )
        .withColumn(
            "catalog_size", F.max("title_count").over(Window.partitionBy("platform"))
        )
        .withColumn("catalog_pct", percent("title_count", "catalog_size"))
        .filter(F.isnotnull("genre"))
        .drop("catalog_size")
    )


def platform_bundle(platforms: DataFrame) -> DataFrame:
    """Order subscriptions by greedy set cover: each step picks the platform that adds the most uncovered titles."""
    subscriptions = platforms.filter(
        (F.col("monetization") == SUBSCRIPTION)
        & is_present("platform")
        & is_present("imdb_id")
    )
    steps = greedy_cover(
        count_combinations(sets_per_member(subscriptions, "imdb_id", "platform"))
    )
    gains = [gain for _, gain in steps]
    table = pa.table(
        {
            "step": pa.array(range(1, len(steps) + 1), pa.int32()),
            "platform": pa.array([name for name, _ in steps], pa.string()),
            "new_titles": pa.array(gains, pa.int64()),
            "covered_titles": pa.array(accumulate(gains), pa.int64()),
        }
    )
    covered_pct = F.try_divide(F.col("covered_titles") * 100, F.lit(sum(gains)))
    return platforms.sparkSession.createDataFrame(table).withColumn(
        "covered_pct", covered_pct
    )


def approx_platform_reach(raw_offers: DataFrame) -> DataFrame:
    """Estimate distinct titles per platform and UTC month. The "all" period merges the monthly HLL sketches."""
    trimmed_offers = raw_offers.withColumn("platform", strip("platform"))
    valid_offers = trimmed_offers.filter(
        is_valid_platform("platform") & is_present("imdb_id")
    )
    monthly_sketches = valid_offers.groupBy(
        "platform", F.trunc(utc_day("fetched_at"), "month").alias("month")
    ).agg(
        F.count("*").alias("offer_rows"),
        F.hll_sketch_agg("imdb_id", _SKETCH_BITS).alias("sketch"),
    )
    return (
        monthly_sketches.withColumn(
            "period",
            F.explode(F.array(F.date_format("month", "yyyy-MM"), F.lit("all"))),
        )
        .groupBy("platform", "period")
        .agg(
            F.sum("offer_rows").alias("offer_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_titles"),
        )
    )


def regional_availability(provider_responses: DataFrame) -> DataFrame:
    """Count total and region-exclusive titles per region, provider and monetization type."""
    offer_keys = ["region", "provider_id", "monetization"]
    title_window = Window.partitionBy(*PROVIDER_KEY)
    return (
        explode_provider_entries(
            parse_provider_responses(filter_successful(provider_responses))
        )
        .filter(F.isnotnull("provider_id"))
        .select(*PROVIDER_KEY, *offer_keys)
        .distinct()
        .withColumn(
            "is_only_region",
            F.min("region").over(title_window) == F.max("region").over(title_window),
        )
        .groupBy(*offer_keys)
        .agg(
            F.count("*").alias("title_count"),
            F.count_if("is_only_region").alias("only_here"),
        )
    )


def platform_name_variants(raw_offers: DataFrame, platforms: DataFrame) -> DataFrame:
    """Find names grouped as "Other" that equal or contain a major platform, ignoring case, spacing and punctuation."""

    def normalize(name: Column) -> Column:
        return F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]+", "")

    def select_other_platforms(offers: DataFrame, is_raw: bool) -> DataFrame:
        grouped_as_other = offers.filter(F.lower("platform_group") == OTHER.lower())
        return grouped_as_other.select(
            strip("platform").alias("platform"), F.lit(is_raw).alias("is_raw")
        )

    known_names = dict.fromkeys([*PLATFORM_GROUPS, *FILE_NAME_PLATFORMS.values()])
    major_platforms = [name for name in known_names if name != NOT_AVAILABLE]
    normalized_name = normalize(F.col("platform"))
    suggested_group = F.col("suggested_group")
    return (
        select_other_platforms(group_platforms(raw_offers), is_raw=True)
        .union(select_other_platforms(platforms, is_raw=False))
        .groupBy("platform")
        .agg(
            F.count_if("is_raw").alias("raw_rows"),
            F.count_if(~F.col("is_raw")).alias("stored_rows"),
        )
        .withColumn(
            "matches",
            F.filter(
                F.lit(major_platforms),
                lambda name: normalized_name.contains(normalize(name)),
            ),
        )
        .withColumn("suggested_group", F.explode_outer(F.slice("matches", 1, 1)))
        .filter(suggested_group.isNotNull())
        .withColumn(
            "match_kind",
            F.when(normalized_name == normalize(suggested_group), "same").otherwise(
                "contains"
            ),
        )
        .select("platform", "suggested_group", "match_kind", "raw_rows", "stored_rows")
    )
