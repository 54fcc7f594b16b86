"""Change history and backlog reports derived from repeated fetches and lookups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelyard.functions.instants import MICROS_PER_HOUR, period_number
from reelyard.functions.platforms import is_valid_platform
from reelyard.functions.text import is_present, strip
from reelyard.operators.grouping import last_per_key
from reelyard.operators.joins import skew_aware_join
from reelyard.operators.ordering import with_sliding_windows
from reelyard.operators.sizing import find_hot_keys, materialize_for_size_stats
from reelyard.sources.scratch import materialize
from reelyard.transforms.pages import chart_titles, detail_fetches, is_good_fetch

# Sorts fetches by URL, then by time. Flipping the sign bit makes the hex strings sort in numeric order.
_FETCH_ORDER_KEY = """concat(length(url), ' ', url,
    lpad(hex(unix_micros(fetched_at) ^ shiftleft(1L, 63)), 16, '0'), lpad(hex(page_id ^ shiftleft(1L, 63)), 16, '0'))"""


def detail_fetch_backlog(pages: DataFrame) -> DataFrame:
    """Return charted titles with no successful detail fetch yet, along with their failure count and last attempt."""
    charted_titles = (
        chart_titles(pages)
        .filter(is_present("imdb_id"))
        .groupBy("imdb_id")
        .agg(F.count("*").alias("listings"), F.min("rank").alias("best_rank"))
    )
    fetches = detail_fetches(pages).select(
        "imdb_id", "page_id", "fetched_at", "status", is_good_fetch().alias("good")
    )
    last_attempts = last_per_key(
        fetches,
        ["imdb_id"],
        ["fetched_at", "page_id"],
        fetches=F.count("*"),
        good=F.max("good"),
    )
    return (
        charted_titles.join(last_attempts, "imdb_id", "left")
        .filter(~F.equal_null("good", F.lit(True)))
        .select(
            *charted_titles.columns,
            F.coalesce("fetches", F.lit(0)).alias("failed_fetches"),
            F.col("fetched_at").alias("last_tried_at"),
            F.col("status").alias("last_status"),
        )
    )


def chart_movement(pages: DataFrame) -> DataFrame:
    """Classify each title's rank change between consecutive fetches of a chart."""
    listings = materialize(
        chart_titles(pages)
        .filter(is_present("imdb_id"))
        .select("page_id", "url", "fetched_at", "imdb_id", "rank")
    )
    fetches = with_sliding_windows(
        materialize(listings.select("page_id", "url", "fetched_at").distinct()),
        _FETCH_ORDER_KEY,
        lambda window: {"previous": F.lag(F.struct("page_id", "url")).over(window())},
        before=1,
    )
    # Each comparison joins to the listings of both the current page and the previous one.
    comparisons = fetches.filter(F.col("previous.url") == F.col("url")).select(
        "page_id",
        "url",
        "fetched_at",
        F.explode(F.array("page_id", "previous.page_id")).alias("listed_on"),
    )
    ranks = listings.select(F.col("page_id").alias("listed_on"), "imdb_id", "rank")
    is_current = F.col("listed_on") == F.col("page_id")
    rank = F.col("rank")
    prev_rank = F.col("prev_rank")
    movement = (
        F.when(prev_rank.isNull(), "entered")
        .when(rank.isNull(), "left")
        .when(rank < prev_rank, "up")
        .when(rank > prev_rank, "down")
        .otherwise("same")
    )
    return (
        skew_aware_join(ranks, materialize_for_size_stats(comparisons), ["listed_on"])
        .groupBy("page_id", "imdb_id", "url", "fetched_at")
        .agg(
            F.min(F.when(is_current, rank)).alias("rank"),
            F.min(F.when(~is_current, rank)).alias("prev_rank"),
        )
        .withColumn("movement", movement)
    )


def offer_history(raw_offers: DataFrame) -> DataFrame:
    """Build validity periods from consecutive lookups that found a title on a platform.

    To handle skew, titles with very many rows are split into hourly buckets that are processed independently.
    Only the periods that touch a bucket boundary then need to be merged.
    """
    offers_with_id = raw_offers.filter(is_present("imdb_id"))
    platform = strip("platform")
    observations = offers_with_id.select(
        "imdb_id",
        "fetched_at",
        F.when(is_valid_platform(platform), platform).alias("platform"),
    )
    is_hot_key = find_hot_keys(offers_with_id, ["imdb_id"])
    if is_hot_key is None:
        return _periods_for_regular_keys(observations)

    bucketed = observations.filter(is_hot_key).withColumn(
        "hour", period_number("fetched_at", MICROS_PER_HOUR)
    )
    return _periods_for_regular_keys(observations.filter(~is_hot_key)).unionByName(
        _merge_adjacent_runs(_hourly_runs(bucketed.distinct()), bucketed)
    )


def _periods_for_regular_keys(observations: DataFrame) -> DataFrame:
    """Build validity periods for titles whose full history fits in a single task."""
    return _hourly_runs(observations.withColumn("hour", F.lit(0))).drop(
        "hour", "opens_hour"
    )


def _hourly_runs(observations: DataFrame) -> DataFrame:
    """Find runs of consecutive lookups per title, hour and platform. Null platforms count as lookups but form no run."""
    latest_first_window = Window.partitionBy("imdb_id", "hour").orderBy(
        F.unix_micros("fetched_at").desc()
    )
    platform_window = Window.partitionBy("imdb_id", "hour", "platform").orderBy(
        "lookup"
    )
    return (
        observations.withColumns(
            {
                "lookup": F.dense_rank().over(latest_first_window),
                "next_at": F.min("fetched_at").over(
                    latest_first_window.rangeBetween(Window.unboundedPreceding, -1)
                ),
                "opened_at": F.min("fetched_at").over(
                    Window.partitionBy("imdb_id", "hour")
                ),
            }
        )
        .filter(F.isnotnull("platform"))
        # Gaps and islands: the difference between the two ranks is constant until a lookup misses the platform.
        .withColumn("run", F.col("lookup") - F.dense_rank().over(platform_window))
        .groupBy("imdb_id", "hour", "platform", "run")
        .agg(
            F.min("fetched_at").alias("valid_from"),
            F.max("fetched_at").alias("last_seen"),
            F.max_by("next_at", "fetched_at").alias("valid_to"),
            (F.max("lookup") - F.min("lookup") + 1).cast("bigint").alias("lookups"),
            (F.min("fetched_at") == F.min("opened_at")).alias("opens_hour"),
        )
        .drop("run")
    )


def _merge_adjacent_runs(runs: DataFrame, observations: DataFrame) -> DataFrame:
    """Merge each run that reaches the end of its hourly bucket with the run that starts the title's next bucket."""
    next_hour_at = F.lead(F.min("fetched_at")).over(
        Window.partitionBy("imdb_id").orderBy("hour")
    )
    hour_buckets = observations.groupBy("imdb_id", "hour").agg(
        next_hour_at.alias("next_hour_at")
    )
    # A run that touches neither bucket boundary is already complete, so it gets its own window partition.
    inner_start = F.when(
        F.isnotnull("valid_to") & ~F.col("opens_hour"), F.col("valid_from")
    )
    run_window = Window.partitionBy("imdb_id", "platform", "inner_start").orderBy(
        "valid_from"
    )
    return (
        skew_aware_join(runs, hour_buckets, ["imdb_id", "hour"])
        .withColumns(
            {
                "inner_start": inner_start,
                "valid_to": F.coalesce("valid_to", "next_hour_at"),
            }
        )
        .withColumn(
            "is_new", ~F.equal_null(F.lag("valid_to").over(run_window), "valid_from")
        )
        .withColumn("period", F.sum(F.col("is_new").cast("int")).over(run_window))
        .groupBy("imdb_id", "platform", "inner_start", "period")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max("last_seen").alias("last_seen"),
            F.max_by("valid_to", "last_seen").alias("valid_to"),
            F.sum("lookups").alias("lookups"),
        )
        .drop("inner_start", "period")
    )
