"""Streaming jobs over scraped titles."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from reelyard.functions.instants import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    period_number,
)
from reelyard.functions.text import is_present, strip
from reelyard.operators.grouping import first_per_key
from reelyard.operators.joins import skew_aware_join
from reelyard.operators.shaping import union_all
from reelyard.schemas import (
    BIGINT,
    DOUBLE,
    INT,
    RAW_TITLES,
    STRING,
    TIMESTAMP,
    struct_of,
)
from reelyard.sources.scratch import materialize
from reelyard.streaming.incremental import (
    IncrementalJob,
    JobState,
    TableSpec,
    hash_bucket,
)
from reelyard.transforms.loading import (
    title_rejection_reason,
    find_new_titles,
    filter_valid_titles,
)
from reelyard.transforms.titles import parse_numbers

_NEW_TITLE_SCHEMA = struct_of(
    imdb_id=STRING,
    src_seq=BIGINT,
    title=STRING,
    content_type=STRING,
    year=INT,
    imdb_rating=DOUBLE,
    votes=BIGINT,
    scraped_at=TIMESTAMP,
)

_DELAY_SCHEMA = struct_of(
    src_seq=BIGINT,
    imdb_id=STRING,
    scraped_at=TIMESTAMP,
    lookups=BIGINT,
    first_lookup_at=TIMESTAMP,
    delay_seconds=BIGINT,
    day=BIGINT,
)


class NewTitles(IncrementalJob):
    """Tracks titles missing from the catalog, keeping the lowest src_seq per id regardless of arrival order."""

    TABLES = {
        "new_titles": TableSpec(
            _NEW_TITLE_SCHEMA, ("imdb_id",), hash_bucket("imdb_id")
        ),
        "invalid_rows": TableSpec(
            StructType([*RAW_TITLES, StructField("reason", STRING)])
        ),
    }

    def __init__(
        self, spark: SparkSession, root: str, stored_titles: DataFrame, **options
    ):
        super().__init__(spark, root, **options)
        self._stored_titles = stored_titles

    def changes(self, batch: DataFrame, state: JobState) -> Mapping[str, DataFrame]:
        valid = (
            parse_numbers(filter_valid_titles(batch))
            .withColumn("title", strip("title"))
            .select(*_NEW_TITLE_SCHEMA.names)
        )
        incoming = materialize(find_new_titles(valid, self._stored_titles))
        candidates = incoming.unionByName(
            state.table("new_titles", incoming.select("imdb_id"))
        )
        return {
            "new_titles": first_per_key(candidates, ["imdb_id"], ["src_seq"]),
            "invalid_rows": batch.withColumn("reason", title_rejection_reason()).filter(
                F.isnotnull("reason")
            ),
        }

    def result(self) -> DataFrame:
        return self.state().table("new_titles")


class LookupDelays(IncrementalJob):
    """Computes the first-lookup delay and the offer lookup count for the 24 hours after each title scrape.

    The input is the combined stream from `events`. Each batch computes only its own scrapes and the stored
    scrapes that its lookups could affect.
    """

    TABLES = {
        "delays": TableSpec(_DELAY_SCHEMA, key=("src_seq",), partition="day"),
        "lookups": TableSpec(
            struct_of(imdb_id=STRING, at=TIMESTAMP, day=BIGINT), partition="day"
        ),
    }

    @staticmethod
    def events(raw_titles: DataFrame, raw_offers: DataFrame) -> DataFrame:
        """Union scrapes and lookups into one event stream. Lookup events have a null ``src_seq``."""
        scrapes = raw_titles.select(
            "src_seq", "imdb_id", F.col("scraped_at").alias("at")
        )
        lookups = raw_offers.select("imdb_id", F.col("fetched_at").alias("at"))
        return union_all([scrapes, lookups]).filter(is_present("imdb_id"))

    def changes(self, batch: DataFrame, state: JobState) -> Mapping[str, DataFrame]:
        events = materialize(
            batch.distinct().withColumn("day", period_number("at", MICROS_PER_DAY))
        )
        incoming_lookups = events.filter(F.isnull("src_seq")).drop("src_seq")
        stored_lookups = state.table("lookups", near=incoming_lookups)
        new_lookups = skew_aware_join(
            incoming_lookups,
            stored_lookups,
            ["imdb_id", "at"],
            "anti",
            skewed="neither",
        )

        def expand_day_keys(df: DataFrame, day_offset: int) -> DataFrame:
            return df.select(
                "imdb_id",
                F.explode(F.array("day", F.col("day") + day_offset)).alias("day"),
            )

        stored_scrapes = state.table(
            "delays", expand_day_keys(incoming_lookups, -1)
        ).withColumnRenamed("scraped_at", "at")
        scrapes = materialize(
            events.filter(F.isnotnull("src_seq")).union(
                stored_scrapes.select(*events.columns)
            )
        )
        lookups = new_lookups.unionByName(
            state.table("lookups", expand_day_keys(scrapes, 1))
        )
        lookup_stats = materialize(_aggregate_lookups_within_24h(scrapes, lookups))
        delays = skew_aware_join(
            scrapes, lookup_stats, ["imdb_id", "at"]
        ).withColumnRenamed("at", "scraped_at")
        return {"delays": delays, "lookups": new_lookups}

    def result(self) -> DataFrame:
        return self.state().table("delays").drop("day")


def _aggregate_lookups_within_24h(scrapes: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return the lookup count and earliest lookup in the next 24 hours for each distinct id and scrape time.

    The interval covers the rest of the scrape's day and the start of the next. A marker row is inserted into
    each day's lookup timeline, so running aggregates can replace a range join. They are computed within each
    minute and then across the day's minutes, so a hot key's entire day is not processed by a single task.
    """
    markers = (
        scrapes.select("imdb_id", "at", "day")
        .distinct()
        .withColumn("days_later", F.explode(F.array(F.lit(0), F.lit(1))))
        .withColumn("day", F.col("day") + F.col("days_later"))
        .withColumn(
            "micros", F.unix_micros("at") + F.col("days_later") * MICROS_PER_DAY
        )
    )
    timeline = union_all(
        [
            markers,
            lookups.select(
                "imdb_id",
                "day",
                F.unix_micros("at").alias("micros"),
                F.col("at").alias("lookup_at"),
            ),
        ]
    )
    timeline = materialize(
        timeline.withColumn("minute", F.floor(F.col("micros") / MICROS_PER_MINUTE))
    )

    minute_key = ["imdb_id", "day", "minute"]
    minute_stats = timeline.groupBy(*minute_key).agg(
        F.count("lookup_at").alias("count"), F.min("lookup_at").alias("first")
    )
    for direction, sort_order in (("earlier", F.asc), ("later", F.desc)):
        day_window = Window.partitionBy("imdb_id", "day").orderBy(sort_order("minute"))
        day_frame = day_window.rowsBetween(Window.unboundedPreceding, -1)
        aggs = F.zeroifnull(F.sum("count").over(day_frame)).alias("count"), F.min(
            "first"
        ).over(day_frame).alias("first")
        minute_stats = minute_stats.withColumn(f"{direction}_minutes", F.struct(*aggs))
        minute_window = Window.partitionBy(*minute_key).orderBy(sort_order("micros"))
        aggs = F.count("lookup_at").over(minute_window).alias("count"), F.min(
            "lookup_at"
        ).over(minute_window).alias("first")
        timeline = timeline.withColumn(f"{direction}_instants", F.struct(*aggs))

    same_minute, other_minutes = (
        F.when(F.col("days_later") == 0, F.col(f"later_{unit}")).otherwise(
            F.col(f"earlier_{unit}")
        )
        for unit in ("instants", "minutes")
    )
    delay = F.expr(
        f"(unix_micros(first_lookup_at) - unix_micros(at)) div {MICROS_PER_SECOND}"
    )
    return (
        timeline.filter(F.isnotnull("days_later"))
        .join(minute_stats, minute_key)
        .groupBy("imdb_id", "at")
        .agg(
            F.sum(same_minute["count"] + other_minutes["count"]).alias("lookups"),
            F.min(F.least(same_minute["first"], other_minutes["first"])).alias(
                "first_lookup_at"
            ),
        )
        .withColumn("delay_seconds", delay)
    )
