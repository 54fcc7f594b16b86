"""Streaming jobs over offer lookups. Each pre-aggregates its batch by key to avoid skew from popular titles."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelyard.functions.instants import utc_day
from reelyard.functions.measures import exact_sum, ratio
from reelyard.functions.platforms import is_valid_platform
from reelyard.functions.text import is_present, strip
from reelyard.operators.grouping import last_per_key
from reelyard.operators.joins import skew_aware_join
from reelyard.operators.shaping import union_all
from reelyard.schemas import BIGINT, DATE, DOUBLE, STRING, TIMESTAMP, TOTAL, struct_of
from reelyard.sources.scratch import materialize
from reelyard.streaming.incremental import (
    DELETED_COLUMN,
    IncrementalJob,
    JobState,
    TableSpec,
    hash_bucket,
)
from reelyard.transforms.offers import group_platforms

_OFFER_SCHEMA = struct_of(
    imdb_id=STRING,
    platform=STRING,
    monetization=STRING,
    region=STRING,
    fetched_at=TIMESTAMP,
    src_seq=BIGINT,
)

_PLATFORM_KPI_SCHEMA = struct_of(
    platform=STRING,
    total_titles=BIGINT,
    recent_titles=BIGINT,
    avg_rating=DOUBLE,
    avg_weighted_score=DOUBLE,
    last_seen=TIMESTAMP,
    rating_sum=TOTAL,
    ratings=BIGINT,
    score_sum=TOTAL,
    scores=BIGINT,
)
_PARTIAL_AGGREGATE_COLUMNS = ["rating_sum", "ratings", "score_sum", "scores"]


class CurrentOffers(IncrementalJob):
    """Maintains each title's current offers: the platforms returned by its latest lookup.

    The lookup timestamp is stored even for empty results, so late-arriving data cannot restore a deleted offer.
    """

    TABLES = {
        "current_offers": TableSpec(
            _OFFER_SCHEMA, ("imdb_id", "platform"), hash_bucket("imdb_id")
        ),
        "newest_lookups": TableSpec(
            struct_of(imdb_id=STRING, newest_at=TIMESTAMP),
            ("imdb_id",),
            hash_bucket("imdb_id"),
        ),
    }

    def changes(self, batch: DataFrame, state: JobState) -> Mapping[str, DataFrame]:
        offer_key = ["imdb_id", "platform"]
        order_by = ["fetched_at", "src_seq"]
        cleaned = (
            batch.filter(is_present("imdb_id"))
            .withColumn("platform", strip("platform"))
            .select(*_OFFER_SCHEMA.names)
        )
        incoming = materialize(last_per_key(cleaned, offer_key, order_by))
        affected_ids = incoming.select("imdb_id")

        lookup_times = incoming.select(
            "imdb_id", F.col("fetched_at").alias("newest_at")
        )
        lookup_times = lookup_times.unionByName(
            state.table("newest_lookups", affected_ids)
        )
        latest_lookups = materialize(
            lookup_times.groupBy("imdb_id").agg(F.max("newest_at").alias("newest_at"))
        )

        stored = state.table("current_offers", affected_ids).withColumn(
            "is_stored", F.lit(True)
        )
        candidates = union_all([incoming.filter(is_valid_platform("platform")), stored])
        offers = last_per_key(
            candidates, offer_key, order_by, is_stored=F.max("is_stored")
        )
        offer_changes = (
            skew_aware_join(offers, latest_lookups, ["imdb_id"])
            .withColumn(DELETED_COLUMN, F.col("fetched_at") < F.col("newest_at"))
            .filter(~F.col(DELETED_COLUMN) | F.col("is_stored"))
        )
        return {"current_offers": offer_changes, "newest_lookups": latest_lookups}

    def result(self) -> DataFrame:
        return self.state().table("current_offers").drop("src_seq")


class DailyOffers(IncrementalJob):
    """Counts distinct offer observations, distinct titles and duplicates per UTC day and platform group."""

    TABLES = {
        "daily_offers": TableSpec(
            struct_of(
                day=DATE,
                platform_group=STRING,
                offers=BIGINT,
                title_count=BIGINT,
                repeats=BIGINT,
            ),
            key=("day", "platform_group"),
            partition="unix_date(day)",
        ),
        "observations": TableSpec(
            struct_of(
                day=DATE,
                platform_group=STRING,
                imdb_id=STRING,
                platform=STRING,
                fetched_at=TIMESTAMP,
            ),
            partition="unix_date(day)",
        ),
    }

    def changes(self, batch: DataFrame, state: JobState) -> Mapping[str, DataFrame]:
        group_key = ["day", "platform_group"]
        title_key = [*group_key, "imdb_id"]
        observation_key = [*group_key, "imdb_id", "platform", "fetched_at"]
        offers = group_platforms(batch.filter(is_present("imdb_id"))).withColumn(
            "day", utc_day("fetched_at")
        )
        incoming = materialize(
            offers.groupBy(*observation_key).agg(F.count("*").alias("rows"))
        )

        stored = state.table("observations", near=incoming)
        new_observations = skew_aware_join(
            incoming, stored, observation_key, "anti", skewed="neither"
        )
        new_titles = skew_aware_join(
            incoming.select(*title_key).distinct(),
            stored,
            title_key,
            "anti",
            skewed="neither",
        )

        # Count every row as a duplicate, then subtract one for each new observation.
        increments = [
            incoming.select(*group_key, F.col("rows").alias("repeats")),
            new_observations.select(
                *group_key, F.lit(1).alias("offers"), F.lit(-1).alias("repeats")
            ),
            new_titles.select(*group_key, F.lit(1).alias("title_count")),
        ]
        sum_exprs = [
            F.zeroifnull(F.sum(name)).alias(name)
            for name in ("offers", "title_count", "repeats")
        ]
        stored_counts = state.table("daily_offers", incoming.select(*group_key))
        updated_counts = (
            union_all([*increments, stored_counts]).groupBy(*group_key).agg(*sum_exprs)
        )
        return {"daily_offers": updated_counts, "observations": new_observations}

    def result(self) -> DataFrame:
        return self.state().table("daily_offers")


class PlatformKpis(IncrementalJob):
    """Maintains title counts and average scores over the distinct stored titles ever seen on each platform."""

    TABLES = {
        "platform_kpis": TableSpec(
            _PLATFORM_KPI_SCHEMA, ("platform",), hash_bucket("platform")
        ),
        "carried_titles": TableSpec(
            struct_of(platform=STRING, imdb_id=STRING), partition=hash_bucket("imdb_id")
        ),
    }

    def __init__(
        self, spark: SparkSession, root: str, stored_titles: DataFrame, **options
    ):
        super().__init__(spark, root, **options)
        self._titles = stored_titles.select(
            "imdb_id", "is_recent", "imdb_rating", "vote_weighted_score"
        )

    def changes(self, batch: DataFrame, state: JobState) -> Mapping[str, DataFrame]:
        pair_key = ["platform", "imdb_id"]
        valid_offers = batch.withColumn("platform", strip("platform")).filter(
            is_valid_platform("platform")
        )
        pairs = valid_offers.groupBy(*pair_key).agg(
            F.max("fetched_at").alias("last_seen")
        )
        incoming = materialize(pairs.join(self._titles, "imdb_id"))
        new_pairs = skew_aware_join(
            incoming,
            state.table("carried_titles", near=incoming),
            pair_key,
            "anti",
            skewed="neither",
        )

        increments = new_pairs.groupBy("platform").agg(
            F.count("*").alias("total_titles"),
            F.count_if(F.col("is_recent") == 1).alias("recent_titles"),
            exact_sum("imdb_rating").alias("rating_sum"),
            F.count("imdb_rating").alias("ratings"),
            exact_sum("vote_weighted_score").alias("score_sum"),
            F.count("vote_weighted_score").alias("scores"),
        )
        stored_kpis = state.table("platform_kpis", incoming.select("platform"))
        sum_exprs = [
            F.sum(name).alias(name)
            for name in ("total_titles", "recent_titles", *_PARTIAL_AGGREGATE_COLUMNS)
        ]
        updated_kpis = (
            union_all(
                [increments, incoming.select("platform", "last_seen"), stored_kpis]
            )
            .groupBy("platform")
            .agg(*sum_exprs, F.max("last_seen").alias("last_seen"))
            .withColumn("avg_rating", ratio("double(rating_sum)", "ratings"))
            .withColumn("avg_weighted_score", ratio("double(score_sum)", "scores"))
        )
        return {"platform_kpis": updated_kpis, "carried_titles": new_pairs}

    def result(self) -> DataFrame:
        return self.state().table("platform_kpis").drop(*_PARTIAL_AGGREGATE_COLUMNS)
