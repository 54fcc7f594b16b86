"""Streaming ingestion of delivered feed files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.operators.joins import skew_aware_join
from reelyard.operators.shaping import union_all
from reelyard.schemas import (
    BIGINT,
    DOUBLE,
    FEED_FILES,
    INT,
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
from reelyard.transforms import feed_files, feeds

# A file is identified by its name and the SHA-256 digest of its content, which is null for null content.
_FILE_KEY = ["file_name", "digest"]

_LEDGER_SCHEMA = struct_of(
    file_id=BIGINT,
    file_name=STRING,
    deliveries=BIGINT,
    first_sent_at=TIMESTAMP,
    platform=STRING,
    format=STRING,
    records=BIGINT,
    usable_records=BIGINT,
    digest=STRING,
)

_STAGED_RECORD_SCHEMA = struct_of(
    file_name=STRING,
    digest=STRING,
    record_no=INT,
    feed=STRING,
    platform=STRING,
    feed_id=STRING,
    title=STRING,
    type=STRING,
    release_year=INT,
    certificate=STRING,
    runtime=INT,
    genres=STRING,
    imdb_score=DOUBLE,
    imdb_votes=DOUBLE,
)


class FeedIntake(IncrementalJob):
    """Ingests each distinct feed file once and maintains a delivery ledger. Duplicates are counted but not parsed.

    Usable records are staged in the schema that `feeds.normalize_records` expects. Files with an unrecognized format
    are quarantined unchanged.
    """

    TABLES = {
        "ledger": TableSpec(_LEDGER_SCHEMA, tuple(_FILE_KEY), hash_bucket(*_FILE_KEY)),
        "staged_records": TableSpec(_STAGED_RECORD_SCHEMA),
        "unrecognized_files": TableSpec(FEED_FILES),
    }

    def changes(self, batch: DataFrame, state: JobState) -> Mapping[str, DataFrame]:
        deliveries = batch.withColumn("digest", F.sha2("content", 256))
        batch_entries = materialize(
            feed_files.classify_files(deliveries)
            .groupBy(*_FILE_KEY, "platform", "format")
            .agg(
                F.min("file_id").alias("file_id"),
                F.count("*").alias("deliveries"),
                F.min("sent_at").alias("first_sent_at"),
            )
        )
        existing_entries = state.table("ledger", batch_entries.select(*_FILE_KEY))
        new_entries = skew_aware_join(
            batch_entries,
            existing_entries,
            _FILE_KEY,
            "anti",
            nulls_match=True,
            skewed="neither",
        )
        new_files = skew_aware_join(
            deliveries, new_entries, ["file_id"], "semi", skewed="neither"
        )
        records = materialize(
            feeds.parse_file_records(feed_files.scan_records(new_files))
        )

        record_counts = records.groupBy(*_FILE_KEY).agg(
            F.count("*").alias("records"),
            F.count_if(feeds.is_usable()).alias("usable_records"),
        )
        ledger = (
            union_all([batch_entries, existing_entries, record_counts])
            .groupBy(*_FILE_KEY)
            .agg(
                *[
                    F.min(name).alias(name)
                    for name in ("file_id", "first_sent_at", "platform", "format")
                ],
                *[
                    F.zeroifnull(F.sum(name)).alias(name)
                    for name in ("deliveries", "records", "usable_records")
                ],
            )
        )
        return {
            "ledger": ledger,
            "staged_records": records.filter(feeds.is_usable()),
            "unrecognized_files": feed_files.filter_unrecognized(new_files),
        }

    def result(self) -> DataFrame:
        return self.state().table("ledger").drop("digest")
