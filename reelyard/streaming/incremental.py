"""Base classes for streaming jobs that apply each micro-batch to their result tables exactly once.

These jobs must accept arbitrarily late data, so they use no watermarks. State is stored in the job's tables rather
than in executor memory. The tables are partitioned by day or by a hash of their key: a batch writes only the rows
that it changes, and reads and compacts only the affected partitions.
"""

from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from reelyard.operators.grouping import last_per_key
from reelyard.operators.joins import skew_aware_join
from reelyard.operators.shaping import conform_to_schema, empty_dataframe
from reelyard.schemas import BIGINT, BOOLEAN, struct_of
from reelyard.sources.scratch import scratch_scope
from reelyard.sources.table_set import Snapshot, TableSet, tier_and_part

DELETED_COLUMN = "_deleted"
_BATCH_COLUMN = "_batch"
# Caps the default number of buckets, which limits the size of the manifest written by every commit.
_MAX_DEFAULT_BUCKETS = 1_024


def hash_bucket(*columns: str) -> str:
    """Build a `TableSpec.partition` expression that hash-partitions rows across the job's buckets."""
    return f"pmod(xxhash64({', '.join(columns)}), {{buckets}})"


@dataclass(frozen=True)
class TableSpec:
    """The schema, key and partitioning of a job's table.

    With a key, rows are upserted, or deleted if `DELETED_COLUMN` is true. Without one, rows are appended.

    ``partition`` is a SQL expression over columns that never change for a given key. The default suits append-only
    tables.
    """

    schema: StructType
    key: tuple[str, ...] = ()
    partition: str = f"{_BATCH_COLUMN} div {{batches_per_partition}}"

    @property
    def stored_schema(self) -> StructType:
        return StructType(
            [
                *self.schema,
                *struct_of(**{_BATCH_COLUMN: BIGINT, DELETED_COLUMN: BOOLEAN}),
            ]
        )

    def last_versions(self, versions: DataFrame) -> DataFrame:
        return (
            last_per_key(versions, self.key, [_BATCH_COLUMN]) if self.key else versions
        )


@dataclass(frozen=True)
class JobState:
    """A job's tables as of a committed batch."""

    tables: Mapping[str, TableSpec]
    snapshot: Snapshot

    def table(
        self,
        name: str,
        lookup_keys: DataFrame | None = None,
        *,
        near: DataFrame | None = None,
    ) -> DataFrame:
        """Read the table's current rows, optionally pruned to the partitions that the rows of ``near`` map to.

        ``lookup_keys`` prunes partitions the same way, and also applies a null-safe semi join on all of its columns.
        """
        spec, store, folders = (
            self.tables[name],
            self.snapshot.tables,
            self.snapshot.folders.get(name, []),
        )
        near = lookup_keys if near is None else near
        if folders and near is not None:
            stored_partitions = {tier_and_part(folder)[1] for folder in folders}
            partition_expr = F.expr(store.partitions[name])
            partitions_to_read = {
                partition
                for (partition,) in near.filter(partition_expr.isin(stored_partitions))
                .select(partition_expr)
                .distinct()
                .collect()
            }
            folders = [
                folder
                for folder in folders
                if tier_and_part(folder)[1] in partitions_to_read
            ]
        if not folders:
            return empty_dataframe(store.spark, spec.schema)
        df = store.read_folders(name, folders)
        if lookup_keys is not None:
            df = skew_aware_join(
                df, lookup_keys, lookup_keys.columns, "semi", nulls_match=True
            )
        # Keys are unique within a folder, so skip the deduplication shuffle if every partition has only one folder.
        if len(folders) > len({tier_and_part(folder)[1] for folder in folders}):
            df = spec.last_versions(df)
        return df.filter(~F.col(DELETED_COLUMN)).drop(_BATCH_COLUMN, DELETED_COLUMN)


class IncrementalJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``root`` and resumes from them on restart.

    The number of ``buckets`` is fixed by the first batch and defaults to the session's shuffle partition count.
    """

    TABLES: ClassVar[Mapping[str, TableSpec]]

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        compact_every: int = 32,
        buckets: int | None = None,
    ):
        self.spark = spark
        self._compact_every = compact_every
        schemas = {name: spec.stored_schema for name, spec in self.TABLES.items()}
        buckets = buckets or min(
            int(spark.conf.get("spark.sql.shuffle.partitions")), _MAX_DEFAULT_BUCKETS
        )
        layout = {"buckets": buckets, "batches_per_partition": compact_every**2}
        self._layout = (
            TableSet(spark, root, schemas).snapshot().notes.get("layout", layout)
        )
        partition_exprs = {
            name: spec.partition.format(**self._layout)
            for name, spec in self.TABLES.items()
        }
        self._store = TableSet(spark, root, schemas, partition_exprs, gather=True)

    @abstractmethod
    def changes(self, batch: DataFrame, state: JobState) -> Mapping[str, DataFrame]:
        """Return the rows that a batch inserts, updates or deletes in each table."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result for all input processed so far."""

    def state(self) -> JobState:
        return JobState(self.TABLES, self._store.snapshot())

    def unused_folders(self) -> list[str]:
        """List unreferenced folders left by compaction and failed batches, for manual cleanup."""
        return self._store.unused_folders()

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval``. Without one, process the available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = stream.writeStream.foreachBatch(self.apply_batch).trigger(**trigger)
        return writer.option(
            "checkpointLocation", self._store.locate("_checkpoint")
        ).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the `result`."""
        self.start(stream).awaitTermination()
        return self.result()

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Commit a batch's changes together with its ID, so that replaying it after a restart is idempotent."""
        state = self.state()
        if batch_id <= state.snapshot.notes.get("batch_id", -1):
            return
        with scratch_scope(self.spark):
            changes = {
                name: conform_to_schema(
                    df,
                    self.TABLES[name].stored_schema,
                    {_BATCH_COLUMN: batch_id, DELETED_COLUMN: False},
                )
                for name, df in self.changes(batch, state).items()
            }
            self._store.commit(
                state.snapshot,
                append=changes,
                notes={"batch_id": batch_id, "layout": self._layout},
            )
        self._store.compact(self._compact_every, self._without_outdated_versions)

    def _without_outdated_versions(
        self, name: str, versions: DataFrame, complete_partitions: Collection[int]
    ) -> DataFrame:
        """Drop superseded row versions, and tombstones in partitions that are being fully rewritten.

        A tombstone must be retained as long as an older folder in its partition may still contain the row.
        """
        in_complete_partition = F.expr(self._store.partitions[name]).isin(
            complete_partitions
        )
        return (
            self.TABLES[name]
            .last_versions(versions)
            .filter(~(F.col(DELETED_COLUMN) & in_complete_partition))
        )
