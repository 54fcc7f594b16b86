"""Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions, so data is always written to new folders, one per non-empty partition. A small
versioned JSON manifest, written last, lists the folders that make up each table. If a job fails before then, the
previous manifest stays current. Appends write only the new rows, and committed folders are never modified or deleted.
"""

import json
import posixpath
import re
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelyard.concurrency import run_concurrently
from reelyard.operators.shaping import conform_to_schema, empty_dataframe
from reelyard.sources.files import SharedPath, TemporaryFolder

PARTITION_COLUMN = "part"
# A folder's tier is the number of times its rows have been compacted.
_MANAGED_FOLDER_PATTERN = re.compile(
    rf"\w+/(?P<tier>\d+)-\w+/{PARTITION_COLUMN}=(?P<part>-?\d+)"
)


class ConcurrentCommit(RuntimeError):
    """Another writer committed after the snapshot was taken. The job is safe to retry."""


def tier_and_part(folder: str) -> tuple[int, int] | tuple[None, None]:
    """Parse the compaction tier and partition number from a folder path. Both are None for external folders."""
    match = _MANAGED_FOLDER_PATTERN.fullmatch(folder)
    return (int(match["tier"]), int(match["part"])) if match else (None, None)


@dataclass(frozen=True)
class Snapshot:
    """One committed state of a `TableSet`. Version 0 is the state before the first commit."""

    tables: "TableSet"
    version: int = 0
    folders: Mapping[str, list[str]] = field(default_factory=dict)
    notes: Mapping[str, object] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        return self.tables.read_folders(name, self.folders.get(name, []))


class TableSet:
    """A set of versioned Parquet tables stored under ``root``.

    ``partition_exprs`` maps each partitioned table to the SQL expression that computes a row's partition number.
    With ``gather``, rows are rebalanced by partition before each write to avoid many small files.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schemas: Mapping[str, StructType],
        partition_exprs: Mapping[str, str] | None = None,
        gather: bool = False,
    ):
        self.spark = spark
        self.root = SharedPath(spark, root).qualified()
        self.schemas = schemas
        self.partitions = {
            name: f"coalesce({(partition_exprs or {}).get(name, 0)}, 0)"
            for name in schemas
        }
        self._gather = gather

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, or the latest by default. Later commits do not affect it."""
        version = self._latest_version() if version is None else version
        return (
            Snapshot(self, **json.loads(self._commit_file(version).read_text()))
            if version
            else Snapshot(self)
        )

    def commit(
        self,
        base: Snapshot,
        *,
        append: Mapping[str, DataFrame] | None = None,
        replace: Mapping[str, DataFrame] | None = None,
        notes: Mapping[str, object] | None = None,
    ) -> dict[str, DataFrame]:
        """Append to some tables and overwrite others in one commit on top of ``base``. Returns the rows written."""
        changes = {**(append or {}), **(replace or {})}
        new_folders = run_concurrently(
            self.spark,
            {name: partial(self._write, name, df) for name, df in changes.items()},
        )
        base_folders = {name: base.folders.get(name, []) for name in append or {}}
        self._publish(
            base,
            {
                name: base_folders.get(name, []) + folders
                for name, folders in new_folders.items()
            },
            notes or {},
        )
        return {
            name: self.read_folders(name, folders)
            for name, folders in new_folders.items()
        }

    def compact(
        self,
        fan_in: int,
        prune_rows: (
            Callable[[str, DataFrame, Collection[int]], DataFrame] | None
        ) = None,
    ) -> None:
        """Merge a partition's same-tier folders into one folder of the next tier once there are ``fan_in`` of them.

        Each row is rewritten O(log n) times, and never after its partition stops growing. The ``prune_rows`` callback
        receives the table name, the rows to merge and the partitions being fully rewritten, and may drop rows.
        """
        if fan_in < 2:
            raise ValueError("It takes at least two folders to merge")
        current = self.snapshot()
        for name in current.folders:
            while full_tiers := _find_tiers_to_compact(current.folders[name], fan_in):
                folders_to_merge = [
                    folder
                    for folder in current.folders[name]
                    if tier_and_part(folder) in full_tiers
                ]
                retained_folders = [
                    folder
                    for folder in current.folders[name]
                    if tier_and_part(folder) not in full_tiers
                ]
                df = self.read_folders(name, folders_to_merge)
                if prune_rows:
                    df = prune_rows(
                        name,
                        df,
                        {partition for _, partition in full_tiers}
                        - {tier_and_part(folder)[1] for folder in retained_folders},
                    )
                new_folders = self._write(name, df, tier=min(full_tiers)[0] + 1)
                current = self._publish(
                    current, {name: retained_folders + new_folders}, current.notes
                )

    def read_folders(self, name: str, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_dataframe(self.spark, self.schemas[name])
        return self.spark.read.schema(self.schemas[name]).parquet(
            *map(self.locate, folders)
        )

    def locate(self, folder: str) -> str:
        """Resolve a manifest entry to a full path. Folders under the root are stored as relative paths."""
        return folder if ":/" in folder else posixpath.join(self.root, folder)

    def unused_folders(self) -> list[str]:
        """List unreferenced folders left by overwrites and failed jobs. They can be deleted once no job uses them."""
        active_folders = {
            folder for folders in self.snapshot().folders.values() for folder in folders
        }
        active_write_dirs = set(map(posixpath.dirname, active_folders))
        unused = []
        for write_dir in (
            child for name in self.schemas for child in self._children(name)
        ):
            unused += (
                set(self._children(write_dir, f"{PARTITION_COLUMN}=")) - active_folders
                if write_dir in active_write_dirs
                else [write_dir]
            )
        return sorted(map(self.locate, unused))

    def _children(self, folder: str, prefix: str = "") -> list[str]:
        names = SharedPath(self.spark, self.locate(folder)).child_names()
        return sorted(f"{folder}/{name}" for name in names if name.startswith(prefix))

    def _latest_version(self) -> int:
        # Versions are contiguous, so an exponential search finds the latest without listing years of commits.
        upper_bound = 1
        while self._commit_file(upper_bound).exists():
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda version: not self._commit_file(version).exists(),
        )

    def _commit_file(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.root}/_commits/{version:010d}.json")

    def _write(self, name: str, df: DataFrame, tier: int = 0) -> list[str]:
        write_dir = f"{name}/{tier}-{uuid.uuid4().hex[-12:]}"
        df = conform_to_schema(df, self.schemas[name]).withColumn(
            PARTITION_COLUMN, F.expr(self.partitions[name])
        )
        df = df.hint("rebalance", PARTITION_COLUMN) if self._gather else df
        df.write.parquet(self.locate(write_dir), partitionBy=PARTITION_COLUMN)
        partition_folders = self._children(write_dir, f"{PARTITION_COLUMN}=")
        if not partition_folders:
            TemporaryFolder(SharedPath(self.spark, self.locate(write_dir))).remove()
        return partition_folders

    def _publish(
        self,
        base: Snapshot,
        folders: Mapping[str, list[str]],
        notes: Mapping[str, object],
    ) -> Snapshot:
        manifest = {
            "version": base.version + 1,
            "folders": {**base.folders, **folders},
            "notes": {**base.notes, **notes},
        }
        try:
            self._commit_file(manifest["version"]).publish_text(json.dumps(manifest))
        except FileExistsError as error:
            raise ConcurrentCommit(
                f"{self.root} has changed since version {base.version}"
            ) from error
        return Snapshot(self, **manifest)


def _find_tiers_to_compact(folders: list[str], fan_in: int) -> set[tuple[int, int]]:
    """Return the (tier, partition) pairs with at least ``fan_in`` folders, limited to the lowest such tier."""
    folder_counts = Counter(map(tier_and_part, folders))
    full_tiers = sorted(
        key
        for key, count in folder_counts.items()
        if count >= fan_in and None not in key
    )
    return {
        (tier, partition) for tier, partition in full_tiers if tier == full_tiers[0][0]
    }
