"""Register the stored tables with Spark SQL so that all three switch versions atomically.

Spark can only repoint one table or view at a time, so all three resolve through a single pointer that is swapped.

* In a session, the pointer is a temporary view of the union of all tables, which each table's view filters.
* In a database, the tables are external Parquet tables and the pointer is an empty folder ``shown/version-<n>``. A
  table's location is a glob that traverses the pointer to reach the folders of version n, so it matches them only
  while the pointer has that name. Each location is first set to cover both the old and the new version, which does
  not affect readers. Renaming the pointer then switches all tables at once.
"""

import posixpath
import re
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import functions as F

from reelyard.operators.shaping import union_all
from reelyard.schemas import CATALOG_TABLES
from reelyard.sources.files import SharedPath
from reelyard.sources.table_set import (
    PARTITION_COLUMN,
    Snapshot,
    TableSet,
    tier_and_part,
)

_ALL_ROWS_VIEW = "reelyard_catalog_rows"
_POINTER_HOME = "shown"
_POINTER_PREFIX = "version-"
# Parent directory in a glob. Without both escapes, Hadoop would normalize away it and the preceding segment unchecked.
_PARENT_DIR_GLOB = r"\\.."
_FILE_SYSTEM_PATTERN = re.compile(r"[^:/]+:(?://[^/]*)?")


def register_in_session(snapshot: Snapshot) -> None:
    tagged_tables = [
        snapshot.table(name).withColumn("tbl", F.lit(name)) for name in CATALOG_TABLES
    ]
    union_all(tagged_tables).createOrReplaceTempView(_ALL_ROWS_VIEW)
    for name, schema in CATALOG_TABLES.items():
        view_query = f"SELECT {', '.join(schema.names)} FROM {_ALL_ROWS_VIEW} WHERE tbl = '{name}'"
        snapshot.tables.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {view_query}"
        )


def register_in_database(snapshot: Snapshot, database: str) -> None:
    """Publish the snapshot's catalog tables in the database. All its folders must satisfy `is_on_same_file_system`."""
    store = snapshot.tables
    sql = snapshot.tables.spark.sql
    published = store.snapshot(_get_published_version(store))
    sql(
        f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {_sql_string_literal(store.locate('_database'))}"
    )
    for name, schema in CATALOG_TABLES.items():
        table = f"`{database}`.{name}"
        location = _sql_string_literal(_table_location_glob(name, published, snapshot))
        sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({schema.toDDL()}) USING parquet LOCATION {location}"
        )
        sql(f"ALTER TABLE {table} SET LOCATION {location}")
    if published.version != snapshot.version:
        _version_pointer_path(store, published.version).rename_to(
            _version_pointer_path(store, snapshot.version)
        )
        for name in CATALOG_TABLES:
            sql(f"REFRESH TABLE `{database}`.{name}")


def is_on_same_file_system(store: TableSet, folder: str) -> bool:
    """Return whether the folder is on the same file system as the root. A glob cannot span file systems."""
    return (
        _FILE_SYSTEM_PATTERN.match(store.locate(folder))[0]
        == _FILE_SYSTEM_PATTERN.match(store.root)[0]
    )


def _version_pointer_path(store: TableSet, version: int) -> SharedPath:
    return SharedPath(
        store.spark, store.locate(f"{_POINTER_HOME}/{_POINTER_PREFIX}{version}")
    )


def _get_published_version(store: TableSet) -> int:
    pointer_names = SharedPath(store.spark, store.locate(_POINTER_HOME)).child_names()
    if not pointer_names:
        _version_pointer_path(store, 0).make_folder()
    return max(
        (int(name.removeprefix(_POINTER_PREFIX)) for name in pointer_names), default=0
    )


def _table_location_glob(name: str, old: Snapshot, new: Snapshot) -> str:
    """Build a glob for the table's folders in whichever version is published.

    The glob also matches the pointer folder, so it always has at least one match.
    """
    shared_folders = set(old.folders.get(name, [])) & set(new.folders.get(name, []))
    globs = [f"{_POINTER_HOME}/*", *_relative_globs(new.tables, shared_folders)]
    for snapshot in (old, new):
        # Only path segments with a wildcard are checked for existence.
        root_via_pointer = f"{_POINTER_HOME}/*{_POINTER_PREFIX}{snapshot.version}/{_PARENT_DIR_GLOB}/{_PARENT_DIR_GLOB}"
        version_folders = set(snapshot.folders.get(name, [])) - shared_folders
        globs += [
            f"{root_via_pointer}/{glob}"
            for glob in _relative_globs(new.tables, version_folders)
        ]
    return f"{new.tables.root}/{{{','.join(globs)}}}"


def _relative_globs(store: TableSet, folders: Iterable[str]) -> list[str]:
    """Build globs for the folders, relative to the root.

    Single-digit partitions of the same write share one glob, since metastores limit the length of a location.
    """
    globs, partitions_by_write = [], defaultdict(str)
    for folder in sorted(folders):
        _, partition = tier_and_part(folder)
        if partition in range(10):
            partitions_by_write[posixpath.dirname(folder)] += str(partition)
        else:
            segments = posixpath.relpath(
                f"/{store.locate(folder)}", f"/{store.root}"
            ).split("/")
            globs.append(
                "/".join(
                    _PARENT_DIR_GLOB if segment == ".." else segment
                    for segment in segments
                )
            )
    return globs + [
        f"{write_dir}/{PARTITION_COLUMN}=[{digits}]"
        for write_dir, digits in partitions_by_write.items()
    ]


def _sql_string_literal(text: str) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"
