"""The stored catalog: titles, platforms and genre_map, plus the side tables maintained by its jobs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from reelyard.schemas import CATALOG_TABLES, INT, PLATFORMS, RATING, STRING, struct_of
from reelyard.session import default_settings
from reelyard.sources.files import SharedPath
from reelyard.sources.sql_names import (
    is_on_same_file_system,
    register_in_database,
    register_in_session,
)
from reelyard.sources.table_set import Snapshot, TableSet
from reelyard.sources.tables import has_table, table_path
from reelyard.vocabulary import CONTENT_TYPES, PLATFORM_GROUPS

SIDE_TABLES = {
    "orphan_offers": PLATFORMS,
    "title_ratings": struct_of(
        imdb_id=STRING,
        title=STRING,
        content_type=STRING,
        imdb_rating=RATING,
        votes=INT,
        action=STRING,
    ),
}

# Each file holds one content type or major platform group, so filters on these can skip files using footer statistics.
_CONTENT_TYPE_PARTITION = f"array_position(array{CONTENT_TYPES}, content_type)"
_PARTITION_EXPRESSIONS = {
    "titles": _CONTENT_TYPE_PARTITION,
    "platforms": f"array_position(array{PLATFORM_GROUPS}, platform_group)",
    "genre_map": _CONTENT_TYPE_PARTITION,
}
# One more than the largest partition count, since Spark falls back to sorting as soon as this many files are open.
_MAX_OPEN_FILES = len(PLATFORM_GROUPS) + 2

# Config key for the root of the catalog that backs the session's temporary views.
_SESSION_CATALOG_SETTING = "reelyard.sessionCatalog"


class Catalog(TableSet):
    """The catalog stored under ``root``.

    Its tables are exposed to SQL through a database, if it was created with one, or through `use_in_session`.
    In both cases, every commit updates all three tables atomically.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(
            spark, root, {**CATALOG_TABLES, **SIDE_TABLES}, _PARTITION_EXPRESSIONS
        )

    @classmethod
    def copy_of(cls, spark: SparkSession, data_dir: str, root: str) -> "Catalog":
        """Open the catalog at ``root``, initializing it from the tables in ``data_dir`` if it does not exist.

        This is a shallow clone: the source files are referenced, never copied or modified.
        """
        catalog = cls(spark, root)
        current = catalog.snapshot()
        if current.version == 0:
            folders = {
                name: [SharedPath(spark, table_path(data_dir, name)).qualified()]
                for name in CATALOG_TABLES
                if has_table(spark, data_dir, name)
            }
            catalog._publish(current, folders, {})
        return catalog

    def create(self, database: str | None = None) -> Snapshot:
        """Create any missing catalog tables, and the database if one is given.

        A database needs all files on one file system, so adding one copies any tables that reference files on another.
        """
        current = self.snapshot()
        existing_database = current.notes.get("database")
        if database and existing_database and database != existing_database:
            raise ValueError(
                f"The catalog at {self.root} belongs to the database {existing_database}"
            )
        notes = {"database": database} if database and not existing_database else {}
        remote_tables = [
            name
            for name, folders in current.folders.items()
            if not all(is_on_same_file_system(self, folder) for folder in folders)
        ]
        if notes and remote_tables:
            self.commit(
                current, replace={name: current.table(name) for name in remote_tables}
            )
            current = self.snapshot()
        missing_tables = {
            name: [] for name in CATALOG_TABLES if name not in current.folders
        }
        return (
            self._publish(current, missing_tables, notes)
            if missing_tables or notes
            else self._show(current)
        )

    def commit(self, base: Snapshot, **changes: Mapping | None) -> dict[str, DataFrame]:
        """Run `TableSet.commit` with settings that avoid sorting full rows for upstream joins and partitioned writes.

        Each task keeps one file open per partition. Spark uses a shuffled hash join only when runtime statistics show
        that no task exceeds the session's advisory partition size.
        """
        advisory_size = self.spark.conf.get(
            "spark.sql.adaptive.advisoryPartitionSizeInBytes"
        )
        write_settings = {
            "spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES),
            "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": advisory_size,
        }
        with default_settings(self.spark, write_settings):
            return super().commit(base, **changes)

    def use_in_session(self, snapshot: Snapshot | None = None) -> None:
        """Register the three tables as temporary views in this session, starting at the given or latest snapshot."""
        self.spark.conf.set(_SESSION_CATALOG_SETTING, self.root)
        self._show(snapshot or self.snapshot())

    def _publish(
        self,
        base: Snapshot,
        folders: Mapping[str, list[str]],
        notes: Mapping[str, object],
    ) -> Snapshot:
        return self._show(super()._publish(base, folders, notes))

    def _show(self, snapshot: Snapshot) -> Snapshot:
        if "database" in snapshot.notes:
            register_in_database(snapshot, snapshot.notes["database"])
        if self.spark.conf.get(_SESSION_CATALOG_SETTING, None) == self.root:
            register_in_session(snapshot)
        return snapshot
