"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates the lineage, supports column pruning, and gives Spark
size statistics for choosing a join strategy.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelyard.concurrency import run_concurrently
from reelyard.sources.files import SharedPath, TemporaryFolder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Let a join on a superset of the bucket columns skip the shuffle on both sides and reuse the files' sort order.
BUCKETED_JOIN_SETTINGS = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}

_scope: ContextVar[tuple[SparkSession, TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def temporary_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a folder that is accessible to all executors and deleted on application exit."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return SharedPath(
        spark, root or f"file://{tempfile.gettempdir()}"
    ).make_temporary_folder("reelyard")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Bind tables materialized in the block to this session and delete them when the block exits.

    Yields a variant of `materialize` for results that must outlive the block. Within the block, each query's shuffle
    files are cleaned up as soon as it finishes, so they do not accumulate in multi-step jobs.
    """
    outer_scope = _scope.get()
    folder = temporary_folder(spark)
    token = _scope.set((spark, folder))
    previous_cleanup = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield partial(_store, scope=outer_scope)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_cleanup)
        _scope.reset(token)
        folder.remove()


def materialize(
    rows: DataFrame, *, bucket_by: Sequence[str] = (), sort_by: Sequence[str] = ()
) -> DataFrame:
    """Compute the rows once and store them until the enclosing `scratch_scope`, or else the application, exits.

    With ``bucket_by``, rows are bucketed into one file per shuffle partition and sorted by the bucket columns, then by
    ``sort_by``, for use with `BUCKETED_JOIN_SETTINGS`. The bucket keys must not be heavily skewed.
    """
    return _store(rows, _scope.get(), bucket_by, sort_by)


def _store(
    rows: DataFrame,
    scope: tuple[SparkSession, TemporaryFolder] | None,
    bucket_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
) -> DataFrame:
    spark, folder = scope or (rows.sparkSession, temporary_folder(rows.sparkSession))
    path = f"{folder.path}/{uuid.uuid4().hex}"
    if bucket_by:
        return _write_bucketed(rows, path, bucket_by, sort_by)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _write_bucketed(
    rows: DataFrame, path: str, bucket_by: Sequence[str], sort_by: Sequence[str]
) -> DataFrame:
    """Write the rows as a bucketed table and read it back.

    Spark tracks bucketing only for named tables. The DataFrame retains the bucket spec, so the catalog entry is
    dropped immediately.
    """
    spark = rows.sparkSession
    table_name = f"reelyard_scratch_{uuid.uuid4().hex}"
    limit_settings = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    num_buckets = min(int(spark.conf.get(setting)) for setting in limit_settings)
    writer = (
        rows.repartition(num_buckets, *bucket_by)
        .write.bucketBy(num_buckets, *bucket_by)
        .sortBy(*bucket_by, *sort_by)
    )
    writer.saveAsTable(table_name, format="parquet", path=path)
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    writes = {str(index): partial(materialize, df) for index, df in enumerate(dfs)}
    return list(run_concurrently(dfs[0].sparkSession, writes).values())
