"""Tests for table set snapshots and commits, and for scratch space cleanup."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from reelyard.schemas import BIGINT, STRING, struct_of
from reelyard.sources.scratch import (
    materialize,
    materialize_all,
    scratch_scope,
    temporary_folder,
)
from reelyard.sources.table_set import ConcurrentCommit, TableSet
from tests.support import create_df, table, to_sorted_tuples

NUMBERED_SCHEMA = struct_of(n=BIGINT, text=STRING)


@pytest.fixture
def tables(spark, tmp_path):
    return TableSet(
        spark, str(tmp_path / "tables"), {"a": NUMBERED_SCHEMA, "b": NUMBERED_SCHEMA}
    )


def test_snapshot_is_isolated_from_later_commits(spark, tables):
    tables.commit(
        tables.snapshot(),
        append={"a": create_df(spark, n=[1]), "b": create_df(spark, n=[2])},
    )
    before = tables.snapshot()

    tables.commit(
        before,
        append={"a": create_df(spark, n=[3])},
        replace={"b": create_df(spark, n=[4])},
    )

    after = tables.snapshot()
    assert [to_sorted_tuples(before.table(name), "n") for name in "ab"] == [
        [(1,)],
        [(2,)],
    ]
    assert [to_sorted_tuples(after.table(name), "n") for name in "ab"] == [
        [(1,), (3,)],
        [(4,)],
    ]
    assert tables.unused_folders() == [
        tables.locate(folder.rpartition("/")[0]) for folder in before.folders["b"]
    ]


def test_commit_is_atomic_when_one_table_write_fails(spark, tables):
    failing_df = spark.range(1).select(
        F.raise_error(F.lit("disk full")).cast("bigint").alias("n")
    )

    with pytest.raises(Exception, match="disk full"):
        tables.commit(
            tables.snapshot(), append={"a": create_df(spark, n=[1]), "b": failing_df}
        )

    assert tables.snapshot().version == 0
    assert tables.snapshot().table("a").isEmpty()


def test_commit_on_stale_snapshot_is_rejected(spark, tables):
    stale_snapshot = tables.snapshot()
    tables.commit(stale_snapshot, append={"a": create_df(spark, n=[1])})

    with pytest.raises(ConcurrentCommit):
        tables.commit(stale_snapshot, append={"a": create_df(spark, n=[2])})

    assert to_sorted_tuples(tables.snapshot().table("a"), "n") == [(1,)]


def test_materialized_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    unscoped_df = materialize(spark.range(3))

    with scratch_scope(spark):
        scoped_files = [
            file
            for df in materialize_all(spark.range(3), spark.range(4))
            for file in df.inputFiles()
        ]

    assert scoped_files and all(
        checkpoint_dir in file for file in [*unscoped_df.inputFiles(), *scoped_files]
    )
    assert not any(Path(file.removeprefix("file:")).exists() for file in scoped_files)
    assert unscoped_df.count() == 3
