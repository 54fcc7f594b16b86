"""End-to-end CLI tests, from raw data ingestion to export."""

import os

import pytest

from reelyard.cli import main
from reelyard.sources.catalog import Catalog
from tests.support import write_text


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        assert main(args) == 0
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


def test_jobs_run_end_to_end_in_shared_workspace(
    spark, run, small_dir, workspace, tmp_path
):
    feed_path = write_text(
        tmp_path / "hulu.csv", "show_id,title,listed_in\ns1,A Fed Title,Drama\n"
    )

    run("extract", workspace.root, "--data", small_dir)
    run("lookup", workspace.root, "--data", small_dir)
    assert "total_titles" in run("clean", workspace.root)
    run("load", workspace.root)
    run("repair", workspace.root)
    run("merge", workspace.root, feed_path)
    run("compact", workspace.root)

    n_titles = Catalog(spark, workspace.catalog).snapshot().table("titles").count()
    assert n_titles > 1
    assert "Hulu" in run("sql", workspace.root, "SELECT platform FROM vw_platform_kpis")
    assert f" {n_titles}|" in run("tables", workspace.root)
    assert f" {n_titles}|" in run("export", workspace.root)


def test_existing_tables_can_be_adopted_and_upserted(run, small_dir, workspace):
    assert "genre_map" in run("adopt", workspace.root, "--data", small_dir)
    assert "inserted" in run("upsert", workspace.root, "--data", small_dir)


def test_query_saves_result_as_parquet(spark, run, small_dir, tmp_path):
    run(
        "query", "table_counts", "--data", small_dir, "--save", str(tmp_path / "counts")
    )

    assert spark.read.parquet(str(tmp_path / "counts")).count() == 3


def test_failed_build_logs_stage_and_returns_nonzero_exit_code(
    spark, workspace, caplog
):
    # Write two synthetic files with mismatched headers to the same dataset so the clean stage fails.
    write_text(f"{workspace.raw_movies}/a.csv", "title,year\nHeat,1995\n")
    write_text(f"{workspace.raw_movies}/b.csv", "year,title\n1995,Heat\n")

    assert main(["build", workspace.root, "--skip-extraction"]) == 1
    assert "clean stage" in caplog.text
