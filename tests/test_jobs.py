"""Tests for batch job output, reporting, failure recovery and idempotency."""

from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from reelyard.plans import merge, publish, repair, upkeep
from reelyard.queries import (
    catalog_jobs,
    catalog_jobs_sql,
    cleaning_sql,
    lookups_sql,
    reports,
)
from reelyard.reports.views import VIEWS
from reelyard.schemas import CATALOG_TABLES
from reelyard.sources.catalog import Catalog
from reelyard.sources.deliveries import Deliveries
from reelyard.sources.table_set import TableSet
from reelyard.sources.tables import read_table
from tests import brute_force
from tests.support import (
    build_arrow_table,
    assert_same_rows,
    executed_plans,
    run_sql,
    table,
    to_sorted_tuples,
    write_tables,
)


def read_catalog_tables(catalog):
    snapshot = catalog.snapshot()
    return {
        name: to_sorted_tuples(snapshot.table(name).drop("created_at"))
        for name in CATALOG_TABLES
    }


def inject_write_failure(monkeypatch, table_name):
    original_write = TableSet._write

    def failing_write(self, name, rows):
        if name == table_name:
            raise OSError("stopped")
        return original_write(self, name, rows)

    monkeypatch.setattr(TableSet, "_write", failing_write)


def make_raw_title(imdb_id, title, **overrides):
    return {
        "imdb_id": imdb_id,
        "title": title,
        "content_type": "movie",
        "imdb_rating": "8",
        "votes": "99",
    } | overrides


@pytest.fixture
def catalog(spark, tmp_path, workspace):
    title = {
        "imdb_id": "tt1",
        "title": "Alpha",
        "content_type": "movie",
        "genre_primary": "Epic",
        "genres": "Epic",
    }
    offer = title | {"platform": "Netflix", "platform_group": "Netflix"}
    data_dir = write_tables(
        tmp_path / "stored",
        titles=[title | {"plot": "Kept"}, title | {"imdb_id": "tt2", "title": "Beta"}],
        platforms=[offer, offer, offer | {"imdb_id": "tt2"}, offer | {"imdb_id": None}],
        genre_map=[title | {"genre": "Epic"}],
    )
    return Catalog.copy_of(spark, data_dir, workspace.catalog)


def test_full_build_matches_running_stages_separately(spark, data_dir):
    extracted_rows = [
        {name: None if value is None else str(value) for name, value in row.items()}
        for row in brute_force.extract_raw_titles(data_dir)
    ]
    input_tables = {
        "raw_titles": build_arrow_table("raw_titles", extracted_rows),
        "titles": build_arrow_table("titles", []),
    }
    input_tables["raw_offers"] = run_sql(
        lookups_sql.TITLE_OFFERS, data_dir, **input_tables
    )
    expected_sql = f"""
        SELECT t.*, (SELECT count(*) FROM ({cleaning_sql.CLEAN_OFFERS}) WHERE imdb_id = t.imdb_id) AS offer_rows,
               (SELECT count(*) FROM ({cleaning_sql.GENRE_EXPLODE}) WHERE imdb_id = t.imdb_id) AS genre_rows
        FROM ({catalog_jobs_sql.TITLES_AFTER_LOAD}) t"""
    expected = run_sql(expected_sql, data_dir, **input_tables)

    assert expected.num_rows > 0
    assert_same_rows(catalog_jobs.build_catalog(spark, data_dir), expected)


def test_repair_without_raw_titles_writes_nothing(spark, catalog, rules, workspace):
    version = catalog.snapshot().version

    repair.repair_genres(catalog, table(spark, "raw_titles", []), rules, workspace)

    assert catalog.snapshot().version == version
    assert not Path(workspace.cleaned_titles).exists()


@pytest.mark.parametrize("job", ["repair", "merge", "compact", "upsert"])
def test_job_is_atomic_and_idempotent(
    spark, catalog, rules, workspace, monkeypatch, job
):
    raw_df = table(
        spark,
        "raw_titles",
        [make_raw_title("tt1", "Alpha", genres="Heist"), make_raw_title("tt3", "New")],
    )
    files_df = table(
        spark,
        "feed_files",
        [{"file_name": "hulu.csv", "content": "title,listed_in\nFed,Drama"}],
    )
    last_table, run_job = {
        "repair": (
            "genre_map",
            lambda: repair.repair_genres(catalog, raw_df, rules, workspace),
        ),
        "merge": (
            "genre_map",
            lambda: merge.merge_feed_files(
                catalog, Deliveries(files_df), rules, workspace
            ),
        ),
        "compact": ("orphan_offers", lambda: upkeep.compact_platforms(catalog)),
        "upsert": ("title_ratings", lambda: upkeep.upsert_ratings(catalog, raw_df)),
    }[job]
    initial_state = read_catalog_tables(catalog)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        inject_write_failure(patch, last_table)
        run_job()
    assert read_catalog_tables(catalog) == initial_state

    run_job()
    state_after_first_run = read_catalog_tables(catalog)
    run_job()
    assert initial_state != state_after_first_run == read_catalog_tables(catalog)


def test_compaction_accounts_for_every_offer(spark, awkward_dir, workspace):
    catalog = Catalog.copy_of(spark, awkward_dir, workspace.catalog)

    compacted_df = upkeep.compact_platforms(catalog)

    snapshot = catalog.snapshot()
    replaced_count = sum(
        copies for (copies,) in to_sorted_tuples(compacted_df, "copies")
    )
    assert (
        replaced_count + snapshot.table("orphan_offers").count()
        == read_table(spark, awkward_dir, "platforms").count()
    )
    assert_same_rows(snapshot.table("platforms"), compacted_df.drop("copies"))


def test_upsert_updates_titles_table(spark, catalog):
    scraped_rows = [
        make_raw_title("tt1", "Renamed", imdb_rating="6.65"),
        make_raw_title("tt3", " New ", year="2019"),
    ]
    raw_df = table(spark, "raw_titles", scraped_rows)

    upkeep.upsert_ratings(catalog, raw_df)

    titles = catalog.snapshot().table("titles")
    assert titles.filter("created_at IS NULL").isEmpty()
    assert to_sorted_tuples(
        titles, "title", "imdb_rating", "votes", "vote_weighted_score", "era", "plot"
    ) == [
        ("Alpha", Decimal("6.7"), 99, Decimal("13.4"), None, "Kept"),
        ("Beta", None, None, None, None, None),
        ("New", Decimal("8"), 99, Decimal("16"), "2015–2019", ""),
    ]


def test_catalog_updates_affect_published_views_but_not_saved_reports(
    spark, catalog, workspace
):
    catalog.create("published")
    manifest = to_sorted_tuples(publish.publish_analysis(catalog, workspace))

    upkeep.upsert_ratings(
        Catalog(spark, workspace.catalog),
        table(spark, "raw_titles", [make_raw_title("tt3", "New")]),
    )

    for view in ("vw_titles_enriched", "published.vw_titles_enriched"):
        assert to_sorted_tuples(spark.table(view), "overall_rank", "title") == [
            (1, "New"),
            (2, "Alpha"),
            (2, "Beta"),
        ]
    assert [name for name, kind, _ in manifest if kind == "view"] == sorted(VIEWS)
    for name, kind, row_count in manifest:
        assert (
            kind == "view"
            or spark.read.parquet(workspace.report(name)).count() == row_count
        )


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_publishing_reports_correct_row_counts_without_extra_scans(
    spark, request, workspace, folder
):
    catalog = Catalog.copy_of(spark, request.getfixturevalue(folder), workspace.catalog)

    with executed_plans(spark) as plans:
        manifest = publish.publish_analysis(catalog, workspace)

    scan_plans = [
        " ".join(nodes)
        for nodes in plans
        if any(node.startswith("FileScan") for node in nodes)
    ]
    assert all("WriteFiles" in plan for plan in scan_plans)
    for name, kind, count in to_sorted_tuples(manifest):
        assert (
            count
            == (
                spark.table(name)
                if kind == "view"
                else spark.read.parquet(workspace.report(name))
            ).count()
        )


def test_publishing_fails_if_a_table_is_missing(spark, tmp_path, workspace):
    catalog = Catalog.copy_of(
        spark,
        write_tables(tmp_path / "stored", titles=[], platforms=[]),
        workspace.catalog,
    )

    with pytest.raises(LookupError, match="genre_map"):
        publish.publish_analysis(catalog, workspace)


@pytest.mark.parametrize("database", [None, "switched"], ids=["session", "database"])
def test_multi_table_commit_is_atomic_for_sql_readers(
    spark, catalog, monkeypatch, database
):
    catalog.create(database) if database else catalog.use_in_session()
    table_names = [
        f"{database}.{name}" if database else name for name in CATALOG_TABLES
    ]
    counts_sql = (
        f"SELECT {', '.join(f'(SELECT count(*) FROM {name})' for name in table_names)}"
    )
    original_sql = SparkSession.sql
    observed_counts = []

    def run_sql_and_record_counts(session, statement):
        result = original_sql(session, statement)
        observed_counts.append(
            tuple(
                original_sql(
                    session.newSession() if database else session, counts_sql
                ).first()
            )
        )
        return result

    updates = {
        name: table(spark, name, [{"imdb_id": "tt9"}] * 5) for name in CATALOG_TABLES
    }
    with monkeypatch.context() as patch:
        patch.setattr(SparkSession, "sql", run_sql_and_record_counts)
        catalog.commit(
            catalog.snapshot(),
            append={"titles": updates.pop("titles")},
            replace=updates,
        )

    assert observed_counts[-1] == tuple(spark.sql(counts_sql).first()) == (7, 5, 5)
    assert set(observed_counts) <= {(2, 4, 1), (7, 5, 5)}


def test_next_job_recovers_from_interrupted_metastore_update(
    spark, catalog, monkeypatch
):
    catalog.create("mended")
    original_sql = SparkSession.sql

    def failing_sql(session, statement):
        if statement.startswith("ALTER TABLE `mended`.platforms"):
            raise OSError("stopped")
        return original_sql(session, statement)

    def get_row_counts():
        return [spark.table(f"mended.{name}").count() for name in CATALOG_TABLES]

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(SparkSession, "sql", failing_sql)
        catalog.commit(
            catalog.snapshot(),
            append={name: table(spark, name, [{}]) for name in CATALOG_TABLES},
        )
    assert get_row_counts() == [2, 4, 1]

    catalog.create()

    assert get_row_counts() == [3, 5, 2]
    assert {
        spark.catalog.getTable(f"mended.{name}").tableType for name in CATALOG_TABLES
    } == {"EXTERNAL"}


def test_view_query_does_not_replace_published_catalog_tables(
    spark, catalog, awkward_dir
):
    catalog.use_in_session()

    reports.vw_platform_kpis(spark, awkward_dir)

    assert spark.table("platforms").count() == 4


def test_upsert_leaves_title_unchanged_when_vote_count_overflows(spark, catalog):
    raw_df = table(
        spark, "raw_titles", [make_raw_title("tt1", "Alpha", votes=str(2**31))]
    )

    assert set(to_sorted_tuples(upkeep.upsert_ratings(catalog, raw_df), "action")) == {
        ("unchanged",)
    }
