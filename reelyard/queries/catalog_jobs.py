"""Queries that build, load, repair, maintain or publish the stored catalog and return the results."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelyard.plans import build, export, load, publish, refresh, repair, upkeep
from reelyard.plans.clean import clean_batch
from reelyard.queries import cleaning
from reelyard.queries.inputs import (
    copy_catalog,
    load_genre_rules,
    load_landed_source,
    load_raw_batch,
    read_catalog_tables,
    get_workspace,
)
from reelyard.reports.platforms import platform_kpis
from reelyard.reports.quality import describe_tables
from reelyard.reports.views import titles_enriched_sql
from reelyard.schemas import CATALOG_TABLES
from reelyard.sources.catalog import Catalog
from reelyard.sources.database import Database
from reelyard.sources.deliveries import Deliveries
from reelyard.sources.scratch import scratch_scope
from reelyard.sources.table_set import Snapshot
from reelyard.sources.tables import read_table


def build_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a new catalog from landed pages and responses, and return its titles with offer and genre row counts."""
    snapshot = build.build_catalog(
        spark, get_workspace(spark, output_dir), load_landed_source(spark, data_dir)
    ).catalog.snapshot()
    return _with_row_counts(snapshot.table("titles").drop("created_at"), snapshot)


def _with_row_counts(titles: DataFrame, snapshot: Snapshot) -> DataFrame:
    for table, column in {"platforms": "offer_rows", "genre_map": "genre_rows"}.items():
        counts = (
            snapshot.table(table).groupBy("imdb_id").agg(F.count("*").alias(column))
        )
        titles = titles.join(counts, "imdb_id", "left").fillna(0, [column])
    return titles


def build_catalog_from_raw(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a new catalog from the raw tables, and return its platform KPIs."""
    build_result = build.build_catalog(
        spark, get_workspace(spark, output_dir), load_raw_batch(spark, data_dir)
    )
    return platform_kpis(build_result.catalog.snapshot().table("platforms"))


def load_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the cleaned raw tables into all three catalog tables, and return the updated titles table."""
    return _run_load(spark, data_dir, output_dir).table("titles").drop("created_at")


def describe_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the cleaned raw tables, and profile each column of the three catalog tables as exposed in Spark SQL."""
    return describe_tables(
        spark, _run_load(spark, data_dir, output_dir).notes["database"], CATALOG_TABLES
    )


def _run_load(spark: SparkSession, data_dir: str, output_dir: str | None) -> Snapshot:
    catalog = copy_catalog(spark, data_dir, output_dir)
    with scratch_scope(spark):
        load.load_batch(
            catalog,
            clean_batch(load_raw_batch(spark, data_dir)),
            _database_name(catalog),
        )
    return catalog.snapshot()


def _database_name(catalog: Catalog) -> str:
    return catalog.snapshot().notes.get("database", f"catalog_{uuid.uuid4().hex[:12]}")


def loaded_genre_map(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the cleaned titles' genre rows that are not stored yet, and return the updated genre_map table."""
    catalog = copy_catalog(spark, data_dir, output_dir)
    load.load_rows(catalog, "genre_map", cleaning.genre_explode(spark, data_dir))
    return catalog.snapshot().table("genre_map")


def load_offers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the cleaned offers that are not stored yet, and return the updated platforms table."""
    catalog = copy_catalog(spark, data_dir, output_dir)
    with scratch_scope(spark):
        load.load_rows(catalog, "platforms", cleaning.clean_offers(spark, data_dir))
    return catalog.snapshot().table("platforms").drop("created_at")


def load_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the cleaned titles that a load skips, and return them with their rejection reasons."""
    rejects = load.quarantine_rejects(
        cleaning.clean_titles(spark, data_dir),
        read_table(spark, data_dir, "titles"),
        get_workspace(spark, output_dir),
    )
    return rejects.select("src_seq", "imdb_id", "title", "content_type", "reason")


def repair_genres(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize genres in all three catalog tables, and return the resulting genres for every title."""
    _, repair_result = _run_repair(spark, data_dir, output_dir)
    return repair_result.titles.select(
        "imdb_id", "title", "genres", "genre_primary", "repaired", "changed"
    )


def repaired_platforms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize genres in all three catalog tables, and return the updated platforms table."""
    catalog, _ = _run_repair(spark, data_dir, output_dir)
    return catalog.snapshot().table("platforms")


def _run_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[Catalog, repair.RepairResult]:
    workspace = get_workspace(spark, output_dir)
    catalog = copy_catalog(spark, data_dir, workspace.root)
    raw_titles = read_table(spark, data_dir, "raw_titles")
    return catalog, repair.repair_genres(
        catalog, raw_titles, load_genre_rules(spark, data_dir), workspace
    )


def genre_map_rebuild(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the genre rows of re-scraped titles, and return the updated genre_map table."""
    catalog = copy_catalog(spark, data_dir, output_dir)
    return repair.rebuild_genre_map(
        catalog,
        read_table(spark, data_dir, "raw_titles"),
        load_genre_rules(spark, data_dir),
    )


def compact_platforms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate offers, refresh their denormalized title attributes, and return the remaining offers."""
    return upkeep.compact_platforms(copy_catalog(spark, data_dir, output_dir))


def upsert_title_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert title ratings and votes from the latest scrapes, and return each title with the action taken."""
    return upkeep.upsert_ratings(
        copy_catalog(spark, data_dir, output_dir),
        read_table(spark, data_dir, "raw_titles"),
    )


def publish_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the dashboard views, save all standard reports, and list them with their row counts."""
    workspace = get_workspace(spark, output_dir)
    return publish.publish_analysis(
        copy_catalog(spark, data_dir, workspace.root), workspace
    )


def export_catalog_database(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Export the catalog tables to a relational database, and return control totals read back from it."""
    return export.export_catalog(read_catalog_tables(spark, data_dir), database)


def load_dashboard_database(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Load the cleaned raw tables into a relational database, and return the rows of its three dashboard views.

    If no database is given, an in-process one is created and seeded with the catalog tables.
    """
    if database is None:
        database = Database.in_process(spark)
        export.export_catalog(read_catalog_tables(spark, data_dir), database)
    with scratch_scope(spark):
        export.load_into_database(
            clean_batch(load_raw_batch(spark, data_dir)), database
        )
    return export.read_dashboard(database)


def refresh_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load, repair, merge and publish, then return every title with its origin, ranks, and offer and genre row counts.

    ``data_dir`` is the run ID, so rerunning with the same ``data_dir`` and ``output_dir`` resumes the run.
    """
    workspace = get_workspace(spark, output_dir)
    catalog = copy_catalog(spark, data_dir, workspace.root)
    deliveries = Deliveries(read_table(spark, data_dir, "feed_files"))
    inputs = (
        load_raw_batch(spark, data_dir),
        deliveries,
        load_genre_rules(spark, data_dir),
    )
    refresh_result = refresh.refresh_catalog(
        catalog, *inputs, workspace, run_id=data_dir, database=_database_name(catalog)
    )

    snapshot = catalog.snapshot()
    titles = snapshot.table("titles")
    ranks = spark.sql(titles_enriched_sql("{titles}"), titles=titles).select(
        "imdb_id", "overall_rank", "rank_in_genre"
    )
    title_attributes = titles.select(
        "imdb_id",
        "title",
        "content_type",
        "year",
        "imdb_rating",
        "votes",
        "vote_weighted_score",
        "genres",
        "genre_primary",
    )
    return _with_row_counts(
        refresh_result.origins.join(title_attributes, "imdb_id").join(ranks, "imdb_id"),
        snapshot,
    )
