"""Run a catalog job or a query from the command line."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from reelyard.operators.shaping import empty_dataframe
from reelyard.plans import (
    build,
    clean,
    export,
    extract,
    load,
    lookup,
    merge,
    publish,
    raw_zone,
    refresh,
    repair,
    upkeep,
)
from reelyard.plans.stages import StageFailed
from reelyard.plans.workspace import Workspace
from reelyard.queries import (
    catalog_jobs,
    cleaning,
    feeds,
    inputs,
    lookups,
    models,
    pages,
    reports,
    streams,
)
from reelyard.reports.quality import table_counts
from reelyard.schemas import CATALOG_TABLES
from reelyard.session import build_session
from reelyard.sources.catalog import Catalog
from reelyard.sources.database import Database
from reelyard.sources.deliveries import Deliveries, read_deliveries
from reelyard.sources.tables import read_table
from reelyard.transforms.feeds import SAMPLE_SIZES

log = logging.getLogger(__name__)

QUERIES = {
    name: query
    for module in (
        pages,
        lookups,
        cleaning,
        catalog_jobs,
        feeds,
        reports,
        streams,
        models,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

_MAX_DISPLAY_ROWS = 30


def _build(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Extract titles, look up offers, clean and load, in that order."""
    source = (
        None if args.skip_extraction else inputs.load_landed_source(spark, args.data)
    )
    built = build.build_catalog(
        spark, args.workspace, source, skip_load=args.skip_load, database=args.database
    )
    return built.quality_report


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the raw movie and show files from landed pages."""
    site_pages = read_table(spark, args.data, "site_pages")
    extract.extract_titles(
        site_pages, inputs.load_genre_rules(spark, args.data), args.workspace
    )


def _lookup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the raw offer file from landed responses, or placeholders if there are none."""
    lookup.collect_offers_from_files(
        spark, inputs.responses(spark, args.data), args.workspace
    )


def _clean(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the cleaned files from the raw files."""
    return clean.clean_and_save(
        clean.RawBatch.from_files(spark, args.workspace), args.workspace
    ).report


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the cleaned files into the catalog, and quarantine the titles that are skipped."""
    catalog = Catalog(spark, args.workspace.catalog)
    batch = load.read_cleaned_files(spark, args.workspace)
    load.quarantine_rejects(
        batch.titles, catalog.snapshot().table("titles"), args.workspace
    )
    load.load_batch(catalog, batch, args.database)


def _adopt(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Start the catalog from existing titles, platforms and genre_map tables, without copying them."""
    Catalog.copy_of(spark, args.data, args.workspace.catalog)
    return _tables(spark, args)


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Standardize the genres of the stored titles that are in the raw files."""
    raw_titles = raw_zone.read_raw_titles(spark, args.workspace) or empty_dataframe(
        spark, raw_zone.TITLE_FILE
    )
    catalog = Catalog(spark, args.workspace.catalog)
    repair.repair_genres(
        catalog, raw_titles, inputs.load_genre_rules(spark, args.data), args.workspace
    )


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the titles of third-party CSV files that the catalog lacks."""
    catalog = Catalog(spark, args.workspace.catalog)
    rules = inputs.load_genre_rules(spark, args.data)
    deliveries = read_deliveries(spark, args.files, args.platform)
    merge.merge_feed_files(
        catalog,
        deliveries,
        rules,
        args.workspace,
        SAMPLE_SIZES if args.sample else None,
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean and load the raw tables, repair genres, merge the feed files and publish, in that order."""
    catalog = Catalog(spark, args.workspace.catalog)
    rules = inputs.load_genre_rules(spark, args.data)
    raw = inputs.load_raw_batch(spark, args.data)
    deliveries = Deliveries(read_table(spark, args.data, "feed_files"))
    refreshed = refresh.refresh_catalog(
        catalog, raw, deliveries, rules, args.workspace, args.run_id, args.database
    )
    return refreshed.origins.groupBy("origin").count()


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Remove doubled offers and refresh their copies of title attributes."""
    upkeep.compact_platforms(Catalog(spark, args.workspace.catalog))


def _upsert(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Update ratings and votes from the raw_titles table, and add its new titles."""
    raw_titles = read_table(spark, args.data, "raw_titles")
    return (
        upkeep.upsert_ratings(Catalog(spark, args.workspace.catalog), raw_titles)
        .groupBy("action")
        .count()
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Create the dashboard views and save every standing report."""
    return publish.publish_analysis(
        Catalog(spark, args.workspace.catalog), args.workspace
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Copy the stored tables into a relational database, and define the dashboard views there."""
    stored = Catalog(spark, args.workspace.catalog).snapshot()
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    database = (
        Database(spark, args.url, properties, args.connections, args.rows_per_commit)
        if args.url
        else None
    )
    return export.export_catalog(
        {name: stored.table(name) for name in CATALOG_TABLES}, database
    )


def _tables(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the stored tables with their row counts, and the folders that no table uses any more."""
    catalog = Catalog(spark, args.workspace.catalog)
    stored = catalog.snapshot()
    for folder in catalog.unused_folders():
        log.info("No longer used: %s", folder)
    return table_counts(
        {name: stored.table(name) for name in {**CATALOG_TABLES, **stored.folders}}
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a Spark SQL query over the stored tables and the dashboard views."""
    publish.register_session_views(Catalog(spark, args.workspace.catalog))
    return spark.sql(args.statement)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one of the ready-made queries over a folder of tables."""
    query = QUERIES[args.name]
    keeps_output = "output_dir" in inspect.signature(query).parameters
    return (
        query(spark, args.data, args.output_dir)
        if keeps_output
        else query(spark, args.data)
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelyard", description=__doc__)
    parser.set_defaults(save=None, single_line=False)
    commands = parser.add_subparsers(required=True, metavar="command")
    data_help = "folder of Parquet input tables"

    def job(run: Callable, data: str | None = None) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        command.add_argument(
            "workspace",
            type=Workspace,
            help="folder of the raw and cleaned files and the catalog",
        )
        if data:
            command.add_argument("--data", required=data == "required", help=data_help)
        return command

    building = job(_build)
    source = building.add_mutually_exclusive_group(required=True)
    source.add_argument("--data", help=data_help)
    source.add_argument(
        "--skip-extraction", action="store_true", help="use the workspace's raw files"
    )
    building.add_argument(
        "--skip-load", action="store_true", help="stop after the cleaned files"
    )
    job(_extract, data="required")
    loading = job(_load)
    refreshing = job(_refresh, data="required")
    refreshing.add_argument(
        "--run-id",
        required=True,
        help="such as the date; the same id resumes a stopped run",
    )
    for command in (building, loading, refreshing):
        command.add_argument(
            "--database", help="also show the tables in this Spark SQL database"
        )
    for command in (
        building,
        job(_lookup, data="optional"),
        job(_clean),
        loading,
        job(_repair, data="optional"),
    ):
        command.add_argument(
            "--single-line",
            action="store_true",
            help="no field holds a line break: split big files",
        )
    job(_adopt, data="required")
    merging = job(_merge, data="optional")
    merging.add_argument("files", nargs="+", help="feed files, or folders of them")
    merging.add_argument(
        "--sample", action="store_true", help="merge a fixed-size sample of each file"
    )
    merging.add_argument(
        "--platform",
        help="the platform of these files, instead of the one in their names",
    )
    job(_compact)
    job(_upsert, data="required")
    job(_publish)
    exporting = job(_export)
    exporting.add_argument(
        "--url", help="JDBC url; without it, a trial run against an in-process database"
    )
    exporting.add_argument(
        "--properties",
        type=Path,
        help="JSON file of JDBC options, such as user and password",
    )
    exporting.add_argument(
        "--connections",
        type=int,
        default=Database.connections,
        help="connections per table",
    )
    exporting.add_argument(
        "--rows-per-commit",
        type=int,
        default=Database.rows_per_commit,
        help="transaction size",
    )
    job(_tables)
    sql = job(_sql)
    sql.add_argument("statement")

    query = commands.add_parser(
        "query", help=_query.__doc__, description=_query.__doc__
    )
    query.set_defaults(run=_query)
    query.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of: %(choices)s"
    )
    query.add_argument("--data", required=True, help=data_help)
    query.add_argument(
        "--output-dir", help="workspace to keep, for queries that run a job or a stream"
    )
    for asking in (sql, query):
        asking.add_argument(
            "--save",
            help="write all rows to this new Parquet folder instead of showing the first",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.single_line:
        args.workspace = Workspace(args.workspace.root, multi_line=False)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reelyard").setLevel(logging.INFO)
    try:
        result = args.run(build_session(), args)
    except StageFailed as failure:
        log.exception("%s", failure)
        return 1
    if args.save:
        result.write.parquet(args.save)
    elif result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=60)
    return 0
