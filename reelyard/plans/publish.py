"""Job: publish the dashboard views and save every standing report."""

import logging
from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from reelyard.concurrency import run_concurrently
from reelyard.plans.workspace import Workspace
from reelyard.reports import catalog as catalog_reports
from reelyard.reports import genres, platforms, rankings
from reelyard.reports.quality import table_counts
from reelyard.reports.views import VIEWS, create_view
from reelyard.schemas import CATALOG_TABLES
from reelyard.sources.catalog import Catalog
from reelyard.sources.table_set import Snapshot
from reelyard.sources.tables import save_table

log = logging.getLogger(__name__)

# The standing reports by the stored table that they read. Each is saved under its function's name.
REPORTS = {
    "titles": [
        rankings.title_ranks,
        rankings.rating_percentile,
        rankings.rolling_rating,
        rankings.previous_title_delta,
        rankings.rank_in_genre,
        rankings.top_title_per_genre,
        rankings.hidden_gems,
        catalog_reports.kpi_overall,
        catalog_reports.kpi_by_type,
        catalog_reports.cumulative_titles,
        catalog_reports.era_summary,
        catalog_reports.runtime_vs_rating,
        catalog_reports.certificate_breakdown,
        genres.genre_primary_counts,
        genres.genre_share,
        genres.genre_era_change,
    ],
    "genre_map": [genres.genre_unique_titles, genres.genre_dominance],
    "platforms": [platforms.platform_summary, platforms.platform_kpis],
}
# For each view, the report that has a row for each of its rows, so that no view is computed just to be counted.
_REPORT_BY_VIEW = {
    "vw_genre_performance": genres.genre_unique_titles,
    "vw_titles_enriched": rankings.title_ranks,
    "vw_platform_kpis": platforms.platform_kpis,
}


def register_session_views(catalog: Catalog) -> Snapshot:
    """Make the stored tables and the dashboard views queryable by name, and return the state that they show."""
    stored = catalog.snapshot()
    log.info("Stored tables: %s", ", ".join(stored.folders) or "none")
    missing = [name for name in CATALOG_TABLES if name not in stored.folders]
    if missing:
        raise LookupError(
            f"The catalog at {catalog.root} lacks these tables: {', '.join(missing)}"
        )
    catalog.use_in_session(stored)
    for name in VIEWS:
        create_view(catalog.spark, name)
    return stored


def publish_analysis(catalog: Catalog, workspace: Workspace) -> DataFrame:
    """Create the views, save all reports from one snapshot, and list each ``dataset``, ``kind`` and ``row_count``.

    The views are created in the session, and also in the catalog's database if it has one.
    """
    spark = catalog.spark
    stored = register_session_views(catalog)
    tables = {name: stored.table(name) for name in CATALOG_TABLES}
    if "database" in stored.notes:
        for name in VIEWS:
            create_view(spark, name, stored.notes["database"])

    def save(report: Callable[..., DataFrame], source: object) -> int:
        written = Observation()
        save_table(
            report(source).observe(written, F.count("*").alias("rows")),
            workspace.report(report.__name__),
        )
        return written.get["rows"]

    reports = [
        (report, tables[name]) for name, group in REPORTS.items() for report in group
    ]
    actions = {
        report.__name__: partial(save, report, source)
        for report, source in [*reports, (table_counts, tables)]
    }
    saved = run_concurrently(spark, actions)
    row_counts = {name: saved[_REPORT_BY_VIEW[name].__name__] for name in VIEWS} | saved
    kinds = ["view" if name in VIEWS else "report" for name in row_counts]
    listing = pa.table(
        {
            "dataset": list(row_counts),
            "kind": kinds,
            "row_count": list(row_counts.values()),
        }
    )
    return spark.createDataFrame(listing)
