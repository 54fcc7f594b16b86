"""Job: build the catalog end to end from landed pages and responses."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelyard.plans.clean import RawBatch, clean_and_save
from reelyard.plans.extract import extract_titles
from reelyard.plans.load import load_batch
from reelyard.plans.lookup import LookupResponses, collect_offers
from reelyard.plans.stages import stage
from reelyard.plans.workspace import Workspace
from reelyard.sources.catalog import Catalog
from reelyard.sources.genre_rules import GenreRules
from reelyard.sources.scratch import scratch_scope


@dataclass(frozen=True)
class LandedSource:
    """Landed crawler output and the genre rules used to parse it."""

    pages: DataFrame
    responses: LookupResponses | None
    rules: GenreRules


@dataclass(frozen=True)
class BuildResult:
    quality_report: DataFrame
    catalog: Catalog | None  # None if the load was skipped
    rows_added: dict[str, int]


def build_catalog(
    spark: SparkSession,
    workspace: Workspace,
    source: LandedSource | RawBatch | None = None,
    *,
    skip_load: bool = False,
    database: str | None = None,
) -> BuildResult:
    """Extract titles, look up their offers, clean both, and load the result.

    Extraction and lookup run only for a `LandedSource`. A `RawBatch` goes straight to cleaning, and if no
    source is given, the workspace's raw files are used.

    Each stage overwrites its output, and the load is a single commit that skips existing rows, so a build
    interrupted at any point can be completed by rerunning it.
    """
    with scratch_scope(spark):
        raw_batch = (
            _extract_raw_batch(source, workspace)
            if isinstance(source, LandedSource)
            else source
        )
        with stage("clean"):
            clean_result = clean_and_save(
                raw_batch or RawBatch.from_files(spark, workspace), workspace
            )
        if skip_load:
            return BuildResult(clean_result.report, None, {})
        with stage("load"):
            catalog = Catalog(spark, workspace.catalog)
            return BuildResult(
                clean_result.report,
                catalog,
                load_batch(catalog, clean_result.batch, database),
            )


def _extract_raw_batch(source: LandedSource, workspace: Workspace) -> RawBatch:
    with stage("extract"):
        titles = extract_titles(source.pages, source.rules, workspace).titles
    with stage("lookup"):
        return RawBatch(
            titles, collect_offers(titles, source.responses, workspace).offers
        )
