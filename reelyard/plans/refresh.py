"""Job: run the periodic catalog refresh, from ingesting a new scrape and feeds to publishing the analysis."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.plans.clean import RawBatch, clean_and_save
from reelyard.plans.load import load_batch
from reelyard.plans.merge import merge_feed_files
from reelyard.plans.publish import publish_analysis
from reelyard.plans.repair import repair_genres
from reelyard.plans.stages import stage
from reelyard.plans.workspace import Workspace
from reelyard.reports.quality import count_rows
from reelyard.sources.catalog import Catalog
from reelyard.sources.deliveries import Deliveries
from reelyard.sources.genre_rules import GenreRules
from reelyard.sources.scratch import scratch_scope

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshResult:
    origins: DataFrame  # origin of each imdb_id: "stored", "scraped" or "feed"
    titles_loaded: int
    titles_repaired: int
    titles_merged: int


class _RefreshCheckpoint:
    """Run progress, persisted in the catalog's notes: the catalog version at the start and after each completed stage."""

    def __init__(self, catalog: Catalog, run_id: str):
        self._catalog = catalog
        self._state = catalog.snapshot().notes.get("refresh", {})
        if self._state.get("run_id") != run_id:
            self._state = {"run_id": run_id}
            self._record("start", None)

    def is_done(self, stage_name: str) -> bool:
        return stage_name in self._state

    def run_once(self, stage_name: str, action: Callable[[], object]) -> object:
        """Run ``action`` unless the stage is already checkpointed, and return its result. It must be idempotent."""
        if not self.is_done(stage_name):
            with stage(stage_name):
                self._record(stage_name, action())
        return self._state[stage_name]["result"]

    def titles_after(self, stage_name: str) -> DataFrame:
        return self._catalog.snapshot(self._state[stage_name]["version"]).table(
            "titles"
        )

    def _record(self, stage_name: str, result: object) -> None:
        snapshot = self._catalog.snapshot()
        self._state |= {stage_name: {"version": snapshot.version, "result": result}}
        self._catalog.commit(snapshot, notes={"refresh": self._state})


def refresh_catalog(
    catalog: Catalog,
    raw_batch: RawBatch,
    deliveries: Deliveries,
    rules: GenreRules,
    workspace: Workspace,
    run_id: str,
    database: str | None = None,
) -> RefreshResult:
    """Clean and load the raw batch, repair genres, merge the feeds and publish, each on the previous stage's output.

    Rerunning with the same ``run_id`` resumes after the last completed stage and returns the same result.
    """
    checkpoint = _RefreshCheckpoint(catalog, run_id)
    with scratch_scope(catalog.spark):
        if not checkpoint.is_done("load"):
            with stage("clean"):
                cleaned_batch = clean_and_save(raw_batch, workspace).batch
            checkpoint.run_once(
                "load", lambda: load_batch(catalog, cleaned_batch, database)
            )
        repaired_count = checkpoint.run_once(
            "repair",
            lambda: repair_genres(
                catalog, raw_batch.titles, rules, workspace
            ).updated_titles,
        )
        checkpoint.run_once(
            "merge",
            lambda: merge_feed_files(catalog, deliveries, rules, workspace).rows_added,
        )
        with stage("publish"):
            publish_analysis(catalog, workspace)

    titles = {
        stage_name: checkpoint.titles_after(stage_name)
        for stage_name in ("start", "load", "merge")
    }
    origins = titles["merge"].select("imdb_id")
    for stage_name, origin in (("start", "stored"), ("load", "scraped")):
        origins = origins.join(
            titles[stage_name].select("imdb_id", F.lit(origin).alias(origin)),
            "imdb_id",
            "left",
        )
    origins = origins.select(
        "imdb_id", F.coalesce("stored", "scraped", F.lit("feed")).alias("origin")
    )

    counts = count_rows(titles)
    loaded_count = counts["load"] - counts["start"]
    merged_count = counts["merge"] - counts["load"]
    log.info(
        "Loaded %d titles, repaired %d and merged %d",
        loaded_count,
        repaired_count,
        merged_count,
    )
    return RefreshResult(origins, loaded_count, repaired_count, merged_count)
