"""Job: replace scraped genre tags with standard genres throughout the stored catalog."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from reelyard.concurrency import run_concurrently
from reelyard.plans.workspace import Workspace
from reelyard.reports.quality import value_counts
from reelyard.schemas import TITLE_COLUMNS
from reelyard.sources.catalog import Catalog
from reelyard.sources.csv_files import write_csv
from reelyard.sources.genre_rules import GenreRules
from reelyard.sources.scratch import materialize, scratch_scope
from reelyard.transforms import genres

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RepairResult:
    titles: DataFrame  # all catalog titles after the repair, with repaired and changed flags
    primary_genres: dict[
        str, int
    ]  # repaired title counts per new primary genre, in descending order

    @property
    def updated_titles(self) -> int:
        return sum(self.primary_genres.values())


def repair_genres(
    catalog: Catalog, raw_titles: DataFrame, rules: GenreRules, workspace: Workspace
) -> RepairResult:
    """Standardize each stored title's genres from its last raw row, updating all three tables atomically.

    The cleaned titles file is then overwritten with the repaired titles. Nothing is written if ``raw_titles`` is empty.
    """
    snapshot = catalog.snapshot()
    titles = genres.repair_titles(snapshot.table("titles"), raw_titles, rules)
    if raw_titles.isEmpty():
        log.warning("There are no raw titles, so nothing is repaired")
        return RepairResult(titles, {})

    titles = materialize(titles)
    repaired_tables = {
        "titles": titles,
        "platforms": genres.repair_offers(snapshot.table("platforms"), titles),
        "genre_map": genres.rebuild_genre_map(snapshot.table("genre_map"), titles),
    }
    catalog.commit(snapshot, replace=repaired_tables)
    genre_counts = run_concurrently(
        catalog.spark,
        {
            "file": lambda: write_csv(
                titles.select(*TITLE_COLUMNS), workspace.cleaned_titles
            ),
            "counts": value_counts(titles.filter("repaired"), "genre_primary")
            .orderBy("position")
            .collect,
        },
    )["counts"]
    result = RepairResult(titles, {row.value: row.cnt for row in genre_counts})
    log.info(
        "Updated %d titles. Primary genres: %s",
        result.updated_titles,
        result.primary_genres,
    )
    return result


def rebuild_genre_map(
    catalog: Catalog, raw_titles: DataFrame, rules: GenreRules
) -> DataFrame:
    """Apply the genre repair to genre_map only, and return the rebuilt table."""
    snapshot = catalog.snapshot()
    titles = genres.repair_titles(snapshot.table("titles"), raw_titles, rules).filter(
        "repaired"
    )
    title_genres = titles.select(
        "imdb_id", "title", "imdb_rating", "year", "content_type", "genres", "repaired"
    )
    with scratch_scope(catalog.spark):
        genre_map = genres.rebuild_genre_map(
            snapshot.table("genre_map"), materialize(title_genres)
        )
        return catalog.commit(snapshot, replace={"genre_map": genre_map})["genre_map"]
