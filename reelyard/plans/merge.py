"""Job: merge third-party feeds into the stored catalog."""

import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.plans.load import append_rows
from reelyard.plans.workspace import Workspace
from reelyard.reports.quality import count_rows
from reelyard.schemas import OFFER_COLUMNS
from reelyard.sources.catalog import Catalog
from reelyard.sources.csv_files import write_csv
from reelyard.sources.deliveries import Deliveries
from reelyard.sources.files import SharedPath
from reelyard.sources.genre_rules import GenreRules
from reelyard.sources.scratch import materialize, scratch_scope
from reelyard.sources.table_set import Snapshot
from reelyard.sources.tables import save_table
from reelyard.transforms import feed_files, feeds, matching
from reelyard.transforms.loading import find_new_rows, find_new_titles

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeedLoadResult:
    additions: dict[
        str, DataFrame
    ]  # inserted rows per table, including the feed's ordering columns
    rows_added: dict[str, int]


@dataclass(frozen=True)
class MergeResult:
    unrecognized_files: int
    dropped_as_known: int
    rows_added: dict[str, int]
    total_titles: int


def load_feed_titles(
    catalog: Catalog, feed_titles: DataFrame, order_by: Sequence[str]
) -> FeedLoadResult:
    """Load enriched feed titles into all three tables atomically, keeping the first row per ID by ``order_by``."""
    snapshot = catalog.create()
    new_rows = _new_rows_by_table(snapshot, materialize(feed_titles), order_by)
    return FeedLoadResult(new_rows, append_rows(catalog, snapshot, new_rows))


def merge_feed_files(
    catalog: Catalog,
    deliveries: Deliveries,
    rules: GenreRules,
    workspace: Workspace,
    sample_sizes: Mapping[str, int] | None = None,
) -> MergeResult:
    """Insert feed titles that are not yet in the catalog, along with their offers and genres.

    All records are merged unless ``sample_sizes`` limits how many each layout's files contribute. The merged
    titles file is written before the commit, so a rerun after a failure between the two still produces both. The
    write is skipped only if there are no new titles and the file came from the merge that last changed the catalog.
    """
    unrecognized_count = report_unrecognized_files(deliveries, workspace)
    snapshot = catalog.create()
    existing_titles = snapshot.table("titles")
    with scratch_scope(catalog.spark):
        records = feeds.parse_file_records(
            feed_files.scan_records(deliveries.files, deliveries.records)
        )
        if sample_sizes:
            records = feeds.sample(
                materialize(records), ["file_id"], ["record_no"], sample_sizes
            )
        normalized = materialize(feeds.normalize_records(records, rules))
        unmatched = materialize(
            feeds.drop_known_titles(
                feeds.enrich_titles(normalized, ["file_id"]), existing_titles
            )
        )
        new_rows = _new_rows_by_table(snapshot, unmatched, ["file_id", "record_no"])
        new_titles = new_rows["titles"] = materialize(new_rows["titles"])

        counts = count_rows(
            {
                "usable": normalized,
                "unknown": unmatched,
                "earlier": existing_titles,
                "new": new_titles,
            }
        )
        last_merge = snapshot.notes.get("merged_titles", {})
        is_current = (
            last_merge.get("version") == snapshot.version
            and _merge_marker_path(catalog, workspace, last_merge["merge"]).exists()
        )
        if counts["new"] or not is_current:
            last_merge = {"merge": uuid.uuid4().hex}
            write_csv(
                feeds.merged_titles(existing_titles, new_titles),
                workspace.cleaned_titles,
            )
            _merge_marker_path(catalog, workspace, last_merge["merge"]).publish_text("")
        rows_added = append_rows(
            catalog,
            snapshot,
            new_rows,
            {"merged_titles": last_merge | {"version": snapshot.version + 1}},
        )

    dropped = counts["usable"] - counts["unknown"]
    total = counts["earlier"] + counts["new"]
    log.info(
        "Dropped %d feed titles as known and added %d; the catalog now has %d",
        dropped,
        counts["new"],
        total,
    )
    return MergeResult(unrecognized_count, dropped, rows_added, total)


def link_feed_offers(catalog: Catalog, feed_titles: DataFrame) -> DataFrame:
    """Insert feed offers for existing titles, which a merge skips, and return the inserted offers."""
    snapshot = catalog.create()
    with scratch_scope(catalog.spark) as retain:
        linked_offers = feeds.feed_offers(
            matching.linked_platforms(feed_titles, snapshot.table("titles"))
        )
        offers = materialize(linked_offers.select(*OFFER_COLUMNS, "feed_rows"))
        # Even large feeds have few distinct platforms. Existing offers on other platforms cannot match.
        platform_names = [
            row.platform for row in offers.select("platform").distinct().collect()
        ]
        existing_offers = snapshot.table("platforms").filter(
            F.col("platform").isin(platform_names)
        )
        new_offers = retain(find_new_rows(offers, existing_offers, "platforms"))
    append_rows(catalog, snapshot, {"platforms": new_offers})
    return new_offers


def _merge_marker_path(
    catalog: Catalog, workspace: Workspace, merge_id: str
) -> SharedPath:
    """Return the path of the marker recording which merge wrote the titles file. Any later overwrite removes it."""
    return SharedPath(catalog.spark, f"{workspace.cleaned_titles}/_merge-{merge_id}")


def report_unrecognized_files(deliveries: Deliveries, workspace: Workspace) -> int:
    """Save the names and headers of files that match neither feed layout, and return their count."""
    path = workspace.report("unrecognized_feed_files")
    files = feed_files.filter_unrecognized(deliveries.files).select(
        "file_id", "file_name", "header"
    )
    count = save_table(files, path).count()
    if count:
        log.warning(
            "%d feed files have an unknown format and are skipped; see %s", count, path
        )
    return count


def _new_rows_by_table(
    snapshot: Snapshot, feed_titles: DataFrame, order_by: Sequence[str]
) -> dict[str, DataFrame]:
    return {
        "titles": find_new_titles(feed_titles, snapshot.table("titles"), order_by),
        "platforms": find_new_rows(
            feeds.feed_offers(feed_titles), snapshot.table("platforms"), "platforms"
        ),
        "genre_map": find_new_rows(
            feeds.feed_genre_rows(feed_titles, *order_by),
            snapshot.table("genre_map"),
            "genre_map",
        ),
    }
