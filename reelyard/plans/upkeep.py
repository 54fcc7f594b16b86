"""Catalog maintenance jobs: offer compaction and rating upserts."""

from pyspark.sql import DataFrame

from reelyard.sources.catalog import Catalog
from reelyard.sources.scratch import materialize, scratch_scope
from reelyard.transforms import upkeep


def compact_platforms(catalog: Catalog) -> DataFrame:
    """Deduplicate the platforms table to one current row per offer, and return those rows with a ``copies`` count.

    Rows with no matching title move to the orphan_offers side table in the same commit, so none are lost.
    """
    snapshot = catalog.snapshot()
    platforms = snapshot.table("platforms")
    titles = snapshot.table("titles")
    compacted = materialize(upkeep.compact_offers(platforms, titles))
    catalog.commit(
        snapshot,
        replace={"platforms": compacted},
        append={"orphan_offers": upkeep.orphan_offers(platforms, titles)},
    )
    return compacted


def upsert_ratings(catalog: Catalog, raw_titles: DataFrame) -> DataFrame:
    """Upsert each title's latest scrape into the titles table.

    Returns the title_ratings side table, which is overwritten in the same commit and records the outcome per ID.
    """
    snapshot = catalog.create()
    with scratch_scope(catalog.spark):
        merged = upkeep.upsert_scrapes(
            snapshot.table("titles"), materialize(upkeep.get_latest_scrapes(raw_titles))
        )
        return catalog.commit(
            snapshot, replace={"titles": merged, "title_ratings": merged}
        )["title_ratings"]
