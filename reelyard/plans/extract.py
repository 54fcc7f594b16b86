"""Job: extract titles from landed chart and detail pages into the raw movie and show files."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.plans.raw_zone import write_raw_titles
from reelyard.plans.workspace import Workspace
from reelyard.sources.genre_rules import GenreRules
from reelyard.sources.scratch import materialize, materialize_all
from reelyard.transforms import pages as page_steps
from reelyard.vocabulary import TV_SHOW

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExtractionResult:
    titles: DataFrame  # numbered by src_seq: movies first, then by chart and rank
    skipped_items: int  # number of chart items whose rating could not be parsed


def extract_titles(
    pages: DataFrame, rules: GenreRules, workspace: Workspace
) -> ExtractionResult:
    """Extract titles from each chart's latest successful fetch, add details, and overwrite the raw title files."""
    items, details = materialize_all(
        page_steps.current_chart_items(pages), page_steps.current_details(pages, rules)
    )
    titles = page_steps.add_details(page_steps.with_readable_rating(items), details)
    sorted_titles = titles.orderBy(
        F.col("content_type") == TV_SHOW, "chart_url", "rank"
    )
    titles = materialize(
        sorted_titles.withColumn("src_seq", F.monotonically_increasing_id())
    )
    write_raw_titles(titles, workspace)
    skipped_count = items.filter(items.imdb_rating.isNull()).count()
    log.info("Skipped %d chart items with an unreadable rating", skipped_count)
    return ExtractionResult(titles, skipped_count)
