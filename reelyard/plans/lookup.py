"""Job: build the raw offer file from raw titles and landed service responses."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelyard.concurrency import run_concurrently
from reelyard.plans.raw_zone import read_raw_titles
from reelyard.plans.workspace import Workspace
from reelyard.reports.quality import value_counts
from reelyard.sources.csv_files import write_csv
from reelyard.sources.scratch import materialize, materialize_all
from reelyard.transforms import lookups
from reelyard.vocabulary import NOT_AVAILABLE

log = logging.getLogger(__name__)

TOP_PLATFORMS = 10


@dataclass(frozen=True)
class LookupResponses:
    """Landed responses from the title search and where-to-watch services."""

    searches: DataFrame
    providers: DataFrame


@dataclass(frozen=True)
class OfferCollectionResult:
    offers: DataFrame
    titles_with_offers: int
    top_platforms: dict[
        str, int
    ]  # offer counts for the most frequent platforms, in descending order


def collect_offers(
    raw_titles: DataFrame, responses: LookupResponses | None, workspace: Workspace
) -> OfferCollectionResult:
    """Overwrite the raw offer file with each raw title's offers, or with placeholders if there are no responses."""
    if responses is None:
        log.warning(
            "There are no provider responses, so every title gets a placeholder offer"
        )
        offers = lookups.placeholder_offers(raw_titles)
    else:
        search_hits, provider_offers = materialize_all(
            lookups.search_first_hits(responses.searches),
            lookups.provider_offers(responses.providers),
        )
        offers = materialize(
            lookups.title_offers(raw_titles, search_hits, provider_offers)
        )

    outputs = run_concurrently(
        offers.sparkSession,
        {
            "file": lambda: write_csv(offers, workspace.raw_offers),
            "titles": offers.filter(F.col("platform") != NOT_AVAILABLE)
            .select("src_seq")
            .distinct()
            .count,
            "platforms": value_counts(offers, "platform", TOP_PLATFORMS)
            .orderBy("position")
            .collect,
        },
    )
    result = OfferCollectionResult(
        offers, outputs["titles"], {row.value: row.cnt for row in outputs["platforms"]}
    )
    log.info(
        "%d titles have offers. Most frequent platforms: %s",
        result.titles_with_offers,
        result.top_platforms,
    )
    return result


def collect_offers_from_files(
    spark: SparkSession, responses: LookupResponses | None, workspace: Workspace
) -> OfferCollectionResult:
    """Run `collect_offers` on the workspace's raw movie and show files."""
    raw_titles = read_raw_titles(spark, workspace)
    if raw_titles is None:
        raise FileNotFoundError(
            f"Neither {workspace.raw_movies} nor {workspace.raw_shows} exists"
        )
    return collect_offers(raw_titles, responses, workspace)
