"""Transform landed search and watch-provider responses into raw offers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelyard.functions.json_text import (
    variant_if_type,
    json_field,
    parse_document,
    strict_json_field,
)
from reelyard.functions.numbers import to_int
from reelyard.functions.platforms import provider_platform
from reelyard.operators.grouping import first_per_key
from reelyard.operators.joins import skew_aware_join
from reelyard.sources.scratch import materialize, materialize_all
from reelyard.vocabulary import HTTP_OK, MONETIZATIONS, NOT_AVAILABLE, REGIONS, TV_SHOW

_SEARCH_BODY_SCHEMA = "struct<results: array<struct<id: variant>>>"
_OFFER_LIST_SCHEMA = "array<struct<provider_id: variant, provider_name: variant>>"
_REGION_SCHEMA = (
    f"struct<{', '.join(f'{name}: {_OFFER_LIST_SCHEMA}' for name in MONETIZATIONS)}>"
)
_PROVIDER_BODY_SCHEMA = f"struct<results: map<string, {_REGION_SCHEMA}>>"

PROVIDER_KEY = ["tmdb_id", "kind"]
SEARCH_KEY = ["title", "year", "kind"]
_TITLE_COLUMNS = ["src_seq", "title", "imdb_id", "content_type"]


def filter_successful(responses: DataFrame) -> DataFrame:
    return responses.filter(F.col("status") == HTTP_OK)


def _parse_latest_responses(
    responses: DataFrame, key: Sequence[str], schema: str, **fields: Column
) -> DataFrame:
    """Extract ``fields`` from each request's latest successful response, adding ``is_readable`` and total ``attempts``.

    Fields are expressions over the parsed body, ``document``. They are evaluated in the scan to avoid shuffling bodies.
    """
    is_successful = F.col("status") == HTTP_OK
    fields |= {"is_readable": F.isnotnull("document")}
    parsed_responses = responses.select(
        *key,
        F.when(is_successful, F.struct("fetched_at", "response_id")).alias("recency"),
        F.when(is_successful, parse_document("body", schema)).alias("document"),
    ).withColumns(fields)
    latest_fields = [F.max_by(name, "recency").alias(name) for name in fields]
    return (
        parsed_responses.groupBy(*key)
        .agg(*latest_fields, F.count("*").alias("attempts"))
        .fillna(False, ["is_readable"])
    )


def search_first_hits(search_responses: DataFrame) -> DataFrame:
    """Parse search responses with `_parse_latest_responses`, extracting the first result's id as ``tmdb_id``."""
    first_id = strict_json_field("document", "results[0].id", "bigint")
    return _parse_latest_responses(
        search_responses, SEARCH_KEY, _SEARCH_BODY_SCHEMA, tmdb_id=first_id
    )


def parse_provider_responses(
    provider_responses: DataFrame, regions: Sequence[str] | None = None
) -> DataFrame:
    """Extract the offer lists for ``regions`` (default: all) into ``by_region``, using `_parse_latest_responses`."""
    if regions is None:
        by_region = json_field("document", "results", f"map<string, {_REGION_SCHEMA}>")
    else:
        region_offers = [
            json_field("document", f"results.{name}", _REGION_SCHEMA)
            for name in regions
        ]
        by_region = F.map_from_arrays(F.lit(list(regions)), F.array(*region_offers))
    return _parse_latest_responses(
        provider_responses, PROVIDER_KEY, _PROVIDER_BODY_SCHEMA, by_region=by_region
    )


def explode_provider_entries(parsed_responses: DataFrame) -> DataFrame:
    """Explode the offer lists from `parse_provider_responses`. Provider ids that are not JSON integers become null.

    ``terms`` ranks the monetization type, best first, and ``place`` is the entry's index in its list. Rows stay
    partitioned by title, so grouping by title or a finer key needs no additional shuffle.
    """
    offer_lists = F.array(*[f"lists.{name}" for name in MONETIZATIONS])
    return (
        parsed_responses.select(
            *PROVIDER_KEY, F.explode("by_region").alias("region", "lists")
        )
        .select(
            *PROVIDER_KEY, "region", F.posexplode(offer_lists).alias("terms", "entries")
        )
        .select(
            *PROVIDER_KEY,
            "region",
            "terms",
            F.posexplode("entries").alias("place", "entry"),
        )
        .withColumns(
            {
                "provider_id": variant_if_type(
                    F.col("entry.provider_id"), "bigint"
                ).try_cast("int"),
                "provider_name": F.col("entry.provider_name").try_cast("string"),
                "monetization": F.lit(list(MONETIZATIONS))[F.col("terms")],
            }
        )
        .drop("entry")
    )


def provider_offers(provider_responses: DataFrame) -> DataFrame:
    """Return the best offer per title and platform from the title's highest-priority region with offers."""
    return _select_best_offers(
        parse_provider_responses(filter_successful(provider_responses), REGIONS)
    )


def _select_best_offers(parsed_responses: DataFrame) -> DataFrame:
    region_priority = F.array_position(F.lit(list(REGIONS)), F.col("region"))
    offers = (
        explode_provider_entries(parsed_responses)
        .withColumn(
            "platform", provider_platform(F.col("provider_id"), F.col("provider_name"))
        )
        .filter(F.isnotnull("platform"))
        .withColumn(
            "region_rank",
            F.rank().over(Window.partitionBy(*PROVIDER_KEY).orderBy(region_priority)),
        )
        .filter(F.col("region_rank") == 1)
    )
    return first_per_key(
        offers, [*PROVIDER_KEY, "platform"], ["terms", "place"]
    ).select(
        *PROVIDER_KEY,
        "platform",
        "provider_id",
        "monetization",
        F.lit("hd").alias("presentation"),
        "region",
    )


def _join_search_hits(raw_titles: DataFrame, hits: DataFrame) -> DataFrame:
    """Left join raw titles to their search hits. Null titles were never searched, so they do not match."""
    requests = raw_titles.select(
        *_TITLE_COLUMNS,
        to_int(F.col("year").cast("string")).alias("year"),
        F.when(F.col("content_type") == TV_SHOW, "tv").otherwise("movie").alias("kind"),
    )
    return skew_aware_join(
        requests, hits.dropna(subset="title"), SEARCH_KEY, "left", nulls_match=True
    )


def title_offers(
    raw_titles: DataFrame, hits: DataFrame, offers: DataFrame
) -> DataFrame:
    """One raw offer per raw title and platform, or a single "Not Available" row for a title without any."""
    titles_with_hits = _join_search_hits(
        raw_titles, hits.dropna(subset="tmdb_id").select(*SEARCH_KEY, "tmdb_id")
    )
    platform = F.coalesce("platform", F.lit(NOT_AVAILABLE))
    return skew_aware_join(titles_with_hits, offers, PROVIDER_KEY, "left").select(
        *_TITLE_COLUMNS,
        platform.alias("platform"),
        platform.alias("platform_group"),
        *[
            F.coalesce(name, F.lit("")).alias(name)
            for name in ("monetization", "presentation", "region")
        ],
    )


def lookup_outcomes(
    raw_titles: DataFrame, search_responses: DataFrame, provider_responses: DataFrame
) -> DataFrame:
    """Return each raw title's ``offers`` count and an ``outcome`` identifying the step at which its lookup ended."""
    hits, parsed_responses = materialize_all(
        search_first_hits(search_responses),
        parse_provider_responses(provider_responses, REGIONS),
    )
    counts = (
        _select_best_offers(parsed_responses)
        .groupBy(*PROVIDER_KEY)
        .agg(F.count("*").alias("offers"))
    )
    provider_status = parsed_responses.select(
        *PROVIDER_KEY, F.col("is_readable").alias("is_answered")
    ).join(counts, PROVIDER_KEY, "left")
    outcome = (
        F.when(F.isnull("is_readable"), "not_searched")
        .when(~F.col("is_readable"), "search_failed")
        .when(F.isnull("tmdb_id"), "no_hit")
        .when(F.isnull("is_answered"), "provider_not_asked")
        .when(~F.col("is_answered"), "provider_failed")
        .when(F.isnull("offers"), "no_offers")
        .otherwise("offered")
    )
    return skew_aware_join(
        _join_search_hits(raw_titles, hits),
        materialize(provider_status),
        PROVIDER_KEY,
        "left",
    ).select(
        "src_seq",
        "imdb_id",
        "title",
        "tmdb_id",
        F.zeroifnull("offers").alias("offers"),
        outcome.alias("outcome"),
    )


def placeholder_offers(raw_titles: DataFrame) -> DataFrame:
    """One "Not Available" offer per raw title, for when there is no provider source."""
    return raw_titles.select(
        *_TITLE_COLUMNS,
        F.lit(NOT_AVAILABLE).alias("platform"),
        F.lit(NOT_AVAILABLE).alias("platform_group"),
        F.lit("").alias("monetization"),
        F.lit("").alias("presentation"),
    )
