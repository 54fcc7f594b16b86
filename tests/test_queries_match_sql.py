"""Check that every query with a DuckDB SQL equivalent returns the same columns, types and rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from reelyard.queries import (
    catalog_jobs,
    catalog_jobs_sql,
    cleaning,
    cleaning_sql,
    feeds,
    feeds_sql,
    lookups,
    lookups_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
)
from tests.support import CLUSTER_LIKE_CONF, assert_same_rows, run_sql, settings

SQL_BY_QUERY = {
    lookups.search_first_hit: lookups_sql.SEARCH_FIRST_HIT,
    lookups.provider_offers: lookups_sql.PROVIDER_OFFERS,
    lookups.collect_title_offers: lookups_sql.TITLE_OFFERS,
    lookups.placeholder_offers: lookups_sql.PLACEHOLDER_OFFERS,
    lookups.regional_availability: lookups_sql.REGIONAL_AVAILABILITY,
    lookups.offer_history: lookups_sql.OFFER_HISTORY,
    lookups.offer_lookup_outcomes: lookups_sql.LOOKUP_OUTCOMES,
    lookups.fetch_health: lookups_sql.FETCH_HEALTH,
    lookups.platform_name_variants: lookups_sql.PLATFORM_NAME_VARIANTS,
    cleaning.csv_round_trip: cleaning_sql.CSV_ROUND_TRIP,
    cleaning.dedupe_titles: cleaning_sql.DEDUPE_TITLES,
    cleaning.impute_titles: cleaning_sql.IMPUTE_TITLES,
    cleaning.title_features: cleaning_sql.TITLE_FEATURES,
    cleaning.clean_titles: cleaning_sql.CLEAN_TITLES,
    cleaning.clean_offers: cleaning_sql.CLEAN_OFFERS,
    cleaning.offers_join_by_title: cleaning_sql.OFFERS_JOIN_BY_TITLE,
    cleaning.genre_explode: cleaning_sql.GENRE_EXPLODE,
    cleaning.standardize_genres: cleaning_sql.STANDARDIZE_GENRES,
    cleaning.value_counts: cleaning_sql.VALUE_COUNTS,
    cleaning.clean_catalog: cleaning_sql.QUALITY_REPORT,
    cleaning.title_identity_clusters: cleaning_sql.TITLE_IDENTITY_CLUSTERS,
    catalog_jobs.build_catalog_from_raw: catalog_jobs_sql.PLATFORM_KPIS_OF_RAW_OFFERS,
    catalog_jobs.load_catalog: catalog_jobs_sql.TITLES_AFTER_LOAD,
    catalog_jobs.load_offers: catalog_jobs_sql.PLATFORMS_AFTER_LOAD,
    catalog_jobs.loaded_genre_map: catalog_jobs_sql.GENRE_MAP_AFTER_LOAD,
    catalog_jobs.load_rejects: catalog_jobs_sql.LOAD_REJECTS,
    catalog_jobs.describe_catalog: catalog_jobs_sql.LOADED_COLUMN_PROFILES,
    catalog_jobs.repair_genres: catalog_jobs_sql.REPAIRED_GENRES,
    catalog_jobs.repaired_platforms: catalog_jobs_sql.REPAIRED_PLATFORMS,
    catalog_jobs.genre_map_rebuild: catalog_jobs_sql.REBUILT_GENRE_MAP,
    catalog_jobs.compact_platforms: catalog_jobs_sql.COMPACTED_PLATFORMS,
    catalog_jobs.upsert_title_ratings: catalog_jobs_sql.UPSERTED_RATINGS,
    catalog_jobs.publish_analysis: catalog_jobs_sql.PUBLISHED_DATASETS,
    catalog_jobs.export_catalog_database: catalog_jobs_sql.EXPORT_CONTROL_FIGURES,
    catalog_jobs.load_dashboard_database: catalog_jobs_sql.DASHBOARD_AFTER_LOAD,
    feeds.feed_scored_titles: feeds_sql.FEED_SCORED_TITLES,
    feeds.feed_listed_titles: feeds_sql.FEED_LISTED_TITLES,
    feeds.feed_enrich: feeds_sql.FEED_ENRICH,
    feeds.feed_new_titles: feeds_sql.FEED_NEW_TITLES,
    feeds.feed_offers: feeds_sql.FEED_OFFERS,
    feeds.genre_explode_feed: feeds_sql.FEED_GENRE_ROWS,
    feeds.union_feed: feeds_sql.TITLES_WITH_FEED,
    feeds.unmapped_genre_tags: feeds_sql.UNMAPPED_GENRE_TAGS,
    feeds.feed_fanout_load: feeds_sql.FEED_ROWS_ADDED,
    feeds.link_feed_offers: feeds_sql.LINKED_FEED_OFFERS,
    reports.table_counts: reports_sql.TABLE_COUNTS,
    reports.catalog_integrity_audit: reports_sql.INTEGRITY_AUDIT,
    reports.kpi_overall: reports_sql.KPI_OVERALL,
    reports.kpi_by_type: reports_sql.KPI_BY_TYPE,
    reports.content_overview: reports_sql.CONTENT_OVERVIEW,
    reports.era_summary: reports_sql.ERA_SUMMARY,
    reports.yearly_trend: reports_sql.YEARLY_TREND,
    reports.cumulative_titles: reports_sql.CUMULATIVE_TITLES,
    reports.runtime_vs_rating: reports_sql.RUNTIME_VS_RATING,
    reports.certificate_breakdown: reports_sql.CERTIFICATE_BREAKDOWN,
    reports.rating_histogram: reports_sql.RATING_HISTOGRAM,
    reports.rating_drivers: reports_sql.RATING_DRIVERS,
    reports.genre_primary_counts: reports_sql.GENRE_PRIMARY_COUNTS,
    reports.genre_share: reports_sql.GENRE_SHARE,
    reports.genre_era_change: reports_sql.GENRE_ERA_CHANGE,
    reports.genre_unique_titles: reports_sql.GENRE_UNIQUE_TITLES,
    reports.genre_dominance: reports_sql.GENRE_DOMINANCE,
    reports.genre_slice: reports_sql.GENRE_SLICE,
    reports.genre_pairs: reports_sql.GENRE_PAIRS,
    reports.platform_summary: reports_sql.PLATFORM_SUMMARY,
    reports.platform_kpis: reports_sql.PLATFORM_KPIS,
    reports.platform_overlap: reports_sql.PLATFORM_OVERLAP,
    reports.platform_genre_mix: reports_sql.PLATFORM_GENRE_MIX,
    reports.title_ranks: reports_sql.TITLE_RANKS,
    reports.rank_in_genre: reports_sql.RANK_IN_GENRE,
    reports.top_title_per_genre: reports_sql.TOP_TITLE_PER_GENRE,
    reports.rating_percentile: reports_sql.RATING_PERCENTILE,
    reports.rolling_rating: reports_sql.ROLLING_RATING,
    reports.previous_title_delta: reports_sql.PREVIOUS_TITLE_DELTA,
    reports.hidden_gems: reports_sql.HIDDEN_GEMS,
    reports.executive_summary: reports_sql.EXECUTIVE_SUMMARY,
    reports.vw_genre_performance: reports_sql.VW_GENRE_PERFORMANCE,
    reports.vw_titles_enriched: reports_sql.VW_TITLES_ENRICHED,
    reports.vw_platform_kpis: reports_sql.VW_PLATFORM_KPIS,
    streams.stream_new_titles: streams_sql.NEW_TITLES,
    streams.stream_current_offers: streams_sql.CURRENT_OFFERS,
    streams.stream_daily_offers: streams_sql.DAILY_OFFERS,
    streams.stream_platform_kpis: streams_sql.STREAMED_PLATFORM_KPIS,
    streams.stream_offer_lookup_delay: streams_sql.LOOKUP_DELAYS,
}

# Expected sort order of each report. A leading minus means descending with nulls last.
SORT_ORDERS = {
    reports.genre_primary_counts: ["-cnt"],
    reports.genre_share: ["-title_count"],
    reports.genre_unique_titles: ["-unique_titles"],
    reports.genre_dominance: ["-avg_rating"],
    reports.genre_era_change: ["genre", "era"],
    reports.era_summary: ["era"],
    reports.cumulative_titles: ["year"],
    reports.runtime_vs_rating: ["-avg_rating"],
    reports.certificate_breakdown: ["-title_count"],
    reports.platform_summary: ["-titles"],
    reports.platform_kpis: ["-avg_weighted_score"],
    reports.title_ranks: ["overall_rank"],
    reports.rank_in_genre: ["genre", "rank_in_genre"],
    reports.top_title_per_genre: ["-vote_weighted_score"],
    reports.rating_percentile: ["content_type", "-imdb_rating"],
    reports.rolling_rating: ["year", "-imdb_rating"],
    reports.previous_title_delta: ["year"],
    reports.hidden_gems: ["votes", "imdb_id"],
}


@pytest.fixture(scope="module")
def results(request, spark, sample_dir, awkward_dir, empty_dir):
    """Run the selected cases concurrently in separate sessions, mapping each to its data directory and future."""
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}

    def run_query(query, tables):
        session = spark.newSession()
        with settings(session, CLUSTER_LIKE_CONF if tables == "awkward" else {}):
            return query(session, data_dirs[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["query"], case["tables"]): (
            data_dirs[case["tables"]],
            pool.submit(run_query, **case),
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results, query, tables):
    data_dir, future = results[query, tables]
    actual = future.result()
    expected = run_sql(SQL_BY_QUERY[query], data_dir)

    assert expected.num_rows > 0 or tables == "empty"
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)
    assert_sorted(actual.to_pylist(), SORT_ORDERS.get(query, []))


def assert_sorted(rows, sort_keys):
    sorted_rows = list(rows)
    for sort_key in reversed(sort_keys):
        column = sort_key.lstrip("-")
        sorted_rows.sort(
            key=lambda row: (row[column] is not None, row[column]),
            reverse=sort_key.startswith("-"),
        )
    assert rows == sorted_rows
