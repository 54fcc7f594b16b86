"""Tests for reports with no SQL equivalent, report options and query plans."""

import random
import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal

import pytest

from reelyard.cli import QUERIES
from reelyard.queries import lookups, lookups_sql, reports_sql
from reelyard.queries import reports as queries
from reelyard.reports import catalog, crawl, genres
from reelyard.sources.tables import read_table
from tests import brute_force
from tests.support import (
    build_arrow_table,
    assert_same_rows,
    timestamp_at,
    executed_plans,
    get_physical_plan,
    read_rows,
    collect_rows,
    run_sql,
    table,
    to_sorted_tuples,
    write_tables,
)
from tests.test_queries_match_sql import SQL_BY_QUERY


def test_platform_bundle_matches_greedy_set_cover(spark, data_dir):
    ids_by_platform = defaultdict(set)
    for offer in read_rows(data_dir, "platforms"):
        if (
            offer["monetization"] == "flatrate"
            and offer["platform"]
            and offer["imdb_id"]
        ):
            ids_by_platform[offer["platform"]].add(offer["imdb_id"])

    steps = to_sorted_tuples(queries.platform_bundle(spark, data_dir))

    assert [
        (platform, gain) for _, platform, gain, _, _ in steps
    ] == brute_force.greedy_set_cover(ids_by_platform)
    assert (steps[-1][0], *steps[-1][3:]) == (
        len(steps),
        len(set().union(*ids_by_platform.values())),
        100.0,
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "large_dir"])
def test_approx_vote_percentiles_are_within_rank_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    votes = defaultdict(list)
    for title in read_rows(data_dir, "titles"):
        for group in (
            (title["content_type"], None) if title["votes"] is not None else ()
        ):
            votes[group].append(title["votes"])

    percentiles = to_sorted_tuples(queries.approx_vote_cuts(spark, data_dir))

    assert {row[:2] for row in percentiles} == {
        (group, percent) for group in votes for percent in (33, 66, 99)
    }
    for group, percent, count, estimate in percentiles:
        sorted_votes = sorted(votes[group])
        assert count == len(sorted_votes) and estimate in sorted_votes
        assert (
            bisect_left(sorted_votes, estimate) <= (percent / 100 + 0.001) * count + 1
        )
        assert (
            bisect_right(sorted_votes, estimate) >= (percent / 100 - 0.001) * count - 1
        )


@pytest.mark.parametrize("folder", ["awkward_dir", "large_dir"])
def test_approx_platform_reach_is_within_five_percent(
    spark, as_on_a_cluster, request, folder
):
    data_dir = request.getfixturevalue(folder)
    ids_by_group = defaultdict(list)
    for offer in read_rows(data_dir, "raw_offers"):
        platform = (offer["platform"] or "").strip()
        if offer["imdb_id"] and platform not in ("", "Not Available"):
            for period in (f"{offer['fetched_at']:%Y-%m}", "all"):
                ids_by_group[platform, period].append(offer["imdb_id"])

    reach = to_sorted_tuples(lookups.approx_platform_reach(spark, data_dir))

    assert [row[:3] for row in reach] == sorted(
        (*key, len(imdb_ids)) for key, imdb_ids in ids_by_group.items()
    )
    for platform, period, _, estimate in reach:
        assert estimate == pytest.approx(
            len(set(ids_by_group[platform, period])), rel=0.05, abs=2
        )


def test_averages_round_half_up_from_exact_value(spark):
    ratings = ["1.0"] * 19 + ["1.1"]
    titles = table(
        spark,
        "titles",
        [
            {"content_type": "movie", "imdb_rating": Decimal(rating)}
            for rating in ratings
        ],
    )

    assert to_sorted_tuples(catalog.kpi_overall(titles), "avg_rating") == [(1.01,)]


def test_sample_title_selection_ignores_case_and_accents(spark):
    names = ["von", "Été", "Zebra", "Zébra", "ZEBRA"]
    titles = table(spark, "titles", [{"era": "2000s", "title": name} for name in names])

    assert to_sorted_tuples(catalog.era_summary(titles), "sample_title") == [("Zébra",)]


def test_genre_era_change_supports_chronological_order(spark):
    ratings = {"2020s": "6.0", "Pre-1990": "8.0", "1990s": "7.5"}
    rows = [
        {"genre_primary": "Drama", "era": era, "imdb_rating": Decimal(rating)}
        for era, rating in ratings.items()
    ]

    changes = collect_rows(
        genres.genre_era_change(table(spark, "titles", rows), chronological=True)
    )

    assert [row["era"] for row in changes] == ["Pre-1990", "1990s", "2020s"]
    assert [row["era_rating_change"] for row in changes] == [None, -0.5, -1.5]


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if query not in SQL_BY_QUERY]
)
def test_queries_without_reference_sql_return_no_rows_for_empty_tables(
    spark, empty_dir, name
):
    assert collect_rows(QUERIES[name](spark, empty_dir)) == []


@pytest.mark.parametrize(
    "name",
    [
        "title_ranks",
        "rating_percentile",
        "rolling_rating",
        "previous_title_delta",
        "vw_titles_enriched",
    ],
)
def test_ranking_plans_avoid_python_udfs_cross_joins_and_wide_columns(
    spark, sample_dir, name
):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))

    assert not re.search("Python|InArrow|CartesianProduct|NestedLoop", plan)
    assert "boundaries#" not in plan
    assert "plot#" not in plan


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    assert "GreaterThanOrEqual(imdb_rating,8.5)" in get_physical_plan(
        queries.hidden_gems(spark, sample_dir)
    )
    assert "EqualTo(status,200)" in get_physical_plan(
        lookups.provider_offers(spark, sample_dir)
    )
    assert "plot#" not in get_physical_plan(
        QUERIES["title_features"](spark, sample_dir)
    )


def test_enriched_view_limits_scans_and_shuffles_titles_once(spark, sample_dir):
    nodes = get_plan_nodes(queries.vw_titles_enriched(spark, sample_dir))

    assert sum(node.startswith("Scan parquet") for node in nodes) <= 8
    assert (
        sum(node.startswith("Exchange") and "certificate#" in node for node in nodes)
        == 1
    )


def test_title_ranks_computes_quartiles_once_with_skewed_and_null_keys(
    spark, as_on_a_cluster, tmp_path
):
    content_types = ["movie", "tv_show", None]
    scores = [Decimal("7.5"), Decimal("7.5"), Decimal("0.001"), None]
    titles = [
        {
            "imdb_id": f"tt{i}",
            "content_type": content_types[i % 3],
            "vote_weighted_score": scores[i % 4],
        }
        for i in range(60)
    ]
    data_dir = write_tables(tmp_path, files=3, titles=titles + titles[:7])

    with executed_plans(spark) as plans:
        ranks = collect_rows(queries.title_ranks(spark, data_dir))

    assert_same_rows(ranks, run_sql(reports_sql.TITLE_RANKS, data_dir))
    assert sum("row_number()" in node for nodes in plans for node in nodes) == 1


def test_rolling_averages_share_one_scan_for_range_boundary_rows(spark, sample_dir):
    with executed_plans(spark) as plans:
        collect_rows(queries.rolling_rating(spark, sample_dir))

    assert (
        sum(
            node.startswith("FileScan") and "title#" in node
            for nodes in plans
            for node in nodes
        )
        == 2
    )


def test_top_title_per_genre_sorts_without_a_join(spark, as_on_a_cluster, awkward_dir):
    assert "Join" not in get_physical_plan(
        queries.top_title_per_genre(spark, awkward_dir)
    )


def get_plan_nodes(df) -> list[str]:
    formatted_plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        node.split("\n\n")[0] for node in re.split(r"\n\(\d+\) ", formatted_plan)[1:]
    ]


def test_fetch_health_tracks_hot_key_requests_across_minutes_and_days(spark, empty_dir):
    rng = random.Random(4)
    times = [
        timestamp_at(
            days=rng.randrange(40), seconds=rng.choice([rng.randrange(150), 86_399])
        )
        for _ in range(900)
    ]
    statuses = rng.choices([200, 429, 503, None], k=len(times))
    urls = rng.choices("ab", weights=[9, 1], k=len(times))
    rows = [
        dict(zip(["url", "fetched_at", "status"], row))
        for row in zip(urls, times, statuses)
    ]
    empty_responses = [
        table(spark, name, []) for name in ("search_responses", "provider_responses")
    ]

    health = crawl.fetch_health(table(spark, "site_pages", rows), *empty_responses)

    assert_same_rows(
        health,
        run_sql(
            lookups_sql.FETCH_HEALTH,
            empty_dir,
            site_pages=build_arrow_table("site_pages", rows),
        ),
    )
