"""Tests that validate models against held-out data, closed-form solutions or expected invariants."""

import math
from collections import Counter, defaultdict
from decimal import Decimal
from statistics import fmean

import numpy as np
import pytest

from reelyard.models import genres, platforms, ratings, segments
from reelyard.queries import models as queries
from reelyard.queries.reports_sql import CARRIED_TITLES
from reelyard.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    read_rows,
    collect_rows,
    run_sql,
    table,
    to_sorted_tuples,
)


def solve_ridge_regression(titles):
    rated_titles = [title for title in titles if (title.get("imdb_rating") or 0) > 0]
    factors = {"genre": "genre_primary", "era": "era", "type": "content_type"}
    levels_per_title = [
        {
            (factor, "Unknown" if title.get(column) is None else title[column])
            for factor, column in factors.items()
        }
        for title in rated_titles
    ]
    levels = sorted(set().union(*levels_per_title))
    design = np.array(
        [
            [level in title_levels for level in levels]
            for title_levels in levels_per_title
        ],
        dtype=float,
    )
    rating = np.array([float(title["imdb_rating"]) for title in rated_titles])
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(len(levels)),
        design.T @ (rating - rating.mean()),
    )
    return [
        {
            "factor": factor,
            "level": level,
            "title_count": int(indicator.sum()),
            "avg_rating": float(indicator @ rating / indicator.sum()),
            "adjusted_rating": float(rating.mean() + effect),
        }
        for (factor, level), indicator, effect in zip(levels, design.T, effects)
    ]


def test_adjusted_ratings_match_ridge_regression(spark, data_dir):
    assert_same_rows(
        queries.adjusted_ratings(spark, data_dir),
        solve_ridge_regression(read_rows(data_dir, "titles")),
    )


def test_adjusted_ratings_stay_exact_with_thousands_of_levels(spark):
    titles = [
        {
            "content_type": "ab"[n % 2],
            "genre_primary": f"g{n % 4_200}",
            "era": f"e{n % 11}",
        }
        | {"imdb_rating": Decimal(1 + n % 9)}
        for n in range(4_500)
    ]

    assert_same_rows(
        ratings.adjusted_ratings(table(spark, "titles", titles)),
        solve_ridge_regression(titles),
    )


@pytest.mark.parametrize("given", [["7"], ["7", "7", "7"], ["2", "9", "8"]])
def test_adjusted_ratings_with_constant_factors(spark, given):
    titles = [
        {
            "content_type": "movie",
            "genre_primary": "a=b" if index else "",
            "imdb_rating": Decimal(rating),
        }
        for index, rating in enumerate(given)
    ]

    assert_same_rows(
        ratings.adjusted_ratings(table(spark, "titles", titles)),
        solve_ridge_regression(titles),
    )


@pytest.mark.parametrize(
    ("folder", "allowed"), [("sample_dir", 0.95), ("large_dir", 0.88)]
)
def test_predicted_ratings_beat_mean_baseline_on_held_out_titles(
    spark, request, folder, allowed
):
    result = ratings.predict_rating(
        read_table(spark, request.getfixturevalue(folder), "titles")
    )
    labelled = [row for row in collect_rows(result.predictions) if row["labelled"]]
    held_out = [row for row in labelled if row["held_out"]]
    training_mean = fmean(row["imdb_rating"] for row in labelled if not row["held_out"])
    rmse = math.sqrt(
        fmean(
            (row["predicted_rating"] - float(row["imdb_rating"])) ** 2
            for row in held_out
        )
    )
    baseline_rmse = math.sqrt(
        fmean((training_mean - float(row["imdb_rating"])) ** 2 for row in held_out)
    )

    assert 0.15 <= len(held_out) / len(labelled) <= 0.25
    assert rmse <= allowed * baseline_rmse
    assert (result.score, result.baseline) == pytest.approx((rmse, baseline_rmse))


def test_every_edge_case_title_gets_a_predicted_rating_in_range(spark, awkward_dir):
    titles = {title["imdb_id"]: title for title in read_rows(awkward_dir, "titles")}

    predictions = collect_rows(queries.predict_rating(spark, awkward_dir))

    assert sorted(row["imdb_id"] for row in predictions) == sorted(titles)
    for row in predictions:
        rating = row["imdb_rating"]
        votes = titles[row["imdb_id"]]["votes"]
        assert row["labelled"] == ((rating or 0) > 0 and (rating, votes) != (7, 10_000))
        assert row["labelled"] or row["held_out"] is False
        assert 1 <= row["predicted_rating"] <= 10


def test_predicted_genres_beat_majority_class_baseline_on_held_out_titles(
    spark, sample_dir, rules
):
    result = genres.predict_genre(read_table(spark, sample_dir, "titles"), rules)
    labelled = [row for row in collect_rows(result.predictions) if row["label"]]
    held_out = [row for row in labelled if row["held_out"]]
    ((majority_label, _),) = Counter(
        row["label"] for row in labelled if not row["held_out"]
    ).most_common(1)
    accuracy = fmean(row["predicted_genre"] == row["label"] for row in held_out)
    baseline_accuracy = fmean(majority_label == row["label"] for row in held_out)

    assert 0.15 <= len(held_out) / len(labelled) <= 0.25
    assert accuracy >= baseline_accuracy + 0.3
    assert (result.score, result.baseline) == pytest.approx(
        (accuracy, baseline_accuracy)
    )


def test_identical_plots_get_the_same_predicted_genre(spark, awkward_dir):
    plots = {
        title["imdb_id"]: title["plot"]
        for title in read_rows(awkward_dir, "titles")
        if title["plot"]
    }

    predictions = collect_rows(queries.predict_genre(spark, awkward_dir))

    assert sorted(row["imdb_id"] for row in predictions) == sorted(plots)
    assert {row["predicted_genre"] for row in predictions} <= {
        row["label"] for row in predictions if row["label"]
    }
    assert len(
        {(plots[row["imdb_id"]], row["predicted_genre"]) for row in predictions}
    ) == len(set(plots.values()))


def test_predictions_are_null_without_labels(spark, rules):
    titles = table(
        spark,
        "titles",
        [{"imdb_id": "tt1", "plot": "A story", "genre_primary": "Twisty"}],
    )

    assert to_sorted_tuples(ratings.predict_rating(titles).predictions) == [
        ("tt1", None, False, False, None)
    ]
    assert to_sorted_tuples(genres.predict_genre(titles, rules).predictions) == [
        ("tt1", None, False, None)
    ]


def test_segments_are_compact_and_do_not_depend_on_partitioning(spark, sample_dir):
    titles = read_table(spark, sample_dir, "titles")
    rows = collect_rows(segments.title_segments(titles))
    points = np.array(
        [
            [row["imdb_rating"], row["votes"], row["year"], row["runtime_min"]]
            for row in rows
        ],
        float,
    )
    points[:, 1] = np.log10(points[:, 1] + 1)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([row["segment"] for row in rows])

    assert set(labels) == set(range(8))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(8)])
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.45 * (points**2).sum()
    assert_same_rows(segments.title_segments(titles.repartition(5)), rows)


@pytest.mark.parametrize("years", [[2000] * 3, [2000, 2000, 1990]])
def test_identical_points_share_a_segment(spark, years):
    base_title = {"imdb_rating": Decimal("7.1"), "votes": 10, "runtime_min": 90}
    titles = [base_title | {"year": year} for year in years] + [
        base_title,
        base_title | {"year": 2000, "votes": -1},
    ]

    assignments = to_sorted_tuples(
        segments.title_segments(table(spark, "titles", titles)), "year", "segment"
    )

    assert len(assignments) == len(years)
    assert (
        len(set(assignments))
        == len({segment for _, segment in assignments})
        == len(set(years))
    )


def evaluate_suggestions(spark, data_dir):
    """Validate suggestions and return the model result, its holdout hit rate and the popularity baseline's hit rate."""
    platforms_by_title = defaultdict(set)
    for pair in collect_rows(run_sql(CARRIED_TITLES, data_dir)):
        platforms_by_title[pair["imdb_id"]].add(pair["platform"])
    offers = read_table(spark, data_dir, "platforms")
    titles = read_table(spark, data_dir, "titles")
    result = platforms.suggest_platforms(offers, titles)
    rows = collect_rows(result.predictions)
    title_counts = Counter(
        name
        for row in rows
        for name in platforms_by_title[row["imdb_id"]] - {row["withheld"]}
    )
    ranked_platforms = sorted(
        title_counts, key=lambda name: (-title_counts[name], name)
    )

    assert sorted(row["imdb_id"] for row in rows) == sorted(platforms_by_title)
    hits = []
    for row in rows:
        title_platforms = platforms_by_title[row["imdb_id"]]
        candidates = [
            name
            for name in ranked_platforms
            if name not in title_platforms or name == row["withheld"]
        ]
        assert row["platform_count"] == len(title_platforms)
        assert row["withheld"] in (
            title_platforms if len(title_platforms) > 1 else [None]
        )
        assert (
            len(set(row["suggestions"]) & set(candidates))
            == len(row["suggestions"])
            == min(3, len(candidates))
        )
        if row["withheld"]:
            hits.append(
                (
                    row["withheld"] in row["suggestions"],
                    row["withheld"] in candidates[:3],
                )
            )
    return result, *map(fmean, zip(*hits))


def test_suggestions_beat_popularity_baseline_on_held_out_platforms(spark, large_dir):
    result, hit_rate, baseline_hit_rate = evaluate_suggestions(spark, large_dir)

    assert hit_rate >= baseline_hit_rate + 0.02
    assert (result.score, result.baseline) == pytest.approx(
        (hit_rate, baseline_hit_rate)
    )


def test_suggestions_are_valid_for_a_title_on_every_platform(
    spark, awkward_dir, as_on_a_cluster
):
    evaluate_suggestions(spark, awkward_dir)
