"""Tests that JSON validation is independent of session config. Bodies are synthetic, many intentionally malformed."""

import pytest

from reelyard.transforms import lookups
from tests.support import settings, table, to_sorted_tuples


@pytest.fixture(autouse=True, params=["false", "true"])
def duplicate_keys_setting(spark, request):
    with settings(spark, {"spark.sql.variant.allowDuplicateKeys": request.param}):
        yield


def test_first_hit_requires_valid_json_and_integer_id(spark):
    expected_ids = {
        '{"results": [{"id": 1}]}\n': 1,
        '{"page": 1, "page": 1, "results": [{"id": 2}, 7]}': 2,
        '{"results": [], "results": [{"id": 1, "id": 3}]}': 3,
        '{"results": [{"id": 1}]}, "x": 1': None,
        '{"results": [{"id": 1}]}, 1]': None,
        '{"results": [{"id": 1}]}}': None,
        '{"a": 1, "a": 1, "results": [{"id": 1}]}]': None,
        "{'results': [{'id': 1}]}": None,
        '{"a": NaN, "results": [{"id": 1}]}': None,
        '{"results": [{"id": "1"}]}': None,
        '{"a": 1, "a": 1, "results": [{"id": 1.5}]}': None,
        '[{"results": [{"id": 1}]}]': None,
        "": None,
    }
    responses = table(
        spark,
        "search_responses",
        [{"title": body, "status": 200, "body": body} for body in expected_ids],
    )

    assert (
        dict(to_sorted_tuples(lookups.search_first_hits(responses), "title", "tmdb_id"))
        == expected_ids
    )


def test_provider_offers_parses_only_integer_ids_and_tolerates_duplicate_keys(spark):
    entries = '[{"provider_id": 8.7}, 5, {"provider_id": "8", "provider_name": "Texty"}, {"provider_id": 11}]'
    bodies = [
        f'{{"results": {{{duplicate}"IN": {{"free": 1, "rent": {entries}}}}}}}'
        for duplicate in ("", '"IN": {}, ')
    ]
    rows = [
        {"tmdb_id": tmdb_id, "status": 200, "body": body}
        for tmdb_id, body in enumerate(bodies)
    ]

    offers = lookups.provider_offers(table(spark, "provider_responses", rows))

    expected = [
        (tmdb_id, *offer)
        for tmdb_id in (0, 1)
        for offer in (("MUBI", 11), ("Texty", None))
    ]
    assert to_sorted_tuples(offers, "tmdb_id", "platform", "provider_id") == expected
