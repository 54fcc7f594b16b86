import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from reelyard.llm import jaccard_join, queries
from reelyard.llm.jaccard_join import drop_near_duplicates, jaccard_components
from reelyard.llm.jaccard_tiles import TileMember, candidate_pairs
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    apply_random_edits,
    generate_words,
    build_rows_with_edge_cases,
)
from tests.support import assert_same_rows, read_rows, collect_rows


def brute_force_jaccard_components(
    rows: list[tuple], shingle_words: int, threshold_percent: int
) -> list[dict]:
    def build_shingles(text: str | None) -> set:
        words = tuple((text or "").encode().lower().split())
        return {
            words[pos : pos + shingle_words]
            for pos in range(max(len(words) - shingle_words + 1, bool(words)))
        }

    shingle_sets = [build_shingles(text) for _, text in rows]
    components = [{n} for n in range(len(rows))]
    link_counts = Counter()
    for a, b in combinations(range(len(rows)), 2):
        min_size, max_size = sorted([len(shingle_sets[a]), len(shingle_sets[b])])
        if min_size and 100 * min_size >= threshold_percent * max_size:
            overlap = len(shingle_sets[a] & shingle_sets[b])
            if 100 * overlap >= threshold_percent * (min_size + max_size - overlap):
                link_counts.update([a, b])
                for member in (merged := components[a] | components[b]):
                    components[member] = merged

    def get_min_doc_id(component: set) -> int | None:
        return min(
            (rows[n][0] for n in component if rows[n][0] is not None), default=None
        )

    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingle_sets[n]),
            "component_id": get_min_doc_id(components[n]),
            "n_links": link_counts[n],
        }
        for n, (doc_id, _) in enumerate(rows)
    ]


def generate_similar_texts(seed: int) -> list[str]:
    """Generate near-duplicate clusters spanning the thresholds, a long chain of overlapping texts, and short texts."""
    rng = random.Random(seed)
    texts = [generate_words(rng, rng.randrange(1, 150)) for _ in range(30)]
    for cluster_size, n_words in ((70, 200), (10, 60), (3, 400), (5, 25)):
        base = generate_words(rng, n_words)
        texts += [
            apply_random_edits(rng, base, rng.randrange(7)) for _ in range(cluster_size)
        ]
    chain = generate_words(rng, 400)
    texts += [chain[start : start + 100] for start in range(0, 300, 4)]
    texts += [
        generate_words(rng, rng.randrange(1, 40), vocabulary=2) for _ in range(40)
    ]
    rng.shuffle(texts)
    return [
        *map(" ".join, texts),
        "Two WORDS",
        "two\nwords ",
        "É b c",
        "é b c",
        "two words two",
    ]


@pytest.mark.parametrize(
    ("shingle_words", "percent", "count_links", "shingles_per_block"),
    [(3, 90, False, 1_500), (5, 80, True, 2_500), (1, 50, False, 600)],
)
def test_components_match_brute_force(
    spark, without_broadcasts, shingle_words, percent, count_links, shingles_per_block
):
    rows = build_rows_with_edge_cases(generate_similar_texts(seed=percent))
    columns = ["doc_id", "n_shingles", "component_id", *["n_links"] * count_links]

    docs_df = create_documents_df(spark, rows)
    components_df = jaccard_components(
        docs_df, shingle_words, percent / 100, 3, count_links, shingles_per_block
    )

    expected = [
        {name: row[name] for name in columns}
        for row in brute_force_jaccard_components(rows, shingle_words, percent)
    ]
    assert_same_rows(components_df.select(*columns), expected)
    assert_conflicting_columns_preserved(collect_rows(components_df))


def test_near_duplicates_query_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = brute_force_jaccard_components(
        [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")],
        3,
        90,
    )
    for row in expected:
        del row["n_links"]

    assert_same_rows(queries.near_duplicates(spark, sample_dir), expected)


def test_deduplication_keeps_one_row_per_component(spark):
    rng = random.Random(3)
    long_doc_words = generate_words(rng, 300_000)
    duplicate_text = " ".join(generate_words(rng, 50))
    rows = [
        (9, " ".join(long_doc_words)),
        (4, " ".join(apply_random_edits(rng, long_doc_words, 30))),
        (2, duplicate_text),
        (2, duplicate_text),
        (None, duplicate_text),
    ]

    deduplicated_rows = collect_rows(
        drop_near_duplicates(
            create_documents_df(spark, [*rows, (7, ""), (7, ""), (8, None)])
        )
    )

    assert sorted(row["doc_id"] for row in deduplicated_rows) == [2, 4, 7, 7, 8]
    assert_conflicting_columns_preserved(deduplicated_rows)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(create_documents_df(spark, [])).count() == 0


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(5)
    base = generate_words(rng, 300)
    rows = list(
        enumerate(" ".join(apply_random_edits(rng, base, 1)) for _ in range(600))
    )
    tile_row_count = spark.sparkContext.accumulator(0)
    original_link_tiles = jaccard_join.link_tiles

    def link_tiles_spy(threshold, orders, batches):
        return original_link_tiles(
            threshold,
            orders,
            (tile_row_count.add(len(batch)) or batch for batch in batches),
        )

    monkeypatch.setattr(jaccard_join, "link_tiles", link_tiles_spy)
    components_df = jaccard_components(
        create_documents_df(spark, rows), shingles_per_block=3_000
    )

    assert {
        row["component_id"]
        for row in collect_rows(components_df.select("component_id"))
    } == {0}
    # Comparing all pairs of the cluster's 60 blocks would replicate each document to 60 tiles.
    assert tile_row_count.value < 8 * len(rows)


def test_additional_token_orderings_prune_pairs_sharing_only_a_rare_token():
    rare_tokens = np.array([7])
    empty_tokens = np.array([], np.int64)
    shingle_sets = [
        np.append(rare_tokens, np.arange(100) + 1000 * n + 10) for n in range(30)
    ]
    members = [
        TileMember(0, 0, 0, 0, n, n, 1, rare_tokens, empty_tokens, shingles)
        for n, shingles in enumerate(shingle_sets)
    ]

    candidate_counts = [
        len(candidate_pairs(members, Fraction(4, 5), n_orderings)[0])
        for n_orderings in (1, 4)
    ]

    assert candidate_counts == [435, 0]
