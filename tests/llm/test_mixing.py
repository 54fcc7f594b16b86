import random
from collections import Counter

import numpy as np
import pytest

from reelyard.llm import queries
from reelyard.llm.mixing import (
    PowerScaledTarget,
    fit_mixture,
    keyword_topic,
    sample_mixture,
)
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    build_rows_with_edge_cases,
)
from tests.support import get_physical_plan, read_rows, collect_rows, to_sorted_tuples

TARGETS = {
    "source": {"a": 5, "b": 3, None: 2},
    "lang": {"en": 0.6, "de": 0.4},
    "topic": {"x": 1, "y": 1},
}


@pytest.fixture(scope="module")
def corpus(spark):
    rng, n_docs = random.Random(0), 30_000
    sources = rng.choices(["a", "b", None], [6, 3, 1], k=n_docs)
    return create_documents_df(
        spark,
        [(n, "text") for n in range(n_docs)],
        source=sources,
        lang=[
            rng.choices(["en", "de"], [4 if source == "a" else 1, 1])[0]
            for source in sources
        ],
        topic=rng.choices(["x", "y"], [3, 2], k=n_docs),
        n_tokens=[rng.randrange(1, 100) for _ in sources],
    )


def expected_tokens(mixture, key: str) -> Counter:
    totals = Counter()
    for cell in collect_rows(mixture.cells):
        totals[cell[key]] += cell["tokens"] * cell["probability"]
    return totals


def test_probabilities_match_reference_raking_and_sample_meets_targets(corpus):
    mixture = fit_mixture(
        corpus, TARGETS, fraction=0.2, tokens="n_tokens", tolerance=1e-4
    )

    cells = collect_rows(mixture.cells)
    token_counts = np.zeros((3, 2, 2))
    cell_indices = [
        tuple(list(t).index(cell[f"key_{n}"]) for n, t in enumerate(TARGETS.values()))
        for cell in cells
    ]
    token_counts[tuple(zip(*cell_indices))] = [cell["tokens"] for cell in cells]
    raked = token_counts.copy()
    for axis, target in list(enumerate(TARGETS.values())) * 100:
        view = np.moveaxis(raked, axis, -1)
        proportions = np.array([*target.values()]) / sum(target.values())
        view *= 0.2 * token_counts.sum() * proportions / view.sum(axis=(0, 1))
    assert [cell["probability"] for cell in cells] == pytest.approx(
        [(raked / token_counts)[index] for index in cell_indices], rel=1e-3
    )

    sampled_rows = collect_rows(sample_mixture(corpus, mixture))
    assert_conflicting_columns_preserved(sampled_rows)
    for column, target in TARGETS.items():
        for value, weight in target.items():
            sampled_tokens = sum(
                row["n_tokens"] for row in sampled_rows if row[column] == value
            )
            assert sampled_tokens == pytest.approx(
                0.2 * token_counts.sum() * weight / sum(target.values()), rel=0.08
            )


def test_underrepresented_value_is_fully_sampled_and_unlisted_value_is_excluded(corpus):
    targets = {"source": {"a": 1, "b": 1, None: 8}, "topic": {"x": 1}}

    mixture = fit_mixture(corpus, targets, fraction=0.3, tokens="n_tokens")

    probabilities = {
        (cell["key_0"], cell["key_1"]): cell["probability"]
        for cell in collect_rows(mixture.cells)
    }
    assert (
        probabilities[None, "x"],
        probabilities[None, "y"],
        probabilities["a", "y"],
    ) == (1, 0, 0)
    tokens_by_source = expected_tokens(mixture, "key_0")
    assert tokens_by_source["a"] == pytest.approx(tokens_by_source["b"])
    assert tokens_by_source.total() == pytest.approx(
        0.3 * sum(cell["tokens"] for cell in collect_rows(mixture.cells))
    )


def test_targets_are_met_when_some_cells_are_fully_sampled(corpus):
    mixture = fit_mixture(
        corpus,
        {"topic": PowerScaledTarget(0), "lang": PowerScaledTarget(0)},
        fraction=0.6,
        tokens="n_tokens",
    )

    assert max(cell["probability"] for cell in collect_rows(mixture.cells)) == 1
    for key in ("key_0", "key_1"):
        first, second = expected_tokens(mixture, key).values()
        assert first == pytest.approx(second, rel=0.005)


def test_conflicting_targets_emit_warning(spark):
    docs_df = create_documents_df(
        spark, [(1, "a b"), (2, "c d")], source=["a", "b"], lang=["en", "de"]
    )

    with pytest.warns(UserWarning, match="cannot all be met"):
        mixture = fit_mixture(
            docs_df,
            {"source": {"a": 1, "b": 1}, "lang": {"en": 3, "de": 1}},
            0.5,
            max_sweeps=3,
        )

    assert to_sorted_tuples(mixture.cells, "probability") == [(0.5,), (0.5,)]


def test_edge_case_sampling_is_independent_of_partitioning(spark, without_broadcasts):
    rows = build_rows_with_edge_cases(["some words here"] * 60 + ["word " * 200_000])
    docs_df = create_documents_df(
        spark,
        rows,
        source=[["a", None][n % 2] for n in range(len(rows))],
        lang=[None] * len(rows),
    )

    assert sample_mixture(
        docs_df, fit_mixture(docs_df, {"source": PowerScaledTarget(0.5)}, fraction=1)
    ).count() == len(rows)
    samples = [
        to_sorted_tuples(
            queries.sample_training_mixture(df), "doc_id", "sample_probability"
        )
        for df in (docs_df, docs_df.repartition(5))
    ]
    assert samples[0] == samples[1] != []


def test_empty_input_returns_no_rows(spark):
    assert (
        queries.sample_training_mixture(
            create_documents_df(spark, [], source=[], lang=[])
        ).count()
        == 0
    )


def test_keyword_topic_returns_first_matching_topic(spark):
    docs_df = create_documents_df(
        spark,
        enumerate(["MIT LICENSE, see http", "write to a@example.org", "plain", None]),
    )

    topics = [row[0] for row in docs_df.select(keyword_topic("text")).collect()]
    assert topics == ["legal", "contact", "general", "general"]


def test_query_samples_half_of_words_without_python_udfs(spark, large_dir):
    def count_words_by_language(rows: list[dict]) -> Counter:
        return sum(
            (Counter({row["lang"]: len(row["text"].split())}) for row in rows),
            Counter(),
        )

    sample_df = queries.source_mixture(spark, large_dir)

    input_counts = count_words_by_language(read_rows(large_dir, "documents"))
    sample_counts = count_words_by_language(collect_rows(sample_df))
    weights = {lang: n_words**0.7 for lang, n_words in input_counts.items()}
    for lang, weight in weights.items():
        assert sample_counts[lang] == pytest.approx(
            input_counts.total() / 2 * weight / sum(weights.values()), rel=0.08
        )
    assert "Python" not in get_physical_plan(sample_df)
