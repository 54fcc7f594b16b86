import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from reelyard.llm import queries
from reelyard.llm.character_models import probabilities
from reelyard.llm.language_id import fit_language_models, identify_languages
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    build_rows_with_edge_cases,
)
from tests.support import read_rows, collect_rows, to_sorted_tuples

# Syllables for generating text in synthetic languages.
SYLLABLES = {
    "kala": ["ka", "la", "mi", "tö", "su"],
    "ston": ["st", "on", "ker", "mi", "al"],
    "other": ["ak", "ot", "ru"],
}


def generate_text(language: str, rng: random.Random, n_words: int = 30) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randrange(1, 4)))
        for _ in range(n_words)
    )


def create_training_df(spark, n_docs: int):
    rng = random.Random(n_docs)
    languages = [["kala", "ston"][n % 2] for n in range(n_docs)]
    return create_documents_df(
        spark,
        [(n, generate_text(language, rng)) for n, language in enumerate(languages)],
        lang=languages,
    )


def extract_ngrams(text: str, order: int) -> list[str]:
    padded = " " * (order - 1) + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [padded[i : i + order] for i in range(len(padded) - order + 1)]


def reference_cross_entropy(training_texts: list[str], text: str, order: int) -> float:
    counts = {
        order: Counter(
            ngram
            for training_text in training_texts
            for ngram in extract_ngrams(training_text, order)
        )
    }
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])

    def probability(ngram: str) -> float:
        if not ngram:
            return 2**-16
        ngram_counts = counts[len(ngram)]
        n1, n2 = (sum(count == n for count in ngram_counts.values()) for n in (1, 2))
        discount = (n1 + 1) / (n1 + 2 * n2 + 2)
        successor_counts = [
            count for other, count in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return probability(ngram[1:])
        return (
            max(ngram_counts[ngram] - discount, 0)
            + discount * len(successor_counts) * probability(ngram[1:])
        ) / sum(successor_counts)

    return np.mean(
        [-math.log2(probability(ngram)) for ngram in extract_ngrams(text, order)]
    )


@pytest.mark.parametrize("order", [1, 4])
def test_cross_entropy_matches_reference_kneser_ney(spark, order):
    training_df = create_training_df(spark, 8)
    texts = ["Kala, mitö!", " ston 12 keral", "zzz ka", "k"]

    predictions = collect_rows(
        identify_languages(
            create_documents_df(spark, enumerate(texts)),
            fit_language_models(training_df, order),
        )
    )

    training_rows = to_sorted_tuples(training_df, "lang", "text")
    for row in predictions:
        texts = {
            lang: [text for label, text in training_rows if label == lang]
            for lang in ("kala", "ston")
        }
        cross_entropies = {
            lang: reference_cross_entropy(texts[lang], row["text"], order)
            for lang in texts
        }
        assert row["lang_pred"] == min(cross_entropies, key=cross_entropies.get)
        assert row["bits_per_char"] == pytest.approx(
            min(cross_entropies.values()), rel=1e-5
        )


def test_pruned_model_respects_max_grams_and_stays_normalized(spark):
    fitted = fit_language_models(create_training_df(spark, 20), order=3, max_grams=90)

    assert (
        30
        < sum(
            len(order.shares.hashes)
            for model in fitted.models.values()
            for order in model
        )
        <= 90
    )
    for context in ("ka", "a ", "??"):
        ngrams = np.array(
            [[*map(ord, context), code_point] for code_point in range(2**16)], np.uint32
        )
        assert probabilities(fitted.models["kala"], ngrams).sum() == pytest.approx(
            1, rel=1e-5
        )


def test_rejection_is_calibrated_and_detects_unknown_language(spark):
    rng = random.Random(7)
    languages = [*SYLLABLES] * 400
    docs_df = create_documents_df(
        spark,
        [(0, generate_text(language, rng)) for language in languages],
        lang=languages,
    )

    fitted = fit_language_models(
        create_training_df(spark, 4_000), false_rejection_rate=0.1
    )

    outcome_counts = Counter(
        to_sorted_tuples(identify_languages(docs_df, fitted), "lang", "is_rejected")
    )
    assert outcome_counts["other", True] == 400
    assert (
        0.03
        < (outcome_counts["kala", True] + outcome_counts["ston", True]) / 800
        < 0.16
    )


def test_edge_cases_are_labeled_with_trained_language_or_undetermined(spark):
    rows = build_rows_with_edge_cases(
        [generate_text("kala", random.Random(0), 500_000), "́", "🙂"]
    )
    docs_df = create_documents_df(
        spark,
        rows,
        lang=[
            ["kala", None, "mute"][min(n, 2) if n < 3 else 1] for n in range(len(rows))
        ],
    )

    predictions = collect_rows(
        identify_languages(docs_df, fit_language_models(docs_df))
    )

    assert len(predictions) == len(rows)
    assert_conflicting_columns_preserved(predictions)
    for row in predictions:
        has_letter = any(character.isalpha() for character in row["text"] or "")
        assert (row["lang_pred"], row["score"]) == (
            ("kala", 1) if has_letter else ("und", 0)
        )


def test_language_is_undetermined_without_training_data(spark):
    fitted = fit_language_models(create_documents_df(spark, [], lang=[]))

    assert to_sorted_tuples(
        identify_languages(create_documents_df(spark, [(1, "words")]), fitted),
        "lang_pred",
        "score",
    ) == [("und", 0)]
    assert identify_languages(create_documents_df(spark, []), fitted).count() == 0


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")}

    predictions = collect_rows(queries.languages(spark, sample_dir))

    assert len(predictions) == len(labels)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1)
        for row in predictions
    )
    assert all(0 <= row["score"] <= 1 for row in predictions)
    assert (
        np.mean(
            [
                row["lang_pred"] == labels[row["doc_id"]]
                for row in predictions
                if row["held_out"]
            ]
        )
        > 0.98
    )
