import random
import re
from collections import Counter

import numpy as np

from reelyard.llm import queries
from reelyard.llm.decision_list import (
    DecisionList,
    Rule,
    Threshold,
    learn_decision_list,
)
from reelyard.llm.quality_rules import evaluate_quality, learn_quality_rules
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_words,
    generate_repetitive_texts,
    build_rows_with_edge_cases,
)
from tests.support import get_physical_plan, read_rows, collect_rows, to_sorted_tuples

LABELS_SCHEMA = "doc_id bigint, quality int"


def reference_counts(text: str | None) -> dict:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


def test_counts_match_python_reference(spark):
    rng = random.Random(0)
    repeated_passage = generate_words(rng, 25)
    texts = [
        *generate_repetitive_texts(seed=0),
        "a a a",
        "a a a a",
        "x\n\nx\n \n \nx \nx\r\nx",
        "spam and eggs\n" * 60_000,
    ]
    texts += [
        " ".join(words)
        for words in (
            generate_words(rng, 49),
            generate_words(rng, 50),
            repeated_passage + generate_words(rng, 50) + repeated_passage,
        )
    ]
    rows = build_rows_with_edge_cases(
        [*texts, " ".join(generate_words(rng, 150_000, vocabulary=60))]
    )

    result_rows = collect_rows(
        evaluate_quality(create_documents_df(spark, rows), DecisionList())
    )

    assert len(result_rows) == len(rows)
    assert_conflicting_columns_preserved(result_rows)
    for row in result_rows:
        expected = reference_counts(row["text"])
        assert {name: row[name] for name in expected} == expected
        assert row["kept"] is not row["base_failed"]


def test_query_matches_reference_without_python_udfs_or_shuffle(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}

    result_df = queries.quality_verdicts(spark, sample_dir)

    assert (
        all(
            reference_counts(texts.pop(row["doc_id"])).items() <= row.items()
            for row in collect_rows(result_df)
        )
        and not texts
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))


def test_learned_rules_generalize_to_held_out_documents(spark, large_dir):
    docs_df, labels_df = (
        queries.read_corpus_table(spark, large_dir, name)
        for name in ("documents", "labels")
    )

    rules = learn_quality_rules(
        docs_df, labels_df.filter("doc_id % 2 = 0"), max_examples=1_500
    )

    held_out_df = evaluate_quality(
        docs_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id"), rules
    ).filter("NOT base_failed")
    confusion_matrix = Counter(to_sorted_tuples(held_out_df, "quality", "kept"))
    assert confusion_matrix[1, False] < 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.05 * confusion_matrix[0, False]
    assert 1 <= len(rules.rules) <= 5


def test_recovers_true_rules_despite_label_noise():
    rng = np.random.default_rng(0)
    features = {name: rng.random(6_000) for name in "abcd"}
    true_labels = (features["a"] > 0.7) & (features["b"] <= 0.4) | (features["c"] > 0.9)

    decision_list = learn_decision_list(
        features, true_labels ^ (rng.random(6_000) < 0.03)
    )

    top_rule_thresholds = [rule.thresholds for rule in decision_list.rules[:2]]
    conditions = {
        frozenset((t.feature, t.is_above, round(t.value, 1)) for t in thresholds)
        for thresholds in top_rule_thresholds
    }
    assert conditions == {
        frozenset({("a", True, 0.7), ("b", False, 0.4)}),
        frozenset({("c", True, 0.9)}),
    }


def test_rejected_by_reports_first_matching_rule(spark):
    rules = [Rule((Threshold("n_words", True, limit),), 1, 1.0) for limit in (90, 60)]
    docs_df = create_documents_df(
        spark,
        [(n, " ".join(generate_words(random.Random(n), n))) for n in (55, 70, 100)],
    )

    result_df = evaluate_quality(docs_df, DecisionList(tuple(rules)))

    assert to_sorted_tuples(result_df, "doc_id", "rejected_by") == [
        (55, None),
        (70, "n_words > 60"),
        (100, "n_words > 90"),
    ]


def test_learns_no_rules_without_usable_training_data(spark):
    docs_df = create_documents_df(spark, build_rows_with_edge_cases(["word"]))
    empty_df = create_documents_df(spark, [])
    unusable_labels_df = spark.createDataFrame(
        [(None, 0), (0, None), (-7, 0), (-7, 1), (999, 0)], LABELS_SCHEMA
    )

    assert learn_quality_rules(docs_df, unusable_labels_df) == DecisionList()
    assert (
        learn_quality_rules(empty_df, spark.createDataFrame([], LABELS_SCHEMA))
        == DecisionList()
    )
    assert evaluate_quality(empty_df, DecisionList()).count() == 0
