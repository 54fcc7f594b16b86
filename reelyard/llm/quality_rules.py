"""Document quality filtering with two fixed rules and a decision list learned from labelled documents."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelyard.functions.columns import with_pushdown_barrier
from reelyard.llm.columns import unwrap_rows, wrap_rows
from reelyard.llm.decision_list import DecisionList, learn_decision_list
from reelyard.llm.text_statistics import COUNTS, text_counts

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> DecisionList:
    """Learn rejection rules from ``labels``, where a ``quality`` of 0 marks a ``doc_id`` as bad.

    At most ``max_examples`` labelled documents, sampled by id hash, are broadcast and collected. Documents that fail
    the fixed rules are excluded, since the learned rules are never applied to them. Null labels are ignored. Multiple
    labels for one id are resolved by majority vote, with ties counted as good. Without bad examples the list is empty.
    """
    sample_key = F.xxhash64("doc_id")
    doc_labels = labels.dropna(subset=["doc_id", "quality"]).groupBy("doc_id")
    doc_labels = doc_labels.agg(
        (F.avg((F.col("quality") == 0).cast("int")) > 0.5).alias("is_bad")
    )
    sampled_labels = doc_labels.orderBy(sample_key).limit(max_examples)
    labelled = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    doc_stats = labelled.select(
        "doc_id", "is_bad", with_pushdown_barrier(text_counts("text")).alias("counts")
    )

    features = _features(F.col("counts"))
    examples = (
        doc_stats.filter(~_fails_fixed_rules(F.col("counts")))
        .orderBy(sample_key, "counts")
        .limit(max_examples)
    )
    matrix = np.array(
        examples.select("is_bad", *features.values()).collect(), float
    ).reshape(-1, 1 + len(features))
    return learn_decision_list(dict(zip(features, matrix.T[1:])), matrix[:, 0] == 1)


def evaluate_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add `text_statistics.COUNTS` and quality filter results to every document, in one scan and without a shuffle.

    * ``base_failed``: the document has fewer than 50 words, or more than half of them are in repeated word trigrams.
      This includes null and empty texts.
    * ``rejected_by``: the first learned rule that matches a document that passed the fixed rules, or null.
    * ``kept``: the document passed both the fixed and the learned rules.
    """
    counts = F.col("counts")
    base_failed = _fails_fixed_rules(counts)
    rejected_by = F.when(~base_failed, rules.first_match(_features(counts)))
    return unwrap_rows(
        wrap_rows(docs, counts=with_pushdown_barrier(text_counts("text"))),
        **{name: counts[name] for name in COUNTS},
        base_failed=base_failed,
        kept=~base_failed & rejected_by.isNull(),
        rejected_by=rejected_by,
    )


def _fails_fixed_rules(counts: Column) -> Column:
    return (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )


def _features(counts: Column) -> dict[str, Column]:
    """Build the feature columns that learned rules can set thresholds on."""

    def ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / F.greatest(counts[denominator], F.lit(1))

    return {
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "duplicate_line_share": ratio("n_dup_lines", "n_lines"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "n_words": counts["n_words"],
    }
