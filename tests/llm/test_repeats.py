"""Test byte-level and word-level passage deduplication against brute-force sliding-window counts."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from reelyard.llm import queries, queries_sql
from reelyard.llm.arrays import word_hashes
from reelyard.llm.recompression import Level, remove_repeated_words
from reelyard.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_words,
    generate_repetitive_texts,
    build_rows_with_edge_cases,
)
from tests.support import (
    assert_same_rows,
    executed_plans,
    read_rows,
    collect_rows,
    run_sql,
)


def removed_spans(sequences: list, window: int) -> dict:
    counts = Counter(
        sequence[i : i + window]
        for sequence in sequences
        for i in range(len(sequence) - window + 1)
    )
    spans_by_sequence = {}
    for sequence in sequences:
        spans = spans_by_sequence[sequence] = []
        for i in range(len(sequence) - window + 1):
            if counts[sequence[i : i + window]] > 1:
                start = spans.pop()["start"] if spans and spans[-1]["end"] >= i else i
                spans.append({"start": start, "end": i + window})
    return spans_by_sequence


def get_segments_outside_spans(sequence, spans: list[dict]) -> list:
    boundaries = [
        0,
        *(boundary for span in spans for boundary in span.values()),
        len(sequence),
    ]
    return [
        sequence[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    ]


def as_bytes(text: str | None) -> bytes:
    return (text or "").encode()


def as_words(text: str | None) -> tuple:
    return tuple(as_bytes(text).split())


@pytest.mark.parametrize(
    ("window", "scale", "symbols_per_task"),
    [(400, 60, 8_000), (24, 9, 10**6), (101, 20, 2_000)],
)
def test_remove_repeated_bytes_matches_brute_force(
    spark, without_broadcasts, window, scale, symbols_per_task
):
    rows = build_rows_with_edge_cases(
        generate_repetitive_texts(seed=window, scale=scale)
    )
    expected = removed_spans([as_bytes(text) for _, text in rows], window)

    result_rows = collect_rows(
        remove_repeated_bytes(
            create_documents_df(spark, rows), window, symbols_per_task
        )
    )

    assert Counter((row["doc_id"], row["text"]) for row in result_rows) == Counter(rows)
    assert_conflicting_columns_preserved(result_rows)
    for row in result_rows:
        data = as_bytes(row["text"])
        assert row["removed_spans"] == expected[data]
        assert row["kept_bytes"] == b"".join(
            get_segments_outside_spans(data, expected[data])
        )
        assert row["kept_text"] == row["kept_bytes"].decode(errors="replace")


def test_suffix_pointer_joins_do_not_shuffle(spark, without_broadcasts):
    rows = build_rows_with_edge_cases(generate_repetitive_texts(seed=2, scale=9))
    expected = removed_spans([as_bytes(text) for _, text in rows], 40)

    with executed_plans(spark) as plans:
        result_rows = collect_rows(
            remove_repeated_bytes(create_documents_df(spark, rows), window=40)
        )

    assert Counter((row["doc_id"], row["text"]) for row in result_rows) == Counter(rows)
    assert all(
        row["removed_spans"] == expected[as_bytes(row["text"])] for row in result_rows
    )
    pointer_join_plans = [
        nodes
        for nodes in plans
        if any(re.match(r"\w+Join.*_start#", node) for node in nodes)
    ]
    assert len(pointer_join_plans) == 3 and not any(
        "Exchange" in node for nodes in pointer_join_plans for node in nodes
    )
    assert not spark.catalog.listTables(pattern="reelyard_scratch_*")
    assert spark.conf.get("spark.sql.requireAllClusterKeysForCoPartition") == "true"


@pytest.mark.parametrize(
    ("window", "scale", "symbols_per_task"),
    [(35, 60, 1_000), (1, 9, 10**6), (12, 20, 10**6)],
)
def test_remove_repeated_words_matches_brute_force(
    spark, without_broadcasts, window, scale, symbols_per_task
):
    texts = generate_repetitive_texts(seed=window, scale=scale)
    rows = build_rows_with_edge_cases([*texts, "\n " + texts[3].replace(" ", " \n\t")])
    expected = removed_spans([as_words(text) for _, text in rows], window)

    result_rows = collect_rows(
        remove_repeated_words(
            create_documents_df(spark, rows), window, symbols_per_task
        )
    )

    assert Counter((row["doc_id"], row["text"]) for row in result_rows) == Counter(rows)
    assert_conflicting_columns_preserved(result_rows)
    for row in result_rows:
        words = as_words(row["text"])
        assert row["removed_spans"] == expected[words]
        leading_whitespace, *words_with_whitespace = re.split(
            rb"(?<!\S)(?=\S)", as_bytes(row["text"])
        )
        assert row["kept_text"].encode() == leading_whitespace + b"".join(
            sum(get_segments_outside_spans(words_with_whitespace, expected[words]), [])
        )


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(create_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_removes_duplicate_passage_at_end_of_long_text(spark, remove):
    rng = random.Random(1)
    filler = " ".join(generate_words(rng, 400_000)) + " "
    passage = " ".join(generate_words(rng, 80))

    result_df = remove(
        create_documents_df(spark, [(1, filler + passage), (2, passage)])
    )

    matches_expected = {
        row["doc_id"]: row["kept_text"] == filler * (2 - row["doc_id"])
        for row in collect_rows(result_df)
    }
    assert matches_expected == {1: True, 2: True}


@pytest.mark.parametrize("vocabulary", [2, 5_000])
def test_passage_interior_symbols_are_independent_of_context(vocabulary):
    rng = random.Random(vocabulary)
    passage = generate_words(rng, 300, vocabulary)

    def get_interior_symbols(prefix_length: int) -> list[int]:
        text = " ".join(
            generate_words(rng, prefix_length, vocabulary)
            + passage
            + generate_words(rng, 9, vocabulary)
        )
        level = Level.of_words(word_hashes(pa.array([text])))
        for _ in range(5):
            level = level.recompressed()
        return level.names[slice(*level.interior(prefix_length, len(passage)))].tolist()

    first, *others = map(get_interior_symbols, range(20))
    assert 0 < len(first) < len(passage) / 3 and all(
        symbols == first for symbols in others
    )


def test_word_hashes_are_consistent_and_do_not_collide():
    texts = [
        *EDGE_CASE_TEXTS,
        "a a\x00 a\x00\x00 abcdefgh abcdefghi abcdefghj abcdefgh12345678 12345678abcdefgh",
        "one",
        "a",
    ]
    words = [word for text in texts for word in as_words(text)]

    hashes = word_hashes(pa.array(texts))

    assert hashes.lengths.tolist() == [len(as_words(text)) for text in texts]
    assert (
        len(set(zip(words, hashes.values.tolist())))
        == len(set(words))
        == len(np.unique(hashes.values))
    )


def test_repeated_bytes_query_matches_brute_force(spark, sample_dir):
    docs = read_rows(sample_dir, "documents")
    spans = removed_spans([memoryview(as_bytes(doc["text"])) for doc in docs], 400)

    def build_expected_row(doc_id: int, data: bytes) -> dict:
        kept_bytes = b"".join(get_segments_outside_spans(data, spans[data]))
        counts = {
            "n_bytes": len(data),
            "n_removed": len(data) - len(kept_bytes),
            "n_spans": len(spans[data]),
        }
        return {
            "doc_id": doc_id,
            **counts,
            "kept_sha256": hashlib.sha256(kept_bytes).hexdigest(),
        }

    expected = [
        build_expected_row(doc["doc_id"], as_bytes(doc["text"])) for doc in docs
    ]
    assert_same_rows(queries.repeated_bytes(spark, sample_dir), expected)


def test_repeated_words_query_matches_reference_sql(spark, sample_dir):
    table = pa.Table.from_pylist(read_rows(sample_dir, "documents"))
    expected = run_sql(queries_sql.REPEATED_WORDS, sample_dir, documents=table)

    assert_same_rows(queries.repeated_words(spark, sample_dir), expected)
