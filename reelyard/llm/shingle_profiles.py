"""Build each document's set of word shingles, ordered by corpus-wide document frequency.

There is roughly one shingle per word, so one Spark row per shingle would take several times the space of the text.
Instead, the corpus is partitioned and the shingle hash range is sharded. Each partition counts its shingles locally
and sends one packed row to each shard. The shard sums the counts and returns one frequency byte per shingle.
"""

import math
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.llm.arrays import (
    RaggedArray,
    SliceHashes,
    as_binary,
    lengths_to_bounds,
    bytes_of,
    changes,
    hash_columns,
    concat_ranges,
    word_hashes,
)
from reelyard.llm.corpus import (
    DOC_KEY,
    doc_key_columns,
    group_by_partition,
    hash_partition_id,
    get_partition_count,
    total_text_bytes,
    cap_duplicate_rows,
)

# A 128-bit digest of a document's set of shingles.
SET_DIGEST = ["set_high", "set_low"]

_PROFILES_SCHEMA = """doc bigint, tag int, doc_id bigint, set_high bigint, set_low bigint, size bigint, private bigint,
    prefix array<bigint>, shingles binary"""

# Partition size scales with the square root of the corpus size, clamped to these byte limits. This keeps dozens of
# shingles per row for up to about 200 TB of text. A task needs roughly 20 times its partition size in memory.
_LEAST_PART = 4 * 2**20
_LARGEST_PART = 128 * 2**20
_PARTITIONS_PER_SHARD = 3


class _Shingles(NamedTuple):
    """The distinct shingles of each text in a partition. Equal ``tokens`` form runs that start at ``firsts``."""

    rows: np.ndarray
    tokens: np.ndarray
    firsts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.firsts, append=len(self.tokens))


def prefix_lengths(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return prefix-filter lengths: any set meeting the similarity threshold must share a token with the prefix."""
    return np.minimum(
        sizes, sizes + (-sizes * threshold.numerator // threshold.denominator) + 1
    )


def shingle_profiles(
    docs: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return each row's document key and ``doc_id``, with the digest and ``size`` of its shingle set.

    ``private`` counts the shingles unique to the row. ``prefix`` holds the remaining prefix tokens, rarest first.
    A row can only be similar to another if ``prefix`` is non-empty, so ``shingles`` is only populated in that case.
    Heavily duplicated rows are capped at two copies.
    """
    total_bytes = total_text_bytes(docs)
    num_partitions = get_partition_count(
        docs,
        total_bytes,
        min(max(10 * math.isqrt(total_bytes), _LEAST_PART), _LARGEST_PART),
    )
    texts = cap_duplicate_rows(
        docs.select("doc_id", "text"), "doc_id", enough=2
    ).withColumns(doc_key_columns("doc_id", "text"))
    texts = group_by_partition(
        texts.withColumns(
            {
                "doc_id": F.col("doc_id").cast("bigint"),
                "part": hash_partition_id(["doc"], num_partitions),
            }
        )
    )

    def count_partition_shingles(partition: pa.Table) -> pa.Table:
        return _count_shingles(
            shingle_words, math.ceil(num_partitions / _PARTITIONS_PER_SHARD), partition
        )

    partial_counts = texts.applyInArrow(
        count_partition_shingles, "part int, shard int, keys binary, counts binary"
    )
    frequencies = group_by_partition(partial_counts, "shard").applyInArrow(
        _merge_shingle_counts, "part int, shard int, frequencies binary"
    )
    return texts.cogroup(group_by_partition(frequencies)).applyInArrow(
        partial(_build_profiles, shingle_words, threshold), _PROFILES_SCHEMA
    )


def _extract_shingles(texts: pa.Table, shingle_words: int) -> _Shingles:
    words = word_hashes(pc.ascii_lower(texts["text"]))
    counts = np.where(
        words.lengths > 0, np.maximum(words.lengths - shingle_words + 1, 1), 0
    )
    row_idx = np.repeat(np.arange(len(counts), dtype=np.uint32), counts)
    starts = concat_ranges(words.bounds[:-1], counts)
    tokens = hash_columns(
        SliceHashes(words.values)(
            starts, np.minimum(starts + shingle_words, words.bounds[1:][row_idx])
        )
    )
    # Add the row index to the low 32 bits so one sort groups equal tokens and makes duplicates within a row adjacent.
    order = np.argsort(tokens >> 32 << 32 | tokens.astype(np.uint32) + row_idx)
    order = order[changes(tokens[order], row_idx[order])]
    return _Shingles(
        row_idx[order], tokens[order], np.flatnonzero(changes(tokens[order]))
    )


def _count_shingles(shingle_words: int, num_shards: int, texts: pa.Table) -> pa.Table:
    """Count a partition's shingles, keyed within each shard by their low 32 hash bits. A collision inflates both
    shingles' frequencies for every document, so the global ordering stays consistent.
    """
    shingles = _extract_shingles(texts.sort_by("doc"), shingle_words)
    distinct_tokens = shingles.tokens[shingles.firsts]
    shard_ids = (distinct_tokens >> 32) * np.uint64(num_shards) >> 32
    bounds = np.append(np.flatnonzero(changes(shard_ids)), len(shard_ids))
    return pa.table(
        {
            "part": pa.repeat(texts["part"][0], len(bounds) - 1),
            "shard": shard_ids[bounds[:-1]].astype(np.int32),
            "keys": as_binary(distinct_tokens.astype(np.uint32), bounds),
            "counts": as_binary(
                np.minimum(shingles.counts, 255).astype(np.uint8), bounds
            ),
        }
    )


def _merge_shingle_counts(tallies: pa.Table) -> pa.Table:
    """Sum partial counts into log-scaled document frequencies, where 0 means a single document."""
    keys = bytes_of(tallies["keys"]).values.view(np.uint32)
    counts = bytes_of(tallies["counts"])
    packed_keys = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint32)
    )
    order = packed_keys.astype(np.uint32)
    run_starts = np.flatnonzero(changes(packed_keys >> 32))
    log_counts = np.ceil(
        4 * np.log2(np.add.reduceat(counts.values[order], run_starts, dtype=np.uint32))
    ).astype(np.uint8)
    frequencies = np.empty(len(keys), np.uint8)
    frequencies[order] = np.repeat(log_counts, np.diff(run_starts, append=len(keys)))
    return tallies.select(["part", "shard"]).append_column(
        "frequencies", as_binary(frequencies, counts.bounds)
    )


def _build_profiles(
    shingle_words: int, threshold: Fraction, texts: pa.Table, answers: pa.Table
) -> pa.Table:
    # The frequencies follow the shingle order from _count_shingles, which is independent of the input row order.
    texts = texts.sort_by("doc")
    row_idx, tokens, _ = shingles = _extract_shingles(texts, shingle_words)
    frequencies = np.repeat(
        bytes_of(answers.sort_by("shard")["frequencies"]).values, shingles.counts
    )
    sizes, singleton_counts = (
        np.bincount(indices, minlength=len(texts))
        for indices in (row_idx, row_idx[frequencies == 0])
    )
    digests = np.zeros((2, len(texts)), np.uint64)
    np.add.at(digests[0], row_idx, tokens)
    np.add.at(digests[1], row_idx, hash_columns(tokens))

    shared_prefix_lengths = np.maximum(
        prefix_lengths(sizes, threshold) - singleton_counts, 0
    )
    candidate_idx = np.flatnonzero(shared_prefix_lengths[row_idx] > 0)
    sorted_tokens = tokens[
        candidate_idx[
            np.lexsort(
                [
                    tokens[candidate_idx],
                    frequencies[candidate_idx],
                    row_idx[candidate_idx],
                ]
            )
        ]
    ].view(np.int64)
    bounds = lengths_to_bounds(np.where(shared_prefix_lengths > 0, sizes, 0))
    prefixes = RaggedArray(
        sorted_tokens[
            concat_ranges(bounds[:-1] + singleton_counts, shared_prefix_lengths)
        ],
        lengths_to_bounds(shared_prefix_lengths),
    )
    return pa.table(
        {name: texts[name] for name in (*DOC_KEY, "doc_id")}
        | dict(zip(SET_DIGEST, digests.view(np.int64)))
        | {
            "size": sizes,
            "private": singleton_counts,
            "prefix": prefixes.to_arrow(),
            "shingles": as_binary(sorted_tokens, bounds),
        }
    )
