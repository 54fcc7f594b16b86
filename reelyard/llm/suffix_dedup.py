"""Remove long repeated byte strings using a sparse suffix array built by bucket-pointer refinement.

Bucket-pointer refinement (Schürmann and Stoye, 2007) buckets suffixes by their first q bytes, then sorts each bucket
by the bucket of the suffix at a later offset. Each pass reads the previous pass's buckets, roughly doubling the
sorted depth. A suffix in a singleton bucket needs no further refinement. Sorting stops once the depth is sufficient
to distinguish windows.

Only a sample of the suffixes is sorted, since storing all of them would take many times the space of the text. A
suffix is sampled if the minimum 8-byte hash in its q-gram is the first or last one (closed syncmers; Edgar, 2021).
Sampling depends only on the q-gram, and consecutive sampled q-grams always overlap, so no repeat is missed: identical
windows have their first sampled suffix at the same offset and in the same bucket.

Pointers never cross documents, so the suffix tables are bucketed by document key and pointer lookups need no shuffle.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelyard.functions.columns import bind
from reelyard.llm.arrays import (
    GOLDEN_RATIO_64,
    bytes_of,
    sliding_uint64,
    hash_columns,
    split_batches,
)
from reelyard.llm.columns import text_or_empty, unwrap_rows
from reelyard.llm.corpus import DOC_KEY, join_doc_results
from reelyard.llm.repeats import (
    SYMBOLS_PER_TASK,
    TextSource,
    map_span_gaps,
    collapse_duplicates,
    repeated_spans,
    filter_duplicate_keys,
    spans_or_empty,
)
from reelyard.operators.joins import skew_aware_join
from reelyard.session import default_settings
from reelyard.sources.scratch import BUCKETED_JOIN_SETTINGS, materialize, scratch_scope

MIN_WINDOW = 24
_CHUNK_BYTES = 8

# ``gap`` is the byte distance from the previous sampled suffix; ``windows`` counts the windows whose first sampled
# suffix is this one. Pointers are relative offsets: ``later`` to the suffix used as the next sort key, ``common`` to
# the last q-gram in all those windows, and ``closing`` to the first suffix whose final bucket extends to their end.
_SUFFIXES_SCHEMA = "doc bigint, tag int, start int, gap int, windows int, later int, common int, closing int, bucket bigint"
_DOC_KEY_BUCKETING = {"bucket_by": DOC_KEY, "sort_by": ["start"]}


def remove_repeated_bytes(
    docs: DataFrame, window: int = 400, symbols_per_task: int = SYMBOLS_PER_TASK
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` bytes that occurs more than once in the corpus.

    Texts are read as UTF-8 bytes. Substrings never cross documents, but may repeat or overlap within one. Repeats
    are detected on the original input, and all occurrences are removed, including the first. Adds these columns:

    * ``removed_spans``: the maximal removed spans as sorted ``(start, end)`` byte offsets;
    * ``kept_bytes``: the remaining bytes;
    * ``kept_text``: the remaining bytes as text, with partially removed characters replaced by U+FFFD.

    Null text is treated as empty, and text shorter than the window is unchanged. Duplicate rows count as repeats.
    Empty input returns no rows.
    """
    if window < MIN_WINDOW:
        raise ValueError(f"The window must be at least {MIN_WINDOW} bytes")
    source = TextSource(docs, bytes_of)
    with scratch_scope(docs.sparkSession) as materialize_result, default_settings(
        docs.sparkSession, BUCKETED_JOIN_SETTINGS
    ):
        initial = initial_buckets(source, window)
        first_pass = refine_buckets(initial.drop("gap", "windows", "common", "closing"))
        second_pass = refine_buckets(first_pass)
        segments = _candidate_segments(initial, first_pass, second_pass, window)
        spans = materialize_result(
            repeated_spans(segments, source, window, symbols_per_task)
        )

    def remove_spans(data: Column) -> Column:
        kept_slices = map_span_gaps(spans_or_empty(), F.length(data), data.substr)
        return F.array_join(kept_slices.cast("array<string>"), "")

    deduped = join_doc_results(docs, spans).withColumn(
        "kept", bind(text_or_empty("row.text").cast("binary"), remove_spans)
    )
    kept_col = F.col("kept")
    return unwrap_rows(
        deduped,
        removed_spans=spans_or_empty(),
        kept_bytes=kept_col.cast("binary"),
        kept_text=F.make_valid_utf8(kept_col),
    )


def initial_buckets(source: TextSource, window: int) -> DataFrame:
    """Return the sampled suffixes with a duplicate q-gram, with its hash as ``bucket`` and q as ``depth``."""

    def sample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(partial(_sample_suffixes, window), split_batches(batches))

    with scratch_scope(source.docs.sparkSession) as materialize_result:
        suffixes = materialize(
            source.addressed()
            .filter(F.octet_length("text") >= window)
            .mapInArrow(sample_batches, _SUFFIXES_SCHEMA)
        )
        candidates = materialize_result(
            collapse_duplicates(
                filter_duplicate_keys(suffixes.withColumn("copies", F.lit(1)), "bucket")
            ),
            **_DOC_KEY_BUCKETING,
        )
    return candidates.withColumn("depth", F.lit(_qgram_length(window)))


def refine_buckets(suffixes: DataFrame) -> DataFrame:
    """Sort each bucket's suffixes by the bucket of their ``later`` suffix, then drop singleton buckets.

    Only distinct keys are sorted, so large buckets do not cause task skew. The key ranks become the new bucket IDs,
    and suffixes in the same bucket share their first ``depth`` bytes.
    """
    sort_key = ["bucket", "later", "next_bucket"]
    paired = materialize(
        _with_suffix_at(suffixes, F.col("later"), suffixes, "next", "inner")
    )
    duplicate_keys = (
        paired.groupBy(*sort_key)
        .agg(F.sum("copies").alias("size"))
        .filter("size > 1")
        .select(*sort_key)
    )
    ranks = materialize(
        duplicate_keys.orderBy(*sort_key).withColumn(
            "rank", F.monotonically_increasing_id()
        )
    )
    updated_columns = {
        name: F.col("later") + F.col(f"next_{name}") for name in ("depth", "later")
    }
    refined = skew_aware_join(paired, ranks, sort_key).withColumns(
        {"bucket": F.col("rank"), **updated_columns}
    )
    return materialize(refined.select(*suffixes.columns), **_DOC_KEY_BUCKETING)


def _with_suffix_at(
    df: DataFrame, offset: Column, suffixes: DataFrame, column_prefix: str, how: str
) -> DataFrame:
    """Join each row to the suffix at ``start + offset``, adding that suffix's bucket, depth and ``later`` offset."""
    lookup_columns = [
        F.col(name).alias(f"{column_prefix}_{name}")
        for name in ("start", "bucket", "depth", "later")
    ]
    with_join_key = df.withColumn(f"{column_prefix}_start", F.col("start") + offset)
    return with_join_key.join(
        suffixes.select(*DOC_KEY, *lookup_columns),
        [*DOC_KEY, f"{column_prefix}_start"],
        how,
    )


def _candidate_segments(
    initial: DataFrame, first_pass: DataFrame, second_pass: DataFrame, window: int
) -> DataFrame:
    """Return a segment for each suffix's windows, unless their last common q-gram proves them all unique.

    The group is the suffix's first-pass bucket, which depends only on bytes shared by all those windows. The variant
    comes from the second-pass buckets of the previous and closing suffixes, provided they cover the segment.
    Otherwise the segment gets its own variant.
    """
    pointers = initial.filter("windows > 0").select(
        *DOC_KEY, "start", "gap", "windows", "common", "closing"
    )
    segments = _with_suffix_at(
        first_pass.join(pointers, [*DOC_KEY, "start"]),
        F.col("common"),
        initial,
        "common",
        "semi",
    )
    segments = _with_suffix_at(segments, -F.col("gap"), second_pass, "head", "left")
    segments = _with_suffix_at(segments, F.col("closing"), second_pass, "tail", "left")
    start = F.col("head_start") + 1
    length = F.col("windows") + window - 1
    head_end, tail_end = (
        F.col(f"{side}_start") + F.col(f"{side}_depth") for side in ("head", "tail")
    )
    bucket_hash = F.xxhash64("head_bucket", "gap", "closing", "tail_bucket", "windows")
    variant = F.when(
        (F.col("tail_start") <= head_end) & (start + length <= tail_end), bucket_hash
    )
    return segments.select(
        *DOC_KEY,
        start.cast("bigint").alias("start"),
        length.cast("bigint").alias("length"),
        "copies",
        F.col("bucket").alias("group"),
        variant.otherwise(F.xxhash64(*DOC_KEY, "head_start")).alias("variant"),
    )


def _qgram_length(window: int) -> int:
    """Choose q so a window contains its first sampled q-gram and all bytes that determine its ``later`` pointer."""
    return max(window // 3, MIN_WINDOW // 2)


def _sample_suffixes(window: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    q = _qgram_length(window)
    text = bytes_of(batch["text"])
    chunks = sliding_uint64(text.values)
    chunks_per_qgram = q - _CHUNK_BYTES + 1
    positions = _closed_syncmers(chunks, chunks_per_qgram)
    row_idx = np.searchsorted(text.bounds, positions, "right") - 1
    in_bounds = positions + q <= text.bounds[row_idx + 1]
    positions, row_idx = positions[in_bounds], row_idx[in_bounds]

    qgram_hashes = np.zeros(len(positions), np.uint64)
    for offset in [*range(0, q - _CHUNK_BYTES, _CHUNK_BYTES), q - _CHUNK_BYTES]:
        qgram_hashes = hash_columns(qgram_hashes ^ chunks[positions + offset])

    # Point to the farthest suffix whose q-gram still overlaps, so dense samples don't reduce the depth gained per pass.
    later_idx = np.searchsorted(positions, positions + chunks_per_qgram, "right") - 1
    prev_positions = np.maximum(np.append(-1, positions)[:-1], text.bounds[row_idx] - 1)
    last_window_start = np.minimum(positions, text.bounds[row_idx + 1] - window)
    common_idx = (
        np.searchsorted(
            positions + q,
            np.minimum(prev_positions + 1 + window, text.bounds[row_idx + 1]),
            "right",
        )
        - 1
    )
    closing_idx = np.minimum(
        np.searchsorted(
            positions[later_idx[later_idx[later_idx]]] + q, last_window_start + window
        ),
        len(positions) - 1,
    )
    offsets = {
        "start": positions - text.bounds[row_idx],
        "gap": positions - prev_positions,
        "windows": np.maximum(last_window_start - prev_positions, 0),
        "later": positions[later_idx] - positions,
        "common": positions[common_idx] - positions,
        "closing": np.where(
            row_idx[closing_idx] == row_idx, positions[closing_idx] - positions, 0
        ),
    }
    columns = {name: batch[name].take(row_idx) for name in DOC_KEY} | {
        name: np.int32(v) for name, v in offsets.items()
    }
    return pa.record_batch(columns | {"bucket": qgram_hashes.view(np.int64)})


def _closed_syncmers(
    chunks: np.ndarray, span: int, block_size: int = 2**16
) -> np.ndarray:
    """Return the positions where the first or last of ``span`` consecutive chunks has the minimum hash.

    Ties go to the leftmost chunk, so periodic text has one such position per period.
    """
    positions = [np.empty(0, np.int64)]
    for block_start in range(0, len(chunks) - span + 1, block_size):
        hashes = (
            chunks[block_start : block_start + block_size + span - 1] * GOLDEN_RATIO_64
            >> 32
        ).astype(np.uint32)
        rolling_min, width = hashes[:-1], 1
        while width < span - 1:
            step = min(width, span - 1 - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        positions.append(
            block_start
            + np.flatnonzero(
                (hashes[: len(rolling_min)] == rolling_min)
                | (hashes[span - 1 :] < rolling_min)
            )
        )
    return np.concatenate(positions)
