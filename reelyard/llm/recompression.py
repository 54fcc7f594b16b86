"""Remove long repeated word sequences using recompression (Jeż, 2015).

Level 0 has one symbol per word. To build the next level, a hash partitions the alphabet into left and right symbols.
Each run of identical symbols is compressed into a new symbol, as is each left run followed by a right run.
A new symbol's ID is a fingerprint of its parts, so all executors assign the same ID without a shared dictionary.

Each symbol tracks its *context*: the words that determine its boundaries. A symbol is *interior* to a window that
contains its context, so identical windows have identical interior symbols. Each window selects one of its
highest-level interior symbols as its anchor. If that anchor occurs nowhere else, the window is unique.

Each Spark round advances one level, counts anchors across the corpus and keeps only the text around duplicate
anchors. The lowest levels are combined into the first round because their symbols are too short to be selective.
After the last round, windows are grouped by anchor and `repeats` verifies each group.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelyard.functions.columns import bind
from reelyard.llm.arrays import (
    RaggedArray,
    SliceHashes,
    changes,
    interval_mask,
    hash_columns,
    concat_ranges,
    split_batches,
    word_hashes,
)
from reelyard.llm.columns import NOT_SPACE, SPACE, text_or_empty, unwrap_rows
from reelyard.llm.corpus import DOC_KEY, join_doc_results
from reelyard.llm.repeats import (
    LOCATION_COLUMNS,
    LOCATION_SCHEMA,
    SYMBOLS_PER_TASK,
    TextSource,
    map_span_gaps,
    collapse_duplicates,
    merge_segments,
    repeated_spans,
    filter_duplicate_keys,
    spans_or_empty,
)
from reelyard.sources.scratch import materialize, scratch_scope

_SEGMENTS_SCHEMA = f"{LOCATION_SCHEMA}, copies bigint, group bigint, variant bigint"


def remove_repeated_words(
    docs: DataFrame,
    window: int = 35,
    symbols_per_task: int = SYMBOLS_PER_TASK,
    rounds: int = 2,
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared by 64-bit hash, without normalization. Sequences never cross
    documents, but may repeat or overlap within one. Repeats are detected on the original input, and all occurrences
    are removed, including the first. Adds these columns:

    * ``removed_spans``: the maximal removed spans as sorted ``(start, end)`` word offsets;
    * ``kept_text``: the text without the removed words and their trailing whitespace.

    Null text is treated as empty, and text shorter than the window is unchanged. Duplicate rows count as repeats.
    Empty input returns no rows. Increasing ``rounds`` leaves fewer candidates to verify and does not change
    the result.
    """
    if window < 1 or rounds < 1:
        raise ValueError(
            "The window must hold at least one word, and there must be a round"
        )
    source = TextSource(docs, word_hashes)
    with scratch_scope(docs.sparkSession) as materialize_result:
        segments = _anchored_segments(source, window, _first_level(window) + rounds - 1)
        spans = materialize_result(
            repeated_spans(segments, source, window, symbols_per_task)
        )

    def remove_spans(words: Column) -> Column:
        return F.array_join(
            F.flatten(
                map_span_gaps(F.col("spans"), F.size(words), partial(F.slice, words))
            ),
            "",
        )

    text = text_or_empty("row.text")
    words_with_whitespace = F.regexp_extract_all(
        text, F.lit(f"{NOT_SPACE}+{SPACE}*"), 0
    )
    deduped_text = F.concat(
        F.regexp_extract(text, f"^{SPACE}*", 0),
        bind(words_with_whitespace, remove_spans),
    )
    kept_text = F.when(F.col("spans").isNull(), text).otherwise(deduped_text)
    return unwrap_rows(
        join_doc_results(docs, spans),
        removed_spans=spans_or_empty(),
        kept_text=kept_text,
    )


def _first_level(window: int) -> int:
    """Return the highest level whose typical context (7 * (4/3)^level - 6 words) fits in a third of a window."""
    return max(0, int(np.log((window / 3 + 6) / 7) / np.log(4 / 3)))


def _anchored_segments(source: TextSource, window: int, level: int) -> DataFrame:
    """Run the round for ``level`` and return segments covering the windows not proven unique in earlier rounds."""
    assign_anchors = partial(_anchor_windows, window, level)

    def anchor_full_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            assign_anchors(batch, word_hashes(batch["text"]))
            for batch in split_batches(batches)
        )

    if level == _first_level(window):
        full_texts = source.addressed().withColumns(
            {"start": F.lit(0), "copies": F.lit(1).cast("bigint")}
        )
        return full_texts.mapInArrow(anchor_full_texts, _SEGMENTS_SCHEMA)
    with scratch_scope(source.docs.sparkSession) as materialize_result:
        prev_segments = materialize(
            _anchored_segments(source, window, level - 1).drop("variant")
        )
        passages = materialize_result(
            merge_segments(
                collapse_duplicates(
                    filter_duplicate_keys(prev_segments, "group").select(
                        *LOCATION_COLUMNS, "copies"
                    )
                ),
                carried=["copies"],
            )
        )
    return source.map_excerpts(passages, assign_anchors, _SEGMENTS_SCHEMA)


class Level(NamedTuple):
    """One recompression level: the n symbols of the concatenated passages and their n + 1 boundaries.

    Each boundary is determined by the words in ``[low, high)``, unless ``is_edge`` marks it as a passage boundary.
    """

    names: np.ndarray
    low: np.ndarray
    high: np.ndarray
    is_edge: np.ndarray

    @classmethod
    def of_words(cls, words: RaggedArray) -> "Level":
        positions = np.arange(len(words.values) + 1)
        is_edge = np.zeros(len(words.values) + 1, bool)
        is_edge[words.bounds] = True
        return cls(words.values, positions, positions, is_edge)

    def recompressed(self) -> "Level":
        """Build the next level. A boundary depends on both adjacent symbols, so its context grows to include theirs."""
        symbol_ids = self.names
        is_left = self.names >> 63 == 1
        is_boundary = self.is_edge.copy()
        is_boundary[1:-1] |= (symbol_ids[:-1] != symbol_ids[1:]) & (
            is_left[:-1] <= is_left[1:]
        )
        bounds = np.flatnonzero(is_boundary)
        merged_ids = hash_columns(
            symbol_ids[bounds[:-1]],
            np.diff(np.cumulative_sum(symbol_ids, include_initial=True)[bounds]),
        )
        low = np.append(-1, self.low)[bounds]
        high = np.append(self.high, self.high[-1] + 1)[bounds + 1]
        return Level(merged_ids, low, high, self.is_edge[bounds])

    def interior(
        self, starts: np.ndarray, window: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index range of interior symbols for each window, given its word offset in ``starts``."""
        return np.searchsorted(self.low[:-1], starts), np.searchsorted(
            self.high[1:], starts + window, "right"
        )


def _anchor_windows(
    window: int, top_level: int, passages: pa.RecordBatch, words: RaggedArray
) -> pa.RecordBatch:
    """Return one segment per run of windows sharing an anchor. Anchors are keyed by symbol ID and context words."""
    levels = [Level.of_words(words)]
    slice_hashes = SliceHashes(words.values)
    for _ in range(top_level):
        levels.append(levels[-1].recompressed())

    window_counts = np.maximum(words.lengths - window + 1, 0)
    starts = concat_ranges(words.bounds[:-1], window_counts)
    passage_idx = np.repeat(np.arange(len(window_counts)), window_counts)
    anchor_keys, anchor_idx = np.zeros((2, len(starts)), np.uint64)
    pending = np.arange(len(starts))
    while len(pending):
        level = levels.pop()
        first, stop = level.interior(starts[pending], window)
        resolved = pending[first < stop]
        ranges = np.column_stack([first, stop])[first < stop]
        anchor_keys[resolved], anchor_idx[resolved] = _range_min_symbols(
            level, ranges, slice_hashes
        )
        pending = pending[first >= stop]

    run_starts = np.flatnonzero(changes(anchor_keys, anchor_idx))
    segment_starts = starts[run_starts]
    lengths = np.diff(run_starts, append=len(starts)) + window - 1
    row_idx = passage_idx[run_starts]
    return pa.record_batch(
        {name: passages[name].take(row_idx) for name in DOC_KEY}
        | {
            "start": passages["start"].to_numpy()[row_idx]
            + segment_starts
            - words.bounds[row_idx],
            "length": lengths,
            "copies": passages["copies"].take(row_idx),
            "group": anchor_keys[run_starts].view(np.int64),
            "variant": slice_hashes(segment_starts, segment_starts + lengths).view(
                np.int64
            ),
        }
    )


def _range_min_symbols(
    level: Level, ranges: np.ndarray, slice_hashes: SliceHashes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the key and index of the leftmost minimum symbol in each range. Duplicate ranges are computed once."""
    is_new = changes(*ranges.T)
    first, stop = ranges[is_new].T
    covered_idx = np.flatnonzero(interval_mask(first, stop, len(level.names)))
    keys = np.zeros(len(level.names) + 1, np.uint64)
    keys[covered_idx] = hash_columns(
        level.names[covered_idx]
        + slice_hashes(level.low[covered_idx], level.high[covered_idx + 1])
    )
    packed_keys = keys >> 32 << 32 | np.arange(len(keys), dtype=np.uint32)
    min_idx = np.minimum.reduceat(packed_keys, ranges[is_new].ravel())[::2].astype(
        np.uint32
    )[np.cumsum(is_new) - 1]
    return keys[min_idx], min_idx
