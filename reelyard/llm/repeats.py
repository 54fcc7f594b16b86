"""Verify candidate repeats and compute the exact spans covered by repeated windows.

A *window* is a fixed number of consecutive symbols (bytes or words) in one text. A *segment* is a run of consecutive
windows, identified by `LOCATION_COLUMNS`. Candidate generation supplies segments, each with the number of ``copies``
of its text, and must guarantee two invariants:

* each repeated window is in exactly one segment, and equal windows are in different segments of the same ``group``;
* segments with the same ``group`` and ``variant`` contain identical symbols.

The second invariant resolves most repeats. When a group has multiple variants, which happens near the ends of a
repeat, one segment per variant is extracted from its text and their windows are compared symbol by symbol.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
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
    split_batches,
)
from reelyard.llm.corpus import (
    DOC_KEY,
    doc_key_columns,
    group_by_partition,
    hash_partition_id,
    get_partition_count,
)
from reelyard.operators.joins import skew_aware_join
from reelyard.operators.shaping import union_all
from reelyard.sources.scratch import materialize

LOCATION_COLUMNS = [*DOC_KEY, "start", "length"]
LOCATION_SCHEMA = "doc bigint, tag int, start bigint, length bigint"
_VARIANT_KEY = ["group", "variant"]

# Approximate number of symbols compared per task. Larger groups are split and their windows matched by fingerprint.
SYMBOLS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class TextSource:
    """The documents to search for repeats, and the function that tokenizes their text column into symbols."""

    docs: DataFrame
    symbols_of: Callable[[pa.Array], RaggedArray]

    def addressed(self) -> DataFrame:
        return self.docs.select("text").dropna().withColumns(doc_key_columns("text"))

    def map_excerpts(
        self,
        segments: DataFrame,
        func: Callable[[pa.RecordBatch, RaggedArray], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to batches of segments and their symbols. Each distinct text is tokenized once."""
        columns = segments.columns
        tokenize = self.symbols_of

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                symbols = tokenize(batch["text"])
                segment_lists = batch["stretches"]
                rows = pa.record_batch(segment_lists.flatten().flatten(), columns)
                starts = (
                    np.repeat(
                        symbols.bounds[:-1], segment_lists.value_lengths().to_numpy()
                    )
                    + rows["start"].to_numpy()
                )
                lengths = rows["length"].to_numpy()
                split_points = 1 + np.flatnonzero(
                    np.diff(np.cumsum(lengths) // SYMBOLS_PER_TASK)
                )
                for row_idx in np.split(np.arange(len(rows)), split_points):
                    excerpts = symbols.values[
                        concat_ranges(starts[row_idx], lengths[row_idx])
                    ]
                    yield func(
                        rows.take(row_idx),
                        RaggedArray(excerpts, lengths_to_bounds(lengths[row_idx])),
                    )

        segments_by_doc = segments.groupBy(*DOC_KEY).agg(
            F.collect_list(F.struct(*columns)).alias("stretches")
        )
        joined = (
            self.addressed()
            .dropDuplicates(DOC_KEY)
            .join(segments_by_doc.hint("merge"), DOC_KEY)
        )
        return joined.select("text", "stretches").mapInArrow(process_batches, schema)


def filter_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key occurs more than once, weighting each row by ``copies``.

    Counts are partially aggregated before the shuffle, and the skew-aware join distributes hot keys.
    """
    duplicate_keys = (
        df.groupBy(key)
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 1")
        .select(key)
    )
    return skew_aware_join(df, materialize(duplicate_keys), [key])


def collapse_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows produced by identical texts, summing their ``copies``."""
    return df.groupBy(*df.drop("copies").columns).agg(F.sum("copies").alias("copies"))


def repeated_spans(
    segments: DataFrame, source: TextSource, window: int, symbols_per_task: int
) -> DataFrame:
    """Return the maximal ``(start, end)`` ``spans`` covered by repeated windows, for each document key that has any."""
    segments = materialize(segments)
    first_location = [F.first(name).alias(name) for name in LOCATION_COLUMNS]
    variants = materialize(
        segments.groupBy(*_VARIANT_KEY).agg(
            (F.sum("copies") > 1).alias("is_repeated"), *first_location
        )
    )
    full_matches = skew_aware_join(
        segments, variants.filter("is_repeated").select(*_VARIANT_KEY), _VARIANT_KEY
    )
    matches = [
        full_matches,
        *_repeats_between_variants(
            variants.drop("variant"), source, window, symbols_per_task
        ),
    ]

    spans = merge_segments(union_all(df.select(*LOCATION_COLUMNS) for df in matches))
    span = F.struct("start", (F.col("start") + F.col("length")).alias("end")).cast(
        "struct<start: int, end: int>"
    )
    return spans.groupBy(*DOC_KEY).agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )


def merge_segments(segments: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Merge adjacent or overlapping segments within each text."""
    end = F.col("start") + F.col("length")
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("start")
    prev_max_end = F.max(end).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        segments.withColumn(
            "opens", F.when(prev_max_end >= F.col("start"), 0).otherwise(1)
        )
        .withColumn("span", F.sum("opens").over(doc_window))
        .groupBy(*DOC_KEY, *carried, "span")
        .agg(
            F.min("start").alias("start"), (F.max(end) - F.min("start")).alias("length")
        )
        .select(*LOCATION_COLUMNS, *carried)
    )


def _repeats_between_variants(
    variants: DataFrame, source: TextSource, window: int, symbols_per_task: int
) -> list[DataFrame]:
    group_sizes = variants.groupBy("group").agg(
        F.sum("length").alias("symbols"), F.count("*").alias("variants")
    )
    group_sizes = materialize(group_sizes.filter("variants > 1").drop("variants"))
    num_partitions = get_partition_count(
        group_sizes, group_sizes.agg(F.sum("symbols")).first()[0] or 0, symbols_per_task
    )
    # Salting adds overhead, so only salt large groups, but use enough salts to balance the load across tasks.
    tasks_per_group = F.col("symbols") / symbols_per_task
    num_salts = F.when(tasks_per_group > 1 / 4, F.ceil(32 * tasks_per_group)).otherwise(
        1
    )
    partition_id = hash_partition_id(
        ["group", F.pmod(F.xxhash64("doc", "start"), num_salts)], num_partitions
    )
    candidates = skew_aware_join(variants, group_sizes, ["group"]).withColumns(
        {"is_split": num_salts > 1, "part": partition_id}
    )
    candidates = candidates.drop("symbols")
    symbol_dtype = source.symbols_of(pa.array([""])).values.dtype

    def compare_partition(partition: pa.Table) -> pa.Table:
        return _compare_windows(symbol_dtype, window, partition)

    def with_symbols(batch: pa.RecordBatch, symbols: RaggedArray) -> pa.RecordBatch:
        return batch.append_column("symbols", as_binary(*symbols))

    schema = ", ".join([*map(" ".join, candidates.dtypes), "symbols binary"])
    excerpts = source.map_excerpts(candidates, with_symbols, schema)
    compared = materialize(
        group_by_partition(excerpts).applyInArrow(
            compare_partition, f"{LOCATION_SCHEMA}, fingerprint bigint"
        )
    )
    unresolved = compared.dropna(subset="fingerprint").withColumn("copies", F.lit(1))
    return [
        compared.filter(F.isnull("fingerprint")),
        filter_duplicate_keys(unresolved, "fingerprint"),
    ]


def _compare_windows(
    symbol_dtype: np.dtype, window: int, excerpts: pa.Table
) -> pa.Table:
    """Return the locations of duplicate windows in the excerpts, excluding known repeats. Also emit each distinct
    window of a salted group with its fingerprint, since its duplicate may be in another task.
    """
    symbols = bytes_of(excerpts["symbols"]).values.view(symbol_dtype)
    lengths, groups, is_known_repeat, is_split = (
        excerpts[name].to_numpy()
        for name in ("length", "group", "is_repeated", "is_split")
    )
    window_counts = lengths - window + 1
    excerpt_starts = lengths_to_bounds(lengths)[:-1]
    excerpt_idx = np.repeat(np.arange(len(excerpts)), window_counts)
    positions = concat_ranges(excerpt_starts, window_counts)

    fingerprints = hash_columns(
        SliceHashes(symbols)(positions, positions + window), groups[excerpt_idx]
    ).view(np.int64)
    order = np.argsort(fingerprints)
    hash_matches = np.flatnonzero(~changes(fingerprints[order]))
    exact_matches = hash_matches[
        _windows_equal(
            symbols,
            window,
            positions[order[hash_matches]],
            positions[order[hash_matches - 1]],
        )
    ]
    is_repeated = np.zeros(len(positions), bool)
    already_seen = np.zeros(len(positions), bool)
    is_repeated[order[exact_matches]] = is_repeated[order[exact_matches - 1]] = (
        already_seen[order[exact_matches]]
    ) = True

    def build_locations(
        first_idx: np.ndarray, num_windows: np.ndarray, fingerprint: pa.Array
    ) -> pa.Table:
        locations = excerpts.select(LOCATION_COLUMNS).take(excerpt_idx[first_idx])
        start = (
            locations["start"].to_numpy()
            + positions[first_idx]
            - excerpt_starts[excerpt_idx[first_idx]]
        )
        columns = [
            locations["doc"],
            locations["tag"],
            start,
            num_windows + window - 1,
            fingerprint,
        ]
        return pa.table(columns, [*LOCATION_COLUMNS, "fingerprint"])

    is_new_repeat = is_repeated & ~is_known_repeat[excerpt_idx]
    run_starts = np.flatnonzero(changes(is_new_repeat, excerpt_idx))
    run_starts, run_lengths = (
        run_starts[is_new_repeat[run_starts]],
        np.diff(run_starts, append=len(positions))[is_new_repeat[run_starts]],
    )
    unresolved = np.flatnonzero(is_split[excerpt_idx] & ~already_seen)
    return pa.concat_tables(
        [
            build_locations(
                run_starts, run_lengths, pa.nulls(len(run_starts), pa.int64())
            ),
            build_locations(
                unresolved, np.ones_like(unresolved), pa.array(fingerprints[unresolved])
            ),
        ]
    )


def _windows_equal(
    symbols: np.ndarray, window: int, left_starts: np.ndarray, right_starts: np.ndarray
) -> np.ndarray:
    windows = sliding_window_view(symbols, window)
    is_equal = np.empty(len(left_starts), bool)
    batch_size = 1 + SYMBOLS_PER_TASK // (4 * window)
    for start in range(0, len(left_starts), batch_size):
        batch = slice(start, start + batch_size)
        is_equal[batch] = (
            windows[left_starts[batch]] == windows[right_starts[batch]]
        ).all(axis=1)
    return is_equal


def spans_or_empty(spans: str = "spans") -> Column:
    return F.coalesce(spans, F.array().cast("array<struct<start: int, end: int>>"))


def map_span_gaps(
    spans: Column, size: Column, slice_func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``slice_func(start, length)`` (1-based) to each gap the spans leave in a sequence of length ``size``."""
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(size))
    return F.zip_with(
        starts, ends, lambda start, end: slice_func(start + 1, end - start)
    )


def total_span_length(spans: Column | str) -> Column:
    return F.aggregate(
        spans,
        F.lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
