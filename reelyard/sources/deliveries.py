"""Distributed reader for feed files of any size.

A newline ends a record only outside quotes, and whether a line starts inside quotes depends on all preceding lines.
Each file split is therefore scanned for both possible initial quote states. Chaining the results gives each split its
actual initial state and record offset. No file has to be read by a single task or held in a single row.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from reelyard.functions.csv_text import ends_in_quotes
from reelyard.operators.joins import skew_aware_join
from reelyard.operators.shaping import empty_dataframe
from reelyard.schemas import FEED_FILES
from reelyard.sources.files import SharedPath
from reelyard.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

# Columns that depend on the initial quote state are arrays indexed by that state: outside quotes, then inside.
_OUTSIDE, _INSIDE = _CASES = 0, 1
_BYTE_ORDER_MARK_SIZE = 3


@dataclass(frozen=True)
class Deliveries:
    """Delivered files, one row per file, with the feed_files schema.

    A non-null value in the optional ``platform`` column overrides the platform inferred from the file name. When
    ``records`` (file_id, record_no, record) is set, a file's ``content`` holds only its header.
    """

    files: DataFrame
    records: DataFrame | None = None


def read_deliveries(
    spark: SparkSession, paths: Sequence[str], platform: Column | str | None = None
) -> Deliveries:
    """Read feeds from the given files and folders. Missing paths are logged and skipped.

    ``file_id`` is a hash of a file's base name and content, so it is independent of the folder and of other delivered
    files. ``platform`` is either a platform name for all files or an expression that derives it from ``file_name``.
    """
    existing_paths = [
        path for path in dict.fromkeys(paths) if SharedPath(spark, path).exists()
    ]
    for path in sorted(set(paths) - set(existing_paths)):
        log.warning("Feed %s does not exist; nothing is loaded from it", path)
    if not existing_paths:
        return Deliveries(empty_dataframe(spark, FEED_FILES))

    with scratch_scope(spark) as materialize_result:
        lines = materialize(_read_lines(spark, existing_paths))
        splits = materialize(_resolve_split_states(lines))
        files = materialize(_assign_file_ids(splits))
        records = materialize_result(
            _assemble_records(lines, materialize(splits.join(files, "path")))
        )
        headers = records.filter("record_no = 0").select(
            "file_id", F.col("record").alias("content")
        )
        files = materialize_result(
            files.join(headers, "file_id", "left").select(*FEED_FILES.names)
        )
    return Deliveries(
        files.withColumn("platform", F.lit(platform).cast("string")),
        records.filter("record_no > 0"),
    )


def _read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read lines with their start and end quote states and running record count, for each initial split state."""
    line = F.make_valid_utf8("value")
    lines = spark.read.text(paths, lineSep="\n").select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.monotonically_increasing_id().alias("place"),
        (F.octet_length("value") + 1).alias("bytes"),
        line.alias("line"),
        F.array(
            *[
                ends_in_quotes(line, begins_in_quotes=state == _INSIDE).cast("int")
                for state in _CASES
            ]
        ).alias("ends"),
    )
    split_window = Window.partitionBy("path", "split").orderBy("place")
    record_counts = [
        F.count_if((F.col("begins")[state] == _OUTSIDE) & ~_is_blank()).over(
            split_window
        )
        for state in _CASES
    ]
    return _propagate_quote_state(lines, split_window).withColumn(
        "records", F.array(*record_counts)
    )


def _is_blank() -> Column:
    return F.col("line").isin("", "\r")


def _propagate_quote_state(segments: DataFrame, window: WindowSpec) -> DataFrame:
    """Compute each text segment's ``begins`` and ``ends`` quote states for each initial state of the first segment.

    On input, ``ends`` is indexed by the segment's own initial state. A segment resets, preserves or flips the state.
    """
    end_if_outside, end_if_inside = (F.col("ends")[state] for state in _CASES)
    last_reset = F.last(
        F.when(end_if_outside == end_if_inside, end_if_outside + F.col("flips")),
        ignorenulls=True,
    ).over(window)
    return (
        segments.withColumn(
            "flips", F.count_if(end_if_outside > end_if_inside).over(window)
        )
        .withColumn(
            "ends",
            F.array(
                *[
                    (F.coalesce(last_reset, F.lit(state)) + F.col("flips")) % 2
                    for state in _CASES
                ]
            ),
        )
        .withColumn(
            "begins", F.coalesce(F.lag("ends").over(window), F.lit(list(_CASES)))
        )
        .drop("flips")
    )


def _resolve_split_states(lines: DataFrame) -> DataFrame:
    """Compute each split's actual initial quote state (``case``) and the number of records that start before it."""
    splits = lines.groupBy("path", "split", "size", "modified_at").agg(
        F.array(*[F.max_by(F.col("ends")[state], "place") for state in _CASES]).alias(
            "ends"
        ),
        F.array(*[F.max(F.col("records")[state]) for state in _CASES]).alias("records"),
        F.max("place").alias("last_place"),
        F.sum("bytes").alias("bytes"),
        F.bit_xor(F.xxhash64("line")).alias("digest"),
    )
    file_window = Window.partitionBy("path").orderBy("split")
    record_count = F.col("records")[F.col("case")]
    splits = _propagate_quote_state(splits, file_window).withColumn(
        "case", F.col("begins")[_OUTSIDE]
    )
    return splits.withColumn(
        "records_before", F.sum(record_count).over(file_window) - record_count
    ).drop("begins", "ends", "records")


def _assign_file_ids(splits: DataFrame) -> DataFrame:
    files = splits.groupBy("path", "size", "modified_at").agg(
        F.sum("bytes").alias("bytes"),
        F.bit_xor("digest").alias("digest"),
        F.max("split").alias("last_split"),
    )
    # Files with the same fingerprint are duplicates, so the order in which they are numbered does not matter.
    fingerprint = [F.substring_index("path", "/", -1), "size", "digest"]
    copy_no = F.row_number().over(Window.partitionBy(*fingerprint).orderBy("path"))
    lacks_trailing_newline = (F.col("size") + 1 - F.col("bytes")).isin(
        0, _BYTE_ORDER_MARK_SIZE
    )
    return files.select(
        "path",
        F.shiftrightunsigned(F.xxhash64(*fingerprint, copy_no), 1).alias("file_id"),
        F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B"))).alias("file_name"),
        F.col("modified_at").alias("sent_at"),
        F.when(lacks_trailing_newline, F.col("last_split")).alias("unended_split"),
    )


def _assemble_records(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Return ``file_id, record_no, record``, with the header as record 0. Only multiline records are shuffled."""
    split_metadata = splits.select(
        "path",
        "split",
        "file_id",
        "case",
        "records_before",
        "last_place",
        "unended_split",
    )
    start_state, end_state, record_count = (
        F.col(name)[F.col("case")] for name in ("begins", "ends", "records")
    )
    is_unterminated = (F.col("split") == F.col("unended_split")) & (
        F.col("place") == F.col("last_place")
    )
    text = (
        F.when(is_unterminated, F.col("line"))
        .when(end_state == _INSIDE, F.concat("line", F.lit("\n")))
        .otherwise(F.regexp_replace("line", r"\r\z", ""))
    )
    fragments = (
        skew_aware_join(lines, split_metadata, ["path", "split"], skewed="neither")
        .filter((start_state == _INSIDE) | ~_is_blank())
        .withColumns(
            {"record_no": F.col("records_before") + record_count - 1, "record": text}
        )
    )
    is_single_line = (start_state == _OUTSIDE) & (end_state == _OUTSIDE)
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("split", "place", "record")))["record"], ""
    )
    multiline_records = (
        fragments.filter(~is_single_line)
        .groupBy("file_id", "record_no")
        .agg(record_text.alias("record"))
    )
    return (
        fragments.filter(is_single_line)
        .select(*multiline_records.columns)
        .unionByName(multiline_records)
    )
