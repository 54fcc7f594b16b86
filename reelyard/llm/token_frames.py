"""Store a tokenized corpus as seekable Zstandard files that support random access by document.

A corpus is a directory containing:

* ``tokens-<range>-<number>.zst``: 2- or 4-byte little-endian token IDs in independent frames aligned to document
  starts, followed by a document index in a skippable frame and a seek table with per-frame checksums.
  Decompressing the files in name order yields the token IDs of all documents by ascending ``doc_id``.
* ``manifest``: a Parquet table with one row per file. It is written last, so it also marks the corpus as complete.

Tasks open the files through ``pyarrow.fs``, so the directory must be on a shared mount, HDFS, S3, GCS or Azure.
"""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelyard.llm.arrays import RaggedArray, as_binary, lengths_to_bounds, split_batches
from reelyard.llm.corpus import get_partition_count, total_text_bytes
from reelyard.llm.seekable import SeekableReader, SeekableWriter
from reelyard.llm.tokenizing import (
    ENCODE_BATCH_BYTES,
    CachedEncoder,
    library_encoder,
    library_tokenizer,
    read_definition,
)
from reelyard.llm.workers import cache_per_worker
from reelyard.operators.sizing import shuffle_partitions
from reelyard.sources.files import SharedPath
from reelyard.sources.scratch import materialize, scratch_scope

_FILES_SCHEMA = "file string, first_doc_id bigint, last_doc_id bigint, n_docs bigint, n_tokens bigint, id_bytes int"
_MANIFEST_SCHEMA = f"{_FILES_SCHEMA}, start bigint"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])

_TEXT_BYTES_PER_TASK = 512 * 2**20
_TOKENS_PER_BATCH = 2**21
_DOCUMENTS_PER_FILE = 1_000_000
# Caps the doc_id ranges that a lookup collects and broadcasts at 16 MB. Reached at about 500 TB of text.
_MAX_FILES_PER_LOOKUP = 1_000_000

Document = tuple[int | None, np.ndarray]


def write_token_frames(
    docs: DataFrame,
    corpus_dir: str,
    tokenizer_path: str,
    end_id: int = 0,
    frame_tokens: int = 2**15,
    file_tokens: int = 2**29,
    compression_level: int = 3,
) -> None:
    """Tokenize each document, append ``end_id``, and write the token IDs to a new directory in ``doc_id`` order.

    Null text is treated as empty. Null doc IDs sort first, and rows with duplicate doc IDs are all written, ordered
    by text hash. Empty input produces an empty manifest. Task retries are idempotent, and each file is renamed to
    its final path only after it is fully written.
    """
    spark = docs.sparkSession
    definition = read_definition(tokenizer_path)
    if not 0 <= end_id < 2**31:
        raise ValueError("end_id must be a non-negative int")
    if SharedPath(spark, corpus_dir).has_data():
        raise FileExistsError(f"{corpus_dir} is not empty")
    corpus_dir = SharedPath(spark, corpus_dir).qualified()
    id_dtype = np.dtype(
        "<u2"
        if max(end_id, *library_tokenizer(definition).get_vocab().values()) < 2**16
        else "<u4"
    )
    get_encoder = cache_per_worker(spark, partial(library_encoder, definition))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = _encode_documents(batches, get_encoder, end_id, id_dtype)
        for file_number, first_doc in zip(count(), documents):
            file_name = (
                f"tokens-{TaskContext.get().partitionId():07d}-{file_number:05d}.zst"
            )
            doc_index = _write_file(
                f"{corpus_dir}/{file_name}",
                chain([first_doc], documents),
                frame_tokens,
                file_tokens,
                compression_level,
            )
            doc_id_range = pc.min_max(_doc_ids(doc_index))
            yield pa.record_batch(
                {
                    "file": [file_name],
                    "first_doc_id": [doc_id_range["min"]],
                    "last_doc_id": [doc_id_range["max"]],
                    "n_docs": [len(doc_index)],
                    "n_tokens": [doc_index["n_tokens"].sum()],
                    "id_bytes": pa.array([id_dtype.itemsize], pa.int32()),
                }
            )

    # The last key acts as a salt: identical rows can go in any order, so they may span several range partitions.
    sort_keys = ["doc_id", "tie", "split"]
    keyed_df = docs.select(
        F.col("doc_id").cast("bigint"), "text", F.xxhash64("text").alias("tie")
    )
    partitioned_df = keyed_df.withColumn("split", F.spark_partition_id())
    partitioned_df = partitioned_df.repartitionByRange(
        get_partition_count(docs, total_text_bytes(docs), _TEXT_BYTES_PER_TASK),
        *sort_keys,
    )
    with scratch_scope(spark):
        sorted_df = partitioned_df.sortWithinPartitions(*sort_keys).select(
            "doc_id", "text"
        )
        files = materialize(sorted_df.mapInArrow(write_partition, _FILES_SCHEMA))
        start_offset = F.sum("n_tokens").over(Window.orderBy("file")) - F.col(
            "n_tokens"
        )
        files.withColumn("start", start_offset).write.parquet(f"{corpus_dir}/manifest")


def read_manifest(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return one row per file with its name, doc ID range, counts and global token offset (``start``)."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{corpus_dir}/manifest")


def read_token_frames(
    spark: SparkSession,
    corpus_dir: str,
    doc_ids: DataFrame | None = None,
    as_bytes: bool = False,
) -> DataFrame:
    """Read ``doc_id, start, n_tokens, ids`` for all documents, or only for those listed in ``doc_ids``.

    ``start`` is the document's global token offset. ``ids`` is an int array, or little-endian uint32 bytes if
    ``as_bytes`` is set. Only frames containing a requested document are read, and their checksums are verified.
    """
    corpus_dir = SharedPath(spark, corpus_dir).qualified()
    files = read_manifest(spark, corpus_dir)
    no_filter = F.lit(None).cast("array<bigint>")
    files = (
        files.withColumn("wanted", no_filter)
        if doc_ids is None
        else _locate_files(files, doc_ids)
    )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            for batch_doc_ids, offsets, tokens in _read_file(
                f"{corpus_dir}/{entry['file']}", entry["id_bytes"], entry["wanted"]
            ):
                ids_col = (
                    as_binary(tokens.values, tokens.bounds)
                    if as_bytes
                    else tokens.to_arrow()
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch_doc_ids,
                        "start": entry["start"] + offsets,
                        "n_tokens": tokens.lengths,
                        "ids": ids_col,
                    }
                )

    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if as_bytes else 'array<int>'}"
    return files.repartition(shuffle_partitions(files)).mapInArrow(read_files, schema)


def _locate_files(files: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Prune the manifest to files whose range covers a requested doc ID, listing those IDs in ``wanted``."""
    files = files.dropna(subset="first_doc_id").withColumn(
        "number", F.row_number().over(Window.orderBy("file")) - 1
    )
    ranges = (
        files.select("first_doc_id", "last_doc_id")
        .limit(_MAX_FILES_PER_LOOKUP + 1)
        .toArrow()
    )
    if len(ranges) > _MAX_FILES_PER_LOOKUP:
        raise ValueError(
            f"Documents can be looked up in at most {_MAX_FILES_PER_LOOKUP} files"
        )
    broadcast_bounds = files.sparkSession.sparkContext.broadcast(
        [np.sort(column.to_numpy()) for column in ranges.columns]
    )

    @F.arrow_udf("first bigint, stop bigint")
    def find_file_range(ids: pa.Array) -> pa.Array:
        min_ids, max_ids = broadcast_bounds.value
        file_range = np.searchsorted(max_ids, ids.to_numpy()), np.searchsorted(
            min_ids, ids.to_numpy(), "right"
        )
        return pa.StructArray.from_arrays(file_range, ["first", "stop"])

    requested_df = (
        doc_ids.select(F.col("doc_id").cast("bigint"))
        .dropna()
        .withColumn("files", find_file_range("doc_id"))
    )
    file_numbers = F.expr(
        "slice(sequence(files.first, files.stop), 1, files.stop - files.first)"
    )
    ids_by_file = requested_df.select(
        "doc_id", F.explode(file_numbers).alias("number")
    ).groupBy("number")
    return files.join(
        ids_by_file.agg(F.collect_set("doc_id").alias("wanted")), "number"
    )


def _file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-qualified URI to a ``pyarrow.fs`` filesystem and path."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri.removeprefix("file:")))


def _encode_documents(
    batches: Iterator[pa.RecordBatch],
    get_encoder: Callable[[], CachedEncoder],
    end_id: int,
    id_dtype: np.dtype,
) -> Iterator[Document]:
    for batch in split_batches(batches, ENCODE_BATCH_BYTES):
        tokens = get_encoder()(batch["text"])
        with_eos = np.insert(tokens.values.astype(id_dtype), tokens.bounds[1:], end_id)
        yield from zip(
            batch["doc_id"].to_pylist(),
            np.split(with_eos, lengths_to_bounds(tokens.lengths + 1)[1:-1]),
        )


def _write_file(
    uri: str,
    documents: Iterable[Document],
    frame_tokens: int,
    file_tokens: int,
    compression_level: int,
) -> np.ndarray:
    """Write documents until the file is full or the input is exhausted, and return the file's document index."""
    file_system, path = _file_system(uri)
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{parent_dir}/_draft-{uuid.uuid4().hex}"
    file_system.create_dir(parent_dir)
    entries = []
    tokens_in_file = 0
    buffer = bytearray()
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        writer = SeekableWriter(stream, compression_level)

        def flush(frame_bytes: int) -> None:
            for start in range(0, len(buffer), frame_bytes):
                writer.write_frame(bytes(buffer[start : start + frame_bytes]))
            buffer.clear()

        for doc_id, tokens in documents:
            if len(buffer) + tokens.nbytes > frame_tokens * tokens.itemsize:
                flush(frame_tokens * tokens.itemsize)
            buffer.extend(tokens.tobytes())
            entries.append((doc_id or 0, doc_id is not None, len(tokens)))
            tokens_in_file += len(tokens)
            if tokens_in_file >= file_tokens or len(entries) >= _DOCUMENTS_PER_FILE:
                break
        flush(frame_tokens * tokens.itemsize)
        doc_index = np.array(entries, _DOCUMENT_DTYPE)
        writer.finish(doc_index.tobytes())
    file_system.move(temp_path, path)
    return doc_index


def _doc_ids(doc_index: np.ndarray) -> pa.Array:
    return pa.array(doc_index["doc_id"].copy(), mask=~doc_index["has_id"])


def _read_file(
    uri: str, id_bytes: int, doc_ids: list[int] | None
) -> Iterator[tuple[pa.Array, np.ndarray, RaggedArray]]:
    """Yield a file's documents in batches of (doc IDs, token offsets within the file, token IDs)."""
    file_system, path = _file_system(uri)
    with file_system.open_input_file(path) as file:
        reader = SeekableReader(file)
        doc_index = np.frombuffer(reader.note(), _DOCUMENT_DTYPE)
        lengths = doc_index["n_tokens"]
        bounds = lengths_to_bounds(doc_index["n_tokens"])
        rows = np.arange(len(doc_index))
        if doc_ids is not None:
            rows = rows[doc_index["has_id"] & np.isin(doc_index["doc_id"], doc_ids)]
        for batch_rows in np.split(
            rows,
            1 + np.flatnonzero(np.diff(np.cumsum(lengths[rows]) // _TOKENS_PER_BATCH)),
        ):
            content = b"".join(
                reader.read(bounds[row] * id_bytes, bounds[row + 1] * id_bytes)
                for row in batch_rows
            )
            tokens = np.frombuffer(content, f"<u{id_bytes}").astype("<i4")
            yield _doc_ids(doc_index[batch_rows]), bounds[batch_rows], RaggedArray(
                tokens, lengths_to_bounds(lengths[batch_rows])
            )
