import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from reelyard.llm import queries
from reelyard.llm.seekable import CorruptFileError, SeekableReader, SeekableWriter
from reelyard.llm.token_frames import (
    read_manifest,
    read_token_frames,
    write_token_frames,
)
from reelyard.llm.tokenizing import tokenizer_file
from tests.llm.corpora import (
    create_documents_df,
    generate_repetitive_texts,
    build_rows_with_edge_cases,
)
from tests.support import assert_same_rows, read_rows, collect_rows

ROWS = build_rows_with_edge_cases(
    [*generate_repetitive_texts(seed=0, scale=12), "a very long text " * 20_000]
)


@pytest.fixture(scope="module")
def path():
    return tokenizer_file(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text, end_id=0: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, path):
    output_dir = tmp_path_factory.mktemp("token files")
    write_token_frames(
        create_documents_df(spark, ROWS[::-1]),
        str(output_dir),
        path,
        frame_tokens=500,
        file_tokens=3_000,
    )
    return output_dir


def test_documents_round_trip_in_id_order(spark, folder, ids_of):
    stored_rows = sorted(
        collect_rows(read_token_frames(spark, str(folder))),
        key=lambda row: row["start"],
    )

    assert Counter((row["doc_id"], *row["ids"]) for row in stored_rows) == Counter(
        (n, *ids_of(text)) for n, text in ROWS
    )
    assert [row["doc_id"] for row in stored_rows] == sorted(
        (n for n, _ in ROWS), key=lambda n: (n is not None, n or 0)
    )
    assert [row["start"] for row in stored_rows] == [
        0,
        *np.cumsum([row["n_tokens"] for row in stored_rows])[:-1],
    ]

    compressed = b"".join(file.read_bytes() for file in sorted(folder.glob("*.zst")))
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, "<u2").tolist() == [
        token for row in stored_rows for token in row["ids"]
    ]
    assert read_manifest(spark, str(folder)).count() > 8


def test_looks_up_documents_by_id(spark, folder, ids_of):
    lookup_ids_df = spark.createDataFrame(
        [(n,) for n in (-7, 5, 5, 77, 10**9, -100, None)], "doc_id bigint"
    )

    result_rows = collect_rows(read_token_frames(spark, str(folder), lookup_ids_df))

    expected = Counter((n, *ids_of(text)) for n, text in ROWS if n in (-7, 5, 77))
    assert Counter((row["doc_id"], *row["ids"]) for row in result_rows) == expected


def test_corrupt_frame_affects_only_its_own_documents(spark, tmp_path, path):
    docs_df = create_documents_df(spark, [(1, "the first text")]).union(
        create_documents_df(spark, [(2, "the second text")])
    )
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    write_token_frames(docs_df, str(tmp_path), path, end_id=70_000, frame_tokens=4)
    (file,) = tmp_path.glob("*.zst")
    corrupted = bytearray(file.read_bytes())
    corrupted[12] ^= 1
    file.write_bytes(corrupted)

    assert (
        read_token_frames(spark, str(tmp_path), docs_df.filter("doc_id = 2"))
        .first()
        .ids[-1]
        == 70_000
    )
    with pytest.raises(Exception, match="checksum"):
        read_token_frames(spark, str(tmp_path)).collect()


def test_reader_reads_only_required_frames_and_rejects_truncated_files():
    sink = pa.BufferOutputStream()
    writer = SeekableWriter(sink, level=3)
    for frame_index in range(50):
        writer.write_frame(bytes([frame_index]) * 10)
    writer.finish(b"a note")
    content = sink.getvalue()

    reader = SeekableReader(pa.BufferReader(content))

    assert (reader.read(208, 221), reader.frames_read) == (
        bytes([20] * 2 + [21] * 10 + [22]),
        3,
    )
    assert reader.note() == b"a note"
    for truncated in (content[:-1], content[1:], content[:3]):
        with pytest.raises(CorruptFileError):
            SeekableReader(pa.BufferReader(truncated))


def test_empty_input_writes_empty_corpus_that_is_not_overwritten(spark, tmp_path, path):
    write_token_frames(create_documents_df(spark, []), str(tmp_path), path)

    assert read_token_frames(spark, str(tmp_path)).count() == 0
    assert (
        read_token_frames(
            spark, str(tmp_path), create_documents_df(spark, [(1, "")])
        ).count()
        == 0
    )
    with pytest.raises(FileExistsError):
        write_token_frames(create_documents_df(spark, ROWS), str(tmp_path), path)


def test_query_matches_reference_tokenizer(spark, sample_dir, ids_of):
    expected, start = [], 0
    for doc in sorted(
        read_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    ):
        token_ids = np.array(ids_of(doc["text"]), "<u4")
        expected.append(
            {
                "doc_id": doc["doc_id"],
                "start": start,
                "n_tokens": len(token_ids),
                "ids_crc32": zlib.crc32(token_ids),
            }
        )
        start += len(token_ids)

    assert_same_rows(queries.token_frames(spark, sample_dir), expected)
