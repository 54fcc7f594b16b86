"""Read and write the Zstandard seekable format: independent frames followed by a seek table of sizes and checksums.

The seek table is stored in a skippable frame, so any Zstandard decoder can read the file as a single stream.
"""

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from reelyard.llm.arrays import lengths_to_bounds

# Magic numbers and layouts from the format's specification.
_SKIPPABLE_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_SKIPPABLE_HEADER_FORMAT = "<II"
_ENTRY_DTYPE = np.dtype([("stored_size", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
_FOOTER_FORMAT = "<IBI"


class CorruptFileError(ValueError):
    """Raised when a file is truncated or fails checksum validation."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _pack_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER_FORMAT, magic, len(payload)) + payload


class SeekableWriter:
    def __init__(self, stream: BinaryIO, level: int):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries = []

    def write_frame(self, content: bytes) -> None:
        self._write(self._compressor.compress(content), content)

    def finish(self, metadata: bytes) -> None:
        """Write a checksummed metadata frame, which standard decoders skip, followed by the seek table."""
        self._write(
            _pack_skippable_frame(
                _SKIPPABLE_MAGIC,
                zstandard.ZstdCompressor(write_checksum=True).compress(metadata),
            ),
            b"",
        )
        footer = struct.pack(
            _FOOTER_FORMAT, len(self._entries), _CHECKSUM_FLAG, _FOOTER_MAGIC
        )
        self._stream.write(
            _pack_skippable_frame(
                _SEEK_TABLE_MAGIC,
                np.array(self._entries, _ENTRY_DTYPE).tobytes() + footer,
            )
        )

    def _write(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries.append((len(frame), len(content), _checksum(content)))


class SeekableReader:
    """Reads byte ranges of the decompressed content, fetching and validating only the frames that contain them."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        self._last_frame = (-1, b"")
        self.frames_read = 0
        footer_size = struct.calcsize(_FOOTER_FORMAT)
        footer_offset = max(file.size() - footer_size, 0)
        num_frames, descriptor, magic = struct.unpack(
            _FOOTER_FORMAT, file.read_at(footer_size, footer_offset).ljust(footer_size)
        )
        table_size = num_frames * _ENTRY_DTYPE.itemsize
        if (descriptor, magic) != (
            _CHECKSUM_FLAG,
            _FOOTER_MAGIC,
        ) or not 0 < table_size <= footer_offset:
            raise CorruptFileError("The file does not end in a seek table")
        entries = np.frombuffer(
            file.read_at(table_size, footer_offset - table_size), _ENTRY_DTYPE
        )
        self._checksums = entries["checksum"]
        self._stored_bounds = lengths_to_bounds(entries["stored_size"])
        self._bounds = lengths_to_bounds(entries["size"])
        if (
            self._stored_bounds[-1]
            + struct.calcsize(_SKIPPABLE_HEADER_FORMAT)
            + table_size
            != footer_offset
        ):
            raise CorruptFileError("The seek table does not match the size of the file")

    def note(self) -> bytes:
        return self._decompress(
            self._stored(len(self._checksums) - 1)[
                struct.calcsize(_SKIPPABLE_HEADER_FORMAT) :
            ]
        )

    def read(self, start: int, end: int) -> bytes:
        first_frame, last_frame = (
            np.searchsorted(self._bounds, [start, end - 1], "right") - 1
        )
        return b"".join(
            self._frame(frame_idx)[
                max(start - self._bounds[frame_idx], 0) : end - self._bounds[frame_idx]
            ]
            for frame_idx in range(first_frame, last_frame + 1)
        )

    def _frame(self, frame_idx: int) -> bytes:
        if self._last_frame[0] != frame_idx:
            content = self._decompress(self._stored(frame_idx))
            expected_size = self._bounds[frame_idx + 1] - self._bounds[frame_idx]
            if (len(content), _checksum(content)) != (
                expected_size,
                self._checksums[frame_idx],
            ):
                raise CorruptFileError(f"Frame {frame_idx} does not match its checksum")
            self._last_frame = (frame_idx, content)
            self.frames_read += 1
        return self._last_frame[1]

    def _stored(self, frame_idx: int) -> bytes:
        start, end = self._stored_bounds[frame_idx : frame_idx + 2]
        return self._file.read_at(end - start, start)

    def _decompress(self, frame: bytes) -> bytes:
        try:
            return self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise CorruptFileError(str(error)) from error
