"""NumPy views of the Arrow batches that a task receives, and hashing over them."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Text is worked on in slices of this size, so a task's memory does not depend on how long the rows are.
SLICE_BYTES = 2 * 2**20


class RaggedArray(NamedTuple):
    """Sequences laid end to end: sequence ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from ``starts[i]`` up to ``starts[i] + lengths[i]``, for one ``i`` after another."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """For each position below ``size``, whether it lies in one of the half-open intervals."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(steps[:size]) > 0


def changes(*columns: np.ndarray) -> np.ndarray:
    """True for the first row, and for each row that differs from the one before it."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def hash_columns(*columns: np.ndarray | int) -> np.ndarray:
    """A well-spread unsigned 64-bit hash per row of integer columns, of which the first is an array."""
    state = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        state += np.asarray(column).astype(np.uint64, copy=False)
        state += GOLDEN_RATIO_64
        for shift, multiplier in zip((30, 27), _MULTIPLIERS):
            state ^= state >> shift
            state *= multiplier
        state ^= state >> 31
    return state


class SliceHashes:
    """Gives a polynomial hash of each ``symbols[start:end]``, in constant time per slice."""

    def __init__(self, symbols: np.ndarray):
        powers, self._inverse_powers = (
            np.cumprod(np.full(len(symbols), base, np.uint64))
            for base in (GOLDEN_RATIO_64, pow(int(GOLDEN_RATIO_64), -1, 2**64))
        )
        self._sums = np.cumulative_sum(powers * symbols, include_initial=True)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]


def row_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive rows with at most so many bytes of text together. A longer text has a slice to itself."""
    bounds = lengths_to_bounds(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The batches, cut by `row_slices` of their column ``text``."""
    return (
        batch[rows]
        for batch in batches
        for rows in row_slices(batch["text"], max_bytes)
    )


def bytes_of(texts: pa.Array | pa.ChunkedArray) -> RaggedArray:
    """The bytes of each string or binary value; none for a null."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return RaggedArray(np.empty(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def as_binary(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """One binary value per sequence, holding its items' bytes."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For each position, the eight bytes from there as one little-endian number, with zeros beyond the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def word_hashes(texts: pa.Array | pa.ChunkedArray) -> RaggedArray:
    """A 64-bit hash of each word of each text, where words are separated by ASCII white space."""
    data, bounds = bytes_of(texts)
    in_word = (data != 32) & (data - 9 > 4)
    goes_on = np.zeros(len(data) + 1, bool)
    goes_on[1:-1] = in_word[1:] & in_word[:-1]
    goes_on[bounds] = False
    starts = np.flatnonzero(in_word & ~goes_on[:-1])
    ends = np.flatnonzero(in_word & ~goes_on[1:]) + 1
    chunks = sliding_uint64(data)

    def chunk_hashes(at: np.ndarray, end: np.ndarray) -> np.ndarray:
        left = (end - at).astype(np.uint64)
        return hash_columns(chunks[at] << (64 - 8 * np.minimum(left, 8)), left)

    hashes = chunk_hashes(starts, ends)
    long = np.flatnonzero(ends - starts > 8)
    further = (ends[long] - starts[long] - 1) // 8
    word = np.repeat(long, further)
    np.add.at(
        hashes,
        word,
        chunk_hashes(
            starts[word] + 8 * concat_ranges(np.ones_like(long), further), ends[word]
        ),
    )
    return RaggedArray(hashes, np.searchsorted(starts, bounds))
