"""Character n-gram models stored as sorted hash arrays, and the executor-side code that scores texts with them."""

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelyard.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_bounds,
    bytes_of,
    concat_ranges,
)

_SPACE = ord(" ")
# The lowest order backs off to a uniform distribution over this many characters.
_ALPHABET_SIZE = 2**16


class TextNgrams(NamedTuple):
    """Dictionary-encoded n-grams. For text ``i``, ``ids[bounds[i]:bounds[i + 1]]`` indexes the rows of ``distinct``."""

    distinct: np.ndarray
    ids: np.ndarray
    bounds: np.ndarray


def extract_ngrams(texts: pa.Array, order: int) -> TextNgrams:
    """Extract one n-gram of code points per character of each text. Texts must be valid UTF-8.

    Letters are lowercased, combining marks are preserved, and each run of other characters collapses to one space.
    Each text is left-padded with spaces and ends with one space. Null texts and texts without letters have no n-grams.
    """
    utf8 = bytes_of(texts)
    codepoints = np.frombuffer(
        utf8.values.tobytes().decode().encode("utf-32-le"), np.uint32
    )
    bounds = utf8.bounds - np.searchsorted(
        np.flatnonzero(utf8.values >> 6 == 2), utf8.bounds
    )
    char_map = np.zeros(codepoints.max(initial=0) + 1, np.uint32)
    is_letter = np.zeros(codepoints.max(initial=0) + 1, bool)
    char_map[codepoints] = _SPACE
    for codepoint in np.flatnonzero(char_map):
        category = unicodedata.category(chr(codepoint))[0]
        is_letter[codepoint] = category == "L"
        char_map[codepoint] = (
            ord(chr(codepoint).lower()[0]) if category in "LM" else _SPACE
        )
    has_letter = segment_sums(is_letter[codepoints], bounds) > 0

    characters = np.insert(char_map[codepoints], bounds[1:], _SPACE)
    is_extra_space = (characters == _SPACE) & np.append(True, characters[:-1] == _SPACE)
    bounds = bounds + np.arange(len(bounds))
    bounds -= np.searchsorted(np.flatnonzero(is_extra_space), bounds)
    characters = np.insert(
        characters[~is_extra_space], np.repeat(bounds, order - 1), _SPACE
    )

    counts = np.diff(bounds) * has_letter
    starts = concat_ranges(bounds[:-1] + np.arange(len(texts)) * (order - 1), counts)
    columns = [
        characters[offset : len(characters) - order + 1 + offset]
        for offset in range(order)
    ]
    encoded = pa.array(
        hash_ngrams(columns, len(columns[0]))[starts]
    ).dictionary_encode()
    ids = encoded.indices.to_numpy().astype(np.intp)
    distinct_starts = np.empty(len(encoded.dictionary), np.int64)
    distinct_starts[ids] = starts
    return TextNgrams(
        characters[distinct_starts[:, None] + np.arange(order)],
        ids,
        lengths_to_bounds(counts),
    )


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment between consecutive bounds. The bounds must span all of ``values``."""
    sums = np.zeros(len(bounds) - 1)
    is_nonempty = np.diff(bounds) > 0
    sums[is_nonempty] = np.add.reduceat(values, bounds[:-1][is_nonempty])
    return sums


def hash_ngrams(columns: Sequence[np.ndarray], num_ngrams: int) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each n-gram, given one column of code points per position."""
    hashes = np.zeros(num_ngrams, np.uint64)
    for column in columns:
        hashes += column
        hashes *= GOLDEN_RATIO_64
    return hashes


class HashArray(NamedTuple):
    """An n-gram lookup table, stored as parallel arrays of sorted hashes and numeric values."""

    hashes: np.ndarray
    values: np.ndarray

    def look_up(self, hashes: np.ndarray, default: float) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(hashes), default)
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


class Order(NamedTuple):
    """One order of an interpolated model, with discounted probabilities (``shares``) and backoff weights (``rests``).

    P(c | context) = shares[context + c] + rests[context] * P(c | shorter context)
    """

    shares: HashArray
    rests: HashArray

    @classmethod
    def of(cls, ngrams: np.ndarray, probs: np.ndarray) -> "Order":
        """Build from n-grams as rows of code points. A context's backoff weight is its unassigned probability mass."""
        hashes = hash_ngrams(ngrams.T, len(ngrams))
        sort_idx = np.argsort(hashes)
        contexts, context_ids = np.unique(
            hash_ngrams(ngrams.T[:-1], len(ngrams))[sort_idx], return_inverse=True
        )
        backoff = 1 - np.bincount(context_ids, probs[sort_idx])
        return cls(
            HashArray(hashes[sort_idx], probs[sort_idx].astype(np.float32)),
            HashArray(contexts, np.float32(backoff)),
        )


def probabilities(model: Sequence[Order], ngrams: np.ndarray) -> np.ndarray:
    """Return P(last character | context) for each n-gram. ``model`` lists its orders from lowest to highest."""
    probs = np.full(len(ngrams), 1 / _ALPHABET_SIZE)
    for length, order in enumerate(model, 1):
        suffix = ngrams.T[-length:]
        backoff = order.rests.look_up(hash_ngrams(suffix[:-1], len(ngrams)), 1.0)
        probs = (
            order.shares.look_up(hash_ngrams(suffix, len(ngrams)), 0.0)
            + backoff * probs
        )
    return probs


def cross_entropies(
    models: Sequence[Sequence[Order]], ngrams: TextNgrams
) -> np.ndarray:
    """Return bits per character for each text (rows) under each model (columns). Texts without n-grams score zero."""
    lengths = np.maximum(np.diff(ngrams.bounds), 1)
    entropies = np.empty((len(lengths), len(models)))
    for model_idx, model in enumerate(models):
        bits = -np.log2(probabilities(model, ngrams.distinct))
        entropies[:, model_idx] = (
            segment_sums(bits[ngrams.ids], ngrams.bounds) / lengths
        )
    return entropies
