"""Tokenizer loading, and a per-worker cache that avoids re-encoding repeated words."""

import json
import os
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from reelyard.llm.arrays import RaggedArray, as_binary, bytes_of

# Maps a batch of texts to their token IDs.
Encode = Callable[[list[str]], Iterable[Sequence[int]]]

# Target batch size. Each CachedEncoder call scans the whole cache, so batches must be large enough to amortize it.
ENCODE_BATCH_BYTES = 8 * 2**20

_CACHE_BYTES = 64 * 2**20
_BYTES_PER_CALL = 2**17

# Tokenizer steps known to process a word independently of the text after it: Unicode normalization,
# lowercasing, whitespace collapsing, and a split pattern whose matches contain no whitespace.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_SPLITTER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))


def read_definition(path: str) -> dict:
    """Load a ``tokenizers`` JSON definition, disabling truncation and padding so texts are encoded in full."""
    return json.loads(Path(path).read_text(encoding="utf-8")) | {
        "truncation": None,
        "padding": None,
    }


def library_tokenizer(definition: dict) -> Tokenizer:
    # Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(json.dumps(definition))


def supports_per_word_encoding(definition: dict) -> bool:
    """Return whether splitting text at word-to-whitespace boundaries is guaranteed to preserve its token IDs."""

    def get_steps(stage: str, sequence_key: str) -> list[dict]:
        step = definition[stage]
        return step.get(sequence_key, [step]) if step else []

    splitter = next(iter(get_steps("pre_tokenizer", "pretokenizers")), {})
    is_byte_level = splitter.get("type") == "ByteLevel"
    is_safe_byte_level = (
        is_byte_level and splitter.get("use_regex") and not splitter["add_prefix_space"]
    )
    return (
        (splitter == _WORD_SPLITTER or bool(is_safe_byte_level))
        and all(
            step in _LOCAL_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and all(
            [token["content"]] == token["content"].split()
            for token in definition["added_tokens"]
        )
        and not any(token["rstrip"] for token in definition["added_tokens"])
        and not definition["model"].get("dropout")
    )


class CachedEncoder:
    """Encodes text columns through a size-bounded cache, calling ``encode`` only on cache misses.

    The cached pieces are words with their leading whitespace if ``word_by_word`` is set, and whole texts otherwise.
    """

    def __init__(
        self, encode: Encode, word_by_word: bool, cache_bytes: int = _CACHE_BYTES
    ):
        self._encode = encode
        self._word_by_word = word_by_word
        self._cache_bytes = cache_bytes
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> RaggedArray:
        """Return the token IDs of each text. Nulls produce no tokens, and invalid UTF-8 is replaced with U+FFFD."""
        text_bytes = bytes_of(texts)
        split_offsets = self._cuts(text_bytes)
        pieces = as_binary(text_bytes.values, split_offsets).dictionary_encode()
        tokens = self._ids_of(pieces.dictionary).take(pieces.indices)
        bounds = tokens.offsets.to_numpy().astype(np.int64)[
            np.searchsorted(split_offsets, text_bytes.bounds)
        ]
        return RaggedArray(tokens.values.to_numpy(), bounds)

    def _cuts(self, text_bytes: RaggedArray) -> np.ndarray:
        data = text_bytes.values
        is_boundary = np.zeros(len(text_bytes.values) + 1, bool)
        if self._word_by_word:
            # Visible ASCII and two-byte characters from U+00C0 onward are never whitespace.
            ends_word = data - 0x21 < 0x5E
            ends_word[1:] |= data[:-1] - 0xC3 < 0x1D
            is_boundary[1:-1] = ends_word[:-1] & (
                (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
            )
        is_boundary[text_bytes.bounds] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, pieces: pa.BinaryArray) -> pa.ListArray:
        piece_indices = (
            pc.index_in(self._pieces, value_set=pieces).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(pieces), -1)
        cache_indices[piece_indices[piece_indices >= 0]] = np.flatnonzero(
            piece_indices >= 0
        )
        misses = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(len(misses))

        batch_size = 1 + len(misses) * _BYTES_PER_CALL // (misses.nbytes + 1)
        encoded = [
            self._encode_anew(misses[start : start + batch_size])
            for start in range(0, len(misses), batch_size)
        ]
        self._pieces, self._ids = pa.concat_arrays(
            [self._pieces, misses]
        ), pa.concat_arrays([self._ids, *encoded])
        tokens = self._ids.take(cache_indices)
        if self._pieces.nbytes + self._ids.nbytes > self._cache_bytes:
            self._pieces, self._ids = pieces, tokens
        return tokens

    def _encode_anew(self, pieces: pa.BinaryArray) -> pa.ListArray:
        texts = [
            piece.decode(errors="replace")
            for piece in pieces.to_numpy(zero_copy_only=False)
        ]
        return pa.array(self._encode(texts), self._ids.type)


def library_encoder(definition: dict) -> CachedEncoder:
    """Build a cached encoder that matches the ``tokenizers`` library's output with ``add_special_tokens=False``."""
    tokenizer = library_tokenizer(definition)

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    return CachedEncoder(encode, supports_per_word_encoding(definition))
