"""Byte-pair encoding and decoding of text columns with a tokenization automaton.

The ``tokenizers`` library is only used for normalization and pre-tokenization, as configured in the tokenizer file.
The merges are compiled into a `TokenAutomaton`, which is broadcast. Its size depends only on the vocabulary.
"""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from reelyard.llm.arrays import row_slices
from reelyard.llm.bpe_automaton import TokenAutomaton
from reelyard.llm.tokenizing import (
    ENCODE_BATCH_BYTES,
    CachedEncoder,
    supports_per_word_encoding,
    library_tokenizer,
    read_definition,
)
from reelyard.llm.workers import cache_per_worker

# The automaton treats word-final characters as separate symbols, mapped to private-use code points starting here.
_FIRST_FINAL_LETTER = 0xF0000
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
_TOKENS_PER_SLICE = 2**21


class BpeCodec:
    """BPE encoder and decoder that matches the ``tokenizers`` library for a given tokenizer file.

    Special tokens are preserved but never added. Files that use options the automaton does not support, such as
    dropout or an unknown token, are rejected.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str):
        definition = read_definition(tokenizer_path)
        _check_supported(definition)
        self._separator = b" " if definition["decoder"] is None else b""
        self._encoder = cache_per_worker(spark, WordEncoder(definition).cached)
        self._labels = cache_per_worker(
            spark, partial(pa.array, _arc_labels(definition), pa.binary())
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as an array of integer token ids. Null text produces no tokens."""
        get_encoder = self._encoder

        @F.arrow_udf("array<int>")
        def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield from (
                    get_encoder()(texts[rows]).to_arrow()
                    for rows in row_slices(texts, ENCODE_BATCH_BYTES)
                )

        return bpe_encode(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text.

        Null input returns null. Unknown and null ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        get_labels = self._labels
        separator = self._separator

        @F.arrow_udf("string")
        def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                lengths = batch.value_lengths().fill_null(0).to_numpy()
                bounds = [
                    0,
                    *(
                        1
                        + np.flatnonzero(
                            np.diff(np.cumsum(lengths) // _TOKENS_PER_SLICE)
                        )
                    ),
                    len(batch),
                ]
                yield from (
                    _decode_sequences(batch[start:end], get_labels(), separator)
                    for start, end in zip(bounds, bounds[1:])
                )

        return bpe_decode(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of token ``ids`` and their ``decoded`` text, using one Python worker instead of two."""
        get_encoder = self._encoder
        get_labels = self._labels
        separator = self._separator

        @F.arrow_udf("ids array<int>, decoded string")
        def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for ids in (
                    get_encoder()(texts[rows]).to_arrow()
                    for rows in row_slices(texts, ENCODE_BATCH_BYTES)
                ):
                    yield pa.StructArray.from_arrays(
                        [ids, _decode_sequences(ids, get_labels(), separator)],
                        ["ids", "decoded"],
                    )

        return bpe_round_trip(text)


class WordEncoder:
    """Wraps a tokenizer's automaton, mapping words to its input symbols and its output labels to token ids."""

    def __init__(self, definition: dict):
        model = definition["model"]
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        final_chars = [
            token[0] for token in vocabulary if token and token[1:] == suffix
        ]
        self._final_letters = {
            char: chr(_FIRST_FINAL_LETTER + index) if suffix else char
            for index, char in enumerate(final_chars)
        }
        self._letters = frozenset(token for token in vocabulary if len(token) == 1)

        token_to_label = {char: char for char in sorted(self._letters)}
        token_to_label |= {
            char + suffix: symbol for char, symbol in self._final_letters.items()
        }
        alphabet = list(token_to_label.values())
        merges = []
        for left, right in (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ):
            merges.append(
                (token_to_label.get(left, left), token_to_label.get(right, right))
            )
            token_to_label[left + right] = "".join(merges[-1])
        self.automaton = TokenAutomaton(alphabet, merges)
        self._ids = {
            label: vocabulary[token] for token, label in token_to_label.items()
        }

        self._added = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        self._word_by_word = supports_per_word_encoding(definition)
        self._splitting = definition | {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }

    def encode_word(self, word: str) -> list[int]:
        """Encode a word as token ids, dropping out-of-vocabulary characters."""
        prefix = (
            word[:-1]
            if self._letters.issuperset(word)
            else "".join(filter(self._letters.__contains__, word[:-1]))
        )
        return [
            self._ids[label]
            for label in self.automaton.tokenize(
                prefix + self._final_letters.get(word[-1:], "")
            )
        ]

    def cached(self) -> CachedEncoder:
        tokenizer = library_tokenizer(self._splitting)
        normalize = (
            tokenizer.normalizer.normalize_str
            if tokenizer.normalizer is not None
            else str
        )
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        added_re = re.compile(
            f"({'|'.join(map(re.escape, sorted(self._added, key=len, reverse=True))) or '(?!)'})"
        )

        def encode(text: str) -> list[int]:
            ids = []
            for segment in added_re.split(text):
                if segment in self._added:
                    ids.append(self._added[segment])
                else:
                    for word, _ in pre_tokenize(normalize(segment)):
                        ids += self.encode_word(word)
            return ids

        return CachedEncoder(
            lambda texts: [encode(text) for text in texts], self._word_by_word
        )


def _check_supported(definition: dict) -> None:
    model = definition["model"]
    decoder = definition["decoder"]
    unsupported = [option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)]
    unsupported += [
        name
        for name in _UNSUPPORTED_TOKEN_OPTIONS
        if any(t[name] for t in definition["added_tokens"])
    ]
    if model.get("type") != "BPE":
        unsupported.append(f"a {model.get('type')} model")
    if definition["pre_tokenizer"] is None:
        unsupported.append("no pre-tokenizer")
    if decoder is not None and decoder["type"] != "ByteLevel":
        unsupported.append(f"a {decoder['type']} decoder")
    if unsupported:
        raise ValueError(f"Unsupported in a tokenizer: {', '.join(unsupported)}")


def _arc_labels(definition: dict) -> list[bytes | None]:
    """Build a lookup table from token id to the token's UTF-8 text, or to its raw bytes for a byte-level decoder."""
    id_to_token = {
        token_id: token for token, token_id in definition["model"]["vocab"].items()
    }
    id_to_token |= {
        token["id"]: token["content"] for token in definition["added_tokens"]
    }
    # Byte-level vocabularies map visible Latin-1 bytes to themselves and the rest to code points starting at U+0100.
    visible_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    char_to_byte = {chr(byte): byte for byte in visible_bytes}
    char_to_byte |= {
        chr(256 + n): byte
        for n, byte in enumerate(sorted(set(range(256)) - set(visible_bytes)))
    }

    def token_to_bytes(token: str) -> bytes:
        is_byte_level = definition[
            "decoder"
        ] is not None and char_to_byte.keys() >= set(token)
        return bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()

    return [
        token_to_bytes(id_to_token[i]) if i in id_to_token else None
        for i in range(max(id_to_token) + 1)
    ]


def _decode_sequences(
    sequences: pa.ListArray, labels: pa.Array, separator: bytes
) -> pa.Array:
    ids = sequences.flatten().fill_null(-1).to_numpy()
    tokens = labels.take(pa.array(ids, mask=(ids < 0) | (ids >= len(labels))))
    offsets = np.cumsum([0, *sequences.value_lengths().fill_null(0).to_numpy()])
    offsets -= np.searchsorted(pc.indices_nonzero(tokens.is_null()).to_numpy(), offsets)
    token_lists = pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), tokens.drop_null(), mask=sequences.is_null()
    )
    text_bytes = pc.binary_join(token_lists, separator)
    try:
        return text_bytes.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [data and data.decode(errors="replace") for data in text_bytes.to_pylist()],
            pa.string(),
        )
