import hashlib
import json
import random
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelyard.llm import queries
from reelyard.llm.bpe import BpeCodec, WordEncoder
from reelyard.llm.bpe_automaton import TokenAutomaton
from reelyard.llm.tokenizing import (
    CachedEncoder,
    supports_per_word_encoding,
    library_encoder,
    read_definition,
)
from reelyard.llm.tokenizing import tokenizer_file
from tests.llm.corpora import create_documents_df, build_rows_with_edge_cases
from tests.support import assert_same_rows, read_rows, collect_rows, write_text

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "　",
    "\x1c",
    "\x85",
    "'s",
    "'",
    "é",
    "́",
    "a",
    "the",
    "1",
    "İ",
    "Σ",
]
TEXTS = st.lists(
    st.sampled_from([*EDGE_CASE_FRAGMENTS, "<|endoftext|>", "</w>"])
    | st.text(max_size=4)
).map("".join)


@pytest.fixture(scope="module", params=[queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def path(request):
    return tokenizer_file(request.param)


@pytest.fixture(scope="module")
def encoders(path):
    definition = read_definition(path)
    assert supports_per_word_encoding(definition)
    return (
        Tokenizer.from_file(path),
        WordEncoder(definition).cached(),
        library_encoder(definition),
    )


def apply_merges_in_order(word: str, merges: list[tuple[str, str]]) -> list[str]:
    tokens = list(word)
    for merge in merges:
        pos = 0
        while pos < len(tokens) - 1:
            if (tokens[pos], tokens[pos + 1]) == merge:
                tokens[pos : pos + 2] = ["".join(merge)]
            pos += 1
    return tokens


@pytest.mark.parametrize("seed", range(25))
def test_automaton_matches_reference_bpe(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 12:
        merge = rng.choice(tokens), rng.choice(tokens)
        if "".join(merge) not in tokens and len("".join(merge)) < 7:
            merges.append(merge)
            tokens.append("".join(merge))

    automaton = TokenAutomaton("ab", merges)

    for word in (
        "".join(letters) for size in range(10) for letters in product("ab", repeat=size)
    ):
        assert automaton.tokenize(word) == apply_merges_in_order(word, merges)
    for sequence in product(tokens, repeat=3):
        assert automaton.accepts(sequence) == (
            list(sequence) == apply_merges_in_order("".join(sequence), merges)
        )


@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_cached_encoders_match_reference_tokenizer(encoders, texts):
    reference, *cached_encoders = encoders

    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]

    assert [
        encode(pa.array(texts)).to_arrow().to_pylist() for encode in cached_encoders
    ] == [expected, expected]


def test_full_vocabulary_encoding_matches_reference_tokenizer(encoders):
    reference, automaton_encoder, _ = encoders
    texts = [
        text.removesuffix("</w>")
        for text in reference.decode_batch(
            [[n] for n in range(reference.get_vocab_size())]
        )
    ]

    assert automaton_encoder(pa.array(texts)).to_arrow().to_pylist() == [
        e.ids for e in reference.encode_batch_fast(texts)
    ]


def test_encoding_is_correct_after_cache_overflow():
    encode = CachedEncoder(
        lambda texts: [list(text.encode()) for text in texts],
        word_by_word=True,
        cache_bytes=60,
    )

    for text in ("a b c d e f", "d e f g", "a a g"):
        assert bytes(encode(pa.array([text])).values.tolist()) == text.encode()


def test_column_encoding_and_decoding_match_reference_tokenizer(spark, path):
    reference = Tokenizer.from_file(path)
    codec = BpeCodec(spark, path)
    docs_df = create_documents_df(
        spark, build_rows_with_edge_cases(["a" * 100_001, "so many words " * 30_000])
    )

    decoded_col = codec.decode(codec.encode("text"))
    round_trip_df = docs_df.select(
        "text", codec.round_trip("text").alias("both"), decoded_col.alias("back")
    )

    for row in collect_rows(round_trip_df):
        ids = reference.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["both"] == {"ids": ids, "decoded": row["back"]}
        assert row["back"] == reference.decode(ids, skip_special_tokens=False)
    edge_case_ids_df = spark.createDataFrame(
        [(None,), ([],), ([64, None, -1, 10**6, 127, 65],)], "ids array<int>"
    )
    decoded = [row[0] for row in edge_case_ids_df.select(codec.decode("ids")).collect()]
    assert decoded == [None, "", reference.decode([64, 127, 65])]
    assert (
        create_documents_df(spark, []).select(codec.round_trip("text")).collect() == []
    )


def test_round_trip_query_matches_reference_on_sample_data(spark, sample_dir):
    reference = Tokenizer.from_file(tokenizer_file(queries.WORD_TOKENIZER))
    docs = read_rows(sample_dir, "documents")

    def build_expected_row(doc: dict) -> dict:
        ids = reference.encode(doc["text"], add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False)
        hash_inputs = {"ids_sha256": " ".join(map(str, ids)), "decoded_sha256": decoded}
        digests = {
            name: hashlib.sha256(text.encode()).hexdigest()
            for name, text in hash_inputs.items()
        }
        return {"doc_id": doc["doc_id"], "n_tokens": len(ids), **digests}

    assert_same_rows(
        queries.bpe_round_trip(spark, sample_dir),
        [build_expected_row(doc) for doc in docs],
    )


def test_rejects_dropout_and_out_of_order_merges(spark, tmp_path):
    definition = read_definition(tokenizer_file(queries.WORD_TOKENIZER))
    definition["model"]["dropout"] = 0.1

    with pytest.raises(ValueError, match="dropout"):
        BpeCodec(spark, write_text(tmp_path / "dropout.json", json.dumps(definition)))
    with pytest.raises(ValueError, match="before its parts"):
        TokenAutomaton("ab", [("ab", "a"), ("a", "b")])
