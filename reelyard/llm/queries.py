"""Queries that run each corpus operator with production settings over a full table in a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelyard.functions.columns import with_pushdown_barrier
from reelyard.llm.bpe import BpeCodec
from reelyard.llm.columns import unwrap_rows, split_words, wrap_rows
from reelyard.llm.jaccard_join import jaccard_components
from reelyard.llm.language_id import fit_language_models, identify_languages
from reelyard.llm.line_dedup import remove_boilerplate_lines
from reelyard.llm.max_score import quantize, top_inner_products
from reelyard.llm.mixing import (
    PowerScaledTarget,
    fit_mixture,
    keyword_topic,
    sample_mixture,
)
from reelyard.llm.quality_rules import evaluate_quality, learn_quality_rules
from reelyard.llm.recompression import remove_repeated_words
from reelyard.llm.repeats import total_span_length
from reelyard.llm.suffix_dedup import remove_repeated_bytes
from reelyard.llm.token_frames import read_token_frames, write_token_frames
from reelyard.llm.tokenizing import tokenizer_file
from reelyard.sources.scratch import temporary_folder
from reelyard.sources.tables import table_path

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

# Keep half of the words. Large sources are downsampled the most, and common topics the least.
MIX_FRACTION = 0.5
MIX_TARGETS = {
    "source": PowerScaledTarget(0.5),
    "lang": PowerScaledTarget(0.7),
    "topic": PowerScaledTarget(0.9),
}


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir).select("doc_id", "text")


def token_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids, then read back each one's start offset, token count and CRC-32."""
    output_dir = temporary_folder(spark).path
    write_token_frames(
        _read_texts(spark, data_dir),
        output_dir,
        tokenizer_file(BYTE_TOKENIZER),
        end_id=0,
    )
    frames = read_token_frames(spark, output_dir, as_bytes=True)
    return frames.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings, and return each document's removal counts and a digest of the remainder."""
    deduplicated = remove_repeated_bytes(_read_texts(spark, data_dir), window=400)
    return deduplicated.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        total_span_length("removed_spans").alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents after removing lines that appear on over 1% of their source's pages."""
    return with_char_counts(
        remove_boilerplate_lines(read_corpus_table(spark, data_dir), host="source")
    )


def with_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors by quantized inner product for every vector whose id is divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id",
        with_pushdown_barrier(quantize("embedding", scale=256)).alias("vector"),
    )
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents in the training mixture, each with its topic and sampling probability."""
    return sample_training_mixture(read_corpus_table(spark, data_dir))


def sample_training_mixture(docs: DataFrame) -> DataFrame:
    """Sample documents to match `MIX_TARGETS`, deriving ``topic`` with `keyword_topic` if the column is missing."""
    if "topic" not in docs.columns:
        docs = unwrap_rows(
            wrap_rows(docs, topic=with_pushdown_barrier(keyword_topic("text"))),
            topic=F.col("topic"),
        )
    return sample_mixture(docs, fit_mixture(docs, MIX_TARGETS, MIX_FRACTION))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by a Jaccard similarity of at least 0.9 between sets of three-word shingles."""
    components = jaccard_components(
        _read_texts(spark, data_dir), shingle_words=3, threshold=0.9
    )
    return components.select("doc_id", "n_shingles", "component_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, whether it is kept, and the learned rule that rejects it, if any."""
    docs = _read_texts(spark, data_dir)
    evaluated = evaluate_quality(
        docs, learn_quality_rules(docs, read_corpus_table(spark, data_dir, "labels"))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return its token count and digests of the ids and the decoded text."""
    codec = BpeCodec(spark, tokenizer_file(WORD_TOKENIZER))
    encoded = _read_texts(spark, data_dir).select(
        "doc_id", F.inline(F.array(codec.round_trip("text")))
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word sequences, and return each document's word counts and a digest of the remaining words."""
    deduplicated = remove_repeated_words(_read_texts(spark, data_dir), window=35)
    tokenized = deduplicated.select(
        "doc_id",
        "removed_spans",
        with_pushdown_barrier(split_words("kept_text")).alias("words"),
    )
    return tokenized.select(
        "doc_id",
        (F.size("words") + total_span_length("removed_spans")).alias("n_words"),
        total_span_length("removed_spans").alias("n_removed"),
        F.sha2(F.array_join("words", " "), 256).alias("kept_sha256"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, excluding the third marked ``held_out`` from training."""
    is_holdout = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)
    )
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", is_holdout)
    fitted = fit_language_models(docs.filter(~F.col("held_out")).select("text", "lang"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), fitted).drop(
        "text"
    )
