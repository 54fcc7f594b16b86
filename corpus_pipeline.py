"""Pipeline that turns raw documents into a tokenized training mixture.

Each stage takes a Spark session, the output of the previous stage, and the input table directory. Every stage except
the last preserves the input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelyard.llm.bpe import BpeCodec
from reelyard.llm.columns import NOT_SPACE, unwrap_rows, wrap_rows
from reelyard.llm.jaccard_join import drop_near_duplicates
from reelyard.llm.line_dedup import remove_boilerplate_lines
from reelyard.llm.quality_rules import evaluate_quality, learn_quality_rules
from reelyard.llm.queries import (
    WORD_TOKENIZER,
    read_corpus_table,
    sample_training_mixture,
    with_char_counts,
)
from reelyard.llm.tokenizing import tokenizer_file
from reelyard.session import build_session
from reelyard.sources.scratch import materialize, scratch_scope


def _wrap_for_stage(docs: DataFrame, *column_names: str) -> DataFrame:
    """Select an operator's input columns and wrap the original rows so its output cannot overwrite them."""
    return wrap_rows(docs, **{name: F.col(name) for name in column_names})


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the fixed rules and those learned from ``labels``. Null and short texts are dropped."""
    rules = learn_quality_rules(docs, read_corpus_table(spark, sf_dir, "labels"))
    return unwrap_rows(
        evaluate_quality(_wrap_for_stage(docs, "text"), rules).filter("kept")
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines, drop boilerplate-only documents and update ``n_chars``."""
    stripped_df = remove_boilerplate_lines(
        _wrap_for_stage(docs, "text", "source"), host="source"
    )
    filtered_df = stripped_df.filter(
        (F.col("n_lines_removed") == 0) | F.col("text").rlike(NOT_SPACE)
    )
    return with_char_counts(unwrap_rows(filtered_df, text=F.col("text")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest ID in each group. Documents with no words are always kept."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the corpus by word count to the target source, language and topic mix. Null is its own group."""
    return unwrap_rows(
        sample_training_mixture(
            _wrap_for_stage(docs, "doc_id", "text", "source", "lang")
        )
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count and decoded text. Null text is treated as empty."""
    codec = BpeCodec(spark, tokenizer_file(WORD_TOKENIZER))
    encoded_df = docs.select(
        "doc_id", "lang", "source", codec.round_trip("text").alias("coded")
    )
    n_tokens = F.size("coded.ids").cast("bigint").alias("n_tokens")
    return encoded_df.select(
        "doc_id", "lang", "source", n_tokens, "coded.ids", "coded.decoded"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", keep_one_of_each),
    ("source_mixture", mix_sources),
    ("bpe_tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared checkpoint directory."""
    docs = read_corpus_table(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    with scratch_scope(spark) as keep_result:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return keep_result(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data", help="folder with the tables documents and labels")
    parser.add_argument("output", help="new Parquet folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)
