"""Helpers for computing document keys and splitting a corpus into partitions of bounded size."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from reelyard.llm.columns import wrap_rows
from reelyard.operators.joins import skew_aware_join
from reelyard.operators.sizing import find_hot_keys, shuffle_partitions

# These columns form a 96-bit digest that is shuffled in place of the full text or row.
DOC_KEY = ["doc", "tag"]


def doc_key_columns(*columns: str) -> dict[str, Column]:
    return dict(zip(DOC_KEY, (F.xxhash64(*columns), F.hash(*columns))))


def join_doc_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Wrap the documents and left join them to ``results`` on the text digest. Expects at most one result per key."""
    return skew_aware_join(
        wrap_rows(docs, **doc_key_columns("text")), results, DOC_KEY, "left"
    )


def cap_duplicate_rows(df: DataFrame, id_column: str, enough: int) -> DataFrame:
    """Cap heavily duplicated rows at ``enough`` copies, since hash partitioning cannot spread identical rows.

    Use this when additional copies would not affect the result. Only rows whose id is a hot key are capped, so
    unskewed input is not shuffled.
    """
    is_hot_key = find_hot_keys(df, [id_column])
    if is_hot_key is None:
        return df
    counts_df = (
        df.filter(is_hot_key)
        .groupBy(*df.columns)
        .agg(F.least(F.count("*"), F.lit(enough)).alias("copies"))
    )
    capped_df = counts_df.withColumn(
        "copies", F.explode(F.sequence(F.lit(1), "copies"))
    ).drop("copies")
    return df.filter(~is_hot_key).unionByName(capped_df)


def total_text_bytes(docs: DataFrame, bytes_per_row: int = 64) -> int:
    """Return the total text size in bytes, plus a per-row overhead so that empty texts still count."""
    return (
        docs.agg(
            F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + bytes_per_row)
        ).first()[0]
        or 0
    )


def get_partition_count(df: DataFrame, total_size: int, partition_size: int) -> int:
    """Return the partition count needed for ``total_size``, with the session's shuffle partitions as the minimum."""
    return max(shuffle_partitions(df), math.ceil(total_size / partition_size))


def hash_partition_id(keys: Sequence[Column | str], num_partitions: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(num_partitions)).cast("int")


def group_by_partition(df: DataFrame, partition_column: str = "part") -> GroupedData:
    """Group rows by partition id, distributing the groups evenly across the shuffle partitions."""
    return df.repartitionById(shuffle_partitions(df), partition_column).groupBy(
        partition_column
    )
