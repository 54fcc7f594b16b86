"""Size estimation and skew detection for choosing join and partitioning strategies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelyard.sources.scratch import materialize

# A key with at least this many rows is considered hot and is distributed across multiple tasks.
HOT_KEY_ROWS_SETTING = "reelyard.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 20_000
_SAMPLED_ROWS_PER_HOT_KEY = 50
# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1_000


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: the file size for stored tables, and an overestimate after a join."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def materialize_for_size_stats(df: DataFrame) -> DataFrame:
    """Materialize an aggregate that may be far smaller than estimated, so join planning uses its actual size."""
    return df if fits_broadcast(df) else materialize(df)


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input so that expensive per-row work uses every core.

    Larger inputs already have enough splits and are not shuffled.
    """
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    is_small = estimated_bytes(df) < parallelism * spark._jconf.filesMaxPartitionBytes()
    return df.repartition(parallelism) if is_small else df


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate that matches hot keys, or None if there are none.

    Hot keys are detected by sampling. Callers use them only for load balancing, so a miss never affects results.
    """
    threshold = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS))
    )
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    key_hash = F.xxhash64(*keys)
    hot_keys = (
        df.select(*keys)
        .sample(fraction=fraction, seed=0)
        .groupBy(key_hash.alias("key_hash"))
        .count()
        .filter(F.col("count") >= threshold * fraction)
        .orderBy(F.desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    return key_hash.isin([row.key_hash for row in hot_keys]) if hot_keys else None
