"""Cluster titles by rating, popularity, release year and runtime."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.models.evaluation import SEED

NUM_SEGMENTS = 8
_FEATURE_COLUMNS = ["imdb_rating", "votes", "year", "runtime_min"]
_POINTS_PER_PARTITION = 1_000_000
_MIN_PARTITIONS = 8


def title_segments(titles: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Assign a k-means ``segment`` to each title that has all four features, standardizing them for equal weight."""
    df = (
        titles.select("imdb_id", *_FEATURE_COLUMNS)
        .dropna(subset=_FEATURE_COLUMNS)
        .filter(F.col("votes") >= 0)
    )
    feature_cols = [
        F.log10(F.col(name) + 1.0) if name == "votes" else F.col(name).cast("double")
        for name in _FEATURE_COLUMNS
    ]
    # Rounding removes floating-point noise from summation order and makes a constant column's stddev exactly 0.
    moments = [
        F.struct(F.round(F.avg(col), 8), F.round(F.stddev_pop(col), 8))
        for col in feature_cols
    ]
    approx_distinct = F.hll_sketch_estimate(
        F.hll_sketch_agg(F.xxhash64(*_FEATURE_COLUMNS))
    )
    row_count, distinct_count, *stats = df.agg(
        F.count("*"), approx_distinct, *moments
    ).first()
    if not any(stddev for _, stddev in stats):
        return df.withColumn("segment", F.lit(0))

    scaled_cols = [
        (col - mean) / stddev if stddev else F.lit(0.0)
        for col, (mean, stddev) in zip(feature_cols, stats)
    ]
    features = array_to_vector(F.array(*scaled_cols))
    # K-means initialization samples by row position, so partitioning and sort order must depend only on the data.
    num_partitions = max(_MIN_PARTITIONS, row_count // _POINTS_PER_PARTITION)
    points = (
        df.groupBy(*_FEATURE_COLUMNS)
        .count()
        .repartition(num_partitions, *_FEATURE_COLUMNS)
        .sortWithinPartitions(*_FEATURE_COLUMNS)
    )
    k_means = KMeans(
        k=min(num_segments, distinct_count),
        seed=SEED,
        weightCol="count",
        predictionCol="segment",
    )
    model = k_means.fit(points.withColumn("features", features))
    return model.transform(df.withColumn("features", features)).drop("features")
