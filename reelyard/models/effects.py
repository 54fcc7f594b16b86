"""Direct ridge regression solver for categorical factors, one of which may have unbounded cardinality.

The largest factor's block of the normal equations is diagonal, so Spark eliminates it with per-level aggregations.
The remaining system, the Schur complement, has one equation per level of the other factors and is solved in memory.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelyard.functions.columns import collection_literal
from reelyard.sources.scratch import materialize

# Maximum dimension of the square matrix collected to the driver.
MAX_OTHER_LEVELS = 5_000


def ridge_effects(
    cells: DataFrame, factors: Sequence[str], penalty: float
) -> DataFrame:
    """Fit an ``effect`` per ``level``, minimizing the squared error plus ``penalty`` times the squared effects.

    Each row of ``cells`` has one string level per factor, an observation count (``weight``) and the sum of those
    observations (``total``). Level names must be unique across factors.
    """
    cardinalities = (
        cells.agg(*[F.count_distinct(name).alias(name) for name in factors])
        .first()
        .asDict()
    )
    *other_factors, largest_factor = sorted(factors, key=cardinalities.get)
    if sum(map(cardinalities.get, other_factors)) > MAX_OTHER_LEVELS:
        raise ValueError(
            f"Only one factor may take the number of levels above {MAX_OTHER_LEVELS}"
        )
    levels = sorted(
        level
        for (level,) in cells.select(F.explode(F.array(*other_factors)))
        .distinct()
        .collect()
    )
    level_indices = [
        F.array_position(collection_literal(levels, "array<string>"), F.col(name)) - 1
        for name in other_factors
    ]
    cells = cells.select(
        F.col(largest_factor).alias("level"),
        F.array(*level_indices).alias("others"),
        "weight",
        "total",
    )

    # For each level of the largest factor, build its normal equation and co-occurrence weights with the other levels.
    cooccurrences = cells.withColumn("other", F.explode("others")).groupBy(
        "level", "other"
    )
    cooccurrences = cooccurrences.agg(
        F.sum("weight").alias("weight"), F.sum("total").alias("total")
    )
    equations = materialize(
        cooccurrences.groupBy("level").agg(
            (F.sum("weight") / len(other_factors) + penalty).alias("diagonal"),
            (F.sum("total") / len(other_factors)).alias("total"),
            F.collect_list(F.struct("other", "weight")).alias("meetings"),
        )
    )

    effects = np.linalg.solve(
        *_schur_complement(cells, equations, len(levels), penalty)
    )
    effects_col = collection_literal(effects.tolist(), "array<double>")
    explained = F.aggregate(
        "meetings",
        F.lit(0.0),
        lambda acc, x: acc + x["weight"] * effects_col[x["other"]],
    )
    other_effects_df = cells.sparkSession.createDataFrame(
        pa.table({"level": pa.array(levels, pa.string()), "effect": effects})
    )
    return equations.select(
        "level", ((F.col("total") - explained) / F.col("diagonal")).alias("effect")
    ).union(other_effects_df)


def _schur_complement(
    cells: DataFrame, equations: DataFrame, num_levels: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the matrix and right-hand side for the remaining levels, aggregated together as an augmented matrix."""

    def make_entry(column: Column, value: Column) -> Column:
        return F.struct(
            column.cast("bigint").alias("column"), value.cast("double").alias("value")
        )

    def explode_row(entries: Column, rhs: Column) -> Column:
        return F.inline(F.array_append(entries, make_entry(F.lit(num_levels), rhs)))

    weight, total = F.col("weight"), F.col("total")
    base_terms = cells.withColumn("other", F.explode("others"))
    base_terms = base_terms.select(
        "other",
        explode_row(
            F.transform("others", lambda column: make_entry(column, weight)), total
        ),
    )
    multiplier = -weight / F.col("diagonal")
    correction_terms = equations.select("*", F.inline("meetings")).select(
        "other",
        explode_row(
            F.transform(
                "meetings", lambda x: make_entry(x["other"], multiplier * x["weight"])
            ),
            multiplier * total,
        ),
    )
    rows, columns, values = (
        base_terms.union(correction_terms)
        .groupBy("other", "column")
        .agg(F.sum("value"))
        .toArrow()
        .columns
    )
    augmented_matrix = penalty * np.eye(num_levels, num_levels + 1)
    augmented_matrix[rows.to_numpy(), columns.to_numpy()] += values.to_numpy()
    return augmented_matrix[:, :-1], augmented_matrix[:, -1]
