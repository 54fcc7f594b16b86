"""Helpers for aligning DataFrames to a common schema."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from reelyard.functions.numbers import convert


def conform_to_schema(
    df: DataFrame, schema: StructType, defaults: Mapping[str, object] | None = None
) -> DataFrame:
    """Select and cast columns to match ``schema`` exactly, filling missing columns with their default or null."""
    source_types = {field.name: field.dataType for field in df.schema}

    def conform_column(field: StructField) -> Column | str:
        if source_types.get(field.name) == field.dataType:
            return field.name
        if field.name in source_types:
            return convert(
                F.col(field.name), source_types[field.name], field.dataType
            ).alias(field.name)
        return (
            F.lit((defaults or {}).get(field.name))
            .cast(field.dataType)
            .alias(field.name)
        )

    return df.select(*map(conform_column, schema))


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    columns = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.sql(f"SELECT {columns} LIMIT 0")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
