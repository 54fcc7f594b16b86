"""Text column expressions, and helpers that prevent name collisions between input and intermediate columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelyard.functions.columns import as_column

# A word is a maximal run of characters other than ASCII whitespace.
SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"


def text_or_empty(text: Column | str = "text") -> Column:
    return F.coalesce(as_column(text), F.lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into an array of words. Null text returns an empty array."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(f"{NOT_SPACE}+"), 0)


def wrap_rows(rows: DataFrame, **intermediates: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct and add the given intermediate columns alongside it."""
    return rows.select(
        F.struct("*").alias("row"),
        *[column.alias(name) for name, column in intermediates.items()],
    )


def unwrap_rows(wrapped_df: DataFrame, **results: Column) -> DataFrame:
    """Restore the columns nested by `wrap_rows` and add the result columns, replacing any with the same name."""
    input_columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in wrapped_df.schema["row"].dataType.names
    }
    # In a single projection, a result could resolve to a restored column instead of a same-named intermediate column.
    results_df = wrapped_df.select(
        "row", *[column.alias(name) for name, column in results.items()]
    )
    return results_df.select(
        *(input_columns | {name: F.col(name) for name in results}).values()
    )
