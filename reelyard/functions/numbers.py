"""Parse numbers from dirty strings and cast them to storage types. These functions never raise on invalid input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
)

from reelyard.functions.columns import as_column
from reelyard.functions.text import ANY_SPACE, strip

# Spark's cast alone would also accept "NaN", "inf", "7d" and hexadecimal floats.
_DECIMAL_PATTERN = (
    rf"\A{ANY_SPACE}[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?{ANY_SPACE}\z"
)
_MAX_EXACT_DOUBLE_INT = 2.0**53


def finite_or_null(number: Column | str) -> Column:
    """Replace NaN and infinities with null. Multiplying an infinity by 0 gives NaN, so ``nanvl`` catches both."""
    number = as_column(number)
    return F.nanvl(number + number * 0, F.lit(None))


def to_double(text: Column | str) -> Column:
    """Parse a decimal string with optional sign, fraction, exponent and padding. Return null for anything else."""
    text = as_column(text)
    return finite_or_null(
        F.when(text.rlike(_DECIMAL_PATTERN), strip(text).cast("double"))
    )


def to_int(text: Column | str) -> Column:
    """Parse like `to_double` and truncate toward zero. Return null on 32-bit overflow."""
    return to_double(text).try_cast("int")


def to_bigint(text: Column | str) -> Column:
    """Parse like `to_double` and truncate toward zero. Return null on 64-bit overflow."""
    number = to_double(text)
    return F.when(
        F.abs(number) >= _MAX_EXACT_DOUBLE_INT,
        strip(text).try_cast("decimal(38,18)").try_cast("bigint"),
    ).otherwise(number.try_cast("bigint"))


def convert(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast a value to the target type. Numbers are rounded half up and become null on overflow."""
    if source_type == target_type:
        return value
    if isinstance(target_type, NumericType) and isinstance(source_type, StringType):
        value = to_double(value)
    if isinstance(target_type, IntegralType) and isinstance(
        source_type, (StringType, FractionalType)
    ):
        value = F.round(value)
    return value.try_cast(target_type)


def midpoint(low: Column, high: Column) -> Column:
    """Average two doubles using decimal arithmetic, so that 8.1 and 8.2 give 8.15, which later rounds up."""
    decimal_mean = (
        low.try_cast("decimal(36,18)") + high.try_cast("decimal(36,18)")
    ) / 2
    return F.when(low == high, low).otherwise(
        F.coalesce(decimal_mean.cast("double"), low / 2 + high / 2)
    )
