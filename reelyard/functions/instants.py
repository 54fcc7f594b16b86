"""Timestamp arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def period_number(timestamp: Column | str, period_micros: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the Unix epoch."""
    return F.floor(F.unix_micros(timestamp) / period_micros)


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_number(timestamp, MICROS_PER_DAY).cast("int"))
