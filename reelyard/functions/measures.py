"""Means and percentages computed with decimal arithmetic, so report results do not depend on partitioning.

Each measure is also available as a SQL expression string for use in views.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_double(expr: str, scale: int | None) -> str:
    return f"CAST({expr if scale is None else f'round({expr}, {scale})'} AS DOUBLE)"


def exact_sum_sql(column: str) -> str:
    """Build SQL to sum a rating, score or runtime column. DECIMAL(8,3) fits all three and accumulates in a long."""
    return f"sum(CAST({column} AS DECIMAL(8,3)))"


def ratio_sql(total: str, count: str, scale: int | None = None) -> str:
    """Build SQL to divide a decimal total by a count, rounded half up. Evaluates to null if the count is 0."""
    return _as_double(f"try_divide({total}, {count})", scale)


def mean_sql(column: str, scale: int | None = None) -> str:
    """Build SQL for the mean of a catalog column's non-null values, rounded half up."""
    return ratio_sql(exact_sum_sql(column), f"count({column})", scale)


def percent_sql(count: str, total: str, scale: int | None = None) -> str:
    """Build SQL for a count as a percentage of a total, rounded half up. Evaluates to null if the total is 0."""
    return ratio_sql(f"CAST({count} AS DECIMAL(16,0)) * 100", total, scale)


def exact_sum(column: str) -> Column:
    return F.expr(exact_sum_sql(column))


def ratio(total: str, count: str, scale: int | None = None) -> Column:
    return F.expr(ratio_sql(total, count, scale))


def mean(column: str, scale: int | None = None) -> Column:
    return F.expr(mean_sql(column, scale))


def percent(count: str, total: str, scale: int | None = None) -> Column:
    return F.expr(percent_sql(count, total, scale))
