"""Shared helpers for building column expressions."""

import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def collection_literal(value: list | dict, sql_type: str) -> Column:
    """Build a constant array or map that is sent to the JVM as a single literal, regardless of size."""
    return F.from_json(F.lit(json.dumps(value)), sql_type)


def look_up(mapping: Mapping[object, str], key: Column | str) -> Column:
    """Look up a string key in a small constant mapping, returning null if it is missing."""
    return F.try_element_at(
        collection_literal(dict(mapping), "map<string, string>"), key
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` references it inside a loop."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def with_pushdown_barrier(expr: Column) -> Column:
    """Block predicate pushdown through an expensive expression. Use as a top-level column of a ``select``.

    Spark pushes a filter below a projection by inlining the projected expression once per reference.
    It does not inline generators.
    """
    return F.explode(F.array(expr))
