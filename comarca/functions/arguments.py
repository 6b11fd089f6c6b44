"""Helpers for functions that accept columns or column names."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a string array literal with one JVM call instead of several per value."""
    literals = ", ".join(f"X'{value.encode().hex()}'" for value in values)
    return F.expr(f"cast(array({literals}) AS array<string>)")


def all_not_null(*names: str) -> Column:
    """Return whether all the given columns are non-null.

    Unlike `dropna`, this predicate is pushed down to the Parquet scan.
    """
    return reduce(lambda acc, name: acc & F.isnotnull(name), names, F.lit(True))
