"""Conversions of loosely typed input values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_cast(c: Column | str, type_name: str) -> Column:
    """Cast that yields NULL instead of failing: '' and non-numbers give NULL.

    Surrounding spaces are ignored for numbers, as Spark's string casts do.
    """
    return _col(c).try_cast(type_name)


def user_number(c: Column | str = "userId") -> Column:
    """A user number given as text ('' or NULL give NULL) as an int."""
    return lenient_cast(c, "int")


def round_to_decimal(c: Column | str, precision: int = 18) -> Column:
    """Round to a whole number, halves away from zero, as decimal(precision, 0)."""
    return _col(c).try_cast(f"decimal({precision},0)")
