"""Helpers to compare a Spark result with a reference result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("dec", str(v.normalize()) if v == v.to_integral() else str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.12g}"))
    if isinstance(v, int):
        return ("f", float(v)) if abs(v) < 2**53 else ("i", v)
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    return v


def normalise(rows) -> Counter:
    """Rows as a multiset of tuples with comparable values."""
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def diff(spark_rows, expected_rows, limit: int = 5) -> str:
    """Empty when equal as multisets; otherwise a short description of the differences."""
    a, b = normalise(spark_rows), normalise(expected_rows)
    if a == b:
        return ""
    extra = list((a - b).items())[:limit]
    missing = list((b - a).items())[:limit]
    return (
        f"spark rows {sum(a.values())}, expected {sum(b.values())}\n"
        f"only in spark: {extra}\nonly expected: {missing}"
    )
