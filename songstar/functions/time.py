"""Epoch-millisecond times as UTC wall-clock timestamps, and calendar parts.

Every result is a ``TIMESTAMP_NTZ`` (or a part of one) computed by adding the
epoch offset to the 1970 epoch, so nothing depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# English day names, Sunday first, as dayofweek() numbers them 1 to 7.
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _truncating_div(c: Column, n: int) -> Column:
    # Integral division that drops the remainder (rounds toward zero), like SQL ``div``.
    return ((c - c % F.lit(n)) / F.lit(n)).cast("long")


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds to a timestamp that keeps the milliseconds."""
    return F.timestamp_add("MILLISECOND", _col(ms), F.expr(_EPOCH))


def epoch_ms_to_second(ms: Column | str) -> Column:
    """Epoch milliseconds to a timestamp truncated to the whole second."""
    return F.timestamp_add("SECOND", _truncating_div(_col(ms), 1000), F.expr(_EPOCH))


def epoch_ms_to_hour(ms: Column | str) -> Column:
    """Epoch milliseconds to the start of its clock hour."""
    c = _col(ms)
    return F.timestamp_add("HOUR", F.floor(c / F.lit(3_600_000)).cast("long"), F.expr(_EPOCH))


def epoch_ms_to_date(ms: Column | str) -> Column:
    """Epoch milliseconds to the UTC calendar date."""
    return epoch_ms_to_timestamp(ms).cast("date")


def weekday_name(ts: Column | str) -> Column:
    """Full English day name, such as 'Sunday'."""
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    return F.element_at(names, F.dayofweek(_col(ts)))


def weekday_from_one(ts: Column | str) -> Column:
    """1 for Sunday up to 7 for Saturday."""
    return F.dayofweek(_col(ts))


def weekday_from_zero(ts: Column | str) -> Column:
    """'0' for Sunday up to '6' for Saturday, as text."""
    return (F.dayofweek(_col(ts)) - 1).cast("string")


def calendar_parts(ts: Column | str) -> list[Column]:
    """hour, day of month, ISO-8601 week, month and year of a timestamp."""
    t = _col(ts)
    return [
        F.hour(t).alias("hour"),
        F.dayofmonth(t).alias("day"),
        F.weekofyear(t).alias("week"),
        F.month(t).alias("month"),
        F.year(t).alias("year"),
    ]
