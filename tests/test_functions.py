"""Column functions on hand-written values, under a non-UTC session zone."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from songstar.functions import (
    calendar_parts, epoch_ms_to_date, epoch_ms_to_hour, epoch_ms_to_second, epoch_ms_to_timestamp,
    lenient_cast, round_to_decimal, weekday_from_one, weekday_from_zero, weekday_name,
)


def test_epoch_times_ignore_the_session_zone(spark):
    df = spark.createDataFrame([(1541289600796,), (1520735400000,), (None,)], "ts long")
    rows = df.select(
        epoch_ms_to_timestamp("ts"), epoch_ms_to_second("ts"), epoch_ms_to_date("ts"), epoch_ms_to_hour("ts")
    ).collect()
    assert tuple(rows[0]) == (
        dt.datetime(2018, 11, 4, 0, 0, 0, 796000), dt.datetime(2018, 11, 4), dt.date(2018, 11, 4), dt.datetime(2018, 11, 4),
    )
    # 2018-03-11 02:30 does not exist in New York (clocks jump); a UTC wall-clock time keeps it.
    assert rows[1][0] == dt.datetime(2018, 3, 11, 2, 30)
    assert tuple(rows[2]) == (None, None, None, None)


def test_calendar_parts_and_weekday_forms(spark):
    df = spark.createDataFrame([(1541289600796,), (1546214400000,)], "ts long").select(
        epoch_ms_to_timestamp("ts").alias("t")
    )
    rows = df.select(*calendar_parts("t"), weekday_name("t"), weekday_from_one("t"), weekday_from_zero("t")).collect()
    # 2018-11-04 is a Sunday in ISO week 44; 2018-12-31 is a Monday in ISO week 1 of 2019 (year stays 2018).
    assert tuple(rows[0]) == (0, 4, 44, 11, 2018, "Sunday", 1, "0")
    assert tuple(rows[1]) == (0, 31, 1, 12, 2018, "Monday", 2, "1")


def test_lenient_casts_and_rounding(spark):
    df = spark.createDataFrame([("39", 200.5), ("", 201.5), (" 7 ", -0.5), ("x", None)], "u string, d double")
    rows = df.select(lenient_cast("u", "int"), round_to_decimal("d")).collect()
    assert [tuple(r) for r in rows] == [
        (39, Decimal(201)), (None, Decimal(202)), (7, Decimal(-1)), (None, None),
    ]
