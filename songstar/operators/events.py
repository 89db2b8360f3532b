"""Filters and projections of the activity log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songstar.functions import epoch_ms_to_date
from songstar.schemas import EVENT_FIELDS

PLAY_PAGE = "NextSong"
ARRIVAL_ORDER = ("source_file", "line_no")


def filter_plays(log: DataFrame, page_column: str = "page") -> DataFrame:
    """Events whose page is exactly 'NextSong' (case and spaces count)."""
    return log.where(F.col(page_column) == F.lit(PLAY_PAGE))


def distinct_events(log: DataFrame, order=ARRIVAL_ORDER) -> DataFrame:
    """One row per set of copies: events equal in every event column.

    NULLs count as equal. The copy that comes first in ``order`` is kept with
    its own file and line. Only events whose hash occurs more than once are
    grouped, on all event columns; the others have no copy and are never sorted.
    Copies are combined on the map side, so many of one event never meet in a single task.
    """
    fields = [c for c in EVENT_FIELDS if c in log.columns]
    hashed = log.withColumn("__event", F.xxhash64(*fields))
    repeated = hashed.groupBy("__event").agg(F.count(F.lit(1)).alias("__rows")).where("__rows > 1").select("__event")
    first = F.min(F.struct(*[F.col(o) for o in order])).alias("__first")
    copied = hashed.join(repeated, "__event", "left_semi").groupBy(*fields).agg(first).select(
        *[F.col("__first")[o].alias(o) for o in order], *fields
    )
    return hashed.join(repeated, "__event", "left_anti").select(*log.columns).unionByName(copied.select(*log.columns))


def file_date(source_file: str = "source_file"):
    """The YYYY-MM-DD date that follows the last '/' of a file path."""
    name = F.regexp_extract(F.col(source_file), r"([^/]*)$", 1)
    return F.try_to_date(F.substring(name, 1, 10), "yyyy-MM-dd")


def late_rows(log: DataFrame) -> DataFrame:
    """Rows stored in a file dated after the UTC day on which they happened."""
    dated = log.select(
        "source_file", "line_no",
        epoch_ms_to_date("ts").alias("event_date"),
        file_date().alias("file_date"),
    )
    return dated.where(F.col("event_date") < F.col("file_date")).withColumn(
        "lag_days", F.datediff("file_date", "event_date").cast("int")
    )
