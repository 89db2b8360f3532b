"""Dimension tables of the star: users, songs, artists and time.

Each table comes in the variants the loads need: first row per key in
arrival order, or whole-row distinct (where a key can repeat).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from songstar.functions import (
    calendar_parts, epoch_ms_to_timestamp, user_number, weekday_from_one, weekday_from_zero, weekday_name,
)
from songstar.operators.dedup import first_per_key
from songstar.schemas import ARTIST_COLUMNS, SONG_COLUMNS, USER_COLUMNS

ARRIVAL_ORDER = ("source_file", "line_no")


def user_rows(plays: DataFrame) -> DataFrame:
    """Project plays to user rows: user_id (userId as int) and name, gender, level."""
    return plays.select(
        "*",
        user_number("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
    )


def users_first_seen(plays: DataFrame, order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """One row per non-NULL user_id with the attributes of the user's first play."""
    rows = user_rows(plays).where(F.col("user_id").isNotNull())
    return first_per_key(rows, ["user_id"], order, USER_COLUMNS[1:])


def users_distinct(plays: DataFrame, drop_null_keys: bool = False) -> DataFrame:
    """Distinct user rows; a user seen as free and as paid has two."""
    rows = user_rows(plays).select(*USER_COLUMNS)
    if drop_null_keys:
        rows = rows.where(F.col("user_id").isNotNull())
    return rows.distinct()


def users_history(plays: DataFrame, chunk_ms: int = 60_000) -> DataFrame:
    """One row per unbroken run of a user's plays with equal name, gender and level.

    valid_from is the time of the run's first play and valid_to that of the
    user's next run (exclusive; NULL for the last). Plays without a user
    number or a time are left out. Plays that repeat their predecessor's
    values are dropped within chunks of a minute first, so that the window
    over a whole user holds few rows even for a very active one.
    """
    values = USER_COLUMNS[1:]
    order = ["ts", *ARRIVAL_ORDER]
    rows = user_rows(plays).where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).select(
        "user_id", *order, F.struct(*values).alias("__values"), F.floor(F.col("ts") / F.lit(chunk_ms)).alias("__chunk"),
    )

    def run_starts(df: DataFrame, *keys: str) -> DataFrame:
        before = F.lag("__values").over(Window.partitionBy(*keys).orderBy(*order))
        return df.withColumn("__before", before).where(~F.col("__before").eqNullSafe(F.col("__values"))).drop("__before")

    starts = run_starts(run_starts(rows, "user_id", "__chunk"), "user_id")
    by_time = Window.partitionBy("user_id").orderBy(*order)
    start_time = epoch_ms_to_timestamp("ts")
    return starts.select(
        "user_id", F.row_number().over(by_time).alias("version"), "__values.*",
        start_time.alias("valid_from"), F.lead(start_time).over(by_time).alias("valid_to"),
    )


def song_rows(catalog: DataFrame) -> DataFrame:
    """Project catalog records to song rows."""
    return catalog.withColumn("year", F.col("year").try_cast("int"))


def artist_rows(catalog: DataFrame) -> DataFrame:
    """Project catalog records to artist rows (name, location, latitude, longitude)."""
    return catalog.select(
        "*",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    )


def songs_first_seen(catalog: DataFrame, order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """One row per non-NULL song_id, from its first record in arrival order."""
    rows = song_rows(catalog).where(F.col("song_id").isNotNull())
    return first_per_key(rows, ["song_id"], order, SONG_COLUMNS[1:])


def songs_distinct(catalog: DataFrame, drop_null_keys: bool = False) -> DataFrame:
    """Distinct song rows; NULL ids kept unless ``drop_null_keys``."""
    rows = song_rows(catalog).select(*SONG_COLUMNS)
    if drop_null_keys:
        rows = rows.where(F.col("song_id").isNotNull())
    return rows.distinct()


def songs_surrogate(catalog: DataFrame) -> DataFrame:
    """Distinct (title, artist_id, year, duration) with a generated long song_id.

    The source id is ignored. Ids are unique but sparse and depend on the
    partitioning, so persist the table before joining other data to it.
    """
    rows = song_rows(catalog).select("title", "artist_id", "year", "duration").distinct()
    return rows.select(
        F.monotonically_increasing_id().alias("song_id"), "title", "artist_id", "year", "duration"
    )


def artists_first_seen(catalog: DataFrame, order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """One row per non-NULL artist_id, from its first record in arrival order."""
    rows = artist_rows(catalog).where(F.col("artist_id").isNotNull())
    return first_per_key(rows, ["artist_id"], order, ARTIST_COLUMNS[1:])


def artists_distinct(catalog: DataFrame, drop_null_keys: bool = False) -> DataFrame:
    """Distinct artist rows; an id can repeat with other spellings or places."""
    rows = artist_rows(catalog).select(*ARTIST_COLUMNS)
    if drop_null_keys:
        rows = rows.where(F.col("artist_id").isNotNull())
    return rows.distinct()


WEEKDAY_FORMS = {
    "name": weekday_name,
    "from_one": weekday_from_one,
    "from_zero": weekday_from_zero,
}


def time_table(
    instants: DataFrame,
    weekday: str = "name",
    distinct: bool = True,
    month_as_text: bool = False,
    column: str = "start_time",
) -> DataFrame:
    """The time dimension: one row per instant with its calendar parts.

    ``weekday`` picks the form: 'name' ('Sunday'), 'from_one' (Sunday = 1) or
    'from_zero' ('0' for Sunday, as text). With ``distinct=False`` there is
    one row per input row, repeats (and NULL instants) included; otherwise
    NULL instants give no row.
    """
    t = instants.select(F.col(column).alias("start_time"))
    if distinct:
        t = t.where(F.col("start_time").isNotNull()).distinct()
    month: Column = F.month("start_time")
    if month_as_text:
        month = month.cast("string")
    return t.select(
        "start_time",
        F.hour("start_time").alias("hour"),
        F.dayofmonth("start_time").alias("day"),
        F.weekofyear("start_time").alias("week"),
        month.alias("month"),
        F.year("start_time").alias("year"),
        WEEKDAY_FORMS[weekday]("start_time").alias("weekday"),
    )


def calendar_table(instants: DataFrame, column: str = "start_time") -> DataFrame:
    """Distinct instants with calendar parts and all three weekday forms."""
    t = instants.select(F.col(column).alias("start_time")).where(F.col("start_time").isNotNull()).distinct()
    return t.select(
        "start_time",
        *calendar_parts("start_time"),
        weekday_name("start_time").alias("weekday_name"),
        weekday_from_one("start_time").alias("weekday_from_one"),
        weekday_from_zero("start_time").alias("weekday_from_zero"),
    )
