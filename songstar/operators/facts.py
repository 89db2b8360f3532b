"""songplays fact tables: one builder per star variant.

| variant     | match                          | unmatched play | several matches | id                    |
| relational  | title, artist, exact length    | kept, NULL ids | lowest song_id  | arrival number        |
| warehouse   | title, artist                  | dropped        | fan out         | dense number, any order |
| lake        | artist name only               | dropped        | fan out         | unique long           |
| hashed      | title, artist, rounded length  | kept, NULL ids | fan out         | md5(session, second)  |
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songstar.functions import epoch_ms_to_second, epoch_ms_to_timestamp, hash_key, user_number
from songstar.operators.events import ARRIVAL_ORDER, filter_plays
from songstar.operators.matching import (
    match_artist_name, match_first_song, match_title_artist, match_title_artist_rounded,
)
from songstar.operators.numbering import number_any_order, number_in_order
from songstar.schemas import SONGPLAY_COLUMNS

FACT_ATTRIBUTES = ["start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent"]


def play_rows(log: DataFrame, whole_seconds: bool = False, also: Sequence[Column | str] = ()) -> DataFrame:
    """Plays with the fact's typed columns next to the match keys (song, artist, length) and the columns ``also``."""
    start = epoch_ms_to_second("ts") if whole_seconds else epoch_ms_to_timestamp("ts")
    return filter_plays(log).select(
        "source_file", "line_no", "song", "artist", "length",
        start.alias("start_time"),
        user_number("userId").alias("user_id"),
        "level",
        F.col("sessionId").try_cast("int").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
        *also,
    )


def plays_without_user(log: DataFrame) -> DataFrame:
    """Plays whose userId is not a number: the loads quarantine them."""
    return filter_plays(log).where(user_number("userId").isNull())


def songplays_relational(log: DataFrame, songs: DataFrame, artists: DataFrame, start: int = 0) -> DataFrame:
    """One row per play with a user number, numbered start, start+1, ... in arrival order.

    Ids come from the one exactly matching song (``match_first_song``). The
    result keeps source_file and line_no, the key that makes reloads idempotent.
    """
    plays = play_rows(log).where(F.col("user_id").isNotNull())
    matched = match_first_song(plays, songs, artists)
    numbered = number_in_order(matched, list(ARRIVAL_ORDER), "songplay_id", start)
    return numbered.select("source_file", "line_no", *SONGPLAY_COLUMNS)


def warehouse_fact_rows(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct plays paired with every record of the same title and artist, without ids.

    Rows missing a user, song or artist id are dropped.
    """
    plays = play_rows(log)
    matched = match_title_artist(plays, catalog, "inner").where(
        F.col("user_id").isNotNull() & F.col("song_id").isNotNull() & F.col("artist_id").isNotNull()
    )
    return matched.select(*FACT_ATTRIBUTES).distinct()


def songplays_warehouse(log: DataFrame, catalog: DataFrame, start: int = 0) -> DataFrame:
    """``warehouse_fact_rows`` numbered start..start+n-1 in no particular order."""
    return number_any_order(warehouse_fact_rows(log, catalog), "songplay_id", start).select(*SONGPLAY_COLUMNS)


def songplays_lake(log: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Distinct pairs of a play and a song by an artist of the play's artist name.

    ``songs`` carries the generated long song_id. Adds year and month of the
    play for partitioning; the write adds a unique long songplay_id.
    """
    plays = play_rows(log)
    attributes = [c for c in FACT_ATTRIBUTES if c not in ("song_id", "artist_id")]
    return match_artist_name(plays, songs, artists, distinct_on=attributes).select(
        *FACT_ATTRIBUTES,
        F.year("start_time").alias("year"),
        F.month("start_time").alias("month"),
    )


def hashed_rows(matched: DataFrame, *place: str) -> DataFrame:
    """Fact rows with an md5 id from plays that carry their song and artist id; ``place`` names columns to keep in front."""
    return matched.select(
        *place,
        hash_key(F.col("session_id"), F.col("start_time")).alias("songplay_id"),
        *FACT_ATTRIBUTES,
    )


def songplays_hashed(
    log: DataFrame, catalog: DataFrame, keep_null_users: bool = False, place: Sequence[str] = (),
) -> DataFrame:
    """Every play, matched on title, artist and rounded length, with an md5 id.

    Unmatched plays keep NULL ids; several matching records give several rows
    with the same id. Plays without a user number are left out unless
    ``keep_null_users``. No deduplication: repeated events repeat. ``place``
    names the columns of the log's file and line to keep in front.
    """
    plays = play_rows(log, whole_seconds=True)
    if not keep_null_users:
        plays = plays.where(F.col("user_id").isNotNull())
    return hashed_rows(match_title_artist_rounded(plays, catalog, "left"), *place)
