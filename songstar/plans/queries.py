"""Ready-made queries: each takes (spark, input folder) and returns a DataFrame.

The input folder holds the Parquet input tables song_catalog, play_log,
json_lines and csv_lines (see ``songstar.sources.tables``). Queries that
load tables write them below the session's work folder
(``songstar.session.work_root``), into a fresh folder and catalog database
per call, and return what they stored.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songstar.functions import epoch_ms_to_second, epoch_ms_to_timestamp, round_to_decimal, user_number
from songstar.operators import dimensions as dims
from songstar.operators import quality as qa
from songstar.operators.events import ARRIVAL_ORDER, distinct_events, file_date, filter_plays, late_rows
from songstar.operators.facts import play_rows, songplays_hashed, warehouse_fact_rows
from songstar.operators.matching import exact_number_key, match_first_song, unmatched_rounded
from songstar.operators.numbering import number_in_order
from songstar.operators.recommendations import count_hits, most_heard, rank_new_songs, split_plays, top_songs
from songstar.operators.same_songs import merged_songs, same_song_records
from songstar.plans import landing, pipeline, relational, staging, warehouse
from songstar.plans.erasure import erase_closed_accounts, publish_listening
from songstar.plans.release import publish_star
from songstar.schemas import (
    EVENT_STAGING_TYPES, HASHED_SONGPLAYS_DDL, SONG_PLAYLIST_SESSION_DDL, SONG_SESSION_DDL, SONGPLAY_COLUMNS,
    SONGS_DDL, STAGING_EVENTS_DDL, STAGING_SONGS_DDL, USER_SONG_DDL, USERS_DDL,
)
from songstar.session import join_path, new_run_dir
from songstar.sinks import releases
from songstar.sinks import tables as tb
from songstar.sinks.files import read_quoted_csv, stored, text_columns, write_parquet_new, write_quoted_csv
from songstar.sources.tables import read_csv_lines, read_json_lines, read_play_log, read_song_catalog

# Split date of the two-batch loads: files named on or before it form batch 1.
BATCH_ONE_LAST_DATE = "2018-11-15"


def _run(spark: SparkSession, name: str) -> tuple[str, str]:
    """A fresh output folder and catalog database name for one call."""
    root = new_run_dir(spark, name)
    return root, f"{name}_{uuid.uuid4().hex[:10]}"


# --- activity log ---------------------------------------------------------

# DuckDB SQL over the input tables stating the result of song_plays().
SONG_PLAYS_SQL = """
SELECT * FROM play_log WHERE page = 'NextSong'
"""


def song_plays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Song plays of the activity log, all columns unchanged."""
    return filter_plays(read_play_log(spark, sf_dir))


# DuckDB SQL over the input tables stating the result of distinct_play_events().
FIRST_COPY_OF_EACH_EVENT_SQL = """
SELECT source_file, line_no, artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page, registration, sessionId, song, status, ts, userAgent, userId FROM (
  SELECT *, row_number() OVER (PARTITION BY artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page, registration, sessionId, song, status, ts, userAgent, userId ORDER BY source_file, line_no) AS rn FROM play_log)
WHERE rn = 1
"""


def distinct_play_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The activity log without events logged twice (first copy kept)."""
    return distinct_events(read_play_log(spark, sf_dir))


# DuckDB SQL over the input tables stating the result of play_start_time().
PLAY_START_MILLISECOND_SQL = """
WITH plays AS (SELECT * FROM play_log WHERE page = 'NextSong')
SELECT source_file, line_no, make_timestamp(ts * 1000) AS start_time FROM plays
"""


def play_start_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each play's time as a millisecond timestamp (UTC wall clock)."""
    plays = filter_plays(read_play_log(spark, sf_dir))
    return plays.select("source_file", "line_no", epoch_ms_to_timestamp("ts").alias("start_time"))


# DuckDB SQL over the input tables stating the result of play_start_second().
PLAY_START_SECOND_SQL = """
WITH plays AS (SELECT * FROM play_log WHERE page = 'NextSong')
SELECT source_file, line_no, make_timestamp((ts // 1000) * 1000000) AS start_time FROM plays
"""


def play_start_second(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each play's time truncated to the whole second."""
    plays = filter_plays(read_play_log(spark, sf_dir))
    return plays.select("source_file", "line_no", epoch_ms_to_second("ts").alias("start_time"))


# DuckDB SQL over the input tables stating the result of play_date().
PLAY_UTC_DATE_SQL = """
WITH plays AS (SELECT * FROM play_log WHERE page = 'NextSong')
SELECT source_file, line_no, CAST(make_timestamp(ts * 1000) AS DATE) AS play_date FROM plays
"""


def play_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each play's UTC calendar date."""
    plays = filter_plays(read_play_log(spark, sf_dir))
    return plays.select("source_file", "line_no", epoch_ms_to_timestamp("ts").cast("date").alias("play_date"))


# DuckDB SQL over the input tables stating the result of calendar_parts().
PLAY_INSTANT_CALENDAR_SQL = """
WITH plays AS (SELECT * FROM play_log WHERE page = 'NextSong')
, t AS (SELECT DISTINCT make_timestamp(ts * 1000) AS start_time FROM plays WHERE ts IS NOT NULL)
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(week(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year, dayname(start_time) AS weekday_name,
       CAST(dayofweek(start_time) + 1 AS INTEGER) AS weekday_from_one,
       CAST(dayofweek(start_time) AS VARCHAR) AS weekday_from_zero
FROM t
"""


def calendar_parts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Calendar parts and all weekday forms of every distinct play instant."""
    return dims.calendar_table(play_rows(read_play_log(spark, sf_dir)))


# DuckDB SQL over the input tables stating the result of songplay_hash_key().
PLAY_HASH_KEY_SQL = """
WITH plays AS (SELECT * FROM play_log WHERE page = 'NextSong')
, k AS (SELECT source_file, line_no, TRY_CAST(sessionId AS INTEGER) AS session_id, make_timestamp((ts // 1000) * 1000000) AS start_time FROM plays)
SELECT source_file, line_no, session_id, start_time,
       md5(CAST(session_id AS VARCHAR) || strftime(start_time, '%Y-%m-%d %H:%M:%S')) AS songplay_id
FROM k
"""


# DuckDB SQL over the input tables stating the result of number_plays_by_arrival().
PLAY_ARRIVAL_NUMBER_SQL = """
WITH plays AS (SELECT * FROM play_log WHERE page = 'NextSong')
SELECT source_file, line_no, row_number() OVER (ORDER BY source_file, line_no) - 1 AS play_number FROM plays
"""


def number_plays_by_arrival(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plays numbered 0..n-1 in arrival order (file, then line)."""
    plays = filter_plays(read_play_log(spark, sf_dir)).select("source_file", "line_no")
    return number_in_order(plays, list(ARRIVAL_ORDER), "play_number")


# DuckDB SQL over the input tables stating the result of late_log_rows().
LATE_LOG_ROWS_SQL = """
WITH d AS (
  SELECT source_file, line_no, CAST(make_timestamp(ts * 1000) AS DATE) AS event_date,
         TRY_CAST(substr(regexp_extract(source_file, '[^/]*$'), 1, 10) AS DATE) AS file_date
  FROM play_log)
SELECT source_file, line_no, event_date, file_date, CAST(date_diff('day', event_date, file_date) AS INTEGER) AS lag_days
FROM d WHERE event_date < file_date
"""


def late_log_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log rows stored in a later day's file than the day they happened."""
    return late_rows(read_play_log(spark, sf_dir))


# DuckDB SQL over the input tables stating the result of top_songs_by_plays().
TOP_TEN_SONGS_SQL = """
WITH plays AS (SELECT * FROM play_log WHERE page = 'NextSong')
, c AS (SELECT song, artist, count(*) AS plays FROM plays WHERE song IS NOT NULL AND artist IS NOT NULL GROUP BY song, artist),
r AS (SELECT CAST(row_number() OVER (ORDER BY plays DESC, song, artist) AS INTEGER) AS rank, song, artist, plays FROM c)
SELECT * FROM r WHERE rank <= 10
"""


# DuckDB SQL over the input tables stating the result of plays_per_hour_level().
PLAYS_PER_HOUR_AND_LEVEL_SQL = """
WITH plays AS (SELECT * FROM play_log WHERE page = 'NextSong')
SELECT date_trunc('hour', make_timestamp(ts * 1000)) AS hour_start, level, count(*) AS plays FROM plays GROUP BY ALL
"""


# DuckDB SQL over the input tables stating the result of daily_active_listeners().
DAILY_PLAYS_AND_LISTENERS_SQL = """
WITH plays AS (SELECT * FROM play_log WHERE page = 'NextSong')
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS play_date, count(*) AS plays, count(DISTINCT TRY_CAST(userId AS INTEGER)) AS listeners
FROM plays GROUP BY ALL
"""


# DuckDB SQL over the input tables stating the result of session_summary().
SESSION_SUMMARY_SQL = """
SELECT sessionId AS session_id, make_timestamp(min(ts) * 1000) AS first_time, make_timestamp(max(ts) * 1000) AS last_time,
       count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT (song, artist)) FILTER (WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL) AS songs
FROM play_log WHERE sessionId IS NOT NULL GROUP BY sessionId
"""


# DuckDB SQL over the input tables stating the result of user_level_changes().
USER_LEVEL_CHANGES_SQL = """
WITH plays AS (SELECT * FROM play_log WHERE page = 'NextSong')
, o AS (
  SELECT TRY_CAST(userId AS INTEGER) AS user_id, level,
         row_number() OVER w AS pos, count(*) OVER (PARTITION BY TRY_CAST(userId AS INTEGER)) AS n,
         CASE WHEN row_number() OVER w > 1 AND level IS DISTINCT FROM lag(level) OVER w THEN 1 ELSE 0 END AS changed
  FROM plays WHERE TRY_CAST(userId AS INTEGER) IS NOT NULL
  WINDOW w AS (PARTITION BY TRY_CAST(userId AS INTEGER) ORDER BY ts ASC NULLS LAST, source_file, line_no))
SELECT user_id, max(level) FILTER (WHERE pos = 1) AS first_level, max(level) FILTER (WHERE pos = n) AS last_level,
       CAST(sum(changed) AS INTEGER) AS level_changes
FROM o GROUP BY user_id
"""


# DuckDB SQL over the input tables stating the result of listener_retention().
WEEKLY_LISTENER_RETENTION_SQL = """
WITH weeks AS (
  SELECT DISTINCT TRY_CAST(userId AS INTEGER) AS user_id, CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week
  FROM play_log WHERE page = 'NextSong' AND ts IS NOT NULL AND TRY_CAST(userId AS INTEGER) IS NOT NULL),
starts AS (SELECT user_id, min(week) AS first_week FROM weeks GROUP BY user_id)
SELECT s.first_week, CAST((w.week - s.first_week) // 7 AS INTEGER) AS weeks_later,
       (SELECT count(*) FROM starts x WHERE x.first_week = s.first_week) AS starters, count(*) AS listeners
FROM starts s JOIN weeks w USING (user_id) GROUP BY s.first_week, w.week
"""


# DuckDB SQL over the input tables stating the result of peak_concurrent_plays().
MOST_PLAYS_AT_ONCE_PER_HOUR_SQL = """
WITH plays AS (
  SELECT ts, ts + CAST(ceil(CAST(length AS DECIMAL(30,10)) * 1000) AS BIGINT) AS stop
  FROM (SELECT DISTINCT * EXCLUDE (source_file, line_no) FROM play_log)
  WHERE page = 'NextSong' AND ts IS NOT NULL AND length > 0 AND isfinite(length)),
moments AS (
  SELECT DISTINCT ts AS moment FROM plays
  UNION SELECT unnest(range(ts - ts % 3600000, stop, 3600000)) FROM plays),
counts AS (SELECT moment, count(*) AS n FROM moments JOIN plays ON ts <= moment AND moment < stop GROUP BY moment)
SELECT make_timestamp((moment - moment % 3600000) * 1000) AS hour_start, max(n) AS peak, make_timestamp(arg_max(moment, n * 10000000000000 - moment) * 1000) AS peak_at
FROM counts GROUP BY 1
"""


# DuckDB SQL over the input tables stating the result of songs_heard_together().
SONGS_SHARING_MOST_SESSIONS_SQL = """
WITH heard AS (
  SELECT DISTINCT sessionId, song, artist FROM play_log
  WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL AND sessionId IS NOT NULL),
pairs AS (
  SELECT a.song, a.artist, b.song AS other_song, b.artist AS other_artist, count(*) AS sessions
  FROM heard a JOIN heard b ON a.sessionId = b.sessionId AND (a.song <> b.song OR a.artist <> b.artist) GROUP BY ALL)
SELECT song, artist, row_number() OVER (PARTITION BY song, artist ORDER BY sessions DESC, other_song, other_artist) AS rank,
       other_song, other_artist, sessions
FROM pairs QUALIFY rank <= 10
"""


# DuckDB SQL over the input tables stating the result of users_history().
USER_VALIDITY_PERIODS_SQL = """
WITH plays AS (
  SELECT TRY_CAST(userId AS INTEGER) AS user_id, ts, source_file, line_no, firstName AS first_name, lastName AS last_name, gender, level,
         row(firstName, lastName, gender, level) AS v
  FROM play_log WHERE page = 'NextSong' AND ts IS NOT NULL AND TRY_CAST(userId AS INTEGER) IS NOT NULL),
starts AS (
  SELECT * FROM plays WINDOW w AS (PARTITION BY user_id ORDER BY ts, source_file, line_no)
  QUALIFY row_number() OVER w = 1 OR v IS DISTINCT FROM lag(v) OVER w)
SELECT user_id, row_number() OVER w AS version, first_name, last_name, gender, level,
       make_timestamp(ts * 1000) AS valid_from, make_timestamp(lead(ts) OVER w * 1000) AS valid_to
FROM starts WINDOW w AS (PARTITION BY user_id ORDER BY ts, source_file, line_no)
"""


def users_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The users dimension with validity periods, stored as a table."""
    root = new_run_dir(spark, "users_history")
    plays = filter_plays(read_play_log(spark, sf_dir))
    placed = user_number("userId").isNotNull() & F.col("ts").isNotNull()
    plays.where(~placed).write.parquet(join_path(root, "quarantine"))
    dims.users_history(plays).write.parquet(join_path(root, "users_history"))
    return spark.read.parquet(join_path(root, "users_history"))


# DuckDB SQL over the input tables stating the result of users_first_seen().
USERS_FIRST_PLAY_SQL = """
WITH plays AS (SELECT * FROM play_log WHERE page = 'NextSong')
, ranked AS (
  SELECT TRY_CAST(userId AS INTEGER) AS user_id, firstName AS first_name, lastName AS last_name, gender, level,
         row_number() OVER (PARTITION BY TRY_CAST(userId AS INTEGER) ORDER BY source_file, line_no) AS rn
  FROM plays WHERE TRY_CAST(userId AS INTEGER) IS NOT NULL)
SELECT user_id, first_name, last_name, gender, level FROM ranked WHERE rn = 1
"""


def users_first_seen(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Users dimension: each user's first play."""
    return dims.users_first_seen(filter_plays(read_play_log(spark, sf_dir)))


# DuckDB SQL over the input tables stating the result of users_distinct().
DISTINCT_USER_ROWS_SQL = """
WITH plays AS (SELECT * FROM play_log WHERE page = 'NextSong')
SELECT DISTINCT TRY_CAST(userId AS INTEGER) AS user_id, firstName AS first_name, lastName AS last_name, gender, level FROM plays
"""


def users_distinct(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Users dimension: distinct user rows, NULL id kept."""
    return dims.users_distinct(filter_plays(read_play_log(spark, sf_dir)))


# DuckDB SQL over the input tables stating the result of preview_star_rows().
FIVE_LOWEST_USERS_SQL = """
SELECT * FROM (WITH plays AS (SELECT * FROM play_log WHERE page = 'NextSong')
, ranked AS (
  SELECT TRY_CAST(userId AS INTEGER) AS user_id, firstName AS first_name, lastName AS last_name, gender, level,
         row_number() OVER (PARTITION BY TRY_CAST(userId AS INTEGER) ORDER BY source_file, line_no) AS rn
  FROM plays WHERE TRY_CAST(userId AS INTEGER) IS NOT NULL)
SELECT user_id, first_name, last_name, gender, level FROM ranked WHERE rn = 1) ORDER BY user_id LIMIT 5
"""


def preview_star_rows(spark: SparkSession, sf_dir: str, n: int = 5) -> DataFrame:
    """The n users with the lowest user_id from the first-seen users table."""
    return users_first_seen(spark, sf_dir).orderBy("user_id").limit(n)


# DuckDB SQL over the input tables stating the result of time_relational().
PLAY_INSTANTS_WITH_DAY_NAME_SQL = """
WITH src AS (WITH plays AS (SELECT * FROM play_log WHERE page = 'NextSong')
SELECT make_timestamp(ts * 1000) AS start_time FROM plays), t AS (SELECT DISTINCT start_time FROM src WHERE start_time IS NOT NULL)
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(week(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month, CAST(year(start_time) AS INTEGER) AS year,
       dayname(start_time) AS weekday
FROM t
"""


def time_relational(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Time dimension: distinct play instants, weekday as an English name."""
    return dims.time_table(play_rows(read_play_log(spark, sf_dir)), weekday="name")


# DuckDB SQL over the input tables stating the result of time_lake().
PLAY_INSTANTS_WITH_WEEKDAY_FROM_ONE_SQL = """
WITH src AS (WITH plays AS (SELECT * FROM play_log WHERE page = 'NextSong')
SELECT make_timestamp(ts * 1000) AS start_time FROM plays), t AS (SELECT DISTINCT start_time FROM src WHERE start_time IS NOT NULL)
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(week(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month, CAST(year(start_time) AS INTEGER) AS year,
       CAST(dayofweek(start_time) + 1 AS INTEGER) AS weekday
FROM t
"""


def time_lake(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Time dimension: distinct play instants, weekday 1 (Sunday) to 7."""
    return dims.time_table(play_rows(read_play_log(spark, sf_dir)), weekday="from_one")


# --- song catalog ---------------------------------------------------------

# DuckDB SQL over the input tables stating the result of songs_first_seen().
FIRST_RECORD_PER_SONG_SQL = """
SELECT song_id, title, artist_id, CAST(year AS INTEGER) AS year, duration FROM (
  SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY source_file, line_no) AS rn
  FROM song_catalog WHERE song_id IS NOT NULL) WHERE rn = 1
"""


def songs_first_seen(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Songs dimension: first record per song_id."""
    return dims.songs_first_seen(read_song_catalog(spark, sf_dir))


# DuckDB SQL over the input tables stating the result of songs_distinct().
DISTINCT_SONG_ROWS_SQL = """
SELECT DISTINCT song_id, title, artist_id, CAST(year AS INTEGER) AS year, duration FROM song_catalog
"""


def songs_distinct(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Songs dimension: distinct song rows, NULL id kept."""
    return dims.songs_distinct(read_song_catalog(spark, sf_dir))


def songs_surrogate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Songs dimension: distinct song attributes with a generated id."""
    return dims.songs_surrogate(read_song_catalog(spark, sf_dir))


# DuckDB SQL over the input tables stating the result of artists_first_seen().
FIRST_RECORD_PER_ARTIST_SQL = """
SELECT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude, artist_longitude AS longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY source_file, line_no) AS rn
  FROM song_catalog WHERE artist_id IS NOT NULL) WHERE rn = 1
"""


def artists_first_seen(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Artists dimension: first record per artist_id."""
    return dims.artists_first_seen(read_song_catalog(spark, sf_dir))


# DuckDB SQL over the input tables stating the result of artists_distinct().
DISTINCT_ARTIST_ROWS_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude, artist_longitude AS longitude FROM song_catalog
"""


def artists_distinct(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Artists dimension: distinct artist rows, NULL id kept."""
    return dims.artists_distinct(read_song_catalog(spark, sf_dir))


# DuckDB SQL over the input tables stating the result of round_catalog_numbers().
CATALOG_NUMBERS_AS_DECIMAL_SQL = """
SELECT source_file, line_no, CAST(duration AS DECIMAL(18,0)) AS duration, CAST(artist_latitude AS DECIMAL(18,0)) AS artist_latitude, CAST(artist_longitude AS DECIMAL(18,0)) AS artist_longitude FROM song_catalog
"""


def round_catalog_numbers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Catalog durations and coordinates rounded to decimal(18,0)."""
    return read_song_catalog(spark, sf_dir).select(
        "source_file", "line_no",
        round_to_decimal("duration").alias("duration"),
        round_to_decimal("artist_latitude").alias("artist_latitude"),
        round_to_decimal("artist_longitude").alias("artist_longitude"),
    )


# DuckDB SQL over the input tables stating the result of write_artists_parquet().
WRITTEN_ARTISTS_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude, artist_longitude AS longitude FROM song_catalog
"""


def write_artists_parquet(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct artists written as Parquet to a new folder and read back."""
    path = join_path(new_run_dir(spark, "artists"), "artists")
    write_parquet_new(dims.artists_distinct(read_song_catalog(spark, sf_dir)), path)
    return spark.read.parquet(path)


# --- matching and stars ---------------------------------------------------

# DuckDB SQL over the input tables stating the result of first_song_match().
EXACT_SONG_MATCH_SQL = """
WITH keys AS (SELECT DISTINCT song, artist, length FROM play_log WHERE page = 'NextSong'), best AS (
  SELECT s.title, a.name, s.duration, min(s.song_id) AS song_id,
         arg_min(s.artist_id, s.song_id) AS artist_id
  FROM (SELECT song_id, title, artist_id, CAST(year AS INTEGER) AS year, duration FROM (
  SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY source_file, line_no) AS rn
  FROM song_catalog WHERE song_id IS NOT NULL) WHERE rn = 1) s JOIN (SELECT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude, artist_longitude AS longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY source_file, line_no) AS rn
  FROM song_catalog WHERE artist_id IS NOT NULL) WHERE rn = 1) a ON s.artist_id = a.artist_id
  GROUP BY s.title, a.name, s.duration)
SELECT k.song, k.artist, k.length, b.song_id, b.artist_id
FROM keys k LEFT JOIN best b ON k.song = b.title AND k.artist = b.name AND k.length = b.duration
"""


def first_song_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each distinct played (song, artist, length): the one exactly matching song."""
    catalog = read_song_catalog(spark, sf_dir)
    # Distinct on the exact text of the length, so the join reuses this shuffle.
    keys = (
        filter_plays(read_play_log(spark, sf_dir))
        .select("song", "artist", "length", exact_number_key("length").alias("__length_key"))
        .dropDuplicates(["song", "artist", "__length_key"])
    )
    return match_first_song(
        keys, dims.songs_first_seen(catalog), dims.artists_first_seen(catalog), length_key="__length_key"
    )


def refresh_songplays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Songplays of the scheduled refresh, computed without storing the star."""
    return songplays_hashed(read_play_log(spark, sf_dir), read_song_catalog(spark, sf_dir))


# DuckDB SQL over the input tables stating the result of artist_play_counts().
REFRESH_PLAYS_PER_ARTIST_SQL = """
SELECT artist_id, count(*) AS plays FROM (WITH plays AS (
  SELECT *, TRY_CAST(userId AS INTEGER) AS user_id, TRY_CAST(sessionId AS INTEGER) AS session_id,
         make_timestamp((ts // 1000) * 1000000) AS start_time
  FROM play_log WHERE page = 'NextSong')
SELECT md5(CAST(p.session_id AS VARCHAR) || strftime(p.start_time, '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       p.start_time, p.user_id, p.level, c.song_id, c.artist_id, p.session_id, p.location, p.userAgent AS user_agent
FROM plays p LEFT JOIN song_catalog c
  ON p.song = c.title AND p.artist = c.artist_name
 AND CAST(p.length AS DECIMAL(18,0)) = CAST(c.duration AS DECIMAL(18,0))
WHERE p.user_id IS NOT NULL) GROUP BY artist_id
"""


# DuckDB SQL over the input tables stating the result of time_per_fact().
TIME_ROW_PER_FACT_SQL = """
WITH src AS (WITH plays AS (
  SELECT *, TRY_CAST(userId AS INTEGER) AS user_id, TRY_CAST(sessionId AS INTEGER) AS session_id,
         make_timestamp((ts // 1000) * 1000000) AS start_time
  FROM play_log WHERE page = 'NextSong')
SELECT md5(CAST(p.session_id AS VARCHAR) || strftime(p.start_time, '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       p.start_time, p.user_id, p.level, c.song_id, c.artist_id, p.session_id, p.location, p.userAgent AS user_agent
FROM plays p LEFT JOIN song_catalog c
  ON p.song = c.title AND p.artist = c.artist_name
 AND CAST(p.length AS DECIMAL(18,0)) = CAST(c.duration AS DECIMAL(18,0))
WHERE p.user_id IS NOT NULL), t AS (SELECT start_time FROM src)
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(week(start_time) AS INTEGER) AS week, CAST(month(start_time) AS VARCHAR) AS month, CAST(year(start_time) AS INTEGER) AS year,
       CAST(dayofweek(start_time) AS VARCHAR) AS weekday
FROM t
"""


def time_per_fact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Time rows of the refresh: one per fact row, month as text, weekday from '0'."""
    return dims.time_table(refresh_songplays(spark, sf_dir), weekday="from_zero", distinct=False, month_as_text=True)


# DuckDB SQL over the input tables stating the result of time_warehouse().
WAREHOUSE_FACT_INSTANTS_SQL = """
WITH src AS (WITH plays AS (
  SELECT *, TRY_CAST(userId AS INTEGER) AS user_id, TRY_CAST(sessionId AS INTEGER) AS session_id, make_timestamp(ts * 1000) AS start_time
  FROM play_log WHERE page = 'NextSong')
SELECT DISTINCT p.start_time, p.user_id, p.level, c.song_id, c.artist_id, p.session_id, p.location, p.userAgent AS user_agent
FROM plays p JOIN song_catalog c ON p.song = c.title AND p.artist = c.artist_name
WHERE p.user_id IS NOT NULL AND c.song_id IS NOT NULL AND c.artist_id IS NOT NULL), t AS (SELECT DISTINCT start_time FROM src WHERE start_time IS NOT NULL)
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(week(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month, CAST(year(start_time) AS INTEGER) AS year,
       CAST(dayofweek(start_time) AS VARCHAR) AS weekday
FROM t
"""


def time_warehouse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Time dimension of the warehouse fact: its distinct instants, weekday from '0'."""
    facts = warehouse_fact_rows(read_play_log(spark, sf_dir), read_song_catalog(spark, sf_dir))
    return dims.time_table(facts, weekday="from_zero")


# DuckDB SQL over the input tables stating the result of scheduled_star_refresh().
REFRESH_SONGPLAYS_SQL = """
WITH plays AS (
  SELECT *, TRY_CAST(userId AS INTEGER) AS user_id, TRY_CAST(sessionId AS INTEGER) AS session_id,
         make_timestamp((ts // 1000) * 1000000) AS start_time
  FROM play_log WHERE page = 'NextSong')
SELECT md5(CAST(p.session_id AS VARCHAR) || strftime(p.start_time, '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       p.start_time, p.user_id, p.level, c.song_id, c.artist_id, p.session_id, p.location, p.userAgent AS user_agent
FROM plays p LEFT JOIN song_catalog c
  ON p.song = c.title AND p.artist = c.artist_name
 AND CAST(p.length AS DECIMAL(18,0)) = CAST(c.duration AS DECIMAL(18,0))
WHERE p.user_id IS NOT NULL
"""


def scheduled_star_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run one scheduled refresh into a new namespace; the songplays rows it appended."""
    root, ns = _run(spark, "refresh")
    return pipeline.refresh_star(spark, read_song_catalog(spark, sf_dir), read_play_log(spark, sf_dir), ns, root)


# DuckDB SQL over the input tables stating the result of publish_star_release().
RELEASED_TABLE_COUNTS_SQL = """
WITH runs AS (SELECT 1 AS run UNION ALL SELECT 2),
plays AS (
  SELECT r.run, p.*, TRY_CAST(userId AS INTEGER) AS user_id FROM play_log p, runs r
  WHERE page = 'NextSong' AND TRY_CAST(userId AS INTEGER) IS NOT NULL
    AND (r.run = 2 OR TRY_CAST(regexp_extract(source_file, '(\\d{4}-\\d{2}-\\d{2})[^/]*$', 1) AS DATE) <= DATE '2018-11-15')),
facts AS (
  SELECT p.run FROM plays p LEFT JOIN song_catalog c ON p.song = c.title AND p.artist = c.artist_name
    AND CAST(p.length AS DECIMAL(18,0)) = CAST(c.duration AS DECIMAL(18,0))),
counts AS (
  SELECT run, 'songplays' AS table_name, count(*) AS row_count FROM facts GROUP BY run
  UNION ALL SELECT run, 'time', count(*) FROM facts GROUP BY run
  UNION ALL SELECT run, 'users', count(*) FROM (SELECT DISTINCT run, user_id, firstName, lastName, gender, level FROM plays) GROUP BY run
  UNION ALL SELECT run, 'songs', (SELECT count(*) FROM (SELECT DISTINCT song_id, title, artist_id, year, CAST(duration AS DECIMAL(18,0)) FROM song_catalog)) FROM runs
  UNION ALL SELECT run, 'artists', (SELECT count(*) FROM (SELECT DISTINCT artist_id, artist_name, artist_location,
    CAST(artist_latitude AS DECIMAL(18,0)), CAST(artist_longitude AS DECIMAL(18,0)) FROM song_catalog)) FROM runs)
SELECT run, table_name, run AS published_run, row_count FROM counts
UNION ALL SELECT 3, table_name, 2, row_count FROM counts WHERE run = 2
"""


def publish_star_release(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What readers of a released star see after each of three refreshes: half of the log, all of it, and none, which fails."""
    root, ns = _run(spark, "release")
    tb.create_namespace(spark, ns, join_path(root, "_catalog"))
    name = f"{ns}.star"
    releases.create_release(spark, name, join_path(root, "star"))
    catalog, log = read_song_catalog(spark, sf_dir), read_play_log(spark, sf_dir)
    seen = []
    for run, rows in enumerate((_plays_until(log, BATCH_ONE_LAST_DATE), log, log.limit(0)), 1):
        try:
            publish_star(spark, catalog, rows, name, run)
        except qa.QualityError as e:
            logging.getLogger(__name__).warning("%s", e)  # readers keep the earlier run
        published = {r["table_name"]: r["run"] for r in spark.table(name).collect()}
        tables = releases.read_release(spark, name)
        if tables:
            seen += [(run, r["table_name"], published[r["table_name"]], r["row_count"]) for r in qa.table_row_counts(tables).collect()]
    return spark.createDataFrame(seen, "run int, table_name string, published_run int, row_count bigint")


# DuckDB SQL over the input tables stating the result of load_relational_star().
RELATIONAL_SONGPLAYS_SQL = """
WITH plays AS (
  SELECT *, TRY_CAST(userId AS INTEGER) AS user_id FROM play_log WHERE page = 'NextSong' AND TRY_CAST(userId AS INTEGER) IS NOT NULL),
best AS (
  SELECT s.title, a.name, s.duration, min(s.song_id) AS song_id,
         arg_min(s.artist_id, s.song_id) AS artist_id
  FROM (SELECT song_id, title, artist_id, CAST(year AS INTEGER) AS year, duration FROM (
  SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY source_file, line_no) AS rn
  FROM song_catalog WHERE song_id IS NOT NULL AND artist_id IS NOT NULL) WHERE rn = 1) s JOIN (SELECT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude, artist_longitude AS longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY source_file, line_no) AS rn
  FROM song_catalog WHERE song_id IS NOT NULL AND artist_id IS NOT NULL) WHERE rn = 1) a ON s.artist_id = a.artist_id
  GROUP BY s.title, a.name, s.duration)
SELECT row_number() OVER (ORDER BY p.source_file, p.line_no) - 1 AS songplay_id, make_timestamp(p.ts * 1000) AS start_time,
       p.user_id, p.level, b.song_id, b.artist_id, TRY_CAST(p.sessionId AS INTEGER) AS session_id, p.location, p.userAgent AS user_agent
FROM plays p LEFT JOIN best b ON p.song = b.title AND p.artist = b.name AND p.length = b.duration
"""


def load_relational_star(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the relational load into a new namespace; the stored songplays.

    Running it again over the same input would change no table.
    """
    root, ns = _run(spark, "relational")
    catalog, log = read_song_catalog(spark, sf_dir), read_play_log(spark, sf_dir)
    t = relational.load_relational_star(spark, catalog, log, ns, root)
    return spark.table(t["songplays"]).select(*SONGPLAY_COLUMNS)


# DuckDB SQL over the input tables stating the rows of load_warehouse_star()
# without songplay_id, whose values (0..n-1) may come in any order.
WAREHOUSE_SONGPLAYS_WITHOUT_IDS_SQL = """
WITH plays AS (
  SELECT *, TRY_CAST(userId AS INTEGER) AS user_id, TRY_CAST(sessionId AS INTEGER) AS session_id, make_timestamp(ts * 1000) AS start_time
  FROM play_log WHERE page = 'NextSong')
SELECT DISTINCT p.start_time, p.user_id, p.level, c.song_id, c.artist_id, p.session_id, p.location, p.userAgent AS user_agent
FROM plays p JOIN song_catalog c ON p.song = c.title AND p.artist = c.artist_name
WHERE p.user_id IS NOT NULL AND c.song_id IS NOT NULL AND c.artist_id IS NOT NULL
"""

def load_warehouse_star(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the warehouse load into a new namespace; the stored songplays."""
    root, ns = _run(spark, "warehouse")
    t = warehouse.load_warehouse_star(spark, read_song_catalog(spark, sf_dir), read_play_log(spark, sf_dir), ns, root)
    return spark.table(t["songplays"])


# DuckDB SQL over the input tables stating the result of table_row_counts().
WAREHOUSE_TABLE_ROW_COUNTS_SQL = """
WITH facts AS (WITH plays AS (
  SELECT *, TRY_CAST(userId AS INTEGER) AS user_id, TRY_CAST(sessionId AS INTEGER) AS session_id, make_timestamp(ts * 1000) AS start_time
  FROM play_log WHERE page = 'NextSong')
SELECT DISTINCT p.start_time, p.user_id, p.level, c.song_id, c.artist_id, p.session_id, p.location, p.userAgent AS user_agent
FROM plays p JOIN song_catalog c ON p.song = c.title AND p.artist = c.artist_name
WHERE p.user_id IS NOT NULL AND c.song_id IS NOT NULL AND c.artist_id IS NOT NULL), plays AS (SELECT * FROM play_log WHERE page = 'NextSong')
SELECT 'staging_events' AS table_name, (SELECT count(*) FROM play_log) AS row_count
UNION ALL SELECT 'staging_songs', (SELECT count(*) FROM song_catalog)
UNION ALL SELECT 'songplays', (SELECT count(*) FROM facts)
UNION ALL SELECT 'users', (SELECT count(*) FROM (SELECT DISTINCT TRY_CAST(userId AS INTEGER), firstName, lastName, gender, level FROM plays WHERE TRY_CAST(userId AS INTEGER) IS NOT NULL))
UNION ALL SELECT 'songs', (SELECT count(*) FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog WHERE song_id IS NOT NULL))
UNION ALL SELECT 'artists', (SELECT count(*) FROM (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM song_catalog WHERE artist_id IS NOT NULL))
UNION ALL SELECT 'time', (SELECT count(DISTINCT start_time) FROM facts)
"""


def table_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Row counts of the seven tables after one warehouse load."""
    root, ns = _run(spark, "warehouse")
    t = warehouse.load_warehouse_star(spark, read_song_catalog(spark, sf_dir), read_play_log(spark, sf_dir), ns, root)
    return spark.table(t["row_counts"])


def star_quality_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored quality report of the refreshed star, plays without a user number kept."""
    root, ns = _run(spark, "quality")
    pipeline.refresh_star(
        spark, read_song_catalog(spark, sf_dir), read_play_log(spark, sf_dir), ns, root,
        keep_null_users=True, check=False,
    )
    try:
        pipeline.check_star(spark, ns)
    except qa.QualityError as e:
        logging.getLogger(__name__).warning("%s", e)  # the report tells all
    return spark.table(f"{ns}.quality_report")


# DuckDB SQL over the input tables stating the result of write_clustered_songplays().
CLUSTERED_SONGPLAYS_SQL = """
WITH plays AS (
  SELECT *, TRY_CAST(userId AS INTEGER) AS user_id, TRY_CAST(sessionId AS INTEGER) AS session_id,
         make_timestamp((ts // 1000) * 1000000) AS start_time
  FROM play_log WHERE page = 'NextSong')
SELECT md5(CAST(p.session_id AS VARCHAR) || strftime(p.start_time, '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       p.start_time, p.user_id, p.level, c.song_id, c.artist_id, p.session_id, p.location, p.userAgent AS user_agent
FROM plays p LEFT JOIN song_catalog c
  ON p.song = c.title AND p.artist = c.artist_name
 AND CAST(p.length AS DECIMAL(18,0)) = CAST(c.duration AS DECIMAL(18,0))
WHERE p.user_id IS NOT NULL
"""


def write_clustered_songplays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh songplays and time saved bucketed and sorted on start_time; songplays read back."""
    root, ns = _run(spark, "clustered")
    tb.create_namespace(spark, ns, join_path(root, "_catalog"))
    facts = refresh_songplays(spark, sf_dir).checkpoint(eager=True)
    time_rows = dims.time_table(facts, weekday="from_zero", distinct=False, month_as_text=True)
    for name, df in (("songplays", facts), ("time", time_rows)):
        tb.save_bucketed(
            df.hint("rebalance", "start_time"), f"{ns}.{name}", ["start_time"], ["start_time"],
            location=join_path(root, name),
        )
    return spark.table(f"{ns}.songplays")


# DuckDB SQL over the input tables stating the result of append_fact_rows().
FACT_ROWS_APPENDED_TWICE_SQL = """
SELECT * FROM (WITH plays AS (
  SELECT *, TRY_CAST(userId AS INTEGER) AS user_id, TRY_CAST(sessionId AS INTEGER) AS session_id,
         make_timestamp((ts // 1000) * 1000000) AS start_time
  FROM play_log WHERE page = 'NextSong')
SELECT md5(CAST(p.session_id AS VARCHAR) || strftime(p.start_time, '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       p.start_time, p.user_id, p.level, c.song_id, c.artist_id, p.session_id, p.location, p.userAgent AS user_agent
FROM plays p LEFT JOIN song_catalog c
  ON p.song = c.title AND p.artist = c.artist_name
 AND CAST(p.length AS DECIMAL(18,0)) = CAST(c.duration AS DECIMAL(18,0))
WHERE p.user_id IS NOT NULL) UNION ALL SELECT * FROM (WITH plays AS (
  SELECT *, TRY_CAST(userId AS INTEGER) AS user_id, TRY_CAST(sessionId AS INTEGER) AS session_id,
         make_timestamp((ts // 1000) * 1000000) AS start_time
  FROM play_log WHERE page = 'NextSong')
SELECT md5(CAST(p.session_id AS VARCHAR) || strftime(p.start_time, '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       p.start_time, p.user_id, p.level, c.song_id, c.artist_id, p.session_id, p.location, p.userAgent AS user_agent
FROM plays p LEFT JOIN song_catalog c
  ON p.song = c.title AND p.artist = c.artist_name
 AND CAST(p.length AS DECIMAL(18,0)) = CAST(c.duration AS DECIMAL(18,0))
WHERE p.user_id IS NOT NULL)
"""


def append_fact_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The refresh's songplays appended twice by position to an empty table."""
    root, ns = _run(spark, "append_fact")
    tb.create_namespace(spark, ns, join_path(root, "_catalog"))
    tb.create_table(spark, f"{ns}.songplays", HASHED_SONGPLAYS_DDL, join_path(root, "songplays"))
    rows = refresh_songplays(spark, sf_dir).checkpoint(eager=True)
    for _ in range(2):
        tb.append_rows(spark, f"{ns}.songplays", rows)
    return spark.table(f"{ns}.songplays")


# DuckDB SQL over the input tables stating the result of unmatched_song_plays().
UNMATCHED_PLAYS_PER_SONG_SQL = """
WITH plays AS (SELECT * FROM play_log WHERE page = 'NextSong' AND TRY_CAST(userId AS INTEGER) IS NOT NULL)
SELECT p.song, p.artist, count(*) AS plays
FROM plays p LEFT JOIN song_catalog c
  ON p.song = c.title AND p.artist = c.artist_name
 AND CAST(p.length AS DECIMAL(18,0)) = CAST(c.duration AS DECIMAL(18,0))
WHERE c.title IS NULL
GROUP BY p.song, p.artist
"""


# DuckDB SQL over the input tables stating the result of conflicting_song_records().
CONFLICTING_SONG_RECORDS_SQL = """
SELECT song_id, count(DISTINCT (title, artist_id, year, duration)) AS versions, count(*) AS records
FROM song_catalog WHERE song_id IS NOT NULL
GROUP BY song_id HAVING count(DISTINCT (title, artist_id, year, duration)) > 1
"""


def merge_catalog_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first record of the song that each catalog record describes; stores a songs table with one row per song."""
    root, ns = _run(spark, "merge_songs")
    catalog = read_song_catalog(spark, sf_dir)
    groups = stored(same_song_records(catalog), "song-groups")
    tb.create_namespace(spark, ns, join_path(root, "_catalog"))
    tb.create_table(spark, f"{ns}.songs", SONGS_DDL, join_path(root, "songs"))
    tb.replace_rows(spark, f"{ns}.songs", merged_songs(catalog, groups))
    return groups


def recommend_songs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ten new songs for every listener, learned from all but the last week; stores how many were then played."""
    known, played = split_plays(read_play_log(spark, sf_dir))
    ranked = rank_new_songs(known)
    hits = [(method, count_hits(songs, played)) for method, songs in (("recommended", top_songs(ranked)), ("most heard", most_heard(ranked)))]
    report = new_run_dir(spark, "recommendation-report")
    write_parquet_new(spark.createDataFrame(hits, "method string, hits bigint"), report)
    logging.getLogger(__name__).info("songs played in the last week: %s, also in %s", hits, report)
    return top_songs(ranked)


# DuckDB SQL over the input tables stating the result of erase_cancelled_listeners().
LOG_WITHOUT_CLOSED_ACCOUNTS_SQL = """
WITH gone AS (SELECT DISTINCT TRY_CAST(userId AS INT) AS u FROM play_log WHERE page = 'Cancellation Confirmation' AND TRY_CAST(userId AS INT) IS NOT NULL),
  sessions AS (SELECT DISTINCT sessionId FROM play_log WHERE TRY_CAST(userId AS INT) IN (SELECT u FROM gone) AND sessionId IS NOT NULL)
SELECT * FROM play_log WHERE CASE WHEN TRY_CAST(userId AS INT) IS NULL
  THEN sessionId IS NULL OR sessionId NOT IN (SELECT sessionId FROM sessions) ELSE TRY_CAST(userId AS INT) NOT IN (SELECT u FROM gone) END
"""


def erase_cancelled_listeners(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored activity log after listeners who closed their account were deleted from it and from the star."""
    root, ns = _run(spark, "erasure")
    tb.create_namespace(spark, ns, join_path(root, "_catalog"))
    name = f"{ns}.listening"
    releases.create_release(spark, name, join_path(root, "listening"))
    publish_listening(spark, read_song_catalog(spark, sf_dir), read_play_log(spark, sf_dir), name, 1)
    erase_closed_accounts(spark, name, 2)
    return releases.read_release(spark, name)["log"]


# --- dimension loads --------------------------------------------------------

def _plays_until(log: DataFrame, last_date: str) -> DataFrame:
    return filter_plays(log).where(file_date() <= F.to_date(F.lit(last_date)))


def _users_table(spark: SparkSession, name: str) -> tuple[str, str]:
    root, ns = _run(spark, name)
    tb.create_namespace(spark, ns, join_path(root, "_catalog"))
    table = f"{ns}.users"
    tb.create_table(spark, table, USERS_DDL, join_path(root, "users"))
    return table, root


# DuckDB SQL over the input tables stating the result of insert_users_if_absent().
USERS_INSERTED_IF_ABSENT_SQL = """
WITH plays AS (SELECT * FROM play_log WHERE page = 'NextSong')
, ranked AS (
  SELECT TRY_CAST(userId AS INTEGER) AS user_id, firstName AS first_name, lastName AS last_name, gender, level,
         row_number() OVER (PARTITION BY TRY_CAST(userId AS INTEGER) ORDER BY source_file, line_no) AS rn
  FROM plays WHERE TRY_CAST(userId AS INTEGER) IS NOT NULL)
SELECT user_id, first_name, last_name, gender, level FROM ranked WHERE rn = 1
"""


def insert_users_if_absent(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Users loaded in two batches; stored users are never overwritten."""
    log = read_play_log(spark, sf_dir)
    table, _ = _users_table(spark, "insert_users")
    cols = ["user_id", "first_name", "last_name", "gender", "level", *ARRIVAL_ORDER]
    batches = [_plays_until(log, BATCH_ONE_LAST_DATE), filter_plays(log), filter_plays(log)]
    for plays in batches:
        tb.insert_if_absent(spark, table, dims.user_rows(plays).select(*cols), ["user_id"], ARRIVAL_ORDER)
    return spark.table(table)


# DuckDB SQL over the input tables stating the result of append_users_dimension().
USERS_APPENDED_TWICE_SQL = """
SELECT * FROM (WITH plays AS (SELECT * FROM play_log WHERE page = 'NextSong')
SELECT DISTINCT TRY_CAST(userId AS INTEGER) AS user_id, firstName AS first_name, lastName AS last_name, gender, level FROM plays) UNION ALL SELECT * FROM (WITH plays AS (SELECT * FROM play_log WHERE page = 'NextSong')
SELECT DISTINCT TRY_CAST(userId AS INTEGER) AS user_id, firstName AS first_name, lastName AS last_name, gender, level FROM plays)
"""


def append_users_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct users appended on each of two runs."""
    table, _ = _users_table(spark, "append_users")
    users = dims.users_distinct(filter_plays(read_play_log(spark, sf_dir)))
    for _ in range(2):
        tb.append_rows(spark, table, users)
    return spark.table(table)


# DuckDB SQL over the input tables stating the result of replace_users_dimension().
USERS_AFTER_REPLACE_SQL = """
WITH plays AS (SELECT * FROM play_log WHERE page = 'NextSong')
SELECT DISTINCT TRY_CAST(userId AS INTEGER) AS user_id, firstName AS first_name, lastName AS last_name, gender, level FROM plays
"""


def replace_users_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Users of an earlier run replaced atomically by distinct users of all plays."""
    log = read_play_log(spark, sf_dir)
    table, _ = _users_table(spark, "replace_users")
    tb.append_rows(spark, table, dims.users_first_seen(_plays_until(log, BATCH_ONE_LAST_DATE)))
    tb.replace_rows(spark, table, dims.users_distinct(filter_plays(log)))
    return spark.table(table)


# --- CSV exports --------------------------------------------------------------


def _busiest(df: DataFrame, keys: list[str]) -> list:
    """The key with the most rows (ties: lowest key); one row reaches the driver."""
    counts = df.groupBy(*keys).count()
    row = counts.orderBy(F.col("count").desc(), *[F.col(k).asc() for k in keys]).first()
    return [row[k] for k in keys] if row else [None] * len(keys)


# --- JSON landing folder ------------------------------------------------------


def load_folder_star(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The landing folder's JSON files loaded into the relational star; the stored songplays with their place."""
    root, ns = _run(spark, "folder_star")
    t = landing.load_folder_star(spark, read_json_lines(spark, sf_dir), ns, root)
    return spark.table(t["songplays"])


# --- audit --------------------------------------------------------------------

def ingest_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Files, records read and records kept per input folder."""
    return qa.ingest_audit(read_song_catalog(spark, sf_dir), read_play_log(spark, sf_dir), read_csv_lines(spark, sf_dir))
