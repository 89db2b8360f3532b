"""Every query that SQL can state is compared with its DuckDB reference SQL,
row multiset against row multiset, on sf0.01 and on the 'odd' tables."""

from __future__ import annotations

import pytest

from songstar.plans import queries as q
from tests.compare import diff


def test_warehouse_fact_matches_sql_without_ids(spark, dataset):
    folder, con = dataset
    got = q.load_warehouse_star(spark, folder)
    ids = [r[0] for r in got.select("songplay_id").collect()]
    assert sorted(ids) == list(range(len(ids)))
    rows = got.drop("songplay_id").collect()
    assert not diff(rows, con.sql(q.WAREHOUSE_SONGPLAYS_WITHOUT_IDS_SQL).fetchall())


def test_surrogate_song_ids_are_unique_and_rows_distinct(spark, dataset):
    folder, con = dataset
    got = q.songs_surrogate(spark, folder)
    ids = [r[0] for r in got.select("song_id").collect()]
    assert len(ids) == len(set(ids))
    expected = con.sql(
        "SELECT DISTINCT title, artist_id, CAST(year AS INTEGER), duration FROM song_catalog"
    ).fetchall()
    assert not diff(got.drop("song_id").collect(), expected)


LAKE_PAIRS_SQL = """
WITH plays AS (
  SELECT make_timestamp(ts * 1000) AS start_time, TRY_CAST(userId AS INTEGER) AS user_id, level, artist,
         TRY_CAST(sessionId AS INTEGER) AS session_id, location, userAgent AS user_agent
  FROM play_log WHERE page = 'NextSong'),
names AS (SELECT DISTINCT artist_id, artist_name AS name FROM song_catalog WHERE artist_id IS NOT NULL),
songs AS (SELECT DISTINCT title, artist_id, CAST(year AS INTEGER) AS year, duration FROM song_catalog WHERE artist_id IS NOT NULL)
SELECT DISTINCT p.start_time, p.user_id, p.level, s.title, s.year, s.duration, s.artist_id, p.session_id,
       p.location, p.user_agent, CAST(year(p.start_time) AS INTEGER), CAST(month(p.start_time) AS INTEGER)
FROM plays p JOIN names n ON p.artist = n.name JOIN songs s ON s.artist_id = n.artist_id
"""


def test_star_quality_report_matches_checks_written_in_sql(spark, dataset):
    folder, con = dataset
    refresh_all = q.REFRESH_SONGPLAYS_SQL.replace("WHERE p.user_id IS NOT NULL", "")
    con.execute(f"CREATE OR REPLACE TEMP VIEW sp AS {refresh_all}")
    con.execute("""CREATE OR REPLACE TEMP VIEW us AS SELECT DISTINCT TRY_CAST(userId AS INTEGER) AS user_id,
        firstName AS first_name, lastName AS last_name, gender, level FROM play_log WHERE page = 'NextSong'""")
    con.execute("CREATE OR REPLACE TEMP VIEW so AS SELECT DISTINCT song_id, title, artist_id, CAST(year AS INTEGER) AS year, duration FROM song_catalog")
    con.execute("""CREATE OR REPLACE TEMP VIEW ar AS SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
        artist_latitude AS latitude, artist_longitude AS longitude FROM song_catalog""")
    con.execute("""CREATE OR REPLACE TEMP VIEW ti AS SELECT start_time, CAST(month(start_time) AS VARCHAR) AS month,
        CAST(dayofweek(start_time) AS VARCHAR) AS weekday FROM sp""")
    tables = {"songplays": "sp", "users": "us", "songs": "so", "artists": "ar", "time": "ti"}
    text = {"songplays": ["songplay_id", "level", "song_id", "artist_id", "location", "user_agent"],
            "users": ["first_name", "last_name", "gender", "level"], "songs": ["song_id", "title", "artist_id"],
            "artists": ["artist_id", "name", "location"], "time": ["month", "weekday"]}
    one = lambda sql: con.sql(sql).fetchall()[0][0]
    expected = []
    for name, view in tables.items():
        expected.append((name, "not_empty", "", one(f"SELECT CASE WHEN count(*) = 0 THEN 1 ELSE 0 END FROM {view}")))
        for c in text[name]:
            limit = 32 if c == "songplay_id" else 256
            expected.append((name, "max_length", c, one(f"SELECT count(*) FROM {view} WHERE strlen(CAST({c} AS VARCHAR)) > {limit}")))
    for name, cols in {"songplays": ["songplay_id", "start_time", "user_id"], "users": ["user_id"], "songs": ["song_id"],
                       "artists": ["artist_id"], "time": ["start_time"]}.items():
        for c in cols:
            expected.append((name, "not_null", c, one(f"SELECT count(*) FROM {tables[name]} WHERE {c} IS NULL")))
    for name, c in {"songplays": "songplay_id", "users": "user_id", "songs": "song_id", "time": "start_time"}.items():
        expected.append((name, "primary_key", c, one(f"SELECT count(*) FROM (SELECT {c} FROM {tables[name]} GROUP BY {c} HAVING count(*) > 1)")))
    for child, c, parent in [("songplays", "user_id", "users"), ("songplays", "song_id", "songs"),
                             ("songplays", "artist_id", "artists"), ("songplays", "start_time", "time"), ("songs", "artist_id", "artists")]:
        expected.append((child, "foreign_key", c, one(
            f"SELECT count(*) FROM {tables[child]} x WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {c} FROM {tables[parent]} WHERE {c} IS NOT NULL)")))
    assert not diff(q.star_quality_checks(spark, folder).collect(), expected)
