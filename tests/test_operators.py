"""Matching, deduplication and numbering on small hand-built inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from songstar.operators.dedup import first_per_key, last_per_key
from songstar.operators.events import distinct_events
from songstar.operators.facts import songplays_hashed, songplays_relational
from songstar.operators.matching import match_artist_name, match_first_song, match_title_artist, match_title_artist_rounded
from songstar.operators.numbering import number_any_order, number_in_order

PLAYS = "song string, artist string, length double, id int"
CATALOG = "song_id string, title string, artist_id string, artist_name string, duration double"


def _catalog(spark, rows):
    return spark.createDataFrame(rows, CATALOG)


def _ids(df, cols=("id", "song_id")):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


def test_rules_differ_on_length(spark):
    catalog = _catalog(spark, [("S1", "T", "A1", "Art", 200.1), ("S2", "U", "A1", "Art", 200.4)])
    plays = spark.createDataFrame([("T", "Art", 200.4, 1), ("U", "Art", 200.5, 2)], PLAYS)
    songs = catalog.select("song_id", "title", "artist_id", "duration")
    artists = catalog.select("artist_id", F.col("artist_name").alias("name")).distinct()
    # Exact length: neither play matches exactly.
    assert _ids(match_first_song(plays, songs, artists)) == [(1, None), (2, None)]
    # Rounded: 200.4 ~ 200.1 matches; 200.5 rounds to 201, 200.4 to 200.
    assert _ids(match_title_artist_rounded(plays, catalog)) == [(1, "S1"), (2, None)]
    # Title and artist only: both match.
    assert _ids(match_title_artist(plays, catalog)) == [(1, "S1"), (2, "S2")]


def test_several_matches_and_null_artist(spark):
    catalog = _catalog(spark, [("S2", "T", "A1", "Art", 200.0), ("S1", "T", "A1", "Art", 200.0),
                               ("S3", "V", "A1", "Art", 100.0)])
    plays = spark.createDataFrame([("T", "Art", 200.0, 1), ("T", None, 200.0, 2)], PLAYS)
    songs = catalog.select("song_id", "title", "artist_id", "duration")
    artists = catalog.select("artist_id", F.col("artist_name").alias("name")).distinct()
    assert _ids(match_first_song(plays, songs, artists)) == [(1, "S1"), (2, None)]
    assert _ids(match_title_artist(plays, catalog)) == [(1, "S1"), (1, "S2")]
    assert _ids(match_title_artist_rounded(plays, catalog)) == [(1, "S1"), (1, "S2"), (2, None)]
    # Artist name only: a play pairs with all three songs of its artist; NULL artist drops.
    assert _ids(match_artist_name(plays, songs, artists)) == [(1, "S1"), (1, "S2"), (1, "S3")]


LOG = (
    "source_file string, line_no long, artist string, auth string, firstName string, gender string, "
    "itemInSession long, lastName string, length double, level string, location string, method string, "
    "page string, registration double, sessionId long, song string, status long, ts long, "
    "userAgent string, userId string"
)


# Made-up log events for the tests below.
def _event(f, n, user="10", level="free", ts=1541289600000, song="T", session=7, page="NextSong", item=0):
    return (f, n, "Art", "Logged In", "Ann", "F", item, "Lee", 200.0, level, "City, ST", "PUT", page,
            1.0, session, song, 200, ts, "Agent", user)


def test_first_and_last_per_key_follow_the_order(spark):
    df = spark.createDataFrame([("k", 2, "b"), ("k", 1, "a"), ("k", 3, "c"), ("j", 1, "z")], "k string, o int, v string")
    assert sorted(tuple(r) for r in first_per_key(df, ["k"], ["o"]).collect()) == [("j", 1, "z"), ("k", 1, "a")]
    assert sorted(tuple(r) for r in last_per_key(df, ["k"], ["o"], ["v"]).collect()) == [("j", "z"), ("k", "c")]


def test_numbering_does_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 7).cast("string").alias("f"), (F.col("id") * 13 % 5000).alias("n")
    )
    expected = {(r["f"], r["n"]): i for i, r in enumerate(sorted(df.collect(), key=lambda r: (r["f"], r["n"])))}
    for parts in (1, 3, 16):
        got = number_in_order(df.repartition(parts), ["f", "n"], "num", start=0).collect()
        assert {(r["f"], r["n"]): r["num"] for r in got} == expected
    dense = sorted(r["num"] for r in number_any_order(df.repartition(5), "num", start=10).collect())
    assert dense == list(range(10, 5010))


def test_repeated_events_keep_the_first_copy(spark):
    rows = [_event("f2", 0), _event("f1", 5), _event("f1", 6, song="Other")]
    got = distinct_events(spark.createDataFrame(rows, LOG)).select("source_file", "line_no").collect()
    assert sorted(tuple(r) for r in got) == [("f1", 5), ("f1", 6)]


def test_hashed_fact_repeats_ids_within_a_second(spark):
    log = spark.createDataFrame([_event("f", 0, ts=1541289600100), _event("f", 1, ts=1541289600900),
                                 _event("f", 2, user="")], LOG)
    catalog = _catalog(spark, [("S1", "T", "A1", "Art", 200.2)])
    rows = songplays_hashed(log, catalog).collect()
    assert len(rows) == 2 and rows[0]["songplay_id"] == rows[1]["songplay_id"]
    assert {r["song_id"] for r in rows} == {"S1"}


def test_relational_fact_numbers_every_file(spark):
    log = spark.createDataFrame([_event("b.json", 0), _event("a.json", 0), _event("a.json", 1, page="Home")], LOG)
    songs = spark.createDataFrame([("S1", "T", "A1", 0, 200.0)], "song_id string, title string, artist_id string, year int, duration double")
    artists = spark.createDataFrame([("A1", "Art")], "artist_id string, name string")
    got = sorted((r["source_file"], r["songplay_id"], r["song_id"]) for r in songplays_relational(log, songs, artists).collect())
    assert got == [("a.json", 0, "S1"), ("b.json", 1, "S1")]


def test_events_without_a_copy_are_not_sorted(spark):
    """Only rows that may have a copy reach the grouping on all event columns."""
    row = ("f", 0, *[None] * (len(LOG.split(",")) - 2))
    found = distinct_events(spark.createDataFrame([row, ("f", 1, *row[2:]), ("e", 5, *row[2:])], LOG))
    assert [tuple(r)[:2] for r in found.select("source_file", "line_no").collect()] == [("e", 5)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    grouped = plan[plan.rindex("min(struct("):]
    assert "LeftSemi" in grouped
