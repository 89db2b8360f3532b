"""Small hand-written inputs for orderings, namesakes, headers and key checks."""

from __future__ import annotations

from songstar.operators.dimensions import users_distinct, users_first_seen
from songstar.operators.quality import check_keys

HEADER = "artist,auth,firstName,gender,itemInSession,lastName,length,level,location,method,page,registration,sessionId,song,status,ts,userId"


def _csv(spark, rows):
    # Made-up export lines: (file, line_no, text); line 0 of each file is the header.
    return spark.createDataFrame(rows, "source_file string, line_no long, line string")


def _line(artist, first, item, last, session, song, user):
    return f'{artist},Logged In,{first},F,{item},{last},200.5,free,"Town, ST",PUT,NextSong,1.0,{session},{song},200,1541289600000,{user}'


LOG = (
    "source_file string, line_no long, page string, userId string, firstName string, lastName string, "
    "gender string, level string"
)


def test_a_user_who_switches_level(spark):
    log = spark.createDataFrame([
        ("f", 0, "NextSong", "10", "Ann", "Lee", "F", "free"),
        ("f", 1, "NextSong", "10", "Ann", "Lee", "F", "paid"),
        ("f", 2, "Home", "11", "Bo", "Ray", "M", "free"),  # no play: absent from users
    ], LOG)
    assert [tuple(r) for r in users_first_seen(log.where("page = 'NextSong'")).collect()] == [(10, "Ann", "Lee", "F", "free")]
    both = users_distinct(log.where("page = 'NextSong'"))
    assert sorted(r["level"] for r in both.collect()) == ["free", "paid"]
    assert check_keys(("users", both, "user_id")).collect()[0]["violations"] == 1
