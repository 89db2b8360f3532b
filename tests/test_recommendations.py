"""Recommendations are new to their listener, complete, and learned from earlier plays only."""

from __future__ import annotations

import random

from songstar.operators.recommendations import count_hits, most_heard, rank_new_songs, split_plays, top_songs

DAY = 86_400_000
SCHEMA = "page string, song string, artist string, ts bigint, userId string"


def test_each_listener_gets_new_songs(spark):
    pick = random.Random(6)
    # Made-up plays: listener 0 knows all songs but three, listener 30 plays in the last week only.
    plays = [("NextSong", f"s{int(pick.random() ** 2 * 40)}", "a", pick.randrange(20) * DAY, str(pick.randrange(1, 30))) for _ in range(900)]
    plays += [("NextSong", f"s{i}", "a", DAY, str(user)) for i in range(40) for user in ([0] if i > 2 else [1])]
    late = [("NextSong", f"s{pick.randrange(50)}", "a", (20 + pick.randrange(7)) * DAY, str(pick.randrange(31))) for _ in range(200)] + [("NextSong", "s1", "a", 26 * DAY, "30")]
    odd = [("Home", "s1", "a", DAY, "77"), ("NextSong", None, "a", DAY, "77"), ("NextSong", "s1", "a", None, "77"), ("NextSong", "s1", "a", DAY, ""), ("NextSong", "s1", "a", DAY, None)]
    known, played = split_plays(spark.createDataFrame(plays + late + odd, SCHEMA))
    assert known.agg({"plays": "sum"}).first()[0] == len(plays) and played.agg({"plays": "sum"}).first()[0] == len(late)
    ranked = rank_new_songs(known).cache()
    found = top_songs(ranked).orderBy("user_id", "rank").collect()
    heard = {}
    for _, song, _, _, user in plays:
        heard.setdefault(int(user), set()).add(song)
    every = set().union(*heard.values())
    for user, songs in heard.items():
        own = [r for r in found if r["user_id"] == user]
        assert [r["rank"] for r in own] == list(range(1, min(10, len(every - songs)) + 1))
        assert len({r["song"] for r in own}) == len(own) and {r["song"] for r in own} <= every - songs
        assert [r["score"] for r in own] == sorted((r["score"] for r in own), reverse=True)
    assert {r["user_id"] for r in found} == set(heard)
    listeners = {s: sum(s in songs for songs in heard.values()) for s in every}
    expected = {(u, s) for u, songs in heard.items() for s in sorted(every - songs, key=lambda s: (-listeners[s], s))[:10]}
    assert {(r["user_id"], r["song"]) for r in most_heard(ranked).collect()} == expected
    later = {(int(u), s) for _, s, _, _, u in late}
    assert count_hits(most_heard(ranked), played) == len(expected & later)


def test_no_plays(spark):
    known, played = split_plays(spark.createDataFrame([], SCHEMA))
    assert top_songs(rank_new_songs(known)).count() == 0 and played.count() == 0


def test_reading_recommendations_ranks_nothing_again(spark):
    """Candidates are ranked once and stored by place, so that neither list sorts them a second time."""
    plays = [("NextSong", f"s{i % 7 + user}", "a", i * DAY, str(user)) for i in range(20) for user in range(5)]  # made up
    ranked = rank_new_songs(split_plays(spark.createDataFrame(plays, SCHEMA))[0])
    for listed in (top_songs(ranked), most_heard(ranked)):
        assert listed.count() and "Window" not in listed._jdf.queryExecution().optimizedPlan().toString()
