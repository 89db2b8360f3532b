"""Groups of catalog records against a plain search over all records."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from songstar.operators.components import connected_components
from songstar.operators.same_songs import merged_songs, same_song_records

SCHEMA = "source_file string, line_no bigint, song_id string, title string, artist_name string, artist_id string, year bigint, duration double"


def first_records(records: list[tuple]) -> dict[tuple, tuple]:
    """The first place of each record's group, by spreading it over shared keys until nothing changes."""
    keys = {}
    for file, line, song, title, artist, _, _, duration in records:
        keys[file, line] = [("id", song)] if song is not None else []
        if None not in (title, artist, duration):
            seconds = Decimal(str(duration)).quantize(Decimal(1), ROUND_HALF_UP)
            keys[file, line].append((title.lower().strip(" "), artist.lower().strip(" "), seconds))
    first = {place: place for place in keys}
    while True:
        least = {}
        for place, own in keys.items():
            for key in own:
                least[key] = min(least.get(key, place), first[place])
        after = {place: min([first[place], *(least[k] for k in own)]) for place, own in keys.items()}
        if after == first:
            return first
        first = after


def test_groups_equal_a_plain_search(spark):
    pick = random.Random(5)
    maybe = lambda value: None if pick.random() < 0.15 else value
    # Made-up records; ids and names repeat so that some groups are chains of several keys.
    records = [(f"f{pick.randrange(4)}", i, maybe(f"SO{pick.randrange(150)}"), maybe(pick.choice(["Tide", "tide ", "Low", ""])),
                maybe(pick.choice(["Owls", " OWLS", "Hares"])), "AR1", 2000, maybe(pick.randrange(240) / 2)) for i in range(260)]
    chain = [("g", i, f"CH{(i + 1) // 2}", f"Chain {i // 2}", "Links", "AR2", 2001, 9.5) for i in range(120)]
    pick.shuffle(chain)
    records += [*chain, records[0]]
    catalog = spark.createDataFrame(records, SCHEMA)
    groups = same_song_records(catalog)
    found = groups.collect()
    expected = first_records(records)
    assert len(found) == len(records) and {(r[0], r[1]): (r[2], r[3]) for r in found} == expected
    assert {expected["g", i] for i in range(120)} == {("g", 0)}
    by_place = {r[:2]: r for r in records}
    songs = sorted(map(str, (tuple(r) for r in merged_songs(catalog, groups).collect())))
    assert songs == sorted(str((r[2], r[3], r[5], r[6], r[7])) for r in (by_place[p] for p in set(expected.values())))


def test_no_records_and_no_links(spark):
    assert same_song_records(spark.createDataFrame([], SCHEMA)).count() == 0
    assert connected_components(spark.createDataFrame([(1, 1)], "a int, b int")).count() == 0
