"""Relational star load: insert-if-absent keys, so repeating a run changes nothing.

The catalog is loaded before the log. Songs and artists keep their first
record per id; users their first play; the time table every play instant.
Each play is stored once under its (source_file, line_no) and numbered in
arrival order after the plays already stored; song and artist ids come from
the one exactly matching stored song.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songstar.operators.dimensions import artist_rows, song_rows, time_table, user_rows
from songstar.operators.events import ARRIVAL_ORDER, filter_plays
from songstar.operators.facts import play_rows, songplays_relational
from songstar.plans.concurrency import run_together
from songstar.schemas import (
    ARTIST_COLUMNS, ARTISTS_DDL, SONG_COLUMNS, SONGPLAYS_DDL, SONGS_DDL,
    TIME_DDL, USER_COLUMNS, USERS_DDL,
)
from songstar.session import join_path
from songstar.sinks.tables import append_rows, create_namespace, create_tables, insert_if_absent, replace_rows

TABLES = {
    "songs": SONGS_DDL,
    "artists": ARTISTS_DDL,
    "users": USERS_DDL,
    "time": TIME_DDL,
    "songplays": "source_file string, line_no bigint, " + SONGPLAYS_DDL,
    "quarantined_plays": "source_file string, line_no bigint",
    "quarantined_songs": "source_file string, line_no bigint",
}


def load_relational_star(
    spark: SparkSession, catalog: DataFrame, log: DataFrame, namespace: str, root: str
) -> dict[str, str]:
    """Load catalog then log into the star tables of ``namespace`` (created below ``root``)."""
    create_namespace(spark, namespace, join_path(root, "_catalog"))
    create_tables(spark, namespace, TABLES, root)
    t = {name: f"{namespace}.{name}" for name in TABLES}

    # Catalog: records without both ids cannot be stored.
    songs = song_rows(catalog)
    usable = F.col("song_id").isNotNull() & F.col("artist_id").isNotNull()
    artists = artist_rows(catalog).where(usable)
    # Log: plays without a user number are quarantined.
    plays = play_rows(log)
    kept = plays.where(F.col("user_id").isNotNull())
    users = user_rows(filter_plays(log)).where(F.col("user_id").isNotNull())
    # These loads read only the inputs, not each other, so they run together.
    run_together(
        partial(replace_rows, spark, t["quarantined_songs"], songs.where(~usable).select("source_file", "line_no")),
        partial(insert_if_absent, spark, t["songs"], songs.where(usable).select(*SONG_COLUMNS, *ARRIVAL_ORDER),
                ["song_id"], ARRIVAL_ORDER),
        partial(insert_if_absent, spark, t["artists"], artists.select(*ARTIST_COLUMNS, *ARRIVAL_ORDER),
                ["artist_id"], ARRIVAL_ORDER),
        partial(replace_rows, spark, t["quarantined_plays"],
                plays.where(F.col("user_id").isNull()).select("source_file", "line_no")),
        partial(insert_if_absent, spark, t["users"], users.select(*USER_COLUMNS, *ARRIVAL_ORDER),
                ["user_id"], ARRIVAL_ORDER),
        partial(insert_if_absent, spark, t["time"], time_table(kept, weekday="name"), ["start_time"], ["start_time"]),
    )

    stored = spark.table(t["songplays"])
    new = log.join(stored.select(*ARRIVAL_ORDER), list(ARRIVAL_ORDER), "left_anti")
    start = stored.agg(F.coalesce(F.max("songplay_id") + 1, F.lit(0))).first()[0]
    append_rows(spark, t["songplays"], songplays_relational(new, spark.table(t["songs"]), spark.table(t["artists"]), start))
    return t
