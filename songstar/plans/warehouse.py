"""Warehouse star load: stage both inputs, then build the star from staging.

Plays pair with every catalog record of the same title and artist name
(duration ignored); unmatched plays are dropped and the fact is made
distinct before it is numbered. Dimensions are appended as distinct rows
without NULL keys; the time table holds the instants of the fact. Every
load appends, as the warehouse's INSERT ... SELECT statements do.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songstar.operators.dimensions import artists_distinct, songs_distinct, time_table, users_distinct
from songstar.operators.events import filter_plays
from songstar.operators.facts import songplays_warehouse
from songstar.operators.quality import table_row_counts
from songstar.operators.staging import events_from_staging, stage_events, stage_songs
from songstar.plans.concurrency import run_together
from songstar.schemas import (
    ARTISTS_DDL, SONGPLAYS_DDL, SONGS_DDL, STAGING_EVENTS_DDL, STAGING_SONGS_DDL, TIME_DDL, USERS_DDL,
)
from songstar.session import join_path
from songstar.sinks.tables import append_rows, create_namespace, create_tables, replace_rows

STAGING = {
    "staging_events": "source_file string, line_no bigint, " + STAGING_EVENTS_DDL,
    "staging_songs": "source_file string, line_no bigint, " + STAGING_SONGS_DDL,
}
STAR = {
    "songplays": SONGPLAYS_DDL,
    "users": USERS_DDL,
    "songs": SONGS_DDL,
    "artists": ARTISTS_DDL,
    "time": TIME_DDL,
}
ROW_COUNTS = {"row_counts": "table_name string, row_count bigint"}
COUNTED = ["staging_events", "staging_songs", "songplays", "users", "songs", "artists", "time"]


def load_warehouse_star(
    spark: SparkSession, catalog: DataFrame, log: DataFrame, namespace: str, root: str
) -> dict[str, str]:
    """Stage, load the fact and the dimensions into ``namespace``, store all row counts; returns table names."""
    create_namespace(spark, namespace, join_path(root, "_catalog"))
    create_tables(spark, namespace, {**STAGING, **STAR, **ROW_COUNTS}, root)
    t = {name: f"{namespace}.{name}" for name in [*COUNTED, *ROW_COUNTS]}

    run_together(
        partial(append_rows, spark, t["staging_events"], stage_events(log)),
        partial(append_rows, spark, t["staging_songs"], stage_songs(catalog)),
    )
    events = events_from_staging(spark.table(t["staging_events"]))
    songs_src = spark.table(t["staging_songs"])

    stored = spark.table(t["songplays"])
    start = stored.agg(F.coalesce(F.max("songplay_id") + 1, F.lit(0))).first()[0]
    append_rows(spark, t["songplays"], songplays_warehouse(events, songs_src, start))

    run_together(
        partial(append_rows, spark, t["users"], users_distinct(filter_plays(events), drop_null_keys=True)),
        partial(append_rows, spark, t["songs"], songs_distinct(songs_src, drop_null_keys=True)),
        partial(append_rows, spark, t["artists"], artists_distinct(songs_src, drop_null_keys=True)),
        partial(append_rows, spark, t["time"], time_table(spark.table(t["songplays"]), weekday="from_zero")),
    )
    replace_rows(spark, t["row_counts"], warehouse_row_counts(spark, t))
    return t


def warehouse_row_counts(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Row counts of the two staging and five star tables."""
    return table_row_counts({name: spark.table(tables[name]) for name in COUNTED})
