"""Scheduled star refresh (hourly in production).

One run restages both inputs (replacing the staging tables), appends the
hashed-id fact, replaces the dimensions (or appends, the loader's default)
and finally fails, naming the table, when a star table is empty. Each
replacement is atomic, so a failed step leaves the earlier rows in place.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from songstar.operators.dimensions import artists_distinct, songs_distinct, time_table, users_distinct
from songstar.operators.events import filter_plays
from songstar.operators.facts import plays_without_user, songplays_hashed
from songstar.operators.quality import STAR_TABLE_ORDER, check_non_empty, raise_on_violations, star_quality_report
from songstar.operators.staging import events_from_staging, stage_events, stage_songs
from songstar.plans.concurrency import run_together
from songstar.schemas import (
    ARTISTS_DDL, HASHED_SONGPLAYS_DDL, SONGS_DDL, STAGING_EVENTS_DDL, STAGING_SONGS_DDL, USERS_DDL,
)
from songstar.session import join_path
from songstar.sinks.tables import append_rows, create_namespace, create_tables, replace_rows

# The refresh stores durations and coordinates as staged; month is text.
TIME_TEXT_MONTH_DDL = (
    "start_time timestamp_ntz, hour int, day int, week int, month string, year int, weekday string"
)
TABLES = {
    "staging_events": "source_file string, line_no bigint, " + STAGING_EVENTS_DDL,
    "staging_songs": "source_file string, line_no bigint, " + STAGING_SONGS_DDL,
    "songplays": HASHED_SONGPLAYS_DDL,
    "users": USERS_DDL,
    "songs": SONGS_DDL,
    "artists": ARTISTS_DDL,
    "time": TIME_TEXT_MONTH_DDL,
    "quarantined_plays": "source_file string, line_no bigint",
    "quality_report": "table_name string, check_name string, column_name string, violations bigint",
}


def create_refresh_tables(spark: SparkSession, namespace: str, root: str) -> dict[str, str]:
    """Create the staging and star tables of the refresh if they are absent."""
    create_namespace(spark, namespace, join_path(root, "_catalog"))
    create_tables(spark, namespace, TABLES, root)
    return {name: f"{namespace}.{name}" for name in TABLES}


def refresh_star(
    spark: SparkSession,
    catalog: DataFrame,
    log: DataFrame,
    namespace: str,
    root: str,
    replace_dimensions: bool = True,
    keep_null_users: bool = False,
    check: bool = True,
) -> DataFrame:
    """Run one refresh; returns the rows appended to songplays (materialised)."""
    t = create_refresh_tables(spark, namespace, root)
    run_together(
        partial(replace_rows, spark, t["staging_events"], stage_events(log)),
        partial(replace_rows, spark, t["staging_songs"], stage_songs(catalog)),
    )
    events = events_from_staging(spark.table(t["staging_events"]))
    songs_src = spark.table(t["staging_songs"])

    if not keep_null_users:
        replace_rows(spark, t["quarantined_plays"], plays_without_user(events).select("source_file", "line_no"))
    batch = songplays_hashed(events, songs_src, keep_null_users=keep_null_users).checkpoint(eager=True)
    append_rows(spark, t["songplays"], batch)

    load = replace_rows if replace_dimensions else append_rows
    dimensions = {
        "users": users_distinct(filter_plays(events)),
        "songs": songs_distinct(songs_src),
        "artists": artists_distinct(songs_src),
        "time": time_table(spark.table(t["songplays"]), weekday="from_zero", distinct=False, month_as_text=True),
    }
    # The four loads are independent.
    run_together(*[partial(load, spark, t[name], rows) for name, rows in dimensions.items()])
    if check:
        star = {name: spark.table(t[name]) for name in STAR_TABLE_ORDER}
        raise_on_violations(check_non_empty(star), STAR_TABLE_ORDER)
    return batch


def check_star(spark: SparkSession, namespace: str) -> None:
    """Store the quality report of a refreshed star; fail, naming the first table with a violation."""
    report = f"{namespace}.quality_report"
    replace_rows(spark, report, star_quality_report({name: spark.table(f"{namespace}.{name}") for name in STAR_TABLE_ORDER}))
    raise_on_violations(spark.table(report), STAR_TABLE_ORDER)
