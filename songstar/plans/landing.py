"""The star from a landing folder of raw song and log JSON files.

The folder comes as a line table (source_file, line_no, line), from
``sources.files.read_text_lines`` or a stored copy. Lines of its .json files
that are not one JSON object are quarantined.

* ``load_folder_star``: one batch load into the relational star.
* ``store_deliveries`` / ``delivered_plays``: songplays kept per log file, where
  a file that is delivered again replaces its own plays only.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songstar.operators.dedup import last_per_key
from songstar.operators.events import ARRIVAL_ORDER
from songstar.operators.facts import plays_without_user, songplays_hashed
from songstar.operators.staging import events_from_staging
from songstar.plans.concurrency import run_together
from songstar.plans.relational import load_relational_star
from songstar.plans.warehouse import STAGING
from songstar.schemas import HASHED_SONGPLAYS_DDL
from songstar.session import join_path
from songstar.sinks.tables import append_rows, create_namespace, create_tables, replace_rows
from songstar.sources.json_lines import staged_events, staged_songs

QUARANTINED_LINES = {"quarantined_lines": "source_file string, line_no bigint, line string"}


def load_folder_star(
    spark: SparkSession, lines: DataFrame, namespace: str, root: str,
    song_folder: str = "landing/song_data/", log_folder: str = "landing/log_data/",
) -> dict[str, str]:
    """Stage the folder's records, then load them into the relational star; returns the table names.

    Running it again over the same files changes no table.
    """
    create_namespace(spark, namespace, join_path(root, "_catalog"))
    specs = STAGING | QUARANTINED_LINES
    create_tables(spark, namespace, specs, root)
    t = {name: f"{namespace}.{name}" for name in specs}
    songs, bad_songs = staged_songs(lines, song_folder)
    events, bad_events = staged_events(lines, log_folder)
    run_together(
        partial(replace_rows, spark, t["staging_songs"], songs),
        partial(replace_rows, spark, t["staging_events"], events),
        partial(replace_rows, spark, t["quarantined_lines"],
                bad_songs.unionByName(bad_events).select("source_file", "line_no", "line")),
    )
    log = events_from_staging(spark.table(t["staging_events"]))
    return t | load_relational_star(spark, spark.table(t["staging_songs"]), log, namespace, root)


DELIVERY_TABLES = {
    "delivered_songplays": "source_file string, line_no bigint, " + HASHED_SONGPLAYS_DDL + ", load_id string",
    "deliveries": "source_file string, delivery bigint, load_id string",
    "quarantined_plays": "source_file string, line_no bigint, load_id string",
}


def store_deliveries(
    spark: SparkSession, log: DataFrame, catalog: DataFrame, namespace: str, root: str, files: DataFrame | None = None,
) -> None:
    """Store the plays of delivered log files, in place of those that the same files held before.

    ``files`` lists the delivered files by source_file (default: those of
    ``log``); a file without plays clears its earlier ones. The plays are
    appended under an id of this load, which counts only once the list of
    files is stored too: a load that fails before that changes nothing, and
    no load rewrites the plays of other files. One load may run at a time.
    """
    create_namespace(spark, namespace, join_path(root, "_catalog"))
    create_tables(spark, namespace, DELIVERY_TABLES, root)
    t = {name: f"{namespace}.{name}" for name in DELIVERY_TABLES}
    load = F.lit(uuid.uuid4().hex).alias("load_id")
    append_rows(spark, t["delivered_songplays"], songplays_hashed(log, catalog, place=ARRIVAL_ORDER).select("*", load))
    append_rows(spark, t["quarantined_plays"], plays_without_user(log).select(*ARRIVAL_ORDER, load))
    number = spark.table(t["deliveries"]).agg(F.coalesce(F.max("delivery") + 1, F.lit(0))).first()[0]
    names = (log if files is None else files).select("source_file").distinct()
    append_rows(spark, t["deliveries"], names.select("source_file", F.lit(number), load))


def delivered_plays(spark: SparkSession, namespace: str) -> DataFrame:
    """The current songplays: those of each file's latest delivery."""
    latest = last_per_key(spark.table(f"{namespace}.deliveries"), ["source_file"], ["delivery"], ["load_id"])
    return spark.table(f"{namespace}.delivered_songplays").join(latest, ["source_file", "load_id"], "left_semi").drop("load_id")
