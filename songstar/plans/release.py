"""The refreshed star as a release: its five tables change together or not at all."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from songstar.functions import round_to_decimal
from songstar.operators.dimensions import artists_distinct, songs_distinct, time_table, users_distinct
from songstar.operators.events import filter_plays
from songstar.operators.facts import songplays_hashed
from songstar.sinks.releases import publish


def publish_star(spark: SparkSession, catalog: DataFrame, log: DataFrame, name: str, run: int) -> list[tuple[str, str, str, int]]:
    """Build songplays, users, songs, artists and time from the whole catalog and log, and publish them as ``name``.

    Fails with a QualityError that names an empty table; readers then keep the release before. Returns the checks' values.
    """
    rounded = catalog.withColumns({c: round_to_decimal(c) for c in ("duration", "artist_latitude", "artist_longitude")})
    tables = {
        "songplays": songplays_hashed(log, catalog),
        "users": users_distinct(filter_plays(log), drop_null_keys=True),
        "songs": songs_distinct(rounded),
        "artists": artists_distinct(rounded),
        "time": lambda written: time_table(written["songplays"], weekday="from_zero", distinct=False, month_as_text=True),
    }
    return publish(spark, name, run, tables, {"songplays": ["user_id"], "users": ["user_id"]})
