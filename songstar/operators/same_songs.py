"""Find the catalog records that describe the same song, over any chain of records.

Two records go together if they share their song_id, or their title, artist
name and rounded duration. Each key is named by its first record, so a record links at
most two of them, and only these links between keys enter the search for
connected groups: an id that is delivered very often adds no more links than one delivered twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songstar.operators.close_names import plain_text
from songstar.operators.components import connected_components
from songstar.operators.dimensions import SONG_COLUMNS, song_rows
from songstar.operators.events import ARRIVAL_ORDER
from songstar.sinks.files import stored


def same_song_records(catalog: DataFrame) -> DataFrame:
    """source_file and line_no of every record, with first_file and first_line of the first record of its song."""
    place = F.struct(*ARRIVAL_ORDER)
    records = catalog.select(
        place.alias("place"), "song_id", plain_text("title").alias("title"), plain_text("artist_name").alias("artist"),
        F.round("duration").alias("seconds"),
    )
    for name, key in {"by_id": ["song_id"], "by_text": ["title", "artist", "seconds"]}.items():
        known = records.where(" AND ".join(f"{k} IS NOT NULL" for k in key))
        records = records.join(known.groupBy(*key).agg(F.min("place").alias(name)), key, "left")
    keyed = stored(records.select("place", F.coalesce("by_id", "by_text", "place").alias("a"), F.coalesce("by_text", "by_id", "place").alias("b")), "song-keys")
    roots = connected_components(keyed.select("a", "b")).withColumnRenamed("node", "a")
    first = keyed.join(roots, "a", "left").select("place", F.coalesce("root", "a").alias("first"))
    return first.select("place.*", F.col("first.source_file").alias("first_file"), F.col("first.line_no").alias("first_line"))


def merged_songs(catalog: DataFrame, groups: DataFrame) -> DataFrame:
    """One song row per group of ``same_song_records``, from its first record."""
    first = groups.select(F.col("first_file").alias("source_file"), F.col("first_line").alias("line_no")).distinct()
    rows = song_rows(catalog).select(*ARRIVAL_ORDER, *SONG_COLUMNS).distinct()
    return rows.join(first, list(ARRIVAL_ORDER), "left_semi").select(*SONG_COLUMNS)
