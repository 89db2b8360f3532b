"""Match plays to catalog songs by name.

Events carry no song or artist id, so every star variant recovers them by
comparing the play's title, artist name and length with the catalog. The
variants differ in which fields must agree and in what happens to plays with
no match or several. All joins are equi-joins on exact text; a NULL in a key
matches nothing. Join strategy is left to Spark: adaptive execution picks a
broadcast for a small side from runtime sizes and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songstar.functions import round_to_decimal


def song_artist_candidates(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Songs with the stored name of their artist: (title, name, duration, song_id, artist_id).

    ``songs`` has song_id, title, artist_id, duration; ``artists`` has artist_id, name.
    """
    s = songs.select("song_id", "title", "artist_id", "duration")
    a = artists.select("artist_id", "name")
    return s.join(a, "artist_id").select("title", "name", "duration", "song_id", "artist_id")


def exact_number_key(c: Column | str) -> Column:
    """Text that is equal exactly when two doubles are equal (0.0 and -0.0 alike).

    Grouping and joining on it instead of the double keeps one hash
    partitioning from the aggregation through the join: Spark wraps floating
    keys in a normalising expression that otherwise forces a second shuffle.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c == F.lit(0.0), F.lit(0.0)).otherwise(c).cast("string")


def match_first_song(
    keys: DataFrame, songs: DataFrame, artists: DataFrame,
    song: str = "song", artist: str = "artist", length: str = "length",
    length_key: str | None = None,
) -> DataFrame:
    """Add song_id and artist_id of the one song matching title, artist name and exact length.

    When several songs match, the lowest song_id wins; when none does, or a
    key is NULL, both ids are NULL. Every row of ``keys`` is kept exactly once.
    Candidates are reduced to one row per (title, name, duration) before the
    join, so the join cannot fan out. ``length_key`` names a column of
    ``keys`` already holding ``exact_number_key(length)``, so that keys
    partitioned on it are joined without another shuffle.
    """
    best = (
        song_artist_candidates(songs, artists)
        .groupBy("title", "name", exact_number_key("duration").alias("duration_key"))
        .agg(F.min(F.struct("song_id", "artist_id")).alias("__best"))
    )
    key_column = length_key or "__length_key"
    k = (keys if length_key else keys.withColumn(key_column, exact_number_key(length))).alias("k")
    b = best.alias("b")
    cond = (
        (F.col(f"k.{song}") == F.col("b.title"))
        & (F.col(f"k.{artist}") == F.col("b.name"))
        & (F.col(f"k.{key_column}") == F.col("b.duration_key"))
    )
    return k.join(b, cond, "left").select(
        "k.*",
        F.col("b.__best.song_id").alias("song_id"),
        F.col("b.__best.artist_id").alias("artist_id"),
    ).drop(key_column)


def match_title_artist(plays: DataFrame, catalog: DataFrame, how: str = "inner") -> DataFrame:
    """Pair each play with every catalog record of the same title and artist name.

    Duration is ignored. Adds the record's song_id and artist_id.
    """
    p = plays.alias("p")
    c = catalog.select("title", "artist_name", "song_id", "artist_id").alias("c")
    cond = (F.col("p.song") == F.col("c.title")) & (F.col("p.artist") == F.col("c.artist_name"))
    return p.join(c, cond, how).select("p.*", "c.song_id", "c.artist_id")


def _rounded_match(plays: DataFrame, catalog: DataFrame):
    p = plays.withColumn("__length", round_to_decimal("length")).alias("p")
    c = catalog.select(
        "title", "artist_name", "song_id", "artist_id",
        round_to_decimal("duration").alias("__duration"),
    ).alias("c")
    cond = (
        (F.col("p.song") == F.col("c.title"))
        & (F.col("p.artist") == F.col("c.artist_name"))
        & (F.col("p.__length") == F.col("c.__duration"))
    )
    return p, c, cond


def match_title_artist_rounded(plays: DataFrame, catalog: DataFrame, how: str = "left") -> DataFrame:
    """Pair each play with every record of the same title, artist name and rounded duration.

    Both lengths are rounded to whole seconds, halves away from zero, as the
    staging tables store them. A left join keeps unmatched plays with NULL ids.
    """
    p, c, cond = _rounded_match(plays, catalog)
    return p.join(c, cond, how).select("p.*", "c.song_id", "c.artist_id").drop("__length")


def unmatched_rounded(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays that no record matches on title, artist name and rounded duration."""
    p, c, cond = _rounded_match(plays, catalog)
    return p.join(c, cond, "left_anti").drop("__length")


def match_artist_name(
    plays: DataFrame, songs: DataFrame, artists: DataFrame, distinct_on: Sequence[str] | None = None,
) -> DataFrame:
    """Pair each play with every song of an artist whose stored name equals the play's artist.

    ``artists`` gives (artist_id, name); ``songs`` gives song_id and artist_id.
    Unmatched plays are dropped. The output grows with the songs per artist.
    With ``distinct_on``, only these columns of the plays are kept and plays of
    an artist that agree in them count once; repeats go before the songs are
    joined, while the rows are still few.
    """
    names = artists.where(F.col("artist_id").isNotNull()).select("artist_id", "name").distinct()
    named = plays.alias("p").join(names.alias("n"), F.col("p.artist") == F.col("n.name")).select("p.*", "n.artist_id")
    if distinct_on is not None:
        named = named.select(*distinct_on, "artist_id").distinct()
    kept = [c for c in named.columns if c != "artist_id"]
    return named.join(songs.select("song_id", "artist_id"), "artist_id").select(*kept, "song_id", "artist_id")
