"""Recommend songs that a listener has not played yet.

Songs are placed by their number of listeners. For a listener who knows k songs,
the first k + 100 places hold 100 songs that are new to them, or all there are, so
candidates grow with the plays and not with listeners times songs. They are ranked by
their number of listeners times one plus the listener's taste for them, which a factor
model learns from who played what (alternating least squares on play counts).
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from songstar.functions import epoch_ms_to_date, user_number
from songstar.operators.events import filter_plays
from songstar.operators.numbering import number_in_order
from songstar.sinks.files import stored

#: New songs ranked per listener.
CANDIDATES = 100


def split_plays(log: DataFrame, test_days: int = 7) -> tuple[DataFrame, DataFrame]:
    """Plays per listener and song (user_id, song, artist, plays) before and within the last days of the log."""
    plays = filter_plays(log).select(user_number("userId").alias("user_id"), "song", "artist", epoch_ms_to_date("ts").alias("date")).dropna()
    first_test_day = F.date_sub(F.lit(plays.agg(F.max("date")).first()[0]).cast("date"), test_days - 1)
    counted = lambda rows: rows.groupBy("user_id", "song", "artist").agg(F.count("*").alias("plays"))
    return counted(plays.where(F.col("date") < first_test_day)), counted(plays.where(F.col("date") >= first_test_day))


def rank_new_songs(known: DataFrame) -> DataFrame:
    """(user_id, song, artist, place, score, rank, heard_rank): each listener's candidates, best first.

    Place 1 has the most listeners of all songs, heard_rank 1 the most among the candidates.
    Candidates are made and ranked from one row per listener, and stored by place without names.
    """
    known = stored(known, "known-plays")
    songs = known.groupBy("song", "artist").agg(F.count("*").alias("listeners"))
    songs = stored(number_in_order(songs, [F.desc("listeners"), "song", "artist"], "place", start=1).withColumn("place", F.col("place").cast("int")), "songs")
    heard = stored(known.join(songs, ["song", "artist"]).select("user_id", "place", F.col("plays").cast("float")), "heard")
    if heard.isEmpty():
        return heard.join(songs, "place").select("user_id", "song", "artist", "place", F.lit(0.0).alias("score"), F.lit(1).alias("rank"), F.lit(1).alias("heard_rank"))
    model = ALS(userCol="user_id", itemCol="place", ratingCol="plays", implicitPrefs=True, rank=16, maxIter=8, regParam=0.1, seed=1).fit(heard)
    last = F.least(F.count("*") + CANDIDATES, F.lit(songs.count())).cast("int")
    listeners = stored(heard.groupBy("user_id").agg(last.alias("last"), F.collect_list("place").alias("places")), "listeners")
    users = model.userFactors.select(F.col("id").alias("user_id"), F.col("features").alias("taste"))
    # No candidate lies beyond the last place of the listener who knows most songs.
    within = F.col("place") <= listeners.agg(F.max("last")).first()[0]
    items = model.itemFactors.select(F.col("id").alias("place"), F.col("features").alias("kind"))
    items = stored(items.where(within).join(songs.where(within), "place"), "candidate-songs")
    new = listeners.join(users, "user_id").select("user_id", "taste", F.explode(F.array_except(F.sequence(F.lit(1), "last"), "places")).alias("place"))
    product = F.aggregate(F.zip_with("taste", "kind", lambda x, y: x.cast("double") * y), F.lit(0.0), lambda total, x: total + x)
    scored = new.join(items.select("place", "kind", "listeners"), "place").select("user_id", "place", (F.col("listeners") * (1 + product)).alias("score"))
    by = Window.partitionBy("user_id")
    ranked = scored.withColumn("rank", F.row_number().over(by.orderBy(F.desc("score"), "place"))).withColumn("heard_rank", F.row_number().over(by.orderBy("place")))
    return stored(ranked, "ranked-places").join(items.select("place", "song", "artist"), "place").select("user_id", "song", "artist", "place", "score", "rank", "heard_rank")


def top_songs(ranked: DataFrame, n: int = 10) -> DataFrame:
    """The n recommendations of each listener."""
    return ranked.where(F.col("rank") <= n).select("user_id", "rank", "song", "artist", "score")


def most_heard(ranked: DataFrame, n: int = 10) -> DataFrame:
    """The n new songs of each listener that have the most listeners, to compare recommendations with."""
    return ranked.where(F.col("heard_rank") <= n).withColumn("rank", F.col("heard_rank"))


def count_hits(recommended: DataFrame, played: DataFrame) -> int:
    """How many recommended songs their listeners went on to play."""
    return recommended.join(played, ["user_id", "song", "artist"], "left_semi").count()
