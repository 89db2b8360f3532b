"""End-to-end jobs: reruns, failures and the quality report."""

from __future__ import annotations

import os
import uuid

import pytest

from songstar.operators import quality as qa
from songstar.plans import pipeline, relational
from songstar.sources.tables import read_play_log, read_song_catalog
from tests.conftest import data_dir


def _inputs(spark):
    folder = data_dir("sf0.001")
    return read_song_catalog(spark, folder), read_play_log(spark, folder)


def _snapshot(spark, tables):
    return {t: sorted(map(str, spark.table(t).collect())) for t in tables}


def test_relational_rerun_changes_nothing(spark, scratch_dir):
    catalog, log = _inputs(spark)
    ns = f"rel_{uuid.uuid4().hex[:8]}"
    t = relational.load_relational_star(spark, catalog, log, ns, scratch_dir)
    names = [t[n] for n in ("songs", "artists", "users", "time", "songplays")]
    first = _snapshot(spark, names)
    relational.load_relational_star(spark, catalog, log, ns, scratch_dir)
    assert _snapshot(spark, names) == first
    ids = [r[0] for r in spark.table(t["songplays"]).select("songplay_id").collect()]
    assert sorted(ids) == list(range(len(ids)))


def test_refresh_fails_naming_the_first_empty_table(spark, scratch_dir):
    catalog, log = _inputs(spark)
    ns = f"ref_{uuid.uuid4().hex[:8]}"
    with pytest.raises(ValueError, match="songs"):
        pipeline.refresh_star(spark, catalog.limit(0), log, ns, scratch_dir)


def test_refresh_restages_and_appends_the_fact(spark, scratch_dir):
    catalog, log = _inputs(spark)
    ns = f"ref_{uuid.uuid4().hex[:8]}"
    first = pipeline.refresh_star(spark, catalog, log, ns, scratch_dir).count()
    pipeline.refresh_star(spark, catalog, log, ns, scratch_dir)
    assert spark.table(f"{ns}.staging_events").count() == log.count()
    assert spark.table(f"{ns}.songplays").count() == 2 * first
    assert spark.table(f"{ns}.time").count() == 2 * first


def test_quality_report_counts_violations(spark):
    # A made-up star with one violation of each kind.
    star = {
        "songplays": spark.createDataFrame(
            [("x" * 33, None, 1, "S9", "A1"), ("id", None, 2, None, None)],
            "songplay_id string, start_time timestamp_ntz, user_id int, song_id string, artist_id string"),
        "users": spark.createDataFrame([(1,), (1,)], "user_id int"),
        "songs": spark.createDataFrame([("S1", "A1", "é" * 200)], "song_id string, artist_id string, title string"),
        "artists": spark.createDataFrame([("A1",)], "artist_id string"),
        "time": spark.createDataFrame([], "start_time timestamp_ntz"),
    }
    report = {(r[0], r[1], r[2]): r[3] for r in qa.star_quality_report(star).collect()}
    assert report[("songplays", "not_null", "start_time")] == 2
    assert report[("songplays", "max_length", "songplay_id")] == 1
    assert report[("songplays", "foreign_key", "user_id")] == 1
    assert report[("songplays", "foreign_key", "song_id")] == 1
    assert report[("users", "primary_key", "user_id")] == 1
    assert report[("songs", "max_length", "title")] == 1  # 400 UTF-8 bytes
    assert report[("time", "not_empty", "")] == 1
    assert report[("artists", "not_empty", "")] == 0
    with pytest.raises(ValueError, match="songplays"):
        qa.raise_on_violations(qa.star_quality_report(star), qa.STAR_TABLE_ORDER)
