"""Table loads and file writes: what a rerun, a failure or odd text does."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from songstar.sinks import tables as tb
from songstar.sinks.files import read_quoted_csv, write_parquet_new, write_quoted_csv

DDL = "k int, v string"


def _table(spark, root, ddl=DDL):
    ns = f"t_{uuid.uuid4().hex[:8]}"
    tb.create_namespace(spark, ns, os.path.join(root, "_catalog"))
    name = f"{ns}.t"
    tb.create_table(spark, name, ddl, os.path.join(root, "t"))
    return name


def _rows(spark, name):
    return sorted(tuple(r) for r in spark.table(name).collect())


def test_parquet_write_refuses_an_existing_folder(spark, scratch_dir):
    path = os.path.join(scratch_dir, "artists")
    write_parquet_new(spark.createDataFrame([(1, "a")], DDL), path)
    with pytest.raises(Exception):
        write_parquet_new(spark.createDataFrame([(2, "b")], DDL), path)
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(1, "a")]


def test_append_is_by_position(spark, scratch_dir):
    name = _table(spark, scratch_dir)
    batch = spark.createDataFrame([(1, "a")], "x int, y string")
    tb.append_rows(spark, name, batch)
    tb.append_rows(spark, name, batch)
    assert _rows(spark, name) == [(1, "a"), (1, "a")]


def test_failed_replace_keeps_the_old_rows(spark, scratch_dir):
    name = _table(spark, scratch_dir)
    tb.append_rows(spark, name, spark.createDataFrame([(1, "old")], DDL))
    failing = spark.createDataFrame([(2, "new")], DDL).select(
        "k", F.when(F.col("k") == 2, F.raise_error(F.lit("replacement failed"))).cast("string").alias("v")
    )
    with pytest.raises(Exception):
        tb.replace_rows(spark, name, failing)
    assert _rows(spark, name) == [(1, "old")]
    # A replacement may read the table it replaces.
    tb.replace_rows(spark, name, spark.table(name).withColumn("v", F.lit("new")))
    assert _rows(spark, name) == [(1, "new")]


def test_insert_if_absent_keeps_stored_rows_and_is_repeatable(spark, scratch_dir):
    name = _table(spark, scratch_dir)
    schema = "k int, v string, f string, n long"
    tb.insert_if_absent(spark, name, spark.createDataFrame([(1, "first", "a", 2), (1, "earlier", "a", 1)], schema), ["k"], ["f", "n"])
    batch = spark.createDataFrame([(1, "later", "b", 0), (2, "two", "b", 1), (None, "x", "b", 2)], schema)
    for _ in range(2):
        tb.insert_if_absent(spark, name, batch, ["k"], ["f", "n"])
    assert _rows(spark, name) == [(1, "earlier"), (2, "two")]


def test_quoted_csv_round_trip_keeps_odd_text(spark, scratch_dir):
    # Made-up values that stress CSV quoting.
    rows = [("a, b", ' "quoted" ', "", "Ünïcödé 東京"), (" lead", "trail ", None, 'x""y')]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string")
    path = os.path.join(scratch_dir, "extract")
    write_quoted_csv(df, path, single_file=True)
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(path, files[0]), encoding="utf-8") as fh:
        header = fh.readline()
    assert header.strip() == '"a","b","c","d"'
    back = read_quoted_csv(spark, path, ["a", "b", "c", "d"]).collect()
    # Values, '' and NULL all come back as written.
    assert sorted(map(tuple, back), key=str) == sorted(rows, key=str)
    parts = os.path.join(scratch_dir, "parts")
    write_quoted_csv(df.repartition(2), parts)
    assert sorted(map(tuple, read_quoted_csv(spark, parts, ["a", "b", "c", "d"]).collect()), key=str) == sorted(rows, key=str)


def test_bucketed_tables_join_without_a_shuffle(spark, scratch_dir):
    ns = f"b_{uuid.uuid4().hex[:8]}"
    tb.create_namespace(spark, ns, os.path.join(scratch_dir, "_catalog"))
    left = spark.range(100).select(F.col("id").alias("k"), (F.col("id") * 2).alias("a"))
    right = spark.range(100).select(F.col("id").alias("k"), (F.col("id") * 3).alias("b"))
    tb.save_bucketed(left, f"{ns}.l", ["k"], ["k"], location=os.path.join(scratch_dir, "l"), buckets=4)
    tb.save_bucketed(right, f"{ns}.r", ["k"], ["k"], location=os.path.join(scratch_dir, "r"), buckets=4)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = spark.table(f"{ns}.l").join(spark.table(f"{ns}.r"), "k")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert joined.count() == 100
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_create_list_and_drop_tables(spark, scratch_dir):
    ns = f"c_{uuid.uuid4().hex[:8]}"
    tb.create_namespace(spark, ns, os.path.join(scratch_dir, "_catalog"))
    names = tb.create_tables(spark, ns, {"users": "user_id int, level string", "time": "start_time timestamp_ntz"}, scratch_dir)
    assert names == [f"{ns}.users", f"{ns}.time"]
    assert sorted(t.name for t in spark.catalog.listTables(ns)) == ["time", "users"]
    assert spark.table(f"{ns}.users").count() == 0
    tb.create_tables(spark, ns, {"users": "user_id int, level string"}, scratch_dir)  # already there: kept
    tb.drop_tables(spark, ns, ["users"])
    assert [t.name for t in spark.catalog.listTables(ns)] == ["time"]
    tb.create_namespace(spark, ns, os.path.join(scratch_dir, "_catalog"), reset=True)
    assert spark.catalog.listTables(ns) == []
