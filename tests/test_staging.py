"""Staging reloads from files."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

import pytest

from songstar.plans.staging import stage_files
from songstar.sinks import tables as tb

DDL = "source_file string, line_no bigint, user_id int, song string, ts timestamp_ntz"


def _staging(spark, root):
    ns = f"s_{uuid.uuid4().hex[:8]}"
    tb.create_namespace(spark, ns, os.path.join(root, "_catalog"))
    tb.create_table(spark, f"{ns}.events", DDL, os.path.join(root, "events"))
    return f"{ns}.events"


def _write(root, name, lines):
    # Writes made-up input files for the test.
    path = os.path.join(root, "in", name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_json_by_name_by_paths_and_csv(spark, scratch_dir):
    table = _staging(spark, scratch_dir)
    _write(scratch_dir, "2018/a.json", [
        json.dumps({"userId": "39", "song": "T", "ts": 1541289600796}),
        '{"userId": 7} {"song": "x"}',  # two objects on one line: quarantined
    ])
    bad = stage_files(spark, table, os.path.join(scratch_dir, "in"), "json_paths",
                      paths=["$.userId", "$.song", "$.ts"], epoch_ms_columns=["ts"])
    assert [tuple(r)[2:] for r in spark.table(table).collect()] == [(39, "T", dt.datetime(2018, 11, 4, 0, 0, 0, 796000))]
    assert bad.count() == 1

    bad = stage_files(spark, table, os.path.join(scratch_dir, "in"), "json", keys={"user_id": "userId"})
    assert [tuple(r)[2:4] for r in spark.table(table).collect()] == [(39, "T")]

    _write(scratch_dir, "b.csv", ["user_id,song,ts", "5,S,", "x,S,", "6,S"])
    stage_files(spark, table, os.path.join(scratch_dir, "in", "b.csv"), "csv")
    assert [tuple(r)[1:4] for r in spark.table(table).collect()] == [(1, 5, "S")]


def test_unknown_format_leaves_the_table_unchanged(spark, scratch_dir):
    table = _staging(spark, scratch_dir)
    tb.append_rows(spark, table, "SELECT 'f', 0L, 1, 'kept', CAST(NULL AS TIMESTAMP_NTZ)")
    with pytest.raises(ValueError, match="unknown staging format"):
        stage_files(spark, table, scratch_dir, "avro")
    assert [r["song"] for r in spark.table(table).collect()] == ["kept"]
