"""What readers of a release see during a refresh and after one that fails."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from songstar.operators.quality import QualityError, check_expressions, table_checks
from songstar.sinks.releases import create_release, publish, read_release, write_checked
from songstar.sinks.tables import create_namespace


@pytest.fixture
def release(spark, scratch_dir):
    ns = f"r_{uuid.uuid4().hex[:8]}"
    create_namespace(spark, ns, os.path.join(scratch_dir, "_catalog"))
    create_release(spark, f"{ns}.star", os.path.join(scratch_dir, "star"))
    return f"{ns}.star"


def test_readers_see_one_run_only(spark, release):
    seen = lambda: {name: rows.count() for name, rows in read_release(spark, release).items()}
    during = []

    def last_table(written):
        during.append(seen())
        return written["a"].limit(2)

    assert seen() == {}
    report = publish(spark, release, 1, {"a": spark.range(5), "b": last_table}, {"a": ["id"]})
    assert seen() == {"a": 5, "b": 2} and ("a", "row_count", "", 5) in report and ("a", "not_null", "id", 0) in report
    publish(spark, release, 2, {"a": spark.range(9), "b": last_table})
    assert during == [{}, {"a": 5, "b": 2}] and seen() == {"a": 9, "b": 2}
    with pytest.raises(QualityError, match="table b of run 3 is empty"):
        publish(spark, release, 3, {"a": spark.range(7), "b": spark.range(0)})
    with pytest.raises(QualityError, match="1 NULLs in id"):
        publish(spark, release, 4, {"a": spark.range(7).select(F.nullif("id", F.lit(3)).alias("id"))}, {"a": ["id"]})
    assert seen() == {"a": 9, "b": 2}


def test_checks_during_a_write_equal_those_of_a_scan(spark, scratch_dir):
    rows = spark.range(1000).selectExpr("IF(id % 7 = 0, NULL, id) AS k", "repeat('é', int(id % 200)) AS t").repartition(5)
    path = os.path.join(scratch_dir, "t")
    found = write_checked(rows, path, check_expressions(rows, ["k"], None, 256))
    scanned = {(r["check_name"], r["column_name"]): r["violations"] for r in table_checks("t", spark.read.parquet(path), ["k"], None, 256).collect()}
    assert found.pop(("row_count", "")) == 1000 and scanned.pop(("not_empty", "")) == 0 and found == scanned
