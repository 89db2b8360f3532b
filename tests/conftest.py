"""Shared fixtures: one local Spark session and DuckDB views over the input tables.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1 (and the
small 'odd' copy with nulls and repeated keys).
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["song_catalog", "play_log", "json_lines", "csv_lines"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="songstar-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("songstar-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Not UTC on purpose: results must not depend on the session zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="songstar-case-")


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def dataset(request):
    folder = data_dir(request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is absent")
    return folder, duck_views(folder)
