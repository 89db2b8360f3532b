"""Publish several tables as one release, checked while they are written.

Every run writes its tables into a folder of its own. Counts, NULLs and over-long
texts are gathered as the rows pass by on their way to the files, so the checks
read nothing again; each counts the rows of a task once, even if it had to run twice. The catalog
table of a release names the run and folder of each table. It is replaced at
the very end, so readers see the tables of one run only, during a run and after a failed one too.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession

from songstar.operators.quality import QualityError, check_expressions
from songstar.plans.concurrency import run_together
from songstar.session import join_path, new_run_dir
from songstar.sinks.tables import create_table, replace_rows

RELEASE_DDL = "table_name string, run bigint, folder string, row_count bigint"


def create_release(spark: SparkSession, name: str, location: str) -> None:
    """Create the list of a release that has no tables yet."""
    create_table(spark, name, RELEASE_DDL, location)


def write_checked(rows: DataFrame, folder: str, checks: Mapping[tuple[str, str], object]) -> dict[tuple[str, str], int]:
    """Write Parquet to a new folder; returns the value of each check (check name, column) over the written rows."""
    seen = Observation()
    rows.observe(seen, *(value.alias(f"c{i}") for i, value in enumerate(checks.values()))).write.parquet(folder)
    return {check: seen.get[f"c{i}"] for i, check in enumerate(checks)}


def publish(
    spark: SparkSession, name: str, run: int, tables: Mapping[str, DataFrame | Callable[[Mapping[str, DataFrame]], DataFrame]],
    required: Mapping[str, list[str]] | None = None, may_be_empty: Collection[str] = (), keep_others: bool = False,
) -> list[tuple[str, str, str, int]]:
    """Write all tables and make them the current release.

    A table may be given as a function of the tables written before it. With ``keep_others``, tables
    of the release before that are not given stay part of it. If a table is empty (unless it ``may_be_empty``), or holds a NULL in one of its ``required`` columns, the run fails with a
    QualityError that names it, and the release stays as it was. Returns the checks as rows of
    (table_name, check_name, column_name, value), the row count among them.
    """
    root = new_run_dir(spark, f"release-{run}")
    found: dict[str, dict[tuple[str, str], int]] = {}
    written: dict[str, DataFrame] = {}

    def write(table: str, rows: DataFrame) -> None:
        found[table] = write_checked(rows, join_path(root, table), check_expressions(rows, (required or {}).get(table, ())))
        written[table] = spark.read.schema(rows.schema).parquet(join_path(root, table))

    run_together(*(partial(write, t, rows) for t, rows in tables.items() if isinstance(rows, DataFrame)))
    for table, rows in tables.items():
        if table not in written:
            write(table, rows(written))
    for table in tables:
        if not found[table]["row_count", ""] and table not in may_be_empty:
            raise QualityError(f"table {table} of run {run} is empty")
        for (check, column), rows in found[table].items():
            if check == "not_null" and rows:
                raise QualityError(f"table {table} of run {run} has {rows} NULLs in {column}")
    listed = [(t, run, join_path(root, t), found[t]["row_count", ""]) for t in tables]
    if keep_others:
        listed += [tuple(r) for r in spark.table(name).collect() if r["table_name"] not in tables]
    replace_rows(spark, name, spark.createDataFrame(listed, RELEASE_DDL))
    return [(t, *check, value) for t in tables for check, value in found[t].items()]


def read_release(spark: SparkSession, name: str) -> dict[str, DataFrame]:
    """The tables of the current release, all of one run; none if nothing is published."""
    return {r["table_name"]: spark.read.parquet(r["folder"]) for r in spark.table(name).collect()}
