"""Staging loads: clear (or keep) a staging table and refill it from files.

The reader is chosen by format before the table is touched, so an unknown
format fails with the table unchanged. Supported formats:

* ``json``: JSON objects, keys matched to columns by name (``keys`` maps a
  column to a differently spelled key)
* ``json_paths``: the i-th JSON path fills the i-th column
* ``csv``: delimited text split at every delimiter, N header lines skipped

Lines that cannot be staged are returned as the quarantine.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from songstar.sinks.tables import append_rows, replace_rows
from songstar.sources import csv_lines, json_lines
from songstar.sources.files import read_text_lines

FORMATS = ("json", "json_paths", "csv")


def stage_lines(
    spark: SparkSession,
    table: str,
    lines: DataFrame,
    fmt: str,
    replace: bool = True,
    keys: Mapping[str, str] | None = None,
    paths: Sequence[str] | None = None,
    epoch_ms_columns: Sequence[str] = (),
    delimiter: str = ",",
    header_lines: int = 1,
) -> DataFrame:
    """Stage a line table (source_file, line_no, line) into ``table``; returns the quarantine.

    The table's first two columns are source_file and line_no; the others are
    filled from each line.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unknown staging format {fmt!r}; expected one of {FORMATS}")
    fields = [(f.name, f.dataType.simpleString()) for f in spark.table(table).schema.fields[2:]]
    if fmt == "csv":
        header = [name for name, _ in fields]
        staged, bad = csv_lines.split_plain(lines, header, delimiter, header_lines, types=dict(fields))
    else:
        records, bad = json_lines.split_valid(lines)
        if fmt == "json":
            spelled = {name: (keys or {}).get(name, name) for name, _ in fields}
            typed = json_lines.typed_fields(records, {spelled[n]: t for n, t in fields})
            staged = typed.toDF("source_file", "line_no", *[n for n, _ in fields])
        else:
            staged = json_lines.path_fields(records, fields, list(paths or []), epoch_ms_columns)
    (replace_rows if replace else append_rows)(spark, table, staged)
    return bad


def stage_files(
    spark: SparkSession, table: str, prefix: str, fmt: str, glob: str | None = None, **options,
) -> DataFrame:
    """Stage every file below ``prefix`` (honouring the prefix, any depth) into ``table``."""
    if fmt not in FORMATS:
        raise ValueError(f"unknown staging format {fmt!r}; expected one of {FORMATS}")
    return stage_lines(spark, table, read_text_lines(spark, prefix, glob=glob), fmt, **options)
