"""File outputs: Parquet folders (plain or partitioned) and quoted CSV."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songstar.session import new_run_dir, shuffle_partitions

# Quoted CSV dialect of the play extract: every field in double quotes, a
# quote inside doubled, spaces kept. A never-occurring NULL marker keeps ''
# apart from a missing value.
QUOTED_CSV_WRITE = {
    "header": "true",
    "quoteAll": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0000",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
QUOTED_CSV_READ = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0000",
    "emptyValue": "",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def write_parquet_new(df: DataFrame, path: str) -> None:
    """Write Parquet to a folder that must not exist yet.

    An existing folder makes the write fail before anything is written.
    """
    df.write.mode("errorifexists").parquet(path)


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write the rows below the shared work folder and read them back, so that lost executors cost no earlier step."""
    path = new_run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_parquet_partitioned(
    df: DataFrame, path: str, columns: Sequence[str], mode: str = "errorifexists",
    num_tasks: int | None = None, id_column: str | None = None,
) -> None:
    """Write Parquet partitioned by ``columns`` (one folder per value combination).

    Rows are range-partitioned on the partition columns followed by the other
    columns. Sampled boundaries give every task a contiguous, similar-sized
    run of folders, so thousands of small folders are written in parallel
    and mostly as one file each, while a value holding a large share of the
    rows is split over several tasks instead of landing in one.
    ``num_tasks`` defaults to ``spark.sql.shuffle.partitions``.

    ``id_column`` names a unique long id to add. It is generated after the
    shuffle, by the task that writes the row, so a task that runs again
    neither loses nor repeats a row or an id.
    """
    n = num_tasks or shuffle_partitions(df.sparkSession)
    order = list(columns) + [c for c in df.columns if c not in columns]
    rows = df.repartitionByRange(n, *order)
    if id_column:
        rows = rows.select(F.monotonically_increasing_id().alias(id_column), "*")
    rows.write.mode(mode).partitionBy(*columns).parquet(path)


def write_quoted_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write CSV with a header and every field quoted, into a new folder.

    Each task writes its own part file, each with the header line, so no
    task handles the whole extract; reading the folder back skips every
    part's header. ``single_file`` funnels all rows through one task to
    produce one file, which only suits small outputs.
    """
    out = df.repartition(1) if single_file else df
    out.write.mode("errorifexists").options(**QUOTED_CSV_WRITE).csv(path)


def read_quoted_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a file written by ``write_quoted_csv`` back, all columns as text."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.read.schema(schema).options(**QUOTED_CSV_READ).csv(path)


def text_columns(df: DataFrame) -> DataFrame:
    """Cast every column to text (for CSV output)."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
