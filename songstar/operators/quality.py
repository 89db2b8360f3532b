"""Data-quality checks that return a report instead of relying on a database.

Spark tables enforce no keys or NOT NULL, so the star's constraints are
checked explicitly. Every check returns rows of
(table_name, check_name, column_name, violations); ``raise_on_violations``
turns a report into a ``ValueError`` naming the first failing table.
Per-table checks on NULLs, text width and emptiness share one aggregation
pass over the table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPORT_COLUMNS = ["table_name", "check_name", "column_name", "violations"]


def _row(table: str, check: str, column: str, value) -> F.Column:
    return F.struct(
        F.lit(table).alias("table_name"),
        F.lit(check).alias("check_name"),
        F.lit(column).alias("column_name"),
        value.cast("long").alias("violations"),
    )


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_expressions(
    df: DataFrame,
    not_null: Sequence[str] = (),
    max_bytes: Mapping[str, int] | None = None,
    default_max_bytes: int | None = None,
) -> dict[tuple[str, str], Column]:
    """Aggregates over a table by (check, column): its row count, NULLs and over-long texts, as in ``table_checks``."""
    limits = dict(max_bytes or {})
    if default_max_bytes is not None:
        for f in df.schema.fields:
            if isinstance(f.dataType, T.StringType):
                limits.setdefault(f.name, default_max_bytes)
    checks = {("row_count", ""): F.count(F.lit(1))}
    checks |= {("not_null", c): F.count_if(F.col(c).isNull()) for c in not_null}
    return checks | {("max_length", c): F.count_if(F.octet_length(F.col(c)) > F.lit(n)) for c, n in limits.items()}


def table_checks(
    name: str,
    df: DataFrame,
    not_null: Sequence[str] = (),
    max_bytes: Mapping[str, int] | None = None,
    default_max_bytes: int | None = None,
) -> DataFrame:
    """Emptiness, NULLs in required columns and over-long text, in one pass.

    not_empty: 1 when the table has no rows. not_null: rows with NULL.
    max_length: values longer than the limit in UTF-8 bytes; with
    ``default_max_bytes`` every string column is checked.
    """
    values = check_expressions(df, not_null, max_bytes, default_max_bytes)
    checks = [_row(name, "not_empty", "", F.when(values.pop(("row_count", "")) == 0, 1).otherwise(0))]
    checks += [_row(name, check, c, value) for (check, c), value in values.items()]
    return df.agg(F.array(*checks).alias("__r")).select(F.inline("__r"))


def check_keys(parent: tuple[str, DataFrame, str], children: Sequence[tuple[str, DataFrame, str]] = (), primary: bool = True) -> DataFrame:
    """Repeated values of a key and references to values it lacks, from one count per value.

    Each table is given as (name, rows, column). primary_key: distinct key values, NULL
    included, that more than one row of the parent holds; left out unless ``primary``. foreign_key: rows of
    a child whose non-NULL value the parent does not have. All tables meet in one shuffle, after counting on the map side.
    """
    tables = [parent, *children]
    values = reduce(DataFrame.unionAll, [df.select(F.col(c).alias("__k"), F.lit(i).alias("__t")) for i, (_, df, c) in enumerate(tables)])
    counts = values.groupBy("__k").agg(*(F.count_if(F.col("__t") == i).alias(f"__n{i}") for i in range(len(tables))))
    lost = (F.col("__n0") == 0) & F.col("__k").isNotNull()
    checks = [_row(parent[0], "primary_key", parent[2], F.count_if(F.col("__n0") > 1))] if primary else []
    checks += [
        _row(name, "foreign_key", column, F.coalesce(F.sum(F.when(lost, F.col(f"__n{i}"))), F.lit(0)))
        for i, (name, _, column) in enumerate(children, 1)
    ]
    return counts.agg(F.array(*checks).alias("__r")).select(F.inline("__r"))


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) per table."""
    return _union([
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
        for n, df in tables.items()
    ])


def check_non_empty(tables: Mapping[str, DataFrame]) -> DataFrame:
    """not_empty report rows: 1 for a table without rows."""
    return _union([
        df.agg(F.array(_row(n, "not_empty", "", F.when(F.count(F.lit(1)) == 0, 1).otherwise(0))).alias("__r"))
        .select(F.inline("__r"))
        for n, df in tables.items()
    ])


class QualityError(ValueError):
    """A table broke a quality check."""


def raise_on_violations(report: DataFrame, table_order: Sequence[str] | None = None) -> None:
    """Raise ``QualityError`` naming the first table with a violation.

    Only the failing report rows (one per check at most) reach the driver.
    """
    failing = report.where(F.col("violations") > 0).collect()
    if not failing:
        return
    order = {t: i for i, t in enumerate(table_order or [])}
    failing.sort(key=lambda r: (order.get(r["table_name"], len(order)), r["check_name"], r["column_name"]))
    first = failing[0]
    raise QualityError(
        f"data quality check failed for table {first['table_name']}: "
        f"{first['check_name']}({first['column_name']}) has {first['violations']} violations"
    )


# Star constraints of the scheduled refresh.
STAR_TABLE_ORDER = ["songplays", "users", "songs", "artists", "time"]
STAR_NOT_NULL = {
    "songplays": ["songplay_id", "start_time", "user_id"],
    "users": ["user_id"],
    "songs": ["song_id"],
    "artists": ["artist_id"],
    "time": ["start_time"],
}
STAR_KEYS = {"users": "user_id", "songs": "song_id", "artists": "artist_id", "time": "start_time"}
# (table, column, table that it refers to); an artist's id may repeat.
STAR_REFERENCES = [
    ("songplays", "user_id", "users"), ("songplays", "song_id", "songs"), ("songplays", "artist_id", "artists"),
    ("songplays", "start_time", "time"), ("songs", "artist_id", "artists"),
]
TEXT_LIMIT_BYTES = 256
STAR_TEXT_LIMITS = {"songplays": {"songplay_id": 32}}


def star_quality_report(star: Mapping[str, DataFrame]) -> DataFrame:
    """Every star check: emptiness, NULLs, repeated keys, broken references, text width."""
    parts = []
    for name in STAR_TABLE_ORDER:
        df = star[name]
        parts.append(table_checks(
            name, df, STAR_NOT_NULL.get(name, ()), STAR_TEXT_LIMITS.get(name), TEXT_LIMIT_BYTES
        ))
    parts.append(check_keys(("songplays", star["songplays"], "songplay_id")))
    for parent, key in STAR_KEYS.items():
        children = [(child, star[child], column) for child, column, table in STAR_REFERENCES if table == parent]
        parts.append(check_keys((parent, star[parent], key), children, primary=parent != "artists"))
    return _union(parts)


def ingest_audit(song_catalog: DataFrame, play_log: DataFrame, csv_lines: DataFrame) -> DataFrame:
    """Per input folder: files read, records they held and records kept.

    song_data keeps records with both ids; log_data keeps plays; event_data
    counts data lines (headers excluded; header-only files still count as
    files) and keeps those with a non-empty artist.
    """
    from songstar.sources.csv_lines import quoted_fields

    songs = song_catalog.agg(
        F.count_distinct("source_file").alias("files"),
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("song_id").isNotNull() & F.col("artist_id").isNotNull()).alias("rows_kept"),
    ).select(F.lit("song_data").alias("source"), "*")
    logs = play_log.agg(
        F.count_distinct("source_file").alias("files"),
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("page") == F.lit("NextSong")).alias("rows_kept"),
    ).select(F.lit("log_data").alias("source"), "*")
    data = F.col("line_no") > F.lit(0)
    events = quoted_fields(csv_lines.select("source_file", "line_no", "line")).agg(
        F.count_distinct("source_file").alias("files"),
        F.count_if(data).alias("rows_read"),
        F.count_if(data & (F.col("artist") != F.lit(""))).alias("rows_kept"),
    ).select(F.lit("event_data").alias("source"), "*")
    return songs.unionByName(logs).unionByName(events)


def audit_folder(
    spark, root: str, glob: str | None = None, header_lines: int = 0, kept=None,
) -> DataFrame:
    """Files, records read and records kept for one folder tree of text files.

    Files are counted from a file listing, so header-only files count too
    (zero-byte files are skipped by Spark's file scans and do not); records
    are the lines after each file's ``header_lines``;
    ``kept`` is a condition on the column ``line`` (default: every record).
    Returns one row (root, files, rows_read, rows_kept).
    """
    from songstar.sources.files import read_text_lines

    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        listing = listing.option("pathGlobFilter", glob)
    none = F.lit(None).cast("long")
    files = listing.load(root).select("path").agg(
        F.count(F.lit(1)).alias("files"), none.alias("rows_read"), none.alias("rows_kept")
    )
    lines = read_text_lines(spark, root, glob=glob).where(F.col("line_no") >= F.lit(header_lines))
    keep = kept if kept is not None else F.lit(True)
    counts = lines.agg(
        none.alias("files"),
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.coalesce(keep, F.lit(False))).alias("rows_kept"),
    )
    # Two one-row aggregates folded into one row.
    return files.unionByName(counts).agg(
        F.lit(root).alias("source"),
        F.max("files").alias("files"),
        F.coalesce(F.max("rows_read"), F.lit(0)).alias("rows_read"),
        F.coalesce(F.max("rows_kept"), F.lit(0)).alias("rows_kept"),
    )
