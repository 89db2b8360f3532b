"""Catalog tables and the ways the loads change them.

Tables are Parquet data-source tables registered in the session catalog
with an explicit location, so the catalog is the single pointer readers
follow. A replacement is written to a new folder and published by moving
that pointer (``ALTER TABLE ... SET LOCATION``): readers see the old rows
or the new ones, and a failed write leaves the table as it was.

| load             | stored rows         | batch duplicates          |
| append           | kept                | all appended              |
| replace          | dropped             | as given                  |
| insert_if_absent | win over the batch  | earliest per key inserted |
| upsert (``parts``) | replaced by batch | latest per key kept       |
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songstar.operators.dedup import first_per_key
from songstar.session import join_path, shuffle_partitions


def quote_name(name: str) -> str:
    """Quote each part of a (possibly qualified) table name."""
    return ".".join(f"`{p}`" for p in name.split("."))


def create_namespace(spark: SparkSession, name: str, location: str | None = None, reset: bool = False) -> None:
    """Create a database; with ``reset`` drop it and its tables first."""
    if reset:
        spark.sql(f"DROP DATABASE IF EXISTS {quote_name(name)} CASCADE")
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_name(name)}{loc}")


def create_table(
    spark: SparkSession, name: str, ddl: str, location: str,
    partition_by: Sequence[str] = (),
) -> None:
    """Create an empty typed Parquet table at ``location`` if it is absent."""
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_name(name)} ({ddl}) USING parquet{parts} "
        f"LOCATION '{join_path(location, 'v-' + uuid.uuid4().hex[:12])}'"
    )


def create_tables(spark: SparkSession, namespace: str, specs: Mapping[str, str], root: str) -> list[str]:
    """Create every table of ``specs`` (name -> DDL columns) below ``root``."""
    names = []
    for table, ddl in specs.items():
        create_table(spark, f"{namespace}.{table}", ddl, join_path(root, table))
        names.append(f"{namespace}.{table}")
    return names


def drop_tables(spark: SparkSession, namespace: str, names: Sequence[str]) -> None:
    """Drop tables if they exist."""
    for t in names:
        spark.sql(f"DROP TABLE IF EXISTS {quote_name(namespace + '.' + t)}")


def table_location(spark: SparkSession, name: str) -> str:
    """The folder a table currently reads from."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(name)}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"]


def _conform(spark: SparkSession, name: str, df: DataFrame | str) -> DataFrame:
    """Select ``df``'s columns by position under the table's names and types.

    ``df`` may also be the text of a SELECT statement.
    """
    if isinstance(df, str):
        df = spark.sql(df)
    fields = spark.table(name).schema.fields
    if len(fields) != len(df.columns):
        raise ValueError(f"{name} has {len(fields)} columns, the rows have {len(df.columns)}")
    return df.select(*[F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(df.columns, fields)])


def append_rows(spark: SparkSession, name: str, df: DataFrame | str) -> None:
    """Append rows, matching columns by position, without reading stored rows."""
    _conform(spark, name, df).write.insertInto(name)


def replace_rows(spark: SparkSession, name: str, df: DataFrame | str) -> None:
    """Replace a table's rows atomically.

    The new rows go to a fresh folder next to the current one; only when that
    write has committed does the table move to it. Rows may be computed from
    the table itself, since the old folder is left untouched.
    """
    rows = _conform(spark, name, df)
    current = table_location(spark, name)
    parent = current.rstrip("/").rsplit("/", 1)[0]
    target = join_path(parent, "v-" + uuid.uuid4().hex[:12])
    rows.write.mode("errorifexists").parquet(target)
    spark.sql(f"ALTER TABLE {quote_name(name)} SET LOCATION '{target}'")
    spark.sql(f"REFRESH TABLE {quote_name(name)}")


def insert_if_absent(
    spark: SparkSession, name: str, batch: DataFrame, key: Sequence[str], order: Sequence[str],
) -> None:
    """Insert the batch's earliest row per key unless the key is stored already.

    Stored rows never change, so repeating a batch inserts nothing. Rows with
    a NULL key are not inserted. The stored keys are read and the new rows
    appended in one job: the table's files are listed when the job is
    planned, so the rows being added are never read back.
    """
    columns = spark.table(name).columns
    keyed = batch.where(" AND ".join(f"`{k}` IS NOT NULL" for k in key))
    earliest = first_per_key(keyed, list(key), order, [c for c in columns if c not in key])
    stored = spark.table(name).select(*key)
    append_rows(spark, name, earliest.join(stored, list(key), "left_anti").select(*columns))


def save_bucketed(
    df: DataFrame, name: str, key: Sequence[str], sort_by: Sequence[str] = (),
    location: str | None = None, mode: str = "errorifexists", buckets: int | None = None, find_by: Sequence[str] = (),
) -> None:
    """Save a table bucketed on ``key`` and sorted within buckets.

    Two tables bucketed the same way on their join key join without a
    shuffle, and a filter on the key reads one bucket. ``buckets`` defaults
    to ``spark.sql.shuffle.partitions``, which is sized to the data. The columns
    ``find_by`` get Bloom filters, sized to their values: a lookup of a value that is not there reads no rows.
    """
    writer = df.write.mode(mode).format("parquet").bucketBy(buckets or shuffle_partitions(df.sparkSession), *key)
    if sort_by:
        writer = writer.sortBy(*sort_by)
    if find_by:
        writer = writer.option("parquet.bloom.filter.adaptive.enabled", "true")
    for column in find_by:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(name)


def write_jdbc(
    df: DataFrame, url: str, table: str, mode: str = "append",
    properties: Mapping[str, str] | None = None, num_partitions: int | None = None,
    batch_size: int = 10_000,
) -> None:
    """Write rows to a database table over JDBC in batched inserts.

    ``num_partitions`` caps the number of concurrent connections.
    """
    out = df.coalesce(num_partitions) if num_partitions else df
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    out.write.jdbc(url, table, mode=mode, properties=props)
