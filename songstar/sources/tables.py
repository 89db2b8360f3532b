"""Parquet input tables stored as ``<root>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from songstar.session import join_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the input table ``name`` below ``root``."""
    return spark.read.parquet(join_path(root, f"{name}.parquet"))


def read_play_log(spark: SparkSession, root: str) -> DataFrame:
    """The activity log: one row per log line, with its file and line."""
    return read_table(spark, root, "play_log")


def read_song_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The song catalog: one row per song record, with its file and line."""
    return read_table(spark, root, "song_catalog")


def read_csv_lines(spark: SparkSession, root: str) -> DataFrame:
    """Text lines of the per-day CSV exports of events."""
    return read_table(spark, root, "csv_lines")


def read_json_lines(spark: SparkSession, root: str) -> DataFrame:
    """Text lines of the landing folder of JSON files."""
    return read_table(spark, root, "json_lines")
