"""Fixed splits and bounded samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` parts, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def bounded_sample(rows: DataFrame, by: str, each: int) -> DataFrame:
    """About ``each`` rows per value of ``by``, or all if there are fewer, always the same ones.

    Rows are taken by a hash of their doc_id, so no group is sorted or gathered.
    """
    sizes = rows.groupBy(by).count().select(F.col(by).alias("__group"), F.col("count").alias("__size"))
    chosen = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) < F.lit(float(each) * (1 << 30)) / F.col("__size")
    return rows.join(F.broadcast(sizes), F.col(by) == F.col("__group")).where(chosen).drop("__group", "__size")
