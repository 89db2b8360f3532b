"""Consecutive row numbers without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead, rows are range-partitioned and sorted by the order (Spark samples
the keys, so a hot key value is spread over partitions). Each row takes its
position inside its partition, the data is checkpointed so partition ids and
positions stay fixed, and each partition adds the number of rows in the
partitions before it. Only one small row per partition is combined centrally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PART, _POS, _SIZE, _OFFSET = "__part", "__pos", "__size", "__offset"


def _number_partitions(df: DataFrame, name: str, start: int) -> DataFrame:
    local = df.withColumn(_PART, F.spark_partition_id()).withColumn(
        _POS,
        F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), 33),
    )
    # Checkpointing fixes the partitioning and positions: later reads see the
    # same rows in the same places, whatever the scheduler or AQE does.
    stable = local.checkpoint(eager=True)
    sizes = stable.groupBy(_PART).agg(F.count(F.lit(1)).alias(_SIZE))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, F.coalesce(F.sum(_SIZE).over(before), F.lit(0)).alias(_OFFSET))
    # One row per partition: its size is bounded by the partition count.
    return (
        stable.join(F.broadcast(offsets), _PART)
        .withColumn(name, F.col(_OFFSET) + F.col(_POS) + F.lit(start))
        .drop(_PART, _POS, _OFFSET)
    )


def number_in_order(
    df: DataFrame, order: Sequence[str | Column], name: str = "row_number", start: int = 0
) -> DataFrame:
    """Add ``name``: start, start+1, ... following ``order``.

    ``order`` should be a total order (for example file path, then line), so
    the numbers do not depend on how the data is split.
    """
    return _number_partitions(df.orderBy(*order), name, start)


def number_any_order(df: DataFrame, name: str = "row_number", start: int = 0) -> DataFrame:
    """Add distinct consecutive numbers start..start+n-1 in no particular order.

    No sort or shuffle is needed; use it where only uniqueness and density matter.
    """
    return _number_partitions(df, name, start)
