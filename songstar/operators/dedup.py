"""Keep one row per key: the first or the last in a given order.

Both are aggregations of a struct whose leading fields are the order columns,
so Spark combines partial results on the map side before the shuffle. A key
that holds a large share of the rows is reduced inside every input task and
never gathered into one task, which a ``row_number()`` window would do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    columns: Sequence[str] | None,
    agg,
) -> DataFrame:
    columns = list(columns) if columns is not None else [c for c in df.columns if c not in keys]
    order_fields = [
        (F.col(o) if isinstance(o, str) else o).alias(f"__order{i}") for i, o in enumerate(order)
    ]
    packed = F.struct(*order_fields, *[F.col(c) for c in columns])
    return (
        df.groupBy(*keys)
        .agg(agg(packed).alias("__picked"))
        .select(*keys, *[F.col("__picked")[c].alias(c) for c in columns])
    )


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the values of the row that comes first in ``order``.

    ``order`` must identify rows uniquely (for example file and line), and its
    columns should not be NULL. Returns ``keys`` followed by ``columns``
    (default: every other column).
    """
    return _pick(df, keys, order, columns, F.min)


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the values of the row that comes last in ``order``."""
    return _pick(df, keys, order, columns, F.max)
