"""Joins that know the size of their smaller side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songstar.sinks.files import stored

#: Tables of up to so many narrow rows (about 16 MB) are sent to every executor.
SMALL_ROWS = 500_000


def sized(rows: DataFrame) -> DataFrame:
    """A stored table of a few narrow columns, marked for broadcast only if its row count allows it."""
    return F.broadcast(rows) if rows.count() <= SMALL_ROWS else rows


def without_documents(docs: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """The documents whose doc_id is not in ``ids``; those without a doc_id stay."""
    return docs.join(sized(stored(ids.select("doc_id").distinct(), name)), "doc_id", "left_anti").select(docs.columns)
