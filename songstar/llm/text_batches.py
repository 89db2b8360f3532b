"""Run a function over the texts of a table, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


#: Documents whose results a worker holds at once.
ROWS = 1000


def map_texts(docs: DataFrame, fields: list[tuple[str, T.DataType]], make: Callable, *state) -> DataFrame:
    """One row per document: its id and what ``make(*state)(text)`` returns for it.

    ``make`` runs once per task and returns the function for single texts, which
    gives a tuple with one value per entry of ``fields``. NULL texts count as ''.
    """
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType)] + [T.StructField(n, t) for n, t in fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_text = make(*state)
        for batch in (whole.slice(at, ROWS) for whole in batches for at in range(0, len(whole), ROWS)):
            rows = [of_text(t or "") for t in batch.column("text").to_pylist()]
            out = pa.table([batch.column("doc_id"), *map(pa.array, zip(*rows))], names=schema.names)
            yield from out.cast(target(batch)).to_batches()

    def target(batch: pa.RecordBatch) -> pa.Schema:
        kinds = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "double": pa.float64(), "boolean": pa.bool_(), "binary": pa.binary()}
        return pa.schema([("doc_id", batch.column("doc_id").type)] + [(n, kinds[t.simpleString()]) for n, t in fields])

    return docs.select("doc_id", "text").mapInArrow(run, schema)
