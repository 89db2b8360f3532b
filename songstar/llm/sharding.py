"""Deal documents into shards of nearly equal size in bytes, by histogram sort.

Every document has a key of 62 bits: 40 from a hash of its text, then 22 from a
hash that differs among copies. Shards are ranges of keys. Their boundaries
are found by counting: the tasks add up the exact bytes in 4096 cells of the keys,
the cell in which a boundary must lie is counted again in finer cells, and so on
until the bytes below each boundary are within the tolerance. Only then do
documents move, once.

Copies of a text lie in one shard, unless a boundary must cut a group of copies
that is larger than the tolerance. Inside a shard the documents are numbered in
an order that mixes them. All of it is SQL functions.

The size of a document is that of its text in UTF-8 and one byte more; NULL counts as
an empty text. Rows that agree in doc_id and text are taken as alike and stay
together. Documents larger than a shard's share make shards uneven. An empty
table gives an empty result; extra columns are passed on, and an input column
named like a new one is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from songstar.llm.storage import sized
from songstar.sinks.files import stored

KEY_BITS, COPY_BITS, CELL_BITS = 62, 22, 12
#: Documents numbered in one task, on average.
PIECE_ROWS = 250_000


def byte_size() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1


def sort_key() -> Column:
    """62 bits: those of the text lead, so copies are neighbours."""
    text = F.xxhash64(F.coalesce("text", F.lit("")))
    copy = F.shiftrightunsigned(F.xxhash64(text, "doc_id"), 64 - COPY_BITS)
    return F.shiftleft(F.shiftrightunsigned(text, 64 - KEY_BITS + COPY_BITS), COPY_BITS) + copy


def find_boundaries(keys: DataFrame, shards: int, tolerance: float) -> list[int]:
    """The first key of every shard but the first. ``keys`` has key and size.

    A boundary is settled once the bytes below it differ from its share of all bytes by at most
    ``tolerance`` of a shard, or no finer cell is left.
    """
    total = int(keys.agg(F.sum("size")).first()[0] or 0)
    # Boundaries still sought: bytes that should lie below them, the cell they lie in (its place and bytes below).
    sought = {k: (total * k / shards, 0, 0) for k in range(1, shards)} if total else {}
    found = {}
    below_cells = KEY_BITS
    while sought:
        finer = max(below_cells - CELL_BITS, 0)
        cells = sorted({cell for _, cell, _ in sought.values()})
        inside = F.shiftright("key", below_cells).isin(cells)
        counts = keys.where(inside).groupBy(F.shiftright("key", finer).alias("cell")).agg(F.sum("size").alias("bytes")).collect()
        by_cell: dict[int, list] = {cell: [] for cell in cells}
        for r in sorted(counts):
            by_cell[r["cell"] >> (below_cells - finer)].append(r)
        still = {}
        for k, (aim, cell, below) in sought.items():
            for r in by_cell[cell]:
                if below + r["bytes"] >= aim:
                    break
                below += r["bytes"]
            short, over = aim - below, below + r["bytes"] - aim
            if min(short, over) <= tolerance * total / shards or finer == 0:
                found[k] = (r["cell"] + (over < short)) << finer
            else:
                still[k] = (aim, r["cell"], below)
        sought, below_cells = still, finer
    return sorted(found.values())


def number_below(key: Column, boundaries: list[int]) -> Column:
    """How many boundaries are at or below the key, by halving."""

    def halve(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(key < boundaries[middle], halve(low, middle)).otherwise(halve(middle + 1, high))

    return halve(0, len(boundaries))


def shard_documents(docs: DataFrame, shards: int = 16, tolerance: float = 0.01) -> DataFrame:
    """All documents with size, text_crc32, shard (from 0) and slot (from 0 without gaps in each shard)."""
    new = {"size": byte_size(), "text_crc32": F.crc32(F.coalesce("text", F.lit("")))}
    keys = stored(docs.select(sort_key().alias("key"), byte_size().alias("size")), "shard-keys")
    shard = number_below(F.col("__key"), find_boundaries(keys, shards, tolerance))
    bits = min(max((keys.count() // (shards * PIECE_ROWS)).bit_length(), 4), COPY_BITS)
    # Copy bits differ within every text and are spread evenly, so they cut a shard into pieces of equal size.
    piece = F.shiftright(F.col("__key").bitwiseAND((1 << COPY_BITS) - 1), COPY_BITS - bits)
    places = [shard.alias("__shard"), piece.alias("__piece")]
    pieces = keys.withColumnRenamed("key", "__key").groupBy(*places).agg(F.count("*").alias("__rows"))
    earlier = Window.partitionBy("__shard").orderBy("__piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = stored(pieces.select("__shard", "__piece", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__first")), "shard-pieces")
    rows = docs.select(*(c for c in docs.columns if c not in ("shard", "slot", *new)), *(v.alias(c) for c, v in new.items()), sort_key().alias("__key"))
    within = Window.partitionBy("__shard", "__piece").orderBy(F.col("__key").bitwiseAND((1 << COPY_BITS) - 1), "__key", "doc_id")
    rows = rows.select("*", *places).withColumn("__slot", F.row_number().over(within) - 1)
    return rows.join(sized(pieces), ["__shard", "__piece"]).withColumns({"shard": F.col("__shard"), "slot": F.col("__first") + F.col("__slot")}).drop("__key", "__shard", "__piece", "__first", "__slot")
