"""Find near-duplicate documents: all pairs whose word shingles are 80 % alike.

Documents with equal sets of shingles form a class, named by a 64-bit hash of the
set. Two similar classes must share several of their rarest shingles, so only
these (about a quarter) are exchanged, and only classes that share enough of them
are compared. Shingles found in many documents come last in the order of rarity.
Each shared shingle names a bin by the least class that has it; similar classes
meet in at least one bin, where a signature tree joins them. The links give
connected components.

Texts without words, NULL included, have no shingles and are linked with nothing.
Rows that repeat a doc_id are one document with several texts: each row gets its
own count and component. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from songstar.llm.signature_tree import SignatureTree
from songstar.llm.storage import sized, without_documents
from songstar.llm.word_hashes import mixed, shingle_sets
from songstar.operators.components import connected_components
from songstar.sinks.files import stored

#: A shingle counts as frequent if it is in more than one of so many documents of some batch.
FREQUENT = 200
#: Frequent shingles sent to every task; which ones only changes the order, never the result.
MOST_FREQUENT = 1 << 18
#: Classes of a bin compared in one task; larger bins are dealt out as pairs of blocks.
BLOCK = 2000


def set_id(s: np.ndarray) -> int:
    """A hash of a whole set."""
    return int(mixed(mixed(s).sum(keepdims=True) + np.uint64(len(s))).view(np.int64)[0])


def over_sets(docs: DataFrame, schema: str, rows: Callable[[pa.Array, list[np.ndarray]], list]) -> DataFrame:
    """Apply a function to the shingle sets of a few hundred documents at a time; it returns columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 2000):
                batch = whole.slice(at, 2000)
                columns = rows(batch.column("doc_id"), shingle_sets([t or "" for t in batch.column("text").to_pylist()]))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [f.split()[0] for f in schema.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def frequent_shingles(docs: DataFrame) -> np.ndarray:
    """Shingles that are in a good share of the documents of any batch, sorted."""

    def rows(ids: pa.Array, sets: list[np.ndarray]) -> list:
        shingles, n = np.unique(np.concatenate(sets), return_counts=True)
        often = n > max(4, len(sets) / FREQUENT)
        return [shingles[often].view(np.int64), n[often]]

    found = over_sets(docs, "shingle bigint, n bigint", rows).groupBy("shingle").agg(F.sum("n").alias("n"))
    top = found.orderBy(F.desc("n"), "shingle").limit(MOST_FREQUENT).toPandas()
    return np.sort(top["shingle"].to_numpy(np.int64).view(np.uint64))


def rare_shingles(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """(shingle, part): the first shingles of every set in order of rarity. part: 32 bits of the set's hash.

    Of two similar sets with n shingles or fewer, the first n/5 + k in any common
    order share at least k; here k is a twentieth of the set and one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def rows(ids: pa.Array, sets: list[np.ndarray]) -> list:
        often, chosen, parts = shared.value, [np.zeros(0, np.uint64)], []
        for s in sets:
            if len(often):
                late = often[np.minimum(np.searchsorted(often, s), len(often) - 1)] == s
                s_in_order = np.concatenate([s[~late], s[late]])
            else:
                s_in_order = s
            chosen.append(s_in_order[: len(s) - -(-4 * len(s) // 5) + len(s) // 20 + 1] if len(s) else s)
            parts.append(set_id(s) & 0x7FFFFFFF)
        lengths = [len(c) for c in chosen[1:]]
        return [np.concatenate(chosen).view(np.int64), np.repeat(np.array(parts, np.int32), lengths)]

    return over_sets(docs, "shingle bigint, part int", rows)


def join_bin(rows: pd.DataFrame) -> pd.DataFrame:
    """Links among the sets of one bin."""
    rows = rows.drop_duplicates("set_id").sort_values("set_id", ignore_index=True)
    links = SignatureTree([np.frombuffer(s, np.uint64) for s in rows["shingles"]]).join() if len(rows) > 1 else []
    ids = rows["set_id"].to_numpy()
    return pd.DataFrame({"a": [ids[i] for i, _ in links], "b": [ids[j] for _, j in links]}, dtype=np.int64)


def similar_sets(docs: DataFrame, profile: DataFrame) -> DataFrame:
    """Links (a, b) between the ids of different but similar sets, enough to connect all that are similar."""
    rare = rare_shingles(docs, frequent_shingles(docs))
    bins = rare.groupBy("shingle").agg(F.min("part").alias("bin"), F.max("part").alias("last")).where("bin < last")
    members = stored(rare.join(bins, "shingle").groupBy("part", "bin").agg(F.count("*").alias("n")), "members")
    n = F.col("n_shingles")
    enough = F.floor(F.ceil(n * 4 / 5) / 20) + 1  # what a similar set of the least size shares
    first = profile.where("n_shingles > 0").groupBy("set_id", "n_shingles").agg(F.min("doc_id").alias("doc_id")).withColumn("part", F.col("set_id").bitwiseAND(0x7FFFFFFF).cast("int"))
    chosen = first.join(members.groupBy("part").agg(F.sum("n").alias("shared")), "part").where(F.col("shared") >= enough)
    chosen = stored(chosen.select("doc_id", "part", F.floor((enough - 1) / 2).alias("spare")), "chosen")
    # Each set leaves its least bins while they hold less than half of what a similar set shares; one common bin is left.
    so_far = F.sum("n").over(Window.partitionBy("part").orderBy("n", "bin"))
    places = members.join(chosen.groupBy("part").agg(F.min("spare").alias("spare")), "part").withColumn("so_far", so_far).where("so_far > spare").select("part", "bin")
    blocks = places.groupBy("bin").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("n")).where("n > 1").drop("n")
    own = F.pmod(F.hash("part", F.lit(1)), F.col("blocks"))
    places = places.join(blocks, "bin").select("part", "bin", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    places = places.select("part", "bin", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def rows(ids: pa.Array, sets: list[np.ndarray]) -> list:
        own_ids = np.array([set_id(s) for s in sets], np.int64)
        return [own_ids, (own_ids & 0x7FFFFFFF).astype(np.int32), pa.array([s.tobytes() for s in sets], pa.binary())]

    texts = docs.select("doc_id", "text").join(sized(chosen.select("doc_id").distinct()), "doc_id", "left_semi")
    sets = over_sets(texts, "set_id bigint, part int, shingles binary", rows)
    return sets.join(places, "part").groupBy("bin", "low", "high").applyInPandas(join_bin, "a bigint, b bigint")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (the least doc_id reachable over similar documents), one row per document."""

    def rows(ids: pa.Array, sets: list[np.ndarray]) -> list:
        return [ids, np.array([len(s) for s in sets], np.int64), np.array([set_id(s) for s in sets], np.int64)]

    kind = docs.schema["doc_id"].dataType.simpleString()
    profile = stored(over_sets(docs, f"doc_id {kind}, n_shingles bigint, set_id bigint", rows), "profile")
    # Empty sets are all alike but linked with nothing: their documents are their own classes.
    profile = profile.withColumn("set_id", F.when(F.col("n_shingles") > 0, F.col("set_id")).otherwise(F.xxhash64("doc_id", F.lit("empty"))))
    roots = connected_components(similar_sets(docs, profile)).withColumnRenamed("node", "set_id")
    classes = profile.groupBy("set_id").agg(F.min("doc_id").alias("first")).join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    classes = stored(classes, "classes")
    least = classes.groupBy("root").agg(F.min("first").alias("component_id"))
    return profile.join(classes.join(least, "root").select("set_id", "component_id"), "set_id").select("doc_id", "n_shingles", "component_id")


def one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without their near duplicates: of each component the one with the least doc_id stays."""
    return without_documents(docs, near_duplicates(docs).where("doc_id <> component_id"), "duplicates")
