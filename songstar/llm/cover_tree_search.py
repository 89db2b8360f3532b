"""Exact search for the vectors with the highest inner products, with cover trees on both sides.

Vectors are dealt into cells around a few of them, each with its radius. Queries are
first compared with their own cell; after that, a pair of cells is left out if even
its best possible product, by centres and radii, is below the worst k-th score of the
queries in it. Only the pairs that remain are brought together, in blocks. In each
both sides are indexed by cover trees: a node holds vectors within a radius of its
centre, and the radius shrinks from level to level. Pairs of nodes are visited from
the most promising one on and dropped by the same rule. The blocks' best are merged at the end.

Components are turned into whole numbers, floor(256 * x), and scores are exact,
whatever the size of the components; those beyond 64 bits count as the highest or
lowest 64-bit number. Vectors that are NULL, or hold a NULL or non-finite component, take
no part. Vectors are compared with those of their own length. Ties go to the
smaller vec_id. Rows with a query's own vec_id are not its candidates.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from songstar.sinks.files import stored


QUERY_BLOCK, BLOCK = 2048, 8192
LEAF = 256
#: Cells, at most, into which vectors are dealt.
MOST_CELLS = 256


class Node:
    """Some rows of a matrix around a centre."""

    def __init__(self, vectors: np.ndarray, rows: np.ndarray):
        self.rows = rows
        own = vectors[rows]
        self.centre = own[0]
        self.away = np.sqrt(((own - self.centre) ** 2).sum(1))
        self.radius = float(self.away.max())
        self.norm = float(np.sqrt((self.centre**2).sum()))
        self.children: list[Node] = []

    def split(self, vectors: np.ndarray) -> None:
        """Cover the rows with balls of half the radius whose centres lie further apart than that.

        Where that takes very many balls, the rows have no structure to use and stay one leaf.
        """
        if len(self.rows) <= LEAF or self.radius == 0 or not np.isfinite(self.radius):
            return
        left, parts = self.rows, []
        while len(left):
            if len(parts) > len(self.rows) // 64:
                return
            near = ((vectors[left] - vectors[left[0]]) ** 2).sum(1) <= (self.radius / 2) ** 2
            parts.append(left[near])
            left = left[~near]
        self.children = [Node(vectors, p) for p in parts]
        for child in self.children:
            child.split(vectors)


def tree(vectors: np.ndarray) -> Node:
    root = Node(vectors, np.arange(len(vectors)))
    root.split(vectors)
    return root


LOWEST, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products of two sets of rows that hold whole numbers, as 64-bit integers."""
    large = [np.abs(m).max(1) > np.sqrt(2**52 / a.shape[1]) for m in (a, b)]
    with np.errstate(all="ignore"):
        found = (a @ b.T).astype(np.int64)  # exact but for the large rows
    whole = np.frompyfunc(int, 1, 1)
    clipped = lambda products: np.clip(products, int(LOWEST) + 1, int(HIGHEST)).astype(np.int64)
    if large[0].any():
        found[large[0]] = clipped(whole(a[large[0]]) @ whole(b).T)
    if large[1].any():
        found[:, large[1]] = clipped(whole(a) @ whole(b[large[1]]).T)
    return found


def best_products(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of each query's k best vectors; missing ones score LOWEST. Matrices hold whole numbers."""
    best = np.full((len(queries), k), LOWEST)
    best_ids = np.full((len(queries), k), HIGHEST)

    def most(q: Node, v: Node) -> float:
        return float(q.centre @ v.centre) + q.norm * v.radius + q.radius * (v.norm + v.radius)

    q, v = tree(queries), tree(vectors)
    todo, count = [(-most(q, v), 0, q, v)], 1
    while todo:
        bound, _, q, v = heapq.heappop(todo)
        if -bound * (1 + 1e-9) + 1e-6 < best[q.rows, -1].min():
            continue
        if q.children or v.children:
            wider = q if q.children and (q.radius >= v.radius or not v.children) else v
            for child in wider.children:
                pair = (child, v) if wider is q else (q, child)
                heapq.heappush(todo, (-most(*pair), count, *pair))
                count += 1
            continue
        for at in range(0, len(v.rows), 2048):
            rows = v.rows[at : at + 2048]
            scores = exact_products(queries[q.rows], vectors[rows])
            scores[query_ids[q.rows][:, None] == ids[rows][None]] = LOWEST
            scores = np.concatenate([best[q.rows], scores], 1)
            found = np.concatenate([best_ids[q.rows], np.broadcast_to(ids[rows], (len(q.rows), len(rows)))], 1)
            order = np.lexsort((found, ~scores), axis=-1)[:, :k]
            best[q.rows], best_ids[q.rows] = np.take_along_axis(scores, order, 1), np.take_along_axis(found, order, 1)
    return best, best_ids


def in_cells(vectors: DataFrame, cells: int) -> tuple[DataFrame, dict[int, np.ndarray]]:
    """The vectors with the cell whose centre is nearest and their distance from it (away), and the centres by vector length.

    The centres are ``cells`` of the vectors themselves; lengths that none of them has get one cell around 0.
    """
    chosen: dict[int, list] = {}
    for r in vectors.orderBy(F.xxhash64("vec_id", F.lit("centre")), "vec_id").limit(cells).collect():
        chosen.setdefault(r["size"], []).append(r["v"])
    centres = {size: np.array(rows) for size, rows in chosen.items()}
    for r in vectors.select("size").distinct().collect():
        centres.setdefault(r["size"], np.zeros((1, r["size"])))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby("size"):
                v = np.stack(rows["v"])
                with np.errstate(all="ignore"):
                    away = np.stack([np.sqrt(((v - c) ** 2).sum(1)) for c in centres[size]])
                yield rows.assign(cell=away.argmin(0).astype(np.int32), away=away.min(0))

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    return stored(vectors.mapInPandas(place, f"{fields}, cell int, away double"), "vectors-in-cells"), centres


def promising_cells(placed: DataFrame, centres: dict[int, np.ndarray], worst: dict[tuple[int, int], int]) -> list[tuple[int, int, int]]:
    """(size, a, b) for each cell a with queries and each other cell b that may hold a better product than the worst of a."""
    stats = placed.groupBy("size", "cell").agg(F.max("away").alias("radius"), F.max("is_query").alias("asks")).collect()
    found = []
    for q in (r for r in stats if r["asks"]):
        for v in (r for r in stats if r["size"] == q["size"] and r["cell"] != q["cell"]):
            a, b = (centres[r["size"]][r["cell"]] for r in (q, v))
            with np.errstate(all="ignore"):
                norms = [float(np.sqrt((c**2).sum())) for c in (a, b)]
                most = float(a @ b) + norms[0] * v["radius"] + q["radius"] * (norms[1] + v["radius"])
            if not most * (1 + 1e-9 * np.sign(most)) + 1e-6 < worst.get((q["size"], q["cell"]), LOWEST):
                found.append((q["size"], q["cell"], v["cell"]))
    return found


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, query_block: int = QUERY_BLOCK, block: int = BLOCK) -> DataFrame:
    """query_id, rank (from 1), vec_id and score: the k highest inner products of each query among all other rows."""
    finite = F.col("embedding").isNotNull() & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    # Above 2^52 a double is a whole number already.
    entry = lambda x: F.when(F.abs(x) < 2.0**44, F.floor(x.cast("double") * 256).cast("double")).otherwise(x.cast("double") * 256)
    whole = vectors.where(finite & F.col("vec_id").isNotNull()).select("vec_id", F.coalesce(is_query, F.lit(False)).alias("is_query"), F.transform("embedding", entry).alias("v"))
    whole = whole.withColumn("size", F.size("v")).where("size > 0")
    placed, centres = in_cells(whole, min(whole.where("is_query").count() // query_block + 1, MOST_CELLS))
    queries = placed.where("is_query").dropDuplicates(["vec_id"]).toDF(*placed.columns)  # columns of its own, to meet the other side
    blocks = lambda rows, most: rows.groupBy("size", "cell").agg(F.floor(F.count("*") / most + 1).alias("blocks"))
    sizes = blocks(queries, query_block).toDF("size", "a", "q_blocks"), blocks(placed, block).toDF("size", "b", "d_blocks")

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"size": [], "cell": [], "query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
        query_ids = left["vec_id"].to_numpy(np.int64)
        scores, ids = best_products(query_ids, np.stack(left["v"]), right["vec_id"].to_numpy(np.int64), np.stack(right["v"]), k)
        rows, columns = np.nonzero(scores > LOWEST)
        return pd.DataFrame({"size": left["size"].iloc[0], "cell": left["a"].iloc[0], "query_id": query_ids[rows], "vec_id": ids[rows, columns], "score": scores[rows, columns]})

    def compare(cells: DataFrame) -> DataFrame:
        """The best products within each pair of cells (size, a, b), block by block."""
        pairs = F.broadcast(cells.join(sizes[0], ["size", "a"]).join(sizes[1], ["size", "b"]))  # MOST_CELLS squared at most
        own = lambda name: F.pmod(F.xxhash64("vec_id", F.lit(name)), F.col(f"{name}_blocks")).alias(name)
        every = lambda name: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(f"{name}_blocks") - 1)).alias(name)
        key = ["size", "a", "b", "q", "d"]
        left = queries.withColumnRenamed("cell", "a").join(pairs, ["size", "a"]).select("vec_id", "v", "size", "a", "b", own("q"), every("d"))
        right = placed.withColumnRenamed("cell", "b").join(pairs, ["size", "b"]).select("vec_id", "v", "size", "a", "b", own("d"), every("q"))
        return left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(search, "size int, cell int, query_id bigint, vec_id bigint, score bigint")

    def best(found: DataFrame) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= k)

    found = best(compare(sizes[0].select("size", "a", F.col("a").alias("b"))))
    if max(map(len, centres.values()), default=0) > 1:
        found = stored(found, "products-in-cells")
        # The worst k-th score of a cell's queries, if all of them have k products already.
        full = found.where(F.col("rank") == k).groupBy("size", "cell").agg(F.min("score").alias("worst"), F.count("*").alias("full"))
        asked = queries.groupBy("size", "cell").count()
        worst = {(r["size"], r["cell"]): r["worst"] for r in full.join(asked, ["size", "cell"]).where("full = count").collect()}
        others = placed.sparkSession.createDataFrame(promising_cells(placed, centres, worst), "size int, a int, b int")
        found = best(found.drop("rank").unionByName(compare(others)))
    return found.select("query_id", "rank", "vec_id", "score")
