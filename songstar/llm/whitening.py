"""Whiten embeddings: turn them so that their leading components are uncorrelated, with variance 1.

Components are compared as whole numbers, floor(256 * x). Every distinct vector
counts once, so copies do not bend the axes. Sums are exact; the covariance is
gathered around the mean by every task and added up by Spark, so that only one
matrix of the vectors' own size reaches the driver. Its eigenvectors come from
``spectral``, and all vectors are projected on them in one pass.

Vectors that are NULL or hold a NULL or non-finite entry take no part, nor do
vectors of another length than most distinct ones have. Repeated rows give
repeated results. An empty table gives an empty result. A component without
variance is 0 everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songstar.llm.spectral import leading_eigenvectors
from songstar.sinks.files import stored


@dataclass
class Whitening:
    """What turns a vector x of whole numbers into its components: ``(x - sums / n) @ projection``."""

    n: int
    sums: list[int]
    projection: np.ndarray
    explained: list[float]
    identity_error: float = 0.0


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and x, the entries as whole numbers, of all vectors with finite entries."""
    finite = F.forall("embedding", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * 256))
    return vectors.where(F.col("embedding").isNotNull() & finite).select("vec_id", whole.alias("x"))


def matrix(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(-1, size)


def sums_of(fit: DataFrame, size: int) -> list[int]:
    """The exact sum of each entry."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [0] * size
        for x in (matrix(b, size) for b in batches):
            high, low = (x >> 24).sum(0), (x & 0xFFFFFF).sum(0)  # neither overflows
            total = [t + (int(h) << 24) + int(m) for t, h, m in zip(total, high, low)]
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(map(Decimal, total), pa.decimal128(38, 0))], ["entry", "total"])

    rows = fit.select("x").mapInArrow(add, "entry int, total decimal(38,0)").groupBy("entry").agg(F.sum("total").alias("total"))
    return [int(r["total"]) for r in sorted(rows.collect())]


def covariance(fit: DataFrame, n: int, sums: list[int], projection: np.ndarray) -> np.ndarray:
    """The covariance of ``(x - mean) @ projection`` over all rows."""
    mean, size = np.array([s / n for s in sums]), projection.shape[1]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for y in ((matrix(b, len(mean)) - mean) @ projection for b in batches):
            total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["cell", "total"])

    rows = fit.select("x").mapInArrow(multiply, "cell bigint, total double").groupBy("cell").agg(F.sum("total").alias("total"))
    return np.array([r["total"] for r in sorted(rows.collect())]).reshape(size, size) / n


def fit_whitening(vectors: DataFrame, components: int = 4) -> Whitening | None:
    """Find the leading components of the distinct vectors; None if there are no vectors."""
    fit = stored(whole_vectors(vectors).where(F.size("x") > 0).select("x").distinct(), "distinct-vectors")
    lengths = fit.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if lengths is None:
        return None
    size, n = lengths["size"], lengths["count"]
    fit = fit.where(F.size("x") == size)
    sums = sums_of(fit, size)
    spread = covariance(fit, n, sums, np.eye(size))
    values, axes = leading_eigenvectors(spread, components)
    seen = values > 1e-12 * np.trace(spread)
    model = Whitening(n, sums, axes * np.where(seen, 1 / np.sqrt(np.where(seen, values, 1)), 0), [float(v) for v in np.where(seen, values, 0) / (np.trace(spread) or 1)])
    if seen.any():
        model.identity_error = float(np.abs(covariance(fit, n, sums, model.projection[:, seen]) - np.eye(seen.sum())).max())
    return model


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """vec_id, whitened (one value per component) and deviation, per vector.

    deviation is the squared distance from the mean times n squared, exactly (NULL beyond 38 digits).
    """
    size, n, sums = len(model.sums), model.n, model.sums
    mean, constant = np.array([s / n for s in sums]), sum(s * s for s in sums)

    def exact(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """The sum of x * y per row; Python's own integers where 64 bits might not do."""
        most = [max((abs(int(f(m, initial=0))) for f in (np.max, np.min)), default=0) for m in (x, y)]
        kind = np.int64 if size * most[0] * most[1] < 2**62 else object
        return (x.astype(kind) * y.astype(kind)).sum(1)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.array(sums, object)
        for batch in batches:
            x = matrix(batch, size)
            squares, products = exact(x, x), exact(x, total)
            exactly = (n * n * int(a) - 2 * n * int(b) + constant for a, b in zip(squares, products))
            deviation = [Decimal(d) if d < 10**38 else None for d in exactly]
            y = (x - mean) @ model.projection
            whitened = pa.ListArray.from_arrays(pa.array(np.arange(len(y) + 1, dtype=np.int32) * y.shape[1]), pa.array(y.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), whitened, pa.array(deviation, pa.decimal128(38, 0))], ["vec_id", "whitened", "deviation"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return whole_vectors(vectors).where(F.size("x") == size).mapInArrow(project, f"vec_id {kind}, whitened array<double>, deviation decimal(38,0)")


def whitened_components(vectors: DataFrame, components: int = 4) -> DataFrame:
    """One row per vector and component: vec_id, component (from 1), whitened, deviation, and of the fit n, explained and identity_error."""
    model = fit_whitening(vectors, components)
    if model is None:
        model, vectors = Whitening(0, [], np.zeros((0, 0)), [0.0]), vectors.limit(0)
    rows = whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    share = F.get(F.array(*map(F.lit, model.explained)), F.col("at"))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation", "whitened", share.alias("explained"), F.lit(model.identity_error).alias("identity_error"))
