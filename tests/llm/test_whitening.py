"""Whitening against numpy's own eigenvectors, and the spectral splits it rests on."""

from __future__ import annotations

import numpy as np
import pytest

from songstar.llm.spectral import leading_eigenvectors
from songstar.llm.whitening import whitened_components

SCHEMA = "vec_id bigint, embedding array<float>, whitened string"


@pytest.mark.parametrize("size", [1, 2, 5, 40, 120])
@pytest.mark.parametrize("kind", ["plain", "steep", "repeated eigenvalues", "flat"])
def test_eigenvectors(size, kind):
    made = np.random.default_rng(size)
    m = made.normal(size=(size, size)) * (np.logspace(0, -6, size) if kind == "steep" else 1)
    a = {"repeated eigenvalues": np.diag(np.arange(size) % 3.0), "flat": np.eye(size) * 3}.get(kind, m @ m.T)
    values, vectors = leading_eigenvectors(a, 4)
    expected = np.linalg.eigvalsh(a)[::-1][:4]
    close = 1e-12 * max(1.0, expected[0])
    assert np.abs(values - expected).max() < close * 10
    assert np.abs(a @ vectors - vectors * values).max() < close * 100
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-12


def test_whitened_vectors(spark):
    made = np.random.default_rng(2)
    known = (made.normal(size=(600, 12)) * np.linspace(3, 0.2, 12)).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(known)] + [(1000 + i, known[0].tolist(), "x") for i in range(200)]
    rows += [(2000, None, "x"), (2001, [None] * 12, "x"), (2002, [float("inf")] * 12, "x"), (2003, [float("nan")] * 12, "x"), (2004, [], "x"), (2005, [1.0], "x")]
    found = whitened_components(spark.createDataFrame(rows, SCHEMA).repartition(6)).collect()
    assert len(found) == 800 * 4 and found[0]["n"] == 600 and found[0]["identity_error"] < 1e-9

    x = np.floor(known.astype(float) * 256).astype(np.int64)
    sums = x.sum(0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - sums / 600) @ axes[:, ::-1] / np.sqrt(values[::-1])
    for r in found:
        own = r["vec_id"] if r["vec_id"] < 1000 else 0
        assert abs(abs(r["whitened"]) - abs(expected[own, r["component"] - 1])) < 1e-9
        assert r["deviation"] == int(((600 * x[own] - sums) ** 2).sum())
        assert abs(r["explained"] - values[-r["component"]] / values.sum()) < 1e-12


def test_few_or_huge_vectors(spark):
    make = lambda rows: whitened_components(spark.createDataFrame([(i, v, "") for i, v in enumerate(rows)], SCHEMA)).collect()
    assert make([]) == [] and make([None]) == []
    assert {(r["whitened"], r["deviation"], r["explained"]) for r in make([[1.0, 2.0]] * 3)} == {(0.0, 0, 0.0)}
    big = 2.0**40
    assert {r["deviation"] for r in make([[big], [-big]])} == {(2 * 2**48) ** 2}
