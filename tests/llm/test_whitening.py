"""Eigenvectors by divide and conquer, and whitened vectors, against NumPy on whole tables."""

from __future__ import annotations

import numpy as np
import pytest

from tabforge.llm import whitening


@pytest.mark.parametrize("values", [
    np.linspace(1, 9, 30), np.r_[np.full(10, 2.0), np.full(20, 2.0 + 1e-9)], np.full(7, 3.0), 10.0 ** -np.arange(18),
    np.r_[np.zeros(12), 5.0, 5.0, 1.0], np.array([4.0]), np.r_[-1.0, 0.0, 1.0]])
def test_eigenvectors(values):
    q = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))[0]
    a = (q * values) @ q.T
    found, vectors = whitening.eigen((a + a.T) / 2)
    largest = np.abs(values).max()
    assert np.allclose(found, np.sort(values)[::-1], rtol=0, atol=1e-13 * largest)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
    assert np.allclose(a @ vectors, vectors * found, atol=2e-13 * largest)
    assert np.allclose(whitening.eigen(np.array([[0.0, 1.0], [1.0, 0.0]]))[0], [1, -1])


def test_whitened_vectors(spark):
    rng = np.random.default_rng(4)
    points = rng.standard_normal((500, 6)) @ rng.standard_normal((6, 6)) + 3000
    points[100:300] = points[7]  # copies count once in the fit
    odd = [(500, None, 1.0), (501, [float("inf")] * 6, 1.0), (502, [None] * 6, 1.0), (503, [1.0], 1.0), (None, points[0].tolist(), 1.0)]
    table = spark.createDataFrame([(i, p.tolist(), 1.0) for i, p in enumerate(points)] + odd,
                                  "vec_id long, embedding array<double>, whitened double").repartition(4)
    fitted = whitening.fit_whitening(table, components=4)
    x = np.floor(64 * points).astype(np.int64)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    values, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert fitted.count == n == 300 and fitted.identity_error < 1e-9
    assert np.allclose(fitted.variances, values[::-1][:4]) and np.allclose(fitted.explained, values[::-1][:4] / values.sum())
    got = {r["vec_id"]: r for r in whitening.whiten(table, fitted).collect()}
    assert len(got) == 501
    signs = np.sign((fitted.components * vectors.T[::-1][:4]).sum(1))
    want = (x - sums / n) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4]) * signs
    assert np.allclose([got[i]["whitened"] for i in range(500)], want, atol=1e-8)
    assert [int(got[i]["deviation"]) for i in range(500)] == ((n * x - sums) ** 2).sum(1).tolist()
    assert got[None]["whitened"] == got[0]["whitened"]


def test_large_counts_and_tables_without_variance(spark):
    big = whitening.Whitening(10**9, np.array([10**12, 0]), 1, np.eye(2), np.ones(2), np.ones(2), 0.0)
    assert (big.centred(np.array([[10**6, 1]])) ** 2).sum(1)[0] == (10**15 - 10**12) ** 2 + 10**18
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    for rows, n in ((table, 2), (table.limit(0), 0)):
        out = whitening.whiten(rows, whitening.fit_whitening(rows)).collect()
        assert [(len(r["whitened"]), int(r["deviation"])) for r in out] == [(0, 0)] * n
