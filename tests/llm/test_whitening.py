"""Whitening against a full eigendecomposition and exact integer sums."""

from __future__ import annotations

import numpy as np
import pytest

from panelfeed.llm.jobs import whitened_vectors
from panelfeed.llm.whitening import count_above, fit_whitening, leading_components, usual_length, whiten


def spectrum(values, seed=1):
    """A covariance with the given eigenvalues and random axes."""
    axes = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    return (axes * np.array(values, float)) @ axes.T


@pytest.mark.parametrize("values", [
    [9, 7, 5, 3, 1, 0.5], [4, 4, 4, 1, 1, 0], [1, 0, 0, 0], [1e6, 1, 1 - 1e-9, 1e-3], [2], [3, 3 + 1e-13, 2, 2, 2],
    list(np.linspace(1, 1.001, 40))])
def test_leading_components(values):
    matrix = spectrum(values)
    found, axes = leading_components(matrix, 8)
    want = np.sort(values)[::-1]
    want = want[want > 1e-12 * sum(values)][:8]
    assert np.allclose(found, want, rtol=1e-12, atol=1e-12 * sum(values))
    assert np.allclose(axes @ axes.T, np.eye(len(want)), atol=1e-11)
    assert np.allclose(matrix @ axes.T, axes.T * found, atol=1e-12 * sum(values))


def test_counts():
    matrix = spectrum([5, 3, 3, -2, -4, 0.5])
    assert [count_above(matrix, s) for s in (6, 4, 2, 0, -3, -5)] == [0, 1, 3, 4, 5, 6]
    assert count_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0) == 1
    assert leading_components(np.zeros((3, 3)), 8)[0].size == 0


def test_rows(spark):
    random = np.random.default_rng(2)
    plain = (random.standard_normal((500, 12)) * np.arange(1, 13) * 90 + 100_000).astype(int)
    odd = [None, [], [None] * 12, [1, 2], [2**50] * 12]
    rows = [(i, v, "x") for i, v in enumerate([*plain.tolist(), *odd])]
    df = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>, whitened string")
    vectors, n = usual_length(df)
    fitted = fit_whitening(vectors, n)
    got = {r.vec_id: r for r in whiten(vectors, fitted).collect()}
    assert sorted(got) == list(range(500)) and n == 500
    total = plain.sum(axis=0)
    assert all(got[i].deviation == sum(int(500 * x - s) ** 2 for x, s in zip(plain[i], total)) for i in got)
    values, axes = np.linalg.eigh(np.cov(plain.T, bias=True))
    want = np.abs((plain - plain.mean(axis=0)) @ axes[:, ::-1] / np.sqrt(values[::-1]))[:, :8]
    assert np.allclose(np.abs([got[i].whitened for i in range(500)]), want, atol=1e-8)
    assert fitted.identity_error < 1e-9
    for few in (df.limit(0), df.where("vec_id = 3")):
        own, n = usual_length(few)
        assert [r.whitened for r in whiten(own, fit_whitening(own, n)).collect()] == [[]] * n


def test_deviation_beyond_64_bits(spark):
    df = spark.createDataFrame([(1, [0, 0]), (2, [2**32, 5]), (3, [2**31, 7])], "vec_id int, vector array<bigint>")
    vectors, n = usual_length(df)
    got = {r.vec_id: r.deviation for r in whiten(vectors, fit_whitening(vectors, n)).collect()}
    assert got == {1: None, 2: None, 3: (3 * 2**31 - 3 * 2**31) ** 2 + (21 - 12) ** 2}


def test_stored_embeddings(spark, sf0001):
    got = whitened_vectors(spark, sf0001).toPandas()
    stored = spark.read.parquet(f"{sf0001}/embeddings.parquet").toPandas().set_index("vec_id")["embedding"]
    x = np.floor(np.stack(stored.to_numpy()).astype(float) * 1024) + 100_000
    values = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert len(got) == 8 * len(stored) and set(got["n"]) == {len(stored)}
    shares = got.groupby("component")["explained"].first().to_numpy()
    assert np.allclose(shares, values[:8] / values.sum(), rtol=1e-9)
    white = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(np.cov(white.T, bias=True), np.eye(8), atol=1e-8) and got["identity_error"].max() < 1e-8
