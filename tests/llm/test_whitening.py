"""Whitening against numpy's own eigenvectors, over made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from strata.llm import whitening

SHAPE = "vec_id long, embedding array<float>, component string, n int"


@pytest.mark.parametrize("values", [[5, 3, 2, 1, 0.5], [4, 4, 4, 1, 1], [2, 0, 0, 0, 0], [1e9, 1e9, 1, 1e-3, 0], [0] * 5, [1]])
def test_leading_eigenvectors(values):
    """Distinct, equal, zero and far-apart eigenvalues."""
    n = len(values)
    turn, _ = np.linalg.qr(np.random.default_rng(3).standard_normal((n, n)))
    matrix = turn @ np.diag(values) @ turn.T
    found, vectors = whitening.leading(matrix, 3)
    size = max(values) or 1
    assert np.allclose(found, sorted(values, reverse=True)[:3], atol=1e-13 * size)
    assert np.allclose(vectors.T @ vectors, np.eye(min(n, 3)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12 * size)


def test_whitened_rows(spark):
    """Repeated vectors count once when fitting; odd ones are left out."""
    rng = np.random.default_rng(1)
    good = (rng.standard_normal((200, 6)) @ rng.standard_normal((6, 6))).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(good)] + [(1000 + i, good[0].tolist()) for i in range(300)]
    odd = [(5000, None), (5001, []), (5002, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (5003, [float("nan")] * 6), (5004, [float("inf")] * 6)]
    df = spark.createDataFrame([(i, v, "c", 0) for i, v in rows + odd], SHAPE)
    found = whitening.whiten(df, k=3).toPandas()

    x = np.floor(256 * np.array([v for _, v in rows], np.float64)).astype(int)
    distinct = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert len(found) == 3 * len(rows) and set(found["n"]) == {len(distinct)}
    assert found["identity_error"].max() < 1e-9
    for c in range(3):
        part = found[found["component"] == c + 1].set_index("vec_id").loc[[i for i, _ in rows]]
        wanted = (x - distinct.mean(axis=0)) @ vectors[:, -1 - c] / np.sqrt(values[-1 - c])
        got = part["whitened"].to_numpy()
        assert np.allclose(got * np.sign(got @ wanted), wanted, atol=1e-9)
        assert np.allclose(part["explained"], values[-1 - c] / values.sum())
        deviation = ((len(distinct) * x - distinct.sum(axis=0)) ** 2).sum(axis=1)
        assert [int(d) for d in part["deviation"]] == deviation.tolist()


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]], [[1.0, 2.0]] * 3, [None]])
def test_nothing_varies(spark, vectors):
    assert whitening.whiten(spark.createDataFrame([(i, v, "c", 0) for i, v in enumerate(vectors)], SHAPE)).isEmpty()
