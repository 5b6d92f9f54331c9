"""Whitening of embeddings: uncorrelated components of equal variance.

Spark sums up the covariance of all distinct vectors.  The matrix is as wide as
a vector, however many there are, so its leading eigenvectors are found on the driver:
Householder reflections make it tridiagonal, bisection on Sturm counts finds the largest
eigenvalues, and inverse iteration their vectors.  All rows are then projected on these.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import written

#: Entries are whole multiples of one part in this many.
SCALE = 256

_EPS = np.finfo(float).eps
#: Eigenvalues nearer than this share of the matrix's size get vectors that are made orthogonal to each other.
_CLUSTER = 1e-3


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The diagonal and the entries beside it of a similar tridiagonal matrix, and the rotation back."""
    a, back = matrix.astype(float), np.eye(len(matrix))
    for k in range(len(a) - 2):
        mirror = a[k + 1 :, k].copy()
        length = np.linalg.norm(mirror)
        if length == 0:
            continue
        mirror[0] += np.copysign(length, mirror[0])
        mirror /= np.linalg.norm(mirror)
        a[k + 1 :] -= 2 * np.outer(mirror, mirror @ a[k + 1 :])
        a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ mirror, mirror)
        back[:, k + 1 :] -= 2 * np.outer(back[:, k + 1 :] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, 1).copy(), back


def count_below(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix are smaller than each value: the negative pivots of its elimination."""
    tiny = np.finfo(float).tiny / _EPS
    pivots = diagonal[0] - values
    below = (pivots < 0).astype(int)
    for entry, off in zip(diagonal[1:], beside, strict=True):
        pivots = np.where(np.abs(pivots) < tiny, -tiny, pivots)
        pivots = entry - values - off * (off / pivots)
        below += pivots < 0
    return below


def leading(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix, falling, and their unit vectors as columns."""
    diagonal, beside, back = tridiagonal(matrix)
    n, k = len(diagonal), min(k, len(diagonal))
    reach = np.abs(np.concatenate([beside, [0]])) + np.abs(np.concatenate([[0], beside]))
    size = float((np.abs(diagonal) + reach).max()) or 1.0
    low, high = np.full(k, -size * (1 + n * _EPS)), np.full(k, size * (1 + n * _EPS))
    wanted = n - np.arange(k)
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high) | (high - low <= _EPS * _EPS * size)).all():
            break
        enough = count_below(diagonal, beside, middle) >= wanted
        low, high = np.where(enough, low, middle), np.where(enough, middle, high)
    values = (low + high) / 2

    full, vectors = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1), np.zeros((n, k))
    rng = np.random.default_rng(0)
    for i, value in enumerate(values):
        near = vectors[:, :i][:, values[:i] - value < _CLUSTER * size]
        # Equal eigenvalues need shifts that differ, and none may hit an eigenvalue exactly.
        shifted = full - np.eye(n) * (value + (i + 1) * 2 * _EPS * size)
        vector = rng.standard_normal(n)
        for _ in range(5):
            vector = np.linalg.solve(shifted, vector / np.linalg.norm(vector))
            for _ in range(2):
                vector -= near @ (near.T @ vector)
        vectors[:, i] = vector / np.linalg.norm(vector)
    return values, back @ vectors


def _total(df: DataFrame, col: str, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """The sum of ``part``, a matrix, over all vectors of a column; tasks add up their own first.  Null if there are none."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                more = part(np.stack(batch[col].to_list()).astype(float))
                total = more if total is None else total + more
        if total is not None:
            yield pd.DataFrame({"row": np.arange(len(total)), "values": list(total)})

    sums = df.select(col).mapInPandas(add, "row int, values array<double>")
    sums = sums.select("row", F.posexplode("values")).groupBy("row", "pos").agg(F.sum("col").alias("total")).toPandas()
    return sums.pivot(index="row", columns="pos", values="total").to_numpy() if len(sums) else None


def covariance(df: DataFrame, col: str) -> tuple[int, np.ndarray, np.ndarray] | None:
    """Row count, sums and covariance (divisor n) of a column of vectors of one length; null if there are none.

    Vectors are centred before they are multiplied.  Sums of whole numbers are exact up to 2^53.
    """
    found = _total(df, col, lambda v: np.concatenate([[len(v)], v.sum(axis=0)])[None])
    if found is None:
        return None
    n, sums = int(found[0, 0]), found[0, 1:]
    mean = sums / n
    return n, sums, _total(df, col, lambda v: (v - mean).T @ (v - mean)) / n


@dataclass
class Whitening:
    """What was learned from ``n`` distinct vectors: their sums, the leading eigenvalues and vectors, and the trace."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float

    def apply(self, vector: Column) -> Column:
        """The whitened components of a column of vectors, as an array of doubles."""
        mean, vectors, scale = self.sums / self.n, self.vectors, np.sqrt(self.values)

        @F.pandas_udf("array<double>")
        def project(rows: pd.Series) -> pd.Series:
            if not len(rows):
                return pd.Series([], dtype=object)
            return pd.Series(list((np.stack(rows.to_list()) - mean) @ vectors / scale))

        return project(vector)

    def deviation(self, vector: Column) -> Column:
        """The exact squared distance, times n squared, of a column of whole-numbered vectors from the mean."""
        n, sums = self.n, [int(s) for s in self.sums]

        @F.pandas_udf("decimal(38,0)")
        def squared(rows: pd.Series) -> pd.Series:
            # Python's numbers, as the squares may pass 64 bits.
            return pd.Series([Decimal(sum((n * x - s) ** 2 for x, s in zip(row.tolist(), sums, strict=True))) for row in rows], dtype=object)

        return squared(vector)


def whole_numbered(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id`` and ``vector``, its entries as whole multiples of 1 / ``SCALE``, rounded down.

    Vectors that are null or empty, or hold nulls or values that are not finite, are left out.
    """
    finite = F.forall(vector_col, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform(vector_col, lambda c: F.floor(c.cast("double") * SCALE))
    return df.where(finite & (F.size(vector_col) > 0)).select(F.col(id_col).alias("id"), whole.alias("vector"))


def fit(vectors: DataFrame, k: int, col: str = "vector") -> Whitening | None:
    """Learn ``k`` components from a column of vectors of one length; null if there are no vectors.

    There are fewer where the vectors don't vary in as many directions.
    """
    found = covariance(vectors, col)
    if found is None:
        return None
    n, sums, matrix = found
    values, components = leading(matrix, k)
    # Bisection ends a little above zero where nothing varies.
    real = (values > len(matrix) * _EPS * 16 * np.trace(matrix)) & (np.trace(matrix) > 0)
    return Whitening(n, sums, values[real], components[:, real], float(np.trace(matrix)))


def whiten(df: DataFrame, k: int = 4, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The leading ``k`` whitened components of every vector, fitted to each distinct vector once.

    Returns:
        For each row and component: the id; ``component`` from 1, by falling variance; ``n``, the distinct vectors;
        ``deviation`` from their mean (see ``Whitening.deviation``); ``whitened``; ``explained``, the component's share of all
        variance; ``identity_error``, by how much the covariance of the whitened vectors is off at most.

    See ``whole_numbered`` for the vectors left out.  Vectors must have one length.  Rows are kept as often as they occur.
    Tables whose vectors don't vary have no component and give no row.
    """
    rows = written(whole_numbered(df, id_col, vector_col), "whole-vectors")
    distinct = written(rows.select("vector").distinct(), "distinct-vectors")
    shape = f"`{id_col}` {df.schema[id_col].dataType.simpleString()}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    found = fit(distinct, k)
    if found is None or not len(found.values):
        return df.sparkSession.createDataFrame([], shape)
    _, _, matrix = covariance(distinct.select(found.apply(F.col("vector")).alias("whitened")), "whitened")
    error = float(np.abs(matrix - np.eye(len(matrix))).max())
    explained = F.array(*[F.lit(float(v / found.trace)) for v in found.values])
    out = rows.select("id", found.deviation(F.col("vector")).alias("deviation"), F.posexplode(found.apply(F.col("vector"))).alias("at", "whitened"))
    return out.select(
        F.col("id").alias(id_col),
        (F.col("at") + 1).alias("component"),
        F.lit(found.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
