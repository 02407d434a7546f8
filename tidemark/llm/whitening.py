"""Whitening of embeddings through a shifted Cholesky QR decomposition.

The principal components of a table are the singular vectors of its centred
rows A. Taking them from the covariance loses half of the digits, and A itself is
too large for one machine. So A is written as QR, where only R is small: a pass
over the table sums the Gram matrix of its rows, the Cholesky factor of that
(shifted a little, so that it exists) turns the rows into nearly orthogonal ones
by a triangular solve, and further passes do the same to the result. The product
of all factors is R, whose singular vectors are those of A.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from tidemark.llm.vectors import matrix
from tidemark.workers import returning_memory, ship_package

PASSES = 3
# Components that explain less than this share of the largest one's variance are rounding noise.
LEAST_SHARE = 1e-13


def solve_upper(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangular ``factor``."""
    done = np.empty_like(rows)
    for j in range(len(factor)):
        done[:, j] = (rows[:, j] - done[:, :j] @ factor[:j, j]) / factor[j, j]
    return done


@dataclass
class Whitening:
    """What a table's vectors are centred, turned and scaled by.

    ``n`` is the number of rows and ``sums`` their sum. ``components`` holds unit
    vectors as rows, by falling ``variances``; ``explained`` is each one's share of
    the whole variance.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def whiten(self, rows: np.ndarray) -> np.ndarray:
        """Rows in terms of the components, each of which has variance 1 over the fitted table."""
        return centred(rows, self.n, self.sums) @ self.components.T / np.sqrt(self.variances)


def centred(rows: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Rows less their mean; for whole numbers only the division rounds."""
    return (rows * n - sums) / n


def _summed(vectors: DataFrame, vector_col: str, summands: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``summands(rows)``, an array of fixed size, over all rows of the table."""

    def partial(batches):
        total = sum(summands(matrix(batch.column(0))).ravel() for batch in batches if len(batch))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["at", "value"])

    parts = vectors.select(vector_col).mapInArrow(returning_memory(partial), "at long, value double")
    summed = parts.groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    return summed.column("value").to_numpy()[np.argsort(summed.column("at").to_numpy())]


def _factor(gram: np.ndarray, n: int, nearly_orthogonal: bool) -> np.ndarray:
    """Upper triangular Cholesky factor of the Gram matrix of ``n`` rows.

    Unless the columns are nearly orthogonal already, the matrix is shifted by
    about its rounding error. That is also done where they depend on each other.
    The shift is the same in all directions, so it leaves the components as they are.
    """
    if nearly_orthogonal:
        try:
            return np.linalg.cholesky(gram).T
        except np.linalg.LinAlgError:
            pass
    size = len(gram)
    # Rows are summed in batches, and then the batches.
    longest_sum = min(n, 10_000) + n / 10_000
    shift = 11 * size * (longest_sum + size + 1) * np.finfo(float).eps / 2 * np.linalg.norm(gram, 2)
    return np.linalg.cholesky(gram + shift * np.eye(size)).T


def fit(vectors: DataFrame, vector_col: str, components: int | None = None) -> Whitening:
    """Learn the whitening of all rows of ``vectors``.

    Vectors must be finite and of equal length; repeated rows count as often as
    they occur. At most ``components`` are kept, all by default, and none in
    which the rows do not vary; an empty table has none. The table is read
    several times, so pass one that is stored. Only sums and square matrices of
    the vectors' length reach the Spark driver.
    """
    ship_package(vectors.sparkSession)
    counted = _summed(vectors, vector_col, lambda rows: np.append(rows.sum(axis=0), len(rows)))
    if not len(counted):
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    n, sums = int(counted[-1]), counted[:-1]
    size = len(sums)
    factors: list[np.ndarray] = []

    def gram(rows: np.ndarray) -> np.ndarray:
        rows = centred(rows, n, sums)
        for factor in factors:
            rows = solve_upper(rows, factor)
        return rows.T @ rows

    r, spread = np.eye(size), None
    for _ in range(PASSES):
        square = _summed(vectors, vector_col, gram).reshape(size, size)
        spread = np.trace(square) if spread is None else spread
        if spread == 0:
            return Whitening(n, sums, np.zeros((0, size)), np.zeros(0), np.zeros(0))
        factors.append(_factor(square, n, nearly_orthogonal=bool(factors)))
        r = factors[-1] @ r
    _, values, directions = np.linalg.svd(r)
    kept = np.flatnonzero(values**2 > LEAST_SHARE * values[0] ** 2)[:components]
    directions = directions[kept]
    # Either sign is right: let the largest entry be positive.
    largest = np.abs(directions).argmax(axis=1)
    directions *= np.sign(directions[np.arange(len(kept)), largest])[:, None]
    return Whitening(n, sums, directions, values[kept] ** 2 / n, values[kept] ** 2 / spread)


def identity_error(vectors: DataFrame, vector_col: str, model: Whitening) -> float:
    """How far the covariance of the whitened rows is from the identity: the largest difference of an entry."""
    if not len(model.variances):
        return 0.0

    def gram(rows: np.ndarray) -> np.ndarray:
        white = model.whiten(rows)
        return white.T @ white

    square = _summed(vectors, vector_col, gram).reshape(len(model.variances), -1)
    return float(np.abs(square / model.n - np.eye(len(square))).max())


def whiten(vectors: DataFrame, vector_col: str, model: Whitening, name: str = "whitened") -> DataFrame:
    """Add each row's whitened vector; a column called ``name`` is replaced.

    All vectors must be finite and as long as those that the model was fitted on.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.drop(name)

    def add(batches):
        for batch in batches:
            white = model.whiten(matrix(batch.column(vector_col))) if len(batch) else np.zeros((0, 0))
            ends = np.arange(len(batch) + 1, dtype=np.int32) * white.shape[1]
            yield batch.append_column(name, pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel())))

    return rows.mapInArrow(returning_memory(add), StructType([*rows.schema, StructField(name, ArrayType(DoubleType()))]))
