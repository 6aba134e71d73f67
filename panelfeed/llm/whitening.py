"""Embedding whitening: leading components of the covariance, found by slicing its spectrum.

Spark sums the vectors and their centred products; only these sums, whose size
is that of the covariance, come to the driver. There the signs of the pivots
of a shifted LDLᵀ factorisation count the eigenvalues above the shift. Counts
isolate each leading eigenvalue, Rayleigh quotient iteration refines it, and
two more counts certify its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest relative size of a diagonal pivot against an off-diagonal one for which a 2 x 2 block is the stabler pivot.
BLOCK_BELOW = (1 + 17**0.5) / 8
LARGEST = 2**40 - 1


def count_above(matrix: np.ndarray, shift: float) -> int:
    """Number of eigenvalues of a symmetric matrix above ``shift``: the positive pivots of LDLᵀ = matrix - shift."""
    left, positive = matrix - shift * np.eye(len(matrix)), 0
    while left.size and (size := np.abs(left)).any():
        pivot = [int(np.argmax(size.diagonal()))]
        i, j = divmod(int(np.argmax(size)), len(left))
        if size[pivot[0], pivot[0]] < BLOCK_BELOW * size[i, j]:
            pivot = [i, j]  # such a block has one positive and one negative eigenvalue
            positive += 1
        else:
            positive += int(left[pivot[0], pivot[0]] > 0)
        rest = np.delete(np.arange(len(left)), pivot)
        cross = left[np.ix_(rest, pivot)]
        left = left[np.ix_(rest, rest)] - cross @ np.linalg.solve(left[np.ix_(pivot, pivot)], cross.T)
        left = (left + left.T) / 2
    return positive


def _refine(matrix: np.ndarray, shift: float, found: np.ndarray, tolerance: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from ``shift``, orthogonal to the vectors ``found``."""
    vector = np.random.default_rng(len(found)).standard_normal(len(matrix))
    for step in range(50):
        vector -= found.T @ (found @ vector)
        vector /= np.linalg.norm(vector)
        value = vector @ matrix @ vector
        if step > 1 and np.linalg.norm(matrix @ vector - value * vector) <= tolerance / 8:
            break
        near = value if step > 1 else shift
        try:
            vector = np.linalg.solve(matrix - near * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (near + tolerance / 8) * np.eye(len(matrix)), vector)
        vector /= np.linalg.norm(vector)
    return float(value), vector


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a covariance, falling, and their unit vectors as rows.

    Fewer, if the others are zero to double precision. Equal eigenvalues get orthogonal vectors.
    """
    scale = float(np.trace(matrix))
    values, vectors = np.empty(0), np.empty((0, len(matrix)))
    if not scale > 0:
        return values, vectors
    unit = matrix / scale
    tolerance = 16 * len(matrix) * np.finfo(float).eps
    counts = {1.0 + tolerance: 0, tolerance: count_above(unit, tolerance)}

    def above(shift: float) -> int:
        if shift not in counts:
            counts[shift] = count_above(unit, shift)
        return counts[shift]

    for k in range(min(count, counts[tolerance])):
        high, low = min(s for s in counts if counts[s] <= k), max(s for s in counts if counts[s] > k)
        while True:
            tight = high - low <= tolerance
            if tight or (above(low) == k + 1 and above(high) == k):
                value, vector = _refine(unit, (low + high) / 2, vectors, tolerance)
                if above(value + tolerance) <= k < above(value - tolerance):
                    break
                if tight:
                    raise ArithmeticError(f"component {k + 1} could not be certified")
            middle = (low + high) / 2
            low, high = (middle, high) if above(middle) > k else (low, middle)
        values, vectors = np.append(values, value), np.vstack([vectors, vector])
    return values * scale, vectors


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: ``n`` vectors of integers with mean ``whole`` + ``rest`` / n, and the leading components."""

    n: int
    whole: np.ndarray
    rest: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    total: float
    identity_error: float = float("nan")

    def centred(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.whole) - self.rest / self.n

    def whitened(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ self.vectors.T / np.sqrt(self.values)

    def deviations(self, rows: np.ndarray) -> np.ma.MaskedArray:
        """Sum of the squares of n * row - sum of all rows, exact; masked where it exceeds 64 bits.

        Integers wrap at 64 bits, so a sum that fits is right whatever its parts were.
        """
        exact = self.n * (rows - self.whole) - self.rest
        rough = ((self.n * self.centred(rows)) ** 2).sum(axis=1)
        return np.ma.array((exact * exact).sum(axis=1), mask=rough >= 2.0**63)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sum(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all vectors of what ``measure`` gives for the rows of a batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + measure(_matrix(batch.column(0))).ravel()
        if np.ndim(total):
            yield pa.record_batch([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["place", "value"])

    parts = vectors.select("vector").mapInArrow(run, f"place int, value {kind}")
    rows = parts.groupBy("place").agg(F.sum(F.col("value").cast("decimal(38,0)" if kind == "bigint" else kind)).alias("value"))
    return np.array([int(v) if kind == "bigint" else v for _, v in sorted(rows.collect())])


def usual_length(vectors: DataFrame) -> tuple[DataFrame, int]:
    """The vectors of the most frequent length (of the longest one on ties), and their number.

    NULL and empty vectors are left out, and those holding NULL or a number of 2^40 or more, whose sums might not fit.
    """
    whole = vectors.where((F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & x.between(-LARGEST, LARGEST)))
    sizes = whole.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length"))
    length, n = sizes.first() or (0, 0)
    return whole.where(F.size("vector") == length), n


def fit_whitening(vectors: DataFrame, n: int, components: int = 8) -> Whitening:
    """Learn the whitening of ``n`` vectors of one length (column ``vector``, array of bigint).

    Without vectors, or if all are equal, it has no components.
    """
    if not n:
        return Whitening(0, np.empty(0), np.empty(0), np.empty(0), np.empty((0, 0)), 0.0)
    sums = _sum(vectors, lambda rows: rows.sum(axis=0), "bigint")
    whole = np.array([s // n for s in sums.tolist()], np.int64)
    rest = np.array([s % n for s in sums.tolist()], np.int64)
    plain = Whitening(n, whole, rest, np.empty(0), np.empty((0, len(sums))), 0.0)

    def products(rows: np.ndarray) -> np.ndarray:
        centred = plain.centred(rows)
        return centred.T @ centred

    covariance = _sum(vectors, products, "double").reshape(len(sums), -1) / n
    values, axes = leading_components((covariance + covariance.T) / 2, components)
    fitted = Whitening(n, whole, rest, values, axes, float(np.trace(covariance)))
    if not len(values):
        return fitted

    def white_products(rows: np.ndarray) -> np.ndarray:
        white = fitted.whitened(rows)
        return white.T @ white

    spread = _sum(vectors, white_products, "double").reshape(len(values), -1) / n
    return Whitening(n, whole, rest, values, axes, fitted.total, float(np.abs(spread - np.eye(len(values))).max()))


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """``vec_id``, ``deviation`` (see :meth:`Whitening.deviations`) and ``whitened`` (array) of every vector.

    Components without variance are left out of ``whitened``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch.column(1))
                white, far = fitted.whitened(rows), fitted.deviations(rows)
                ends = np.arange(len(rows) + 1, dtype=np.int32) * white.shape[1]
                yield pa.record_batch([
                    batch.column(0), pa.array(far.data, mask=np.ma.getmaskarray(far)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel()))], ["vec_id", "deviation", "whitened"])

    kind = dict(vectors.dtypes)["vec_id"]
    return vectors.select("vec_id", "vector").mapInArrow(run, f"vec_id {kind}, deviation bigint, whitened array<double>")
