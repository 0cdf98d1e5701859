"""Whitened principal components of embeddings.

Entries become whole numbers (``floor(SCALE * entry)``), so that the sums behind the
covariance are exact, whatever order Spark adds them in. Every distinct vector counts once.

The leading eigenvectors come from contour integration (the FEAST method): search intervals
are set by inertia counts, which tell how many eigenvalues lie above a shift; a quadrature
over complex shifted solves projects random vectors onto an interval's eigenspace;
Rayleigh-Ritz extracts the components from there, and the count of the interval verifies
that none is missed. The matrix has one row for each dimension, whatever the number
of vectors, so this part runs on the driver.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The functions run in Python workers; their code travels with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCALE = 256
COMPONENTS = 4
# Points of the quadrature on the upper half of the contour.
POINTS = 8
LONG_MAX = (1 << 63) - 1
# Products of whole numbers below this bound add up exactly in doubles.
EXACT = 1 << 53

MOMENTS = "dims int, i int, j int, total decimal(38,0)"


def usable(vector: str) -> F.Column:
    """Vectors with entries, none of them null, infinite or not a number."""
    bad = F.exists(F.col(vector), lambda c: c.isNull() | F.isnan(c)
                   | (F.abs(c) == F.lit(float("inf"))))
    return (F.size(vector) > 0) & ~bad


def whole_numbers(vector: str) -> F.Column:
    return F.transform(F.col(vector), lambda c: F.floor(c.cast("double") * SCALE).cast("long"))


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _by_length(column: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    for dims in np.unique(lengths):
        yield int(dims), column.filter(pa.array(lengths == dims))


def exact_products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` as exact whole numbers."""
    largest = max(int(x.max()), -int(x.min())) if x.size else 0
    if largest ** 2 >= EXACT:
        x = x.astype(object)
        return x.T @ x
    rows = EXACT // max(largest, 1) ** 2
    total = np.zeros((x.shape[1], x.shape[1]), object)
    for i in range(0, len(x), rows):
        part = x[i:i + rows].astype(float)
        total += (part.T @ part).astype(np.int64)
    return total


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of products of the vectors with a 1 put before them: their count, their sums
    and the products of their entries, for each vector length."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for dims, vectors in _by_length(batch.column("x")):
            x = np.ones((len(vectors), dims + 1), np.int64)
            x[:, 1:] = _matrix(vectors, dims)
            sums[dims] = sums.get(dims, 0) + exact_products(x)
    for dims, total in sums.items():
        i, j = np.triu_indices(dims + 1)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.full(len(i), dims), pa.int32()), pa.array(i, pa.int32()),
            pa.array(j, pa.int32()),
            pa.array([int(v) for v in total[i, j]], pa.decimal128(38, 0))],
            names=["dims", "i", "j", "total"])


def fit_moments(vectors: DataFrame) -> tuple[int, list[int], list[list[int]]]:
    """Count, sums and products over the distinct vectors of ``x``. If lengths differ, those
    of the commonest length count (the longest of equally common ones)."""
    rows = (vectors.select("x").distinct().mapInArrow(_moments, MOMENTS)
            .groupBy("dims", "i", "j").agg(F.sum("total").alias("total")))
    counts = rows.where("i = 0 and j = 0 and dims > 0").orderBy(F.desc("total"), F.desc("dims")).first()
    if counts is None:
        return 0, [], []
    dims = counts.dims
    total = np.zeros((dims + 1, dims + 1), object)
    for row in rows.where(F.col("dims") == dims).collect():
        total[row.i, row.j] = total[row.j, row.i] = int(row.total)
    return total[0, 0], total[0, 1:].tolist(), total[1:, 1:].tolist()


def covariance(n: int, sums: list[int], products: list[list[int]]) -> np.ndarray:
    """Mean product of the centred entries; rounded once, from exact whole numbers."""
    return np.array([[(n * xy - a * b) / (n * n) for xy, b in zip(row, sums)]
                     for row, a in zip(products, sums)])


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and side diagonal of a tridiagonal matrix with the same eigenvalues, by
    Householder reflections."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length > 0:
            v /= length
            a[k + 1:, :] -= 2 * np.outer(v, v @ a[k + 1:, :])
            a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
    return a.diagonal().copy(), a.diagonal(1).copy()


def count_above(bands: tuple[np.ndarray, np.ndarray], shift: float) -> int:
    """The inertia of the shifted matrix: eigenvalues above ``shift`` are positive pivots."""
    diagonal, side = bands
    above, pivot = 0, 1.0
    for i, value in enumerate(diagonal.tolist()):
        pivot = value - shift - (side[i - 1] ** 2 / pivot if i else 0.0)
        pivot = pivot or -1e-300
        above += pivot > 0
    return above


def eigenvalue(bands: tuple[np.ndarray, np.ndarray], place: int, scale: float) -> float:
    """The eigenvalue with ``place`` larger ones, by halving an interval."""
    low, high = -scale, scale
    while (low + high) / 2 not in (low, high) and high - low > 1e-15 * scale:
        middle = (low + high) / 2
        if count_above(bands, middle) > place:
            low = middle
        else:
            high = middle
    return (low + high) / 2


def search_intervals(bands: tuple[np.ndarray, np.ndarray], wanted: int, scale: float
                     ) -> list[tuple[float, float]]:
    """Intervals that hold the ``wanted`` largest eigenvalues, with bounds away from any
    eigenvalue. Those too close to be told apart share an interval."""
    near = 1e-8 * scale
    values = [eigenvalue(bands, 0, scale)]
    starts = [0]
    while len(values) < len(bands[0]):
        values.append(eigenvalue(bands, len(values), scale))
        if values[-2] - values[-1] > near:
            if len(values) > wanted:
                break
            starts.append(len(values) - 1)
    else:
        values.append(values[-1] - max(values[-1] / 2, 2 * near))
    # ``values`` ends with the first eigenvalue that isn't needed, or one put below the last.
    intervals, above = [], float("inf")
    for start, end in zip(starts, [*starts[1:], len(values) - 1]):
        below = values[end - 1] - values[end]
        margin = min(above, below) / 2
        intervals.append((values[end - 1] - margin, values[start] + margin))
        above = below
    return intervals


def contour_eigenvectors(matrix: np.ndarray, low: float, high: float, inside: int) -> np.ndarray:
    """An orthonormal basis of the eigenvectors whose eigenvalues lie between the bounds;
    there must be ``inside`` of them."""
    dims = len(matrix)
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = np.exp(1j * np.pi / 2 * (1 + nodes))
    middle, radius = (low + high) / 2, (high - low) / 2
    basis = np.random.default_rng(0).standard_normal((dims, min(dims, inside + 4)))
    best = None
    for _ in range(40):
        projected = np.zeros_like(basis)
        for turn, weight in zip(turns, weights):
            solved = np.linalg.solve((middle + radius * turn) * np.eye(dims) - matrix,
                                     basis.astype(complex))
            projected += weight / 2 * radius * (turn * solved).real
        basis = np.linalg.qr(projected)[0]
        values, vectors = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ vectors
        found = (values > low) & (values < high)
        if found.sum() == inside:
            error = np.abs(matrix @ basis[:, found] - basis[:, found] * values[found]).max()
            if best is not None and error >= best[0] / 2:
                return best[1]
            best = (error, basis[:, found])
    raise ArithmeticError(f"{inside} eigenvalues lie from {low} to {high}, but not all were found")


def leading_components(matrix: np.ndarray, wanted: int = COMPONENTS
                       ) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues and their unit eigenvectors as columns; fewer than ``wanted``
    if the others are zero up to rounding."""
    scale = float(np.abs(matrix).sum(axis=1).max()) if len(matrix) else 0.0
    if scale == 0:
        return np.zeros(0), np.zeros((len(matrix), 0))
    bands = tridiagonal(matrix)
    wanted = min(wanted, count_above(bands, scale * 1e-12))
    basis = np.hstack([
        contour_eigenvectors(matrix, low, high, count_above(bands, low) - count_above(bands, high))
        for low, high in search_intervals(bands, wanted, 1.01 * scale)])
    basis = np.linalg.qr(basis)[0]
    values, vectors = np.linalg.eigh(basis.T @ matrix @ basis)
    return values[::-1][:wanted], (basis @ vectors)[:, ::-1][:, :wanted]


WHITENED = ("component int, n long, deviation long, whitened double, explained double, "
            "identity_error double")


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> pa.Array:
    """Squared distances from the mean, times n squared; null beyond 64 bits."""
    largest = max(int(x.max()), -int(x.min())) if x.size else 0
    bound = (n * largest + max(map(abs, sums))) ** 2 * x.shape[1]
    if bound <= LONG_MAX:
        return pa.array(((n * x - np.array(sums)) ** 2).sum(axis=1), pa.int64())
    exact = ((n * x.astype(object) - np.array(sums, object)) ** 2).sum(axis=1)
    return pa.array([v if v <= LONG_MAX else None for v in exact], pa.int64())


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """Each vector's place along the leading components, scaled to unit variance.

    One row for each vector and component: ``key``, component (from 1 by falling variance),
    n (distinct vectors), deviation (squared distance from the mean times n squared),
    whitened, explained (the component's share of the variance) and identity_error (how far
    the covariance of the whitened values is from the identity at most).

    Null and empty vectors and those with null, infinite or not-a-number entries are left out, and so
    are those whose length isn't the commonest one. Repeated rows each give their rows.
    Directions without variance can't be scaled: there may be fewer components than asked
    for, and none if all vectors are equal. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    rows = vectors.where(usable(vector)).select(F.col(key).alias("key"), whole_numbers(vector).alias("x"))
    n, sums, products = fit_moments(rows)
    fitted = covariance(n, sums, products)
    values, axes = leading_components(fitted, components)
    key_type = vectors.schema[key].dataType.simpleString()
    schema = f"`{key}` {key_type}, {WHITENED}"
    if not len(values):
        return spark.createDataFrame([], schema)
    scaled = axes / np.sqrt(values)
    error = float(np.abs(scaled.T @ fitted @ scaled - np.eye(len(values))).max())
    explained = values / np.trace(fitted)
    dims, mean = len(sums), np.array([s / n for s in sums])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            right = pa.array(batch.column("x").value_lengths().to_numpy(zero_copy_only=False) == dims)
            x = _matrix(batch.column("x").filter(right), dims)
            each, count = len(values), len(x)
            row = np.repeat(np.arange(count), each)
            yield pa.RecordBatch.from_arrays([
                batch.column("key").filter(right).take(pa.array(row)),
                pa.array(np.tile(np.arange(1, each + 1), count), pa.int32()),
                pa.array(np.full(count * each, n), pa.int64()),
                _deviations(x, n, sums).take(pa.array(row)),
                pa.array(((x - mean) @ scaled).ravel()),
                pa.array(np.tile(explained, count)), pa.array(np.full(count * each, error))],
                names=[key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)
