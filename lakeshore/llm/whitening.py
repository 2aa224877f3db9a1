"""Whitening of embeddings: their leading principal components, each scaled to unit variance.

Spark sums the exact means and the covariance; the eigenproblem that is left has the size of one
vector squared, whatever the number of vectors. It is solved by contour integration: a few
complex shifted solves filter a random basis down to the eigenvectors whose eigenvalues lie
inside a circle, and a Rayleigh-Ritz step extracts them. The inertia of the shifted matrix counts
the eigenvalues beyond a bound, which shows that none was missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

# Fixed-point form of an entry: floor(SCALE * entry) + SHIFT.
SCALE, SHIFT = 1024, 100_000
# Larger entries count as this.
LIMIT = 2.0 ** 40
QUADRATURE = 16
MAX_ROUNDS = 30


def fixed_point(vectors: DataFrame) -> DataFrame:
    """``vectors`` whose ``embedding`` is whole and finite, with its entries as integers ``x``.

    Rows with a null or empty vector, or a null, NaN or infinite entry, are dropped. A column that
    is already named ``x`` is replaced.
    """
    entry = F.col("embedding").cast("array<double>")
    odd = F.exists(entry, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    # Limited, as the optimizer may compute ``x`` before it drops a row.
    whole = F.transform(entry, lambda c: F.floor(
        F.greatest(F.least(c, F.lit(LIMIT)), F.lit(-LIMIT)) * SCALE) + SHIFT)
    return vectors.where((F.size("embedding") > 0) & ~odd).withColumn("x", whole)


def matrix(column: pa.Array) -> np.ndarray:
    """A list column of equal lengths as a matrix with a row for each list."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def means(points: DataFrame) -> tuple[int, list[int]]:
    """How many points there are and the exact sum of each dimension."""
    rows = points.select(F.posexplode("x").alias("dim", "x")).groupBy("dim").agg(
        F.count("*").alias("n"), F.sum("x").alias("s")).orderBy("dim").collect()
    if len({row.n for row in rows}) > 1:
        raise ValueError("the vectors differ in length")
    return (rows[0].n if rows else 0), [row.s for row in rows]


def covariance(points: DataFrame, n: int, sums: list[int]) -> np.ndarray:
    """The covariance of all points (divisor n), centred before multiplying.

    Each task adds up its own matrix; Spark adds those, one row of the matrix at a time.
    """
    mean, size = np.array(sums) / n, len(sums)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            centred = matrix(batch.column(0)) - mean
            total += centred.T @ centred
        at = np.arange(size * size)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel())], ["at", "v"])

    found = (points.select("x").mapInArrow(products, "at long, v double").groupBy("at")
             .agg(F.sum("v").alias("v")).collect())
    out = np.zeros(size * size)
    for at, v in found:
        out[at] = v
    out = out.reshape(size, size) / n
    return (out + out.T) / 2


def above(symmetric: np.ndarray, bound: float) -> int:
    """How many eigenvalues exceed ``bound``: the positive pivots of the matrix less the bound."""
    left = symmetric - bound * np.eye(len(symmetric))
    tiny = np.finfo(float).eps * max(np.abs(left).max(initial=0.0), np.finfo(float).tiny)
    count = 0
    for i in range(len(left)):
        pivot = left[i, i] if abs(left[i, i]) > tiny else -tiny
        count += pivot > 0
        column = left[i + 1:, i] / pivot
        left[i + 1:, i + 1:] -= np.outer(column, left[i, i + 1:])
    return count


def lower_bound(symmetric: np.ndarray, wanted: int, top: float) -> float:
    """A bound that ``wanted`` eigenvalues exceed, or the fewest more if some are equal; it lies
    in the middle of the gap below them."""
    def edge(count: int) -> tuple[float, float]:
        low, high = -top * 1e-12, top
        while high - low > top * 1e-13:
            middle = (low + high) / 2
            low, high = (middle, high) if above(symmetric, middle) >= count else (low, middle)
        return low, high

    last = edge(wanted)[0]
    more = above(symmetric, last)
    below = edge(more + 1)[1] if more < len(symmetric) else 0.0
    return (last + max(below, 0.0)) / 2


def inside_circle(symmetric: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between ``low`` and ``high``, falling, and their unit vectors.

    The projector onto their space is an integral of shifted inverses around a circle through
    both bounds, here a sum over Gauss points of its upper half.
    """
    size = len(symmetric)
    basis = np.random.default_rng(0).standard_normal((size, min(size, count + max(4, count // 2))))
    nodes, weights = np.polynomial.legendre.leggauss(QUADRATURE)
    centre, radius = (low + high) / 2, (high - low) / 2
    turns = np.exp(1j * np.pi * (nodes + 1) / 2)
    values, vectors = np.zeros(0), basis
    for _ in range(MAX_ROUNDS):
        projected = np.zeros(vectors.shape)
        for turn, weight in zip(turns, weights):
            solved = np.linalg.solve((centre + radius * turn) * np.eye(size) - symmetric, vectors)
            projected += weight / 2 * (radius * turn * solved).real
        basis, _ = np.linalg.qr(projected)
        values, small = np.linalg.eigh(basis.T @ symmetric @ basis)
        vectors = basis @ small
        within = np.flatnonzero((values > low) & (values < high))
        off = symmetric @ vectors[:, within] - vectors[:, within] * values[within]
        if len(within) == count and np.abs(off).max(initial=0.0) <= 1e-14 * high * np.sqrt(size):
            break
    if len(within) != count:
        raise ArithmeticError(f"{count} eigenvalues lie in the interval, {len(within)} were found")
    order = within[np.argsort(-values[within], kind="stable")]
    return values[order], vectors[:, order]


@dataclass
class Whitening:
    """What whitens one vector: means, components as columns, and their eigenvalues."""

    n: int
    sums: list[int]
    values: np.ndarray
    components: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit(points: DataFrame, components: int) -> Whitening:
    """The leading ``components`` of all ``points`` (see :func:`fixed_point`).

    Directions without variance can't be scaled to one and are left out, so there are fewer
    components where the points span less, and none for points that are all equal or absent.
    """
    n, sums = means(points)
    if not n:
        return Whitening(0, [], np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    spread = covariance(points, n, sums)
    trace = float(np.trace(spread))
    top = float(np.abs(spread).sum(axis=1).max()) * (1 + 1e-9)
    wanted = min(components, above(spread, 1e-12 * trace)) if trace > 0 else 0
    if not wanted:
        return Whitening(n, sums, np.zeros(0), np.zeros((len(sums), 0)), np.zeros(0), 0.0)
    low = lower_bound(spread, wanted, top)
    values, vectors = inside_circle(spread, low, top, above(spread, low))
    values, vectors = values[:wanted], vectors[:, :wanted]
    scaled = vectors / np.sqrt(values)
    error = np.abs(scaled.T @ spread @ scaled - np.eye(wanted)).max()
    return Whitening(n, sums, values, vectors, values / trace, float(error))


def whitened(points: DataFrame, ids: list[str], model: Whitening) -> DataFrame:
    """``ids``, ``deviation`` and the coordinates ``whitened`` of every point.

    ``deviation`` is the exact sum of (n * x - sum) squared over the dimensions, NULL if it
    exceeds a long. Repeated points get equal rows.
    """
    sums, n = np.array(model.sums, np.int64), model.n
    scaled = model.components / np.sqrt(model.values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(batch.num_columns - 1))
            off = n * x - sums
            fits = (off.astype(float) ** 2).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
            deviation = pa.array((off * off).sum(axis=1), mask=~fits)
            coordinates = (x - sums / n) @ scaled
            lists = pa.ListArray.from_arrays(
                np.arange(len(x) + 1, dtype=np.int32) * scaled.shape[1], coordinates.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], deviation, lists],
                                             [*batch.schema.names[:-1], "deviation", "whitened"])

    kept = points.select(*ids, "x")
    schema = kept.drop("x").schema.add("deviation", "long").add("whitened", ArrayType(DoubleType()))
    return kept.mapInArrow(project, schema)
