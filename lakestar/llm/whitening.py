"""Whitening of embeddings: principal components of unit variance, found by passes over the vectors.

The covariance V is never formed.  Chebyshev-filtered subspace iteration keeps a block of
orthonormal vectors Q, and one pass over the centred vectors X gives VQ = XᵀXQ / n as the
sum of the tasks' small products.  A Chebyshev polynomial of V, built by its three-term
recurrence from such passes, damps all directions whose eigenvalues lie below the
block's smallest; QR and a Rayleigh-Ritz step then turn the block into better eigenvectors.
It ends when the components' residuals |Vq - eq| certify them to rounding error.

The driver holds the block only (numbers of a vector times twice the components).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.llm.blocks import arrow_type, saved, spark_schema, total

#: Residual, as a share of the largest eigenvalue, that certifies a component; it is then lowered as far as doubles allow.
CERTIFIED = 1e-12

#: Growth of the largest wanted direction over the damped ones in one filter, at most; more would drown the others.
GROWTH = 1e8

#: Passes after which the iteration gives up.
PASSES = 2000


@dataclass(frozen=True)
class Whitening:
    """Fitted components: ``vectors`` holds one in each column, ``variances`` falls."""

    n: int
    sums: np.ndarray
    vectors: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float


def _matrices(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    """Each batch's packed vectors as rows."""
    for batch in batches:
        yield np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int64).reshape(-1, width)


def _packed(points: DataFrame, width: int) -> DataFrame:
    """The vectors of ``width`` whole numbers as ``vector``, each one binary value."""
    schema = pa.schema([("vector", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0).flatten().to_numpy().reshape(-1, width)
            yield pa.record_batch([pa.array([row.tobytes() for row in rows], pa.binary())], schema=schema)

    return points.where(F.size("vector") == width).select("vector").mapInArrow(run, spark_schema(schema))


def leading(product: Callable[[np.ndarray], np.ndarray], width: int, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a positive semidefinite V, their vectors q, and Vq; ``product`` gives V times a block."""
    size = min(width, 2 * count)
    q = np.linalg.qr(np.random.default_rng(0).standard_normal((width, size)))[0]
    w, before, passes = product(q), math.inf, 1
    while True:
        values, turn = np.linalg.eigh((q.T @ w + w.T @ q) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, w = q @ turn, w @ turn
        residuals = np.linalg.norm(w - q * values, axis=0)
        worst = residuals[:count].max() / values[0]
        if worst <= CERTIFIED and (size == width or worst >= before / 2):
            return values[:count], q[:, :count], w[:, :count]
        if passes > PASSES:
            raise RuntimeError(f"components are not certified after {passes} passes: residual {worst:.1e} of the largest variance")
        before = worst
        # Found components far above the damped ones are held fixed, so that they do not drown the rest.
        top = max(values[-1], values[min(count, width) - 1] * 1e-3, values[0] * CERTIFIED)
        fixed = 0
        while fixed < count and values[fixed] > 8 * top and residuals[fixed] <= CERTIFIED * values[0]:
            fixed += 1
        held, half = q[:, :fixed], top / 2
        last, now = q[:, fixed:], (w[:, fixed:] - half * q[:, fixed:]) / half
        if not now.shape[1]:
            last, now = q, w
        growth = math.acosh(max(values[min(fixed, size - 1)] / half - 1, 1 + 1e-9))
        for _ in range(min(20, max(1, int(math.log(GROWTH) / growth))) - 1):
            image = product(now) - held @ (values[:fixed, None] * (held.T @ now))
            last, now, passes = now, 2 * (image - half * now) / half - last, passes + 1
        now = now - held @ (held.T @ now)
        q = np.linalg.qr(np.hstack([held, now / np.maximum(np.linalg.norm(now, axis=0), 1e-300)]))[0][:, :size]
        w, passes = product(q), passes + 1


def fit_whitening(points: DataFrame, *, components: int = 16) -> Whitening | None:
    """Components of the distinct vectors in ``vector`` (arrays of whole numbers without nulls).

    The vectors of the most frequent length count, of equally frequent ones the longer.
    A vector that occurs often counts once.  There are fewer components where the
    vectors vary in fewer directions, and no result at all (None) where they do not vary.
    """
    sizes = points.groupBy(F.size("vector").alias("width")).count().where("width > 0")
    usual = sizes.orderBy(F.desc("count"), F.desc("width")).first()
    if usual is None:
        return None
    width = usual.width
    vectors = saved(_packed(points, width).distinct())

    def counted(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        return sum((np.array([len(x), *x.sum(axis=0)], np.int64) for x in _matrices(batches, width)), np.zeros(width + 1, np.int64))

    n, *sums = total(vectors, counted).tolist()
    # The mean as a whole number and a fraction: differences from it keep all their digits.
    whole = np.array([round(s / n) for s in sums], np.int64)
    rest = np.array([(s - n * w) / n for s, w in zip(sums, whole.tolist(), strict=True)])

    def squares(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        return np.array([sum(float((((x - whole) - rest) ** 2).sum()) for x in _matrices(batches, width))])

    total_variance = float(total(vectors, squares)[0]) / n
    if not total_variance:
        return None

    def product(q: np.ndarray) -> np.ndarray:
        def part(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            found = np.zeros(q.shape)
            for x in _matrices(batches, width):
                centred = (x - whole) - rest
                found += centred.T @ (centred @ q)
            return found.ravel()

        return total(vectors, part).reshape(q.shape) / n

    values, q, w = leading(product, width, min(components, width))
    kept = values > CERTIFIED * values[0]
    values, q, w = values[kept], q[:, kept], w[:, kept]
    scale = np.sqrt(values)
    error = np.abs((q.T @ w) / np.outer(scale, scale) - np.eye(len(values))).max()
    return Whitening(n, np.array(sums, np.int64), q, values, total_variance, float(error))


def whiten(points: DataFrame, model: Whitening, *, vec_id: str = "vec_id") -> DataFrame:
    """Per row and component: vec_id, component (from 1), whitened, and deviation.

    ``deviation`` is the exact sum of (n x - S)² over the numbers x of the vector, with
    the sums S of the n fitted vectors; null where 64 bits cannot hold it.  Vectors of another
    length than the fitted ones are left out.
    """
    width, count = model.vectors.shape
    n, sums = model.n, model.sums
    turn = model.vectors / np.sqrt(model.variances) / n
    own = points.where(F.size("vector") == width).select(F.col(vec_id).alias("vec_id"), "vector")
    schema = pa.schema([("vec_id", arrow_type(own, "vec_id")), ("component", pa.int32()), ("deviation", pa.int64()), ("whitened", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            apart = batch.column(1).flatten().to_numpy().reshape(-1, width) * n - sums
            if int(np.abs(apart).max()) ** 2 * width < 1 << 63:
                deviation = pa.array((apart**2).sum(axis=1))
            else:
                exact = [sum(v * v for v in row) for row in apart.tolist()]
                deviation = pa.array([v if v < 1 << 63 else None for v in exact], pa.int64())
            rows = pa.array(np.repeat(np.arange(batch.num_rows), count))
            component = pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), batch.num_rows))
            yield pa.record_batch([batch.column(0).take(rows), component, deviation.take(rows), pa.array((apart @ turn).ravel())], schema=schema)

    return own.mapInArrow(run, spark_schema(schema))
