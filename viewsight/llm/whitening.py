"""Whitened embeddings: centred, turned to their principal components and scaled to variance one.

The components are eigenvectors of the covariance, found by a block Jacobi-Davidson iteration.
The covariance itself is never formed: Spark multiplies it with a few vectors at a time, in one
pass over the rows that centres each row before it multiplies. Spark's driver holds only some
dozen vectors of the embedding's length:

- a subspace, in which the best approximations are found (Rayleigh-Ritz);
- a correction for each one that is not exact yet, from a projected equation that a few steps of
  MINRES solve, all equations sharing one pass for each step.

Exact components are locked. The iteration ends when all residuals are at double precision.

Vectors are first brought to fixed point, so that their sums are exact whatever the order of the
rows, and means far from zero cost no digits.

Defined results: a row is left out if its vector is NULL, if an entry is NULL, not finite or too
large for fixed point, or if its length is not the commonest one (ties: the longer). Repeated rows
count again. Components without variance are left out, as nothing scales them to one: n rows have
n - 1 components at most, and a single row or an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewsight.llm.stored import stored

COMPONENTS = 8
#: Steps of one embedding unit in fixed point.
PER_UNIT = 1024

INNER_STEPS = 4
EPS = np.finfo(float).eps
#: A residual at this share of the largest eigenvalue is rounding.
EXACT = 64 * EPS
#: Rounds in which residuals may stay above EXACT without falling, before rounding is to blame.
STALLED = 5
BLOCK = 1 << 20


# --------------------------------------------------------------------------- eigenvectors


def minres(multiply: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Nearly solve a symmetric system for each column of ``right``, one product a step for all."""
    size = np.linalg.norm(right, axis=0)
    solution, old, direction, older = (np.zeros_like(right) for _ in range(4))
    basis = right / np.where(size > 0, size, 1)
    left, beta = size, np.zeros_like(size)
    cos, sin, cos_old, sin_old = np.ones_like(size), np.zeros_like(size), np.ones_like(size), np.zeros_like(size)
    for _ in range(steps):
        image = multiply(basis)
        alpha = (basis * image).sum(0)
        image = image - alpha * basis - beta * old
        beta_new = np.linalg.norm(image, axis=0)
        # The new column of the tridiagonal matrix, turned by the last two rotations and a new one.
        above2, above = sin_old * beta, sin * alpha + cos_old * cos * beta
        corner = cos * alpha - cos_old * sin * beta
        pivot = np.hypot(corner, beta_new)
        some = pivot > EPS * (np.abs(alpha) + beta)
        pivot = np.where(some, pivot, 1)
        cos_old, sin_old, cos, sin = cos, sin, corner / pivot, beta_new / pivot
        older, direction = direction, np.where(some, (basis - above2 * older - above * direction) / pivot, 0)
        solution = solution + cos * left * direction
        left = -sin * left
        old, basis = basis, image / np.where(beta_new > 0, beta_new, 1)
        beta = beta_new
    return solution


def _new_directions(found: np.ndarray, space: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``found`` adds to the orthonormal ``space``."""
    found = found / np.maximum(np.linalg.norm(found, axis=0), np.finfo(float).tiny)
    for _ in range(2):
        found = found - space @ (space.T @ found)
    basis, size, _ = np.linalg.svd(found, full_matrices=False)
    basis = basis[:, size > 1e-8]
    basis = basis - space @ (space.T @ basis)
    return np.linalg.qr(basis)[0]


def largest_eigenpairs(
    multiply: Callable[[np.ndarray], np.ndarray], size: int, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and unit eigenvectors.

    ``multiply`` gives the matrix times some columns; nothing else is known of the matrix.
    """
    count = min(count, size)
    random = np.random.default_rng(0)
    space = np.linalg.qr(random.standard_normal((size, min(size, count + 2))))[0]
    image = multiply(space)
    least, stalled = np.inf, 0
    while True:
        inner = space.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        vectors = space @ turn[:, :count]
        residual = image @ turn[:, :count] - vectors * values[:count]
        error = np.linalg.norm(residual, axis=0)
        stalled = 0 if error.max() < least / 2 else stalled + 1
        least = min(least, error.max())
        near = least <= 1e-10 * abs(values[0])
        unlocked = error > EXACT * abs(values[0])
        if not unlocked.any() or space.shape[1] == size or (near and stalled >= STALLED):
            return values[:count], vectors

        def project(columns: np.ndarray) -> np.ndarray:
            return columns - vectors @ (vectors.T @ columns)

        def shifted(columns: np.ndarray) -> np.ndarray:
            inside = project(columns)
            return project(multiply(inside) - inside * values[:count][unlocked])

        corrections = minres(shifted, -project(residual[:, unlocked]), INNER_STEPS)
        if space.shape[1] + corrections.shape[1] > 4 * count:
            space, image = space @ turn[:, : 2 * count], image @ turn[:, : 2 * count]
        added = _new_directions(corrections, space)
        if not added.shape[1]:
            added = _new_directions(random.standard_normal((size, 1)), space)
        added = added[:, : size - space.shape[1]]
        space, image = np.hstack([space, added]), np.hstack([image, multiply(added)])


# --------------------------------------------------------------------------- passes over the rows


def _to_fixed_point(per_unit: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(1)
            entries = vectors.flatten().to_numpy(zero_copy_only=False) * per_unit
            usable = np.isfinite(entries) & (np.abs(entries) < 2.0**52)
            length = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy().astype(np.int64)
            ends = np.cumsum(length)
            good = np.concatenate([[0], np.cumsum(usable)])
            whole = (good[ends] - good[ends - length] == length) & (length > 0)
            steps = np.floor(np.where(usable, entries, 0)).astype(np.int64)
            fixed = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), steps)
            yield pa.record_batch([batch.column(0), fixed], ["id", "vector"]).filter(pa.array(whole))

    return run


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and vectors, as rows of a matrix of bounded size."""
    rows = max(1, BLOCK // size)
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            part = batch.slice(first, rows)
            yield part.column(0), part.column(1).flatten().to_numpy().reshape(-1, size)


def _summed(rows: DataFrame, each: Callable[[np.ndarray], np.ndarray], size: int, kind: str) -> np.ndarray:
    """The sum of ``each(block)`` over all rows. Only one row of sums leaves each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, vectors in _blocks(batches, size):
            part = each(vectors)
            total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch({"sums": pa.array([total.ravel()])})

    sums = rows.select("id", "vector").mapInArrow(run, f"sums array<{kind}>")
    places = sums.select(F.posexplode("sums").alias("place", "value")).groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([r.value for r in sorted(places.collect(), key=lambda r: r.place)])


def whitened(
    vectors: DataFrame,
    id: str = "vec_id",
    vector: str = "embedding",
    components: int = COMPONENTS,
    per_unit: int = PER_UNIT,
) -> DataFrame:
    """One row per usable vector and component, by falling variance.

    ``whitened`` is the vector's coordinate, ``explained`` the component's share of all variance.
    ``n`` counts the vectors, and ``deviation`` is the squared distance from their mean, in steps
    of fixed point and times n squared: an exact whole number, NULL if a long can't hold it.
    ``identity_error`` tells how far the covariance of all coordinates is from the identity.
    """
    chosen = vectors.select(F.col(id).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    id_type = chosen.schema["id"].dataType.simpleString()
    fixed = stored(chosen.mapInArrow(_to_fixed_point(per_unit), f"id {id_type}, vector array<long>"), "fixed-point")
    result = f"{id} {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    lengths = fixed.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], result)
    size, n = lengths
    rows = fixed.where(F.size("vector") == size)
    sums = _summed(rows, lambda block: block.sum(0), size, "long")

    def centred(block: np.ndarray) -> np.ndarray:
        return (n * block - sums) / n

    def multiply(columns: np.ndarray) -> np.ndarray:
        def product(block: np.ndarray) -> np.ndarray:
            block = centred(block)
            return block.T @ (block @ columns)

        return _summed(rows, product, size, "double").reshape(columns.shape) / n

    variance = _summed(rows, lambda block: (centred(block) ** 2).sum(0), size, "double").sum() / n
    values, axes = largest_eigenpairs(multiply, size, components)
    some = values > 1e-12 * variance
    values, axes = values[some], axes[:, some]
    if not len(values):
        return vectors.sparkSession.createDataFrame([], result)
    axes = axes / np.sqrt(values)
    error = float(np.abs(axes.T @ multiply(axes) - np.eye(len(values))).max())
    explained = values / variance

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(explained)
        for ids, block in _blocks(batches, size):
            away = n * block - sums
            too_large = (away.astype(float) ** 2).sum(1) > 2.0**63 * (1 - 1e-9)
            deviation = pa.array((away * away).sum(1), mask=too_large)
            row = np.repeat(np.arange(len(block)), count)
            yield pa.record_batch(
                {
                    id: ids.take(pa.array(row)),
                    "component": np.tile(np.arange(1, count + 1, dtype=np.int32), len(block)),
                    "n": np.full(len(row), n),
                    "deviation": deviation.take(pa.array(row)),
                    "whitened": ((away / n) @ axes).ravel(),
                    "explained": np.tile(explained, len(block)),
                    "identity_error": np.full(len(row), error),
                }
            )

    return rows.select("id", "vector").mapInArrow(coordinates, result)
