"""Whitening of embeddings: directions of unit variance, without correlation.

Tasks reduce the centred rows block by block to a small triangle R with the same
covariance (QR).  R is brought to two diagonals by reflections, the differential
qd algorithm finds the singular values to full relative accuracy, and twisted
factorisations give the direction of each.  No covariance matrix is formed, so
small variances don't drown in the rounding of large ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.llm.vectors import common_width, matrices

#: Entries are held as whole numbers: steps for a unit, and the value of 0.
STEPS, ZERO = 1024, 100_000
#: Triangles that one task stacks and reduces at a time.
FAN_IN = 256
_EPS = np.finfo(float).eps


class Whitening(NamedTuple):
    """Counts and directions, as :func:`fit` finds them."""

    width: int              # entries of a vector
    n: int                  # vectors
    sums: np.ndarray        # of the whole numbers, by entry
    directions: np.ndarray  # unit vectors, a row for each, by falling variance
    variances: np.ndarray   # along the directions
    total: float            # variance of all entries


def whole_numbers(values: np.ndarray) -> np.ndarray:
    """Entries as whole numbers, rounded down."""
    return np.floor(values * STEPS).astype(np.int64) + ZERO


def fit(vectors: DataFrame, column: str = "embedding", most: int = 8) -> Whitening:
    """The ``most`` directions of greatest variance of all vectors in ``column``.

    Vectors that are null, hold a null or non-finite entry, or differ in length
    from the commonest are left out.  Directions without variance are too, so
    equal vectors, a single one or an empty table have none.
    """
    vectors = vectors.select(column)
    width = common_width(vectors, column)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, np.zeros(width, np.int64)
        for _, values in matrices(batches, column, width):
            n, sums = n + len(values), sums + whole_numbers(values).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(sums), pa.array(np.full(width, n))], ["entry", "total", "n"])

    rows = vectors.mapInArrow(add, "entry long, total long, n long").groupBy("entry").agg(F.sum("total").alias("total"), F.sum("n").alias("n")) \
        .orderBy("entry").collect()
    n, sums = (int(rows[0].n) if rows else 0), np.array([r.total for r in rows], np.int64)
    if n < 2:
        return Whitening(width, n, sums, np.zeros((0, width)), np.zeros(0), 0.0)
    triangle = _triangle(vectors, column, width, n, sums)
    directions, values = principal_directions(triangle, most)
    return Whitening(width, n, sums, directions, values ** 2 / n, float((triangle ** 2).sum()) / n)


def centred(values: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Distance of each whole number from the mean of its entry, times ``n``: exact."""
    return whole_numbers(values) * n - sums


def _triangle(vectors: DataFrame, column: str, width: int, n: int, sums: np.ndarray) -> np.ndarray:
    """The triangular factor of all centred rows: one for each task, then stacked and reduced by groups until one is left."""
    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((0, width))
        for _, values in matrices(batches, column, width):
            found = np.linalg.qr(np.vstack([found, centred(values, n, sums) / n]), mode="r")
        yield _packed(found)

    def stack(group: pa.Table) -> pa.Table:
        found = np.zeros((0, width))
        for data in group["rows"].to_pylist():
            found = np.linalg.qr(np.vstack([found, np.frombuffer(data).reshape(-1, width)]), mode="r")
        return pa.Table.from_batches([_packed(found)])

    tasks = vectors.rdd.getNumPartitions()
    found = vectors.mapInArrow(reduce, "rows binary")
    while tasks > 1:
        tasks = -(-tasks // FAN_IN)
        found = found.groupBy(F.pmod(F.xxhash64("rows"), F.lit(tasks)).alias("part")).applyInArrow(stack, "rows binary")
    return np.linalg.qr(np.vstack([np.frombuffer(r.rows).reshape(-1, width) for r in found.collect()]), mode="r")


def _packed(rows: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([np.ascontiguousarray(rows).tobytes()], pa.binary())], ["rows"])


def principal_directions(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The right singular vectors of the greatest singular values, one a row, and these values.

    Values that rounding alone could make are left out.
    """
    diagonal, above, turn = bidiagonal(matrix)
    values = singular_values(diagonal, above)
    values = values[values > values[0] * _EPS * len(matrix) * 4][:most] if len(values) else values
    return bidiagonal_vectors(diagonal, above, values) @ turn.T, values


def _reflector(x: np.ndarray) -> np.ndarray:
    """A unit vector v such that x - 2 v (v.x) has only its first entry left; zeros for a vector of zeros."""
    v = x.copy()
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    size = np.linalg.norm(v)
    return v / size if size else v


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of B = Q' A T for reflections Q and T, and T."""
    a = np.vstack([matrix, np.zeros((max(0, matrix.shape[1] - len(matrix)), matrix.shape[1]))])
    width = a.shape[1]
    turn = np.eye(width)
    for k in range(width):
        v = _reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < width - 2:
            v = _reflector(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
            turn[:, k + 1:] -= 2 * np.outer(turn[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), turn


def singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Singular values of an upper bidiagonal matrix by the differential qd algorithm with shifts, falling.

    A step without a shift also gives the diagonal d of the inverse, and 1 / sum(1 / d)
    bounds the least squared value from below: the shift of the step that follows.
    """
    blocks, found = [(diagonal ** 2, above ** 2, 0.0)] if len(diagonal) else [], []
    while blocks:
        q, e, shift = blocks.pop()
        if len(q) == 1:
            found.append(shift + q[0])
            continue
        small = np.flatnonzero(e <= _EPS ** 2 * (shift + np.minimum(q[:-1], q[1:])))
        if len(small):
            cut = small[-1] + 1
            blocks += [(q[:cut], e[:cut - 1], shift), (q[cut:], e[cut:], shift)]
            continue
        q, e, inverse = _qd_step(q, e, 0.0)
        more = 0.0 if inverse.min() <= 0 else 1 / (1 / inverse).sum()
        shifted = _qd_step(q, e, more)
        if shifted[2].min() >= 0:  # rounding can make the shift a little too great
            q, e, shift = *shifted[:2], shift + more
        blocks.append((q, e, shift))
    return np.sqrt(np.sort(found)[::-1])


def _qd_step(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One step of the algorithm: the new q and e, and the d that it passes."""
    new_q, new_e, passed = [], [], [q[0] - shift]
    for above, following in zip(e.tolist(), q[1:].tolist(), strict=True):
        total = passed[-1] + above
        part = following / total if total else 0.0
        new_q.append(total)
        new_e.append(above * part)
        passed.append((passed[-1] * part if total else following) - shift)
    return np.array([*new_q, passed[-1]]), np.array(new_e), np.array(passed)


def bidiagonal_vectors(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Right singular vectors of an upper bidiagonal matrix for given ``values``, one a row.

    B'B less the squared value is factored from the top and from the bottom; the
    two meet where the least is left over, and the vector follows by products
    from there.  Vectors of nearly equal values are made orthogonal.
    """
    size, product, tiny = len(diagonal), diagonal[:-1] * above, np.finfo(float).tiny
    vectors = np.zeros((len(values), size))
    for k, value in enumerate(values):
        square = value ** 2
        down, up = np.full(size, -square), np.full(size, diagonal[-1:] ** 2 - square)
        lower, upper = np.zeros(size - 1), np.zeros(size - 1)
        for i in range(size - 1):
            pivot = diagonal[i] ** 2 + down[i] or tiny
            lower[i], down[i + 1] = product[i] / pivot, above[i] ** 2 * (down[i] / pivot) - square
        for i in range(size - 2, -1, -1):
            pivot = above[i] ** 2 + up[i + 1] or tiny
            upper[i], up[i] = product[i] / pivot, diagonal[i] ** 2 * (up[i + 1] / pivot) - square
        near = vectors[:k][np.abs(values[:k] - value) <= 1e-3 * value]
        free = np.clip(1 - (near ** 2).sum(axis=0), 0, 1)
        meet = int(np.argmax(free / (np.abs(down + up + square) + _EPS * square)))
        vector = vectors[k]
        vector[meet] = 1
        for i in range(meet - 1, -1, -1):
            vector[i] = -lower[i] * vector[i + 1]
        for i in range(meet, size - 1):
            vector[i + 1] = -upper[i] * vector[i]
        for _ in range(2):
            vector -= near.T @ (near @ vector)
            vector /= np.linalg.norm(vector)
    return vectors


def whiten(vectors: DataFrame, model: Whitening, column: str = "embedding", key: str = "vec_id") -> DataFrame:
    """The coordinates of every vector along the directions of ``model``, each scaled to variance 1.

    Returns a row for each vector and direction: ``key``, component (from 1),
    n, deviation (the squared distance from the mean, times n squared, as a whole
    number; null beyond 64 bits), whitened, and explained (the direction's share of
    all variance).  Vectors that :func:`fit` leaves out have no rows, repeated rows
    have their own.
    """
    scaled = model.directions.T / np.sqrt(model.variances)
    explained, k = model.variances / (model.total or 1.0), len(model.variances)
    id_type = vectors.schema[key].dataType.simpleString()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, values in matrices(batches, column, model.width):
            away = centred(values, model.n, model.sums)
            rows = len(values)
            yield pa.RecordBatch.from_arrays(
                [table[key].combine_chunks().take(pa.array(np.repeat(np.arange(rows), k))),
                 pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)), pa.array(np.full(rows * k, model.n)),
                 _squares(away).take(pa.array(np.repeat(np.arange(rows), k))),
                 pa.array((away / model.n @ scaled).ravel()), pa.array(np.tile(explained, rows))],
                [key, "component", "n", "deviation", "whitened", "explained"])

    return vectors.select(key, column).mapInArrow(
        project, f"`{key}` {id_type}, component int, n long, deviation long, whitened double, explained double")


def _squares(rows: np.ndarray) -> pa.Array:
    """The exact sum of squares of each row, null beyond 64 bits."""
    if rows.size and float(np.abs(rows).max()) ** 2 * rows.shape[1] < 2.0 ** 62:
        return pa.array((rows ** 2).sum(axis=1))
    sums = [sum(x * x for x in row) for row in rows.tolist()]
    return pa.array([s if s < 1 << 63 else None for s in sums], pa.int64())


def identity_error(vectors: DataFrame, model: Whitening, column: str = "embedding") -> float:
    """The largest entry of the whitened vectors' covariance less the identity, measured on all vectors; 0 without directions."""
    scaled = model.directions.T / np.sqrt(model.variances)
    k = len(model.variances)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k + 1))
        for _, values in matrices(batches, column, model.width):
            rows = np.column_stack([centred(values, model.n, model.sums) / model.n @ scaled, np.ones(len(values))])
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "total"])

    cells = vectors.select(column).mapInArrow(multiply, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).orderBy("cell")
    sums = np.array([r.total for r in cells.collect()]).reshape(k + 1, k + 1) / max(model.n, 1)
    covariance = sums[:k, :k] - np.outer(sums[k, :k], sums[k, :k])
    return float(np.abs(covariance - np.eye(k)).max(initial=0.0))
