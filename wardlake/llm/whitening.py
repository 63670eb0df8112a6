"""Whitening of embeddings from the singular values of their centred rows.

No covariance matrix is formed, which would square the rounding errors. Blocks of
centred rows are reduced by QR factorisation to one small triangle R, block by block and
then triangle by triangle. R has the singular values and directions of the whole table.
Householder reflections bring it to bidiagonal form, the dqds algorithm (Fernando and
Parlett, 1994) finds the largest singular value to high relative accuracy, and a twisted
factorisation gives its direction. R is then turned so that the direction drops out, and
the next one is found in what is left; so directions are orthogonal even where singular
values are equal.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.sources.scratch import reliable_checkpoint

STEPS_PER_UNIT = 256
COMPONENTS = 4
_TRIANGLES_PER_TASK = 64
_EPS = np.finfo(float).eps


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """(diagonal, superdiagonal, reflectors): the reflectors act on the right-hand side."""
    size = matrix.shape[1]
    a = np.zeros((max(matrix.shape), size))  # a matrix with fewer rows than columns ends in rows of zeros
    a[:len(matrix)] = matrix
    right = []
    for k in range(size):
        u = _reflector(a[k:, k])
        a[k:, k:] -= np.outer(2 * u, u @ a[k:, k:])
        if k < size - 2:
            v = _reflector(a[k, k + 1:])
            a[k:, k + 1:] -= np.outer(a[k:, k + 1:] @ v, 2 * v)
            right.append(v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _reflector(x: np.ndarray) -> np.ndarray:
    """Unit vector u for which (I - 2uu') x is a multiple of the first axis; 0 where x is 0."""
    u = x.copy()
    u[0] += math.copysign(np.linalg.norm(x), x[0])
    length = np.linalg.norm(u)
    return u / length if length else u


def _dqds(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]] | None:
    """One differential qd step with a shift, and its d values; None where the shift was too large."""
    new_q, new_e, ds = [], [], []
    d = q[0] - shift
    for k in range(len(e)):
        ds.append(d)
        above = d + e[k]
        if d < 0 or above <= 0:
            return None
        ratio = q[k + 1] / above
        new_q.append(above)
        new_e.append(e[k] * ratio)
        d = d * ratio - shift
    if d < 0:
        return None
    return [*new_q, d], new_e, [*ds, d]


def singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """All singular values of an upper bidiagonal matrix, largest first.

    A step without shift bounds the smallest value from below, since the reciprocals of
    its d values add up to the trace of the inverse; that bound is the next shift. A
    value splits off once the entry beside it no longer matters.
    """
    found = []
    waiting = [((diagonal ** 2).tolist(), (above ** 2).tolist(), 0.0)]
    while waiting:
        q, e, taken = waiting.pop()
        while q:
            small = [k for k in range(len(e)) if e[k] <= _EPS ** 2 * (taken + min(q[k], q[k + 1]))]
            if small:
                k = small[-1]
                waiting.append((q[:k + 1], e[:k], taken))
                q, e = q[k + 1:], e[k + 1:]
            if len(q) == 1:
                found.append(taken + q[0])
                break
            q, e, ds = _dqds(q, e, 0.0)
            shift = 1 / sum(1 / d for d in ds) if min(ds) > 0 else 0.0
            while shift > _EPS * taken and (step := _dqds(q, e, shift)) is None:
                shift /= 2
            if shift > _EPS * taken:
                q, e, _ = step
                taken += shift
    return np.sqrt(np.sort(found)[::-1])


def twisted_vector(diagonal: np.ndarray, above: np.ndarray, value: float) -> np.ndarray:
    """Unit right singular vector of an upper bidiagonal matrix for one of its singular values.

    B'B - value² is factorised from the top and from the bottom; the two meet in the row
    where the remainder is smallest, and from there the vector follows in both directions.
    """
    size = len(diagonal)
    off = diagonal[:-1] * above
    main = diagonal ** 2 + np.concatenate([[0], above ** 2]) - value ** 2
    tiny = _EPS * max(value ** 2, np.finfo(float).tiny) * _EPS
    down, up = main.copy(), main.copy()
    for k in range(size - 1):
        down[k] = down[k] or tiny
        down[k + 1] -= off[k] ** 2 / down[k]
    for k in range(size - 1, 0, -1):
        up[k] = up[k] or tiny
        up[k - 1] -= off[k - 1] ** 2 / up[k]
    twist = int(np.argmin(np.abs(down + up - main)))
    vector = np.zeros(size)
    vector[twist] = 1
    for k in range(twist - 1, -1, -1):
        vector[k] = -off[k] * vector[k + 1] / down[k]
    for k in range(twist + 1, size):
        vector[k] = -off[k - 1] * vector[k - 1] / up[k]
    return vector / np.linalg.norm(vector)


def leading_directions(triangle: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest singular values of a matrix and their directions, one per row.

    Values that are 0 but for rounding are left out.
    """
    rest, basis = triangle, np.eye(triangle.shape[1])
    values, directions = [], []
    while len(values) < count and rest.shape[1]:
        diagonal, above, right = bidiagonalise(rest)
        value = singular_values(diagonal, above)[0]
        if value <= _EPS * len(triangle) * (values[0] if values else 0):
            break
        vector = twisted_vector(diagonal, above, value)
        for k in range(len(right) - 1, -1, -1):
            vector[k + 1:] -= 2 * right[k] * (right[k] @ vector[k + 1:])
        values.append(value)
        directions.append(basis @ vector)
        # Turn the direction into the first axis and go on without it.
        turn = _reflector(vector)
        rest = np.linalg.qr((rest - np.outer(rest @ turn, 2 * turn))[:, 1:], mode="r")
        basis = (basis - np.outer(basis @ turn, 2 * turn))[:, 1:]
    return np.array(values), np.array(directions).reshape(-1, triangle.shape[1])


@dataclass(frozen=True)
class Whitening:
    """What ``whiten`` needs, in whole steps of the embeddings' entries.

    ``rows`` vectors with the sums ``sums`` were fitted; ``variances`` belong to the unit
    vectors in ``directions``, and ``total_variance`` to all dimensions. ``identity_error`` is
    the largest deviation of the fitted rows' covariance from the identity once whitened.
    """
    rows: int
    sums: tuple[int, ...]
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([total / max(self.rows, 1) for total in self.sums])


def whole_steps(vector: str | Column, steps: int = STEPS_PER_UNIT) -> Column:
    """A vector's entries as whole numbers of 1/``steps``, rounded down; NULL where an entry is
    NULL or not finite. Entries beyond the range of a long stop at its ends."""
    entries = (F.col(vector) if isinstance(vector, str) else vector).cast("array<double>")
    usable = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(math.inf)))
    return F.when(usable, F.transform(entries, lambda c: F.floor(c * steps)))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Whole-number vectors as rows of a matrix; shorter ones end in zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    matrix = np.zeros((len(column), width), dtype=np.int64)
    matrix[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return matrix


def _exact_sums(fitted: DataFrame, width: int) -> tuple[int, tuple[int, ...]]:
    """Number of vectors and the sum of each dimension."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(0), width)
            # Halves are added apart, so that no sum of a batch overflows.
            high, low = (x >> 32).sum(axis=0).tolist(), (x & 0xFFFFFFFF).sum(axis=0).tolist()
            yield pa.RecordBatch.from_pydict({"at": pa.array(range(width), pa.int32()), "high": high, "low": low,
                                              "n": [len(x)] * width})
    totals = fitted.mapInArrow(add, "at int, high long, low long, n long").groupBy("at").agg(
        F.sum(F.col("high").cast("decimal(38,0)")), F.sum(F.col("low").cast("decimal(38,0)")), F.sum("n")).collect()
    by_place = {r[0]: r for r in totals}
    sums = tuple((int(by_place[k][1]) << 32) + int(by_place[k][2]) if k in by_place else 0 for k in range(width))
    return (by_place[0][3] if by_place else 0), sums


def _triangle(fitted: DataFrame, mean: np.ndarray) -> np.ndarray:
    """R of the QR factorisation of all centred rows."""
    width = len(mean)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, width))
        for batch in batches:
            r = np.linalg.qr(np.concatenate([r, _matrix(batch.column(0), width) - mean]), mode="r")
        if len(r):
            yield pa.RecordBatch.from_pydict({"r": [r.ravel()]})

    def merge(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        rows = np.concatenate([np.asarray(r.values).reshape(-1, width) for r in table["r"]])
        return pa.table({"r": [np.linalg.qr(rows, mode="r").ravel()], "part": [key[0].as_py()]})

    parts = reliable_checkpoint(fitted.mapInArrow(reduce, "r array<double>").select(
        "r", F.spark_partition_id().alias("part")))
    while parts.count() > 1:
        grouped = parts.select("r", F.floor(F.col("part") / _TRIANGLES_PER_TASK).alias("group")).groupBy("group")
        parts = reliable_checkpoint(grouped.applyInArrow(merge, "r array<double>, part long"))
    return np.array(parts.first().r).reshape(-1, width)


def _scores(x: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    return (x - mean) @ scale


def _identity_error(fitted: DataFrame, rows: int, mean: np.ndarray, scale: np.ndarray) -> float:
    """Largest absolute entry of the whitened rows' covariance minus the identity, measured on all rows."""
    width, count = scale.shape

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            y = _scores(_matrix(batch.column(0), width), mean, scale)
            yield pa.RecordBatch.from_pydict({"at": pa.array(range(count * count), pa.int32()), "v": (y.T @ y).ravel()})
    found = fitted.mapInArrow(products, "at int, v double").groupBy("at").agg(F.sum("v")).collect()
    covariance = np.zeros(count * count)
    for at, total in found:
        covariance[at] = total / rows
    return float(np.abs(covariance.reshape(count, count) - np.eye(count)).max(initial=0))


def fit_whitening(vectors: DataFrame, vector_col: str = "steps", components: int = COMPONENTS) -> Whitening:
    """Finds the directions in which the distinct vectors of a table vary most.

    ``vector_col`` holds whole numbers, as ``whole_steps`` makes them; NULL vectors are left
    out. Each distinct vector counts once, however often it occurs. Vectors shorter than
    the longest count as ending in zeros. Fewer directions than ``components`` come out
    where the vectors vary in fewer; none for an empty table or equal vectors.
    """
    fitted = vectors.select(F.col(vector_col).alias("x")).filter("x is not null")
    width = fitted.agg(F.max(F.size("x"))).first()[0] or 0
    short = F.col("x")
    padded = F.concat(short, F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size(short)))
    fitted = reliable_checkpoint(fitted.select(padded.alias("x")).distinct())
    rows, sums = _exact_sums(fitted, width) if width else (0, ())
    model = Whitening(rows, sums, np.zeros((0, width)), np.zeros(0), 0.0, 0.0)
    if rows < 2:
        return model
    triangle = _triangle(fitted, model.mean)
    values, directions = leading_directions(triangle, components)
    variances = values ** 2 / rows
    scale = directions.T / np.sqrt(variances)
    return Whitening(rows, sums, directions, variances, float((triangle ** 2).sum() / rows),
                     _identity_error(fitted, rows, model.mean, scale))


def whiten(df: DataFrame, model: Whitening, vector_col: str = "steps", out: str = "whitened") -> DataFrame:
    """Adds the struct ``out`` with ``scores``, one per direction, and ``deviation``.

    The fitted rows' scores have mean 0, variance 1 and no correlation. ``deviation`` is the
    squared distance from the mean, times the square of the number of fitted rows, which
    keeps it a whole number. Both are NULL for a NULL vector.
    """
    sums = np.array(model.sums, dtype=object)
    rows, mean = model.rows, model.mean
    scale = model.directions.T / np.sqrt(model.variances)
    safe = math.isqrt((1 << 62) // max(len(sums), 1))
    largest_sum = max(map(abs, model.sums), default=0)

    def apply(column: pa.Array) -> pa.Array:
        full = column.is_valid()
        x = _matrix(column.filter(full), len(sums))
        fits = rows * int(np.abs(x).max(initial=0)) + largest_sum < safe
        apart = rows * (x if fits else x.astype(object)) - (sums.astype(np.int64) if fits else sums)
        deviation = iter((apart ** 2).sum(axis=1).tolist())
        scores = iter(_scores(x, mean, scale).tolist())
        return pa.array([{"scores": next(scores), "deviation": str(next(deviation))} if known else None
                         for known in full.to_pylist()],
                        pa.struct([("scores", pa.list_(pa.float64())), ("deviation", pa.string())]))
    apply.__annotations__ = {"column": pa.Array, "return": pa.Array}
    found = F.arrow_udf(apply, "scores array<double>, deviation string")(vector_col)
    return df.withColumn(out, found).withColumn(out, F.struct(
        F.col(f"{out}.scores").alias("scores"), F.col(f"{out}.deviation").try_cast("decimal(38,0)").alias("deviation")))
