"""Whitens embeddings: rotates and scales them so that their components are uncorrelated with variance 1.

The covariance matrix is never formed. Every task reduces its centred rows, block by block, to a
triangular factor R; factors are combined in the same way until one is left. Householder
reflections make R bidiagonal, qd transformations with shifts (dqds) find its singular values to
full relative accuracy, and twisted factorisations give the direction for each value. R has as
many rows and columns as a vector has entries, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Triangular factors that one task combines.
FACTORS_TOGETHER = 16
# An off-diagonal of this relative size no longer changes a value in double precision.
TINY = 1e-17
# Components with less than this share of the largest variance are rounding errors.
LEAST_VARIANCE = 1e-14


def fixed_point(
    vectors: DataFrame, scale: int, offset: int = 0, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """vec_id and x, the vector as whole numbers floor(scale * entry) + offset, whose sums are exact.

    Vectors that are null or hold an entry that is null, NaN, infinite or over 2^40 / scale are left out.
    """
    scaled = F.transform(vectors[vector_col], lambda c: c.cast("double") * scale)
    usable = F.forall(scaled, lambda c: F.coalesce(F.abs(c) < float(1 << 40), F.lit(False)))
    whole = F.transform(scaled, lambda c: F.floor(c).cast("bigint") + offset)
    return vectors.where(usable).select(vectors[id_col].alias("vec_id"), whole.alias("x"))


# ------------------------------------------------------------ one small matrix


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and right factor P of the upper bidiagonal matrix U' R P."""
    a, size = r.copy(), len(r)
    right = np.eye(size)

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(v)
        return v / length if length else v

    for k in range(size - 1):
        v = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        v = reflector(a[k, k + 1 :])
        a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
        right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _qd_sweep(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]] | None:
    """One shifted qd transformation, with its running differences; None if the shift was too large."""
    new_q, new_e, d = [], [], q[0] - shift
    seen = [d]
    for k, off in enumerate(e):
        if d < 0:
            return None
        new_q.append(d + off)
        ratio = q[k + 1] / new_q[-1]
        new_e.append(off * ratio)
        d = d * ratio - shift
        seen.append(d)
    return None if d < 0 else (new_q + [d], new_e, seen)


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of the singular values of an upper bidiagonal matrix, largest first, by dqds."""
    top = max(np.abs(diagonal).max(initial=0), np.abs(above).max(initial=0)) or 1.0
    # A zero on the diagonal becomes a number far below the precision of the rest.
    q = np.maximum(np.square(diagonal / top), 1e-200).tolist()
    blocks, found = [(q, np.square(above / top).tolist(), 0.0)], []
    while blocks:
        q, e, done = blocks.pop()
        while len(q) > 1:
            cut = next((k for k in range(len(e) - 1, -1, -1) if e[k] <= TINY * (done + min(q[k], q[k + 1]))), None)
            if cut is not None:
                blocks.append((q[: cut + 1], e[:cut], done))
                q, e = q[cut + 1 :], e[cut + 1 :]
                continue
            if q[0] < q[-1]:  # small values converge at the end
                q, e = q[::-1], e[::-1]
            q, e, seen = _qd_sweep(q, e, 0.0)
            # What is left of the smallest value lies between these two bounds.
            high = min(seen)
            low = 1 / sum(1 / max(d, 1e-290) for d in seen)
            shift = low + 0.75 * (high - low)
            while (swept := _qd_sweep(q, e, shift)) is None:
                shift = (shift + low) / 2 if shift > 1.01 * low else shift / 2
            q, e, _ = swept
            done += shift
        found.append(q[0] + done)
    return np.array(sorted(found, reverse=True)) * top**2


def directions(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors (columns) of B'B for the given squared singular values of B.

    Each comes from a twisted factorisation, joined where its last pivot is smallest.
    """
    size, shape = len(diagonal), (len(diagonal), len(values))
    d = np.maximum(np.square(diagonal), 1e-290)
    step = diagonal * np.append(above, 0) / d  # the unit lower factor of B'B
    safe = lambda x: np.where(np.abs(x) < 1e-290, 1e-290, x)
    down, up = np.empty(shape), np.empty(shape)
    left, right = np.zeros(shape), np.zeros(shape)
    down[0] = -values
    for i in range(size - 1):
        left[i] = d[i] * step[i] / safe(d[i] + down[i])
        down[i + 1] = left[i] * step[i] * down[i] - values
    up[-1] = d[-1] - values
    for i in range(size - 2, -1, -1):
        ratio = d[i] / safe(d[i] * step[i] ** 2 + up[i + 1])
        right[i] = step[i] * ratio
        up[i] = up[i + 1] * ratio - values
    twist = np.argmin(np.abs(down + up + values), axis=0)
    z = np.zeros(shape)
    z[twist, np.arange(len(values))] = 1
    for i in range(size - 2, -1, -1):
        z[i] = np.where(i < twist, -left[i] * z[i + 1], z[i])
    for i in range(size - 1):
        z[i + 1] = np.where(i >= twist, -right[i] * z[i], z[i + 1])
    return _separated(z / np.linalg.norm(z, axis=0), diagonal, above, values)


def _separated(z: np.ndarray, diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The vectors, with those of (nearly) equal values made orthogonal."""
    b = np.diag(diagonal) + np.diag(above, 1)
    start = np.random.default_rng(1)
    for j, value in enumerate(values):
        near = z[:, :j][:, np.abs(values[:j] - value) <= 1e-6 * value]
        if not near.shape[1]:
            continue
        v = z[:, j] - near @ (near.T @ z[:, j])
        if np.linalg.norm(v) < 0.5:  # the same direction came out again: look for another one
            v = start.standard_normal(len(v))
            for _ in range(4):
                v -= near @ (near.T @ v)
                v = np.linalg.solve(b.T @ b - value * (1 + 1e-13) * np.eye(len(v)), v / np.linalg.norm(v))
            v -= near @ (near.T @ v)
        v /= np.linalg.norm(v)
        v -= near @ (near.T @ v)
        z[:, j] = v / np.linalg.norm(v)
    return z


# ------------------------------------------------------------ passes over the vectors


@dataclass
class Whitening:
    """What whitens a vector: sums over the ``n`` fitted ones, and a direction for each component."""

    n: int
    sums: list[int]
    variances: np.ndarray
    total: float
    directions: np.ndarray

    def centred(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """x minus the mean, and the squared length of n times that (-1: too large for a long)."""
        whole, rest = zip(*(divmod(s, self.n) for s in self.sums))
        x, rest = x - np.array(whole), np.array(rest)
        most = self.n * (int(np.abs(x).max(initial=0)) + 1)
        if most * most * len(rest) < 1 << 63:
            deviation = np.square(x * self.n - rest).sum(axis=1)
        else:
            exact = ((x.astype(object) * self.n - rest.astype(object)) ** 2).sum(axis=1)
            deviation = np.array([d if d < 1 << 63 else -1 for d in exact], np.int64)
        return x - rest / self.n, deviation

    def whiten(self, centred: np.ndarray) -> np.ndarray:
        return centred @ self.directions / np.sqrt(self.variances)


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


def _sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """Number and exact sums of the vectors of the most common length (the longest at ties)."""

    def run(batches):
        found = {}
        for batch in batches:
            sizes = np.array([len(x) for x in batch.column(0)])
            for size in set(sizes[sizes > 0].tolist()):
                block = _matrix(batch.column(0).filter(pa.array(sizes == size)))
                n, sums = found.get(size, (0, 0))
                found[size] = n + len(block), sums + block.sum(axis=0)
        rows = [(size, n, sums.tolist()) for size, (n, sums) in found.items()]
        columns = list(zip(*rows)) or [()] * 3
        kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64())]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["size", "n", "sums"])

    parts = vectors.select("x").mapInArrow(run, "size bigint, n bigint, sums array<bigint>")
    each = parts.select("size", "n", F.posexplode("sums").alias("i", "s"))
    sums = each.groupBy("size", "i").agg(F.sum("n").alias("n"), F.sum(F.col("s").cast("decimal(38,0)")).alias("s"))
    best = sums.groupBy("size").agg(F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("i", "s"))).alias("sums"))
    row = best.orderBy(F.desc("n"), F.desc("size")).first()
    return (row.n, [int(s) for _, s in row.sums]) if row else (0, [])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (_matrix(batch.column(0)) for batch in batches if batch.num_rows)


def _task_sums(rows: DataFrame, work: Callable[[Iterator[np.ndarray]], np.ndarray | None]) -> DataFrame:
    """One row ``m`` a task: the matrix that ``work`` makes of its blocks."""

    def run(batches):
        found = work(_blocks(batches))
        if found is not None:
            yield pa.RecordBatch.from_arrays([pa.array([found.ravel()], pa.list_(pa.float64()))], ["m"])

    return rows.mapInArrow(run, "m array<double>")


def _triangular_factor(vectors: DataFrame, mean: Whitening) -> np.ndarray:
    """R of the QR factorisation of all centred vectors, combined over a tree of tasks."""
    size = len(mean.sums)

    def reduce(blocks: Iterator[np.ndarray]) -> np.ndarray | None:
        r = None
        for block in blocks:
            r = np.linalg.qr(block if r is None else np.vstack((r, block)), mode="r")
        return r

    factors = _task_sums(vectors, lambda blocks: reduce(mean.centred(b)[0] for b in blocks))
    tasks = vectors.rdd.getNumPartitions()
    while tasks > 1:
        tasks = -(-tasks // FACTORS_TOGETHER)
        factors = _task_sums(factors.repartition(tasks), lambda blocks: reduce(m.reshape(-1, size) for b in blocks for m in b))
    r = np.zeros((size, size))
    for row in factors.collect():
        found = np.reshape(row.m, (-1, size))
        r[: len(found)] = found
    return r


def fit(vectors: DataFrame, components: int = 32) -> Whitening | None:
    """Learn to whiten from all ``vectors`` (x, whole numbers); None if there are none.

    Components are numbered by falling variance. Directions in which the vectors don't vary are no
    components, so there can be fewer than asked for.
    """
    n, sums = _sums(vectors)
    if not n:
        return None
    mean = Whitening(n, sums, np.empty(0), 0.0, np.empty((len(sums), 0)))
    r = _triangular_factor(vectors.where(F.size("x") == len(sums)).select("x"), mean)
    diagonal, above, right = bidiagonal(r)
    values = squared_singular_values(diagonal, above)
    kept = values[values > LEAST_VARIANCE * values[0]][:components] if r.any() else values[:0]
    found = right @ directions(diagonal, above, kept) if len(kept) else mean.directions
    return Whitening(n, sums, kept / n, float(np.square(r).sum() / n), found)


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """The largest entry of the whitened vectors' covariance minus the identity, over all ``vectors``."""
    size = len(fitted.variances)

    def products(blocks: Iterator[np.ndarray]) -> np.ndarray | None:
        total = None
        for block in blocks:
            white = fitted.whiten(fitted.centred(block)[0])
            # The rows are centred already; a last row keeps what rounding left of their mean.
            part = np.vstack((white.T @ white, white.sum(axis=0)))
            total = part if total is None else total + part
        return total

    sums = _task_sums(vectors, products).select(F.posexplode("m").alias("i", "m")).groupBy("i").agg(F.sum("m").alias("m"))
    flat = np.zeros((size + 1) * size)
    for row in sums.collect():
        flat[row.i] = row.m / fitted.n
    *covariance, mean = flat.reshape(size + 1, size)
    return float(np.abs(np.array(covariance) - np.outer(mean, mean) - np.eye(size)).max())


SCHEMA = (
    "vec_id {}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
)


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """The leading whitened components of every vector, fitted on all of them.

    ``vectors`` has vec_id and x, whole numbers (see ``fixed_point``). Returns a row for each
    vector and component, numbered from 1 by falling variance: n, the number of vectors; deviation, the squared
    length of n * x minus the sum of all x (null if a long can't hold it); whitened, the component's value;
    explained, its share of the total variance; and identity_error, how far the whitened
    covariance is from the identity. Vectors of another length than the most common one, empty
    ones and directions without variance give no rows.
    """
    schema = SCHEMA.format(vectors.schema["vec_id"].dataType.simpleString())
    fitted = fit(vectors, components)
    if fitted is None or not len(fitted.variances):
        return vectors.sparkSession.createDataFrame([], schema)
    vectors = vectors.where(F.size("x") == len(fitted.sums))
    error = identity_error(vectors.select("x"), fitted)
    size = len(fitted.variances)

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            centred, deviation = fitted.centred(_matrix(batch.column(1)))
            rows = len(deviation) * size
            deviation = np.repeat(deviation, size)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(np.repeat(np.arange(len(centred)), size))),
                    pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(centred))),
                    pa.array(np.full(rows, fitted.n)),
                    pa.array(deviation, mask=deviation < 0),
                    pa.array(fitted.whiten(centred).ravel()),
                    pa.array(np.tile(fitted.variances / fitted.total, len(centred))),
                    pa.array(np.full(rows, error)),
                ],
                [c.split()[0] for c in schema.split(", ")],
            )

    return vectors.select("vec_id", "x").mapInArrow(run, schema)
