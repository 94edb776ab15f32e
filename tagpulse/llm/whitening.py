"""Whitening embeddings by an incremental eigendecomposition of their covariance.

Each partition keeps the spectrum of the vectors it has read and adds every further one as a
centred rank-one update: the new eigenvalues are the roots of a secular equation, after
setting aside (deflating) the eigenpairs that the update doesn't change. Spectra of
partitions are combined by as many rank-one updates as one of them has eigenpairs. The
combined eigenvectors are the basis of a Rayleigh-Ritz step over all vectors, which brings
the result to double precision.

Vectors hold whole numbers, so sums, means and deviations are exact in any order.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.text import written

COMPONENTS = 16
#: Tasks that combine the partitions' results before a last one combines theirs.
COMBINERS = 32
#: Eigenvalues below this share of the total variance count as none.
NO_VARIANCE = 1e-13
_EPS = np.finfo(float).eps


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``poles[j] - root[i]`` for all roots x of ``1 + sum(weights / (poles - x))``.

    Poles ascend and differ, weights are positive: one root follows each pole. It's kept as a
    distance from the nearer pole, which stays exact where the two nearly meet.
    """
    m, total = len(poles), weights.sum()
    upper = np.append(poles[1:], poles[-1] + total)
    middle = (poles + upper) / 2
    left = 1 + (weights / (poles - middle[:, None])).sum(1) >= 0
    left[-1] = True
    base = np.where(left, poles, upper)
    gaps, next_gap = poles - base[:, None], upper - base
    low, high = np.where(left, 0.0, middle - upper), np.where(left, middle - poles, 0.0)
    high[-1] = total
    x, own, ones, before = (low + high) / 2, np.arange(m), np.ones(m), np.tri(m)
    for _ in range(100):
        to_pole = gaps - x[:, None]
        terms = weights / to_pole
        value, slopes = 1 + terms @ ones, terms / to_pole
        done = np.abs(value) <= 8 * _EPS * (1 + np.abs(terms) @ ones)
        if done.all():
            break
        falls = (slopes * before) @ ones
        rises = slopes @ ones - falls
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        # The next guess is the root of a curve with the two nearest poles, else the middle.
        a, b = to_pole[own, own], next_gap - x
        c = value - a * falls - b * rises
        p, q = (a + b) * value - a * b * (falls + rises), a * b * value
        root = np.sqrt(np.maximum(p * p - 4 * q * c, 0))
        with np.errstate(all="ignore"):
            guess = x + np.where(p <= 0, (p - root) / (2 * c), 2 * q / (p + root))
        guess = np.where((guess > low) & (guess < high), guess, (low + high) / 2)
        x = np.where(done, x, guess)
    return gaps - x[:, None]


class Spectrum:
    """Count, sum and the eigenpairs of the scatter (covariance times count) of some vectors."""

    def __init__(self, length: int):
        self.n, self.total = 0, np.zeros(length, np.int64)
        self.values, self.vectors = np.zeros(0), np.zeros((length, 0))

    def add(self, vector: np.ndarray) -> None:
        if self.n:
            self.update((vector - self.total / self.n) * np.sqrt(self.n / (self.n + 1)))
        self.n, self.total = self.n + 1, self.total + vector

    def absorb(self, other: Spectrum) -> None:
        if self.n and other.n:
            self.update((other.total / other.n - self.total / self.n) * np.sqrt(self.n * other.n / (self.n + other.n)))
        for value, vector in zip(other.values, other.vectors.T):
            self.update(vector * np.sqrt(value))
        self.n, self.total = self.n + other.n, self.total + other.total

    def update(self, step: np.ndarray) -> None:
        """Adds the product of ``step`` with itself to the scatter."""
        size = np.sqrt(step @ step)
        if not size:
            return
        z = self.vectors.T @ step
        if len(z) < len(step):
            # What the eigenvectors don't span becomes one more, with eigenvalue 0.
            rest = step - self.vectors @ z
            rest -= self.vectors @ (self.vectors.T @ rest)
            length = np.sqrt(rest @ rest)
            if length > 1e-10 * size:
                self.values, self.vectors = np.insert(self.values, 0, 0.0), np.column_stack([rest / length, self.vectors])
                z = np.insert(z, 0, length)
        least = 8 * _EPS * max(self.values[-1], size * size)
        live = self._deflate(z, np.flatnonzero(np.abs(z) * size > least), least)
        if not len(live):
            return
        poles = self.values[live]
        distance = secular_roots(poles, z[live] ** 2)
        # The update that has exactly these roots gives orthogonal eigenvectors.
        between = poles - poles[:, None]
        np.fill_diagonal(between, -1.0)
        exact = np.sqrt(np.abs(np.prod(distance / between.T, axis=0)))
        turned = np.copysign(exact, z[live])[:, None] / distance.T
        turned /= np.sqrt((turned**2).sum(0))
        self.vectors[:, live] = self.vectors[:, live] @ turned
        self.values[live] = np.maximum(poles - np.diag(distance), 0)
        order = np.argsort(self.values, kind="stable")
        self.values, self.vectors = self.values[order], self.vectors[:, order]

    def _deflate(self, z: np.ndarray, live: np.ndarray, least: float) -> np.ndarray:
        """Of eigenpairs with almost equal values, turns all but one away from the update."""
        a, b = z[live[:-1]], z[live[1:]]
        if not (np.diff(self.values[live]) * np.abs(a * b) <= least * (a * a + b * b)).any():
            return live
        kept = [live[0]]
        for i in live[1:]:
            j = kept[-1]
            size = np.hypot(z[i], z[j])
            c, s = z[i] / size, z[j] / size
            if abs((self.values[i] - self.values[j]) * c * s) > least:
                kept.append(i)
                continue
            z[i], z[j] = size, 0.0
            low, high = self.vectors[:, j].copy(), self.vectors[:, i].copy()
            self.vectors[:, i], self.vectors[:, j] = s * low + c * high, c * low - s * high
            low, high = self.values[j], self.values[i]
            self.values[j], self.values[i] = low * c * c + high * s * s, low * s * s + high * c * c
            kept[-1] = i
        return np.array(kept)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), np.int64).reshape(len(column), -1)


def _summarise(vectors: DataFrame, make: Callable[[Iterator[np.ndarray]], object], merge: Callable[[object, object], object]):
    """``make`` over the matrices of each partition, ``merge``d in two steps."""

    def each(batches):
        state = make(_matrix(batch.column("vector")) for batch in batches if len(batch))
        yield pa.RecordBatch.from_pydict({"state": [pickle.dumps(state)]})

    def together(batches):
        state = None
        for batch in batches:
            for more in batch.column("state").to_pylist():
                more = pickle.loads(more)
                state = more if state is None else merge(state, more)
        if state is not None:
            yield pa.RecordBatch.from_pydict({"state": [pickle.dumps(state)]})

    parts = vectors.select("vector").mapInArrow(each, "state BINARY").repartition(COMBINERS)
    whole = parts.mapInArrow(together, "state BINARY").coalesce(1).mapInArrow(together, "state BINARY").first()
    return pickle.loads(whole["state"]) if whole else None


def _gram(project: Callable[[np.ndarray], np.ndarray]):
    """Sums over projected vectors, of themselves and of their products with each other."""

    def make(matrices):
        sums, products = 0.0, 0.0
        for matrix in matrices:
            for block in np.array_split(matrix, -(-len(matrix) // 4096)):
                projected = project(block)
                sums, products = sums + projected.sum(0), products + projected.T @ projected
        return sums, products

    return make, lambda a, b: (a[0] + b[0], a[1] + b[1])


def whiten(rows: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Projects vectors on the principal components of all, each scaled to variance 1.

    ``rows`` has ``id`` and ``vector``, an array of whole numbers; other columns are ignored.
    Returns for each row and component (from 1, by falling variance) id, component, n (the
    number of different vectors, over which means and covariance are taken), deviation (the
    sum of squares of n times the vector less the sum of all, null beyond a long), whitened,
    explained (the component's share of the variance) and identity_error (how far the
    covariance of whitened vectors is from the identity, at most, anywhere).

    Vectors that are null, empty or hold null, and those of another length than most, are left
    out. So are components without variance: no rows are returned for a table with fewer
    than two different vectors.
    """
    schema = f"id {rows.schema['id'].dataType.simpleString()}, component INT, n BIGINT, deviation BIGINT, whitened DOUBLE, explained DOUBLE, identity_error DOUBLE"
    rows = rows.select("id", "vector").where(F.coalesce((F.size("vector") > 0) & ~F.exists("vector", lambda x: x.isNull()), F.lit(False)))
    common = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    nothing = rows.sparkSession.createDataFrame([], schema)
    if common is None:
        return nothing
    length = common["length"]
    rows = rows.where(F.size("vector") == length)
    fit = written(rows.select("vector").distinct(), "whitening-fit")
    origin = np.array(fit.first()["vector"], np.int64)

    def spectrum(matrices):
        found = Spectrum(length)
        for matrix in matrices:
            for vector in matrix - origin:
                found.add(vector)
        return found

    def absorb(a, b):
        a.absorb(b)
        return a

    found = _summarise(fit, spectrum, absorb)
    n, total = found.n, found.total
    basis = np.linalg.qr(found.vectors)[0]

    def centred(matrix):
        return matrix - origin - total / n

    _, products = _summarise(fit, *_gram(lambda matrix: centred(matrix) @ basis))
    variances, turn = np.linalg.eigh(products / n) if basis.size else (np.zeros(0), np.zeros((0, 0)))
    top = [i for i in np.argsort(-variances)[:components] if variances[i] > NO_VARIANCE * variances.sum()]
    if not top:
        return nothing
    explained = variances[top] / variances.sum()
    scaled = basis @ turn[:, top] / np.sqrt(variances[top])
    sums, products = _summarise(fit, *_gram(lambda matrix: centred(matrix) @ scaled))
    error = float(np.abs(products / n - np.outer(sums, sums) / n**2 - np.eye(len(top))).max())

    def project(batches):
        for batch in batches:
            matrix = _matrix(batch.column("vector")) - origin
            largest = n * int(np.abs(matrix).max(initial=0)) + int(np.abs(total).max())
            exact = (matrix if largest**2 * length < 2**63 else matrix.astype(object)) * n - total
            deviation = [d if d < 2**63 else None for d in (exact**2).sum(1).tolist()]
            k, size = len(top), len(batch)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(np.repeat(np.arange(size), k))),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), size)),
                    pa.array(np.full(size * k, n, np.int64)),
                    pa.array(deviation, pa.int64()).take(pa.array(np.repeat(np.arange(size), k))),
                    pa.array((exact.astype(float) / n @ scaled).ravel()),
                    pa.array(np.tile(explained, size)),
                    pa.array(np.full(size * k, error)),
                ],
                ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(project, schema)
