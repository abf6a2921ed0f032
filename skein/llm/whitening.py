"""Whitening of embeddings: uncorrelated components of unit variance, largest variance first.

The covariance of all vectors is decomposed while they are read.  Each partition keeps
a ``Spectrum``: how many vectors it has seen, their mean, and the eigenvalues and
eigenvectors of their scatter.  A vector, taken from the mean, changes the scatter by a
matrix of rank one.  The new eigenvalues are the roots of a secular equation, one
between any two old ones, and the eigenvectors follow from them.  Directions that the
vector doesn't touch, and all but one of those with equal eigenvalues, stay as they
are (deflation).  Since an update costs far more than reading a vector, a block of
vectors is first turned into a triangle of as many rows as there are dimensions, which
has the same scatter; each of these rows is an update.

Two spectra are combined in the same way: each eigenvector of one, scaled by its
eigenvalue, is an update of rank one to the other, and so is the distance between
their means.  Partitions are combined in a tree, so no task reads more than ``FAN``
spectra.

Rounding adds up over many updates.  So a last pass projects all vectors on the basis
found and decomposes their covariance there (Rayleigh-Ritz), which is then almost
diagonal.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.storage import scratch_folder

#: How many partial results one task combines.
FAN = 8
#: Vectors that are reduced to as many updates as they have dimensions.
BLOCK = 1024
#: Components with a smaller share of the variance are rounding errors.
FLAT = 1e-12


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``1 / (poles - x)``, a column for each root x of ``1 + sum(weights / (poles - x)) = 0``, and the roots.

    ``poles`` rise strictly and ``weights`` are positive.  Each root lies between its
    pole and the next.  A step replaces the terms on either side by one with the same
    value and slope whose pole is the nearest, and solves the quadratic equation left.
    """
    gaps = np.append(np.diff(poles), weights.sum() * (1 + 1e-12))
    apart = poles[:, None] - poles
    least = gaps * 1e-15
    x = gaps / 2
    for _ in range(30):
        near = 1 / (apart - x)  # negative up to the root's own pole, positive beyond
        size = np.abs(near)
        total = weights @ near
        slopes, signed = weights @ (near * near), weights @ (near * size)
        low, high = (slopes - signed) / 2, (slopes + signed) / 2
        right = gaps - x
        a = 1 + total + low * x - high * right
        low, high = low * x * x, high * right * right
        b = a * gaps + low + high
        root = np.sqrt(np.maximum(b * b - 4 * a * low * gaps, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            new = np.where(b > 0, 2 * low * gaps / (b + root), (b - root) / (2 * a))
        new = np.minimum(np.maximum(new, least), gaps - least)
        done = (np.abs(new - x) <= 1e-7 * gaps).all()  # a step squares the error
        x = new
        if done:
            break
    return 1 / (apart - x), poles + x


class Spectrum(NamedTuple):
    """Vectors seen: their number and mean, and the eigenvalues (rising) and eigenvectors (columns) of their scatter."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray


def empty_spectrum(dimensions: int) -> Spectrum:
    return Spectrum(0, np.zeros(dimensions), np.zeros(dimensions), np.eye(dimensions))


def rank_one_update(values: np.ndarray, vectors: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eigenvalues and eigenvectors after adding the product of ``change`` with itself."""
    parts = change @ vectors
    tiny = 1e-15 * (values[-1] + parts @ parts)
    moved = parts * parts > tiny * 1e-3
    if not moved.all() or (np.diff(values) <= tiny).any():
        vectors, parts = vectors.copy(), parts.copy()
        live = np.flatnonzero(moved)
        for i, j in zip(live, live[1:]):
            if values[j] - values[i] <= tiny:  # turn both so that only the second one is touched
                length = np.hypot(parts[i], parts[j])
                cos, sin = parts[j] / length, parts[i] / length
                first, second = vectors[:, i].copy(), vectors[:, j].copy()
                vectors[:, i], vectors[:, j] = cos * first - sin * second, sin * first + cos * second
                parts[i], parts[j], moved[i] = 0, length, False
        if not moved.any():
            return values, vectors
        near, roots = secular_roots(values[moved], parts[moved] ** 2)
        turn = parts[moved][:, None] * near
        vectors[:, moved] = vectors[:, moved] @ (turn / np.sqrt((turn * turn).sum(axis=0)))
        values = values.copy()
        values[moved] = roots
        order = np.argsort(values, kind="stable")
        return values[order], vectors[:, order]
    near, roots = secular_roots(values, parts * parts)
    turn = parts[:, None] * near
    return roots, vectors @ (turn / np.sqrt((turn * turn).sum(axis=0)))


def combine(spectrum: Spectrum, n: int, mean: np.ndarray, factor: np.ndarray) -> Spectrum:
    """The spectrum after seeing ``n`` more vectors with this mean, whose scatter is that of the rows of ``factor``."""
    if not n:
        return spectrum
    total, away = spectrum.n + n, mean - spectrum.mean
    values, vectors = spectrum.values, spectrum.vectors
    for change in (away * np.sqrt(spectrum.n * n / total), *factor):
        if change.any():
            values, vectors = rank_one_update(values, vectors, change)
    return Spectrum(total, spectrum.mean + away * (n / total), values, np.linalg.qr(vectors)[0])


def add_vectors(spectrum: Spectrum, rows: np.ndarray) -> Spectrum:
    """The spectrum after seeing these vectors too."""
    for first in range(0, len(rows), BLOCK):
        block = rows[first : first + BLOCK]
        mean = block.mean(axis=0)
        spectrum = combine(spectrum, len(block), mean, np.linalg.qr(block - mean, mode="r"))
    return spectrum


def combine_spectra(one: Spectrum, other: Spectrum) -> Spectrum:
    """The spectrum of the vectors that either has seen."""
    factor = (other.vectors * np.sqrt(np.maximum(other.values, 0))).T
    return combine(one, other.n, other.mean, factor)


def combine_partitions(
    vectors: DataFrame, column: str, dimensions: int, start: Callable, add: Callable, merge: Callable
) -> object:
    """What ``add`` makes of all vectors: from ``start()`` in each partition, then by ``merge`` in a tree.

    ``add`` takes what there is so far and a matrix of vectors.
    """

    def one_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = start()
        for batch in batches:
            state = add(state, as_matrix(batch.column(0), dimensions))
        part = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int64()), "state": [pickle.dumps(state)]})

    def several(states: pd.DataFrame) -> pd.DataFrame:
        first, *others = map(pickle.loads, states.sort_values("part")["state"])
        for other in others:
            first = merge(first, other)
        return pd.DataFrame({"part": states["part"].head(1) // FAN, "state": [pickle.dumps(first)]})

    schema = "part LONG, state BINARY"
    parts = vectors.rdd.getNumPartitions()
    states = vectors.select(column).mapInArrow(one_partition, schema)
    while parts > 1:
        states = states.groupBy(F.floor(F.col("part") / FAN)).applyInPandas(several, schema)
        parts = -(-parts // FAN)
    row = states.first()
    return pickle.loads(row.state) if row else start()


def as_matrix(column: pa.ListArray, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def whiten(vectors: DataFrame, column: str, components: int = 32) -> DataFrame:
    """The rows of ``vectors`` with their whitened components.

    ``column`` is an ARRAY<LONG>: embeddings as fixed-point numbers, so that sums are
    exact.  Added columns:

    - ``n``: how many vectors there are
    - ``deviation``, a DECIMAL(38, 0): the squared distance from the mean, times n squared
    - ``whitened`` and ``explained``: for each component the vector's coordinate, and the
      component's share of the variance.  The sign of a component is arbitrary but the same for all rows.
    - ``identity_error``: how far the covariance of ``whitened`` is from the identity, at most

    Vectors that are null, empty, hold a null or don't have the length that most have are
    left out; a column with one of these names is replaced.  If the vectors span fewer dimensions than ``components``, there are only that many.
    """
    spark = vectors.sparkSession
    path = scratch_folder(spark, "vectors")
    complete = F.coalesce(F.forall(column, lambda x: x.isNotNull()), F.lit(False)) & (F.size(column) > 0)
    added = ("n", "deviation", "whitened", "explained", "identity_error")
    vectors.where(complete).drop(*added).write.parquet(path)
    vectors = spark.read.parquet(path)
    size = F.size(column)
    common = vectors.groupBy(size.alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    d = common.size if common else 1
    vectors = vectors.where(size == d)

    def start() -> tuple[np.ndarray, Spectrum]:
        return np.zeros(d, dtype=np.int64), empty_spectrum(d)

    def see(state: tuple, rows: np.ndarray) -> tuple:
        return state[0] + rows.sum(axis=0), add_vectors(state[1], rows)

    def both(one: tuple, other: tuple) -> tuple:
        return one[0] + other[0], combine_spectra(one[1], other[1])

    sums, spectrum = combine_partitions(vectors, column, d, start, see, both)
    n, basis = spectrum.n, spectrum.vectors

    def scatter(axes: np.ndarray) -> np.ndarray:
        """The covariance of all vectors along these axes."""

        def add(total: np.ndarray, rows: np.ndarray) -> np.ndarray:
            along = ((n * rows - sums) / n) @ axes
            return total + along.T @ along / n

        return combine_partitions(vectors, column, d, lambda: np.zeros((axes.shape[1],) * 2), add, np.add)

    covariance = scatter(basis)
    values, turn = np.linalg.eigh(covariance)
    variance = values.sum()
    kept = [i for i in reversed(range(d)) if values[i] > FLAT * variance][:components]
    axes = basis @ turn[:, kept] / np.sqrt(values[kept])
    error = float(np.abs(scatter(axes) - np.eye(len(kept))).max()) if kept else 0.0
    explained = (values[kept] / variance).tolist() if kept else []

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = n * as_matrix(batch.column(column), d) - sums
            # Whole numbers of any size, where 64 bits wouldn't hold the sum of squares.
            fits = float(np.abs(away).max(initial=0)) ** 2 * d < 2.0**62
            squares = (away * away).sum(axis=1) if fits else (away.astype(object) ** 2).sum(axis=1)
            along = (away / n) @ axes
            places = pa.array(np.arange(len(along) + 1, dtype=np.int32) * along.shape[1])
            added = [
                pa.array([Decimal(int(square)) for square in squares], pa.decimal128(38, 0)),
                pa.ListArray.from_arrays(places, pa.array(along.ravel())),
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "deviation", "whitened"])

    kinds = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in vectors.schema)
    return vectors.mapInArrow(coordinates, f"{kinds}, deviation DECIMAL(38, 0), whitened ARRAY<DOUBLE>").select(
        "*",
        F.lit(n).cast("long").alias("n"),
        F.lit(explained).cast("array<double>").alias("explained"),
        F.lit(error).alias("identity_error"),
    )
