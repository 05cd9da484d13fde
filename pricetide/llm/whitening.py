"""Whitened embeddings by an eigendecomposition that grows with the data.

Each task keeps the eigenvectors and eigenvalues of the scatter of the vectors it has
seen. New vectors enter as rank-one updates: the new eigenvalues are the roots of a
secular equation between the old ones, and directions that an update doesn't touch are
left as they are (deflation). A batch is centred and first reduced to its triangular
factor, which has the same scatter in as many rows as there are components. The tasks'
spectra are merged by the same updates, in groups, so no task gets them all.

Rounding in long chains of updates is removed at the end: the covariance is measured
once more, in the coordinates of the found directions (Rayleigh-Ritz), and solved there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.llm.arrays import finite_vectors, for_each_length, scaled, summed
from pricetide.llm.texts import read_table
from pricetide.session import cut_lineage

#: Vectors are counted in steps of one SCALE-th; larger components than LARGEST steps become that.
SCALE, LARGEST = 64, 2 ** 31
COMPONENTS = 32
#: Spectra merged by one task.
MERGED = 16
#: Halvings of the interval that holds a root.
HALVINGS = 64
EPS = np.finfo(float).eps


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of diag(poles) + outer(w, w) with ``weights`` w squared, and the matrix
    of each pole's distance to each of them.

    The poles rise and each weight is positive, so one root lies behind every pole.
    It is sought as a distance from the nearer pole beside it, which keeps its digits
    where it almost touches that pole.
    """
    width = np.diff(poles, append=poles[-1] + weights.sum())
    middle = (weights[:, None] / (poles[:, None] - (poles + width / 2))).sum(axis=0)
    near = np.arange(len(poles)) + ((middle < -1) & (np.arange(len(poles)) < len(poles) - 1))
    apart = poles[:, None] - poles[near]
    low = np.where(near > np.arange(len(poles)), -width / 2, 0.0)
    high = np.where(near > np.arange(len(poles)), 0.0, np.where(middle < -1, width, width / 2))
    for _ in range(HALVINGS):
        root = (low + high) / 2
        below = (weights[:, None] / (apart - root)).sum(axis=0) < -1
        low, high = np.where(below, root, low), np.where(below, high, root)
    root = (low + high) / 2
    return poles[near] + root, apart - root


@dataclass
class Spectrum:
    """Count and exact sum of some vectors, and the eigenvectors (columns of ``axes``)
    and eigenvalues of their scatter around their mean."""

    count: int
    sums: np.ndarray
    axes: np.ndarray
    values: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size, object), np.eye(size), np.zeros(size))

    def add_direction(self, vector: np.ndarray) -> None:
        """The scatter plus outer(vector, vector)."""
        weights = vector @ self.axes
        length = np.sqrt(weights @ weights)
        order = np.argsort(self.values, kind="stable")
        self.axes, self.values, weights = self.axes[:, order], self.values[order], weights[order]
        small = 8 * EPS * max(self.values[-1], length ** 2)
        moved = np.flatnonzero(np.abs(weights) * length > small)
        if not len(moved):
            return
        if (np.diff(self.values[moved]) <= small).any():  # Turn equal directions until one takes the update.
            for left, right in zip(moved, moved[1:]):
                if self.values[right] - self.values[left] <= small:
                    size = np.hypot(weights[left], weights[right])
                    cos, sin = weights[right] / size, weights[left] / size
                    pair = self.axes[:, [left, right]]
                    self.axes[:, [left, right]] = pair @ np.array([[cos, sin], [-sin, cos]])
                    weights[left], weights[right] = 0.0, size
            moved = np.flatnonzero(np.abs(weights) * length > small)
        poles = self.values[moved]
        roots, apart = secular_roots(poles, np.square(weights[moved]))
        # The weights for which these roots are exact; with them the new axes stay at right angles.
        size = len(poles)
        others = np.where(np.arange(size)[None] < np.arange(size)[:, None], poles[None], np.append(poles[1:], np.nan)[None])
        others = others - poles[:, None]
        others[:, -1] = 1.0
        exact = np.sqrt(np.abs(np.prod(-apart / others, axis=1))) * np.sign(weights[moved])
        turn = exact[:, None] / apart
        self.axes[:, moved] = self.axes[:, moved] @ (turn / np.sqrt(np.square(turn).sum(axis=0)))
        self.values[moved] = roots

    def merge(self, count: int, sums: np.ndarray, directions: np.ndarray) -> None:
        """Adds ``count`` more vectors, whose scatter is directions.T @ directions."""
        if self.count and count:
            between = (self.sums * count - sums * self.count).astype(float) / (self.count * count)
            directions = np.vstack([directions, between * np.sqrt(self.count * count / (self.count + count))])
        self.count, self.sums = self.count + count, self.sums + sums
        for direction in directions:
            self.add_direction(direction)

    def row(self) -> pd.DataFrame:
        return pd.DataFrame({"count": [self.count], "sums": [[str(value) for value in self.sums]],
                             "axes": [self.axes.tobytes()], "values": [self.values.tobytes()]})


SPECTRUM = "count long, sums array<string>, axes binary, values binary"


def centred(steps: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """``count`` times each vector's distance from the mean, exactly."""
    if count * LARGEST < 2 ** 62 or count * int(np.abs(steps).max(initial=0)) < 2 ** 61:
        return steps * count - sums.astype(np.int64)
    return steps.astype(object) * count - sums


def spectrum(vectors: DataFrame, size: int) -> Spectrum:
    """The spectrum of all ``vectors``."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Spectrum.empty(size)
        for batch in batches:
            if batch.num_rows:
                steps = scaled(batch.column("vector"), SCALE, LARGEST)
                sums = steps.sum(axis=0).astype(object)
                apart = centred(steps, len(steps), sums).astype(float) / len(steps)
                found.merge(len(steps), sums, np.linalg.qr(apart, mode="r"))
        if found.count:
            yield pa.RecordBatch.from_pandas(found.row(), preserve_index=False)

    def merge(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        total = Spectrum.empty(size)
        for row in rows.itertuples(index=False):
            total.merge(row.count_, np.array([int(value) for value in row.sums], object),
                        (np.frombuffer(row.axes).reshape(size, size)
                         * np.sqrt(np.maximum(np.frombuffer(row.values_), 0))).T)
        return total.row().assign(task=group[0])

    found = cut_lineage(vectors.select("vector").mapInArrow(scan, SPECTRUM).withColumn("task", F.spark_partition_id()))
    while (left := found.count()) > 1:
        group = F.pmod("task", F.lit(-(-left // MERGED))).alias("group")
        found = cut_lineage(found.withColumnsRenamed({"count": "count_", "values": "values_"})
                            .groupBy(group).applyInPandas(merge, f"{SPECTRUM}, task int"))
    row = found.first()
    if row is None:
        return Spectrum.empty(size)
    return Spectrum(row["count"], np.array([int(value) for value in row["sums"]], object),
                    np.frombuffer(row["axes"]).reshape(size, size), np.frombuffer(row["values"]))


def covariance(vectors: DataFrame, of: Spectrum, axes: np.ndarray) -> np.ndarray:
    """Covariance of the vectors' coordinates along ``axes``, measured over all of them."""
    def total(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        result = np.zeros((axes.shape[1],) * 2)
        for batch in batches:
            steps = scaled(batch.column("vector"), SCALE, LARGEST)
            along = centred(steps, of.count, of.sums).astype(float) / of.count @ axes
            result += along.T @ along
        return result

    return summed(vectors.select("vector"), total, (axes.shape[1],) * 2) / max(of.count, 1)


def whiten_same_length(vectors: DataFrame, size: int) -> DataFrame:
    """Whitened coordinates of ``vectors`` (vec_id, vector), all of ``size`` components."""
    found = spectrum(vectors, size)
    axes = np.linalg.qr(found.axes)[0]
    values, turn = np.linalg.eigh(covariance(vectors, found, axes))
    values, axes = values[::-1], (axes @ turn)[:, ::-1]
    used = min(COMPONENTS, size)
    spread = values[:used] > 16 * size * EPS * values[0]
    whitening = np.where(spread, axes[:, :used] / np.sqrt(np.where(spread, values[:used], 1.0)), 0.0)
    error = float(np.abs(covariance(vectors, found, whitening) - np.diag(spread.astype(float))).max())
    explained = np.where(spread, values[:used] / max(values.sum(), np.finfo(float).tiny), 0.0)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows
            apart = centred(scaled(batch.column("vector"), SCALE, LARGEST), found.count, found.sums)
            if rows and size * int(np.abs(apart).max()) ** 2 >= 2 ** 63:
                apart = apart.astype(object)
            deviation = [value if value < 2 ** 63 else None for value in np.square(apart).sum(axis=1).tolist()]
            each = np.repeat(np.arange(rows), used)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(each)), pa.array(np.tile(np.arange(1, used + 1, dtype="i4"), rows)),
                 pa.array(deviation, pa.int64()).take(pa.array(each)),
                 pa.array((apart.astype(float) / found.count @ whitening).ravel()),
                 pa.array(np.tile(explained, rows))],
                names=["vec_id", "component", "deviation", "whitened", "explained"])

    made = vectors.mapInArrow(whiten, f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, component int, "
                                      "deviation long, whitened double, explained double")
    return made.select("vec_id", "component", F.lit(found.count).cast("long").alias("n"), "deviation", "whitened",
                       "explained", F.lit(error).alias("identity_error"))


def whiten_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """A row for each of ``vectors`` and each of its first COMPONENTS principal components.

    ``whitened`` is the vector's coordinate along the component, with mean 0 and
    variance 1 over all vectors. ``explained`` is the component's share of the whole
    variance, ``n`` the number of vectors, ``deviation`` the squared distance of n times
    the vector from the sum of all, in steps of one SCALE-th (null beyond a long), and
    ``identity_error`` how far the measured covariance of the result is from the identity.

    Rows whose vector is null, empty or holds null, infinite or undefined components are
    left out. Vectors of each length are whitened by themselves. Along components
    without any variance, as with a single vector, ``whitened`` and ``explained`` are 0.
    ``vectors`` is read four times.
    """
    rows = finite_vectors(vectors.select("vec_id", F.col(column).alias("vector")), "vector")
    return for_each_length(rows, "vector", whiten_same_length)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Per embedding and component: its whitened coordinate."""
    return whiten_vectors(read_table(spark, folder, "embeddings"))
