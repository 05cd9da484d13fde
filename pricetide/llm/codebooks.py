"""Short codes for vectors: the nearest codebook entry of each part of a vector.

The nearest entry is found by slicing. For each dimension a codebook keeps its
entries' coordinates in order, and before each place a bit mask of the entries up to
there. The difference of two such masks is a slice: the entries within a radius in
that dimension. All slices ANDed leave the entries in a cube around the part, the
only ones compared. If the best of them lies within the radius it is the nearest of
all; otherwise the radius grows to its distance.

Everything is in integers, so codes are the same however the rows are spread.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.llm.arrays import finite_vectors, for_each_length, scaled, summed
from pricetide.llm.texts import read_table
from pricetide.session import broadcast_if_small, cut_lineage

SCALE = 1024
PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: Parts compared at a time.
CHUNK = 1024


class Codebook:
    """Entries for one part of the vectors, with the masks of every dimension."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        count, size = entries.shape
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, axis=0)
        #: masks[d, i]: bits of the i entries with the smallest coordinates in dimension d.
        self.masks = np.zeros((size, count + 1, -(-count // 64)), "<u8")
        for i, entry in enumerate(order):
            self.masks[:, i + 1] = self.masks[:, i]
            self.masks[np.arange(size), i + 1, entry // 64] |= np.uint64(1) << (entry % 64).astype("u8")
        apart = np.square(entries[:, None] - entries[None]).sum(axis=2)
        np.fill_diagonal(apart, np.iinfo(np.int64).max)
        #: First radius: the usual distance from an entry to the next one.
        self.radius = math.isqrt(int(np.median(apart.min(axis=1)))) if count > 1 else 1

    def within(self, parts: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a part and an entry at most ``radius`` apart in every dimension."""
        found = None
        for values, line, masks in zip(parts.T, self.sorted.T, self.masks):
            cut = masks[np.searchsorted(line, values + radius, "right")] & ~masks[np.searchsorted(line, values - radius)]
            found = cut if found is None else found & cut
        return np.nonzero(np.unpackbits(found.view(np.uint8), axis=1, bitorder="little"))

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each part the nearest entry, the first of equals, and the squared distance."""
        entry, error = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
        for start in range(0, len(parts), CHUNK):
            rows = np.arange(start, min(start + CHUNK, len(parts)))
            radius = np.full(len(rows), self.radius)
            while len(rows):
                left, right = self.within(parts[rows], radius)
                apart = np.full((len(rows), len(self.entries)), np.iinfo(np.int64).max)
                apart[left, right] = sum(np.square(values[left] - line[right]) for values, line in zip(
                    np.ascontiguousarray(parts[rows].T), np.ascontiguousarray(self.entries.T)))
                entry[rows], error[rows] = apart.argmin(axis=1), apart.min(axis=1)
                reached = np.where(np.isin(np.arange(len(rows)), left), np.sqrt(error[rows]).astype(np.int64) + 1,
                                   2 * radius + 1)
                missed = error[rows] > radius ** 2
                rows, radius = rows[missed], reached[missed]
        return entry, error


def cut(vectors: np.ndarray) -> list[np.ndarray]:
    """Equal consecutive parts; zeros fill up a length that can't be divided."""
    return np.split(np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % PARTS))), PARTS, axis=1)


def refined(vectors: DataFrame, books: list[Codebook], largest: int) -> list[Codebook]:
    """Each entry replaced by the mean, rounded down, of the parts nearest to it."""
    count, size = books[0].entries.shape

    def total(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros((PARTS, count, size + 1), np.int64)
        for batch in batches:
            for book, part, into in zip(books, cut(scaled(batch.column("vector"), SCALE, largest)), sums):
                np.add.at(into, book.nearest(part)[0], np.pad(part, ((0, 0), (0, 1)), constant_values=1))
        return sums

    sums = summed(vectors.select("vector"), total, (PARTS, count, size + 1), "long")
    return [Codebook(np.where(part[:, -1:] > 0, part[:, :-1] // np.maximum(part[:, -1:], 1), book.entries))
            for book, part in zip(books, sums)]


def encode_same_length(vectors: DataFrame, length: int) -> DataFrame:
    """Codes and errors of ``vectors`` (vec_id, label, vector), all of ``length``."""
    largest = math.isqrt(2 ** 62 // length) // 2  # Squared distances of whole vectors fit a long.
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(ENTRIES).select("vector").toArrow()
    seeds = scaled(first["vector"].combine_chunks(), SCALE, largest) if len(first) else np.zeros((1, length), int)
    books = [Codebook(part) for part in cut(seeds)]
    for _ in range(ROUNDS):
        books = refined(vectors, books, largest)
    text = ",".join(str(value) for book in books for value in book.entries.ravel().tolist())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [book.nearest(part) for book, part in zip(books, cut(scaled(batch.column("vector"), SCALE, largest)))]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array([code.tobytes().hex() for code in codes], pa.string()),
                 pa.array(sum(error for _, error in found))], names=["vec_id", "label", "code", "error"])

    kinds = ", ".join(f"{name} {vectors.schema[name].dataType.simpleString()}" for name in ("vec_id", "label"))
    return vectors.mapInArrow(encode, f"{kinds}, code string, error long").withColumn(
        "codebooks_sha256", F.lit(hashlib.sha256(text.encode()).hexdigest()))


def compress_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """One row for each of ``vectors`` (vec_id, label and ``column``) with its ``code``,
    two hex digits for each part; ``error``, the squared distance to what the code
    stands for; ``label_error``, the error summed over all rows of the same label (null,
    too); and ``codebooks_sha256``, a hash of the codebooks it belongs to.

    Rows whose vector is null, empty or holds null, infinite or undefined components
    are left out. Vectors of each length have codebooks of their own. These start from
    the vectors with the smallest ids, of which fewer than ENTRIES make a smaller
    codebook. ``vectors`` is read once for each round and twice more.
    """
    rows = finite_vectors(vectors.select("vec_id", "label", F.col(column).alias("vector")), "vector")
    coded = cut_lineage(for_each_length(rows, "vector", encode_same_length))
    totals = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return coded.join(broadcast_if_small(totals), F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", "codebooks_sha256")


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Per embedding: its code and how much that loses."""
    return compress_vectors(read_table(spark, folder, "embeddings"))
