"""Vectors in table columns as integer matrices, and figures summed over all tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(rows: DataFrame, column: str) -> DataFrame:
    """The rows whose vector in ``column`` has components, all of them finite numbers."""
    finite = F.forall(column, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return rows.where(F.coalesce(finite & (F.size(column) > 0), F.lit(False)))


def for_each_length(rows: DataFrame, column: str, work: Callable[[DataFrame, int], DataFrame]) -> DataFrame:
    """``work`` applied to the rows of each vector length by themselves; no rows count
    as vectors of one component."""
    lengths = sorted(row[0] for row in rows.select(F.size(column)).distinct().collect()) or [1]
    result = None
    for length in lengths:
        made = work(rows.where(F.size(column) == length), length)
        result = made if result is None else result.union(made)
    return result


def scaled(vectors: pa.Array, scale: int, largest: int) -> np.ndarray:
    """Each component times ``scale``, rounded down, as a matrix with a row for each
    vector. Values beyond ``largest`` become ``largest``."""
    values = np.asarray(vectors.flatten()).astype(np.float64).reshape(len(vectors), -1)
    return np.clip(np.floor(scale * values), -largest, largest).astype(np.int64)


def summed(rows: DataFrame, total: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
           shape: tuple[int, ...], kind: str = "double") -> np.ndarray:
    """The sum over all tasks of the array of ``shape`` that ``total`` makes from each
    task's batches. Spark adds them up place by place; the driver gets one array."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = total(batches).ravel()
        place = np.flatnonzero(made)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(made[place])], names=["place", "value"])

    found = (rows.mapInArrow(run, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
             .toArrow())
    result = np.zeros(int(np.prod(shape)), "i8" if kind == "long" else "f8")
    result[found["place"].to_numpy()] = found["value"].to_numpy()
    return result.reshape(shape)
