"""Running a function over every text of a table, in bounded slices."""

from __future__ import annotations

import functools
import os
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Texts turned into Python strings at a time.
SLICE = 256


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file in ``folder`` (default: TOKENIZER_DIR). It
    is read once here and sent with the tasks, so executors need no copy."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@functools.lru_cache(maxsize=1)
def remembered(make: Callable[..., Any], *given: Any) -> Any:
    """``make(*given)``, which a worker process keeps from task to task until it
    needs another. So a worker that serves several jobs holds one table, not all."""
    return make(*given)


def map_texts(df: DataFrame, make: Callable[[], Callable[[list[str]], list[tuple]]], schema: str,
              column: str = "text") -> DataFrame:
    """``df`` with the text ``column`` replaced by the columns of ``schema``.

    ``make`` is called once per task and returns the function that turns a list
    of texts into a tuple of new values for each. A null text counts as empty.
    """
    added = T.StructType.fromDDL(schema)
    passed = [field for field in df.schema if field.name != column]
    target = to_arrow_schema(T.StructType(passed + list(added)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                part = batch.slice(start, SLICE)
                made = compute([text or "" for text in part.column(column).to_pylist()])
                arrays = [part.column(field.name) for field in passed]
                arrays += [pa.array(values, target.field(len(passed) + i).type)
                           for i, values in enumerate(zip(*made))]
                yield pa.RecordBatch.from_arrays(arrays, schema=target)

    return df.mapInArrow(run, T.StructType(passed + list(added)))
