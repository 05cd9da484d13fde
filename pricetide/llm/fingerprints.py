"""Document fingerprints: bottom-k sketches of word-shingle hashes.

A sketch holds the ``k`` smallest distinct hashes of a text's five-word runs.
Sketches of parts merge into the sketch of the whole, and two of them estimate
how much two texts share, how much of one lies in the other, and how many
distinct runs there are. A sketch of fewer than ``k`` hashes is the whole set,
and its estimates are exact.
"""

from __future__ import annotations

import base64
import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricetide.llm.ordering import descending_with_next
from pricetide.llm.shingles import shingles
from pricetide.llm.texts import SLICE, map_texts, read_table

SIZE = 128


def bottom(hashes: np.ndarray, size: int = SIZE) -> np.ndarray:
    """The smallest ``size`` distinct hashes, in order."""
    hashes = np.unique(hashes)
    return hashes[:size]


def to_text(sketch: np.ndarray) -> str:
    return base64.b64encode(sketch.astype(">u8").tobytes()).decode()


def from_text(text: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(text), ">u8").astype(np.uint64)


def fingerprint(text: str, size: int = SIZE) -> str:
    return to_text(bottom(shingles(text), size))


def merge(left: np.ndarray, right: np.ndarray, size: int = SIZE) -> np.ndarray:
    """The sketch of both texts' runs together."""
    return bottom(np.concatenate([left, right]), size)


def resemblance(left: np.ndarray, right: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of runs that both have among all runs of either.
    Two texts without words are alike (1)."""
    union = merge(left, right, size)
    if not len(union):
        return 1.0
    both = np.intersect1d(left, right, assume_unique=True)
    return float(np.isin(union, both, assume_unique=True).mean())


def distinct(sketch: np.ndarray, size: int = SIZE) -> float:
    """Estimated number of distinct runs."""
    if len(sketch) < size:
        return float(len(sketch))
    return (size - 1) / (float(sketch[-1]) / 2.0 ** 64)


def containment(left: np.ndarray, right: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of the left text's runs that the right one has, too.
    A text without words lies in every text (1)."""
    if not len(left):
        return 1.0
    shared = resemblance(left, right, size) * distinct(merge(left, right, size), size)
    return min(1.0, shared / distinct(left, size))


def fingerprint_texts(docs: DataFrame) -> DataFrame:
    """``text`` becomes ``fingerprint``; null and empty texts have an empty one."""
    return map_texts(docs, lambda: lambda texts: [(fingerprint(text),) for text in texts],
                     "fingerprint string")


def merge_fingerprints(parts: DataFrame, by: str) -> DataFrame:
    """One ``fingerprint`` for each value of ``by``. Each task merges what it
    has first, so a value's last merge sees one row per task."""
    def join(sketches: pd.Series) -> str:
        return to_text(functools.reduce(merge, map(from_text, sketches)))

    def early(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        merged: pd.DataFrame | None = None
        for frame in frames:
            both = frame if merged is None else pd.concat([merged, frame])
            merged = both.groupby(by, dropna=False)["fingerprint"].agg(join).reset_index()
        if merged is not None:
            yield merged

    parts = parts.select(by, "fingerprint").where(F.col("fingerprint").isNotNull())
    return (parts.mapInPandas(early, parts.schema)
            .groupBy(by).applyInPandas(
                lambda frame: frame.groupby(by, dropna=False)["fingerprint"].agg(join).reset_index(),
                parts.schema))


def spliced(text: str, following: str) -> str:
    """``text`` with its last third replaced by the start of ``following``."""
    third = len(text) // 3
    return text[:len(text) - third] + following[:third]


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, compared with that of the same text after
    an edit (its last third replaced by the start of the next document in
    descending order of id) and with that of the next document."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
              "edited_fingerprint string, near_edited double, near_next double")
    target = to_arrow_schema(StructType.fromDDL(schema))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                made = []
                for doc_id, text, ahead in zip(*(column.to_pylist() for column in
                                                 batch.slice(start, SLICE).columns)):
                    sketch = bottom(shingles(text))
                    if waiting is not None:
                        made.append(compare_edited(*waiting, text, sketch))
                    waiting = None if ahead else (doc_id, text, sketch)
                    if ahead:
                        break
                if made:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(values, field.type)
                         for values, field in zip(zip(*made), target)], schema=target)

    return descending_with_next(docs, "doc_id").mapInArrow(compare, schema)


def compare_edited(doc_id: int, text: str, sketch: np.ndarray, following: str,
                   following_sketch: np.ndarray) -> tuple:
    edited = spliced(text, following)
    changed = bottom(shingles(edited))
    return (doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), to_text(sketch),
            to_text(changed), resemblance(sketch, changed), resemblance(sketch, following_sketch))
