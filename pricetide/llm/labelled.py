"""Which labelled documents a classifier may learn from."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(doc_id: str, divisor: int) -> Column:
    """A document's fold: the checksum of its id, written as text, by ``divisor``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % divisor


def training_labels(labels: DataFrame, label: str, divisor: int, held_out: int) -> DataFrame:
    """``doc_id`` and ``label`` (0 or 1) of the rows outside the held-out fold."""
    return (labels.where(F.col(label).isin(0, 1) & (remainder("doc_id", divisor) != held_out))
            .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")))


def chance(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -500, 500)))
