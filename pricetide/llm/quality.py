"""Document quality by regularised quadratic discriminant analysis.

Each text is described by a few transformed statistics. Good and bad documents
get a normal distribution each, whose covariance is shrunk towards a plain one
so that it stays well conditioned with few labels. A document's score compares
the two densities; the Cholesky factors that they need are computed once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.llm.labelled import chance, remainder, training_labels
from pricetide.llm.texts import map_texts, read_table
from pricetide.session import cut_lineage

STATISTICS = ["words", "word_length", "capitals", "digits", "marks", "symbols", "repeated", "packed"]
#: Share of the plain covariance in each class's covariance.
SHRINKAGE = 0.1
LEAST_SCORE = 0.7
FOLDS, HELD_OUT = 4, 2


def statistics(text: str) -> tuple[float, ...]:
    """The statistics of one text, transformed to be nearer to normal. An empty
    text has a value for each of them, too."""
    raw = text.encode()
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    letters = counts[65:91].sum() + counts[97:123].sum() + counts[128:].sum()
    digits = counts[48:58].sum()
    marks = counts[[33, 39, 44, 46, 58, 59, 63]].sum()
    spaces = counts[[9, 10, 13, 32]].sum()
    words = text.split()
    share = lambda count, of: float(np.log((count + 0.5) / (of + 50)))
    return (float(np.log1p(len(words))), float(np.log1p(letters / (len(words) + 1))),
            share(counts[65:91].sum(), letters), share(digits, len(raw)), share(marks, len(words)),
            share(len(raw) - letters - digits - marks - spaces, len(raw)),
            share(len(words) - len(set(words)), len(words)),
            float(np.log((len(zlib.compress(raw, 1)) + 20) / (len(raw) + 50))))


@dataclass
class Discriminant:
    """Class means, inverse Cholesky factors and constants; class 0 first."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray
    #: Whether there were labelled documents of both classes.
    learned: bool

    def score(self, values: np.ndarray) -> np.ndarray:
        """Chance of class 1, from the difference of the log densities."""
        density = [constant - 0.5 * np.square((values - mean) @ factor.T).sum(axis=1)
                   for mean, factor, constant in zip(self.means, self.factors, self.constants)]
        return chance(density[1] - density[0])


def fit(described: DataFrame) -> Discriminant:
    """From rows with a ``label`` and the statistics. Only sums reach the driver.

    A class without rows takes the mean and covariance of all; with no rows at
    all every document scores 0.5.
    """
    size = len(STATISTICS)
    sums = [F.count("*").cast("double")] + [F.sum(name) for name in STATISTICS]
    sums += [F.sum(F.col(a) * F.col(b)) for a in STATISTICS for b in STATISTICS]
    found = {row[0]: np.array(row[1:], float) for row in described.groupBy("label").agg(*sums).collect()}
    everything = sum(found.values(), np.zeros(1 + size + size * size))

    def moments(total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = max(total[0], 1.0)
        mean = total[1:size + 1] / rows
        return mean, total[size + 1:].reshape(size, size) / rows - np.outer(mean, mean)

    plain = np.diag(np.diag(moments(everything)[1])) + 1e-4 * np.eye(size)
    means, factors, constants = [], [], []
    for label in (0, 1):
        total = found.get(label, everything)
        mean, covariance = moments(total)
        lower = np.linalg.cholesky((1 - SHRINKAGE) * covariance + SHRINKAGE * plain)
        means.append(mean)
        factors.append(np.linalg.inv(lower))
        constants.append(np.log(max(total[0], 1.0)) - np.log(np.diag(lower)).sum())
    return Discriminant(np.array(means), np.array(factors), np.array(constants), len(found) > 1)


def describe(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of every text, written as a table."""
    return cut_lineage(map_texts(docs.select("doc_id", "text"), lambda: lambda texts: [*map(statistics, texts)],
                                 ", ".join(f"{name} double" for name in STATISTICS)))


def train(described: DataFrame, labels: DataFrame) -> Discriminant:
    return fit(described.join(training_labels(labels, "quality", FOLDS, HELD_OUT), "doc_id"))


def text_score(model: Discriminant) -> Column:
    """Score of the column ``text``."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([statistics(text or "") for text in texts]).reshape(-1, len(STATISTICS))))

    return score("text")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text scores at least LEAST_SCORE; all of them where
    the labels don't hold both good and bad documents, which leaves nothing to tell by."""
    model = train(describe(docs), labels)
    return docs.where(text_score(model) >= LEAST_SCORE) if model.learned else docs


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its fold, its quality score and whether that is good enough."""
    described = describe(read_table(spark, folder, "documents"))
    model = train(described, read_table(spark, folder, "labels"))

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame[["doc_id"]].assign(score=model.score(frame[STATISTICS].to_numpy()))

    return described.mapInPandas(score, "doc_id long, score double").select(
        "doc_id", (remainder("doc_id", FOLDS) == HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))
