"""Links between embeddings by iterative quantisation and multi-index Hamming tables.

Iterative quantisation turns the principal axes of a sample so that the signs of
a vector's coordinates describe it as well as they can. These bits, cut into short
stretches, are the keys of hash tables: vectors that agree in one stretch are
candidates, and the cosine of the original vectors decides. How many tables are
needed is measured on the sample, with neighbours made at exactly the least cosine.

Equal vectors are one from the start. A crowded bucket is compared in blocks, and
a block returns counts and one label for each vector, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.llm.texts import read_table
from pricetide.operators.graph import connected_components
from pricetide.session import cut_lineage

COSINE = 0.9
#: Vectors that the rotation is learned from, about, at most.
SAMPLE_ROWS = 10_000
#: Vectors wanted in a bucket, and compared at once.
BUCKET_ROWS, BLOCK_ROWS = 1_000, 1_000
#: Share of the made neighbours that must meet in a table.
RECALL = 0.995
TURNS = 30


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows of length 1 in double precision, whatever their scale."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt(np.square(vectors).sum(axis=1, keepdims=True))


def rotation(sample: np.ndarray, seed: int) -> np.ndarray:
    """Axes whose signs fit the sample best, from a random start."""
    _, axes = np.linalg.eigh(sample.T @ sample)
    projected = sample @ axes
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=axes.shape))[0]
    for _ in range(TURNS):
        left, _, right = np.linalg.svd(np.where(projected @ turn >= 0, 1.0, -1.0).T @ projected)
        turn = (left @ right).T
    return axes @ turn


def keys(vectors: np.ndarray, axes: np.ndarray, middle: np.ndarray, width: int) -> np.ndarray:
    """For each vector the numbers that ``width`` bits at a time make, one to a table. A
    bit says on which side of the sample's ``middle`` the vector lies along an axis."""
    bits = vectors @ axes >= middle
    tables = bits.shape[1] // width
    bits = bits[:, :tables * width].reshape(len(vectors), tables, width)
    return bits @ (1 << np.arange(width, dtype=np.int64))


def neighbours(sample: np.ndarray, cosine: float) -> np.ndarray:
    """A random vector at exactly ``cosine`` to each row."""
    aside = np.random.default_rng(0).normal(size=sample.shape)
    aside -= (aside * sample).sum(axis=1, keepdims=True) * sample
    return cosine * sample + (1 - cosine ** 2) ** 0.5 * unit(aside)


def learn(sample: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray, int, int]:
    """Axes, the middle along them, bits to a table and number of tables for ``rows``
    vectors. Axes are turned around the sample's mean: where all vectors share a
    direction, their signs would otherwise be the same."""
    size = sample.shape[1]
    width = min(size, max(0, int(np.ceil(np.log2(max(1, rows) / BUCKET_ROWS)))))
    if size < 2 or width == 0:
        return np.zeros((size, 1)), np.zeros(1), 1, 1
    near, met, axes, tables = neighbours(sample, COSINE), np.zeros(len(sample), bool), [], 0
    mean = sample.mean(axis=0)
    while True:
        axes.append(rotation(sample - mean, len(axes)))
        middle = mean @ axes[-1]
        for same in (keys(sample, axes[-1], middle, width) == keys(near, axes[-1], middle, width)).T:
            met |= same
            tables += 1
            if met.mean() >= RECALL:
                used = size // width * width
                found = np.hstack([turned[:, :used] for turned in axes])
                return found, mean @ found, width, tables


def block(rows: pd.DataFrame, kind: str, cosine: float = COSINE) -> pd.DataFrame:
    """Links in one block: how many other vectors each is linked with that no
    earlier table has shown, and the smallest id that it reaches."""
    left, right = rows[rows["first"]], rows[rows["second"]]
    ids = [side["id"].to_numpy() for side in (left, right)]
    vectors = [unit(np.frombuffer(b"".join(side["vector"]), kind).reshape(len(side), -1)) for side in (left, right)]
    if not len(left) or not len(right):
        return pd.DataFrame({"id": [], "links": [], "label": []}).astype("int64")
    linked = (vectors[0] @ vectors[1].T >= cosine) & (ids[0][:, None] != ids[1][None, :])
    met = [np.stack(side["keys"].to_list()) for side in (left, right)]
    copies = [side["copies"].to_numpy() for side in (left, right)]
    table, counts = int(rows["table"].iloc[0]), [np.zeros(len(side), np.int64) for side in (left, right)]
    same_side = bool((left["second"]).all())
    for i in np.flatnonzero(linked.any(axis=1)):
        others = np.flatnonzero(linked[i])
        others = others[~(met[1][others, :table] == met[0][i, :table]).any(axis=1)]
        counts[0][i] += copies[1][others].sum()
        if not same_side:
            counts[1][others] += copies[0][i]
    labels, largest = [ids[0].copy(), ids[1].copy()], np.iinfo(np.int64).max
    while True:
        first = np.minimum(labels[0], np.where(linked, labels[1][None, :], largest).min(axis=1))
        second = np.minimum(labels[1], np.where(linked, first[:, None], largest).min(axis=0))
        if (first == labels[0]).all() and (second == labels[1]).all():
            break
        labels = [first, second]
    sides = (0,) if same_side else (0, 1)
    found = pd.DataFrame({"id": np.concatenate([ids[i] for i in sides]),
                          "links": np.concatenate([counts[i] for i in sides]),
                          "label": np.concatenate([labels[i] for i in sides])})
    return found[(found["links"] > 0) | (found["label"] != found["id"])]


def link_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """One row for each row of ``vectors``: ``vec_id``, ``n_links`` (other vectors
    at a cosine of COSINE or more), ``component_id`` (smallest id reachable by
    links) and ``kept`` (it is that one).

    A vector that is null, zero or has null, infinite or undefined components is
    linked with nothing. Others are linked with vectors of as many components.
    Rows without an id are left as they are, too.
    """
    value = F.col(column)
    vectors = vectors.select("vec_id", value.alias("vector"))
    value = F.col("vector")
    single = vectors.schema["vector"].dataType.elementType.typeName() == "float"
    usable = (F.col("vec_id").isNotNull() & F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
              & F.exists(value, lambda x: x != 0))
    usable = F.coalesce(usable, F.lit(False))
    sizes = vectors.where(usable).select(F.size(value).alias("size")).distinct().collect()
    found = vectors.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                          F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    for size in sorted(row["size"] for row in sizes):
        found = found.union(link_same_size(vectors.where(usable & (F.size(value) == size)), single))
    return found


def link_same_size(vectors: DataFrame, single: bool) -> DataFrame:
    """The links of usable vectors with the same number of components, in single
    or double precision."""
    nodes = cut_lineage(vectors.groupBy("vector").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    rows = nodes.count()
    sample = nodes.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) <= 1_000_000 * SAMPLE_ROWS / rows)
    sample = np.array([row["vector"] for row in sample.select("vector").collect()] or
                      [nodes.first()["vector"]], float)
    axes, middle, width, tables = learn(unit(sample), rows)
    kind = "<f4" if single else "<f8"

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            raw = np.asarray(batch.column("vector").flatten()).astype(kind).reshape(batch.num_rows, -1)
            made = keys(unit(raw), axes, middle, width)[:, :tables]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("copies"), pa.array([row.tobytes() for row in raw], pa.binary()),
                 pa.array(list(made), pa.list_(pa.int64()))], names=["id", "copies", "vector", "keys"])

    coded = cut_lineage(nodes.mapInArrow(code, "id long, copies long, vector binary, keys array<long>"))
    entries = coded.select("*", F.posexplode("keys").alias("table", "key"))
    parts = F.ceil(F.col("count") / BLOCK_ROWS).cast("int")
    crowds = (coded.select(F.posexplode("keys").alias("table", "key")).groupBy("table", "key").count()
              .where(F.col("count") > 1).select("table", "key", parts.alias("parts")))
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    spread = (entries.join(crowds, ["table", "key"]).withColumn("part", part)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("table", "key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                      (F.col("part") <= F.col("other")).alias("first"), (F.col("part") >= F.col("other")).alias("second"),
                      "id", "copies", "vector", "keys"))
    found = cut_lineage(spread.groupBy("table", "key", "low", "high").applyInPandas(
        lambda group: block(group, kind), "id long, links long, label long"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    edges = found.where(F.col("id") != F.col("label")).select(F.col("id").alias("src"), F.col("label").alias("dst"))
    components = connected_components(found.select("id").union(edges.select("dst")), edges)
    summed = (nodes.join(links, "id", "left").join(components, "id", "left")
              .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    return vectors.join(summed, "vector").select(
        "vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Per embedding: its number of links, its component and whether it stays."""
    return link_vectors(read_table(spark, folder, "embeddings"))
