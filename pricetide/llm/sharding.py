"""Shards of near equal size, from sampled splitters.

A size-weighted sample of the keys gives the quantiles that cut the table into
ranges; a range that turns out overfull is sampled again and cut further. The
sizes of the ranges and a running total within each then give every row its
exact place in the whole order, and the shards are equal stretches of it.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricetide.llm.ordering import range_index, shuffle_partitions
from pricetide.llm.texts import read_table
from pricetide.session import cut_lineage

#: Sampled keys for each range, on average.
SAMPLES = 16
#: Times the mean size above which a range is cut further.
OVERFULL = 2.0
SEED = 8


def _numbers(values: list[int]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<bigint>")


def _splitters(rows: DataFrame, share: Column, every: int, seed: int) -> list:
    """Every ``every``-th key, in order, of a sample that takes a row with
    probability ``share``. Each call needs a seed of its own."""
    sample = rows.where(F.rand(seed) < share).select("order").sort("order").collect()
    return [row["order"] for row in sample[every - 1::every]]


def _range_of(splitters: list) -> Column:
    starts = F.array(*[F.struct(F.lit(key).alias("key"), F.lit(tie).alias("tie"))
                       for key, tie in splitters])
    return range_index(F.col("order"), starts, len(splitters))


def placed(rows: DataFrame, key: str, size: str, ranges: int) -> DataFrame:
    """``rows`` with ``before`` (sum of ``size`` over all rows that come first in
    the order of ``key``) and ``number`` (how many those are).

    A null key comes first. Rows of one key, be it a third of the table, are put
    in an arbitrary order and can be split.
    """
    rows = cut_lineage(rows.withColumn("order", F.struct(
        F.col(key).alias("key"), F.rand(SEED).alias("tie"))))
    total = rows.agg(F.sum(size)).first()[0] or 0
    full = max(1.0, total / ranges)
    seed = SEED + 1
    splitters = _splitters(rows, F.col(size) * SAMPLES / full, SAMPLES, seed)
    while True:
        ranged = rows.withColumn("span", _range_of(splitters))
        spans = {row["span"]: row for row in ranged.groupBy("span").agg(
            F.sum(size).alias("size"), F.count("*").alias("rows"),
            F.max(size).alias("largest")).collect()}
        over = [span for span, row in spans.items()
                if row["size"] > OVERFULL * full + row["largest"]]
        if not over:
            break
        seed += 1
        more = _splitters(ranged.where(F.col("span").isin(over)),
                          F.col(size) * SAMPLES / full, SAMPLES, seed)
        splitters = sorted({*splitters, *more}, key=lambda row: (
            row["key"] is not None, *([] if row["key"] is None else [row["key"]]), row["tie"]))
    order = range(len(splitters) + 1)
    sizes = [spans[i]["size"] if i in spans else 0 for i in order]
    counts = [spans[i]["rows"] if i in spans else 0 for i in order]
    in_order = Window.partitionBy("span").orderBy("order")
    at = F.col("span") + 1
    return (ranged
            .withColumn("before", F.element_at(_numbers([0, *accumulate(sizes)]), at)
                        + F.sum(size).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
                        - F.col(size))
            .withColumn("number", F.element_at(_numbers([0, *accumulate(counts)]), at)
                        + F.row_number().over(in_order) - 1)
            .withColumn("total", F.lit(total))
            .drop("order", "span"))


def shard(rows: DataFrame, key: str, size: str, shards: int) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    ``size`` is a column of positive whole numbers. Each row goes to the shard in
    whose equal stretch of the total size its middle lies, so that shards differ
    from their even share by less than one row.
    """
    found = placed(rows, key, size, ranges=4 * max(shards, shuffle_partitions(rows)))
    middle = 2 * F.col("before") + F.col(size)
    found = cut_lineage(found.withColumn("shard", F.floor(
        middle.cast("decimal(38,0)") * shards / (2 * F.col("total"))).cast("int")).drop("before", "total"))
    firsts = {row["shard"]: row["first"] for row in
              found.groupBy("shard").agg(F.min("number").alias("first")).collect()}
    return found.withColumn("slot", F.col("number") - F.element_at(
        _numbers([firsts.get(i, 0) for i in range(shards)]), F.col("shard") + 1)).drop("number")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of near equal bytes."""
    text = F.col("text")
    rows = read_table(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"))
    return shard(rows, "doc_id", "size", 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
