"""Ordering a whole table without putting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOWEST = -(2 ** 63)


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def range_index(value: Column, starts: Column, count: int) -> Column:
    """How many of the ``count`` ascending ``starts`` are at or below ``value``,
    by binary search."""
    step = 1 << max(0, count.bit_length() - 1)
    steps = []
    while step:
        steps.append(step)
        step >>= 1
    if not count:
        return F.lit(0)
    return F.aggregate(
        F.array(*map(F.lit, steps)), F.lit(0),
        lambda found, step: F.when(
            (found + step <= count)
            & (F.element_at(starts, F.least(found + step, F.lit(count))) <= value),
            found + step).otherwise(found))


def descending_with_next(df: DataFrame, key: str) -> DataFrame:
    """``df`` dealt into ranges of the whole number ``key``, one range to a
    partition, each sorted by descending key and followed by the row that comes
    next in the whole table, marked ``ahead``. After the table's last row comes
    its first. A null key sorts last; rows of one key are sorted by all columns.
    """
    position = F.coalesce(F.col(key).cast("long"), F.lit(LOWEST))
    parts = shuffle_partitions(df)
    shares = [i / parts for i in range(1, parts)]
    cuts = df.agg(F.percentile_approx(position, shares, 10_000)).first()[0] if shares else None
    cuts = sorted(set(cuts or []))
    span = range_index(position, F.array(*map(F.lit, cuts)), len(cuts))
    # One number for each range: the first row of each in descending order.
    tops = dict(df.groupBy(span.alias("span")).agg(F.max(position)).collect())
    spans = sorted(tops)
    follows = {span: above for span, above in zip(spans, spans[1:] + spans[:1])}
    firsts = F.array(*[F.lit(tops.get(i)).cast("long") for i in range(len(cuts) + 1)])
    before = F.array(*[F.lit(follows.get(i)).cast("int") for i in range(len(cuts) + 1)])
    placed = df.withColumn("_span", span)
    index = F.col("_span") + 1
    places = F.when(F.element_at(firsts, index) == position, F.array(
        F.struct(F.col("_span").alias("span"), F.lit(False).alias("ahead")),
        F.struct(F.element_at(before, index).alias("span"), F.lit(True).alias("ahead")),
    )).otherwise(F.array(F.struct(F.col("_span").alias("span"), F.lit(False).alias("ahead"))))
    return (placed.select(*df.columns, F.explode(places).alias("_place"))
            .select(*df.columns, "_place.span", "_place.ahead")
            .repartitionById(len(cuts) + 1, F.col("span"))
            .sortWithinPartitions("ahead", F.col(key).desc_nulls_last(),
                                  *[c for c in df.columns if c != key])
            .drop("span"))
