"""Versioned facts against a daily calendar.

A version with validity ``(effective_from, effective_to]`` is live on day D
when ``effective_from < D 00:00 <= effective_to`` (a NULL end is open, a NULL
start never matches). A version therefore first counts on the day after it
starts and last counts on the day its end falls on. Everything here works on
the clipped bounds ``lo = date(from) + 1`` and ``hi = date(to)``, so no range
join (a nested loop in Spark) is ever planned.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DEFAULT_START = dt.date(2023, 7, 25)
DEFAULT_AS_OF = dt.date(2024, 12, 31)


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def calendar_end(as_of, lookahead_days: int = 1) -> dt.date:
    """Last calendar day: ``as_of`` plus the look-ahead (tomorrow by default)."""
    return as_date(as_of) + dt.timedelta(days=lookahead_days)


def calendar(spark: SparkSession, start=DEFAULT_START, as_of=DEFAULT_AS_OF,
             lookahead_days: int = 1) -> DataFrame:
    """One row per day from ``start`` through ``as_of + lookahead_days``, inclusive."""
    first = as_date(start)
    days = (calendar_end(as_of, lookahead_days) - first).days + 1
    return spark.range(max(days, 0)).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("calendar_date")
    )


def first_live_day(start: Column) -> Column:
    return F.date_add(F.to_date(start), 1)


def last_live_day(end: Column) -> Column:
    return F.to_date(end)


def midnight(day) -> Column:
    """Start of ``day``. Written as text: a Python datetime would be shifted to the
    session's time zone."""
    return F.lit(f"{as_date(day)} 00:00:00").cast("timestamp_ntz")


def with_live_bounds(history: DataFrame, start=DEFAULT_START, end=None,
                     from_col: str = "effective_from", to_col: str = "effective_to") -> DataFrame:
    """Add ``lo``/``hi``: the first and last live day clipped to [start, end];
    rows live on no day of that range are dropped, by plain comparisons that let
    Parquet skip versions of other times."""
    end = as_date(end) if end is not None else calendar_end(DEFAULT_AS_OF)
    first, last = F.lit(as_date(start)), F.lit(end)
    lo = F.greatest(first_live_day(F.col(from_col)), first)
    hi = F.least(F.coalesce(last_live_day(F.col(to_col)), last), last)
    return (history
            .where(F.col(from_col) < midnight(end))
            .where(F.col(to_col).isNull() | (F.col(to_col) >= midnight(start)))
            .withColumn("lo", lo)
            .withColumn("hi", hi)
            .where(F.col("lo") <= F.col("hi")))


def live_days(lo: str = "lo", hi: str = "hi") -> Column:
    """Number of live days of a bounded version."""
    return (F.datediff(F.col(hi), F.col(lo)) + 1).cast("long")


def expand_to_days(history: DataFrame, start=DEFAULT_START, end=None,
                   from_col: str = "effective_from", to_col: str = "effective_to") -> DataFrame:
    """One row per version per live day in [start, end], as ``calendar_date``."""
    bounded = with_live_bounds(history, start, end, from_col, to_col)
    return (bounded
            .withColumn("calendar_date", F.explode(F.sequence(F.col("lo"), F.col("hi"))))
            .drop("lo", "hi"))


def expand_months(history: DataFrame, keys: list[str], start=DEFAULT_START, end=None) -> DataFrame:
    """One row per version and ``calendar_month`` in which it is live, with its live days
    there as the bits of ``days``: bit 1 is the first of the month. The rows are dealt by
    ``keys`` and month, so a hot key is spread over as many tasks as it has months."""
    bounded = with_live_bounds(history, start, end)
    month = F.explode(F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"), F.expr("INTERVAL 1 MONTH")))
    first = F.dayofmonth(F.greatest("lo", "calendar_month"))
    last = F.dayofmonth(F.least("hi", F.last_day("calendar_month")))
    return (bounded.withColumn("calendar_month", month)
            .withColumn("first", first).withColumn("last", last)
            .withColumn("days", F.expr("shiftleft(1L, last + 1) - shiftleft(1L, first)"))
            .drop("lo", "hi", "first", "last").repartition(*keys, "calendar_month"))


def has_day(days: str, day: int) -> Column:
    return F.col(days).bitwiseAND(F.lit(1 << day)) != 0


def unseen_days(group: list[str], *order: str) -> Column:
    """The bits of ``days`` that no earlier version of the group and month has, by ``order``."""
    earlier = (Window.partitionBy(*group, "calendar_month").orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, -1))
    return F.col("days").bitwiseAND(F.bitwise_not(F.coalesce(F.bit_or("days").over(earlier), F.lit(0).cast("long"))))


def aggregate_days(months: DataFrame, keys: list[str], measures: dict[str, Callable[[int], Column]]) -> DataFrame:
    """One row per ``keys`` and ``calendar_date`` with live versions. ``months`` comes from
    ``expand_months``; a measure gives the aggregate for a day of the month.

    All days of a month are aggregated side by side, so versions never become one row
    for each day, and a task holds one entry for each group and month.
    """
    days = F.array(*[F.struct(*[measure(day).alias(name) for name, measure in measures.items()])
                     for day in range(1, 32)])
    by_month = months.groupBy(*keys, "calendar_month").agg(F.bit_or("days").alias("days"), days.alias("values"))
    return (by_month.select(*keys, "calendar_month", "days", F.posexplode("values").alias("day", "value"))
            .where("shiftright(days, day + 1) & 1 = 1")
            .select(F.date_add("calendar_month", F.col("day")).alias("calendar_date"), *keys, "value.*"))


def live_on(history: DataFrame, day, start=DEFAULT_START,
            from_col: str = "effective_from", to_col: str = "effective_to") -> DataFrame:
    """Versions live on the single ``day`` (which must lie in the calendar);
    a plain filter that Parquet can push down, no expansion."""
    d = as_date(day)
    if d < as_date(start):
        return history.limit(0)
    return history.where(
        (F.col(from_col) < midnight(d))
        & (F.col(to_col).isNull() | (F.col(to_col) >= midnight(d)))
    )


def day_changes(bounded: DataFrame, weight: Column, measures: dict[str, Column],
                keys: list[str]) -> DataFrame:
    """Signed changes at the bounds of each version: ``+weight * measure`` on
    ``lo`` and ``-weight * measure`` on ``hi + 1``, one row per bound.

    A running total of these changes over days gives each day's value, so
    the work grows with versions instead of versions x days alive.
    """
    bound = F.explode(F.array(
        F.struct(F.col("lo").alias("day"), F.lit(1).alias("sign")),
        F.struct(F.date_add(F.col("hi"), 1).alias("day"), F.lit(-1).alias("sign")),
    ))
    exploded = bounded.select(
        *keys, weight.alias("_w"),
        *[expr.alias(name) for name, expr in measures.items()],
        bound.alias("_b"),
    )
    signed = F.col("_w") * F.col("_b.sign")
    return exploded.select(
        *keys, F.col("_b.day").alias("calendar_date"),
        *[(signed * F.col(name)).alias(name) for name in measures],
    )


def active_per_day(bounded: DataFrame, entity: list[str], groups: list[str], end,
                   out: str = "active") -> DataFrame:
    """Number of distinct entities live per group and day, without expanding days.

    ``bounded`` holds versions with ``lo``/``hi`` bounds. Per (group, entity),
    signed changes at the bounds are summed per day and a running total marks
    the days the entity is live (overlapping versions count once). Each
    switch on or off becomes a +1/-1 change of its group, and a second running
    total gives the count per day. Windows hold at most one row per change
    day of one entity or group, so a hot entity or group stays small.
    Returns (groups..., calendar_date, out) for days with a positive count.
    """
    last = as_date(end)
    keyed = day_changes(bounded, F.lit(1), {"_d": F.lit(1).cast("long")}, [*groups, *entity])
    per_day = keyed.groupBy(*groups, *entity, "calendar_date").agg(F.sum("_d").alias("_d"))
    w = Window.partitionBy(*groups, *entity).orderBy("calendar_date")
    live = per_day.withColumn("_n", F.sum("_d").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    switched = (live.withColumn("_on", (F.col("_n") > 0).cast("long"))
                .withColumn("_was", F.coalesce(F.lag("_on").over(w), F.lit(0).cast("long")))
                .where(F.col("_on") != F.col("_was"))
                .groupBy(*groups, "calendar_date").agg(F.sum(F.col("_on") - F.col("_was")).alias("_s")))
    g = Window.partitionBy(*groups).orderBy("calendar_date")
    states = (switched.withColumn(out, F.sum("_s").over(g.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("_next", F.lead("calendar_date").over(g))
              .where((F.col(out) > 0) & (F.col("calendar_date") <= F.lit(last))))
    stop = F.least(F.coalesce(F.date_sub(F.col("_next"), 1), F.lit(last)), F.lit(last))
    return states.select(*groups, F.explode(F.sequence(F.col("calendar_date"), stop)).alias("calendar_date"),
                         F.col(out).cast("long").alias(out))
