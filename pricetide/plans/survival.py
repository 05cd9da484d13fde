"""How long listed prices last, with prices that still run taken into account."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.operators.intervals import DEFAULT_AS_OF, as_date
from pricetide.plans.history import TERMS, Stretch, each_listing

DAY = dt.timedelta(days=1)
PRODUCT, PRICE = TERMS.index("product_id"), TERMS.index("price")


def price_ages(stretches: Iterable[Stretch], until: dt.datetime) -> Iterator[tuple]:
    """(product, age in days, whether it changed then) of each price as known at
    ``until``. A price that ran on or went with its offer has only reached its age."""
    for (start, end, terms), after in pairwise(chain(stretches, [None])):
        if terms[PRICE] is None or start >= until:
            continue
        changed = (end < until and after is not None and after[0] == end
                   and after[2][PRICE] not in (None, terms[PRICE]))
        yield terms[PRODUCT], -((start - min(end, until)) // DAY), changed


def price_duration_survival(history: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per product and age in days at which prices changed: the prices that reached that
    age, those that changed at it, and the chance to last longer (Kaplan-Meier).

    Prices are counted per product and age before anything is put in order, so the
    order concerns as many rows as a product has ages, however many prices it has.
    """
    until = dt.datetime.combine(as_date(as_of), dt.time()) + DAY
    ages = each_listing(history, lambda stretches: price_ages(stretches, until),
                        "listing_id long, product_id long, days int, changed boolean")
    counts = ages.groupBy("product_id", "days").agg(
        F.count("*").alias("prices"), F.count_if("changed").alias("changed"))
    older = Window.partitionBy("product_id").orderBy(F.desc("days"))
    younger = Window.partitionBy("product_id").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    return (counts.withColumn("at_risk", F.sum("prices").over(older)).where("changed > 0")
            .withColumn("survival", F.product(1 - F.col("changed") / F.col("at_risk")).over(younger))
            .select("product_id", "days", "at_risk", "changed", "survival"))
