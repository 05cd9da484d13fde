"""Which owners change prices first in their local markets, and who follows them.

A market is a product with its currency and unit in one census division. For each
price change the question is which other owners have a price in force there at that
instant, and whether they change one in the same direction soon after. Both are
running figures over the market's events in order of time, so a sorted pass answers
them without comparing intervals with each other.

Passes are cut into slices of time: each starts with the prices in force at its
beginning and sees the changes that follow just after its end. A busy market is thus
spread over many tasks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.plans.history import OPEN, TERMS, Stretch, each_listing
from pricetide.session import broadcast_if_small, cut_lineage

PRICES = ("listing_id long, store_id long, product_id long, currency string, unit string, "
          "starts_at timestamp_ntz, ends_at timestamp_ntz, direction int")
#: ``terms`` is the number of a census division, currency and unit.
MARKET = ["terms", "product_id"]
#: Days of a slice, at least.
SLICE_DAYS = 28
ORIGIN = "1970-01-01"


def price_directions(stretches: Iterable[Stretch]) -> Iterator[tuple]:
    """(store, product, currency, unit, start, end, direction) of each price: 1 if it
    is higher than the one that it replaces in the same store and market, -1 if lower,
    0 if it replaces none."""
    before = None
    for start, end, (*item, price) in stretches:
        if price is None:
            continue
        replaces = before and before[:2] == (start, item)
        yield *item, start, None if end == OPEN else end, (price > before[2]) - (price < before[2]) if replaces else 0
        before = end, item, price


def numbered(values: DataFrame, name: str) -> DataFrame:
    """The distinct rows of ``values``, each with a number of its own as ``name``."""
    return cut_lineage(values.distinct().withColumn(name, F.monotonically_increasing_id()))


def price_leadership(history: DataFrame, places: DataFrame, owners: DataFrame, days: int = 7) -> DataFrame:
    """One row for each pair of owners that met: ``changes``, the price changes of the
    leader in markets where the follower had a price, ``followed``, those that the
    follower answered in the same direction within ``days``, and their share.

    ``places`` has each store's ``id`` and ``census_division_id``, ``owners`` its
    ``id`` and ``owner``. A price counts in every division of its store.
    """
    length = max(SLICE_DAYS, days)
    slice_of = lambda time: F.floor(F.datediff(time, F.lit(ORIGIN)) / length).cast("int")
    stores = cut_lineage(
        places.where(F.col("census_division_id").isNotNull()).select("id", "census_division_id").distinct()
        .join(owners.where(F.col("owner").isNotNull()).withColumnRenamed("owner", "name"), "id")
        .withColumnRenamed("id", "store_id"))
    # Markets and owners are numbered, because everything below is sorted by them. A null product, currency or
    # unit is a value like any other.
    names = numbered(stores.select("name"), "owner")
    owned = broadcast_if_small(stores.join(names, "name").drop("name"))
    found = cut_lineage(each_listing(history, price_directions, PRICES).join(owned, "store_id").select(
        F.struct("census_division_id", "currency", "unit", F.col("product_id").isNull().alias("no_product")).alias("kind"),
        F.coalesce("product_id", F.lit(0)).alias("product_id"), "owner", "starts_at", "ends_at", "direction"))
    prices = found.join(broadcast_if_small(numbered(found.select("kind"), "terms")), "kind").drop("kind")

    bounds = F.explode(F.array(F.struct(F.col("starts_at").alias("time"), F.lit(1).alias("step")),
                               F.struct(F.col("ends_at").alias("time"), F.lit(-1).alias("step"))))
    steps = (prices.select(*MARKET, "owner", bounds.alias("bound")).where("bound.time IS NOT NULL")
             .groupBy(*MARKET, "owner", "bound.time").agg(F.sum("bound.step").alias("step"))
             .withColumn("slice", slice_of("time")))
    # Prices in force when a slice begins, up to the last slice in which anything happens.
    last = steps.agg(F.max("slice")).first()[0]
    order = Window.partitionBy(*MARKET, "owner").orderBy("slice")
    opening = (steps.groupBy(*MARKET, "owner", "slice").agg(F.sum("step").alias("step"))
               .withColumn("step", F.sum("step").over(order))
               .withColumn("until", F.coalesce(F.lead("slice").over(order), F.lit(last)))
               .where("step > 0 AND until > slice")
               .withColumn("slice", F.explode(F.sequence(F.col("slice") + 1, "until"))).drop("until"))
    present = steps.unionByName(opening, allowMissingColumns=True)

    changes = (prices.where("direction <> 0").groupBy(*MARKET, "owner", F.col("starts_at").alias("time"), "direction")
               .agg(F.count("*").alias("changes")))
    # A change also answers those shortly before it, in the slice that ends.
    answers = changes.drop("changes").withColumn("slice", F.explode(F.array_distinct(F.array(
        slice_of(F.date_sub("time", days)), slice_of("time")))))
    asked = (changes.withColumnRenamed("owner", "leader").withColumn("slice", slice_of("time"))
             .join(present.select(*MARKET, "owner", "slice").distinct(), [*MARKET, "slice"])
             .where(F.col("leader") != F.col("owner")))
    every = (present.unionByName(answers, allowMissingColumns=True)
             .unionByName(asked, allowMissingColumns=True))

    # At one instant prices start and end first, then changes are asked about, then come the answers, which are
    # too early for them.
    kind = F.when(F.col("leader").isNotNull(), 1).when(F.col("direction") != 0, 2).otherwise(0)
    keys = [*MARKET, "owner", "slice"]
    past = Window.partitionBy(*keys).orderBy(F.col("time").asc_nulls_first(), "kind").rowsBetween(
        Window.unboundedPreceding, 0)
    future = Window.partitionBy(*keys).orderBy(F.col("time").desc_nulls_last(), "kind").rowsBetween(
        Window.unboundedPreceding, 0)
    following = lambda sign: F.last(F.when((F.col("kind") == 2) & (F.col("direction") == sign), F.col("time")),
                                    ignorenulls=True).over(future)
    answered = (every.withColumn("kind", kind)
                .withColumn("prices", F.sum("step").over(past))
                .withColumn("next", F.when(F.col("direction") > 0, following(1)).otherwise(following(-1)))
                .where("kind = 1 AND prices > 0"))
    soon = F.col("next") <= F.col("time") + F.lit(dt.timedelta(days=days))
    pairs = answered.groupBy("leader", "owner").agg(
        F.sum("changes").alias("changes"), F.sum(F.when(soon, F.col("changes")).otherwise(0)).alias("followed"))
    return (pairs.join(names.withColumnRenamed("name", "follower"), "owner")
            .join(names.withColumnRenamed("owner", "leader"), "leader")
            .select(F.col("name").alias("leader"), "follower", "changes", "followed",
                    (F.col("followed") / F.col("changes")).alias("follow_share")))
