"""Estimates over listing-days that avoid exact distinct counts, sorts or full scans.

Listing-days are never materialized where a version's number of live days
can stand in for them as a weight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.operators.intervals import (
    DEFAULT_AS_OF,
    DEFAULT_START,
    calendar_end,
    day_changes,
    live_days,
    live_on,
    with_live_bounds,
)
from pricetide.plans.daily import store_weights
from pricetide.session import broadcast_if_small


def approx_distinct_products_by_division(history: DataFrame, dim_store: DataFrame,
                                         as_of=DEFAULT_AS_OF, start=DEFAULT_START,
                                         rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct products live on as_of + 1 per division."""
    live = live_on(history.select("store_id", "product_id", "effective_from", "effective_to"),
                   calendar_end(as_of), start)
    pairs = broadcast_if_small(dim_store.where(F.col("census_division_id").isNotNull())
                               .select("id", "census_division_id").distinct())
    return (live.join(pairs, live["store_id"] == pairs["id"])
            .groupBy("census_division_id")
            .agg(F.approx_count_distinct("product_id", rsd).cast("long").alias("est_products")))


def approx_heavy_products(history: DataFrame, as_of=DEFAULT_AS_OF, start=DEFAULT_START,
                          share: float = 0.01) -> DataFrame:
    """Products with at least ``share`` of all listing-days.

    Each version contributes its live days, so counts are exact sums over
    versions (one partial aggregate per product) rather than sketches.
    """
    bounded = with_live_bounds(history.select("product_id", "effective_from", "effective_to"),
                               start, calendar_end(as_of))
    counts = bounded.groupBy("product_id").agg(F.sum(live_days()).alias("est_listing_days"))
    total = counts.agg(F.sum("est_listing_days")).first()[0] or 0
    return (counts.where(F.col("est_listing_days") >= F.lit(total * share))
            .select("product_id", F.col("est_listing_days").cast("long")))


def approx_price_quantiles(history: DataFrame, as_of=DEFAULT_AS_OF, start=DEFAULT_START) -> DataFrame:
    """Median and 90th percentile of price over live listing-days per product,
    currency and unit, at ranks ceil(0.5 n) and ceil(0.9 n).

    Versions are weighted by their live days and summed per (group, price),
    so a group costs as much as its number of distinct prices; the ranks are
    then found with one running total per group.
    """
    keys = ["product_id", "currency", "unit"]
    bounded = with_live_bounds(
        history.where(F.col("price").isNotNull())
        .select(*keys, "price", "effective_from", "effective_to"), start, calendar_end(as_of))
    weighted = bounded.groupBy(*keys, "price").agg(F.sum(live_days()).alias("_w"))
    w = Window.partitionBy(*keys).orderBy("price")
    cum = (weighted.withColumn("_cum", F.sum("_w").over(w.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("_n", F.sum("_w").over(Window.partitionBy(*keys))))
    return cum.groupBy(*keys).agg(
        F.min(F.when(F.col("_cum") >= F.ceil(F.col("_n") * 0.5), F.col("price"))).alias("p50"),
        F.min(F.when(F.col("_cum") >= F.ceil(F.col("_n") * 0.9), F.col("price"))).alias("p90"),
    )


def approx_national_mean_price(history: DataFrame, dim_store: DataFrame, as_of=DEFAULT_AS_OF,
                               start=DEFAULT_START, fraction: float = 0.01,
                               seed: int = 17) -> DataFrame:
    """Daily national mean price per product, currency and unit from a sample of
    the listing versions.

    A version is drawn with the chance that a sample of ``fraction`` of all
    listing-days would hold one of its days, counts on every day it is live, and
    weighs the inverse of that chance. Signed changes at its first and last day
    are summed up over the days, so no listing-days are made.
    """
    keys = ["product_id", "currency", "unit"]
    end = calendar_end(as_of)
    weights = broadcast_if_small(store_weights(dim_store).groupBy("id").agg(F.sum("weight").alias("w")))
    bounded = with_live_bounds(
        history.where(F.col("price").isNotNull())
        .select("store_id", *keys, "price", "effective_from", "effective_to"), start, end)
    chance = 1 - F.pow(F.lit(1 - fraction), live_days())
    sample = bounded.withColumn("_chance", chance).where(F.rand(seed) < F.col("_chance"))
    located = sample.join(weights, sample["store_id"] == weights["id"])
    changes = (day_changes(located, F.lit(1),
                           {"_drawn": F.lit(1), "_rows": F.col("w") / F.col("_chance"),
                            "_sum": F.col("price").cast("double") * F.col("w") / F.col("_chance")}, keys)
               .groupBy(*keys, "calendar_date")
               .agg(*[F.sum(name).alias(name) for name in ("_drawn", "_rows", "_sum")]))
    by_day = Window.partitionBy(*keys).orderBy("calendar_date")
    running = by_day.rowsBetween(Window.unboundedPreceding, 0)
    until = F.least(F.coalesce(F.date_sub(F.lead("calendar_date").over(by_day), 1), F.lit(end)), F.lit(end))
    states = changes.select(
        *keys, "calendar_date", until.alias("_until"), F.sum("_drawn").over(running).alias("_drawn"),
        F.try_divide(F.sum("_sum").over(running), F.sum("_rows").over(running)).alias("est_avg_price"))
    return (states.where((F.col("_drawn") > 0) & (F.col("calendar_date") <= F.col("_until")))
            .select(F.explode(F.sequence("calendar_date", "_until")).alias("calendar_date"), *keys, "est_avg_price"))
