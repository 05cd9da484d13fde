"""A monthly price index per province built from the listing history.

Official consumer price indexes aggregate elementary price relatives with a
geometric mean (a Jevons index) and chain them month to month. The same is
done here for listed prices, so listings can be compared with the official
series:

1. each listing version is split at month boundaries into the days it is
   live in each month; with its store's province weight this gives, per
   (province, month, product, currency, unit), the mean listed price over
   listing-days, without materializing the days;
2. a product's price relative is its mean this month over its mean in the
   previous calendar month (both present and positive);
3. the month's change is the geometric mean of the relatives of the
   province, and the index chains the changes from 100 at the province's
   first month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.operators.intervals import DEFAULT_AS_OF, DEFAULT_START, calendar_end, with_live_bounds
from pricetide.plans.daily import store_weights
from pricetide.session import broadcast_if_small

ITEM = ["product_id", "currency", "unit"]


def monthly_mean_prices(history: DataFrame, dim_store: DataFrame, start=DEFAULT_START,
                        as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mean listed price over the listing-days of each month, per province
    and item; listing-days are weighted by the store's dimension rows."""
    end = calendar_end(as_of)
    bounded = with_live_bounds(history.where(F.col("price").isNotNull())
                               .select("store_id", *ITEM, "price", "effective_from", "effective_to"),
                               start, end)
    weights = broadcast_if_small(store_weights(dim_store).groupBy("id", "region_code")
                                 .agg(F.sum("weight").alias("w")))
    located = bounded.join(weights, bounded["store_id"] == weights["id"]).drop("id")
    month = F.explode(F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"), F.expr("INTERVAL 1 MONTH")))
    split = located.select("region_code", *ITEM, "price", "w", "lo", "hi", month.alias("month"))
    first = F.greatest(F.col("lo"), F.col("month"))
    last = F.least(F.col("hi"), F.last_day("month"))
    days = (F.datediff(last, first) + 1) * F.col("w")
    return (split.groupBy("region_code", "month", *ITEM)
            .agg(F.sum(F.col("price") * days).alias("_price_days"), F.sum(days).alias("_days"))
            .select("region_code", "month", *ITEM,
                    (F.col("_price_days").cast("double") / F.col("_days")).alias("mean_price")))


def listing_price_index(history: DataFrame, dim_store: DataFrame, start=DEFAULT_START,
                        as_of=DEFAULT_AS_OF) -> DataFrame:
    """Monthly chained Jevons index of listed prices per province code
    (NULL and 'Unknown' are groups of their own)."""
    means = monthly_mean_prices(history, dim_store, start, as_of).where(F.col("mean_price") > 0)
    before = Window.partitionBy("region_code", *ITEM).orderBy("month")
    follows = (F.lag("month").over(before) == F.add_months("month", -1)) & F.col("product_id").isNotNull()
    previous = F.when(follows, F.lag("mean_price").over(before))
    relatives = means.select("region_code", "month", F.log(F.col("mean_price") / previous).alias("_log_rel"))
    chained = relatives.groupBy("region_code", "month").agg(
        F.count("_log_rel").alias("items"), F.avg("_log_rel").alias("_log_change"))
    w = Window.partitionBy("region_code").orderBy("month")
    return chained.select(
        "region_code", F.col("month").alias("calendar_month"), "items",
        (F.exp("_log_change") - 1).alias("monthly_change"),
        (F.lit(100.0) * F.exp(F.sum(F.coalesce("_log_change", F.lit(0.0)))
                              .over(w.rowsBetween(Window.unboundedPreceding, 0)))).alias("index"))
