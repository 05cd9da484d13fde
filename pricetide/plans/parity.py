"""Price levels of provinces over the products that they share.

Every month each province gets a level and each item a price, so that their product
comes as near as possible to the prices found (least squares of logarithms: the
country-product-dummy method). Item prices drop out of the equations, which leaves
one for each province; their coefficients are sums over items that Spark adds up.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.operators.intervals import DEFAULT_AS_OF, DEFAULT_START
from pricetide.plans.indices import ITEM, monthly_mean_prices


def levels(pairs: pd.DataFrame) -> pd.DataFrame:
    """Levels of one month's provinces from the summed coefficients of their pairs.
    Provinces that share items, directly or through others, average zero."""
    regions = sorted(set(pairs["region_code"]))
    place = {region: i for i, region in enumerate(regions)}
    at, to = pairs["region_code"].map(place), pairs["other"].map(place)
    shared, above, items = (np.zeros((len(regions),) * 2) for _ in range(3))
    shared[at, to], above[at, to], items[at, to] = pairs["shared"], pairs["above"], pairs["items"]
    linked = np.linalg.matrix_power((items > 0).astype(float), len(regions)) > 0
    equations = np.diag(items.diagonal()) - shared + linked / linked.sum(axis=1, keepdims=True)
    found = np.linalg.solve(equations, above.diagonal())
    return pd.DataFrame({"calendar_month": pairs["month"].iloc[0], "region_code": regions,
                         "price_level": np.exp(found), "items": items.diagonal().astype("int64")})


def regional_price_parity(history: DataFrame, dim_store: DataFrame, start=DEFAULT_START,
                          as_of=DEFAULT_AS_OF) -> DataFrame:
    """Monthly price level of each province, 1 being the average of those it can be
    compared with, and the number of its items. An item has one row per province, so
    the lists and pairs made here stay as small as the number of provinces."""
    prices = (monthly_mean_prices(history.where(F.col("price") > 0),
                                  dim_store.where(F.col("region_code") != "Unknown"), start, as_of)
              .select("month", *ITEM, "region_code", F.log("mean_price").alias("price")))
    items = prices.groupBy("month", *ITEM).agg(F.collect_list(F.struct("region_code", "price")).alias("places"),
                                               F.avg("price").alias("mean"))
    pairs = (items.select("month", "places", "mean", F.inline("places"))
             .select("month", "region_code", (F.col("price") - F.col("mean")).alias("above"),
                     (1 / F.size("places")).alias("shared"), F.explode("places.region_code").alias("other"))
             .groupBy("month", "region_code", "other")
             .agg(F.sum("shared").alias("shared"), F.sum("above").alias("above"), F.count("*").alias("items")))
    return pairs.groupBy("month").applyInPandas(
        levels, "calendar_month date, region_code string, price_level double, items long")
