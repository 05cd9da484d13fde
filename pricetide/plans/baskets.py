"""The few stores of each division that together sell a basket of goods most cheaply.

Whoever shops in several stores divides the basket between them. For each part of a
basket only its cheapest store matters, so a division with any number of stores comes
down to one store for each subset of items. Tasks find these by themselves and Spark
keeps the best; the best ways to divide the basket are then put together from them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.operators.intervals import DEFAULT_AS_OF, calendar_end, live_on

#: Items of a basket: product, currency and unit.
Item = tuple[int, str | None, str | None]
ITEM = ["product_id", "currency", "unit"]
DEFAULT_ITEMS, MOST_ITEMS = 10, 14
#: Cost of what a store doesn't sell, in millionths; a basket of prices stays below it.
MISSING = 2 ** 58


def common_items(offers: DataFrame, items: int = DEFAULT_ITEMS) -> list[Item]:
    """The items in Canadian dollars with most offers."""
    counts = offers.where("currency = 'CAD'").groupBy(*ITEM).count()
    most = counts.orderBy(F.desc("count"), "product_id", F.col("unit").asc_nulls_last()).limit(items)
    return [tuple(row)[:3] for row in most.collect()]


def place_in(basket: list[Item]) -> Column:
    """Which item of the basket a row offers, from 0; null if none."""
    same = lambda item: F.lit(True) if not item else F.col(ITEM[3 - len(item)]).eqNullSafe(F.lit(item[0])) & same(item[1:])
    return F.coalesce(*[F.when(same(item), F.lit(i)) for i, item in enumerate(basket)], F.lit(None).cast("int"))


def subset_costs(prices: np.ndarray) -> np.ndarray:
    """For each row of item prices the cost of every subset; bit i stands for item i."""
    costs = np.zeros((len(prices), 1), np.int64)
    for price in prices.T:
        costs = np.hstack([costs, np.minimum(costs + price[:, None], MISSING)])
    return costs


def cheapest_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each division and subset of items the cheapest of this task's stores."""
    best: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        if not batch.num_rows:
            continue
        costs = subset_costs(np.asarray(batch.column("prices").flatten()).reshape(batch.num_rows, -1))
        stores = batch.column("store_id").to_numpy()
        divisions = np.array(batch.column("census_division_id").to_pylist(), object)
        for division in set(divisions):
            rows = np.flatnonzero(divisions == division)
            rows = rows[np.argsort(stores[rows])]
            first = costs[rows].argmin(axis=0)
            found = costs[rows][first, np.arange(costs.shape[1])], stores[rows][first]
            if division in best:
                cost, store = best[division]
                better = (found[0] < cost) | (found[0] == cost) & (found[1] < store)
                found = np.where(better, found[0], cost), np.where(better, found[1], store)
            best[division] = found
    for division, (cost, store) in best.items():
        parts = np.flatnonzero(cost < MISSING)[1:]
        yield pa.RecordBatch.from_arrays(
            [pa.array([division] * len(parts), pa.string()), pa.array(parts), pa.array(cost[parts]), pa.array(store[parts])],
            names=["census_division_id", "part", "cost", "store_id"])


def chosen_stores(parts: dict[int, tuple[int, int]], most: int) -> tuple[int, ...]:
    """The stores to shop at, from the cost and store of each part of the basket: most
    items first, then the lowest cost, the fewest stores and the smallest ids."""
    single = {part: (cost, 1, (store,)) for part, (cost, store) in parts.items()}
    best = dict(single)
    for _ in range(most - 1):
        wider = dict(best)
        for part, (cost, _, stores) in single.items():
            for rest, (others, _, more) in best.items():
                if not part & rest:
                    union = tuple(sorted({*stores, *more}))
                    found = cost + others, len(union), union
                    if part | rest not in wider or found < wider[part | rest]:
                        wider[part | rest] = found
        best = wider
    return min((-part.bit_count(), *found) for part, found in best.items())[-1]


def cheapest_basket_stores(history: DataFrame, places: DataFrame, as_of=DEFAULT_AS_OF, max_stores: int = 3,
                           basket: list[Item] | None = None) -> DataFrame:
    """Per division and item of the ``basket``: where to buy it on the day after
    ``as_of`` and its price, shopping in at most ``max_stores`` stores.

    Without a ``basket``, of at most MOST_ITEMS items, it is the items offered most.
    ``places`` has each store's ``id`` and ``census_division_id``.
    """
    offers = live_on(history, calendar_end(as_of)).where("price > 0")
    basket = common_items(offers) if basket is None else list(dict.fromkeys(basket))
    if len(basket) > MOST_ITEMS:
        raise ValueError(f"a basket has at most {MOST_ITEMS} items")
    lowest = (offers.withColumn("item", place_in(basket)).where("item IS NOT NULL")
              .groupBy("store_id", "item").agg(F.min("price").alias("price")))
    stores = places.where("census_division_id IS NOT NULL").select(F.col("id").alias("store_id"), "census_division_id")
    micros = [F.coalesce(F.max(F.when(F.col("item") == i, (F.col("price") * 1_000_000).cast("long"))), F.lit(MISSING))
              for i in range(max(1, len(basket)))]
    shelves = lowest.groupBy("store_id").agg(F.array(*micros).alias("prices")).join(stores.distinct(), "store_id")
    parts = (shelves.mapInArrow(cheapest_parts, "census_division_id string, part long, cost long, store_id long")
             .groupBy("census_division_id", "part").agg(F.min(F.struct("cost", "store_id")).alias("best"))
             .select("census_division_id", "part", "best.*"))

    def choose(rows: pa.Table) -> pa.Table:
        found = dict(zip(rows["part"].to_pylist(), zip(rows["cost"].to_pylist(), rows["store_id"].to_pylist())))
        stores = chosen_stores(found, max_stores)
        return pa.table({"census_division_id": rows["census_division_id"].slice(0, 1).to_pylist() * len(stores),
                         "store_id": pa.array(stores, pa.int64())})

    chosen = parts.groupBy("census_division_id").applyInArrow(choose, "census_division_id string, store_id long")
    bought = (chosen.join(lowest, "store_id").groupBy("census_division_id", "item")
              .agg(F.min(F.struct("price", "store_id")).alias("best")))
    named = [F.element_at(F.array(*[F.lit(item[i]).cast(kind) for item in basket] or [F.lit(None).cast(kind)]),
                          F.col("item") + 1).alias(name)
             for i, (name, kind) in enumerate(zip(ITEM, ["long", "string", "string"]))]
    return bought.select("census_division_id", *named, "best.*")
