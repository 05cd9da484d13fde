"""Where to buy a basket, against trying every choice of stores. Offers are invented."""

import random
from decimal import Decimal as D
from itertools import combinations

import pytest
from test_market import at

from pricetide.plans.baskets import cheapest_basket_stores, common_items
from pricetide.sources.schemas import LISTING_HISTORY

BASKET = [(1, "CAD", "kg"), (2, "CAD", None), (3, None, "kg"), (4, "CAD", "kg"), (5, "CAD", "kg")]


@pytest.fixture(scope="module")
def offers():
    """Sixty offers of few different prices, so that many choices cost the same."""
    draw = random.Random(4)
    return [(i, draw.randrange(12), *draw.choice([*BASKET, (1, "cad", "kg"), (2, "CAD", "kg")]),
             D(draw.choice([0, 1, 2, 2, 3])), at(0), None, at(0)) for i in range(60)]


def best_choice(offers, stores, most):
    """Item -> (price, store) for the best choice of stores."""
    prices = {}
    for _, store, *item, price, _, _, _ in offers:
        if tuple(item) in BASKET and price > 0 and store in stores:
            prices[store, tuple(item)] = min(price, prices.get((store, tuple(item)), price))
    ranked = []
    for count in range(1, most + 1):
        for chosen in combinations(sorted({store for store, _ in prices}), count):
            bought = {item: min((prices[store, item], store) for store in chosen if (store, item) in prices)
                      for item in BASKET if any((store, item) in prices for store in chosen)}
            ranked.append((-len(bought), sum(price for price, _ in bought.values()), count, chosen, bought))
    return min(ranked, key=lambda rank: rank[:4])[4] if ranked else {}


@pytest.mark.parametrize("most", [1, 2, 3])
def test_every_choice_of_stores(spark, offers, most):
    places = {store: [f"d{store % 3}", "all"] for store in range(12)}
    table = spark.createDataFrame(offers + offers[:5], LISTING_HISTORY).repartition(4)
    where = spark.createDataFrame([(store, place) for store in places for place in [*places[store], None]],
                                  "id long, census_division_id string")
    got = cheapest_basket_stores(table, where, at(5), most, BASKET).collect()
    want = {(place, item): best for place in ["d0", "d1", "d2", "all"]
            for item, best in best_choice(offers, {store for store in places if place in places[store]}, most).items()}
    assert {(row[0], tuple(row[1:4])): tuple(row[4:]) for row in got} == want and len(got) == len(want)


def test_basket_of_the_commonest_items(spark):
    rows = [(i, 1, product, currency, unit, D(1), at(0), None, at(0)) for i, (product, currency, unit) in enumerate(
        [(7, "CAD", "kg")] * 3 + [(8, "CAD", None), (8, "CAD", "g"), (9, "USD", "g"), (9, "USD", "g"), (2, "CAD", "g")])]
    table = spark.createDataFrame(rows, LISTING_HISTORY)
    assert common_items(table, 3) == [(7, "CAD", "kg"), (2, "CAD", "g"), (8, "CAD", "g")]
    nowhere = spark.createDataFrame([(1, None)], "id long, census_division_id string")
    assert cheapest_basket_stores(table, nowhere, at(5)).collect() == []
    assert cheapest_basket_stores(table.limit(0), nowhere, at(5)).collect() == []
