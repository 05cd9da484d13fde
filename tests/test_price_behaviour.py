"""How long prices last and who leads their changes, against plain counts over the
same invented listings."""

import datetime as dt
import math
from collections import Counter, defaultdict
from decimal import Decimal as D

import pyarrow as pa
import pytest
from test_market import at, made_up, plain_stretches

from pricetide.plans import history, indices, leadership, survival
from pricetide.sources.schemas import LISTING_HISTORY


def test_columns_are_read_in_bulk():
    """Values equal those read row by row, and rows with equal prices share one object."""
    prices = pa.array([D("1.5"), None, D("1.5")], pa.decimal128(18, 6))
    times = pa.array([at(1), None, dt.datetime.max], pa.timestamp("us"))
    for column in (prices, times, pa.array([None, 2**60 + 1]), pa.array(["kg", None]), pa.array([None], pa.string())):
        assert history.plain_values(column) == column.to_pylist()
    first, _, last = history.plain_values(prices)
    assert first is last


def test_index_chains_successive_months(spark):
    """Made-up prices: a gap breaks the chain, a null currency is a currency, and no join is needed."""
    prices = [("CAD", 1, 10), ("CAD", 2, 20), ("CAD", 4, 80), (None, 2, 3), (None, 3, 6)]
    rows = [(1, 1, 7, currency, "kg", D(price), dt.datetime(2024, month, 2), dt.datetime(2024, month, 9), at(0))
            for currency, month, price in prices]
    places = spark.createDataFrame([(1, "ON", None)], "id long, region_code string, census_division_id string")
    got = indices.listing_price_index(spark.createDataFrame(rows, LISTING_HISTORY), places)
    assert [(row["calendar_month"].month, row["items"], row["index"]) for row in got.orderBy("calendar_month").collect()] == [
        (1, 0, 100), (2, 1, pytest.approx(200)), (3, 1, pytest.approx(400)), (4, 0, pytest.approx(400))]
    assert got._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1  # With the stores.


def test_price_durations(made_up):
    rows, table = made_up
    until, prices = at(12), []
    for stretches in plain_stretches(rows).values():
        for (start, end, terms), after in zip(stretches, [*stretches[1:], None]):
            if terms[4] is None or start >= until:
                continue
            changed = end < until and after and after[0] == end and after[2][4] not in (None, terms[4])
            prices.append((terms[1], math.ceil((min(end, until) - start) / dt.timedelta(days=1)), bool(changed)))
    want, left = {}, 1.0
    for days in sorted({days for _, days, changed in prices if changed}):
        risk = sum(other >= days for _, other, _ in prices)
        changes = prices.count((7, days, True))
        left *= 1 - changes / risk
        want[7, days] = risk, changes, pytest.approx(left)
    got = survival.price_duration_survival(table, at(11)).collect()
    assert {(row[0], row[1]): tuple(row[2:]) for row in got} == want and len(got) == len(want) > 3
    repeated = survival.price_duration_survival(table.union(table), at(11)).collect()
    assert sorted(repeated) == sorted(got)


@pytest.mark.parametrize("days, scale", [(2, 1), (3, 40)])
def test_price_leadership(spark, made_up, days, scale, monkeypatch):
    """Every change against every price and change of other owners in its market. With
    few days to a slice, prices and answers lie in other slices than the change."""
    monkeypatch.setattr(leadership, "SLICE_DAYS", 4 if scale == 1 else 28)
    rows, table = made_up
    # Stores 1 and 2 sell every listing; more owners come from splitting the listings.
    rows = [(row[0], row[0] % 5 * 10 + row[1], *row[2:]) for row in rows]
    table = spark.createDataFrame(rows, table.schema)
    places = {store: ["a"] if store % 3 else ["a", "b"] for store in {row[1] for row in rows} if store != 42}
    owners = {store: f"owner {store // 10 % 4}" for store in places if store != 41}
    prices = []
    for stretches in plain_stretches(rows).values():
        before = None
        for start, end, terms in stretches:
            if terms[4] is None:
                continue
            last = before and before[1] == start and before[2][:4] == terms[:4]
            step = (terms[4] > before[2][4]) - (terms[4] < before[2][4]) if last else 0
            before = start, end, terms
            for place in places.get(terms[0], []):
                if terms[0] in owners:
                    prices.append(((place, *terms[1:4]), owners[terms[0]], start, end, step))
    markets = defaultdict(list)
    for market, *price in prices:
        markets[market].append(price)
    changes, followed = Counter(), Counter()
    for found in markets.values():
        for leader, time, _, step in found:
            for other in {price[0] for price in found if step and price[0] != leader and price[1] <= time < price[2]}:
                changes[leader, other] += 1
                followed[leader, other] += any(
                    price[0] == other and price[3] == step and time < price[1] <= time + dt.timedelta(days=days)
                    for price in found)
    got = leadership.price_leadership(
        table, spark.createDataFrame([(store, place) for store in places for place in places[store]] * 2,
                                     "id long, census_division_id string"),
        spark.createDataFrame(list(owners.items()), "id long, owner string"), days)
    sorts = [line for line in got._jdf.queryExecution().sparkPlan().toString().splitlines() if "Window [" in line]
    assert sorts and not any("market" in line for line in sorts)  # Markets are numbers there.
    got = got.collect()
    assert {(row["leader"], row["follower"]): (row["changes"], row["followed"]) for row in got} == {
        pair: (changes[pair], followed[pair]) for pair in changes} and len(got) == 12
    assert all(row["follow_share"] == row["followed"] / row["changes"] for row in got) and any(followed.values())
