"""Rebuilt listing histories, promotions, revisions, price levels, competitors and
boundary files against plain versions of their definitions."""

import datetime as dt
import random
import struct
from decimal import Decimal as D

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pricetide.operators.intervals import expand_to_days
from pricetide.plans import competitors, history, listings, parity
from pricetide.sources import boundaries
from pricetide.sources.schemas import  LISTING_HISTORY

DAY0 = dt.datetime(2024, 1, 1)
ITEM = ["product_id", "currency", "unit"]


def at(day):
    return None if day is None else DAY0 + dt.timedelta(days=day)


@pytest.fixture(scope="module")
def made_up(spark):
    """Versions of 300 invented listings that overlap, repeat, end early or have no price."""
    rng, rows = random.Random(1), []
    for listing in range(300):
        for _ in range(rng.randint(1, 9)):
            start = rng.choice([None, *range(20)] if rng.random() < 0.1 else range(20))
            end = None if rng.random() < 0.15 or start is None else start + rng.randint(-1, 6)
            price = None if rng.random() < 0.05 else D(rng.randint(1, 5))
            rows.append((listing, rng.choice([1, 1, 1, 2]), 7, rng.choice(["CAD", "CAD", "CAD", None]), "kg", price,
                         at(start), at(end), at(rng.randint(0, 3))))
            if rng.random() < 0.1:
                rows.append(rows[-1])
    return rows, spark.createDataFrame(rows, LISTING_HISTORY).repartition(5)


def plain_stretches(rows):
    """Listing -> [start, end, terms], found day by day."""
    found = {}
    least = lambda value: (value is not None, value)
    for listing in sorted({row[0] for row in rows}):
        versions = [row for row in rows if row[0] == listing and row[6] is not None
                    and (row[7] is None or row[7] > row[6])]
        stretches = found[listing] = []
        for day in range(-1, 40):
            live = [row for row in versions if row[6] <= at(day) and (row[7] is None or at(day) < row[7])]
            if not live:
                continue
            terms = max(live, key=lambda row: (row[6], row[8], row[7] or dt.datetime.max, least(row[5]), least(row[3]),
                                               row[4], row[1], row[2]))[1:6]
            if stretches and stretches[-1][1:] == [at(day), terms]:
                stretches[-1][1] = at(day + 1)
            else:
                stretches.append([at(day), at(day + 1), terms])
    return found


def test_rebuilt_history(made_up):
    rows, table = made_up
    expected = [(listing, *terms, start, None if end == at(40) else end)
                for listing, stretches in plain_stretches(rows).items() for start, end, terms in stretches]
    got = [tuple(row) for row in history.rebuilt_history(table).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("max_days", [3, 60])
def test_promotions(made_up, max_days):
    rows, table = made_up
    expected = []
    for listing, parts in plain_stretches(rows).items():
        runs = []
        for i in range(1, len(parts)):
            for j in range(i, len(parts) - 1):
                around = parts[i - 1:j + 2]
                prices = [terms[-1] for _, _, terms in around]
                if (None not in prices and len({terms[:-1] for _, _, terms in around}) == 1
                        and all(a[1] == b[0] for a, b in zip(around, around[1:]))
                        and max(prices[1:-1]) < prices[0] <= prices[-1]
                        and parts[j][1] - parts[i][0] <= dt.timedelta(days=max_days)):
                    runs.append((i, j, prices[0], min(prices[1:-1])))
        expected += [(listing, *parts[i][2][:-1], parts[i][0], parts[j][1], regular, lowest)
                     for i, j, regular, lowest in runs
                     if not any(a <= i and j <= b and (a, b) != (i, j) for a, b, *_ in runs)]
    assert expected
    got = [tuple(row) for row in history.promotion_episodes(table, max_days).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def same(left, right):
    assert left.count() == right.count()
    assert left.select(*right.columns).exceptAll(right).isEmpty()


def test_days_grouped_where_they_are(spark, sf001):
    """The daily reports equal those over one row per listing and day, with no shuffle of days."""
    rows = spark.read.parquet(f"{sf001}/product_listings_history.parquet")
    days = expand_to_days(rows)
    keys = ["calendar_date", *ITEM]
    spread = listings.product_price_spread(rows)
    same(spread, days.groupBy(*keys).agg(F.min("price").alias("min_price"), F.max("price").alias("max_price"),
                                         F.countDistinct("store_id").alias("stores")))
    assert spread._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    dim = spark.createDataFrame([(i, f"d{i % 3}") for i in range(1, 40)], "id long, census_division_id string")
    plain = (days.where("price IS NOT NULL").join(dim, days["store_id"] == dim["id"])
             .groupBy("census_division_id", *keys).agg(F.min(F.struct("price", "store_id")).alias("best"))
             .select("census_division_id", *keys, F.col("best.price").alias("min_price"), "best.store_id"))
    same(listings.cheapest_listing_per_division(rows, dim), plain)


def test_price_spread_makes_no_listing_days(spark, sf001):
    """Versions are only split into months, however many days they last."""
    spread = listings.product_price_spread(spark.read.parquet(f"{sf001}/product_listings_history.parquet"))
    assert spread._jdf.queryExecution().optimizedPlan().toString().count("explode(sequence(") == 1


def test_cheapest_listing_makes_no_listing_days(spark, sf001):
    """Only the days on which a version is the cheapest become rows."""
    dim = spark.createDataFrame([(1, "d1")], "id long, census_division_id string")
    best = listings.cheapest_listing_per_division(
        spark.read.parquet(f"{sf001}/product_listings_history.parquet"), dim)
    assert best._jdf.queryExecution().optimizedPlan().toString().count("explode(sequence(") == 1


def test_price_levels(spark):
    """Least squares with one unknown for each province and item; QC and NB share nothing with the others."""
    rng = random.Random(2)
    offers = [(region, item, rng.randint(1, 50)) for region, items in
              {"ON": range(8), "AB": range(5, 12), "BC": [11, 12], "QC": [20, 21], "NB": [21], "YT": [30]}.items()
              for item in items]
    regions, items = sorted({o[0] for o in offers}), sorted({o[1] for o in offers})
    table = np.zeros((len(offers), len(regions) + len(items)))
    for row, (region, item, _) in zip(table, offers):
        row[regions.index(region)] = row[len(regions) + items.index(item)] = 1
    level = dict(zip(regions, np.linalg.lstsq(table, np.log([price for *_, price in offers]), rcond=None)[0]))
    expected = {}
    for together in (["ON", "AB", "BC"], ["QC", "NB"], ["YT"]):
        mean = np.mean([level[region] for region in together])
        expected |= {region: float(np.exp(level[region] - mean)) for region in together}
    dim = spark.createDataFrame([(i, region, None) for i, region in enumerate([*regions, "Unknown", None])],
                                "id long, region_code string, census_division_id string")
    rows = [(1, regions.index(region), item, None, "kg", D(price), DAY0, at(10), DAY0) for region, item, price in offers]
    rows += [(1, 6, 1, None, "kg", D(9), DAY0, at(10), DAY0), (1, 7, 1, None, "kg", D(9), DAY0, at(10), DAY0)]
    got = parity.regional_price_parity(spark.createDataFrame(rows, LISTING_HISTORY), dim).collect()
    assert {row["region_code"]: row["price_level"] for row in got} == pytest.approx(expected)
    assert {row["region_code"]: row["items"] for row in got}["ON"] == 8


def test_nearest_competitor(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.1/stores.parquet")
    got = {row["id"]: row for row in competitors.nearest_competitor(table).collect()}
    owned = competitors.owned_places(table).toPandas()
    assert len(got) == len(owned) > 200
    for row in owned.itertuples():
        others = owned[owned["owner"] != row.owner]
        assert np.hypot(others["x"] - row.x, others["y"] - row.y).min() == pytest.approx(got[row.id]["distance_m"], abs=1e-3)
        assert got[row.id]["competitor_id"] in set(others["id"])
    alone = competitors.nearest_competitor(table.where("id = 5")).collect()
    assert all(row["competitor_id"] is None and row["distance_m"] is None for row in alone)


def observation(schema, **values):
    return tuple(values.get(name) for name in schema.names)


def shapefile(records):
    """The .shp and .dbf bytes of (deleted, id, rings); no rings make a null shape."""
    shapes, rows = b"", b""
    for i, (deleted, cduid, rings) in enumerate(records):
        body = struct.pack("<i", 0)
        if rings:
            starts = np.cumsum([0, *map(len, rings)])
            body = struct.pack("<i4dii", 5, 0, 0, 0, 0, len(rings), starts[-1])
            body += starts[:-1].astype("<i4").tobytes() + np.array(sum(rings, []), "<f8").tobytes()
        shapes += struct.pack(">ii", i + 1, len(body) // 2) + body
        rows += (b"*" if deleted else b" ") + cduid.encode().ljust(6)
    head = struct.pack(">7i", 9994, 0, 0, 0, 0, 0, 50 + len(shapes) // 2).ljust(100, b"\0")
    field = b"CDUID".ljust(11, b"\0") + b"C" + bytes(4) + bytes([6]) + bytes(15)
    return head + shapes, struct.pack("<4sIHH", b"\3", len(records), 65, 7).ljust(32, b"\0") + field + b"\r" + rows


def test_boundary_files(spark, tmp_path):
    outer, hole = [(0.0, 0.0), (0.0, 9.0), (9.0, 0.0), (0.0, 0.0)], [(1.0, 1.0), (2.0, 1.0), (1.0, 2.0), (1.0, 1.0)]
    shp, dbf = shapefile([(False, "1", [outer, hole]), (True, "2", [hole]), (False, "2", [outer]), (False, "é", [])])
    (tmp_path / "a.SHP").write_bytes(shp)
    (tmp_path / "a.dbf").write_bytes(dbf)
    got = boundaries.read_boundaries(boundaries.files_below(spark, str(tmp_path)), fields={"CDUID": "cduid"}).collect()
    assert {row["cduid"]: [[tuple(point) for point in ring] for ring in row["geom"]] for row in got} == {
        "1": [outer, hole], "2": [outer], "é": []}
    (tmp_path / "a.dbf").rename(tmp_path / "b.dbf")
    with pytest.raises(Exception, match="both required"):
        boundaries.read_boundaries(boundaries.files_below(spark, str(tmp_path))).collect()
