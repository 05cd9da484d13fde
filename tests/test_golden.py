"""Semantics on small invented rows: region codes, labels, monthly changes,
keys, projection, coverage and the daily metrics end to end."""

import datetime as dt
import hashlib
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pricetide.functions.keys import exact_ratio
from pricetide.functions.projection import EPSG_3347, LambertConformalConic
from pricetide.functions.regions import PROVINCE_IDS, PROVINCE_LABELS, region_from_id, region_from_label
from pricetide.operators.spatial import covers_pairs
from pricetide.plans import dimensions
from pricetide.sources.schemas import CENSUS_DIVISIONS, CPI_OBSERVATIONS, LISTING_HISTORY, STORES

D = Decimal


def test_region_labels(spark):
    labels = list(PROVINCE_LABELS) + ["Canada", "QC", "ontario", "Ontario ", "Toronto, Ontario", None]
    df = spark.createDataFrame([(v,) for v in labels], "label string")
    got = dict(df.select("label", region_from_label(F.col("label")).alias("c")).collect())
    for label, code in PROVINCE_LABELS.items():
        assert got[label] == code
    assert got["Canada"] is None
    for odd in ("QC", "ontario", "Ontario ", "Toronto, Ontario", None):
        assert got[odd] == "Unknown"


def test_region_ids(spark):
    ids = list(PROVINCE_IDS) + ["99", " 35", None]
    df = spark.createDataFrame([(v,) for v in ids], "pruid string")
    got = dict(df.select("pruid", region_from_id(F.col("pruid")).alias("c")).collect())
    for key, code in PROVINCE_IDS.items():
        assert got[key] == code
    assert got["99"] == got[" 35"] == got[None] == "Unknown"


LABEL_CASES = [
    ("Ground beef, per kilogram", "ground beef", D("1.00"), "kg"),
    ("Butter, 454 grams", "butter", D("454.00"), "g"),
    ("Soy milk, 1.89 litres", "soy milk", D("1.89"), "L"),
    ("Dressing, 475 millilitres", "dressing", D("475.00"), "mL"),
    ("Eggs, 1 dozen", "eggs", D("1.00"), "dozen"),
    ("Tea (20 bags)", "tea ", D("20.00"), "bags"),
    ("Lemons, unit ", "lemons", D("1.00"), "unit"),
    ("Milk, 2%, 4 litres", "milk, 2%", D("2.00"), "L"),
    ("Rice (900 grams)", "rice ", D("900.00"), "Unknown"),
    ("Bananas", None, D("1.00"), "Unknown"),
    (None, None, D("1.00"), "Unknown"),
]


def _cpi(spark, rows):
    full = [(ref, geo, "d", "All-items", "2002=100", "units", "v", "1", value, None, None, None, 1)
            for ref, geo, value in rows]
    return spark.createDataFrame(full, CPI_OBSERVATIONS)


def test_exact_ratio_rounding(spark):
    df = spark.createDataFrame([(D("200.02"), D("200.01")), (D("-1"), D("3")), (D("1"), D("8"))],
                               "a decimal(18,6), b decimal(18,6)")
    got = [r[0] for r in df.select(exact_ratio(F.col("a") - F.col("b"), F.col("b"), 4)).collect()]
    assert got == [D("0.0000"), D("-1.3333"), D("-0.8750")]


def test_projection(spark):
    snyder = LambertConformalConic(6378206.4, 294.9786982, 33, 45, 23, -96)
    df = spark.createDataFrame([(-75.0, 35.0)], "lon double, lat double")
    x, y = snyder.columns(F.col("lon"), F.col("lat"))
    r = df.select(x, y).first()
    assert abs(r[0] - 1894410.9) < 0.1 and abs(r[1] - 1564649.5) < 0.1
    pts = spark.createDataFrame([(-(91 + 52 / 60), 63.390675), (-79.3832, 43.6532), (-73.5673, 45.5017)],
                                "lon double, lat double")
    x, y = EPSG_3347.columns(F.col("lon"), F.col("lat"))
    got = [(round(a, 1), round(b, 1)) for a, b in pts.select(x, y).collect()]
    assert abs(got[0][0] - 6200000.0) < 0.1 and abs(got[0][1] - 3000000.0) < 0.1
    assert abs(got[1][0] - 7224817.5) < 0.2 and abs(got[1][1] - 928699.1) < 0.2
    assert abs(got[2][0] - 7631760.6) < 0.2 and abs(got[2][1] - 1244624.6) < 0.2


def _ring(*pts):
    return [{"x": float(a), "y": float(b)} for a, b in pts + (pts[0],)]


def _areas(spark):
    a = [_ring((0, 0), (10, 0), (10, 10), (0, 10)), _ring((4, 4), (6, 4), (6, 6), (4, 6)),
         _ring((20, 0), (24, 0), (22, 4))]
    b = [_ring((10, 0), (14, 0), (14, 10), (10, 10))]
    return spark.createDataFrame([("A", None, "A", "CDR", 1.0, "35", a), ("B", None, "B", "CDR", 1.0, "35", b)],
                                 CENSUS_DIVISIONS)


@pytest.mark.parametrize("cell,band", [(3.0, 1.0), (50.0, 7.0), (1000.0, 1000.0)])
def test_covers(spark, cell, band):
    points = [(2, 2), (0, 5), (10, 10), (5, 5), (4, 5), (22, 1), (15, 4), (2, 4), (10, 5)]
    df = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(points)],
                               "pid int, x double, y double")
    pairs = covers_pairs(df, _areas(spark), ["pid"], cell_size=cell, band_height=band)
    got = {(points[r.pid], r.area_id) for r in pairs.collect()}
    assert got == {((2, 2), "A"), ((0, 5), "A"), ((10, 10), "A"), ((10, 10), "B"), ((4, 5), "A"),
                   ((22, 1), "A"), ((2, 4), "A"), ((10, 5), "A"), ((10, 5), "B")}


# End to end: three rectangular divisions and four stores (invented rows).
def _rect(x0, x1, y0, y1):
    return [_ring((x0, y0), (x1, y0), (x1, y1), (x0, y1))]


def _end_to_end(spark):
    divisions = spark.createDataFrame([
        ("3520", None, "Toronto", "CDR", 1.0, "35", _rect(7150000, 7300000, 850000, 1000000)),
        ("2466", None, "Montréal", "CDR", 1.0, "24", _rect(7550000, 7700000, 1150000, 1300000)),
        ("5915", None, "Vancouver", "CDR", 1.0, "59", _rect(3950000, 4100000, 1950000, 2050000)),
    ], CENSUS_DIVISIONS)
    toronto = '{"geo": {"latitude": 43.6532, "longitude": -79.3832}}'
    montreal = '{"geo": {"latitude": 45.5017, "longitude": -73.5673}}'
    ts = dt.datetime(2023, 1, 1)
    stores = spark.createDataFrame([
        (1, "r", None, '{"addressRegion": "ON"}', 1, "a", toronto, ts, None, "k1"),
        (2, "r", None, '{"addressRegion": "Québec"}', 1, "b", montreal, ts, None, "k2"),
        (3, "r", None, '{"addressRegion": "Ontario"}', 1, "c", "{}", ts, None, "k3"),
        (4, "r", None, '{"addressRegion": "QC"}', 1, "d", montreal, ts, None, "k4"),
    ], STORES)

    def t(day, hour):
        return dt.datetime(2023, 7, day, hour)
    history = spark.createDataFrame([
        (1, 1, 10, "CAD", "kg", D(2), t(24, 12), t(26, 0), ts),
        (2, 1, 10, "CAD", "kg", D(3), t(26, 0), None, ts),
        (3, 3, 10, "CAD", "kg", D(5), t(27, 9), None, ts),
        (4, 2, 10, "CAD", "kg", D(4), t(27, 10), None, ts),
        (5, 4, 10, "CAD", "kg", D(8), t(27, 11), None, ts),
        (6, 2, 10, "CAD", "kg", D(9), t(25, 1), t(25, 23), ts),
        (7, 99, 10, "CAD", "kg", D(7), t(24, 12), None, ts),
        (8, 1, 11, "CAD", "kg", None, t(27, 8), None, ts),
        (9, 1, 12, "CAD", "kg", D(6), None, None, ts),
    ], LISTING_HISTORY)
    return stores, divisions, history


def test_store_dimension(spark):
    stores, divisions, _ = _end_to_end(spark)
    dim = dimensions.store_dimension(stores, divisions)
    got = {(r.id, r.region_code, r.census_division_id) for r in dim.collect()}
    assert got == {(1, "ON", "3520"), (2, "QC", "2466"), (3, "ON", None), (4, "Unknown", "2466")}
