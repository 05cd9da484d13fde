"""Operators against brute-force versions, exact round trips and laws."""

import datetime as dt
import itertools
import math
import random

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricetide.operators.graph import connected_components
from pricetide.operators.intervals import expand_to_days
from pricetide.plans import dimensions, forecast, jobs
from pricetide.sources.io import SchemaMismatch, conform_source, read_named
from pricetide.sources.schemas import LISTING_HISTORY

START = dt.date(2024, 1, 1)
END = dt.date(2024, 1, 20)


def _brute_days(rows):
    out = []
    day = START
    while day <= END:
        midnight = dt.datetime.combine(day, dt.time())
        for i, (lo, hi) in enumerate(rows):
            if lo is not None and lo < midnight and (hi is None or midnight <= hi):
                out.append((i, day))
        day += dt.timedelta(days=1)
    return sorted(out)


moment = st.one_of(st.none(), st.datetimes(min_value=dt.datetime(2023, 12, 25),
                                           max_value=dt.datetime(2024, 1, 25)))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(moment, moment), min_size=1, max_size=12))
def test_expansion_equals_range_join(spark, rows):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(rows)],
                               "i int, effective_from timestamp_ntz, effective_to timestamp_ntz")
    got = sorted((r.i, r.calendar_date) for r in expand_to_days(df, START, END).collect())
    assert got == _brute_days(rows)


def _union_find(n, edges):
    parent = list(range(n))

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for v in range(n):
        comps.setdefault(find(v), []).append(v)
    return {v: min(c) for c in comps.values() for v in c}


def test_connected_components(spark):
    rng = random.Random(7)
    n = 60
    edges = [(rng.randrange(n), rng.randrange(n)) for _ in range(45)]
    edges += [(i, i + 1) for i in range(30, 45)]  # a long chain
    vertices = spark.createDataFrame([(v,) for v in range(n)], "id long")
    e = spark.createDataFrame(edges, "src long, dst long")
    got = {r.id: r.component for r in connected_components(vertices, e).collect()}
    assert got == _union_find(n, edges)


def _store(name, parent, sid=1, version=1):
    return (sid, name, parent, None, version, None, None, None, None, "k")


def test_spatial_join_independent_of_grid(spark, sf001):
    raw = dimensions.with_coordinates(read_named(spark, sf001, "stores"))
    areas = read_named(spark, sf001, "census_divisions")
    runs = [sorted((r.id, r.version, r.census_division_id or "")
                   for r in dimensions.store_divisions(raw, areas, c, b).collect())
            for c, b in ((20_000.0, 5_000.0), (200_000.0, 50_000.0))]
    assert runs[0] == runs[1]


def test_source_scan_rejects_bad_schema(spark):
    bad = spark.createDataFrame([(1, "x")], "listing_id long, store_id string")
    with pytest.raises(SchemaMismatch):
        conform_source(bad, LISTING_HISTORY)


def _duck(folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW h AS SELECT * FROM read_parquet('{folder}/product_listings_history.parquet')")
    con.execute("""CREATE VIEW live AS SELECT CAST(d AS DATE) AS day, h.* FROM h,
                   generate_series(TIMESTAMP '2023-07-25', TIMESTAMP '2025-01-01', INTERVAL 1 DAY) t(d)
                   WHERE CAST(d AS DATE) > h.effective_from
                     AND CAST(d AS DATE) <= coalesce(h.effective_to, TIMESTAMP '9999-01-01')""")
    return con


def test_price_quantiles_exact(spark, sf001):
    con = _duck(sf001)
    exact = con.execute("""
        WITH r AS (SELECT product_id, currency, unit, price,
                          row_number() OVER (PARTITION BY product_id, currency, unit ORDER BY price) AS k,
                          count(*) OVER (PARTITION BY product_id, currency, unit) AS n
                   FROM live WHERE price IS NOT NULL)
        SELECT product_id, currency, unit,
               max(CASE WHEN k = CAST(ceil(0.5 * n) AS BIGINT) THEN price END),
               max(CASE WHEN k = CAST(ceil(0.9 * n) AS BIGINT) THEN price END)
        FROM r GROUP BY ALL""").fetchall()
    got = {(r.product_id, r.currency, r.unit): (r.p50, r.p90)
           for r in jobs.approx_price_quantiles(spark, sf001).collect()}
    assert got == {(a, b, c): (d, e) for a, b, c, d, e in exact}


def test_heavy_products_and_distinct_products(spark, sf001):
    con = _duck(sf001)
    counts = dict(con.execute("SELECT product_id, count(*) FROM live GROUP BY 1").fetchall())
    total = sum(counts.values())
    got = {r.product_id: r.est_listing_days for r in jobs.approx_heavy_products(spark, sf001).collect()}
    assert set(got) == {p for p, c in counts.items() if c >= 0.01 * total}
    assert all(abs(got[p] - counts[p]) <= 0.001 * total for p in got)
    dim, _ = jobs._dims(spark, sf001)
    pairs = dim.where("census_division_id IS NOT NULL").select("id", "census_division_id").distinct()
    live = expand_to_days(read_named(spark, sf001, "product_listings_history"), dt.date(2023, 7, 25),
                          dt.date(2025, 1, 1)).where(F.col("calendar_date") == F.lit(dt.date(2025, 1, 1)))
    exact = {r.census_division_id: r.n for r in live.join(pairs, live.store_id == pairs.id)
             .groupBy("census_division_id").agg(F.countDistinct("product_id").alias("n")).collect()}
    est = {r.census_division_id: r.est_products
           for r in jobs.approx_distinct_products_by_division(spark, sf001).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_forecast_beats_naive(spark, sf001):
    cpi = read_named(spark, sf001, "cpi_observations")
    fc = forecast.cpi_next_month_forecast(cpi)
    obs = (cpi.select("GEO", "PRODUCT_GROUP", "REF_DATE", "VALUE").distinct()
           .where("VALUE IS NOT NULL")
           .select(F.col("GEO").alias("geo"), F.col("PRODUCT_GROUP").alias("component_name"),
                   F.to_date(F.concat("REF_DATE", F.lit("-01"))).alias("calendar_date"),
                   F.col("VALUE").cast("double").alias("value")))
    prior = obs.select("geo", "component_name", F.add_months("calendar_date", 1).alias("calendar_date"),
                       F.col("value").alias("prior"))
    targets = obs.where(F.year("calendar_date") == 2024).join(prior, ["geo", "component_name", "calendar_date"])
    scored = targets.join(fc, ["geo", "component_name", "calendar_date"], "left")
    assert scored.where("forecast IS NULL").count() == 0
    assert fc.count() == targets.count()
    r = scored.agg(F.avg(F.abs(F.col("forecast") - F.col("value")) / F.abs("value")).alias("m"),
                   F.avg(F.abs(F.col("prior") - F.col("value")) / F.abs("value")).alias("n")).first()
    assert r.m <= 1.05 * r.n


def test_incremental_refresh_equals_full_build(spark, sf001):
    as_of = dt.date(2024, 6, 30)
    jobs.product_timeseries_metrics(spark, sf001, dt.date(2024, 6, 20))
    refreshed = jobs.product_timeseries_incremental(spark, sf001, prev_as_of=dt.date(2024, 6, 20),
                                                    as_of=as_of, from_date=dt.date(2024, 6, 21))
    full = jobs.daily_metrics(spark, sf001, as_of)
    assert refreshed.exceptAll(full).count() == 0 and full.exceptAll(refreshed).count() == 0


def test_history_validation_tables(spark, sf001):
    counts = {r.reason: r.n for r in jobs.listing_history_validation(spark, sf001).collect()}
    quarantined = spark.table("staging.listing_history_quarantine")
    validated = spark.table("staging.listing_history_validated")
    total = read_named(spark, sf001, "product_listings_history").count()
    assert quarantined.where(F.array_contains("reasons", "null_start")).count() == counts["null_start"]
    assert validated.count() == validated.distinct().count()
    history = read_named(spark, sf001, "product_listings_history")
    assert validated.count() + quarantined.distinct().count() == history.distinct().count()
    assert counts["repeat"] == history.count() - history.distinct().count()
