"""Stored tables: streams over any file layout, refreshes that can be repeated,
and views and estimates against full results."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from pricetide.operators.intervals import expand_to_days, live_on
from pricetide.plans import jobs
from pricetide.session import work_dir
from pricetide.sources import sinks

SMALL = ("stores", "product_listings_history", "census_divisions", "cpi_observations")


def same(left, right):
    assert left.count() == right.count()
    assert left.select(*right.columns).exceptAll(right).isEmpty()


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def parts(spark, small, tmp_path_factory):
    """The same rows as folders of three part files; late versions come first."""
    folder = str(tmp_path_factory.mktemp("parts"))
    for name in SMALL:
        rows = spark.read.parquet(f"{small}/{name}.parquet")
        rows.repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_refresh_survives_a_stop(spark, small, monkeypatch):
    full = spark_rows(jobs.daily_metrics(spark, small))
    jobs.product_timeseries_metrics(spark, small, "2024-12-24")
    real = spark.catalog.refreshTable

    def stop(table):
        if stop.armed:
            stop.armed = False
            raise RuntimeError("stopped after the partitions were replaced")
        real(table)

    stop.armed = True
    monkeypatch.setattr(type(spark.catalog), "refreshTable", lambda self, table: stop(table))
    with pytest.raises(RuntimeError, match="stopped"):
        jobs.product_timeseries_incremental(spark, small)
    real("metrics.product_timeseries_metrics")
    again = spark_rows(jobs.product_timeseries_incremental(spark, small))
    assert sorted(map(str, again)) == sorted(map(str, full))


def test_refresh_writes_days_once(spark, small):
    """New days go straight to the table, without a copy in the checkpoint folder."""
    table = jobs.product_timeseries_metrics(spark, small, "2024-12-24")
    earlier = table.where("calendar_date < '2024-12-22'")
    fresh = jobs.daily_metrics(spark, small, start="2024-12-22")
    want = earlier.unionByName(fresh).localCheckpoint()
    scratch = os.path.join(work_dir(spark), "pricetide")
    before = set(os.listdir(scratch))
    same(jobs.refresh_daily_table(spark, fresh, "2024-12-22"), want)
    assert set(os.listdir(scratch)) == before


def test_refresh_without_new_days(spark, small):
    """Where nothing is listed any more from a day on, the table ends before it."""
    table = jobs.product_timeseries_metrics(spark, small)
    want = table.where("calendar_date < '2024-11-01'").localCheckpoint()
    same(jobs.refresh_daily_table(spark, table.limit(0), "2024-11-01"), want)


def test_table_of_another_source_is_rebuilt(spark, small, data_dir):
    other = os.path.join(data_dir, "odd")
    jobs.product_timeseries_metrics(spark, other, "2024-12-24")
    assert jobs.product_timeseries_incremental(spark, small).count() == jobs.daily_metrics(spark, small).count()
    jobs.store_latest_version(spark, other)
    assert jobs.store_latest_version(spark, small).count() == spark.read.parquet(
        f"{small}/stores.parquet").select("id").distinct().count()


def test_replaced_table_keeps_its_rows(spark, small):
    food = spark.read.parquet(f"{small}/food_price_observations.parquet")
    same(jobs.materialize_table(spark, small), food)
    same(jobs.materialize_table(spark, small), food)


def test_store_view_follows_its_table(spark, small, data_dir):
    first = jobs.dim_store(spark, small).count()
    assert not spark.catalog.getTable("staging.dim_store").isTemporary
    jobs.dim_store(spark, os.path.join(data_dir, "sf0.01"))
    assert spark.table("staging.dim_store").count() > first


def test_latest_metrics_read_one_month(spark, small):
    current = jobs.product_metrics(spark, small)
    plan = current._jdf.queryExecution().toString()
    filters = [line for line in plan.splitlines() if "PartitionFilters" in line and "calendar_month" in line]
    assert filters
    daily = spark.table("metrics.product_timeseries_metrics")
    latest = daily.agg(F.max("calendar_date")).first()[0]
    same(current, daily.where(F.col("calendar_date") == latest).select(*current.columns))
    density = {row["id"]: row["product_listings"] for row in jobs.division_listing_density(spark, small).collect()}
    assert density == {row["id"]: row["product_listings"] for row in jobs.fct_census_division(spark, small).collect()}


def test_refresh_skips_versions_of_other_times(spark, small):
    """Both dates are compared where the files are read, and the result is that of all days."""
    history = spark.read.parquet(f"{small}/product_listings_history.parquet")
    days = expand_to_days(history, "2024-12-01", "2024-12-07")
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    plan = days._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = next(line for line in plan.splitlines() if "PushedFilters" in line)
    assert "LessThan(effective_from" in pushed and "GreaterThanOrEqual(effective_to" in pushed
    every = expand_to_days(history).where("calendar_date BETWEEN '2024-12-01' AND '2024-12-07'")
    assert days.count() == every.count() > 0


@pytest.mark.parametrize("zone", ["UTC", "America/Toronto"])
def test_midnight_is_that_of_the_day(spark, zone):
    rows = [(1, dt.datetime(2024, 12, 1), dt.datetime(2024, 12, 31, 21)), (2, dt.datetime(2024, 12, 1), None)]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        history = spark.createDataFrame(rows, "id int, effective_from timestamp_ntz, effective_to timestamp_ntz")
        assert [row["id"] for row in live_on(history, "2025-01-01").collect()] == [2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_national_mean_of_large_groups(spark):
    """100,000 made-up listings whose prices vary by 1.1 times their mean."""
    from pricetide.plans.approx import approx_national_mean_price
    price = F.when(F.rand(1) < 0.5, 2.0).otherwise(F.rand(2) * 60).cast("decimal(18,6)")
    history = spark.range(100_000).select(
        F.lit(1).cast("long").alias("store_id"), F.lit(1).cast("long").alias("product_id"),
        F.lit("CAD").alias("currency"), F.lit("kg").alias("unit"), price.alias("price"),
        F.expr("timestamp_ntz'2024-01-01 10:00:00'").alias("effective_from"),
        F.lit(None).cast("timestamp_ntz").alias("effective_to")).cache()
    stores_ = spark.createDataFrame([(1, "ON", "3501")], "id long, region_code string, census_division_id string")
    mean = float(history.agg(F.avg("price")).first()[0])
    got = approx_national_mean_price(history, stores_, as_of="2024-12-31").collect()
    assert len(got) == 366
    assert all(abs(row["est_avg_price"] / mean - 1) < 0.02 for row in got)


def test_built_from_needs_every_note(spark):
    table = sinks.write_table(spark.range(3), "staging", "noted", built={"source": "a'b", "as_of": "1"})
    assert sinks.built_from(spark, table, {"source": "a'b", "as_of": "1"})
    assert not sinks.built_from(spark, table, {"source": "a'b", "as_of": "2"})


def test_stored_hashes_take_half_their_length(spark):
    """A hash in hexadecimal takes about half its length on disk, and the session keeps its settings."""
    rows = spark.range(200_000, numPartitions=1).select("id", F.md5(F.col("id").cast("string")).alias("key"),
                                                        (F.col("id") % 3).alias("part"))
    table = sinks.write_table(rows, "staging", "compact", ("part",))
    files = spark.table(table).inputFiles()
    assert len(files) == 3
    assert sum(os.path.getsize(file.removeprefix("file:").replace("///", "/")) for file in files) < 26 * 200_000
    same(spark.table(table), rows)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
