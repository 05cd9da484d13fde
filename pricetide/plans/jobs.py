"""Runnable jobs: each reads the raw sources from a folder of Parquet files,
computes one dataset or report, publishes it where the dataset is a table or
view, and returns the result as a DataFrame.

Every job has the signature ``job(spark, folder, **parameters)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.operators.intervals import DEFAULT_AS_OF, DEFAULT_START, as_date
from pricetide.plans import (
    approx,
    baskets,
    competitors,
    daily,
    dimensions,
    forecast,
    history,
    leadership,
    listings,
    monthly,
    parity,
    quality,
    revisions,
    seasonal,
    stores,
    survival,
)
from pricetide.session import cut_lineage
from pricetide.sources import sinks
from pricetide.sources.boundaries import read_boundaries
from pricetide.sources.io import read_named


def _src(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_named(spark, folder, name)


def _dims(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Store and division dimensions. The store dimension (with its spatial
    join) is materialized once in the checkpoint folder: every consumer and
    every size check reads it instead of recomputing the join."""
    boundaries = _src(spark, folder, "census_divisions")
    return (cut_lineage(dimensions.store_dimension(_src(spark, folder, "stores"), boundaries)),
            dimensions.division_dimension(boundaries))


# ---------------------------------------------------------------- sources and sinks

def source_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The listing history with its declared schema, checked before any row is read."""
    return read_named(spark, folder, "product_listings_history")


def materialize_table(spark: SparkSession, folder: str) -> DataFrame:
    """Replace raw.food_price_observations in full, partitioned by month."""
    food = _src(spark, folder, "food_price_observations")
    name = sinks.write_table(food, "raw", "food_price_observations", ("REF_DATE",))
    spark.catalog.refreshTable(name)
    return spark.table(name).select(*food.columns)


def load_boundary_table(spark: SparkSession, folder: str) -> str:
    boundaries = _src(spark, folder, "census_divisions")
    name = sinks.write_table(boundaries, "raw", "census_divisions")
    spark.catalog.refreshTable(name)
    return name


def materialize_view(spark: SparkSession, folder: str) -> DataFrame:
    """Publish staging.dim_census_division as a view over the stored boundary table."""
    table = load_boundary_table(spark, folder)
    view = sinks.publish_view(spark, "staging", "dim_census_division",
                              sql=dimensions.division_dimension_sql(table))
    return spark.table(view)


def boundary_load(spark: SparkSession, folder: str, srid: int = 3347) -> DataFrame:
    """Load the shapefiles of boundary_files into raw.census_division_boundaries,
    tagged with their projection; returns the stored table."""
    table = sinks.write_table(read_boundaries(_src(spark, folder, "boundary_files"), srid), "raw",
                              "census_division_boundaries")
    spark.catalog.refreshTable(table)
    return spark.table(table)


# ---------------------------------------------------------------- dimensions

def dim_census_division(spark: SparkSession, folder: str) -> DataFrame:
    return materialize_view(spark, folder)


def dim_store(spark: SparkSession, folder: str) -> DataFrame:
    """Store dimension, published as view staging.dim_store over its stored rows."""
    dim = dimensions.store_dimension(_src(spark, folder, "stores"), _src(spark, folder, "census_divisions"))
    table = sinks.write_table(dim, "staging", "dim_store_rows")
    return spark.table(sinks.publish_view(spark, "staging", "dim_store", sql=f"SELECT * FROM {table}"))


# ---------------------------------------------------------------- monthly series

def _replace_checked(df: DataFrame, layer: str, name: str) -> DataFrame:
    """Replace the table (any failure leaves the old one) and return it."""
    return df.sparkSession.table(sinks.write_table(df, layer, name))


def cpi_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return _replace_checked(monthly.cpi_monthly(_src(spark, folder, "cpi_observations")),
                            "staging", "cpi_monthly")


def food_prices_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return _replace_checked(monthly.food_prices_monthly(_src(spark, folder, "food_price_observations")),
                            "staging", "food_prices_monthly")


def cpi_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    return monthly.cpi_year_over_year(_src(spark, folder, "cpi_observations"))


def food_price_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    return monthly.food_price_year_over_year(_src(spark, folder, "food_price_observations"))


def cpi_seasonal_adjustment(spark: SparkSession, folder: str) -> DataFrame:
    return seasonal.cpi_seasonal_adjustment(_src(spark, folder, "cpi_observations"))


def cpi_latest_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return monthly.cpi_latest_by_region(_src(spark, folder, "cpi_observations"))


def food_price_regional_gap(spark: SparkSession, folder: str) -> DataFrame:
    return monthly.food_price_regional_gap(_src(spark, folder, "food_price_observations"))


def missing_month_report(spark: SparkSession, folder: str) -> DataFrame:
    return monthly.missing_month_report(_src(spark, folder, "cpi_observations"),
                                        _src(spark, folder, "food_price_observations"))


def food_label_parse(spark: SparkSession, folder: str) -> DataFrame:
    return monthly.label_parse(_src(spark, folder, "food_price_observations"))


def currency_normalize(spark: SparkSession, folder: str) -> DataFrame:
    return monthly.currency_by_uom(_src(spark, folder, "food_price_observations"))


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return monthly.latest_snapshot(_src(spark, folder, "food_price_observations"))


def previous_observation(spark: SparkSession, folder: str) -> DataFrame:
    return monthly.previous_observation(_src(spark, folder, "cpi_observations"))


def cpi_next_month_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.cpi_next_month_forecast(_src(spark, folder, "cpi_observations"))


# ---------------------------------------------------------------- daily metrics

def daily_metrics(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                  start=DEFAULT_START) -> DataFrame:
    """The daily metrics as a DataFrame (not stored)."""
    dim, divisions = _dims(spark, folder)
    return daily.daily_product_metrics(_src(spark, folder, "product_listings_history"), dim,
                                       divisions, start, as_of)


def _by_month(metrics: DataFrame) -> DataFrame:
    """Stored layout of the daily table: partitioned by calendar month.

    No extra shuffle: rows arrive hash-partitioned by metric group, so every
    task holds a similar share of every month and writes one file per month
    (files per month = tasks, each about month size / tasks).
    """
    return metrics.withColumn("calendar_month", F.trunc("calendar_date", "month"))


def product_timeseries_metrics(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                               start=DEFAULT_START) -> DataFrame:
    """Rebuild every day and replace metrics.product_timeseries_metrics
    (partitioned by calendar month); returns the stored table."""
    metrics = daily_metrics(spark, folder, as_of, start)
    table = sinks.write_table(_by_month(metrics), "metrics", "product_timeseries_metrics",
                              ("calendar_month",), _built(folder, as_of, start))
    return spark.table(table).select(*daily.METRIC_COLUMNS)


def _built(folder: str, as_of, start) -> dict[str, str]:
    """What a stored daily table was built from."""
    return {"source": folder.rstrip("/"), "as_of": str(as_date(as_of)), "start": str(as_date(start))}


def product_metrics(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Publish metrics.product_metrics over the freshly stored daily table."""
    product_timeseries_metrics(spark, folder, as_of)
    view = sinks.publish_view(spark, "metrics", "product_metrics",
                              sql=daily.metrics_view_sql("metrics.product_timeseries_metrics"))
    return spark.table(view).select(*daily.METRIC_COLUMNS)


def fct_census_division(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Publish marts.fct_census_division over the current metrics view."""
    product_metrics(spark, folder, as_of)
    materialize_view(spark, folder)
    view = sinks.publish_view(spark, "marts", "fct_census_division",
                              sql=daily.division_listings_sql("metrics.product_metrics",
                                                              "staging.dim_census_division"))
    return spark.table(view)


def refresh_daily_table(spark: SparkSession, fresh: DataFrame, from_date,
                        table: str = "metrics.product_timeseries_metrics") -> DataFrame:
    """Replace the days from ``from_date`` of a stored daily table by ``fresh``.

    Only month partitions from ``from_date`` on are rewritten, once and into new folders;
    the first of them keeps its stored days before ``from_date``. Months that no longer
    have rows are dropped last. A stopped run can be repeated and gives the same table.
    """
    from_date = as_date(from_date)
    first_month = from_date.replace(day=1)
    layer, name = table.split(".")
    kept = spark.table(table).where((F.col("calendar_month") == F.lit(first_month))
                                    & (F.col("calendar_date") < F.lit(from_date))).select(*daily.METRIC_COLUMNS)
    fresh = fresh.where(F.col("calendar_date") >= F.lit(from_date))
    written = sinks.replace_partitions(_by_month(kept.unionByName(fresh)), layer, name, "calendar_month")
    for month in sorted(sinks.partition_values(spark, table) - written):
        if month >= str(first_month):
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (calendar_month = '{month}')")
    spark.catalog.refreshTable(table)
    return spark.table(table).select(*daily.METRIC_COLUMNS)


def product_timeseries_incremental(spark: SparkSession, folder: str, prev_as_of=None,
                                   as_of=DEFAULT_AS_OF, from_date=None,
                                   start=DEFAULT_START) -> DataFrame:
    """Refresh only recent days of metrics.product_timeseries_metrics.

    The stored table is the build of the same source for ``prev_as_of``; any
    other is first replaced by that build. Days from ``from_date`` (default two
    days before ``prev_as_of``), and only those, are computed for ``as_of`` and
    merged in.
    """
    as_of = as_date(as_of)
    prev_as_of = as_date(prev_as_of) if prev_as_of is not None else as_of - dt.timedelta(days=7)
    from_date = as_date(from_date) if from_date is not None else prev_as_of - dt.timedelta(days=2)
    table = "metrics.product_timeseries_metrics"
    if not sinks.built_from(spark, table, _built(folder, prev_as_of, start)):
        product_timeseries_metrics(spark, folder, prev_as_of, start)
    fresh = daily_metrics(spark, folder, as_of, max(from_date, as_date(start)))
    refreshed = refresh_daily_table(spark, fresh, from_date, table)
    sinks.note_built(spark, table, _built(folder, as_of, start))
    return refreshed


def interval_calendar_join(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return listings.interval_calendar_join(_src(spark, folder, "product_listings_history"),
                                           DEFAULT_START, as_of)


# ---------------------------------------------------------------- listing reports

def _history(spark: SparkSession, folder: str) -> DataFrame:
    return _src(spark, folder, "product_listings_history")


def price_change_events(spark: SparkSession, folder: str) -> DataFrame:
    return listings.price_change_events(_history(spark, folder))


def listing_duration_stats(spark: SparkSession, folder: str) -> DataFrame:
    return listings.listing_duration_stats(_history(spark, folder))


def listing_turnover_daily(spark: SparkSession, folder: str) -> DataFrame:
    return listings.listing_turnover_daily(_history(spark, folder))


def listing_availability_spans(spark: SparkSession, folder: str) -> DataFrame:
    return listings.listing_availability_spans(_history(spark, folder))


def late_listing_report(spark: SparkSession, folder: str, lag_days: float = 7) -> DataFrame:
    return listings.late_listing_report(_history(spark, folder), lag_days)


def price_outlier_flags(spark: SparkSession, folder: str) -> DataFrame:
    return listings.price_outlier_flags(_history(spark, folder))


def product_price_spread(spark: SparkSession, folder: str) -> DataFrame:
    return listings.product_price_spread(_history(spark, folder))


def cheapest_listing_per_division(spark: SparkSession, folder: str) -> DataFrame:
    dim, _ = _dims(spark, folder)
    return listings.cheapest_listing_per_division(_history(spark, folder), dim)


def top_products_by_province(spark: SparkSession, folder: str) -> DataFrame:
    dim, _ = _dims(spark, folder)
    return listings.top_products_by_province(_history(spark, folder), dim)


def daily_active_stores(spark: SparkSession, folder: str) -> DataFrame:
    dim, _ = _dims(spark, folder)
    return listings.daily_active_stores(_history(spark, folder), dim)


def listing_history_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Count defects; write staging.listing_history_quarantine (rows that
    cannot be counted, with reasons) and staging.listing_history_validated."""
    flagged = cut_lineage(listings.flag_history(_history(spark, folder), _src(spark, folder, "stores")))
    sinks.write_table(listings.quarantine_rows(flagged), "staging", "listing_history_quarantine")
    sinks.write_table(listings.validated_rows(flagged), "staging", "listing_history_validated")
    return listings.validation_counts(flagged)


# ---------------------------------------------------------------- stores

def store_latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the latest store versions into staging.store_current by id."""
    incoming = _src(spark, folder, "stores")
    table, built = "staging.store_current", {"source": folder.rstrip("/")}
    if sinks.built_from(spark, table, built):
        merged = stores.merge_latest(spark.table(table), incoming)
    else:
        merged = stores.latest_versions(incoming)
    return spark.table(sinks.write_table(merged, "staging", "store_current", built=built))


def region_name_to_code(spark: SparkSession, folder: str) -> DataFrame:
    return stores.region_names(_src(spark, folder, "stores"))


def region_id_to_code(spark: SparkSession, folder: str) -> DataFrame:
    from pricetide.functions.regions import region_from_id
    cd = _src(spark, folder, "census_divisions")
    return cd.select("cduid", "pruid", region_from_id(F.col("pruid")).alias("region_code"))


def json_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    return stores.json_coordinates(_src(spark, folder, "stores"))


def project_points(spark: SparkSession, folder: str) -> DataFrame:
    return stores.projected_points(_src(spark, folder, "stores"))


def spatial_covers_join(spark: SparkSession, folder: str) -> DataFrame:
    located = dimensions.store_divisions(dimensions.with_coordinates(_src(spark, folder, "stores")),
                                         _src(spark, folder, "census_divisions"))
    return located.select("id", "version", "census_division_id")


def retailer_footprint(spark: SparkSession, folder: str) -> DataFrame:
    dim, _ = _dims(spark, folder)
    return stores.retailer_footprint(dim)


def store_count_by_division(spark: SparkSession, folder: str) -> DataFrame:
    dim, _ = _dims(spark, folder)
    return stores.store_count_by_division(dim)


def store_region_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    dim, divisions = _dims(spark, folder)
    return stores.store_region_mismatch(dim, divisions)


def retailer_ultimate_parent(spark: SparkSession, folder: str) -> DataFrame:
    return stores.retailer_ultimate_parent(_src(spark, folder, "stores"))


def store_location_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return stores.store_location_clusters(_src(spark, folder, "stores"))


def store_division_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Divisions of the stores and directory entries that no division covers. Located
    entries of the directory vote, for their addresses say where they are."""
    dim, _ = _dims(spark, folder)
    directory = _directory(spark, folder)
    return stores.impute_divisions(dim.unionByName(directory), directory)


def _directory(spark: SparkSession, folder: str) -> DataFrame:
    """The store directory as rows of the store dimension, all of version 1."""
    rows = _src(spark, folder, "store_directory").withColumn("version", F.lit(1))
    kept = _src(spark, folder, "stores").limit(0).unionByName(rows, allowMissingColumns=True)
    return cut_lineage(dimensions.store_dimension(kept, _src(spark, folder, "census_divisions")))


def listing_history_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Replace staging.listing_history: one price of each listing in force at a time."""
    return _replace_checked(history.rebuilt_history(_history(spark, folder)), "staging", "listing_history")


def promotion_episodes(spark: SparkSession, folder: str, max_days: int = 60) -> DataFrame:
    return history.promotion_episodes(_history(spark, folder), max_days)


def cheapest_basket_stores(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, max_stores: int = 3,
                           basket: list[baskets.Item] | None = None) -> DataFrame:
    dim, _ = _dims(spark, folder)
    return baskets.cheapest_basket_stores(_src(spark, folder, "product_listings_history"), dim, as_of, max_stores, basket)


def price_duration_survival(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return survival.price_duration_survival(_history(spark, folder), as_of)


def price_leadership(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    table = _src(spark, folder, "stores")
    dim, _ = _dims(spark, folder)
    owners = competitors.store_owners(stores.latest_versions(table).where("retailer_name IS NOT NULL"), table)
    return leadership.price_leadership(_history(spark, folder), dim, owners, days)


def product_metrics_revisions(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                              delay_days: int = 2) -> DataFrame:
    dim, _ = _dims(spark, folder)
    return revisions.product_metrics_revisions(_history(spark, folder), dim, DEFAULT_START, as_of, delay_days)


def regional_price_parity(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    dim, _ = _dims(spark, folder)
    return parity.regional_price_parity(_history(spark, folder), dim, DEFAULT_START, as_of)


def food_prices_real(spark: SparkSession, folder: str, base_year: int = 2020) -> DataFrame:
    return monthly.food_prices_real(_src(spark, folder, "food_price_observations"),
                                    _src(spark, folder, "cpi_observations"), base_year)


def nearest_competitor(spark: SparkSession, folder: str) -> DataFrame:
    return competitors.nearest_competitor(_src(spark, folder, "stores"))


def division_listing_density(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    dim, divisions = _dims(spark, folder)
    current = daily.latest_product_metrics(_history(spark, folder), dim, divisions, DEFAULT_START, as_of)
    totals = daily.division_listings(current, divisions)
    return totals.join(divisions, "id").select(
        "id", "name", "product_listings", "land_area",
        F.when(F.col("land_area") != 0, F.col("product_listings") / F.col("land_area"))
        .alias("listings_per_km2"))


def division_adjacency_components(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    from pricetide.operators.graph import connected_components
    from pricetide.operators.spatial import ring_edges
    dim, divisions = _dims(spark, folder)
    current = daily.latest_product_metrics(_history(spark, folder), dim, divisions, DEFAULT_START, as_of)
    active = cut_lineage(daily.division_listings(current, divisions).select("id"))
    edges = ring_edges(_src(spark, folder, "census_divisions")).join(
        active.withColumnRenamed("id", "area_id"), "area_id")
    p1 = F.struct(F.col("x1").alias("x"), F.col("y1").alias("y"))
    p2 = F.struct(F.col("x2").alias("x"), F.col("y2").alias("y"))
    lo, hi = F.least(p1, p2), F.greatest(p1, p2)
    keyed = (edges.where((F.col("x1") != F.col("x2")) | (F.col("y1") != F.col("y2")))
             .select("area_id", lo.alias("a"), hi.alias("b")).distinct())
    shared = (keyed.alias("p").join(keyed.alias("q"), ["a", "b"])
              .where(F.col("p.area_id") < F.col("q.area_id"))
              .select(F.col("p.area_id").alias("src"), F.col("q.area_id").alias("dst")).distinct())
    comps = connected_components(active, shared)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component").select(
        "id", F.col("component").alias("component_id"), "component_size")


def listing_price_index(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Monthly chained price index of listed prices per province code."""
    from pricetide.plans.indices import listing_price_index as build
    dim, _ = _dims(spark, folder)
    return build(_history(spark, folder), dim, DEFAULT_START, as_of)


# ---------------------------------------------------------------- audits

def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    from pricetide.functions.regions import PROVINCE_CODES
    dim, _ = _dims(spark, folder)
    return quality.unexpected_values(dim, "region_code", PROVINCE_CODES)


def check_spatial_assignment(spark: SparkSession, folder: str) -> DataFrame:
    located = dimensions.store_divisions(dimensions.with_coordinates(_src(spark, folder, "stores")),
                                         _src(spark, folder, "census_divisions"))
    return quality.misassigned(located)


def data_tests(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    dim, divisions = _dims(spark, folder)
    metrics = daily.daily_product_metrics(_history(spark, folder), dim, divisions, DEFAULT_START, as_of)
    return quality.data_tests(divisions, metrics)


# ---------------------------------------------------------------- estimates

def approx_distinct_products_by_division(spark: SparkSession, folder: str) -> DataFrame:
    dim, _ = _dims(spark, folder)
    return approx.approx_distinct_products_by_division(_history(spark, folder), dim)


def approx_heavy_products(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_heavy_products(_history(spark, folder))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_price_quantiles(_history(spark, folder))


def approx_national_mean_price(spark: SparkSession, folder: str) -> DataFrame:
    dim, _ = _dims(spark, folder)
    return approx.approx_national_mean_price(_history(spark, folder), dim)


# ---------------------------------------------------------------- schedule

def scheduled_rebuild(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rebuild every dataset in dependency order and publish tables and views;
    returns one row per published object with its row count."""
    published = []
    published.append(("staging.cpi_monthly", cpi_monthly(spark, folder).count()))
    published.append(("staging.food_prices_monthly", food_prices_monthly(spark, folder).count()))
    published.append(("staging.dim_census_division", materialize_view(spark, folder).count()))
    published.append(("dim_store", dim_store(spark, folder).count()))
    published.append(("marts.fct_census_division", fct_census_division(spark, folder, as_of).count()))
    published.append(("metrics.product_metrics", spark.table("metrics.product_metrics").count()))
    published.append(("metrics.product_timeseries_metrics",
                      spark.table("metrics.product_timeseries_metrics").count()))
    return spark.createDataFrame(published, "object string, row_count long")

