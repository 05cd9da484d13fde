"""Reports over the listing history: versions, prices, turnover and validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.keys import exact_ratio
from pricetide.operators.intervals import (
    DEFAULT_AS_OF,
    DEFAULT_START,
    as_date,
    calendar,
    calendar_end,
    active_per_day,
    aggregate_days,
    expand_months,
    expand_to_days,
    has_day,
    live_on,
    unseen_days,
    with_live_bounds,
)
from pricetide.plans.sql_common import END, START, ratio_sql
from pricetide.session import broadcast_if_small

HISTORY_COLUMNS = ["listing_id", "store_id", "product_id", "currency", "unit", "price",
                   "effective_from", "effective_to", "extracted_at"]
MICROS_PER_DAY = 86_400_000_000


def days_between(start: Column, end: Column) -> Column:
    """Elapsed time in days of 86,400 seconds, as a double."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(float(MICROS_PER_DAY))


def interval_calendar_join(history: DataFrame, start=DEFAULT_START, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per history row per calendar day on which it is live."""
    rows = history.select("listing_id", "store_id", "product_id", "currency", "unit", "price",
                          "effective_from", "effective_to")
    return expand_to_days(rows, start, calendar_end(as_of)).select(
        "calendar_date", "listing_id", "store_id", "product_id", "currency", "unit", "price")


def price_change_events(history: DataFrame) -> DataFrame:
    """Every version after a listing's first, with the previous version's price."""
    versions = history.where(F.col("effective_from").isNotNull()).distinct()
    w = Window.partitionBy("listing_id").orderBy(
        F.col("effective_from").asc(), F.col("effective_to").asc_nulls_last(),
        F.col("price").asc_nulls_first())
    ordered = (versions.withColumn("_n", F.row_number().over(w))
               .withColumn("previous_price", F.lag("price").over(w)))
    return ordered.where(F.col("_n") > 1).select(
        "listing_id", "store_id", "product_id", F.col("effective_from").alias("changed_at"),
        "previous_price", "price",
        exact_ratio(F.col("price") - F.col("previous_price"), F.col("previous_price"), 4)
        .alias("price_chng"))


def listing_duration_stats(history: DataFrame) -> DataFrame:
    """Versions, mean and longest duration in days per product (closed versions only)."""
    closed = (history.distinct()
              .where(F.col("effective_from").isNotNull() & F.col("effective_to").isNotNull()
                     & (F.col("effective_to") >= F.col("effective_from")))
              .withColumn("_days", days_between(F.col("effective_from"), F.col("effective_to"))))
    return closed.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("versions"), F.avg("_days").alias("mean_days"),
        F.max("_days").alias("max_days"))


def listing_turnover_daily(history: DataFrame, start=DEFAULT_START, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Versions starting and ending on each calendar day, zeros included."""
    spark = history.sparkSession
    first, last = F.lit(as_date(start)), F.lit(calendar_end(as_of))
    rows = history.select("listing_id", "store_id", "product_id", "currency", "unit", "price",
                          "effective_from", "effective_to", "extracted_at").distinct()

    def event(col: str, starts: int, ends: int) -> Column:
        return F.struct(F.to_date(F.col(col)).alias("calendar_date"), F.lit(starts).alias("starts"),
                        F.lit(ends).alias("ends"))
    per_day = (rows.select(F.inline(F.array(event("effective_from", 1, 0), event("effective_to", 0, 1))))
               .where(F.col("calendar_date").between(first, last))
               .groupBy("calendar_date").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends")))
    return (calendar(spark, start, as_of).join(per_day, "calendar_date", "left")
            .select("calendar_date", F.coalesce("starts", F.lit(0)).cast("long").alias("starts"),
                    F.coalesce("ends", F.lit(0)).cast("long").alias("ends")))


def listing_availability_spans(history: DataFrame) -> DataFrame:
    """Maximal periods per listing over which its versions overlap or touch."""
    versions = (history.distinct()
                .where(F.col("effective_from").isNotNull()
                       & (F.col("effective_to").isNull()
                          | (F.col("effective_to") >= F.col("effective_from")))))
    w = Window.partitionBy("listing_id").orderBy(
        F.col("effective_from").asc(), F.col("effective_to").asc_nulls_last())
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    open_end = F.lit("9999-12-31 00:00:00").cast("timestamp_ntz")
    end = F.coalesce(F.col("effective_to"), open_end)
    marked = versions.withColumn("_reach", F.max(end).over(before)).withColumn(
        "_new", F.when(F.col("_reach").isNull() | (F.col("effective_from") > F.col("_reach")), 1)
        .otherwise(0))
    spans = marked.withColumn("_span", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return spans.groupBy("listing_id", "_span").agg(
        F.min("effective_from").alias("span_start"),
        F.when(F.max(F.col("effective_to").isNull().cast("int")) == 1, F.lit(None))
        .otherwise(F.max("effective_to")).cast("timestamp_ntz").alias("span_end"),
        F.count(F.lit(1)).alias("versions"),
    ).drop("_span")


def late_listing_report(history: DataFrame, lag_days: float = 7) -> DataFrame:
    """Versions loaded more than ``lag_days`` after they took effect."""
    rows = history.distinct().where(F.col("effective_from").isNotNull())
    lag = days_between(F.col("effective_from"), F.col("extracted_at"))
    return (rows.where(F.timestamp_diff("MICROSECOND", F.col("effective_from"), F.col("extracted_at"))
                       > F.lit(int(lag_days * MICROS_PER_DAY)))
            .select("listing_id", "store_id", "product_id", "effective_from", "extracted_at",
                    lag.alias("lag_days")))


def lower_medians(values: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Lower median (position ceil(n/2) ascending) of ``value`` per group.

    Rows are first counted per (group, value), so a hot group is as large as
    its number of distinct values, then a running count finds the position.
    """
    counted = values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy(value)
    cum = counted.withColumn("_cum", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0))) \
        .withColumn("_n", F.sum("_c").over(Window.partitionBy(*keys)))
    return (cum.where(F.col("_cum") >= F.ceil(F.col("_n") / 2))
            .groupBy(*keys).agg(F.min(value).alias("median_price")))


def price_outlier_flags(history: DataFrame, factor: int = 10) -> DataFrame:
    """Versions priced above factor x or below 1/factor of their group's lower median."""
    keys = ["product_id", "currency", "unit"]
    rows = history.distinct().where(F.col("price") > 0)
    medians = lower_medians(rows, keys, "price").alias("m")
    r = rows.alias("r")
    joined = r.join(medians, [F.col(f"r.{k}").eqNullSafe(F.col(f"m.{k}")) for k in keys])
    price, median = F.col("r.price"), F.col("m.median_price")
    return joined.where((price > median * factor) | (price < median / factor)).select(
        *[F.col(f"r.{c}") for c in ("listing_id", "store_id", "product_id", "currency", "unit",
                                     "effective_from", "price")], median.alias("median_price"))


def product_price_spread(history: DataFrame, start=DEFAULT_START, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily lowest and highest price and number of stores per product, nationally."""
    item = ["product_id", "currency", "unit"]
    months = expand_months(history.select("store_id", *item, "price", "effective_from", "effective_to"),
                           item, start, calendar_end(as_of))
    # On each day a store counts once, by the first of its versions that has the day.
    counted = months.withColumn("new", unseen_days([*item, "store_id"], "days"))
    return aggregate_days(counted, item, {
        "min_price": lambda day: F.min(F.when(has_day("days", day), F.col("price"))),
        "max_price": lambda day: F.max(F.when(has_day("days", day), F.col("price"))),
        "stores": lambda day: F.count_if(has_day("new", day))})


def cheapest_listing_per_division(history: DataFrame, dim_store: DataFrame,
                                  start=DEFAULT_START, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Lowest price per day, division, product, currency and unit, with the
    smallest store id offering it."""
    pairs = broadcast_if_small(dim_store.where(F.col("census_division_id").isNotNull())
                               .select("id", "census_division_id").distinct())
    priced = history.where(F.col("price").isNotNull())
    located = priced.join(pairs, priced["store_id"] == pairs["id"]).drop("id")
    keys = ["census_division_id", "product_id", "currency", "unit"]
    months = expand_months(located.select(*keys, "price", "store_id", "effective_from", "effective_to"),
                           keys, start, calendar_end(as_of))
    # By price and store, the first version that has a day is its cheapest.
    best = months.withColumn("days", unseen_days(keys, "price", "store_id")).where("days <> 0")
    day = F.explode(F.expr("filter(sequence(1, 31), day -> shiftright(days, day) & 1 = 1)"))
    return best.withColumn("day", day).select(
        F.expr("date_add(calendar_month, day - 1)").alias("calendar_date"), "census_division_id", "product_id",
        "currency", "unit", F.col("price").alias("min_price"), "store_id")


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    salt_buckets: int = 64, salt_key: str | None = None) -> DataFrame:
    """Top ``k`` rows per group by ``order`` with a rank column.

    A group's rows are first ranked within ``salt_buckets`` hash slices and
    cut to ``k`` each, so the final per-group window holds at most
    ``k * salt_buckets`` rows however large the group is.
    """
    salt = F.pmod(F.xxhash64(F.col(salt_key)), F.lit(salt_buckets)) if salt_key else F.lit(0)
    sliced = df.withColumn("_salt", salt)
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    local = sliced.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy(*group).orderBy(*order)
    return (local.withColumn("rank", F.row_number().over(w2)).where(F.col("rank") <= k)
            .drop("_salt", "_r"))


def top_products_by_province(history: DataFrame, dim_store: DataFrame, as_of=DEFAULT_AS_OF,
                             start=DEFAULT_START, k: int = 10) -> DataFrame:
    """The ``k`` products with most listings live on as_of + 1 per province code."""
    day = calendar_end(as_of)
    live = live_on(history.select("store_id", "product_id", "effective_from", "effective_to"),
                   day, start)
    weights = broadcast_if_small(dim_store.groupBy("id", "region_code")
                                 .agg(F.count(F.lit(1)).alias("_w")))
    counted = (live.join(weights, live["store_id"] == weights["id"])
               .groupBy("region_code", "product_id").agg(F.sum("_w").alias("listings")))
    top = top_k_per_group(counted, ["region_code"],
                          [F.col("listings").desc(), F.col("product_id").asc()], k,
                          salt_key="product_id")
    return top.select("region_code", F.col("rank").cast("int").alias("rank"), "product_id",
                      F.col("listings").cast("long").alias("listings"))


def daily_active_stores(history: DataFrame, dim_store: DataFrame, start=DEFAULT_START,
                        as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct stores and listings live per day and province code.

    Counted with running totals of switch-on/switch-off changes per store and
    per listing, so listing-days are never materialized.
    """
    end = calendar_end(as_of)
    regions = broadcast_if_small(dim_store.select("id", "region_code").distinct())
    bounded = with_live_bounds(history.select("listing_id", "store_id", "effective_from", "effective_to"),
                               start, end)
    located = bounded.join(regions, bounded["store_id"] == regions["id"]).drop("id")
    stores = active_per_day(located, ["store_id"], ["region_code"], end, "stores")
    listings = active_per_day(located, ["listing_id"], ["region_code"], end, "listings")
    keys = ["calendar_date", "region_code"]
    return stores.join(listings, [stores[k].eqNullSafe(listings[k]) for k in keys]).select(
        stores["calendar_date"], stores["region_code"], "stores", "listings")


VALIDATION_REASONS = ("null_start", "ends_before_start", "unknown_store", "null_price",
                      "repeat", "overlap")
QUARANTINE_REASONS = ("null_start", "ends_before_start", "unknown_store")


def flag_history(history: DataFrame, stores: DataFrame) -> DataFrame:
    """History rows with one boolean column per defect (and ``_copy``, the
    row's position among identical rows)."""
    ids = broadcast_if_small(stores.select(F.col("id").alias("_sid")).distinct())
    known = history.join(ids, history["store_id"] == ids["_sid"], "left")
    start_us = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                                F.col("effective_from"))
    open_end = F.lit("9999-12-31 00:00:00").cast("timestamp_ntz")
    earlier = (Window.partitionBy("listing_id").orderBy(start_us)
               .rangeBetween(Window.unboundedPreceding, -1))
    same = Window.partitionBy(*HISTORY_COLUMNS).orderBy(F.lit(1))
    reach = F.max(F.when(F.col("effective_from").isNotNull(),
                         F.coalesce(F.col("effective_to"), open_end))).over(earlier)
    return known.select(
        *HISTORY_COLUMNS,
        F.col("effective_from").isNull().alias("null_start"),
        F.coalesce(F.col("effective_to") < F.col("effective_from"), F.lit(False)).alias("ends_before_start"),
        F.col("_sid").isNull().alias("unknown_store"),
        F.col("price").isNull().alias("null_price"),
        (F.row_number().over(same) > 1).alias("repeat"),
        (F.col("effective_from").isNotNull()
         & F.coalesce(reach > F.col("effective_from"), F.lit(False))).alias("overlap"),
    )


def validation_counts(flagged: DataFrame) -> DataFrame:
    """One row per defect with the number of rows it applies to (zeros included)."""
    sums = flagged.agg(*[F.sum(F.col(r).cast("long")).alias(r) for r in VALIDATION_REASONS])
    stacked = sums.select(F.explode(F.array(*[
        F.struct(F.lit(r).alias("reason"), F.coalesce(F.col(r), F.lit(0)).alias("n"))
        for r in VALIDATION_REASONS])).alias("_r"))
    return stacked.select("_r.reason", F.col("_r.n").cast("long").alias("n"))


def quarantine_rows(flagged: DataFrame) -> DataFrame:
    """Rows that cannot be counted, each with the list of its reasons."""
    reasons = F.filter(F.array(*[F.when(F.col(r), F.lit(r)) for r in QUARANTINE_REASONS]),
                       lambda x: x.isNotNull())
    return (flagged.where(F.size(reasons) > 0)
            .select(*HISTORY_COLUMNS, reasons.alias("reasons")))


def validated_rows(flagged: DataFrame) -> DataFrame:
    """The remaining rows, one copy each."""
    bad = F.lit(False)
    for r in QUARANTINE_REASONS:
        bad = bad | F.col(r)
    return flagged.where(~bad & ~F.col("repeat")).select(*HISTORY_COLUMNS)


# Reference SQL (DuckDB) stating what the listing reports return.
_HISTORY = "product_listings_history"

SOURCE_SCAN_SQL = f"SELECT {', '.join(HISTORY_COLUMNS)} FROM {_HISTORY}"

PRICE_CHANGE_EVENTS_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM {_HISTORY} WHERE effective_from IS NOT NULL),
o AS (SELECT *, row_number() OVER w AS n, lag(price) OVER w AS previous_price FROM v
      WINDOW w AS (PARTITION BY listing_id ORDER BY effective_from, effective_to NULLS LAST,
                   price NULLS FIRST))
SELECT listing_id, store_id, product_id, effective_from AS changed_at, previous_price, price,
       {ratio_sql('price - previous_price', 'previous_price', 4)} AS price_chng
FROM o WHERE n > 1"""

LISTING_DURATION_STATS_SQL = f"""
SELECT product_id, count(*) AS versions,
       avg(epoch_us(effective_to) - epoch_us(effective_from)) / 86400000000.0 AS mean_days,
       max(epoch_us(effective_to) - epoch_us(effective_from)) / 86400000000.0 AS max_days
FROM (SELECT DISTINCT * FROM {_HISTORY})
WHERE effective_from IS NOT NULL AND effective_to IS NOT NULL AND effective_to >= effective_from
GROUP BY product_id"""

LISTING_TURNOVER_DAILY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM {_HISTORY}),
cal AS (SELECT CAST(x AS DATE) AS calendar_date
        FROM generate_series(DATE '{START}', DATE '{END}', INTERVAL 1 DAY) t(x))
SELECT c.calendar_date,
       (SELECT count(*) FROM d WHERE CAST(d.effective_from AS DATE) = c.calendar_date) AS starts,
       (SELECT count(*) FROM d WHERE CAST(d.effective_to AS DATE) = c.calendar_date) AS ends
FROM cal c"""

LISTING_AVAILABILITY_SPANS_SQL = f"""
WITH v AS (SELECT listing_id, effective_from, effective_to,
                  coalesce(effective_to, TIMESTAMP '9999-12-31') AS e
           FROM (SELECT DISTINCT * FROM {_HISTORY})
           WHERE effective_from IS NOT NULL
             AND (effective_to IS NULL OR effective_to >= effective_from)),
r AS (SELECT v.*, max(e) OVER (PARTITION BY listing_id ORDER BY effective_from, effective_to NULLS LAST
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
      FROM v),
g AS (SELECT *, sum(CASE WHEN reach IS NULL OR effective_from > reach THEN 1 ELSE 0 END)
                  OVER (PARTITION BY listing_id ORDER BY effective_from, effective_to NULLS LAST
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS span FROM r)
SELECT listing_id, min(effective_from) AS span_start,
       CASE WHEN bool_or(effective_to IS NULL) THEN NULL ELSE max(effective_to) END AS span_end,
       count(*) AS versions
FROM g GROUP BY listing_id, span"""

LATE_LISTING_REPORT_SQL = f"""
SELECT listing_id, store_id, product_id, effective_from, extracted_at,
       (epoch_us(extracted_at) - epoch_us(effective_from)) / 86400000000.0 AS lag_days
FROM (SELECT DISTINCT * FROM {_HISTORY})
WHERE effective_from IS NOT NULL
  AND epoch_us(extracted_at) - epoch_us(effective_from) > 7 * 86400000000"""

PRICE_OUTLIER_FLAGS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM {_HISTORY} WHERE price > 0),
r AS (SELECT product_id, currency, unit, price,
             row_number() OVER (PARTITION BY product_id, currency, unit ORDER BY price) AS pos,
             count(*) OVER (PARTITION BY product_id, currency, unit) AS n FROM d),
m AS (SELECT product_id, currency, unit, price AS median_price FROM r WHERE pos = (n + 1) // 2)
SELECT d.listing_id, d.store_id, d.product_id, d.currency, d.unit, d.effective_from, d.price,
       m.median_price
FROM d JOIN m ON d.product_id IS NOT DISTINCT FROM m.product_id
             AND d.currency IS NOT DISTINCT FROM m.currency AND d.unit IS NOT DISTINCT FROM m.unit
WHERE d.price > m.median_price * 10 OR d.price < m.median_price / 10"""

LISTING_HISTORY_VALIDATION_SQL = f"""
WITH h AS (SELECT * FROM {_HISTORY}),
ids AS (SELECT DISTINCT id FROM stores),
counts AS (SELECT
  count(*) FILTER (WHERE effective_from IS NULL) AS null_start,
  count(*) FILTER (WHERE effective_to < effective_from) AS ends_before_start,
  count(*) FILTER (WHERE store_id NOT IN (SELECT id FROM ids WHERE id IS NOT NULL)) AS unknown_store,
  count(*) FILTER (WHERE price IS NULL) AS null_price FROM h),
rep AS (SELECT coalesce(sum(c - 1), 0) AS repeat
        FROM (SELECT count(*) AS c FROM h GROUP BY {', '.join(HISTORY_COLUMNS)})),
ov AS (SELECT count(*) AS overlap FROM h a WHERE a.effective_from IS NOT NULL AND EXISTS (
         SELECT 1 FROM h b WHERE b.listing_id = a.listing_id AND b.effective_from IS NOT NULL
           AND b.effective_from < a.effective_from
           AND a.effective_from < coalesce(b.effective_to, TIMESTAMP '9999-12-31')))
SELECT reason, CAST(n AS BIGINT) AS n FROM (
  SELECT 'null_start' AS reason, null_start AS n FROM counts
  UNION ALL SELECT 'ends_before_start', ends_before_start FROM counts
  UNION ALL SELECT 'unknown_store', unknown_store FROM counts
  UNION ALL SELECT 'null_price', null_price FROM counts
  UNION ALL SELECT 'repeat', repeat FROM rep
  UNION ALL SELECT 'overlap', overlap FROM ov)"""
