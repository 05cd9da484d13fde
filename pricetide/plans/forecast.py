"""One-month-ahead forecast of every CPI series.

The model is a damped drift: next = last month's value x (1 + a x g), where g
is the series' mean month-over-month change up to the fitting cut-off and a
in [0, 1] is chosen on a held-out year (a = 0 is the naive forecast). Fitting
and scoring are aggregates over all series at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions.keys import month_start

DAMPING_GRID = tuple(i / 10 for i in range(11))


def _observations(cpi: DataFrame) -> DataFrame:
    return (cpi.select("GEO", "PRODUCT_GROUP", "REF_DATE", "VALUE").distinct()
            .where(F.col("VALUE").isNotNull())
            .select(F.col("GEO").alias("geo"), F.col("PRODUCT_GROUP").alias("component_name"),
                    month_start(F.col("REF_DATE")).alias("calendar_date"),
                    F.col("VALUE").cast("double").alias("value")))


def _with_prior_month(obs: DataFrame) -> DataFrame:
    prior = obs.select("geo", "component_name",
                       F.add_months("calendar_date", 1).alias("calendar_date"),
                       F.col("value").alias("prior"))
    return obs.join(prior, ["geo", "component_name", "calendar_date"])


def _drift(pairs: DataFrame, cutoff: dt.date) -> DataFrame:
    return (pairs.where((F.col("calendar_date") <= F.lit(cutoff)) & (F.col("prior") != 0))
            .groupBy("geo", "component_name")
            .agg(F.avg((F.col("value") - F.col("prior")) / F.col("prior")).alias("drift")))


def _scored(pairs: DataFrame, drift: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    targets = pairs.where(F.col("calendar_date").between(F.lit(first), F.lit(last)))
    return targets.join(drift, ["geo", "component_name"], "left").fillna(0.0, ["drift"])


def cpi_next_month_forecast(cpi: DataFrame, year: int = 2024) -> DataFrame:
    """Forecasts for every month of ``year`` whose series has a value in the
    month before; only data before ``year`` fits the model."""
    pairs = _with_prior_month(_observations(cpi)).cache()
    fit_cutoff = dt.date(year - 1, 12, 1)
    held_cutoff = dt.date(year - 2, 12, 1)
    held = _scored(pairs, _drift(pairs, held_cutoff), dt.date(year - 1, 1, 1), fit_cutoff)
    errors = held.agg(*[
        F.avg(F.abs(F.col("prior") * (1 + a * F.col("drift")) - F.col("value")) / F.abs(F.col("value")))
        .alias(f"e{i}") for i, a in enumerate(DAMPING_GRID)
    ]).first()
    scores = [(errors[f"e{i}"] if errors and errors[f"e{i}"] is not None else float("inf"), a)
              for i, a in enumerate(DAMPING_GRID)]
    damping = min(scores)[1] if any(s < float("inf") for s, _ in scores) else 0.0
    test = _scored(pairs, _drift(pairs, fit_cutoff), dt.date(year, 1, 1), dt.date(year, 12, 1))
    return test.select("geo", "component_name", "calendar_date",
                       (F.col("prior") * (1 + F.lit(damping) * F.col("drift"))).alias("forecast"))
