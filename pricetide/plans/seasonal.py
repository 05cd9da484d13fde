"""Monthly index series without their yearly pattern.

Each series, as a logarithm, is the sum of a trend, a seasonal part and a rest. Both
parts have a value for every month, missing ones included, and those are chosen
together: the trend bends little, the seasonal part resembles that of the year before
and evens out over any twelve months, and the rest is small. That is one linear least
squares problem for each series; series are solved side by side.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions.keys import month_start

YEAR = 12
#: Weights of a bend of the trend and of a change of the seasonal part from year to year.
BEND, DRIFT = 10.0, 10.0
#: Years in which each calendar month must be observed.
LEAST_YEARS = 2


def steps(months: int, weights: list[float]) -> np.ndarray:
    """A row of ``weights`` for each run of as many successive months."""
    rows = np.zeros((max(0, months - len(weights) + 1), months))
    for i, weight in enumerate(weights):
        rows[np.arange(len(rows)), np.arange(len(rows)) + i] = weight
    return rows


def seasonal_part(months: np.ndarray, values: np.ndarray) -> np.ndarray | None:
    """The seasonal part of ``values`` in their ``months``, counted from any January on;
    none where a calendar month is observed in too few years."""
    if (np.bincount(months % YEAR, minlength=YEAR) < LEAST_YEARS).any():
        return None
    place = months - months.min()
    size = int(place.max()) + 1
    observed, wanted = np.zeros(size), np.zeros(size)
    observed[place], wanted[place] = 1.0, values - values.mean()
    bends, years, sums = steps(size, [1, -2, 1]), steps(size, [-1, *[0] * (YEAR - 1), 1]), steps(size, [1] * YEAR)
    rest = np.diag(observed)
    system = np.block([[rest + BEND * bends.T @ bends, rest],
                       [rest, rest + DRIFT * years.T @ years + sums.T @ sums]])
    target = np.concatenate([wanted, wanted])
    parts = np.linalg.solve(system, target)
    parts += np.linalg.solve(system, target - system @ parts)
    return parts[size:][place]


def adjust_series(rows: pa.Table) -> pa.Table:
    """One series with its seasonal factors; months without a positive value have none."""
    values = np.array([float(value or 0) for value in rows["cpi"].to_pylist()])
    months = np.array([-1 if day is None else day.year * YEAR + day.month - 1 for day in rows["calendar_date"].to_pylist()])
    used = (values > 0) & (months >= 0)
    part = seasonal_part(months[used], np.log(values[used]))
    factors = np.full(len(values), np.nan)
    if part is not None:
        factors[used] = np.exp(part)
    factor = pa.array(factors, from_pandas=True)
    return (rows.append_column("seasonal_factor", factor)
            .append_column("cpi_adjusted", pa.array(values / factors, from_pandas=True)))


def cpi_seasonal_adjustment(cpi: DataFrame) -> DataFrame:
    """Per series and month: the index, its seasonal factor and the index without it."""
    rows = cpi.select(F.col("GEO").alias("geo"), F.col("PRODUCT_GROUP").alias("component_name"),
                      month_start(F.col("REF_DATE")).alias("calendar_date"),
                      F.col("VALUE").cast("decimal(18,6)").alias("cpi")).distinct()
    return rows.groupBy("geo", "component_name").applyInArrow(adjust_series, (
        "geo string, component_name string, calendar_date date, cpi decimal(18,6), "
        "seasonal_factor double, cpi_adjusted double"))
