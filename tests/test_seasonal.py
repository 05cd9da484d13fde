"""Seasonal adjustment of invented monthly series."""

from decimal import Decimal as D

import numpy as np
import pytest

from pricetide.plans.seasonal import cpi_seasonal_adjustment, seasonal_part
from pricetide.sources.schemas import CPI_OBSERVATIONS


def cost(trend, season, months, values):
    """What the two parts are chosen by, written out term by term."""
    total = sum((value - trend[m] - season[m]) ** 2 for m, value in zip(months, values))
    total += 10 * sum((trend[m + 1] - 2 * trend[m] + trend[m - 1]) ** 2 for m in range(1, len(trend) - 1))
    total += 10 * sum((season[m] - season[m - 12]) ** 2 for m in range(12, len(season)))
    return total + sum(sum(season[m - 11:m + 1]) ** 2 for m in range(11, len(season)))


def test_parts_are_the_cheapest():
    """No small change of any month's trend or seasonal part makes the total smaller."""
    draw = np.random.default_rng(2)
    months = np.array([m for m in range(40) if m not in (7, 20, 21)])
    values = 4 + 0.01 * months + 0.1 * np.sin(months) + draw.normal(scale=0.02, size=len(months))
    season = np.zeros(40)
    season[months] = seasonal_part(months, values)

    def gradient(x):
        step = np.eye(80) * 1e-4
        return np.array([cost(*np.split(x + d, 2), months, values) - cost(*np.split(x - d, 2), months, values)
                         for d in step]) / 2e-4

    base = gradient(np.zeros(80))
    curve = np.array([gradient(unit) - base for unit in np.eye(80)])
    best = np.linalg.solve(curve, -base)
    assert np.allclose(season[months], best[40:][months], atol=1e-6)


def test_adjusted_series(spark):
    def series(geo, value, months=range(60)):
        return [tuple({"GEO": geo, "PRODUCT_GROUP": "All-items", "REF_DATE": f"{2010 + m // 12}-{m % 12 + 1:02}",
                       "VALUE": value(m)}.get(name) for name in CPI_OBSERVATIONS.names) for m in months]

    yearly = [0.9, 1.1, 1.0, 1.05, 0.95, 1.0] * 2
    rows = series("steady", lambda m: D(str(round(100 * 1.01 ** m, 6))))
    rows += series("yearly", lambda m: D(str(round(100 * yearly[m % 12], 6))))
    rows += series("gaps", lambda m: None if m in (5, 30) else D(0) if m == 6 else D(100))
    rows += series("short", lambda m: D(100), range(23)) + series("empty", lambda m: None, range(3))
    table = spark.createDataFrame(rows + rows[:70], CPI_OBSERVATIONS).repartition(3)
    found = {}
    for row in cpi_seasonal_adjustment(table).orderBy("calendar_date").collect():
        found.setdefault(row["geo"], []).append(row)
    assert {geo: len(got) for geo, got in found.items()} == {"steady": 60, "yearly": 60, "gaps": 60, "short": 23, "empty": 3}
    assert all(row["seasonal_factor"] == pytest.approx(1, abs=1e-6) for row in found["steady"])
    level = [row["cpi_adjusted"] for row in found["yearly"]]
    assert max(level) / min(level) < 1.01
    assert all(row["cpi_adjusted"] == pytest.approx(float(row["cpi"]) / row["seasonal_factor"]) for row in found["yearly"])
    assert [i for i, row in enumerate(found["gaps"]) if row["seasonal_factor"] is None] == [5, 6, 30]
    assert all(row["seasonal_factor"] is None and row["cpi_adjusted"] is None for row in found["short"] + found["empty"])
