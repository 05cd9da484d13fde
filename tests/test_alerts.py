"""Alerts on price cuts, told while versions arrive, against a day-by-day account of
what is in force. The listings are invented."""

import datetime as dt
import os
from collections import Counter
from decimal import Decimal as D

import pytest
from test_market import at, made_up, plain_stretches

from pricetide.plans import history
from pricetide.streaming.alerts import stream_promotion_alerts

LAST = at(30)


def plain_alerts(rows, max_days):
    """Alerts of all listings as of LAST, following each day's price in turn."""
    found = []
    for listing, stretches in plain_stretches(rows).items():
        prices = {start + dt.timedelta(days=i): terms for start, end, terms in stretches for i in range((end - start).days)}
        alert = None
        for day in (at(i) for i in range(-1, 31)):
            now, before = prices.get(day), prices.get(day - dt.timedelta(days=1))
            follows = now and before and (now[:4]) == (before[:4]) and now[4] is not None
            if alert:
                ended = ("returned" if follows and now[4] >= alert[6] else
                         "expired" if day - alert[5] >= dt.timedelta(days=max_days) else
                         None if follows else "withdrawn")
                if ended:
                    found.append((*alert, day, ended) if day < LAST else (*alert, None, "running"))
                    alert = None
            if alert is None and follows and before[4] is not None and now[4] < before[4] and day < LAST:
                alert = (listing, *now[:4], day, before[4], now[4])
        if alert:
            found.append((*alert, None, "running"))
    return Counter(found)


def rows_of(alerts):
    return Counter(map(tuple, alerts.collect()))


@pytest.mark.parametrize("max_days", [2, 60])
def test_alerts_equal_a_daily_account(made_up, max_days):
    rows, table = made_up
    got = history.alerts_as_of(history.promotion_alerts(table, max_days), at(29))
    want = plain_alerts(rows, max_days)
    assert rows_of(got) == want and len(want) > 100


def test_alerts_follow_the_stream(spark, made_up, tmp_path):
    """After each file the alerts are those of all rows so far: later files hold late
    versions that correct them. Running again without news changes nothing."""
    _, table = made_up
    parts = table.randomSplit([0.4, 0.3, 0.3], seed=3)
    folder, seen = str(tmp_path), None
    for number, part in enumerate(parts):
        part.coalesce(1).write.mode("append").parquet(f"{folder}/product_listings_history.parquet")
        seen = part if seen is None else seen.union(part)
        want = rows_of(history.alerts_as_of(history.promotion_alerts(seen, 5), at(29)))
        assert rows_of(stream_promotion_alerts(spark, folder, at(29), 5)) == want, number
    assert rows_of(stream_promotion_alerts(spark, folder, at(29), 5)) == want


def test_outcomes():
    """Each way in which an alert ends, with ends at the same instant."""
    def told(*prices, days=10, gap=None):
        stretches = [(at(2 * i + (gap is not None and i > gap)), at(2 * i + 2), (1, price)) for i, price in enumerate(prices)]
        return [(start, regular, sale, end, outcome) for _, start, regular, sale, end, outcome in
                history.price_alerts(stretches, dt.timedelta(days=days))]

    assert told(5, 3, 4, 5, 6) == [(at(2), 5, 3, at(6), "returned")]
    assert told(5, 3, None) == [(at(2), 5, 3, at(4), "withdrawn")]
    assert told(5, 3, 6, gap=1) == [(at(2), 5, 3, at(4), "withdrawn")]
    assert told(5, 3, 6, days=2) == [(at(2), 5, 3, at(4), "returned")]
    # The low price has become normal, and the next cut is measured against it.
    assert told(5, 3, 2, 3, days=2) == [(at(2), 5, 3, at(4), "expired"), (at(4), 3, 2, at(6), "returned")]
    assert told(D(5)) == [] and told(None, 3) == []
