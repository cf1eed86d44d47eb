"""Alpha as past runs published it. The prices are made up for the test."""

import datetime as dt

import pytest

from tickerlake.operators.backfill import published_alpha


def test_each_run_sees_only_loads_until_then(spark):
    monday, tuesday, wednesday = (dt.date(2025, 6, d) for d in (2, 3, 4))
    loads = {
        (1, "AAA1A", tuesday): [10.0, 11.0],
        (2, "BBB2B", tuesday): [10.0, 10.0],
        (3, "AAA1A", wednesday): [20.0, 24.0, 24.0],  # BBB2B keeps its load of the day before
    }
    bars = [
        (load, symbol, monday + dt.timedelta(days=i), close, dt.datetime(2025, 6, run.day, 6))
        for (load, symbol, run), closes in loads.items()
        for i, close in enumerate(closes)
    ]
    feed = spark.createDataFrame(bars, "load_id long, symbol string, date date, close double, fetched_at timestamp")
    feed = feed.selectExpr(
        "*", "close AS open", "close AS high", "close AS low", "CAST(NULL AS DOUBLE) AS adj_close", "1L AS volume"
    )
    requests = spark.createDataFrame(list(loads), "request_id long, symbol string, run_date date")
    dim = spark.createDataFrame([("AAA1A", "Energy"), ("BBB2B", "Energy")], "symbol string, sector string")
    got = {(r.run_date, r.symbol): (r.trading_date, r.cumulative_alpha) for r in published_alpha(feed, requests, dim).collect()}
    assert got == {
        (tuesday, "AAA1A"): (tuesday, pytest.approx(0.05)),
        (tuesday, "BBB2B"): (tuesday, pytest.approx(-0.05)),
        (wednesday, "AAA1A"): (wednesday, pytest.approx(0.1)),
        (wednesday, "BBB2B"): (tuesday, pytest.approx(-0.1)),
    }
    assert published_alpha(feed.limit(0), requests.limit(0), dim).count() == 0
