"""Golden rows for the metrics, the fact, the alpha marts and the monthly summary.

A four-symbol panel: BBB skips a day, CCC is alone in its sector, DDD has
a listing but no prices, and ZZZ has prices but no listing.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row

from tickerlake import schemas
from tickerlake.operators import metrics, monthly, peers, reports, staging

D = dt.date

# Tickers, company names, prices and landing times in this file are made up for the test.
CLOSES = [
    ("AAA", D(2024, 1, 30), 100.0),
    ("AAA", D(2024, 1, 31), 125.0),
    ("AAA", D(2024, 2, 1), 125.0),
    ("AAA", D(2024, 2, 2), 93.75),
    ("AAA", D(2024, 2, 5), 140.625),
    ("BBB", D(2024, 1, 30), 40.0),
    ("BBB", D(2024, 1, 31), 20.0),
    ("BBB", D(2024, 2, 2), 30.0),
    ("CCC", D(2024, 1, 31), 8.0),
    ("CCC", D(2024, 2, 1), 10.0),
    ("ZZZ", D(2024, 2, 1), 4.0),
    ("ZZZ", D(2024, 2, 2), 6.0),
]

LISTINGS = [
    ("AAA", "Aster Inc.", "Tech", "Chips"),
    ("BBB", "Birch N.V.", "Tech", "Tools & Services"),
    ("CCC", "Cedar Corp.", "Auto", "Trucks"),
    ("DDD", "Dune Ltd.", "Tech", "Chips"),
]


def staged_frame(spark, closes=CLOSES):
    rows = [(s, d, c, 1000, c, c, c) for s, d, c in closes]
    return spark.createDataFrame(rows, schemas.STAGED_PRICES)


def dim_frame(spark, rows=LISTINGS):
    return spark.createDataFrame(rows, schemas.METADATA_CSV)


@pytest.fixture(scope="module")
def facts(spark):
    return metrics.price_facts(metrics.price_metrics(staged_frame(spark)), dim_frame(spark)).cache()


def by_key(rows, *keys):
    return {tuple(r[k] for k in keys): r for r in rows}


def approx(a, b):
    if a is None or b is None:
        return a is None and b is None
    return a == pytest.approx(b, rel=1e-6, abs=1e-9)


DAILY = [
    ("AAA", D(2024, 1, 30), None, 100, None, False, "Flat"),
    ("AAA", D(2024, 1, 31), 0.25, 112.5, 17.677670, True, "Up"),
    ("AAA", D(2024, 2, 1), 0.0, 116.666667, 14.433757, True, "Flat"),
    ("AAA", D(2024, 2, 2), -0.25, 110.9375, 16.437223, False, "Down"),
    ("AAA", D(2024, 2, 5), 0.5, 116.875, 19.465514, True, "Up"),
    ("BBB", D(2024, 1, 30), None, 40, None, False, "Flat"),
    ("BBB", D(2024, 1, 31), -0.5, 30, 14.142136, False, "Down"),
    ("BBB", D(2024, 2, 2), 0.5, 30, 10, False, "Up"),
    ("CCC", D(2024, 1, 31), None, 8, None, False, "Flat"),
    ("CCC", D(2024, 2, 1), 0.25, 9, 1.414214, True, "Up"),
    ("ZZZ", D(2024, 2, 1), None, 4, None, False, "Flat"),
    ("ZZZ", D(2024, 2, 2), 0.5, 5, 1.414214, True, "Up"),
]


def test_daily_facts(facts):
    got = by_key(facts.collect(), "symbol", "trading_date")
    assert len(got) == len(DAILY)
    for sym, day, ret, ma, vol, above, direction in DAILY:
        row = got[(sym, day)]
        assert approx(row["daily_return"], ret)
        assert approx(row["ma_50_day"], ma)
        assert approx(row["ma_200_day"], ma)
        assert approx(row["volatility_30_day"], vol)
        assert row["is_trading_above_ma50"] is above
        assert row["price_movement_direction"] == direction
    assert got[("ZZZ", D(2024, 2, 1))]["sector"] is None


ALPHA = [
    ("AAA", D(2024, 1, 30), None, None, None),
    ("AAA", D(2024, 1, 31), -0.125, 0.375, 0.375),
    ("AAA", D(2024, 2, 1), 0.0, 0.0, 0.375),
    ("AAA", D(2024, 2, 2), 0.125, -0.375, 0.0),
    ("AAA", D(2024, 2, 5), 0.5, 0.0, 0.0),
    ("BBB", D(2024, 1, 30), None, None, None),
    ("BBB", D(2024, 1, 31), -0.125, -0.375, -0.375),
    ("BBB", D(2024, 2, 2), 0.125, 0.375, 0.0),
    ("CCC", D(2024, 1, 31), None, None, None),
    ("CCC", D(2024, 2, 1), 0.25, 0.0, 0.0),
]


def test_alpha_marts(facts):
    vs = peers.stock_vs_sector(facts)
    cum = by_key(peers.cumulative_alpha(vs).collect(), "symbol", "trading_date")
    vs_rows = by_key(vs.collect(), "symbol", "trading_date")
    assert set(vs_rows) == {(s, d) for s, d, *_ in ALPHA}
    for sym, day, avg, excess, total in ALPHA:
        assert approx(vs_rows[(sym, day)]["sector_avg_return"], avg)
        assert approx(vs_rows[(sym, day)]["excess_return_vs_sector"], excess)
        assert approx(cum[(sym, day)]["cumulative_alpha"], total)


MONTHLY = [
    ("AAA", D(2024, 1, 1), 112.5, 125, 100, 0.25, None),
    ("AAA", D(2024, 2, 1), 119.791667, 140.625, 93.75, 0.25, 0.381881),
    ("BBB", D(2024, 1, 1), 30, 40, 20, -0.5, None),
    ("BBB", D(2024, 2, 1), 30, 30, 30, 0.5, None),
    ("CCC", D(2024, 1, 1), 8, 8, 8, None, None),
    ("CCC", D(2024, 2, 1), 10, 10, 10, 0.25, None),
    ("ZZZ", D(2024, 2, 1), 5, 6, 4, 0.5, None),
]


def test_monthly_summary(facts):
    got = by_key(monthly.monthly_summary(facts).collect(), "symbol", "month_start")
    assert len(got) == len(MONTHLY)
    for sym, month, avg, hi, lo, total, vol in MONTHLY:
        row = got[(sym, month)]
        assert approx(row["avg_close_price"], avg)
        assert approx(row["max_close_price"], hi)
        assert approx(row["min_close_price"], lo)
        assert approx(row["total_monthly_return"], total)
        assert approx(row["monthly_volatility_stddev"], vol)
    assert got[("ZZZ", D(2024, 2, 1))]["sector"] is None


def test_reports(spark, facts):
    dim = dim_frame(spark)
    assert [r["symbol"] for r in reports.symbol_list(dim).collect()] == ["AAA", "BBB", "CCC", "DDD"]
    latest = reports.latest_metrics(facts, "AAA").collect()
    assert len(latest) == 1
    assert latest[0]["close_price"] == 140.625 and latest[0]["daily_return"] == 0.5
    assert approx(latest[0]["volatility_30_day"], 19.465514)
    assert reports.latest_metrics(facts, "DDD").count() == 0
    series = reports.price_vs_averages(facts, "AAA").collect()
    assert [r["trading_date"] for r in series] == sorted(r["trading_date"] for r in series)
    assert len(series) == 5
    assert reports.price_vs_averages_long(facts, "AAA").count() == 15


def test_frame_boundaries(spark):
    closes = [("ONE", D(2020, 1, 1) + dt.timedelta(days=i), float(i + 1)) for i in range(250)]
    got = {r["close_price"]: r for r in metrics.price_metrics(staged_frame(spark, closes)).collect()}
    expected = {
        1: (1, 1, None),
        2: (1.5, 1.5, 0.707107),
        29: (15, 15, 8.514693),
        30: (15.5, 15.5, 8.803408),
        31: (16, 16, 8.803408),
        50: (25.5, 25.5, 8.803408),
        51: (26.5, 26, 8.803408),
        200: (175.5, 100.5, 8.803408),
        201: (176.5, 101.5, 8.803408),
        250: (225.5, 150.5, 8.803408),
    }
    for row_no, (ma50, ma200, vol) in expected.items():
        row = got[float(row_no)]
        assert approx(row["ma_50_day"], ma50)
        assert approx(row["ma_200_day"], ma200)
        assert approx(row["volatility_30_day"], vol)


def test_averages_keep_all_digits_of_small_prices(spark):
    closes = [("ONE", D(2020, 1, 1) + dt.timedelta(days=i), 3e-18) for i in range(250)]
    last = metrics.price_metrics(staged_frame(spark, closes)).sort("trading_date", ascending=False).first()
    assert (last["ma_50_day"], last["ma_200_day"]) == (3e-18, 3e-18)


def test_dimension_keeps_every_row(spark):
    rows = LISTINGS + [LISTINGS[1], (None, "Nobody", None, None)]
    dim = staging.stock_dimension(dim_frame(spark, rows))
    assert dim.count() == 6
    assert dim.collect()[-1] == Row(symbol=None, company_name="Nobody", sector=None, industry=None)


@pytest.mark.parametrize("short_rows,long_rows", [(20, 100), (20, 70), (3, 7)])
def test_long_average_matches_direct_frame(spark, short_rows, long_rows):
    from pyspark.sql import functions as F

    from tickerlake.functions.expressions import moving_average, price_window

    closes = [("ONE", D(2020, 1, 1) + dt.timedelta(days=i), None if i % 17 == 5 else float((i * 37) % 101 + 1)) for i in range(260)]
    staged = staged_frame(spark, closes)
    got = metrics.price_metrics(staged, short_rows, long_rows, 10, ("s", "l", "v")).select("trading_date", "s", "l")
    direct = staged.select(
        "trading_date",
        moving_average("close_price", price_window(), short_rows).alias("s0"),
        moving_average("close_price", price_window(), long_rows).alias("l0"),
    )
    rows = got.join(direct, "trading_date").collect()
    assert len(rows) == 260
    for r in rows:
        assert approx(r["s"], r["s0"]) and approx(r["l"], r["l0"])
