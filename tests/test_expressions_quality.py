"""Expression edge cases and the nine data checks on failing rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from tickerlake import schemas
from tickerlake.functions.expressions import percent_label, price_label, running_total
from tickerlake.operators import metrics, quality, staging
from test_golden import CLOSES, LISTINGS, dim_frame, staged_frame

# Tickers, company names, prices and landing times in this file are made up for the test.
D = dt.date


def test_returns_with_zero_close(spark):
    closes = [("AAA", D(2024, 1, 1), 10.0), ("AAA", D(2024, 1, 2), 0.0), ("AAA", D(2024, 1, 3), 5.0)]
    facts = metrics.price_facts(metrics.price_metrics(staged_frame(spark, closes)), dim_frame(spark))
    rows = facts.orderBy("trading_date").collect()
    assert [r["daily_return"] for r in rows] == [None, -1.0, None]
    assert [r["price_movement_direction"] for r in rows] == ["Flat", "Down", "Flat"]


def test_null_close_skipped_by_averages(spark):
    rows = [("AAA", D(2024, 1, 1), 10.0), ("AAA", D(2024, 1, 2), None), ("AAA", D(2024, 1, 3), 20.0)]
    staged = spark.createDataFrame(
        [(s, d, c, 1, c, c, c) for s, d, c in rows], schemas.STAGED_PRICES
    )
    facts = metrics.price_facts(metrics.price_metrics(staged), dim_frame(spark)).orderBy("trading_date")
    got = facts.collect()
    assert [r["ma_50_day"] for r in got] == [10.0, 10.0, 15.0]
    assert [r["daily_return"] for r in got] == [None, None, None]
    assert [r["is_trading_above_ma50"] for r in got] == [False, False, True]


def test_running_total_ties_and_nulls(spark):
    df = spark.createDataFrame([(1, None), (2, 1.0), (2, 2.0), (3, None)], "day int, excess double")
    w = Window.partitionBy(F.lit(1)).orderBy("day")
    got = [r["t"] for r in df.select("day", running_total("excess", w).alias("t")).orderBy("day").collect()]
    assert got == [None, 3.0, 3.0, 3.0]


def test_labels(spark):
    df = spark.createDataFrame([(1234.5, -0.01234), (-5.0, 12.34567), (None, None)], "p double, r double")
    got = df.select(price_label("p").alias("a"), percent_label("r").alias("b")).collect()
    assert (got[0]["a"], got[0]["b"]) == ("$1,234.50", "-1.23%")
    assert (got[1]["a"], got[1]["b"]) == ("$-5.00", "1234.57%")
    assert (got[2]["a"], got[2]["b"]) == (None, None)


FAILING = [
    (None, D(2024, 3, 1), 10.0),
    ("AAA", None, 10.0),
    ("AAA", D(2024, 3, 4), None),
    ("AAA", D(2024, 3, 5), 0.0),
    ("AAA", D(2024, 3, 6), -1.0),
    ("AAA", D(2024, 1, 30), 101.0),
    ("AAA", D(2024, 1, 30), 102.0),
]


def test_quality_report_counts_failures(spark):
    staged = spark.createDataFrame(
        [(s, d, c, 1, c, c, c) for s, d, c in CLOSES + FAILING], schemas.STAGED_PRICES
    )
    dim = staging.stock_dimension(dim_frame(spark, LISTINGS + [LISTINGS[1], (None, "Nobody", None, None)]))
    facts = metrics.price_facts(metrics.price_metrics(staged), dim)
    report = {r["check_name"]: (r["failures"], r["passed"]) for r in quality.quality_report(staged, dim, facts).collect()}
    assert report == {
        "stg_symbol_not_null": (1, False),
        "stg_trading_date_not_null": (1, False),
        "stg_close_price_not_null": (1, False),
        "stg_symbol_date_unique": (1, False),
        "stg_close_price_positive": (2, False),
        "dim_symbol_not_null": (1, False),
        "dim_symbol_unique": (1, False),
        "fct_symbol_not_null": (1, False),
        "fct_trading_date_not_null": (1, False),
    }
    keys = quality.duplicate_price_keys(staged).collect()
    assert [(r["price_key"], r["occurrences"]) for r in keys] == [("AAA-2024-01-30", 3)]
    assert quality.nonpositive_close_prices(staged).count() == 2
    violations = quality.null_key_violations(staged, facts).groupBy("check_name").count().collect()
    assert {r["check_name"]: r["count"] for r in violations} == {
        "stg_symbol_not_null": 1,
        "stg_trading_date_not_null": 1,
        "stg_close_price_not_null": 1,
        "fct_symbol_not_null": 1,
        "fct_trading_date_not_null": 1,
    }


def test_clean_panel_passes(spark):
    staged = staged_frame(spark)
    dim = staging.stock_dimension(dim_frame(spark))
    facts = metrics.price_facts(metrics.price_metrics(staged), dim)
    assert all(r["passed"] for r in quality.quality_report(staged, dim, facts).collect())


def test_require_rows_rejects_empty(spark):
    import pytest

    empty = spark.createDataFrame([], schemas.STAGED_PRICES)
    with pytest.raises(ValueError, match="staged prices"):
        quality.require_rows(empty, "staged prices")
    assert quality.require_rows(staged_frame(spark), "staged prices").count() == len(CLOSES)
