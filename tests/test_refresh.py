"""The daily refresh publishes marts only when every check passes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tickerlake import schemas
from tickerlake.plans.jobs import MART_TABLES, append_new_days, current_marts, daily_refresh
from tickerlake.plans.pipeline import PricePipeline
from tickerlake.sources import store

# Tickers, company names, prices and landing times in this file are made up for the test.
UTC = dt.timezone.utc


def write_tables(spark, folder, listings):
    fetched = dt.datetime(2025, 12, 2, 6, tzinfo=UTC)
    feed = []
    for i, (symbol, close) in enumerate([("AAA", 10.0), ("BBB", 20.0), ("CCC", 30.0)]):
        for d in range(5):
            day = dt.datetime(2025, 11, 3 + d)
            price = close + d
            feed.append((i, symbol, day, price, price, price, price, None, 100, 0.0, 0.0, fetched, fetched))
    spark.createDataFrame(feed, schemas.PRICE_FEED).write.parquet(f"{folder}/price_feed.parquet")
    requests = [(i, s, dt.date(2025, 12, 2), fetched, 1, None) for i, s in enumerate(["AAA", "BBB", "CCC"])]
    spark.createDataFrame(requests, schemas.FETCH_REQUESTS).write.parquet(f"{folder}/fetch_requests.parquet")
    rows = [(s, n, sec, ind, "XNAS", "USD", None, fetched) for s, n, sec, ind in listings]
    spark.createDataFrame(rows, schemas.LISTINGS).write.parquet(f"{folder}/listings.parquet")


LISTINGS = [
    ("AAA", "Aster Inc.", "Tech", "Chips"),
    ("BBB", "Birch N.V.", "Tech", "Tools"),
    ("CCC", "Cedar Corp.", "Auto", "Trucks"),
]


def test_marts_published_only_when_checks_pass(spark, scratch):
    out = f"{scratch}/warehouse"
    clean = f"{scratch}/clean"
    write_tables(spark, clean, LISTINGS)
    summary = {r["table_name"]: (r["row_count"], r["written"]) for r in daily_refresh(spark, clean, out).collect()}
    assert summary["raw_prices"] == (15, True)
    assert summary["fct_stock_prices"] == (15, True)
    assert all(summary[name][1] for name in MART_TABLES)
    first = current_marts(spark, out)
    facts = store.read_table(spark, f"{out}/fct_stock_prices", first)
    assert facts.where(F.col("symbol") == "AAA").count() == 5

    failing = f"{scratch}/failing"
    write_tables(spark, failing, LISTINGS + [LISTINGS[0]])
    summary = {r["table_name"]: (r["row_count"], r["written"]) for r in daily_refresh(spark, failing, out).collect()}
    assert summary["raw_prices"][1] is True
    assert not any(summary[name][1] for name in MART_TABLES)
    assert summary["fct_stock_prices"][0] == 20
    assert current_marts(spark, out) == first
    assert all(store.newest_run(spark, f"{out}/{name}") == first for name in MART_TABLES)


def test_appending_twice_stores_each_day_once(spark, scratch):
    tables, path = f"{scratch}/tables", f"{scratch}/marts/facts"
    write_tables(spark, tables, LISTINGS)
    p = PricePipeline(spark, tables)
    p.facts.where(F.col("trading_date") <= F.lit(dt.date(2025, 11, 5))).write.parquet(path)
    for new in (6, 0):
        assert append_new_days(spark, path, p.staged, p.dimension).count() == new
        stored = spark.read.parquet(path).select(p.facts.columns)
        assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, p.facts.collect()))
