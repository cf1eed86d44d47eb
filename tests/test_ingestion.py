"""Ingestion, feed layouts, the raw store and load selection."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType, TimestampNTZType

from tickerlake import schemas
from tickerlake.operators import loads, staging
from tickerlake.plans.landing import land, read_current, replace_in_landing_batches
from tickerlake.sources import panel, store
from tickerlake.sources.tables import MissingColumnError, read_listings, read_metadata_csv, read_price_feed

# Tickers, company names, prices and landing times in this file are made up for the test.
UTC = dt.timezone.utc


def feed_row(load_id, symbol, day, close, adj=None, fetched=None, landed=None, open_=None, volume=100):
    fetched = fetched or dt.datetime(2025, 12, 2, 6, tzinfo=UTC)
    landed = landed or fetched + dt.timedelta(minutes=5)
    o = open_ if open_ is not None else close
    return (load_id, symbol, dt.datetime.combine(day, dt.time()), o, o, o, close, adj, volume, 0.0, 0.0, fetched, landed)


def feed_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.PRICE_FEED)


def requests_frame(spark, symbols):
    rows = [(i, s, dt.date(2025, 12, 2), dt.datetime(2025, 12, 2, 6, tzinfo=UTC), 1, None) for i, s in enumerate(symbols)]
    return spark.createDataFrame(rows, schemas.FETCH_REQUESTS)


def test_adjustment_scales_by_adjusted_close(spark):
    df = spark.createDataFrame([(98.0, 104.0, 96.0, 100.0, 50.0, 7)], "open double, high double, low double, close double, adj_close double, volume long")
    row = loads.adjust_prices(df).collect()[0]
    assert (row["open"], row["high"], row["low"], row["close"], row["volume"]) == (49.0, 52.0, 48.0, 50.0, 7)


def test_trailing_period_includes_both_ends(spark):
    rows = [feed_row(1, "AAA", dt.date(2019, 2, 4), 1.0), feed_row(1, "AAA", dt.date(2019, 2, 5), 2.0),
            feed_row(1, "AAA", dt.date(2024, 2, 5), 3.0), feed_row(1, "AAA", dt.date(2024, 2, 6), 4.0)]
    kept = loads.trailing_period(feed_frame(spark, rows), dt.date(2024, 2, 5))
    assert sorted(r["close"] for r in kept.collect()) == [2.0, 3.0]


def test_newest_load_wins_and_empty_requests_keep_older(spark):
    early = dt.datetime(2025, 12, 2, 6, tzinfo=UTC)
    late = dt.datetime(2025, 12, 3, 6, tzinfo=UTC)
    rows = [
        feed_row(1, "AAA", dt.date(2025, 1, 2), 10.0, fetched=early),
        feed_row(2, "AAA", dt.date(2025, 1, 2), 11.0, fetched=late),
        feed_row(2, "AAA", dt.date(2025, 1, 2), 11.0, fetched=late),
        feed_row(3, "BBB", dt.date(2025, 1, 2), 20.0, fetched=early),
        feed_row(4, "CCC", dt.date(2025, 1, 2), 30.0, fetched=early),
    ]
    raw = loads.raw_prices(feed_frame(spark, rows), requests_frame(spark, ["AAA", "BBB", "XXX"]), dt.date(2025, 12, 31))
    got = sorted((r["symbol"], r["close"]) for r in raw.collect())
    assert got == [("AAA", 11.0), ("AAA", 11.0), ("BBB", 20.0)]


def test_nan_prices_read_as_null(spark, scratch):
    rows = [feed_row(1, "AAA", dt.date(2025, 1, 2), float("nan"), volume=0)]
    path = f"{scratch}/feed.parquet"
    feed_frame(spark, rows).write.parquet(path)
    row = read_price_feed(spark, path).collect()[0]
    assert row["close"] is None and row["open"] is None and row["volume"] == 0


def test_missing_required_column_fails(spark, scratch):
    path = f"{scratch}/listings.parquet"
    spark.createDataFrame([("AAA", "Aster", "Tech")], "symbol string, company_name string, sector string").write.parquet(path)
    with pytest.raises(MissingColumnError):
        read_listings(spark, path)
    raw = spark.createDataFrame([("AAA", dt.date(2025, 1, 2), 1.0)], "symbol string, date date, open double")
    with pytest.raises(MissingColumnError):
        staging.stage_prices(raw)


def test_metadata_csv_binds_by_name(spark, scratch):
    good = f"{scratch}/good.csv"
    with open(good, "w") as fh:
        fh.write("symbol,company_name,sector,industry\nAAA,Aster Inc.,Tech,Chips\nBBB,Birch N.V.,Tech,Tools & Services\n")
    assert read_metadata_csv(spark, good).count() == 2
    swapped = f"{scratch}/swapped.csv"
    with open(swapped, "w") as fh:
        fh.write("symbol,sector,company_name,industry\nAAA,Tech,Aster Inc.,Chips\n")
    with pytest.raises(Exception):
        read_metadata_csv(spark, swapped).collect()


def test_nested_and_flat_feeds_agree(spark):
    day = dt.datetime(2024, 1, 2)
    price = StructType([StructField("aaa", DoubleType())])
    vol = StructType([StructField("aaa", LongType())])
    schema = StructType(
        [StructField("Date", TimestampNTZType())]
        + [StructField(n, price) for n in ("Adj Close", "Close", "High", "Low", "Open")]
        + [StructField("Volume", vol)]
    )
    nested = spark.createDataFrame([(day, (9.0,), (10.0,), (11.0,), (8.0,), (9.5,), (100,))], schema)
    flat = panel.flatten_panel(nested).collect()[0]
    assert flat.asDict() == {
        "symbol": "AAA", "date": dt.date(2024, 1, 2), "adj_close": 9.0, "close": 10.0,
        "high": 11.0, "low": 8.0, "open": 9.5, "volume": 100,
    }


def test_raw_store_replaces_only_written_symbols(spark, scratch):
    path = f"{scratch}/raw"
    first = spark.createDataFrame(
        [("AAA", dt.date(2024, 1, d), 1.0, 1.0, 1.0, 1.0, 1, 0.0, 0.0) for d in (1, 2, 3)]
        + [("BBB", dt.date(2024, 1, 1), 2.0, 2.0, 2.0, 2.0, 1, 0.0, 0.0)],
        "symbol string, date date, open double, high double, low double, close double, volume long, dividends double, stock_splits double",
    )
    store.write_raw(first, path)
    store.write_raw(first.where((F.col("symbol") == "AAA") & (F.dayofmonth("date") == 1)), path)
    got = sorted((r["symbol"], r["date"].day) for r in store.read_raw(spark, path).collect())
    assert got == [("AAA", 1), ("BBB", 1)]
    listed = spark.createDataFrame([("AAA",), ("ZZZ",)], "symbol string")
    with pytest.raises(store.MissingSymbolsError, match="ZZZ"):
        store.read_raw_for_listing(listed, store.read_raw(spark, path))


def test_replacing_histories_lists_the_store_once(spark, scratch, monkeypatch):
    path, listed, all_runs = f"{scratch}/raw", [], store._all_runs
    monkeypatch.setattr(store, "_all_runs", lambda *args: listed.append(args[1]) or all_runs(*args))
    # Symbols and prices are made up for the test.
    prices = spark.createDataFrame([("AAA", 1.0), ("AAA", 2.0), ("BBB", 3.0)], "symbol string, close double")
    prices = prices.withColumn("date", F.lit(dt.date(2024, 1, 2)))
    assert store.write_raw(prices, path) == 3
    current, rows = store.replace_histories(prices.where("close = 1"), path)
    assert rows == 1
    assert sorted((r["symbol"], r["close"]) for r in current.collect()) == [("AAA", 1.0), ("BBB", 3.0)]
    assert store.replace_histories(prices.where("close > 9"), path)[1] == 0
    assert listed == [path] * 3


def test_raw_store_merges_added_columns(spark, scratch):
    path = f"{scratch}/raw"
    base = "symbol string, date date, open double, high double, low double, close double, volume long"
    store.write_raw(spark.createDataFrame([("AAA", dt.date(2024, 1, 1), 1.0, 1.0, 1.0, 1.0, 1)], base), path)
    store.write_raw(
        spark.createDataFrame([("0700", dt.date(2024, 1, 1), 1.0, 1.0, 1.0, 1.0, 1, 2.0)], base + ", stock_splits double"),
        path,
    )
    merged = store.read_raw(spark, path, merge_schema=True)
    assert "stock_splits" in merged.columns
    assert sorted(r["symbol"] for r in merged.collect()) == ["0700", "AAA"]
    assert staging.stage_prices(merged).columns == schemas.STAGED_PRICES.names


def test_stored_tables_keep_earlier_runs(spark, scratch):
    path = f"{scratch}/mart"
    assert store.newest_run(spark, path) is None
    tables = [spark.createDataFrame(rows, "x int") for rows in ([(1,)], [(2,), (3,)], [])]
    runs = [store.new_run_id() for _ in tables]
    for run, table in zip(runs, tables):
        store.write_table(table, path, run)
        assert store.newest_run(spark, path) == run
    assert [store.read_table(spark, path, run).count() for run in runs] == [1, 2, 0]


def brute_force_late(loads_rows):
    out = {}
    for lid, sym, fetched, landed in loads_rows:
        n = sum(
            1
            for lid2, sym2, f2, l2 in loads_rows
            if sym2 == sym and (f2, lid2) > (fetched, lid) and l2 < landed
        )
        if n:
            out[lid] = n
    return out


def test_late_landed_loads_match_brute_force(spark):
    base = dt.datetime(2025, 12, 2, tzinfo=UTC)
    rows, loads_rows = [], []
    fetch_hours = [0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12]
    land_hours = [1, 9, 3, 2, 7, 6, 6, 12, 8, 10, 11, 20, 13]
    for i, (fh, lh) in enumerate(zip(fetch_hours, land_hours)):
        sym = "AAA" if i % 3 else "BBB"
        fetched = base + dt.timedelta(hours=fh)
        landed = base + dt.timedelta(hours=lh)
        rows.append(feed_row(100 + i, sym, dt.date(2025, 1, 2), 1.0, fetched=fetched, landed=landed))
        rows.append(feed_row(100 + i, sym, dt.date(2025, 1, 3), 1.0, fetched=fetched, landed=landed + dt.timedelta(hours=30)))
        loads_rows.append((100 + i, sym, fetched, landed))
    got = {r["load_id"]: r["newer_loads"] for r in loads.late_landed_loads(feed_frame(spark, rows)).collect()}
    assert got == brute_force_late(loads_rows)
    assert got


def test_landing_batches_keep_newest_fetch_in_any_order(spark, scratch):
    day = dt.date(2025, 1, 2)
    t0 = dt.datetime(2025, 12, 2, 6, tzinfo=UTC)
    rows = [
        feed_row(1, "AAA", day, 1.0, fetched=t0, landed=t0),
        feed_row(2, "AAA", day, 2.0, fetched=t0 + dt.timedelta(hours=1), landed=t0 + dt.timedelta(days=2)),
        feed_row(3, "AAA", day, 3.0, fetched=t0 + dt.timedelta(hours=2), landed=t0 + dt.timedelta(days=1)),
        feed_row(3, "AAA", day, 3.0, fetched=t0 + dt.timedelta(hours=2), landed=t0 + dt.timedelta(days=3)),
        feed_row(4, "BBB", day, 4.0, fetched=t0, landed=t0),
    ]
    feed = feed_frame(spark, rows)
    expected = [("AAA", 3.0, 3), ("AAA", 3.0, 3), ("BBB", 4.0, 4)]
    result = replace_in_landing_batches(spark, feed, f"{scratch}/in_order")
    assert sorted((r["symbol"], r["close"], r["load_id"]) for r in result.collect()) == expected

    reverse = f"{scratch}/reverse"
    for batch in [feed.where(F.dayofmonth("loaded_at") == d) for d in (5, 4, 3, 2)]:
        land(batch, reverse)
        land(batch, reverse)
    assert sorted((r["symbol"], r["close"], r["load_id"]) for r in read_current(spark, reverse).collect()) == expected


def test_read_price_history_filters_symbols_and_nan(spark, scratch):
    from tickerlake.sources.tables import read_price_history

    path = f"{scratch}/landed"
    rows = [feed_row(1, "AAA", dt.date(2025, 1, 2), float("nan")), feed_row(2, "BBB", dt.date(2025, 1, 2), 3.0)]
    feed_frame(spark, rows).write.parquet(path)
    got = read_price_history(spark, path, ["AAA"]).collect()
    assert [(r["symbol"], r["close"]) for r in got] == [("AAA", None)]


def test_union_of_per_symbol_tables_and_normalized_names(spark):
    frames = {
        "AAA": spark.createDataFrame([(dt.date(2024, 1, 2), 1.0, 2.0, 0.5, 1.5, 10)], "date date, close double, high double, low double, open double, volume long"),
        "BBB": spark.createDataFrame([(dt.date(2024, 1, 2), 3.0, 4.0, 2.5, 3.5, 20, 0.0)], "date date, close double, high double, low double, open double, volume long, dividends double"),
    }
    staged = staging.union_symbols(frames)
    assert staged.columns == schemas.STAGED_PRICES.names
    assert sorted((r["symbol"], r["close_price"]) for r in staged.collect()) == [("AAA", 1.0), ("BBB", 3.0)]
    raw = spark.createDataFrame([(1.0, 2.0)], "`Adj Close` double, `Stock Splits` double")
    assert panel.normalize_columns(raw).columns == ["adj_close", "stock_splits"]


def test_unpivot_keeps_null_values_and_views_answer_sql(spark):
    from tickerlake.operators import reports

    wide = spark.createDataFrame([(dt.date(2024, 1, 2), 1.0, None, 3.0)], "trading_date date, close_price double, ma_50_day double, ma_200_day double")
    long = reports.to_long(wide, ["trading_date"], ["close_price", "ma_50_day", "ma_200_day"])
    assert sorted((r["Metric"], r["Price"]) for r in long.collect()) == [
        ("close_price", 1.0), ("ma_200_day", 3.0), ("ma_50_day", None)
    ]
    store.publish_view(wide, "wide_prices")
    got = store.query(spark, "SELECT close_price FROM wide_prices WHERE trading_date = :day", day=dt.date(2024, 1, 2))
    assert got.collect()[0]["close_price"] == 1.0


@pytest.mark.parametrize("bucket_minutes", [1, 60, 1440])
def test_late_landed_loads_random_against_brute_force(spark, bucket_minutes):
    import random

    rng = random.Random(7)
    base = dt.datetime(2025, 12, 2, tzinfo=UTC)
    rows, loads_rows = [], []
    for i in range(80):
        sym = rng.choice(["AAA", "BBB", "CCC"])
        fetched = base + dt.timedelta(minutes=rng.choice([0, 0, 30]) + 60 * rng.randint(0, 96))
        # Most loads land minutes later; some land days late, a few before their fetch time.
        delay = rng.choice([5, 10, 20, 60 * 24 * rng.randint(1, 3), -90])
        landed = fetched + dt.timedelta(minutes=delay)
        rows.append(feed_row(1000 + i, sym, dt.date(2025, 1, 2), 1.0, fetched=fetched, landed=landed))
        loads_rows.append((1000 + i, sym, fetched, landed))
    got = {
        r["load_id"]: r["newer_loads"]
        for r in loads.late_landed_loads(feed_frame(spark, rows), bucket_minutes=bucket_minutes).collect()
    }
    assert got == brute_force_late(loads_rows)
    assert got


def test_a_landing_day_applied_again_brings_its_new_loads(spark, scratch):
    day, t0 = dt.date(2025, 1, 2), dt.datetime(2025, 12, 2, 6, tzinfo=UTC)
    first = [feed_row(1, "AAA", day, 1.0, fetched=t0), feed_row(1, "AAA", day, 1.0, fetched=t0)]
    later = [feed_row(2, "AAA", day, 2.0, fetched=t0 + dt.timedelta(hours=1)), feed_row(3, "BBB", day, 3.0, fetched=t0)]

    def close_prices(rows):
        result = replace_in_landing_batches(spark, feed_frame(spark, rows), f"{scratch}/store")
        return sorted((r["symbol"], r["close"]) for r in result.collect())

    assert close_prices(first) == [("AAA", 1.0), ("AAA", 1.0)]
    assert close_prices(first) == [("AAA", 1.0), ("AAA", 1.0)]
    assert close_prices(first + later) == [("AAA", 2.0), ("BBB", 3.0)]


def test_a_stopped_stream_takes_each_file_once(spark, scratch):
    from tickerlake.streaming.feed_ingest import run_until_caught_up

    landing, t0 = f"{scratch}/landing", dt.datetime(2025, 12, 2, 6, tzinfo=UTC)
    first = [feed_row(2, "AAA", dt.date(2025, 1, d), 1.0, fetched=t0 + dt.timedelta(hours=1)) for d in (2, 3)]
    late = [feed_row(1, "AAA", dt.date(2025, 1, 2), 9.0, fetched=t0), feed_row(2, "AAA", dt.date(2025, 1, 4), 1.0, fetched=t0 + dt.timedelta(hours=1))]
    for landed_day, rows, dates in ((1, first, [2, 3]), (2, late, [2, 3, 4])):
        feed_frame(spark, rows).coalesce(1).write.parquet(f"{landing}/landed_day={landed_day}")
        for _ in range(2):  # the second run finds nothing new
            current = run_until_caught_up(spark, landing, f"{scratch}/store").collect()
            assert sorted((r["load_id"], r["date"].day, r["close"]) for r in current) == [(2, d, 1.0) for d in dates]


def test_history_files_must_have_every_column(spark, scratch):
    from tickerlake.sources.tables import read_price_history

    feed_frame(spark, [feed_row(1, "AAA", dt.date(2025, 1, 2), 1.0)]).drop("close").write.parquet(f"{scratch}/bars")
    with pytest.raises(MissingColumnError, match="close"):
        read_price_history(spark, f"{scratch}/bars")
