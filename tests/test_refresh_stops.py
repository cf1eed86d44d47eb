"""A refresh that stops anywhere, and reads of symbols without prices."""

from __future__ import annotations

import pytest

from tickerlake.plans.jobs import MART_TABLES, current_marts, daily_refresh, stored_values
from tickerlake.sources import store
from test_refresh import LISTINGS, write_tables


class Stopped(Exception):
    pass


def test_a_stopped_refresh_leaves_the_earlier_marts_current(spark, scratch, monkeypatch):
    tables, out = f"{scratch}/tables", f"{scratch}/stopped"
    write_tables(spark, tables, LISTINGS)
    daily_refresh(spark, tables, out)
    expected = sorted(map(tuple, stored_values(spark, out).collect()), key=repr)
    assert {r[0] for r in expected} == {"raw_prices", *MART_TABLES}
    before, write_table = current_marts(spark, out), store.write_table

    for last in ("facts", *MART_TABLES):

        def stop_before(df, path, *args):
            if path.endswith(f"/{last}"):
                raise Stopped
            return write_table(df, path, *args)

        monkeypatch.setattr(store, "write_table", stop_before)
        with pytest.raises(Stopped):
            daily_refresh(spark, tables, out)
        assert current_marts(spark, out) == before
    monkeypatch.setattr(store, "write_table", write_table)
    assert all(r["written"] for r in daily_refresh(spark, tables, out).collect())
    assert current_marts(spark, out) > before
    assert sorted(map(tuple, stored_values(spark, out).collect()), key=repr) == expected


def test_a_read_names_every_missing_symbol(spark, scratch):
    path = f"{scratch}/raw"
    prices = spark.createDataFrame([("AAA", 1.0)], "symbol string, close double").selectExpr(
        "symbol", "DATE'2024-01-02' AS date", "close"
    )
    assert store.write_raw(prices, path) == 1
    absent = [f"NO{i:03}" for i in range(150)]
    for read in (
        lambda: store.read_raw(spark, path, ["AAA", *absent]),
        lambda: store.read_raw_for_listing(
            spark.createDataFrame([(s,) for s in ["AAA", *absent]], "symbol string"), store.read_raw(spark, path)
        ),
    ):
        with pytest.raises(store.MissingSymbolsError) as failure:
            read()
        assert failure.value.symbols == absent
        assert all(s in str(failure.value) for s in absent)
    assert store.read_raw(spark, path, ["AAA"]).count() == 1
