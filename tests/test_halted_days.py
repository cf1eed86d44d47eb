"""Days without a close, and CSV files with reordered columns."""

from datetime import date

import pytest

from tickerlake import schemas
from tickerlake.operators.reports import trend_changes
from tickerlake.sources.tables import read_price_history


def test_a_halted_day_is_no_crossing(spark):
    # Made-up closes of one symbol: above its average, halted, above, then below.
    closes = [(1, 12.0, True), (2, None, False), (3, 12.5, True), (4, 9.0, False)]
    rows = [("AAA1B", date(2025, 1, day), close, 0.0, 10.0, 10.0, 1.0, above) for day, close, above in closes]
    columns = (
        "symbol string, trading_date date, close_price double, daily_return double, ma_50_day double, "
        "ma_200_day double, volatility_30_day double, is_trading_above_ma50 boolean"
    )
    found = trend_changes(spark.createDataFrame(rows, columns)).collect()
    assert [(r.trading_date.day, r.direction) for r in found] == [(4, "below")]


def test_reordered_csv_columns_fail(spark, scratch):
    names = [f.name for f in schemas.PRICE_FEED]
    swapped = [{"open": "close", "close": "open"}.get(n, n) for n in names]
    spark.createDataFrame([tuple("1" for _ in names)], names).select(*swapped).write.option("header", True).csv(f"{scratch}/bars")
    with pytest.raises(Exception, match="(?i)header"):
        read_price_history(spark, f"{scratch}/bars", fmt="csv").collect()
