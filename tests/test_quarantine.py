"""Which rows are set aside. Prices and listings are made up for the tests."""

import datetime as dt

from tickerlake.operators.quality import with_listing_verdict, with_price_verdict

MONDAY, TUESDAY = dt.date(2025, 6, 2), dt.date(2025, 6, 3)


def test_prices_that_fail_any_check(spark):
    rows = [
        ("AAA1A", MONDAY, 10.0), ("AAA1A", MONDAY, 10.0),  # an exact repeat counts once
        ("AAA1A", TUESDAY, 11.0), ("AAA1A", TUESDAY, None),  # both rows of a day fail
        ("BBB2B", MONDAY, 0.0), ("BBB2B", TUESDAY, 5.0), (None, MONDAY, 7.0), ("CCC3C", None, 8.0),
    ]
    got = with_price_verdict(spark.createDataFrame(rows, "symbol string, trading_date date, close_price double"))
    assert {tuple(r) for r in got.collect()} == {
        ("AAA1A", MONDAY, 10.0, True),
        ("AAA1A", TUESDAY, 11.0, False),
        ("AAA1A", TUESDAY, None, False),
        ("BBB2B", MONDAY, 0.0, False),
        ("BBB2B", TUESDAY, 5.0, True),
        (None, MONDAY, 7.0, False),
        ("CCC3C", None, 8.0, False),
    }
    assert got.count() == 7


def test_listings_that_share_a_symbol(spark):
    rows = [("AAA1A", "One"), ("AAA1A", "One"), ("BBB2B", "Two"), ("BBB2B", "Two Inc"), (None, "None")]
    got = with_listing_verdict(spark.createDataFrame(rows, "symbol string, company_name string"))
    assert sorted((r.company_name, r.passes) for r in got.collect()) == [
        ("None", False), ("One", True), ("Two", False), ("Two Inc", False)
    ]
