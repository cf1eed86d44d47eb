"""Adjusted closes rebuilt from dividends and splits.

A vendor's adjusted close can't be checked by itself. For loads that carry raw
closes together with dividends and splits, it can be computed again: every
later dividend and split scales a day's close, so the factor of a day is a
running product from the newest day backwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.expressions import nan_to_null
from tickerlake.operators.joins import dealt_by

# A larger relative distance between the two adjusted closes is a difference.
TOLERANCE = 1e-6


def rebuilt_adjusted_prices(feed: DataFrame) -> DataFrame:
    """One row for each load, symbol and day with a close: ``close``,
    ``adjusted_close``, ``vendor_close`` and whether the last two ``differs``.

    Only series (one symbol of one load) that have adjusted closes and
    dividends count. Repeated rows of a day form one: its least close above 0
    and its greatest dividend, split and adjusted close. A dividend is set
    against the last close before its day; without one, it changes nothing,
    nor do dividends and splits of NULL or 0. Days without a close still pass
    on theirs.

    A series is one fetch's history, so its window is bounded however often a
    symbol is fetched, and all steps share one shuffle. Its partitions grow in
    number with the feed, not in size.
    """
    series = ["load_id", "symbol"]
    values = {c: nan_to_null(c) for c in ("close", "adj_close", "dividends", "stock_splits")}
    rows = feed.select(*series, F.col("date").cast("date").alias("date"), *(v.alias(c) for c, v in values.items()))
    days = dealt_by(rows, feed.count(), *series).groupBy(*series, "date").agg(
        F.min(F.when(F.col("close") > 0, F.col("close"))).alias("close"),
        F.max("dividends").alias("dividend"),
        F.max("stock_splits").alias("split"),
        F.max("adj_close").alias("vendor_close"),
    )
    whole = Window.partitionBy(*series)
    days = days.withColumns({"_vendor": F.count("vendor_close").over(whole), "_dividends": F.count("dividend").over(whole)})
    days = days.where("_vendor > 0 AND _dividends > 0")

    earlier = whole.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    later = whole.orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    paid = F.coalesce(F.try_divide("dividend", F.last("close", ignorenulls=True).over(earlier)), F.lit(0.0))
    split = F.coalesce(F.nullif("split", F.lit(0.0)), F.lit(1.0))
    days = days.withColumn("_step", (1 - paid) / split)
    adjusted = F.col("close") * F.coalesce(F.product("_step").over(later), F.lit(1.0))
    days = days.withColumn("adjusted_close", adjusted).where("close IS NOT NULL")
    apart = F.abs(F.col("adjusted_close") - F.col("vendor_close")) > TOLERANCE * F.abs("vendor_close")
    return days.select(*series, "date", "close", "adjusted_close", "vendor_close", apart.alias("differs"))
