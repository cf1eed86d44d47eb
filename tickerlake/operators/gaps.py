"""Stretches of trading days that a symbol's history lacks.

Averages and returns count rows, so they silently bridge missing days. The
calendar comes from the prices themselves: a trading day is a weekday on which
any symbol has a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.operators.joins import broadcast_if_bounded


def trading_calendar(prices: DataFrame) -> DataFrame:
    """Every date in ``prices`` with its place among the trading days.

    ``number`` counts the trading days up to the date; ``previous_day`` and
    ``next_day`` are the trading days around it; ``last_number`` and
    ``last_day`` belong to the last trading day of all. The calendar has one
    row for each day of the history, so one task can number it.
    """
    dates = prices.where("date IS NOT NULL").select("date").distinct()
    trading = F.when(F.weekday("date") < 5, F.col("date"))
    by_date = Window.orderBy("date")
    before, after = by_date.rowsBetween(Window.unboundedPreceding, -1), by_date.rowsBetween(1, Window.unboundedFollowing)
    calendar = dates.select(
        "date",
        trading.isNotNull().alias("is_trading"),
        F.count(trading).over(by_date).alias("number"),
        F.max(trading).over(before).alias("previous_day"),
        F.min(trading).over(after).alias("next_day"),
    )
    whole = Window.partitionBy()
    return calendar.withColumns({
        "last_number": F.max("number").over(whole),
        "last_day": F.max(F.when(F.col("is_trading"), F.col("date"))).over(whole),
    })


def missing_trading_days(prices: DataFrame, history_days: int | None = None) -> DataFrame:
    """One row for each symbol and unbroken stretch of trading days without a
    row, as long as possible: ``first_missing``, ``last_missing``,
    ``missing_days``, and ``ongoing`` if it reaches the last trading day of all.

    Days before a symbol's first date are not missing. Repeated rows change
    nothing, and rows without prices count as present. ``history_days`` is an
    upper bound on the number of dates, behind which the calendar is broadcast.
    """
    calendar = broadcast_if_bounded(trading_calendar(prices), history_days)
    dated = prices.select("symbol", "date").join(calendar, "date")
    own = Window.partitionBy("symbol")
    first = F.col("date") == F.min("date").over(own)
    # The first date counts even on a weekend: what follows it can be missing.
    present = dated.withColumn("_first", first).where("is_trading OR _first")
    by_date = own.orderBy("date")
    missing = F.lead("number").over(by_date)
    last = F.lead("previous_day").over(by_date)
    found = present.select(
        "symbol",
        F.col("next_day").alias("first_missing"),
        F.when(missing.isNull(), F.col("last_day")).otherwise(last).alias("last_missing"),
        (F.coalesce(missing - 1, "last_number") - F.col("number")).alias("missing_days"),
        missing.isNull().alias("ongoing"),
    )
    return found.where("missing_days > 0")
