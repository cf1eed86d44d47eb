"""Window metrics and the daily fact.

All window metrics share one partitioning (symbol) and one order
(trading_date, ties broken by the row's values so results are
reproducible), so Spark plans a single exchange, a single sort and a
single Window operator for them. Frames count rows, not days: gaps are not
filled and there is no warm-up period.

Each symbol's partition is bounded by one load's history (the ingest keeps
one load per symbol, trimmed to a fixed number of years), so a frequently
fetched symbol is no larger here than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.expressions import (
    is_above,
    movement_direction,
    previous_value,
    rolling_stddev,
    simple_return,
    price_window,
)
from tickerlake.operators.joins import broadcast_if_within


# Closes are summed as exact decimals (18 fractional digits) and a frame's sum
# is rounded to double once, before the division. Running sums have one digit
# less before the point, so that their difference keeps all digits behind it.
EXACT, EXACT_SUM = "decimal(38,18)", "decimal(37,18)"


def price_metrics(
    staged: DataFrame,
    short_rows: int = 50,
    long_rows: int = 200,
    volatility_rows: int = 30,
    names: tuple[str, str, str] = ("ma_50_day", "ma_200_day", "volatility_30_day"),
    keep_previous: bool = True,
) -> DataFrame:
    """Previous close, two moving averages, rolling price volatility and the
    simple daily return of every staged row.

    A trailing frame is re-aggregated for every row, so its cost grows with
    its width. The averages therefore come from each symbol's running sum and
    count, which are exact: a frame's sum is the running sum less the one
    before the frame. The deviation is a direct frame aggregate.
    """
    w = price_window()
    short_name, long_name, vol_name = names
    order_cols = [c for c in staged.columns if c not in ("symbol", "trading_date", "close_price")]
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = staged.select(
        "symbol",
        "trading_date",
        "close_price",
        *order_cols,
        previous_value("close_price", w).alias("previous_close"),
        F.coalesce(F.sum(F.col("close_price").cast(EXACT)).over(so_far), F.lit(0)).cast(EXACT_SUM).alias("_sum"),
        F.count("close_price").over(so_far).alias("_count"),
        rolling_stddev("close_price", w, volatility_rows).alias(vol_name),
    )

    def average(rows: int) -> Column:
        total = F.col("_sum") - F.lag("_sum", rows, 0).over(w)
        return F.try_divide(total.cast("double"), F.col("_count") - F.lag("_count", rows, 0).over(w))

    result = running.select(
        "symbol",
        "trading_date",
        "close_price",
        "previous_close",
        average(short_rows).alias(short_name),
        average(long_rows).alias(long_name),
        vol_name,
        simple_return("close_price", "previous_close").alias("daily_return"),
    )
    if not keep_previous:
        result = result.drop("previous_close")
    return result


def with_metadata(metrics: DataFrame, dim: DataFrame) -> DataFrame:
    """Left join on exact symbol equality; unmatched rows keep NULL attributes.

    The dimension holds one row per listed symbol; it is broadcast when its
    size is within the checked bound, otherwise joined by shuffle (the
    metrics side is already partitioned by symbol, so only the dimension
    moves).
    """
    return metrics.join(broadcast_if_within(dim), "symbol", "left")


def price_facts(metrics: DataFrame, dim: DataFrame) -> DataFrame:
    """The daily fact: metrics, company attributes and the two trend flags."""
    return flagged_facts(with_metadata(metrics, dim))


def flagged_facts(described: DataFrame) -> DataFrame:
    """The fact's columns from metrics that carry their company attributes."""
    return described.select(
        "trading_date",
        "symbol",
        "company_name",
        "sector",
        "industry",
        "close_price",
        "daily_return",
        "ma_50_day",
        "ma_200_day",
        "volatility_30_day",
        is_above("close_price", "ma_50_day").alias("is_trading_above_ma50"),
        movement_direction("daily_return").alias("price_movement_direction"),
    )


def market_breadth(facts: DataFrame) -> DataFrame:
    """Per trading date: rows, symbols, rows above their 50-row average, and
    rows moving up, down or flat."""
    direction = F.col("price_movement_direction")
    return (
        facts.where(F.col("trading_date").isNotNull())
        .groupBy("trading_date")
        .agg(
            F.count(F.lit(1)).alias("fact_rows"),
            F.count_distinct("symbol").alias("symbols"),
            F.count_if(F.col("is_trading_above_ma50")).alias("above_ma50"),
            F.count_if(direction == "Up").alias("up_rows"),
            F.count_if(direction == "Down").alias("down_rows"),
            F.count_if(direction == "Flat").alias("flat_rows"),
        )
    )
