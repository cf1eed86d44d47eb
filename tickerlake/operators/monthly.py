"""Monthly price, return and risk summary per symbol.

Returns come from the daily series, so a month's first return is measured
against the previous month's last close. The grouping keys include the
symbol, so when the fact is already partitioned by symbol (as the window
metrics leave it) the aggregate needs no further shuffle.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.expressions import month_start


KEYS = ("month_start", "symbol", "sector", "industry")
FIGURES = (
    "avg_close_price",
    "max_close_price",
    "min_close_price",
    "total_monthly_return",
    "monthly_volatility_stddev",
)
# Figures further apart than this share of the stored one have changed.
TOLERANCE = 1e-6


def monthly_summary(facts: DataFrame) -> DataFrame:
    """Per (month, symbol, sector, industry): mean, max and min close, summed
    return and sample deviation of daily returns. NULL groups are groups."""
    return (
        facts.withColumn("month_start", month_start("trading_date"))
        .groupBy("month_start", "symbol", "sector", "industry")
        .agg(
            F.avg("close_price").alias("avg_close_price"),
            F.max("close_price").alias("max_close_price"),
            F.min("close_price").alias("min_close_price"),
            F.sum("daily_return").alias("total_monthly_return"),
            F.stddev_samp("daily_return").alias("monthly_volatility_stddev"),
        )
    )


def month_prints(facts: DataFrame) -> DataFrame:
    """``rows_print`` of each month: equal as long as its prices and returns are."""
    print_of_row = F.xxhash64("trading_date", "close_price", "daily_return").cast("decimal(38,0)")
    months = facts.withColumn("month_start", month_start("trading_date"))
    return months.groupBy(*KEYS).agg(F.sum(print_of_row).alias("rows_print"))


def _same_month(one: DataFrame, other: DataFrame) -> Column:
    return reduce(and_, (one[k].eqNullSafe(other[k]) for k in KEYS))


def summary_to_keep(facts: DataFrame) -> DataFrame:
    """The monthly summary with each month's ``rows_print``, for later updates."""
    summary, prints = monthly_summary(facts), month_prints(facts)
    return summary.join(prints, _same_month(summary, prints)).select(*(summary[c] for c in summary.columns), "rows_print")


def updated_summary(stored: DataFrame, facts: DataFrame, touched: DataFrame) -> DataFrame:
    """``stored`` (from :func:`summary_to_keep`) brought up to date, with
    ``changed``.

    ``facts`` are the present rows of the symbols in ``touched``, whose history
    was replaced. Only their months with other rows than before are summed up
    again; all others stay as stored. Months that the history no longer has go.
    ``changed`` marks months that are new or have a figure that moved by more
    than a millionth of the stored one.
    """
    others = stored.join(touched, "symbol", "left_anti").withColumn("changed", F.lit(False))
    own = stored.join(touched, "symbol", "left_semi")
    prints = month_prints(facts)
    unchanged = (prints.rows_print == own.rows_print) & _same_month(prints, own)
    kept = own.join(prints, unchanged, "left_semi").withColumn("changed", F.lit(False))

    redo = prints.join(own, unchanged, "left_anti").select(*(F.col(k).alias(f"redo_{k}") for k in KEYS), "rows_print")
    rows = facts.withColumn("month_start", month_start("trading_date"))
    rows = rows.join(redo, reduce(and_, (rows[k].eqNullSafe(redo[f"redo_{k}"]) for k in KEYS)), "left_semi")
    redone = monthly_summary(rows)
    before = own.select(*(F.col(k).alias(f"old_{k}") for k in KEYS), *(F.col(f).alias(f"old_{f}") for f in FIGURES), F.lit(True).alias("known"))
    redone = redone.join(before, reduce(and_, (redone[k].eqNullSafe(before[f"old_{k}"]) for k in KEYS)), "left")
    redone = redone.join(redo, reduce(and_, (redone[k].eqNullSafe(redo[f"redo_{k}"]) for k in KEYS)))
    moved = [
        F.coalesce(F.abs(F.col(f) - F.col(f"old_{f}")) > TOLERANCE * F.abs(f"old_{f}"), F.col(f).isNull() != F.col(f"old_{f}").isNull())
        for f in FIGURES
    ]
    changed = reduce(or_, moved, F.col("known").isNull())
    redone = redone.select(*KEYS, *FIGURES, "rows_print", changed.alias("changed"))
    return others.select(redone.columns).unionByName(kept.select(redone.columns)).unionByName(redone)
