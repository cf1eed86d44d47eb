"""What alpha was worth: return quantiles, drawdowns and a monthly backtest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.expressions import month_start

# Size of the quantile sketches: the rank error stays near a quarter percent.
SKETCH_SIZE = 1200
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# Differences of summed returns below this are rounding.
ROUNDING = 1e-9


def return_sketches(facts: DataFrame, group: str = "sector") -> DataFrame:
    """For each month and ``group``, the number of daily returns and a mergeable
    sketch of their distribution, a few kilobytes however many there are."""
    known = facts.where(F.col(group).isNotNull() & F.col("daily_return").isNotNull())
    return known.groupBy(month_start("trading_date").alias("month_start"), group).agg(
        F.count("*").alias("returns"), F.kll_sketch_agg_double("daily_return", SKETCH_SIZE).alias("sketch")
    )


def return_quantiles(sketches: DataFrame, group: str = "sector") -> DataFrame:
    """Low, middle and high quantiles of daily returns by month and by year.

    Both come from the monthly sketches; a year merges its months' sketches and
    reads no price row again.
    """
    month = F.struct(F.lit("month").alias("period"), F.col("month_start").alias("period_start"))
    year = F.struct(F.lit("year").alias("period"), F.trunc("month_start", "year").alias("period_start"))
    merged = (
        sketches.withColumn("span", F.explode(F.array(month, year)))
        .groupBy("span.period", "span.period_start", group)
        .agg(F.sum("returns").alias("returns"), F.kll_merge_agg_double("sketch").alias("sketch"))
    )
    found = (F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(name) for name, p in QUANTILES.items())
    return merged.select("period", "period_start", group, "returns", *found)


def worst_falls(cumulative: DataFrame) -> DataFrame:
    """Each symbol's greatest fall of cumulative alpha, from the peak to the
    trough, and the first day on which it was made good.

    Rows without a total are left out. Falls that differ by rounding count as
    equal; the earliest trough is taken, then the earliest peak. A symbol that
    never falls has a fall of 0 and no dates. All steps share one partitioning
    by symbol, whose rows are bounded by the length of a stored history.
    """
    total, date = F.col("cumulative_alpha"), F.col("trading_date")
    own = Window.partitionBy("symbol")
    before = own.orderBy("trading_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def first_date(condition: Column) -> Column:
        return F.min(F.when(condition, F.struct(date.alias("date"), total.alias("total")))).over(own)

    rows = cumulative.where(total.isNotNull()).select("symbol", "trading_date", "cumulative_alpha")
    rows = rows.withColumn("fall", F.max(total).over(before) - total)
    rows = rows.withColumn("worst", F.max("fall").over(own))
    near_worst = F.col("worst") - ROUNDING
    rows = rows.withColumn("trough", first_date((F.col("worst") >= ROUNDING) & (F.col("fall") > near_worst)))
    rows = rows.withColumn("peak", first_date((date < F.col("trough.date")) & (total - F.col("trough.total") > near_worst)))
    rows = rows.withColumn("good", first_date((date > F.col("trough.date")) & (total >= F.col("peak.total") - ROUNDING)))
    return rows.groupBy("symbol").agg(
        F.max(F.when(F.col("worst") >= ROUNDING, F.col("worst")).otherwise(0.0)).alias("worst_fall"),
        F.first("peak.date").alias("peak_date"),
        F.first("trough.date").alias("trough_date"),
        F.first("good.date").alias("recovered_date"),
    )


def alpha_backtest(vs_sector: DataFrame) -> DataFrame:
    """Each month's mean gain of the stocks that beat their sector the month
    before, against that of all stocks that could have been held.

    A month's candidates have a return in it and an excess return in the
    calendar month just before; only that earlier month decides what is held.
    ``running_lead`` adds up the lead of the held stocks over the months.
    """
    months = vs_sector.groupBy("symbol", month_start("trading_date").alias("month_start")).agg(
        F.sum("excess_return_vs_sector").alias("alpha"), F.sum("stock_return").alias("gain")
    )
    by_month = Window.partitionBy("symbol").orderBy("month_start")
    just_before = F.lag("month_start").over(by_month) == F.add_months("month_start", -1)
    months = months.withColumn("earlier_alpha", F.when(just_before, F.lag("alpha").over(by_month)))
    held = F.col("earlier_alpha") > ROUNDING
    found = (
        months.where("gain IS NOT NULL AND earlier_alpha IS NOT NULL")
        .groupBy("month_start")
        .agg(
            F.count("*").alias("candidates"),
            F.count_if(held).alias("held"),
            F.avg(F.when(held, F.col("gain"))).alias("held_return"),
            F.avg("gain").alias("candidate_return"),
        )
    )
    # One row a month is left, which one task adds up.
    so_far = Window.orderBy("month_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lead = F.coalesce(F.col("held_return") - F.col("candidate_return"), F.lit(0.0))
    return found.withColumn("running_lead", F.sum(lead).over(so_far))
