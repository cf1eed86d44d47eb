"""Report queries: the data behind the dashboard's charts and cards.

They return DataFrames and leave collecting to the caller. Per-symbol
reports filter on the symbol first, which Catalyst pushes through the
window metrics down to the scan. Global sorts appear only where a report
promises an order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.expressions import percent_label, price_label


def ordered(df: DataFrame, *keys: str) -> DataFrame:
    """Ascending sort, NULLs last."""
    return df.orderBy(*[F.asc_nulls_last(k) for k in keys])


def for_symbol(df: DataFrame, symbol: str) -> DataFrame:
    """Rows of exactly one symbol (a bound value, never pasted into SQL)."""
    return df.where(F.col("symbol") == F.lit(symbol))


def alpha_series(cumulative: DataFrame) -> DataFrame:
    """Cumulative alpha of every symbol, by date then symbol."""
    return ordered(cumulative.select("trading_date", "symbol", "cumulative_alpha"), "trading_date", "symbol")


def symbol_list(dim: DataFrame) -> DataFrame:
    """Distinct dimension symbols, ascending with NULL last."""
    return ordered(dim.select("symbol").distinct(), "symbol")


def distinct_symbols(df: DataFrame) -> DataFrame:
    """Distinct symbols of a relation (a NULL symbol is one row)."""
    return df.select("symbol").distinct()


# Among fact rows of one symbol and date, the latest-row reports take the
# greatest by these columns, so their choice is reproducible.
FACT_ROW_ORDER = (
    "trading_date",
    "close_price",
    "daily_return",
    "ma_50_day",
    "ma_200_day",
    "volatility_30_day",
    "company_name",
    "sector",
    "industry",
)


def latest_row(df: DataFrame, order: tuple[str, ...] = FACT_ROW_ORDER) -> DataFrame:
    """The greatest row by ``order`` (first column non-NULL), at most one row;
    Spark runs it as a top-1 (``TakeOrderedAndProject``), not a full sort."""
    return df.where(F.col(order[0]).isNotNull()).orderBy(*[F.desc_nulls_last(c) for c in order]).limit(1)


def latest_metrics(facts: DataFrame, symbol: str) -> DataFrame:
    """One symbol's latest close, daily return and 30-row volatility."""
    return latest_row(for_symbol(facts, symbol)).select("close_price", "daily_return", "volatility_30_day")


def price_vs_averages(facts: DataFrame, symbol: str) -> DataFrame:
    """One symbol's close with its 50- and 200-row averages, by date."""
    return ordered(
        for_symbol(facts, symbol).select("trading_date", "close_price", "ma_50_day", "ma_200_day"),
        "trading_date",
    )


def to_long(df: DataFrame, ids: list[str], values: list[str]) -> DataFrame:
    """Unpivot ``values`` into (Metric, Price) rows; NULL values stay as rows."""
    return df.unpivot(ids, values, "Metric", "Price")


def price_vs_averages_long(facts: DataFrame, symbol: str) -> DataFrame:
    """The price-versus-averages series as long rows of date, metric and value."""
    wide = for_symbol(facts, symbol).select("trading_date", "close_price", "ma_50_day", "ma_200_day")
    return to_long(wide, ["trading_date"], ["close_price", "ma_50_day", "ma_200_day"])


def volatility_series(monthly: DataFrame) -> DataFrame:
    """Monthly return volatility of every symbol, by month then symbol."""
    return ordered(
        monthly.select("month_start", "symbol", "monthly_volatility_stddev"), "month_start", "symbol"
    )


def latest_snapshot(facts: DataFrame) -> DataFrame:
    """Every symbol's fact row on its greatest trading date.

    A per-symbol ``max_by`` aggregate: partial aggregation keeps one
    candidate per symbol per task, so no symbol's rows gather in one place.
    """
    cols = facts.columns
    return (
        facts.where(F.col("symbol").isNotNull() & F.col("trading_date").isNotNull())
        .groupBy("symbol")
        .agg(F.max_by(F.struct(*cols), F.struct(*FACT_ROW_ORDER)).alias("row"))
        .select("row.*")
        .select(*cols)
    )


def metric_labels(snapshot: DataFrame) -> DataFrame:
    """Dollar and percent labels of each symbol's latest close and return."""
    return snapshot.select(
        "symbol",
        "trading_date",
        price_label("close_price").alias("price_label"),
        percent_label("daily_return").alias("return_label"),
    )


def unlisted_symbols(staged: DataFrame, dim: DataFrame) -> DataFrame:
    """Priced symbols without a dimension row, with their row count and date span."""
    listed = dim.where(F.col("symbol").isNotNull()).select("symbol").distinct()
    return (
        staged.where(F.col("symbol").isNotNull())
        .join(listed, "symbol", "left_anti")
        .groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("price_rows"),
            F.min("trading_date").alias("first_date"),
            F.max("trading_date").alias("last_date"),
        )
    )


def fact_staging_parity(staged: DataFrame, dim: DataFrame, facts: DataFrame) -> DataFrame:
    """Per staged symbol: staged rows, dimension rows and fact rows.

    Fact rows equal staged rows times max(1, dimension rows); a symbol with
    repeated dimension rows shows up with more fact rows than staged rows.
    """
    def counts(df: DataFrame, name: str) -> DataFrame:
        return df.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(
            F.count(F.lit(1)).alias(name)
        )

    zero = F.lit(0).cast("bigint")
    return (
        counts(staged, "staged_rows")
        .join(counts(dim, "dimension_rows"), "symbol", "left")
        .join(counts(facts, "fact_rows"), "symbol", "left")
        .select(
            "symbol",
            "staged_rows",
            F.coalesce("dimension_rows", zero).alias("dimension_rows"),
            F.coalesce("fact_rows", zero).alias("fact_rows"),
        )
    )



def trend_changes(facts: DataFrame) -> DataFrame:
    """Days on which a symbol's close crosses its 50-row average.

    Each symbol contributes one observation per trading day: its greatest
    fact row of that day by close, return, averages and volatility, so
    repeated rows and repeated listings add no crossings. A day whose
    ``is_trading_above_ma50`` differs from the symbol's previous day is a
    crossing: ``direction`` is 'above' when the close moved above the
    average, 'below' when it fell to or under it. A symbol's first day is no
    crossing, and days without a close, such as halted ones, are passed over.
    The grouping and the window both key on the symbol, so on the
    fact (partitioned by symbol) they add no shuffle.
    """
    single = (
        facts.where(F.col("symbol").isNotNull() & F.col("close_price").isNotNull())
        .groupBy("symbol", "trading_date")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.max_by(F.struct("close_price", "ma_50_day", "is_trading_above_ma50"), F.struct(*FACT_ROW_ORDER[1:6])).alias("_last"),
        )
    )
    w = Window.partitionBy("symbol").orderBy("trading_date")
    flagged = single.select(
        "symbol",
        "trading_date",
        F.col("_last.close_price").alias("close_price"),
        F.col("_last.ma_50_day").alias("ma_50_day"),
        F.col("_last.is_trading_above_ma50").alias("above"),
        F.lag("_last.is_trading_above_ma50").over(w).alias("was_above"),
    )
    return flagged.where(F.col("was_above").isNotNull() & (F.col("above") != F.col("was_above"))).select(
        "symbol",
        "trading_date",
        F.when(F.col("above"), F.lit("above")).otherwise(F.lit("below")).alias("direction"),
        "close_price",
        "ma_50_day",
    )
