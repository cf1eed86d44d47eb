"""Staging: the price panel and the stock dimension.

Staging neither filters, deduplicates nor repairs: bad rows stay and are
reported by the quality checks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.sources.tables import require_columns

RAW_REQUIRED = ("date", "close", "volume", "open", "high", "low")
DIMENSION_COLUMNS = ("symbol", "company_name", "sector", "industry")


def standardize_prices(raw: DataFrame, symbol: str | None = None) -> DataFrame:
    """Rename raw prices to the fixed staging columns.

    ``symbol`` tags a per-symbol table that has no symbol column; otherwise
    the ``symbol`` column is used. Extra raw columns are ignored and a
    missing required one is an error.
    """
    required = RAW_REQUIRED if symbol is not None else ("symbol", *RAW_REQUIRED)
    require_columns(raw.columns, required, "raw prices")
    tag = F.lit(symbol).cast("string") if symbol is not None else F.col("symbol")
    return raw.select(
        tag.alias("symbol"),
        F.col("date").cast("date").alias("trading_date"),
        F.col("close").cast("double").alias("close_price"),
        F.col("volume").cast("bigint").alias("volume"),
        F.col("open").cast("double").alias("open"),
        F.col("high").cast("double").alias("high"),
        F.col("low").cast("double").alias("low"),
    )


def stage_prices(raw: DataFrame) -> DataFrame:
    """The staged price panel: one row per raw row, every repeat kept."""
    return standardize_prices(raw)


def union_symbols(frames: dict[str, DataFrame]) -> DataFrame:
    """UNION ALL of separate per-symbol raw tables, each tagged with its symbol.

    Meant for a handful of tables; a partitioned raw store read once keeps the
    plan size constant however many symbols there are.
    """
    staged = [standardize_prices(df, symbol) for symbol, df in frames.items()]
    return reduce(DataFrame.unionByName, staged)


def stock_dimension(listings: DataFrame) -> DataFrame:
    """symbol, company_name, sector, industry of every listing row, unchanged."""
    require_columns(listings.columns, DIMENSION_COLUMNS, "listings")
    return listings.select(*DIMENSION_COLUMNS)
