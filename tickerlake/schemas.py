"""Declared schemas of the landed tables and of the relations built from them."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# One row per delivered daily bar, as the downloader lands it.
PRICE_FEED = _struct(
    ("load_id", LongType()),
    ("symbol", StringType()),
    ("date", TimestampNTZType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("adj_close", DoubleType()),
    ("volume", LongType()),
    ("dividends", DoubleType()),
    ("stock_splits", DoubleType()),
    ("fetched_at", TimestampType()),
    ("loaded_at", TimestampType()),
)

# One row per requested symbol per fetch.
FETCH_REQUESTS = _struct(
    ("request_id", LongType()),
    ("symbol", StringType()),
    ("run_date", DateType()),
    ("requested_at", TimestampType()),
    ("attempt", IntegerType()),
    ("error", StringType()),
)

# Company metadata.
LISTINGS = _struct(
    ("symbol", StringType()),
    ("company_name", StringType()),
    ("sector", StringType()),
    ("industry", StringType()),
    ("exchange", StringType()),
    ("currency", StringType()),
    ("description", StringType()),
    ("updated_at", TimestampType()),
)

# Company metadata as a four-column CSV seed.
METADATA_CSV = _struct(
    ("symbol", StringType()),
    ("company_name", StringType()),
    ("sector", StringType()),
    ("industry", StringType()),
)

# Stored raw prices after ingestion, partitioned by symbol.
RAW_PRICES = _struct(
    ("date", DateType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", LongType()),
    ("dividends", DoubleType()),
    ("stock_splits", DoubleType()),
    ("symbol", StringType()),
)

# Stored raw prices of the landing-batch store: values as landed plus the load.
LANDED_PRICES = _struct(
    ("date", DateType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("adj_close", DoubleType()),
    ("volume", LongType()),
    ("dividends", DoubleType()),
    ("stock_splits", DoubleType()),
    ("load_id", LongType()),
    ("symbol", StringType()),
)

STAGED_PRICES = _struct(
    ("symbol", StringType()),
    ("trading_date", DateType()),
    ("close_price", DoubleType()),
    ("volume", LongType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
)

PRICE_FACTS = _struct(
    ("trading_date", DateType()),
    ("symbol", StringType()),
    ("company_name", StringType()),
    ("sector", StringType()),
    ("industry", StringType()),
    ("close_price", DoubleType()),
    ("daily_return", DoubleType()),
    ("ma_50_day", DoubleType()),
    ("ma_200_day", DoubleType()),
    ("volatility_30_day", DoubleType()),
    ("is_trading_above_ma50", BooleanType()),
    ("price_movement_direction", StringType()),
)

# Price columns whose NaN means "no value" and is stored as NULL.
PRICE_COLUMNS = ("open", "high", "low", "close", "adj_close")
