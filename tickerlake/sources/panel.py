"""Wide multi-symbol downloads and feed layouts.

A multi-symbol download arrives with two-level headers: one struct column
per price field, whose struct fields are the symbols. Flattening turns it
into one long bar per symbol and date. It is a narrow transformation (no
shuffle): each panel row explodes into one row per symbol.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerlake.functions.expressions import nan_to_null

PANEL_PRICE_FIELDS = ("adj_close", "close", "high", "low", "open")


def normalize_name(name: str) -> str:
    """Lower case, each space turned into an underscore ('Adj Close' -> 'adj_close')."""
    return re.sub(" ", "_", name.strip().lower())


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its normalized name."""
    return df.toDF(*[normalize_name(c) for c in df.columns])


def panel_symbols(panel: DataFrame, field: str = "close") -> list[str]:
    """Symbols of a panel, from the struct fields of one price column (schema only)."""
    dtype = panel.schema[field].dataType
    if not isinstance(dtype, StructType):
        raise ValueError(f"panel column {field} is not a struct of symbols")
    return [f.name for f in dtype.fields]


def flatten_panel(panel: DataFrame, date_col: str = "date") -> DataFrame:
    """One row per panel row and symbol, even when all its values are NULL.

    ``symbol`` is the struct field name in upper case; ``date`` is the
    calendar date; NaN prices become NULL.
    """
    panel = normalize_columns(panel)
    fields = [c for c in PANEL_PRICE_FIELDS if c in panel.columns]
    has_volume = "volume" in panel.columns
    per_symbol = []
    for name in panel_symbols(panel):
        values = [nan_to_null(F.col(f).getField(name)).alias(f) for f in fields]
        if has_volume:
            values.append(F.col("volume").getField(name).cast("bigint").alias("volume"))
        per_symbol.append(F.struct(F.lit(name.upper()).alias("symbol"), *values))
    return panel.select(
        F.col(date_col).cast("date").alias("date"), F.inline(F.array(*per_symbol))
    ).select("symbol", "date", *fields, *(["volume"] if has_volume else []))


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL matched by column name; a column missing on one side is NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


BAR_COLUMNS = (
    "symbol",
    "date",
    "open",
    "high",
    "low",
    "close",
    "adj_close",
    "volume",
    "dividends",
    "stock_splits",
    "load_id",
)


def feed_bars(feed: DataFrame) -> DataFrame:
    """Feed rows in the common bar layout, the date as a calendar date."""
    return feed.select(
        "symbol",
        F.col("date").cast("date").alias("date"),
        "open",
        "high",
        "low",
        "close",
        "adj_close",
        "volume",
        "dividends",
        "stock_splits",
        "load_id",
    )


def merge_feed_layouts(feed: DataFrame, panel_bars: DataFrame) -> DataFrame:
    """The flat feed and flattened panel bars as one relation, by column name."""
    merged = union_by_name([feed_bars(feed), panel_bars])
    return merged.select(*BAR_COLUMNS)
