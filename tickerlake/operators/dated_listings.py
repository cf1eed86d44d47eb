"""Company attributes as they were on each trading day.

Listings are edited: a company moves to another sector or changes its name.
Joining the latest listing would rewrite history, and joining all of them
would multiply price rows. Here each price row carries the listing that was in
force on its day: edits and price rows are laid in one line by day, and the
last edit is carried forward.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.expressions import utc_day

ATTRIBUTES = ("company_name", "sector", "industry")


def listing_edits(listings: DataFrame) -> DataFrame:
    """``symbol``, ``day`` and ``listing``: the last edit of each UTC day, and
    the first edit of all with a NULL day, for the time before it.

    Edits without a symbol or a time are left out. Of rows edited at the same
    instant, the one with the greatest attributes counts, taken whole.
    """
    listing = F.struct(*ATTRIBUTES)
    edits = listings.where(F.col("symbol").isNotNull() & F.col("updated_at").isNotNull()).select(
        "symbol", utc_day("updated_at").alias("day"), listing.alias("listing"), F.struct("updated_at", listing).alias("edit")
    )
    first = edits.groupBy("symbol").agg(F.lit(None).cast("date").alias("day"), F.min_by("listing", "edit").alias("listing"))
    return edits.groupBy("symbol", "day").agg(F.max_by("listing", "edit").alias("listing")).unionByName(first)


def with_listing_in_force(prices: DataFrame, listings: DataFrame, day: str = "trading_date") -> DataFrame:
    """``prices`` with the company attributes in force on ``day``.

    The latest edit on or before the day counts; days before a symbol's first
    edit take that one. Every row of ``prices`` comes back once; without any
    listing of its symbol (or without a symbol), its attributes are NULL.
    """
    rows = prices.select("symbol", F.col(day).alias("day"), F.struct(*prices.columns).alias("row"))
    line = rows.unionByName(listing_edits(listings), allowMissingColumns=True)
    # NULL days come first, and a day's edit comes before its prices.
    by_day = Window.partitionBy("symbol").orderBy(F.asc_nulls_first("day"), F.col("row").isNotNull())
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = line.select("row", F.last("listing", ignorenulls=True).over(so_far).alias("listing"))
    return carried.where(F.col("row").isNotNull()).select("row.*", "listing.*")
