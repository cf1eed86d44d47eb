"""Loads: which delivered download is each symbol's current history.

Every fetch of a symbol ("load") delivers that symbol's whole history, so
the landed feed holds one block of rows per load, and a frequently fetched
symbol holds many blocks. Everything here first reduces the feed to one row
per load with a partially aggregated ``groupBy`` (map-side combine, so a hot
symbol's millions of rows shrink to one row per load before any shuffle),
and decides on that small catalog. Feed rows are then picked by a semi-join
on the chosen load ids; no step partitions the raw rows by symbol.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.operators.joins import broadcast_if_bounded, broadcast_if_within, dealt_by, materialize_small

DEFAULT_HISTORY_MONTHS = 60


def fetch_order(prefix: str = "") -> Column:
    """Ordering key of a load: its fetch time, ties broken by load id."""
    return F.struct(F.col(f"{prefix}fetched_at"), F.col(f"{prefix}load_id"))


def load_catalog(feed: DataFrame) -> DataFrame:
    """One row per (symbol, load_id): fetch time, first landing, rows and date span."""
    return feed.groupBy("symbol", "load_id").agg(
        F.max("fetched_at").alias("fetched_at"),
        F.min("loaded_at").alias("landed_at"),
        F.count(F.lit(1)).alias("rows"),
        F.min(F.col("date").cast("date")).alias("first_date"),
        F.max(F.col("date").cast("date")).alias("last_date"),
    )


def newest_loads(catalog: DataFrame) -> DataFrame:
    """Per symbol, the load with the greatest fetched_at (ties: greatest load_id)."""
    return catalog.groupBy("symbol").agg(
        F.max_by(F.struct(*catalog.columns), fetch_order()).alias("current"),
        F.count(F.lit(1)).alias("loads"),
    ).select("current.*", "loads")


def current_loads(feed: DataFrame) -> DataFrame:
    """Per symbol: its current load, when it was fetched, how many loads the
    symbol has, and the rows and date span of the current load."""
    return newest_loads(load_catalog(feed)).select(
        "symbol",
        "load_id",
        "fetched_at",
        "loads",
        "rows",
        "first_date",
        "last_date",
    )


def rows_of_loads(feed: DataFrame, loads: DataFrame, loads_bound: int | None = None) -> DataFrame:
    """Feed rows whose (symbol, load_id) is one of ``loads``, every copy kept.

    ``loads_bound`` is a proven upper bound on the rows of ``loads``; the
    chosen loads are broadcast within the limit, checkpointed and counted
    when no bound is known, and shuffle-joined beyond it.
    """
    chosen = broadcast_if_bounded(loads.select("symbol", "load_id"), loads_bound)
    return feed.join(chosen, ["symbol", "load_id"], "left_semi")


def current_rows(feed: DataFrame, requested: DataFrame | None = None) -> DataFrame:
    """All feed rows of each symbol's current load (repeats and double landings
    kept), of the ``requested`` symbols only if given (distinct, in a column
    ``symbol``).

    The choice is made on one row per load, and the requested symbols restrict
    that choice, so the feed itself is joined once, by symbol and load.
    """
    catalog = feed.groupBy("symbol", "load_id").agg(F.max("fetched_at").alias("fetched_at"))
    winners = catalog.groupBy("symbol").agg(
        F.max_by("load_id", fetch_order()).alias("load_id")
    )
    if requested is None:
        return rows_of_loads(feed, winners)
    return rows_of_loads(feed, winners.join(requested, "symbol", "left_semi"), requested.count())


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar month arithmetic, clamping to the month's last day."""
    total = day.year * 12 + (day.month - 1) + months
    year, month = divmod(total, 12)
    month += 1
    next_month = dt.date(year + (month == 12), month % 12 + 1, 1)
    last_day = (next_month - dt.timedelta(days=1)).day
    return dt.date(year, month, min(day.day, last_day))


def trailing_days(as_of: str | dt.date, months: int = DEFAULT_HISTORY_MONTHS) -> int:
    """Calendar days in [as_of - months, as_of], both ends included."""
    end = _as_date(as_of)
    return (end - add_months(end, -months)).days + 1


def trailing_period(
    df: DataFrame, as_of: str | dt.date, months: int = DEFAULT_HISTORY_MONTHS, col: str = "date"
) -> DataFrame:
    """Rows whose calendar date lies in [as_of - months, as_of], both ends included.

    The bounds are literals of the column's type built from text, so they do
    not depend on the Python process's time zone, and the filter reaches the
    Parquet scan.
    """
    end = _as_date(as_of)
    start = add_months(end, -months)
    dtype = df.schema[col].dataType
    lo = F.lit(f"{start.isoformat()} 00:00:00").cast(dtype)
    hi = F.lit(f"{(end + dt.timedelta(days=1)).isoformat()} 00:00:00").cast(dtype)
    c = F.col(col)
    return df.where((c >= lo) & (c < hi))


def adjust_prices(df: DataFrame) -> DataFrame:
    """Adjust unadjusted rows for splits and dividends.

    Where ``adj_close`` is present, open, high and low are scaled by
    adj_close / close (NULL when close is NULL or 0) and close becomes
    adj_close; volume, dividends and splits are unchanged. Rows already
    adjusted (``adj_close`` NULL) pass as they are.
    """
    adjusted = F.col("adj_close").isNotNull()
    factor = F.try_divide(F.col("adj_close"), F.col("close"))
    return df.withColumns(
        {
            "open": F.when(adjusted, F.col("open") * factor).otherwise(F.col("open")),
            "high": F.when(adjusted, F.col("high") * factor).otherwise(F.col("high")),
            "low": F.when(adjusted, F.col("low") * factor).otherwise(F.col("low")),
            "close": F.when(adjusted, F.col("adj_close")).otherwise(F.col("close")),
        }
    )


RAW_COLUMNS = ("symbol", "date", "open", "high", "low", "close", "volume", "dividends", "stock_splits")


def raw_prices(
    feed: DataFrame,
    requests: DataFrame,
    as_of: str | dt.date,
    months: int = DEFAULT_HISTORY_MONTHS,
) -> DataFrame:
    """Each requested symbol's newest delivered history as adjusted raw prices.

    Symbols are those requested; each takes the rows of its newest fetched
    load, trimmed to ``months`` before ``as_of``. A request that delivered
    nothing leaves the symbol's older load in place; a symbol with no load
    gives no rows. NaN prices are NULL (the feed reader does that).
    """
    requested = requests.select("symbol").distinct()
    trimmed = trailing_period(current_rows(feed, requested), as_of, months)
    return adjust_prices(trimmed).select(
        "symbol",
        F.col("date").cast("date").alias("date"),
        "open",
        "high",
        "low",
        "close",
        "volume",
        "dividends",
        "stock_splits",
    )


def load_report(requests: DataFrame, feed: DataFrame) -> DataFrame:
    """Per fetch request: rows delivered and whether it loaded, was skipped or failed."""
    delivered = feed.groupBy("load_id").agg(F.count(F.lit(1)).alias("rows_delivered"))
    joined = requests.join(delivered, requests["request_id"] == delivered["load_id"], "left")
    rows = F.coalesce(F.col("rows_delivered"), F.lit(0).cast("bigint"))
    status = (
        F.when(F.col("error").isNotNull(), F.lit("failed"))
        .when(rows > 0, F.lit("loaded"))
        .otherwise(F.lit("skipped"))
    )
    return joined.select(
        "request_id",
        "symbol",
        "run_date",
        rows.alias("rows_delivered"),
        status.alias("status"),
    )


def run_load_summary(report: DataFrame) -> DataFrame:
    """Per scheduled run: requests, loaded, skipped and failed counts, rows delivered."""
    status = F.col("status")
    return report.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(status == "loaded").alias("loaded"),
        F.count_if(status == "skipped").alias("skipped"),
        F.count_if(status == "failed").alias("failed"),
        F.sum("rows_delivered").cast("bigint").alias("rows_delivered"),
    )


def late_landed_loads(feed: DataFrame, bucket_minutes: int = 60) -> DataFrame:
    """Loads that landed after a newer fetch of the same symbol had landed.

    A load L is late when some load M of the symbol was fetched later (greater
    fetched_at, ties: greater load_id) yet landed strictly earlier;
    ``newer_loads`` counts those M.

    Computed as a band join, without ranking a symbol's loads in one task:
    with ``lag`` the symbol's smallest observed (landed - fetched) time, any
    such M satisfies fetched_L <= fetched_M < landed_L - lag, because
    fetched_M + lag <= landed_M < landed_L. Each load's band is cut into
    fetch-time buckets of ``bucket_minutes`` and equi-joined on (symbol,
    bucket) with the loads fetched in that bucket, and the exact conditions
    are applied to those candidates only. A join partition holds one bucket
    of one symbol's fetches, so a symbol fetched very often is spread over
    many tasks; an on-time load's band covers one or two buckets.
    """
    width = bucket_minutes * 60_000_000
    loads = feed.groupBy("load_id", "symbol").agg(
        F.max("fetched_at").alias("fetched_at"), F.min("loaded_at").alias("landed_at")
    )
    timed = loads.select(
        "load_id",
        "symbol",
        F.unix_micros("fetched_at").alias("fetched_us"),
        F.unix_micros("landed_at").alias("landed_us"),
    )
    lag = timed.groupBy("symbol").agg(F.min(F.col("landed_us") - F.col("fetched_us")).alias("lag_us"))
    probes = timed.join(broadcast_if_within(lag), "symbol").select(
        "symbol",
        F.col("load_id").alias("probe_id"),
        F.col("fetched_us").alias("probe_fetched"),
        F.col("landed_us").alias("probe_landed"),
        F.explode(
            F.sequence(
                F.floor(F.col("fetched_us") / width),
                F.floor((F.col("landed_us") - F.col("lag_us") - 1) / width),
            )
        ).alias("bucket"),
    )
    members = timed.select(
        "symbol",
        "load_id",
        "fetched_us",
        "landed_us",
        F.floor(F.col("fetched_us") / width).alias("bucket"),
    )
    newer_fetch = (F.col("fetched_us") > F.col("probe_fetched")) | (
        (F.col("fetched_us") == F.col("probe_fetched")) & (F.col("load_id") > F.col("probe_id"))
    )
    counted = (
        probes.join(members, ["symbol", "bucket"])
        .where(newer_fetch & (F.col("landed_us") < F.col("probe_landed")))
        .groupBy(F.col("probe_id").alias("load_id"))
        .agg(F.count(F.lit(1)).alias("newer_loads"))
    )
    return counted.join(loads, "load_id").select(
        "load_id", "symbol", "fetched_at", "landed_at", "newer_loads"
    )


def restated_history(feed: DataFrame) -> DataFrame:
    """How each load changed its symbol's history against the load fetched before.

    One row per load with a predecessor: the calendar dates that it added,
    dropped, restated (by more than a millionth, or from or to no price) and
    left unchanged. A date's price is the greatest adjusted close of its rows,
    or close where none is adjusted; rows without a date or symbol don't count.

    Every price is handed to its own load and to the next one, where the two
    meet by symbol, load and date, so a symbol with very many loads is spread
    over tasks; only its list of loads is ordered in one. More rows make more
    tasks, not larger ones.
    """
    rows = feed.count()
    feed = feed.where("symbol IS NOT NULL")
    fetched = Window.partitionBy("symbol").orderBy("fetched_at", "load_id")
    loads = feed.groupBy("symbol", "load_id").agg(F.max("fetched_at").alias("fetched_at")).select(
        "symbol",
        "load_id",
        F.lag("load_id").over(fetched).alias("previous_load_id"),
        F.lead("load_id").over(fetched).alias("next_load_id"),
    )
    loads = materialize_small(loads)
    priced = feed.where("date IS NOT NULL").select(
        "symbol", "load_id", F.col("date").cast("date").alias("date"), F.coalesce("adj_close", "close").alias("price")
    )
    day = ("symbol", "load_id", "date")
    prices = dealt_by(priced, rows, *day).groupBy(*day).agg(F.max("price").alias("price"))
    own = F.struct(F.col("load_id").alias("load"), F.lit(True).alias("own"))
    following = F.struct(F.col("next_load_id").alias("load"), F.lit(False).alias("own"))
    handed = (
        prices.join(loads.drop("previous_load_id"), ["symbol", "load_id"])
        .select("symbol", "date", "price", F.explode(F.array(own, following)).alias("to"))
        .select("symbol", F.col("to.load").alias("load_id"), "date", "price", "to.own")
        .where("load_id IS NOT NULL")
    )
    dates = dealt_by(handed, 2 * rows, *day).groupBy(*day).agg(
        F.bool_or("own").alias("now"),
        F.bool_or(~F.col("own")).alias("before"),
        F.max(F.when(F.col("own"), F.col("price"))).alias("price"),
        F.max(F.when(~F.col("own"), F.col("price"))).alias("previous"),
    )
    both = F.col("now") & F.col("before")
    moved = F.abs(F.col("price") - F.col("previous")) > F.abs("previous") * 1e-6
    restated = F.coalesce(moved, F.col("price").isNotNull() | F.col("previous").isNotNull())
    counts = dates.groupBy("symbol", "load_id").agg(
        F.count_if(~F.col("before")).alias("added_dates"),
        F.count_if(~F.col("now")).alias("dropped_dates"),
        F.count_if(both & restated).alias("restated_dates"),
        F.count_if(both & ~restated).alias("unchanged_dates"),
    )
    found = loads.where("previous_load_id IS NOT NULL").join(counts, ["symbol", "load_id"], "left")
    numbers = ("added_dates", "dropped_dates", "restated_dates", "unchanged_dates")
    return found.select(
        "symbol", "load_id", "previous_load_id", *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in numbers)
    )
