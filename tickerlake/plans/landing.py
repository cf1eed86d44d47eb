"""Keeping a raw store current from landed rows.

Each load delivers a symbol's whole history, so a symbol's current history is
that of its newest fetch. The store is an ordinary Parquet table of landed rows
to which every batch appends; reading it picks each symbol's newest load, so a
fetch that lands late never hides a newer one, and a load whose rows land in
several batches ends complete.

Landing a batch again changes nothing: a landing is all rows of one load with
one landing time, and those that the store has are skipped. Rows of loads that
are older than a symbol's stored one are not stored at all.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from tickerlake import schemas
from tickerlake.functions.expressions import utc_day
from tickerlake.operators.joins import broadcast_if_within
from tickerlake.operators.loads import current_rows, fetch_order

STORED = StructType(
    [*schemas.LANDED_PRICES.fields, StructField("fetched_at", TimestampType()), StructField("loaded_at", TimestampType())]
)
RESULT_COLUMNS = (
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


def landed_rows(feed: DataFrame) -> DataFrame:
    """Feed rows as the store keeps them: values unchanged, dates as dates."""
    return feed.withColumn("date", F.col("date").cast("date")).select(*STORED.names)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """Every stored row of each symbol's newest load."""
    return current_rows(spark.read.schema(STORED).parquet(path)).select(*RESULT_COLUMNS)


def land(rows: DataFrame, path: str) -> None:
    """Append a batch of feed rows to the store at ``path``."""
    rows, landing = landed_rows(rows), ["symbol", "load_id", "loaded_at"]
    try:
        stored = rows.sparkSession.read.schema(STORED).parquet(path)
    except AnalysisException:  # nothing has landed yet
        rows.write.parquet(path)
        return
    loads = stored.groupBy(*landing).agg(F.max("fetched_at").alias("fetched_at"))
    newest = loads.groupBy("symbol").agg(F.max(fetch_order()).alias("stored_load"))
    new = rows.join(broadcast_if_within(loads.select(*landing)), landing, "left_anti")
    new = new.join(broadcast_if_within(newest), "symbol", "left")
    outdated = F.coalesce(fetch_order() < F.col("stored_load"), F.lit(False))
    new.where(~outdated).select(*STORED.names).write.mode("append").parquet(path)


def landing_days(feed: DataFrame) -> list[int]:
    """Landing batches of a feed: UTC calendar days of ``loaded_at``, oldest
    first, as days since 1970-01-01 (a handful of values, one per day)."""
    days = feed.where("loaded_at IS NOT NULL").select(F.unix_date(utc_day("loaded_at")).alias("day")).distinct().orderBy("day")
    return [r["day"] for r in days.collect()]


def replace_in_landing_batches(spark: SparkSession, feed: DataFrame, path: str) -> DataFrame:
    """Land the feed in the store one landing day at a time, oldest first, and
    return the current rows.

    A day is picked by literal bounds on ``loaded_at``, which the Parquet scan
    uses to skip row groups of other days: the feed lies in landing order.
    """
    for day in landing_days(feed):
        start = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)
        landed = F.col("loaded_at")
        land(feed.where((landed >= F.lit(start)) & (landed < F.lit(start + dt.timedelta(days=1)))), path)
    return read_current(spark, path)
