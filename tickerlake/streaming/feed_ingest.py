"""Keep the raw store current from the landed feed read as a stream.

Landed files are read with Structured Streaming's file source and a declared
schema, and appended to the store by its file sink, which takes each
micro-batch exactly once, also after a stop or a crash. Reading the store picks
each symbol's newest load (``plans.landing.read_current``), so the order in
which files land doesn't matter.

The stream's checkpoint lies in the store's own folder: a store continues where
it stopped and can't be filled twice from another checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickerlake import schemas
from tickerlake.functions.expressions import nan_to_null
from tickerlake.plans.landing import landed_rows, read_current


def read_feed_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of feed rows, NaN prices read as NULL."""
    reader = spark.readStream.schema(schemas.PRICE_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing_dir)
    return stream.withColumns({c: nan_to_null(c) for c in schemas.PRICE_COLUMNS})


def start_feed_ingest(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Start appending landed files to the store in ``store_dir``."""
    stream = landed_rows(read_feed_stream(spark, landing_dir, max_files_per_trigger))
    writer = stream.writeStream.format("parquet").option("checkpointLocation", f"{store_dir}/checkpoint")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(f"{store_dir}/rows")


def run_until_caught_up(
    spark: SparkSession, landing_dir: str, store_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Process every file landed so far, stop, and return the current rows."""
    query = start_feed_ingest(spark, landing_dir, store_dir, max_files_per_trigger, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_current(spark, f"{store_dir}/rows")
