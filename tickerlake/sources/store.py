"""The raw price store, stored marts, views, SQL and JDBC.

Tables are ordinary Parquet folders with a sub-folder ``run=R`` for each run
that wrote them. A run adds its folder and leaves all others alone; readers
take the newest run, whose ids sort in time.

- Raw prices: ``path/run=R/symbol=S/``. A symbol's current history is the one
  of its newest run, so a write replaces the history of exactly the symbols it
  contains and leaves every other symbol's history current.
- Marts: ``path/run=R/``, each run a full replacement.

Partition values are declared as strings, so a ticker such as ``0700`` is
not turned into a number by partition inference.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tickerlake import schemas
from tickerlake.operators.joins import broadcast_if_within, materialize_small


class MissingSymbolsError(LookupError):
    """Symbols that were asked for have no stored raw prices."""

    def __init__(self, symbols: Iterable[str]):
        self.symbols = sorted(symbols)
        super().__init__(f"no stored raw prices for {len(self.symbols)} symbol(s): {', '.join(self.symbols)}")


def new_run_id() -> str:
    """A run id that sorts in creation order (UTC time, then a random suffix)."""
    now = dt.datetime.now(dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def write_raw(df: DataFrame, path: str, run: str | None = None) -> int:
    """Store ``df`` in the raw store, making it the current history of every
    symbol it contains. Returns the number of stored rows."""
    return replace_histories(df, path, run)[1]


def replace_histories(df: DataFrame, path: str, run: str | None = None) -> tuple[DataFrame, int]:
    """Like :func:`write_raw`, and also returns the current raw prices of the
    whole store: its many folders are listed and counted once for both.

    Rows are clustered by symbol before the write, so each symbol's folder
    is written as one file by one task rather than one file per input
    partition.
    """
    run = run or new_run_id()
    (
        df.repartition("symbol")
        .sortWithinPartitions("symbol", "date")
        .write.partitionBy("symbol")
        .parquet(f"{path}/run={run}")
    )
    stored = _all_runs(df.sparkSession, path)
    newest = _newest_runs(stored, run)
    return _current_rows(stored, newest), newest.agg(F.sum("written")).first()[0] or 0


def _all_runs(
    spark: SparkSession, path: str, schema: StructType = schemas.RAW_PRICES, merge_schema: bool = False
) -> DataFrame:
    """What all runs stored, with ``run`` and, last, ``symbol``."""
    reader = spark.read
    if merge_schema:
        schema = spark.read.option("mergeSchema", True).parquet(path).schema
        reader = reader.option("mergeSchema", True)
    fields = [f for f in schema.fields if f.name not in ("symbol", "run")]
    partition_fields = [StructField("run", StringType()), schemas.RAW_PRICES["symbol"]]
    return reader.schema(StructType([*fields, *partition_fields])).parquet(path)


def _newest_runs(stored: DataFrame, run: str = "") -> DataFrame:
    """Each symbol's newest run, and how many rows were ``written`` by ``run``."""
    # Both are partition columns, so no price is read for this.
    rows = F.count_if(F.col("run") == run)
    return materialize_small(stored.groupBy("symbol").agg(F.max("run").alias("run"), rows.alias("written")))


def _current_rows(stored: DataFrame, newest: DataFrame) -> DataFrame:
    # Listing the current runs first lets partition filters skip the folders of
    # superseded runs. If one run has all symbols, no row of it is outdated.
    runs = sorted(r["run"] for r in newest.select("run").distinct().collect())
    raw = stored.where(F.col("run").isin(runs) & F.col("symbol").isNotNull())
    if len(runs) > 1:
        raw = raw.join(broadcast_if_within(newest), ["symbol", "run"], "left_semi")
    return raw.drop("run")


def read_raw(
    spark: SparkSession,
    path: str,
    symbols: Iterable[str] | None = None,
    schema: StructType = schemas.RAW_PRICES,
    merge_schema: bool = False,
) -> DataFrame:
    """Current stored raw prices, optionally only of ``symbols``; one without
    stored prices fails the read.

    With ``merge_schema`` the stored runs may differ in their columns (a
    column added by a later load); the merged schema is read with the
    partition columns declared as strings.
    """
    stored = _all_runs(spark, path, schema, merge_schema)
    newest = _newest_runs(stored)
    if symbols is not None:
        wanted = F.col("symbol").isin(sorted(set(symbols)))
        newest, stored = newest.where(wanted), stored.where(wanted)
        absent = set(symbols) - {r["symbol"] for r in newest.select("symbol").collect()}
        if absent:
            raise MissingSymbolsError(absent)
    return _current_rows(stored, newest)


def write_table(df: DataFrame, path: str, run: str, sort_by: Iterable[str] = ()) -> DataFrame:
    """Store ``df`` as run ``run`` of the table at ``path`` and return it as stored."""
    keys = list(sort_by)
    out = df.sortWithinPartitions(*keys) if keys else df
    out.write.parquet(f"{path}/run={run}")
    return read_table(df.sparkSession, path, run)


def newest_run(spark: SparkSession, path: str) -> str | None:
    """The newest run of the table at ``path``, also if it stored no rows."""
    try:
        files = spark.read.parquet(path).inputFiles()
    except AnalysisException:  # no run has written it
        return None
    return max(re.search(r"/run=([^/]+)/", f).group(1) for f in files)


def read_table(spark: SparkSession, path: str, run: str) -> DataFrame:
    """What ``run`` stored in the table at ``path``."""
    return spark.read.parquet(f"{path}/run={run}")


def missing_symbols(listed: DataFrame, raw: DataFrame) -> DataFrame:
    """Distinct non-NULL listed symbols with no raw row.

    The raw side is reduced to its distinct symbols first (partially
    aggregated per task), so only one row per symbol and task is shuffled.
    """
    stored = raw.select("symbol").distinct()
    return (
        listed.where(F.col("symbol").isNotNull())
        .select("symbol")
        .distinct()
        .join(stored, "symbol", "left_anti")
    )


def read_raw_for_listing(listed: DataFrame, raw: DataFrame) -> DataFrame:
    """Raw prices of the listed symbols; fails naming every symbol with no data."""
    absent = [r["symbol"] for r in missing_symbols(listed, raw).collect()]
    if absent:
        raise MissingSymbolsError(absent)
    names = listed.where(F.col("symbol").isNotNull()).select("symbol").distinct()
    return raw.join(names, "symbol", "left_semi")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL under ``name`` without storing it."""
    df.createOrReplaceTempView(name)
    return df


def query(spark: SparkSession, sql: str, **params) -> DataFrame:
    """Run SQL against the published views with named parameters bound."""
    return spark.sql(sql, args=params or None)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a database table, in parallel ranges when a partition column is given."""
    props = dict(properties or {})
    if partition_column:
        return spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions or 8,
            properties=props,
        )
    return spark.read.jdbc(url, table, properties=props)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Replace a database table with ``df``."""
    df.write.jdbc(url, table, mode="overwrite", properties=dict(properties or {}))
