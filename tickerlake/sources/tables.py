"""Readers of the landed tables with declared schemas.

A declared schema avoids schema inference on every read and makes the
columns the pipeline relies on explicit. Parquet fills a declared column
that a file lacks with NULL, so each reader first compares the declared
required columns with the file footer (a metadata-only read) and fails on a
missing one instead of producing silent NULLs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerlake import schemas
from tickerlake.functions.expressions import nan_to_null


class MissingColumnError(ValueError):
    """A required column is absent from a source."""


def require_columns(columns: Iterable[str], required: Iterable[str], what: str) -> None:
    present = set(columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnError(f"{what} lacks required column(s): {', '.join(missing)}")


def read_declared(
    spark: SparkSession,
    path: str,
    schema: StructType,
    required: Iterable[str] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read ``path`` with ``schema`` after checking the required columns exist."""
    found = spark.read.format(fmt).load(path).columns
    require_columns(found, required if required is not None else schema.names, path)
    return spark.read.format(fmt).schema(schema).load(path)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_price_feed(spark: SparkSession, path: str) -> DataFrame:
    """The landed daily bars; NaN prices read as NULL."""
    feed = read_declared(spark, path, schemas.PRICE_FEED)
    return feed.withColumns({c: nan_to_null(c) for c in schemas.PRICE_COLUMNS})


def read_price_history(
    spark: SparkSession,
    path: str,
    symbols: Iterable[str] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Landed daily bars of ``symbols`` (all when None) from files of any
    format, with the declared feed schema; malformed files fail the read, and so
    do files that lack a column, and CSV files whose header has another order."""
    if fmt in ("parquet", "orc"):  # a missing column would be read as NULL
        require_columns(spark.read.format(fmt).load(path).columns, schemas.PRICE_FEED.names, path)
    reader = spark.read.format(fmt).schema(schemas.PRICE_FEED).option("mode", "FAILFAST")
    if fmt == "csv":
        reader = reader.option("header", True).option("enforceSchema", False)
    feed = reader.load(path).withColumns({c: nan_to_null(c) for c in schemas.PRICE_COLUMNS})
    if symbols is None:
        return feed
    return feed.where(F.col("symbol").isin(sorted(set(symbols))))


def read_fetch_requests(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, schemas.FETCH_REQUESTS)


def read_listings(spark: SparkSession, path: str) -> DataFrame:
    """Company listings; the four dimension columns are required."""
    return read_declared(
        spark, path, schemas.LISTINGS, required=("symbol", "company_name", "sector", "industry")
    )


def read_metadata_csv(spark: SparkSession, path: str) -> DataFrame:
    """A four-column company CSV with a header, bound by column name.

    ``enforceSchema=False`` makes Spark check the header against the declared
    names, so a reordered or renamed column fails instead of being swapped.
    """
    return (
        spark.read.option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .schema(schemas.METADATA_CSV)
        .csv(path)
    )


def read_panel_download(spark: SparkSession, path: str) -> DataFrame:
    """The wide multi-symbol download; its struct fields name the symbols."""
    panel = spark.read.parquet(path)
    require_columns(panel.columns, ("date", "adj_close", "close", "high", "low", "open", "volume"), path)
    return panel


# Names under which a second, faultless feed lies beside the first one.
CLEAN_TABLES = {"price_feed": "clean_feed", "fetch_requests": "clean_requests", "listings": "clean_listings"}


class PriceTables:
    """The landed tables of one folder, read lazily with declared schemas.

    ``names`` gives the file names of tables that are stored under another one.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, names: dict[str, str] | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.names = names or {}

    def path(self, name: str) -> str:
        return table_path(self.tables_dir, self.names.get(name, name))

    @property
    def price_feed(self) -> DataFrame:
        return read_price_feed(self.spark, self.path("price_feed"))

    @property
    def fetch_requests(self) -> DataFrame:
        return read_fetch_requests(self.spark, self.path("fetch_requests"))

    @property
    def listings(self) -> DataFrame:
        return read_listings(self.spark, self.path("listings"))

    @property
    def panel_downloads(self) -> DataFrame:
        return read_panel_download(self.spark, self.path("panel_downloads"))
