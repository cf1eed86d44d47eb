"""Data-quality checks on staged prices, the dimension and the fact.

Each check returns its violations as a DataFrame, and an empty result
passes. ``quality_report`` computes all nine failure counts with one
aggregate pass over the prices and one over the fact, so checking them costs
one scan each, not one per check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.expressions import composite_key


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, *columns: str) -> DataFrame:
    """Repeated non-NULL keys, one row per key with its occurrence count.

    Rows are grouped on the key columns themselves; the printable key
    (``symbol-yyyy-mm-dd`` for two columns) is built only for repeated keys.
    """
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])
    repeated = (
        df.where(present)
        .groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )
    key = F.col(columns[0]) if len(columns) == 1 else composite_key(*columns)
    return repeated.select(key.alias("key"), "occurrences")


def check_expression(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where ``predicate`` is false; NULL passes."""
    return df.where(~predicate)


def duplicate_price_keys(staged: DataFrame) -> DataFrame:
    """symbol-date keys that occur in more than one staged row."""
    return check_unique(staged, "symbol", "trading_date").select(
        F.col("key").alias("price_key"), "occurrences"
    )


def duplicate_listing_symbols(dim: DataFrame) -> DataFrame:
    """Non-NULL symbols that occur in more than one dimension row."""
    return check_unique(dim, "symbol").select(F.col("key").alias("symbol"), "occurrences")


def nonpositive_close_prices(staged: DataFrame) -> DataFrame:
    """Staged rows whose close is zero or negative; a NULL close passes."""
    return check_expression(staged, F.col("close_price") > 0)


def null_key_violations(staged: DataFrame, facts: DataFrame) -> DataFrame:
    """Rows failing a not-null check, once per failed check, naming the check."""
    def failing(df: DataFrame, check: str, column: str) -> DataFrame:
        return check_not_null(df, column).select(
            F.lit(check).alias("check_name"), "symbol", "trading_date", "close_price"
        )

    parts = [
        failing(staged, "stg_symbol_not_null", "symbol"),
        failing(staged, "stg_trading_date_not_null", "trading_date"),
        failing(staged, "stg_close_price_not_null", "close_price"),
        failing(facts, "fct_symbol_not_null", "symbol"),
        failing(facts, "fct_trading_date_not_null", "trading_date"),
    ]
    return reduce(DataFrame.unionByName, parts)


def _with_verdict(df: DataFrame, keys: list[str], sound: Column) -> DataFrame:
    """``df`` without exact repeats, and whether each row ``passes``: it is
    ``sound`` and alone with its key, no part of which is NULL."""
    # Equal rows share the key, so one shuffle serves both steps.
    rows = df.repartition(*keys).distinct()
    alone = F.count(F.lit(1)).over(Window.partitionBy(*keys)) == 1
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in keys])
    return rows.withColumn("passes", alone & present & F.coalesce(sound, F.lit(False)))


def with_price_verdict(staged: DataFrame) -> DataFrame:
    """Staged prices without exact repeats, with ``passes``: a positive close on
    a day that no other row of the symbol has. All rows of a shared day fail."""
    return _with_verdict(staged, ["symbol", "trading_date"], F.col("close_price") > 0)


def with_listing_verdict(dim: DataFrame) -> DataFrame:
    """Dimension rows without exact repeats, with ``passes``: a symbol that no
    other row has."""
    return _with_verdict(dim, ["symbol"], F.lit(True))


def _unpivot_counts(counts: DataFrame) -> DataFrame:
    names = counts.columns
    return counts.unpivot([], names, "check_name", "failures")


def quality_report(staged: DataFrame, dim: DataFrame, facts: DataFrame) -> DataFrame:
    """One row per check: its failure count and whether it passed."""
    # Prices are counted by key first, so that one pass serves all their checks.
    keys = staged.groupBy("symbol", "trading_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("close_price").isNull()).alias("unpriced"),
        F.count_if(F.col("close_price") <= 0).alias("nonpositive"),
    )
    no_symbol, no_date = F.col("symbol").isNull(), F.col("trading_date").isNull()

    def total(rows: Column) -> Column:
        return F.coalesce(F.sum(rows), F.lit(0))

    stg = keys.agg(
        total(F.when(no_symbol, F.col("rows"))).alias("stg_symbol_not_null"),
        total(F.when(no_date, F.col("rows"))).alias("stg_trading_date_not_null"),
        total(F.col("unpriced")).alias("stg_close_price_not_null"),
        total(F.col("nonpositive")).alias("stg_close_price_positive"),
        F.count_if((F.col("rows") > 1) & ~no_symbol & ~no_date).alias("stg_symbol_date_unique"),
    )
    dim_counts = dim.agg(F.count_if(F.col("symbol").isNull()).alias("dim_symbol_not_null"))
    dim_keys = check_unique(dim, "symbol").agg(F.count(F.lit(1)).alias("dim_symbol_unique"))
    fct = facts.agg(
        F.count_if(F.col("symbol").isNull()).alias("fct_symbol_not_null"),
        F.count_if(F.col("trading_date").isNull()).alias("fct_trading_date_not_null"),
    )
    parts = [_unpivot_counts(df) for df in (stg, dim_counts, dim_keys, fct)]
    report = reduce(DataFrame.unionByName, parts)
    return report.select(
        "check_name",
        F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )


def require_rows(df: DataFrame, name: str) -> DataFrame:
    """Fail when ``df`` is empty; return it unchanged otherwise."""
    if df.isEmpty():
        raise ValueError(f"{name} has no rows")
    return df


def failed_checks(report_rows: list) -> list[str]:
    """Names of the checks with failures, from collected report rows."""
    return [r["check_name"] for r in report_rows if r["failures"]]
