"""Jobs that store tables: ingest, the daily refresh, incremental facts.

The daily refresh is one straight-line Spark application:

1. ingest: newest delivered history per requested symbol -> raw store,
   partitioned by symbol; only symbols that delivered rows are replaced,
   and a run in which no symbol delivered rows fails;
2. staging and metrics are exposed as views, not stored;
3. the fact is written to a staging folder, once, for the checks and the marts;
4. all nine checks run before any mart is written; a failing check leaves the
   stored marts in place;
5. the five marts are stored as full replacements. They become current
   together, when the last one is there.

A refresh that stopped is run again: nothing that it left is current, and a new
run stores the tables that it would have stored.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from tickerlake import schemas
from tickerlake.functions.expressions import price_window
from tickerlake.operators import backfill, loads, metrics, monthly, peers, quality, staging
from tickerlake.operators.joins import broadcast_if_within
from tickerlake.plans.landing import replace_in_landing_batches
from tickerlake.plans.pipeline import DEFAULT_AS_OF, PricePipeline
from tickerlake.session import new_run_dir
from tickerlake.sources import store
from tickerlake.sources.tables import CLEAN_TABLES, PriceTables


class NothingLoadedError(RuntimeError):
    """No requested symbol delivered rows."""


MART_TABLES = (
    "dim_stock",
    "fct_stock_prices",
    "mart_stock_vs_sector",
    "mart_cumulative_performance",
    "mart_monthly_summary",  # stored last: a run that has it is complete
)

# Rows that a refresh with quarantine sets aside.
QUARANTINE_TABLES = ("quarantined_prices", "quarantined_listings")

REFRESH_SUMMARY = StructType(
    [
        StructField("table_name", StringType()),
        StructField("row_count", LongType()),
        StructField("written", BooleanType()),
    ]
)

# Rows that the marts are kept sorted by within their files.
SORTED_BY = {
    "fct_stock_prices": ("symbol", "trading_date"),
    "mart_stock_vs_sector": ("symbol", "trading_date"),
    "mart_cumulative_performance": ("symbol", "trading_date"),
    "mart_monthly_summary": ("symbol", "month_start"),
}


def ingest(
    spark: SparkSession,
    feed: DataFrame,
    requests: DataFrame,
    raw_path: str,
    as_of: str | dt.date = DEFAULT_AS_OF,
    report_path: str | None = None,
    run: str | None = None,
) -> tuple[DataFrame, DataFrame, int]:
    """Store each requested symbol's newest history in the raw store.

    Returns the load report (one row per fetch request), the store's current
    prices and the number of stored rows of the requested symbols. Symbols
    whose requests delivered nothing keep their stored history; a run in which
    no symbol delivered rows raises and changes nothing. With ``report_path``
    the load report is stored there too.
    """
    report = loads.load_report(requests, feed)
    current, rows = store.replace_histories(loads.raw_prices(feed, requests, as_of), raw_path, run)
    if not rows:
        raise NothingLoadedError("no requested symbol delivered any rows")
    if report_path:
        report.write.parquet(report_path)
    return report, current, rows


def current_marts(spark: SparkSession, out_dir: str) -> str | None:
    """The run whose marts are current, if there is one."""
    return store.newest_run(spark, f"{out_dir}/{MART_TABLES[-1]}")


def _set_aside_failing(checked: DataFrame, out_dir: str, name: str, run: str) -> DataFrame:
    """The rows of ``checked`` that pass; the others are stored in a table apart."""
    checked = store.write_table(checked, f"{out_dir}/staging/{name}", run)
    store.write_table(checked.where("NOT passes").drop("passes"), f"{out_dir}/quarantined_{name}", run)
    return checked.where("passes").drop("passes")


def daily_refresh(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    as_of: str | dt.date = DEFAULT_AS_OF,
    table_names: dict[str, str] | None = None,
    quarantine: bool = False,
) -> DataFrame:
    """Run the full refresh into ``out_dir``.

    The marts become current together and only when all checks pass, so a
    failing or unfinished run leaves the earlier marts current. Returns one row
    per stored relation: its row count on this input and whether it was
    written. ``table_names`` is for input tables stored under other names.

    With ``quarantine``, prices and listings that fail a check are stored in
    tables of their own, and the marts are built from the other rows; exact
    repeats count once.
    """
    t = PriceTables(spark, tables_dir, table_names)
    run, raw_path = store.new_run_id(), f"{out_dir}/raw_prices"
    report_path = f"{out_dir}/load_report/run={run}"
    _, raw, raw_rows = ingest(spark, t.price_feed, t.fetch_requests, raw_path, as_of, report_path, run)

    staged = store.publish_view(staging.stage_prices(raw), "stg_stock_prices")
    dim = staging.stock_dimension(t.listings)
    if quarantine:
        staged = _set_aside_failing(quality.with_price_verdict(staged), out_dir, "prices", run)
        dim = _set_aside_failing(quality.with_listing_verdict(dim), out_dir, "listings", run)
    price_metrics = store.publish_view(metrics.price_metrics(staged), "int_stock_metrics")
    facts = store.write_table(metrics.price_facts(price_metrics, dim), f"{out_dir}/staging/facts", run)

    passed = not quality.failed_checks(quality.quality_report(staged, dim, facts).collect())
    vs_sector = peers.stock_vs_sector(
        facts, peers.peer_rows_bound(dim, "sector", loads.trailing_days(as_of))
    )
    marts = {
        "dim_stock": dim,
        "fct_stock_prices": facts,
        "mart_stock_vs_sector": vs_sector,
        "mart_cumulative_performance": peers.cumulative_alpha(vs_sector),
        "mart_monthly_summary": monthly.monthly_summary(facts),
    }
    rows = [("raw_prices", raw_rows, True)]
    for name in MART_TABLES:
        df = marts[name]
        if passed:
            df = store.write_table(df, f"{out_dir}/{name}", run, SORTED_BY.get(name, ()))
        rows.append((name, df.count(), passed))
    return spark.createDataFrame(rows, REFRESH_SUMMARY)


# The period and the value that stand for a row of each stored relation.
STORED_VALUES = {
    "raw_prices": ("date", "close"),
    "dim_stock": (None, None),
    "fct_stock_prices": ("trading_date", "ma_200_day"),
    "mart_stock_vs_sector": ("trading_date", "sector_avg_return"),
    "mart_cumulative_performance": ("trading_date", "cumulative_alpha"),
    "mart_monthly_summary": ("month_start", "monthly_volatility_stddev"),
}

QUARANTINE_VALUES = {
    "quarantined_prices": ("trading_date", "close_price"),
    "quarantined_listings": (None, None),
    "fct_stock_prices": STORED_VALUES["fct_stock_prices"],
    "mart_cumulative_performance": STORED_VALUES["mart_cumulative_performance"],
}


def stored_values(
    spark: SparkSession, out_dir: str, tables: dict[str, tuple[str | None, str | None]] = STORED_VALUES
) -> DataFrame:
    """One row per row that refreshes stored in ``out_dir`` and that is current:
    its table, symbol, period and main value."""
    found, run = [], current_marts(spark, out_dir)
    for name, (period, value) in tables.items():
        if name == "raw_prices":
            df = store.read_raw(spark, f"{out_dir}/{name}")
        elif run:
            df = store.read_table(spark, f"{out_dir}/{name}", run)
        else:  # no refresh has stored marts
            continue
        found.append(
            df.select(
                F.lit(name).alias("table_name"),
                "symbol",
                (F.col(period) if period else F.lit(None)).cast("date").alias("period"),
                (F.col(value) if value else F.lit(None)).cast("double").alias("value"),
            )
        )
    return reduce(DataFrame.unionByName, found)


def backfill_published_alpha(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's latest cumulative alpha as every past run would have
    published it, from the faultless copy of the feed."""
    t = PriceTables(spark, tables_dir, CLEAN_TABLES)
    return backfill.published_alpha(t.price_feed, t.fetch_requests, staging.stock_dimension(t.listings))


def monthly_summary_upkeep(
    spark: SparkSession, tables_dir: str, cutoff: dt.datetime = dt.datetime(2025, 12, 17, tzinfo=dt.timezone.utc)
) -> DataFrame:
    """Store the monthly summary of what had landed before ``cutoff``, then
    bring it up to date with what landed since; ``changed`` marks the months
    whose figures moved."""
    t = PriceTables(spark, tables_dir, CLEAN_TABLES)
    feed, dim = t.price_feed, staging.stock_dimension(t.listings)
    path = new_run_dir(spark, "monthly_summary")

    def stored(summary: DataFrame, name: str) -> DataFrame:
        summary.write.parquet(f"{path}/{name}")
        return spark.read.schema(summary.schema).parquet(f"{path}/{name}")

    def facts(landed: DataFrame) -> DataFrame:
        raw = loads.raw_prices(landed, t.fetch_requests, DEFAULT_AS_OF)
        return metrics.price_facts(metrics.price_metrics(staging.stage_prices(raw)), dim)

    early = F.col("loaded_at") < F.lit(cutoff)
    before = stored(monthly.summary_to_keep(facts(feed.where(early))), "before")
    # A symbol is touched if its newest fetch has rows that landed since.
    newest = loads.current_rows(feed, t.fetch_requests.select("symbol").distinct())
    touched = stored(newest.where(~early).select("symbol").distinct(), "touched")
    now = facts(feed.join(broadcast_if_within(touched), "symbol", "left_semi"))
    return stored(monthly.updated_summary(before, now, touched), "now").drop("rows_print")


def refresh_clean_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh from the faultless copy of the feed, whose rows pass all checks,
    and return what the refresh stored."""
    out = new_run_dir(spark, "daily_refresh")
    daily_refresh(spark, tables_dir, out, table_names=CLEAN_TABLES)
    return stored_values(spark, out)


def quarantine_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the marts from the rows that pass all checks, with the failing
    ones set aside; return both, the marts by the fact and the cumulative alpha."""
    out = new_run_dir(spark, "daily_refresh")
    daily_refresh(spark, tables_dir, out, quarantine=True)
    return stored_values(spark, out, QUARANTINE_VALUES)


def read_raw_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the tables, then read the stored prices of the listed symbols that have any."""
    raw = ingest_run(spark, tables_dir)
    stored = raw.select("symbol").distinct()
    listed = PriceTables(spark, tables_dir).listings.join(stored, "symbol", "left_semi")
    return store.read_raw_for_listing(listed, raw).select(*loads.RAW_COLUMNS)


def ingest_run(spark: SparkSession, tables_dir: str, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Ingest the tables in ``tables_dir`` into a fresh raw store (with its
    load report beside it) and return the stored prices."""
    run = new_run_dir(spark, "ingest")
    t = PriceTables(spark, tables_dir)
    _, raw, _ = ingest(
        spark, t.price_feed, t.fetch_requests, f"{run}/raw_prices", as_of, report_path=f"{run}/load_report"
    )
    return raw.select(*loads.RAW_COLUMNS)


def _published(spark: SparkSession, df: DataFrame, table: str, sort_by: tuple[str, ...]) -> DataFrame:
    return store.write_table(df, f"{new_run_dir(spark, 'marts')}/{table}", store.new_run_id(), sort_by)


def price_facts_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the daily fact, store it as the fct_stock_prices table and return it as stored."""
    facts = PricePipeline(spark, tables_dir).facts
    return _published(spark, facts, "fct_stock_prices", ("symbol", "trading_date"))


def stock_vs_sector_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the sector-relative daily alpha, store it as mart_stock_vs_sector, return it as stored."""
    vs = PricePipeline(spark, tables_dir).vs_sector
    return _published(spark, vs, "mart_stock_vs_sector", ("symbol", "trading_date"))


def cumulative_alpha_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build cumulative alpha, store it as mart_cumulative_performance, return it as stored."""
    cumulative = PricePipeline(spark, tables_dir).cumulative
    return _published(spark, cumulative, "mart_cumulative_performance", ("symbol", "trading_date"))


def monthly_summary_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the monthly summary, store it as mart_monthly_summary, return it as stored."""
    summary = PricePipeline(spark, tables_dir).monthly
    return _published(spark, summary, "mart_monthly_summary", ("symbol", "month_start"))


def daily_refresh_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scheduled refresh of the tables in ``tables_dir`` into a fresh run folder."""
    return daily_refresh(spark, tables_dir, new_run_dir(spark, "daily_refresh"))


def replace_symbol_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the landed feed in landing-day batches into a fresh per-symbol store."""
    feed = PriceTables(spark, tables_dir).price_feed
    return replace_in_landing_batches(spark, feed, new_run_dir(spark, "landing_store"))


def append_new_days(
    spark: SparkSession,
    fact_path: str,
    staged: DataFrame,
    dim: DataFrame,
    history_rows: int = 199,
) -> DataFrame:
    """Append fact rows for the staged days after the last stored one to the
    fact table at ``fact_path``; stored rows are untouched. Returns them.

    Appending again adds nothing, since the days are stored by then.

    Only each symbol's last ``history_rows`` staged rows up to the last stored
    day (the longest frame minus one) are read back, so the windows of
    the new days see exactly the rows a full rebuild would, and history is
    not recomputed. That tail is a per-symbol top-k, which Spark runs as a
    partial limit before the shuffle.
    """
    stored = spark.read.schema(schemas.PRICE_FACTS).parquet(fact_path)
    last = stored.agg(F.max("trading_date")).first()[0] or dt.date.min
    before = staged.where(F.col("trading_date") <= F.lit(last))
    after = staged.where(F.col("trading_date") > F.lit(last))
    newest_first = price_window(descending=True)
    tail = (
        before.withColumn("_rank", F.row_number().over(newest_first))
        .where(F.col("_rank") <= history_rows)
        .drop("_rank")
    )
    window_metrics = metrics.price_metrics(tail.unionByName(after))
    new_facts = metrics.price_facts(window_metrics.where(F.col("trading_date") > F.lit(last)), dim)
    new_facts.sortWithinPartitions(*SORTED_BY["fct_stock_prices"]).write.mode("append").parquet(fact_path)
    return spark.read.schema(schemas.PRICE_FACTS).parquet(fact_path).where(F.col("trading_date") > F.lit(last))


def incremental_price_facts(spark: SparkSession, tables_dir: str, cutoff: str = "2025-12-15") -> DataFrame:
    """Store the fact up to ``cutoff``, append the later days incrementally, and
    return the appended days as stored."""
    run = new_run_dir(spark, "incremental_facts")
    t = PriceTables(spark, tables_dir)
    fact_path = f"{run}/fct_stock_prices"
    _, raw, _ = ingest(spark, t.price_feed, t.fetch_requests, f"{run}/raw_prices")
    staged = staging.stage_prices(raw)
    dim = staging.stock_dimension(t.listings)
    until = F.col("trading_date") <= F.lit(dt.date.fromisoformat(cutoff))
    metrics.price_facts(metrics.price_metrics(staged), dim).where(until).write.parquet(fact_path)
    append_new_days(spark, fact_path, staged, dim)
    return spark.read.schema(schemas.PRICE_FACTS).parquet(fact_path).where(~until)
