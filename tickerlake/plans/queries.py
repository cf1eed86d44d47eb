"""Named queries over a folder of landed tables.

Each function takes a session and the folder holding ``price_feed``,
``fetch_requests``, ``listings`` and ``panel_downloads`` (one Parquet
dataset each) and returns a lazy DataFrame; the caller decides whether to
collect, show or write it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators import (
    adjustment,
    alpha_reports,
    dated_listings,
    gaps,
    loads,
    metrics,
    peers,
    quality,
    reports,
    similar_names,
)
from tickerlake.plans.pipeline import PricePipeline
from tickerlake.sources import panel, store
from tickerlake.sources.tables import CLEAN_TABLES, PriceTables

# The index fund shown on the single-symbol report cards and charts.
REPORT_SYMBOL = "HAQ3J"
# First day of the rebased cumulative-alpha view.
ALPHA_SINCE = dt.date(2025, 1, 1)


# Ingestion and loads -------------------------------------------------------


def ingest_price_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each requested symbol's newest five-year history as adjusted raw prices."""
    return PricePipeline(spark, tables_dir).raw


def load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch request: rows delivered and loaded / skipped / failed."""
    t = PriceTables(spark, tables_dir)
    return loads.load_report(t.fetch_requests, t.price_feed)


def run_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scheduled run: loaded, skipped and failed fetches and rows delivered."""
    return loads.run_load_summary(load_report(spark, tables_dir))


def current_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: the load that is its current history, with its size and span."""
    return loads.current_loads(PriceTables(spark, tables_dir).price_feed)


def late_landed_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads that landed after a newer fetch of the same symbol had landed."""
    return loads.late_landed_loads(PriceTables(spark, tables_dir).price_feed)


def read_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered bars of the symbols fetched in the latest scheduled run."""
    t = PriceTables(spark, tables_dir)
    requests = t.fetch_requests
    latest = requests.agg(F.max("run_date").alias("run_date"))
    run_requests = requests.join(latest, "run_date", "left_semi").select(
        F.col("request_id").alias("load_id")
    )
    return panel.feed_bars(t.price_feed.join(run_requests, "load_id", "left_semi"))


def missing_raw_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed symbols with no stored raw prices."""
    p = PricePipeline(spark, tables_dir)
    return store.missing_symbols(p.tables.listings, p.raw)


def flatten_panel_download(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide multi-symbol download as one long bar per symbol and date."""
    return panel.flatten_panel(PriceTables(spark, tables_dir).panel_downloads)


def merge_feed_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat feed and the flattened panel download as one relation."""
    t = PriceTables(spark, tables_dir)
    return panel.merge_feed_layouts(t.price_feed, panel.flatten_panel(t.panel_downloads))


# Staging, metrics, fact ----------------------------------------------------


def stage_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged price panel: one row per raw row, renamed to the staging columns."""
    return PricePipeline(spark, tables_dir).staged


def price_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous close, 50/200-row averages, 30-row volatility and daily return per staged row."""
    return PricePipeline(spark, tables_dir).metrics


def price_metrics_custom_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics with 20- and 100-row averages and 10-row volatility."""
    return metrics.price_metrics(
        PricePipeline(spark, tables_dir).staged,
        short_rows=20,
        long_rows=100,
        volatility_rows=10,
        names=("ma_short", "ma_long", "volatility_short"),
        keep_previous=False,
    )


def stock_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbol, company name, sector and industry of every listing row."""
    return PricePipeline(spark, tables_dir).dimension


def price_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily fact: metrics with company attributes and the two trend flags."""
    return PricePipeline(spark, tables_dir).facts


def market_breadth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trading date: rows above their 50-row average and rows moving up, down or flat."""
    return metrics.market_breadth(PricePipeline(spark, tables_dir).facts)


# Peer-relative marts -------------------------------------------------------


def stock_vs_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fact row's daily return against its sector's equal-weight average."""
    return PricePipeline(spark, tables_dir).vs_sector


def stock_vs_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fact row's daily return against its industry's equal-weight average."""
    return PricePipeline(spark, tables_dir).vs_industry


def sector_daily_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal-weight mean return per trading date and sector, with row counts."""
    return peers.peer_daily_return(PricePipeline(spark, tables_dir).facts, "sector")


def cumulative_alpha(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship: each symbol's running total of excess return over its sector."""
    return PricePipeline(spark, tables_dir).cumulative


def industry_cumulative_alpha(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total of each symbol's excess return over its industry."""
    return peers.cumulative_alpha(
        PricePipeline(spark, tables_dir).vs_industry, "excess_return_vs_industry"
    )


def cumulative_alpha_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative alpha summed only from the first day of the rebased view."""
    return peers.cumulative_alpha_since(PricePipeline(spark, tables_dir).vs_sector, ALPHA_SINCE)


def sector_alpha_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date and sector: members and the sum of excess returns (zero up to rounding)."""
    return peers.sector_alpha_balance(PricePipeline(spark, tables_dir).vs_sector)


def alpha_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five symbols per sector by their latest cumulative alpha."""
    return peers.alpha_leaders(PricePipeline(spark, tables_dir).vs_sector)


def monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and month: close mean, max and min, summed return and return deviation."""
    return PricePipeline(spark, tables_dir).monthly


# Reports -------------------------------------------------------------------


def alpha_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative alpha of every symbol, ordered by date then symbol."""
    return reports.alpha_series(PricePipeline(spark, tables_dir).cumulative)


def symbol_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct symbols of the stock dimension, ascending, NULL last."""
    return reports.symbol_list(PricePipeline(spark, tables_dir).dimension)


def distinct_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct symbols that have staged prices."""
    return reports.distinct_symbols(PricePipeline(spark, tables_dir).staged)


def latest_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report symbol's latest close, daily return and 30-row volatility."""
    return reports.latest_metrics(PricePipeline(spark, tables_dir).facts, REPORT_SYMBOL)


def price_vs_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report symbol's close with its 50- and 200-row averages, by date."""
    return reports.price_vs_averages(PricePipeline(spark, tables_dir).facts, REPORT_SYMBOL)


def price_vs_averages_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report symbol's close and averages as (date, metric, value) rows."""
    return reports.price_vs_averages_long(PricePipeline(spark, tables_dir).facts, REPORT_SYMBOL)


def volatility_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly return volatility of every symbol, ordered by month then symbol."""
    return reports.volatility_series(PricePipeline(spark, tables_dir).monthly)


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every symbol's fact row on its latest trading date."""
    return reports.latest_snapshot(PricePipeline(spark, tables_dir).facts)


def metric_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dollar and percent labels of each symbol's latest close and return."""
    return reports.metric_labels(latest_snapshot(spark, tables_dir))


def trend_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which each symbol's close crosses its 50-row average."""
    return reports.trend_changes(PricePipeline(spark, tables_dir).facts)


def unlisted_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priced symbols without a dimension row, with row counts and date span."""
    p = PricePipeline(spark, tables_dir)
    return reports.unlisted_symbols(p.staged, p.dimension)


def fact_staging_parity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: staged rows, dimension rows and fact rows."""
    p = PricePipeline(spark, tables_dir)
    return reports.fact_staging_parity(p.staged, p.dimension, p.facts)


# Data quality --------------------------------------------------------------


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure count and pass flag of each of the nine data checks."""
    p = PricePipeline(spark, tables_dir)
    return quality.quality_report(p.staged, p.dimension, p.facts)


def null_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows failing a not-null check on staged prices or the fact, per check."""
    p = PricePipeline(spark, tables_dir)
    return quality.null_key_violations(p.staged, p.facts)


def duplicate_price_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbol-and-date keys occurring in more than one staged row."""
    return quality.duplicate_price_keys(PricePipeline(spark, tables_dir).staged)


def duplicate_listing_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols occurring in more than one dimension row."""
    return quality.duplicate_listing_symbols(PricePipeline(spark, tables_dir).dimension)


def nonpositive_close_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows whose close is zero or negative."""
    return quality.nonpositive_close_prices(PricePipeline(spark, tables_dir).staged)


def restated_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates that each fetch added, dropped or restated against the one before."""
    return loads.restated_history(PriceTables(spark, tables_dir).price_feed)


# Histories and returns -----------------------------------------------------


def price_facts_dated_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily fact with the company listing in force on each trading day."""
    p = PricePipeline(spark, tables_dir)
    return metrics.flagged_facts(dated_listings.with_listing_in_force(p.metrics, p.tables.listings))


def rebuild_adjusted_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjusted closes of unadjusted loads computed again from dividends and splits."""
    return adjustment.rebuilt_adjusted_prices(PriceTables(spark, tables_dir).price_feed)


def missing_trading_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of trading days that each symbol's history lacks."""
    p = PricePipeline(spark, tables_dir)
    return gaps.missing_trading_days(p.raw, p.history_days)


def sector_return_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Low, middle and high quantiles of each sector's daily returns, by month and year."""
    facts = PricePipeline(spark, tables_dir, table_names=CLEAN_TABLES).facts
    return alpha_reports.return_quantiles(alpha_reports.return_sketches(facts))


def alpha_drawdowns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's worst fall of cumulative alpha and when it was made good."""
    return alpha_reports.worst_falls(PricePipeline(spark, tables_dir, table_names=CLEAN_TABLES).cumulative)


def alpha_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly returns of the stocks that beat their sector the month before."""
    return alpha_reports.alpha_backtest(PricePipeline(spark, tables_dir, table_names=CLEAN_TABLES).vs_sector)


def similar_company_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of symbols whose company names are nearly alike."""
    return similar_names.similar_names(PriceTables(spark, tables_dir).listings)
