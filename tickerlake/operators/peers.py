"""Peer-relative performance: sector (or industry) averages, alpha, its running total.

The peer average is an equal-weight mean of daily returns per trading date
and peer group, the stock itself included. It is computed as a partially
aggregated ``groupBy`` (its size is bounded by dates x peer groups, not by
symbols or rows) and joined back to the fact. The aggregate is broadcast
when that bound (or, without one, its counted size) is within the broadcast
limit, so the wide fact rows are not shuffled by date and group; a large
sector therefore never concentrates in one task. Rows with a NULL date or group drop out of the
inner join, as NULL never equals NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.expressions import excess_return, running_total, symbol_date_window
from tickerlake.operators.joins import BROADCAST_MAX_ROWS, broadcast_if_bounded


def peer_daily_return(facts: DataFrame, group: str = "sector") -> DataFrame:
    """Per (trading_date, group): mean return, fact rows, rows with a return."""
    return (
        facts.where(F.col("trading_date").isNotNull() & F.col(group).isNotNull())
        .groupBy("trading_date", group)
        .agg(
            F.avg("daily_return").alias(f"{group}_avg_return"),
            F.count(F.lit(1)).alias("fact_rows"),
            F.count("daily_return").alias("with_return"),
        )
    )


def with_peer_average(
    facts: DataFrame, group: str = "sector", peer_rows_bound: int | None = None
) -> DataFrame:
    """Inner join of the fact to its own peer average on date and group.

    ``peer_rows_bound`` is a proven upper bound on the number of (date,
    group) pairs, such as calendar days covered times distinct groups of the
    dimension. Within the broadcast bound the average is broadcast without
    being computed first; with no bound it is checkpointed and counted.
    """
    averages = peer_daily_return(facts, group).select("trading_date", group, f"{group}_avg_return")
    peers = broadcast_if_bounded(averages, peer_rows_bound, BROADCAST_MAX_ROWS)
    return facts.join(peers, ["trading_date", group], "inner")


def peer_rows_bound(dim: DataFrame, group: str, days: int) -> int:
    """Upper bound on (date, group) pairs: ``days`` times the distinct
    non-NULL groups of the (small) dimension."""
    return days * dim.where(F.col(group).isNotNull()).select(group).distinct().count()


def stock_vs_peers(
    facts: DataFrame, group: str = "sector", peer_rows_bound: int | None = None
) -> DataFrame:
    """Each fact row with its peer-group average and excess return."""
    joined = with_peer_average(facts, group, peer_rows_bound)
    avg_name = f"{group}_avg_return"
    return joined.select(
        "trading_date",
        "symbol",
        "company_name",
        "sector",
        "industry",
        F.col("daily_return").alias("stock_return"),
        avg_name,
        excess_return("daily_return", avg_name).alias(f"excess_return_vs_{group}"),
    )


def stock_vs_sector(facts: DataFrame, peer_rows_bound: int | None = None) -> DataFrame:
    """Daily excess return of each stock over its sector's average (alpha)."""
    return stock_vs_peers(facts, "sector", peer_rows_bound)


def stock_vs_industry(facts: DataFrame, peer_rows_bound: int | None = None) -> DataFrame:
    """Daily excess return of each stock over its industry's average."""
    return stock_vs_peers(facts, "industry", peer_rows_bound).drop("company_name")


def cumulative_alpha(
    vs_peers: DataFrame, excess: str = "excess_return_vs_sector", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Running total of excess return per symbol by date; summed, not compounded.

    Rows tied on symbol and date share one total; the total is NULL until
    the first non-NULL excess return and then carries forward.
    """
    w = symbol_date_window()
    return vs_peers.select(
        "trading_date",
        "symbol",
        *keep,
        running_total(excess, w).alias("cumulative_alpha"),
    )


def cumulative_alpha_since(
    vs_peers: DataFrame, start: str | dt.date, excess: str = "excess_return_vs_sector"
) -> DataFrame:
    """Cumulative alpha rebased to ``start``: only rows on or after it, summed from it."""
    day = start if isinstance(start, dt.date) else dt.date.fromisoformat(start)
    return cumulative_alpha(vs_peers.where(F.col("trading_date") >= F.lit(day)), excess)


def sector_alpha_balance(vs_sector: DataFrame) -> DataFrame:
    """Per date and sector: rows, rows with excess return, and the sum of excess
    returns, which is zero up to rounding because the average includes each stock."""
    return vs_sector.groupBy("trading_date", "sector").agg(
        F.count(F.lit(1)).alias("members"),
        F.count("excess_return_vs_sector").alias("with_return"),
        F.sum("excess_return_vs_sector").alias("excess_sum"),
    )


def alpha_leaders(vs_sector: DataFrame, top: int = 5) -> DataFrame:
    """Top symbols per sector by their latest cumulative alpha.

    The running total is taken per symbol over all of its rows; a symbol
    listed in two sectors is ranked in each, with the total on its last date
    in that sector. Ranking uses ``row_number`` under a rank filter, which
    Spark executes as a per-partition top-k before the shuffle, so even a
    sector holding most symbols sends only ``top`` rows per task onward.
    """
    running = cumulative_alpha(vs_sector, keep=("sector",))
    final = (
        running.groupBy("sector", "symbol")
        .agg(
            F.max_by("cumulative_alpha", "trading_date").alias("final_alpha"),
            F.max("trading_date").alias("as_of_date"),
        )
        .where(F.col("final_alpha").isNotNull())
    )
    order = Window.partitionBy("sector").orderBy(F.desc("final_alpha"), F.asc("symbol"))
    return (
        final.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("sector", "rank", "symbol", "final_alpha", "as_of_date")
    )
