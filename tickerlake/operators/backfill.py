"""What past scheduled runs would have published, from the loads they had.

A load is read once however many runs had it as a symbol's newest: daily
returns are taken within the load and only then handed to its runs. They differ
between runs in the days that count and in the peers they are compared with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.expressions import excess_return, previous_value, price_row_order, simple_return
from tickerlake.operators.joins import materialize_small
from tickerlake.operators.loads import DEFAULT_HISTORY_MONTHS, adjust_prices


def loads_by_run(feed: DataFrame, requests: DataFrame) -> DataFrame:
    """``symbol``, ``load_id`` and ``runs``: the run dates on which the load was
    the newest fetched of those requested until then."""
    run_dates = sorted(r[0] for r in requests.where("run_date IS NOT NULL").select("run_date").distinct().collect())
    requested = requests.select(F.col("request_id").alias("load_id"), "symbol", "run_date")
    fetched = feed.groupBy("symbol", "load_id").agg(F.max("fetched_at").alias("fetched_at"))
    daily = (
        fetched.join(requested, ["symbol", "load_id"])
        .groupBy("symbol", "run_date")
        .agg(F.max(F.struct("fetched_at", "load_id")).alias("newest"))
    )
    in_turn = Window.partitionBy("symbol").orderBy("run_date")
    spans = daily.select(
        "symbol",
        "run_date",
        F.max("newest").over(in_turn).alias("newest"),
        F.lead("run_date").over(in_turn).alias("until"),
    )
    all_runs = F.array(*map(F.lit, run_dates)).cast("array<date>")
    runs = F.filter(all_runs, lambda d: (d >= F.col("run_date")) & F.coalesce(d < F.col("until"), F.lit(True)))
    spans = spans.select("symbol", F.col("newest.load_id").alias("load_id"), runs.alias("runs"))
    return spans.groupBy("symbol", "load_id").agg(F.flatten(F.collect_list("runs")).alias("runs"))


def published_alpha(
    feed: DataFrame, requests: DataFrame, dim: DataFrame, months: int = DEFAULT_HISTORY_MONTHS
) -> DataFrame:
    """Per scheduled run and symbol, the last trading date and the cumulative
    alpha over the sector on it, as the run would have published them.

    A run sees ``months`` of history before its date. Symbols without a sector
    have no alpha; it is NULL where no day has an excess return.
    """
    newest = materialize_small(loads_by_run(feed, requests))
    bars = adjust_prices(feed.join(newest, ["symbol", "load_id"])).select(
        "symbol",
        "load_id",
        "runs",
        F.col("date").cast("date").alias("trading_date"),
        F.col("close").alias("close_price"),
        "open",
        "high",
        "low",
        "volume",
    )
    in_load = Window.partitionBy("symbol", "load_id").orderBy(*price_row_order())
    returns = bars.select(
        "symbol",
        "runs",
        "trading_date",
        previous_value("trading_date", in_load).alias("previous_date"),
        simple_return("close_price", previous_value("close_price", in_load)).alias("daily_return"),
    )
    first_day = F.add_months("run_date", -months)
    seen = (
        returns.join(dim.where("sector IS NOT NULL").select("symbol", "sector"), "symbol")
        .withColumn("run_date", F.explode("runs"))
        .where(F.col("trading_date").between(first_day, F.col("run_date")))
        # A run's first day has no previous one, though the load may have.
        .withColumn("daily_return", F.when(F.col("previous_date") >= first_day, F.col("daily_return")))
    )
    peers = seen.groupBy("run_date", "trading_date", "sector").agg(F.avg("daily_return").alias("peer_return"))
    compared = seen.join(materialize_small(peers), ["run_date", "trading_date", "sector"])
    return compared.groupBy("run_date", "symbol").agg(
        F.max("trading_date").alias("trading_date"),
        F.sum(excess_return("daily_return", "peer_return")).alias("cumulative_alpha"),
    )
