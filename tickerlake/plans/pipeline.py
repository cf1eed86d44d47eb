"""The price pipeline over one folder of landed tables.

``PricePipeline`` builds each relation lazily and once:

    price_feed + fetch_requests -> raw prices -> staged prices -> metrics --+
                                                                            +-> fact
    listings -> stock dimension --------------------------------------------+

    fact -> stock vs sector -> cumulative alpha
    fact -> monthly summary

The peer averages are broadcast behind a bound proven from the inputs
(calendar days of the trimmed history times distinct groups of the
dimension), so building a mart query runs no job over the fact; the fact's
scan and window shuffle are shared between the aggregate and the join by
exchange reuse.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tickerlake.operators import loads, metrics, monthly, peers, staging
from tickerlake.sources.tables import PriceTables

# Reporting date of the scheduled refresh: histories reach five years back from it.
DEFAULT_AS_OF = dt.date(2025, 12, 31)


class PricePipeline:
    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        as_of: str | dt.date = DEFAULT_AS_OF,
        table_names: dict[str, str] | None = None,
    ):
        self.spark = spark
        self.tables = PriceTables(spark, tables_dir, table_names)
        self.as_of = as_of

    @cached_property
    def raw(self) -> DataFrame:
        return loads.raw_prices(self.tables.price_feed, self.tables.fetch_requests, self.as_of)

    @cached_property
    def staged(self) -> DataFrame:
        return staging.stage_prices(self.raw)

    @cached_property
    def metrics(self) -> DataFrame:
        return metrics.price_metrics(self.staged)

    @cached_property
    def dimension(self) -> DataFrame:
        return staging.stock_dimension(self.tables.listings)

    @cached_property
    def facts(self) -> DataFrame:
        return metrics.price_facts(self.metrics, self.dimension)

    @cached_property
    def history_days(self) -> int:
        """Calendar days the trimmed history can cover (both ends included)."""
        return loads.trailing_days(self.as_of)

    @cached_property
    def vs_sector(self) -> DataFrame:
        bound = peers.peer_rows_bound(self.dimension, "sector", self.history_days)
        return peers.stock_vs_sector(self.facts, bound)

    @cached_property
    def vs_industry(self) -> DataFrame:
        bound = peers.peer_rows_bound(self.dimension, "industry", self.history_days)
        return peers.stock_vs_industry(self.facts, bound)

    @cached_property
    def cumulative(self) -> DataFrame:
        return peers.cumulative_alpha(self.vs_sector)

    @cached_property
    def monthly(self) -> DataFrame:
        return monthly.monthly_summary(self.facts)
