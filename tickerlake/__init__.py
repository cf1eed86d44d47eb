"""tickerlake: a Spark-native analytics engine for daily equity prices.

The package turns landed price downloads into a raw price store, a staged
price panel, window metrics, a daily fact joined to company attributes, and
analytic marts (sector-relative alpha, its running total, monthly risk
summaries), plus report queries, data-quality checks and load diagnostics.

Every operator is a function over DataFrames built from Spark's own
expressions, so Catalyst plans, prunes and pushes down the whole pipeline.

Layout:

- ``functions``: column expressions (returns, labels, moving windows).
- ``sources``: readers and writers (landed feed, listings, panel download,
  raw store, marts, JDBC).
- ``operators``: DataFrame -> DataFrame building blocks (loads, staging,
  metrics, peers, monthly, reports, quality).
- ``plans``: the named queries over a folder of tables, and the jobs that
  store tables (ingest, refresh, landing-batch replace, incremental facts).
- ``streaming``: keeping the raw store current from a stream of landings.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
