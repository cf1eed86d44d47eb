"""Reference SQL of the named queries, written independently of the Spark code.

Each constant is one SQL statement over views named ``price_feed``,
``fetch_requests``, ``listings`` and ``panel_downloads``, in a dialect that
DuckDB runs. The tests run these statements in DuckDB over the same
tables and compare the results with the Spark queries. The shared common
table expressions below restate the pipeline's definitions in plain SQL.
"""

from __future__ import annotations

# Landed bars with NaN prices read as NULL. NaN is recognized by its text form,
# which DuckDB prints for every NaN bit pattern.
_FEED = """
feed AS (
  SELECT load_id, symbol, date,
         CASE WHEN lower(CAST(open AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE open END AS open,
         CASE WHEN lower(CAST(high AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE high END AS high,
         CASE WHEN lower(CAST(low AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE low END AS low,
         CASE WHEN lower(CAST(close AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE close END AS close,
         CASE WHEN lower(CAST(adj_close AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE adj_close END AS adj_close,
         volume, dividends, stock_splits, fetched_at, loaded_at
  FROM price_feed
)"""

# Each symbol's newest fetched load (ties: greatest load id).
_NEWEST = """
load_rank AS (
  SELECT symbol, load_id,
         row_number() OVER (PARTITION BY symbol ORDER BY max(fetched_at) DESC, load_id DESC) AS rn
  FROM price_feed
  GROUP BY symbol, load_id
),
newest AS (SELECT symbol, load_id FROM load_rank WHERE rn = 1)"""

# Requested symbols' newest loads, five years back from 2025-12-31, adjusted.
_RAW = (
    _FEED
    + ","
    + _NEWEST
    + """,
raw AS (
  SELECT f.symbol, CAST(f.date AS DATE) AS date,
         CASE WHEN f.adj_close IS NOT NULL THEN f.open * (f.adj_close / NULLIF(f.close, 0)) ELSE f.open END AS open,
         CASE WHEN f.adj_close IS NOT NULL THEN f.high * (f.adj_close / NULLIF(f.close, 0)) ELSE f.high END AS high,
         CASE WHEN f.adj_close IS NOT NULL THEN f.low * (f.adj_close / NULLIF(f.close, 0)) ELSE f.low END AS low,
         CASE WHEN f.adj_close IS NOT NULL THEN f.adj_close ELSE f.close END AS close,
         f.volume, f.dividends, f.stock_splits
  FROM feed f
  JOIN newest n ON f.symbol = n.symbol AND f.load_id = n.load_id
  WHERE f.symbol IN (SELECT symbol FROM fetch_requests)
    AND CAST(f.date AS DATE) BETWEEN DATE '2020-12-31' AND DATE '2025-12-31'
)"""
)

_STAGED = (
    _RAW
    + """,
staged AS (
  SELECT symbol, date AS trading_date, close AS close_price, volume, open, high, low FROM raw
)"""
)


# Rows of one symbol and date are taken in value order (NULLs first).
_ROW_ORDER = "trading_date NULLS FIRST, close_price NULLS FIRST, open NULLS FIRST, high NULLS FIRST, low NULLS FIRST, volume NULLS FIRST"

# Latest-row reports take the greatest fact row of the last date.
_LATEST_ORDER = (
    "trading_date DESC, close_price DESC NULLS LAST, daily_return DESC NULLS LAST, ma_50_day DESC NULLS LAST, "
    "ma_200_day DESC NULLS LAST, volatility_30_day DESC NULLS LAST, company_name DESC NULLS LAST, "
    "sector DESC NULLS LAST, industry DESC NULLS LAST"
)


def _exact_mean(rows: int) -> str:
    """Mean of the non-NULL closes of a trailing frame: each close taken at
    its shortest decimal text, summed exactly as DECIMAL(38,18), the sum
    read back as the nearest double, then divided by the count."""
    frame = f"OVER (PARTITION BY symbol ORDER BY {_ROW_ORDER} ROWS BETWEEN {rows - 1} PRECEDING AND CURRENT ROW)"
    exact = f"sum(CAST(CAST(close_price AS VARCHAR) AS DECIMAL(38,18))) {frame}"
    return (
        f"CASE WHEN count(close_price) {frame} > 0 THEN "
        f"CAST(CAST({exact} AS VARCHAR) AS DOUBLE) / count(close_price) {frame} END"
    )


def _metrics_cte(name: str, short: int, long: int, vol: int, cols: tuple[str, str, str]) -> str:
    return f"""
{name} AS (
  SELECT symbol, trading_date, close_price, previous_close, {cols[0]}, {cols[1]}, {cols[2]},
         CASE WHEN previous_close IS NULL OR previous_close = 0 THEN NULL
              ELSE (close_price - previous_close) / previous_close END AS daily_return
  FROM (
    SELECT symbol, trading_date, close_price,
           lag(close_price) OVER (PARTITION BY symbol ORDER BY {_ROW_ORDER}) AS previous_close,
           {_exact_mean(short)} AS {cols[0]},
           {_exact_mean(long)} AS {cols[1]},
           stddev_samp(close_price) OVER (PARTITION BY symbol ORDER BY {_ROW_ORDER}
                                  ROWS BETWEEN {vol - 1} PRECEDING AND CURRENT ROW) AS {cols[2]}
    FROM staged
  ) w
)"""


_METRICS = _STAGED + "," + _metrics_cte("metrics", 50, 200, 30, ("ma_50_day", "ma_200_day", "volatility_30_day"))

_DIM = """
dim AS (SELECT symbol, company_name, sector, industry FROM listings)"""

_FACTS = (
    _METRICS
    + ","
    + _DIM
    + """,
facts AS (
  SELECT m.trading_date, m.symbol, d.company_name, d.sector, d.industry, m.close_price,
         m.daily_return, m.ma_50_day, m.ma_200_day, m.volatility_30_day,
         COALESCE(m.close_price > m.ma_50_day, FALSE) AS is_trading_above_ma50,
         CASE WHEN m.daily_return > 0 THEN 'Up' WHEN m.daily_return < 0 THEN 'Down' ELSE 'Flat' END
           AS price_movement_direction
  FROM metrics m LEFT JOIN dim d ON m.symbol = d.symbol
)"""
)

_VS_SECTOR = (
    _FACTS
    + """,
sector_daily AS (
  SELECT trading_date, sector, avg(daily_return) AS sector_avg_return
  FROM facts GROUP BY trading_date, sector
),
vs_sector AS (
  SELECT f.trading_date, f.symbol, f.company_name, f.sector, f.industry,
         f.daily_return AS stock_return, s.sector_avg_return,
         f.daily_return - s.sector_avg_return AS excess_return_vs_sector
  FROM facts f JOIN sector_daily s ON f.trading_date = s.trading_date AND f.sector = s.sector
)"""
)

_VS_INDUSTRY = (
    _FACTS
    + """,
industry_daily AS (
  SELECT trading_date, industry, avg(daily_return) AS industry_avg_return
  FROM facts GROUP BY trading_date, industry
),
vs_industry AS (
  SELECT f.trading_date, f.symbol, f.sector, f.industry,
         f.daily_return AS stock_return, i.industry_avg_return,
         f.daily_return - i.industry_avg_return AS excess_return_vs_industry
  FROM facts f JOIN industry_daily i ON f.trading_date = i.trading_date AND f.industry = i.industry
)"""
)

_CUMULATIVE = (
    _VS_SECTOR
    + """,
cumulative AS (
  SELECT trading_date, symbol,
         sum(excess_return_vs_sector) OVER (PARTITION BY symbol ORDER BY trading_date) AS cumulative_alpha
  FROM vs_sector
)"""
)

_MONTHLY = (
    _FACTS
    + """,
monthly AS (
  SELECT CAST(date_trunc('month', trading_date) AS DATE) AS month_start, symbol, sector, industry,
         avg(close_price) AS avg_close_price, max(close_price) AS max_close_price,
         min(close_price) AS min_close_price, sum(daily_return) AS total_monthly_return,
         stddev_samp(daily_return) AS monthly_volatility_stddev
  FROM facts GROUP BY 1, 2, 3, 4
)"""
)

_LOAD_REPORT = """
load_report AS (
  SELECT r.request_id, r.symbol, r.run_date,
         COALESCE(d.n, 0) AS rows_delivered,
         CASE WHEN r.error IS NOT NULL THEN 'failed'
              WHEN COALESCE(d.n, 0) > 0 THEN 'loaded' ELSE 'skipped' END AS status
  FROM fetch_requests r
  LEFT JOIN (SELECT load_id, count(*) AS n FROM price_feed GROUP BY load_id) d ON d.load_id = r.request_id
)"""

_SNAPSHOT = (
    _FACTS
    + """,
snapshot AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY """
    + _LATEST_ORDER
    + """) AS rn
    FROM facts WHERE symbol IS NOT NULL AND trading_date IS NOT NULL
  ) x WHERE rn = 1
)"""
)

_PANEL_SYMBOLS = ("haq3j", "hbu7y", "hcz2n", "hed7c", "hfi1r", "hgm6g")

_PANEL = (
    "\npanel_bars AS (\n"
    + "\n  UNION ALL\n".join(
        f"""  SELECT '{s.upper()}' AS symbol, CAST(date AS DATE) AS date,
         CASE WHEN lower(CAST(adj_close.{s} AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE adj_close.{s} END AS adj_close,
         CASE WHEN lower(CAST(close.{s} AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE close.{s} END AS close,
         CASE WHEN lower(CAST(high.{s} AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE high.{s} END AS high,
         CASE WHEN lower(CAST(low.{s} AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE low.{s} END AS low,
         CASE WHEN lower(CAST(open.{s} AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE open.{s} END AS open,
         CAST(volume.{s} AS BIGINT) AS volume
  FROM panel_downloads"""
        for s in _PANEL_SYMBOLS
    )
    + "\n)"
)

_NEWEST_ROWS = (
    _FEED
    + ","
    + _NEWEST
    + """,
newest_rows AS (
  SELECT f.symbol, CAST(f.date AS DATE) AS date, f.open, f.high, f.low, f.close, f.adj_close,
         f.volume, f.dividends, f.stock_splits, f.load_id
  FROM feed f JOIN newest n ON f.symbol = n.symbol AND f.load_id = n.load_id
)"""
)


def _with(ctes: str, body: str) -> str:
    return "WITH " + ctes.strip() + "\n" + body.strip()


INGESTED_PRICES_SQL = _with(_RAW, "SELECT symbol, date, open, high, low, close, volume, dividends, stock_splits FROM raw")

LISTED_PRICES_SQL = _with(
    _RAW,
    """
SELECT symbol, date, open, high, low, close, volume, dividends, stock_splits FROM raw
WHERE symbol IN (SELECT symbol FROM listings)""",
)

# What a refresh of the faultless feed stores, one row per stored row.
CLEAN_REFRESH_SQL = _with(
    """
price_feed AS (SELECT * FROM clean_feed),
fetch_requests AS (SELECT * FROM clean_requests),
listings AS (SELECT * FROM clean_listings),"""
    + _CUMULATIVE
    + _MONTHLY.removeprefix(_FACTS),
    """
SELECT 'raw_prices' AS table_name, symbol, date AS period, close AS value FROM raw
UNION ALL SELECT 'dim_stock', symbol, NULL, NULL FROM dim
UNION ALL SELECT 'fct_stock_prices', symbol, trading_date, ma_200_day FROM facts
UNION ALL SELECT 'mart_stock_vs_sector', symbol, trading_date, sector_avg_return FROM vs_sector
UNION ALL SELECT 'mart_cumulative_performance', symbol, trading_date, cumulative_alpha FROM cumulative
UNION ALL SELECT 'mart_monthly_summary', symbol, month_start, monthly_volatility_stddev FROM monthly""",
)

# Failing rows, and the fact and cumulative alpha built from the others.
QUARANTINE_REFRESH_SQL = _with(
    _STAGED.replace("staged AS (", "all_staged AS (")
    + """,
checked_prices AS (
  SELECT *, COALESCE(close_price > 0, FALSE) AND count(*) OVER (PARTITION BY symbol, trading_date) = 1 AS passes
  FROM (SELECT DISTINCT * FROM all_staged)
),
checked_listings AS (
  SELECT *, symbol IS NOT NULL AND count(*) OVER (PARTITION BY symbol) = 1 AS passes
  FROM (SELECT DISTINCT symbol, company_name, sector, industry FROM listings)
),
staged AS (SELECT * FROM checked_prices WHERE passes),"""
    + _CUMULATIVE.removeprefix(_STAGED + ",").replace(_DIM, "\ndim AS (SELECT * FROM checked_listings WHERE passes)"),
    """
SELECT 'quarantined_prices' AS table_name, symbol, trading_date AS period, close_price AS value
FROM checked_prices WHERE NOT passes
UNION ALL SELECT 'quarantined_listings', symbol, NULL, NULL FROM checked_listings WHERE NOT passes
UNION ALL SELECT 'fct_stock_prices', symbol, trading_date, ma_200_day FROM facts
UNION ALL SELECT 'mart_cumulative_performance', symbol, trading_date, cumulative_alpha FROM cumulative""",
)

# Every run from scratch: its newest loads, their returns, the sector's mean.
PUBLISHED_ALPHA_SQL = """
WITH runs AS (SELECT DISTINCT run_date FROM clean_requests),
loads AS (SELECT symbol, load_id, max(fetched_at) AS fetched_at FROM clean_feed GROUP BY symbol, load_id),
ranked AS (
  SELECT r.run_date, l.symbol, l.load_id,
         row_number() OVER (PARTITION BY r.run_date, l.symbol ORDER BY l.fetched_at DESC, l.load_id DESC) AS place
  FROM runs r JOIN clean_requests q ON q.run_date <= r.run_date
  JOIN loads l ON l.load_id = q.request_id AND l.symbol = q.symbol
),
bars AS (
  SELECT n.run_date, f.symbol, CAST(f.date AS DATE) AS trading_date, COALESCE(f.adj_close, f.close) AS close
  FROM ranked n JOIN clean_feed f ON f.symbol = n.symbol AND f.load_id = n.load_id
  WHERE n.place = 1 AND CAST(f.date AS DATE) BETWEEN n.run_date - INTERVAL 60 MONTH AND n.run_date
),
returns AS (
  SELECT *, close / NULLIF(lag(close) OVER (
              PARTITION BY run_date, symbol ORDER BY trading_date, close NULLS FIRST), 0) - 1 AS daily_return
  FROM bars
),
excess AS (
  SELECT r.run_date, r.symbol, r.trading_date,
         r.daily_return - avg(r.daily_return) OVER (PARTITION BY r.run_date, r.trading_date, d.sector) AS excess
  FROM returns r JOIN clean_listings d ON d.symbol = r.symbol AND d.sector IS NOT NULL
)
SELECT run_date, symbol, max(trading_date) AS trading_date, sum(excess) AS cumulative_alpha
FROM excess GROUP BY run_date, symbol"""

RESTATED_HISTORY_SQL = _with(
    _FEED
    + """,
pairs AS (
  SELECT symbol, load_id, lag(load_id) OVER (PARTITION BY symbol ORDER BY max(fetched_at), load_id) AS previous_load_id
  FROM feed WHERE symbol IS NOT NULL GROUP BY symbol, load_id
),
prices AS (
  SELECT symbol, load_id, CAST(date AS DATE) AS day, max(COALESCE(adj_close, close)) AS price
  FROM feed WHERE date IS NOT NULL GROUP BY 1, 2, 3
),
kept AS (
  SELECT p.symbol, p.load_id, b.day IS NULL AS added,
         a.price IS DISTINCT FROM b.price
           AND COALESCE(abs(a.price - b.price) > abs(b.price) / 1000000, TRUE) AS differs
  FROM pairs p JOIN prices a ON a.symbol = p.symbol AND a.load_id = p.load_id
  LEFT JOIN prices b ON b.symbol = p.symbol AND b.load_id = p.previous_load_id AND b.day = a.day
),
dropped AS (
  SELECT p.symbol, p.load_id
  FROM pairs p JOIN prices b ON b.symbol = p.symbol AND b.load_id = p.previous_load_id
  LEFT JOIN prices a ON a.symbol = p.symbol AND a.load_id = p.load_id AND a.day = b.day
  WHERE a.day IS NULL
),
kept_counts AS (
  SELECT symbol, load_id, count(*) FILTER (WHERE added) AS added,
         count(*) FILTER (WHERE NOT added AND differs) AS restated,
         count(*) FILTER (WHERE NOT added AND NOT differs) AS unchanged
  FROM kept GROUP BY symbol, load_id
),
dropped_counts AS (SELECT symbol, load_id, count(*) AS dropped FROM dropped GROUP BY symbol, load_id)""",
    """
SELECT symbol, load_id, previous_load_id, COALESCE(added, 0) AS added_dates, COALESCE(dropped, 0) AS dropped_dates,
       COALESCE(restated, 0) AS restated_dates, COALESCE(unchanged, 0) AS unchanged_dates
FROM pairs LEFT JOIN kept_counts USING (symbol, load_id) LEFT JOIN dropped_counts USING (symbol, load_id)
WHERE previous_load_id IS NOT NULL""",
)

LOAD_REPORT_SQL = _with(_LOAD_REPORT, "SELECT * FROM load_report")

RUN_LOAD_SUMMARY_SQL = _with(
    _LOAD_REPORT,
    """
SELECT run_date, count(*) AS requests,
       count(*) FILTER (WHERE status = 'loaded') AS loaded,
       count(*) FILTER (WHERE status = 'skipped') AS skipped,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       CAST(sum(rows_delivered) AS BIGINT) AS rows_delivered
FROM load_report GROUP BY run_date""",
)

NEWEST_LOAD_ROWS_SQL = _with(_NEWEST_ROWS, "SELECT * FROM newest_rows")

STAGED_PRICES_SQL = _with(_STAGED, "SELECT * FROM staged")

PRICE_METRICS_SQL = _with(_METRICS, "SELECT * FROM metrics")

PRICE_METRICS_CUSTOM_FRAMES_SQL = _with(
    _STAGED + "," + _metrics_cte("metrics", 20, 100, 10, ("ma_short", "ma_long", "volatility_short")),
    "SELECT symbol, trading_date, close_price, ma_short, ma_long, volatility_short, daily_return FROM metrics",
)

STOCK_DIMENSION_SQL = _with(_DIM, "SELECT * FROM dim")

PRICE_FACTS_SQL = _with(_FACTS, "SELECT * FROM facts")

FACTS_AFTER_CUTOFF_SQL = _with(_FACTS, "SELECT * FROM facts WHERE trading_date > DATE '2025-12-15'")

STOCK_VS_SECTOR_SQL = _with(_VS_SECTOR, "SELECT * FROM vs_sector")

STOCK_VS_INDUSTRY_SQL = _with(_VS_INDUSTRY, "SELECT * FROM vs_industry")

CUMULATIVE_ALPHA_SQL = _with(_CUMULATIVE, "SELECT * FROM cumulative")

ALPHA_SERIES_SQL = _with(_CUMULATIVE, "SELECT * FROM cumulative ORDER BY trading_date, symbol")

INDUSTRY_CUMULATIVE_ALPHA_SQL = _with(
    _VS_INDUSTRY,
    """
SELECT trading_date, symbol,
       sum(excess_return_vs_industry) OVER (PARTITION BY symbol ORDER BY trading_date) AS cumulative_alpha
FROM vs_industry""",
)

CUMULATIVE_ALPHA_SINCE_SQL = _with(
    _VS_SECTOR,
    """
SELECT trading_date, symbol,
       sum(excess_return_vs_sector) OVER (PARTITION BY symbol ORDER BY trading_date) AS cumulative_alpha
FROM vs_sector WHERE trading_date >= DATE '2025-01-01'""",
)

SECTOR_DAILY_RETURN_SQL = _with(
    _FACTS,
    """
SELECT trading_date, sector, avg(daily_return) AS sector_avg_return,
       count(*) AS fact_rows, count(daily_return) AS with_return
FROM facts WHERE sector IS NOT NULL AND trading_date IS NOT NULL
GROUP BY trading_date, sector""",
)

SECTOR_ALPHA_BALANCE_SQL = _with(
    _VS_SECTOR,
    """
SELECT trading_date, sector, count(*) AS members, count(excess_return_vs_sector) AS with_return,
       sum(excess_return_vs_sector) AS excess_sum
FROM vs_sector GROUP BY trading_date, sector""",
)

ALPHA_LEADERS_SQL = _with(
    _VS_SECTOR
    + """,
running AS (
  SELECT trading_date, symbol, sector,
         sum(excess_return_vs_sector) OVER (PARTITION BY symbol ORDER BY trading_date) AS cumulative_alpha
  FROM vs_sector
),
last_day AS (
  SELECT sector, symbol, max(trading_date) AS as_of_date FROM running GROUP BY sector, symbol
),
final AS (
  SELECT DISTINCT l.sector, l.symbol, r.cumulative_alpha AS final_alpha, l.as_of_date
  FROM last_day l JOIN running r
    ON r.sector = l.sector AND r.symbol = l.symbol AND r.trading_date = l.as_of_date
  WHERE r.cumulative_alpha IS NOT NULL
)""",
    """
SELECT sector, CAST(rank AS INTEGER) AS rank, symbol, final_alpha, as_of_date FROM (
  SELECT *, row_number() OVER (PARTITION BY sector ORDER BY final_alpha DESC, symbol ASC) AS rank
  FROM final
) x WHERE rank <= 5""",
)

MONTHLY_SUMMARY_SQL = _with(_MONTHLY, "SELECT * FROM monthly")

VOLATILITY_SERIES_SQL = _with(
    _MONTHLY, "SELECT month_start, symbol, monthly_volatility_stddev FROM monthly ORDER BY month_start, symbol"
)

QUALITY_REPORT_SQL = _with(
    _FACTS
    + """,
counts AS (
  SELECT 'stg_symbol_not_null' AS check_name, (SELECT count(*) FROM staged WHERE symbol IS NULL) AS failures
  UNION ALL SELECT 'stg_trading_date_not_null', (SELECT count(*) FROM staged WHERE trading_date IS NULL)
  UNION ALL SELECT 'stg_close_price_not_null', (SELECT count(*) FROM staged WHERE close_price IS NULL)
  UNION ALL SELECT 'stg_symbol_date_unique', (
    SELECT count(*) FROM (
      SELECT symbol || '-' || strftime(trading_date, '%Y-%m-%d') AS k FROM staged
      WHERE symbol IS NOT NULL AND trading_date IS NOT NULL GROUP BY k HAVING count(*) > 1))
  UNION ALL SELECT 'stg_close_price_positive', (SELECT count(*) FROM staged WHERE close_price <= 0)
  UNION ALL SELECT 'dim_symbol_not_null', (SELECT count(*) FROM dim WHERE symbol IS NULL)
  UNION ALL SELECT 'dim_symbol_unique', (
    SELECT count(*) FROM (SELECT symbol FROM dim WHERE symbol IS NOT NULL GROUP BY symbol HAVING count(*) > 1))
  UNION ALL SELECT 'fct_symbol_not_null', (SELECT count(*) FROM facts WHERE symbol IS NULL)
  UNION ALL SELECT 'fct_trading_date_not_null', (SELECT count(*) FROM facts WHERE trading_date IS NULL)
)""",
    "SELECT check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM counts",
)

SYMBOL_LIST_SQL = _with(_DIM, "SELECT DISTINCT symbol FROM dim ORDER BY symbol NULLS LAST")

DISTINCT_SYMBOLS_SQL = _with(_STAGED, "SELECT DISTINCT symbol FROM staged")

LATEST_METRICS_SQL = _with(
    _FACTS,
    """
SELECT close_price, daily_return, volatility_30_day FROM facts
WHERE symbol = 'HAQ3J' AND trading_date IS NOT NULL
ORDER BY """
    + _LATEST_ORDER
    + " LIMIT 1",
)

PRICE_VS_AVERAGES_SQL = _with(
    _FACTS,
    """
SELECT trading_date, close_price, ma_50_day, ma_200_day FROM facts
WHERE symbol = 'HAQ3J' ORDER BY trading_date""",
)

PRICE_VS_AVERAGES_LONG_SQL = _with(
    _FACTS,
    """
SELECT trading_date, 'close_price' AS Metric, close_price AS Price FROM facts WHERE symbol = 'HAQ3J'
UNION ALL SELECT trading_date, 'ma_50_day', ma_50_day FROM facts WHERE symbol = 'HAQ3J'
UNION ALL SELECT trading_date, 'ma_200_day', ma_200_day FROM facts WHERE symbol = 'HAQ3J'""",
)

LATEST_SNAPSHOT_SQL = _with(_SNAPSHOT, "SELECT * FROM snapshot")

METRIC_LABELS_SQL = _with(
    _SNAPSHOT,
    """
SELECT symbol, trading_date,
       '$' || format('{:,.2f}', close_price) AS price_label,
       format('{:.2f}', daily_return * 100) || '%' AS return_label
FROM snapshot""",
)

MARKET_BREADTH_SQL = _with(
    _FACTS,
    """
SELECT trading_date, count(*) AS fact_rows, count(DISTINCT symbol) AS symbols,
       count(*) FILTER (WHERE is_trading_above_ma50) AS above_ma50,
       count(*) FILTER (WHERE price_movement_direction = 'Up') AS up_rows,
       count(*) FILTER (WHERE price_movement_direction = 'Down') AS down_rows,
       count(*) FILTER (WHERE price_movement_direction = 'Flat') AS flat_rows
FROM facts WHERE trading_date IS NOT NULL GROUP BY trading_date""",
)

UNLISTED_SYMBOLS_SQL = _with(
    _STAGED + "," + _DIM,
    """
SELECT symbol, count(*) AS price_rows, min(trading_date) AS first_date, max(trading_date) AS last_date
FROM staged
WHERE symbol IS NOT NULL AND symbol NOT IN (SELECT symbol FROM dim WHERE symbol IS NOT NULL)
GROUP BY symbol""",
)

FACT_STAGING_PARITY_SQL = _with(
    _FACTS,
    """
SELECT s.symbol, s.n AS staged_rows, COALESCE(d.n, 0) AS dimension_rows, COALESCE(f.n, 0) AS fact_rows
FROM (SELECT symbol, count(*) AS n FROM staged WHERE symbol IS NOT NULL GROUP BY symbol) s
LEFT JOIN (SELECT symbol, count(*) AS n FROM dim GROUP BY symbol) d ON d.symbol = s.symbol
LEFT JOIN (SELECT symbol, count(*) AS n FROM facts GROUP BY symbol) f ON f.symbol = s.symbol""",
)

NULL_KEY_VIOLATIONS_SQL = _with(
    _FACTS,
    """
SELECT 'stg_symbol_not_null' AS check_name, symbol, trading_date, close_price FROM staged WHERE symbol IS NULL
UNION ALL SELECT 'stg_trading_date_not_null', symbol, trading_date, close_price FROM staged WHERE trading_date IS NULL
UNION ALL SELECT 'stg_close_price_not_null', symbol, trading_date, close_price FROM staged WHERE close_price IS NULL
UNION ALL SELECT 'fct_symbol_not_null', symbol, trading_date, close_price FROM facts WHERE symbol IS NULL
UNION ALL SELECT 'fct_trading_date_not_null', symbol, trading_date, close_price FROM facts WHERE trading_date IS NULL""",
)

DUPLICATE_PRICE_KEYS_SQL = _with(
    _STAGED,
    """
SELECT symbol || '-' || strftime(trading_date, '%Y-%m-%d') AS price_key, count(*) AS occurrences
FROM staged WHERE symbol IS NOT NULL AND trading_date IS NOT NULL
GROUP BY price_key HAVING count(*) > 1""",
)

DUPLICATE_LISTING_SYMBOLS_SQL = _with(
    _DIM,
    "SELECT symbol, count(*) AS occurrences FROM dim WHERE symbol IS NOT NULL GROUP BY symbol HAVING count(*) > 1",
)

NONPOSITIVE_CLOSE_PRICES_SQL = _with(_STAGED, "SELECT * FROM staged WHERE close_price <= 0")

CURRENT_LOADS_SQL = """
WITH per_load AS (
  SELECT symbol, load_id, max(fetched_at) AS fetched_at, count(*) AS rows,
         min(CAST(date AS DATE)) AS first_date, max(CAST(date AS DATE)) AS last_date
  FROM price_feed GROUP BY symbol, load_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, load_id DESC) AS rn,
         count(*) OVER (PARTITION BY symbol) AS loads
  FROM per_load
)
SELECT symbol, load_id, fetched_at, loads, rows, first_date, last_date FROM ranked WHERE rn = 1"""

LATE_LANDED_LOADS_SQL = """
WITH per_load AS (
  SELECT load_id, symbol, max(fetched_at) AS fetched_at, min(loaded_at) AS landed_at
  FROM price_feed GROUP BY load_id, symbol
)
SELECT l.load_id, l.symbol, l.fetched_at, l.landed_at, count(*) AS newer_loads
FROM per_load l JOIN per_load m
  ON m.symbol = l.symbol
 AND (m.fetched_at > l.fetched_at OR (m.fetched_at = l.fetched_at AND m.load_id > l.load_id))
 AND m.landed_at < l.landed_at
GROUP BY l.load_id, l.symbol, l.fetched_at, l.landed_at"""

READ_PRICE_HISTORY_SQL = _with(
    _FEED,
    """
SELECT symbol, CAST(date AS DATE) AS date, open, high, low, close, adj_close, volume, dividends,
       stock_splits, load_id
FROM feed
WHERE load_id IN (SELECT request_id FROM fetch_requests
                  WHERE run_date = (SELECT max(run_date) FROM fetch_requests))""",
)

MISSING_RAW_SYMBOLS_SQL = _with(
    _RAW,
    """
SELECT DISTINCT symbol FROM listings
WHERE symbol IS NOT NULL AND symbol NOT IN (SELECT symbol FROM raw)""",
)

FLATTEN_PANEL_DOWNLOAD_SQL = _with(_PANEL, "SELECT * FROM panel_bars")

MERGE_FEED_LAYOUTS_SQL = _with(
    _FEED + "," + _PANEL,
    """
SELECT symbol, CAST(date AS DATE) AS date, open, high, low, close, adj_close, volume, dividends,
       stock_splits, load_id FROM feed
UNION ALL
SELECT symbol, date, open, high, low, close, adj_close, volume, CAST(NULL AS DOUBLE),
       CAST(NULL AS DOUBLE), CAST(NULL AS BIGINT) FROM panel_bars""",
)

DAILY_REFRESH_SQL = _with(
    _MONTHLY
    + """,
sector_daily AS (
  SELECT trading_date, sector, avg(daily_return) AS sector_avg_return
  FROM facts GROUP BY trading_date, sector
),
vs_sector AS (
  SELECT f.trading_date, f.symbol, f.daily_return - s.sector_avg_return AS excess_return_vs_sector
  FROM facts f JOIN sector_daily s ON f.trading_date = s.trading_date AND f.sector = s.sector
),
failures AS (
  SELECT (SELECT count(*) FROM staged WHERE symbol IS NULL OR trading_date IS NULL OR close_price IS NULL
                                            OR close_price <= 0)
       + (SELECT count(*) FROM (SELECT symbol, trading_date FROM staged
                                WHERE symbol IS NOT NULL AND trading_date IS NOT NULL
                                GROUP BY symbol, trading_date HAVING count(*) > 1))
       + (SELECT count(*) FROM dim WHERE symbol IS NULL)
       + (SELECT count(*) FROM (SELECT symbol FROM dim WHERE symbol IS NOT NULL
                                GROUP BY symbol HAVING count(*) > 1))
       + (SELECT count(*) FROM facts WHERE symbol IS NULL OR trading_date IS NULL) AS n
)""",
    """
SELECT 'raw_prices' AS table_name, (SELECT count(*) FROM raw) AS row_count,
       (SELECT count(*) FROM raw) > 0 AS written
UNION ALL SELECT 'dim_stock', (SELECT count(*) FROM dim), (SELECT n = 0 FROM failures)
UNION ALL SELECT 'fct_stock_prices', (SELECT count(*) FROM facts), (SELECT n = 0 FROM failures)
UNION ALL SELECT 'mart_stock_vs_sector', (SELECT count(*) FROM vs_sector), (SELECT n = 0 FROM failures)
UNION ALL SELECT 'mart_cumulative_performance', (SELECT count(*) FROM vs_sector), (SELECT n = 0 FROM failures)
UNION ALL SELECT 'mart_monthly_summary', (SELECT count(*) FROM monthly), (SELECT n = 0 FROM failures)""",
)

TREND_CHANGES_SQL = _with(
    _FACTS
    + """,
daily AS (
  SELECT symbol, trading_date, close_price, ma_50_day, is_trading_above_ma50 AS above FROM (
    SELECT *, row_number() OVER (
      PARTITION BY symbol, trading_date
      ORDER BY close_price DESC NULLS LAST, daily_return DESC NULLS LAST, ma_50_day DESC NULLS LAST,
               ma_200_day DESC NULLS LAST, volatility_30_day DESC NULLS LAST) AS rn
    FROM facts WHERE symbol IS NOT NULL AND close_price IS NOT NULL
  ) x WHERE rn = 1
),
flagged AS (
  SELECT *, lag(above) OVER (PARTITION BY symbol ORDER BY trading_date) AS was_above FROM daily
)""",
    """
SELECT symbol, trading_date, CASE WHEN above THEN 'above' ELSE 'below' END AS direction,
       close_price, ma_50_day
FROM flagged WHERE was_above IS NOT NULL AND above <> was_above""",
)
