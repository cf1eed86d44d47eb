"""Reference SQL of the history and return queries, in the dialect of DuckDB.

The statements follow the definitions literally, mostly by comparing all pairs
of rows, days or symbols, which the Spark queries avoid.
"""

from __future__ import annotations

from tickerlake.plans.reference_sql import _CUMULATIVE, _FACTS, _FEED, _METRICS, _MONTHLY, _RAW, _VS_SECTOR, _with

_CLEAN = """
price_feed AS (SELECT * FROM clean_feed),
fetch_requests AS (SELECT * FROM clean_requests),
listings AS (SELECT * FROM clean_listings),"""

# One close above 0 for each symbol and date, and the change from the one before.
_CLOSES = (
    _RAW
    + """,
closes AS (SELECT symbol, date, max(close) AS close FROM raw WHERE close > 0 GROUP BY symbol, date),
returns AS (
  SELECT * FROM (
    SELECT symbol, date, close / lag(close) OVER (PARTITION BY symbol ORDER BY date) - 1 AS daily_return FROM closes
  ) WHERE daily_return IS NOT NULL
)"""
)

DATED_FACTS_SQL = _with(
    _METRICS
    + """,
edits AS (SELECT *, CAST(updated_at AT TIME ZONE 'UTC' AS DATE) AS day FROM listings),
in_force AS (
  SELECT * FROM (
    SELECT m.symbol, m.trading_date, e.company_name, e.sector, e.industry,
           row_number() OVER (
             PARTITION BY m.symbol, m.trading_date
             ORDER BY e.day <= m.trading_date DESC, CASE WHEN e.day <= m.trading_date THEN e.updated_at END DESC, e.updated_at
           ) AS place
    FROM (SELECT DISTINCT symbol, trading_date FROM metrics) m JOIN edits e ON e.symbol = m.symbol
  ) WHERE place = 1
)""",
    """
SELECT m.trading_date, m.symbol, l.company_name, l.sector, l.industry, m.close_price,
       m.daily_return, m.ma_50_day, m.ma_200_day, m.volatility_30_day,
       COALESCE(m.close_price > m.ma_50_day, FALSE) AS is_trading_above_ma50,
       CASE WHEN m.daily_return > 0 THEN 'Up' WHEN m.daily_return < 0 THEN 'Down' ELSE 'Flat' END AS price_movement_direction
FROM metrics m LEFT JOIN in_force l ON l.symbol = m.symbol AND l.trading_date = m.trading_date""",
)

REBUILT_PRICES_SQL = _with(
    _FEED
    + """,
days AS (
  SELECT load_id, symbol, CAST(date AS DATE) AS date, min(close) FILTER (WHERE close > 0) AS close,
         max(dividends) AS dividend, max(stock_splits) AS split, max(adj_close) AS vendor_close
  FROM feed
  WHERE (load_id, symbol) IN (SELECT (load_id, symbol) FROM feed WHERE adj_close IS NOT NULL)
    AND (load_id, symbol) IN (SELECT (load_id, symbol) FROM feed WHERE dividends IS NOT NULL)
  GROUP BY 1, 2, 3
),
steps AS (
  SELECT *, (1 - COALESCE(dividend / last_value(close IGNORE NULLS) OVER (
               PARTITION BY load_id, symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))
            / CASE WHEN split <> 0 THEN split ELSE 1 END AS step
  FROM days
),
rebuilt AS (
  SELECT *, close * COALESCE(product(step) OVER (
              PARTITION BY load_id, symbol ORDER BY date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1) AS adjusted_close
  FROM steps
)""",
    """
SELECT load_id, symbol, date, close, adjusted_close, vendor_close,
       abs(adjusted_close - vendor_close) > abs(vendor_close) / 1000000 AS differs
FROM rebuilt WHERE close IS NOT NULL""",
)

MISSING_DAYS_SQL = _with(
    _RAW
    + """,
calendar AS (SELECT date, row_number() OVER (ORDER BY date) AS number FROM (SELECT DISTINCT date FROM raw WHERE isodow(date) < 6)),
missed AS (
  SELECT s.symbol, c.date, c.number - row_number() OVER (PARTITION BY s.symbol ORDER BY c.date) AS stretch
  FROM (SELECT symbol, min(date) AS first_date FROM raw GROUP BY symbol) s JOIN calendar c ON c.date > s.first_date
  WHERE (s.symbol, c.date) NOT IN (SELECT (symbol, date) FROM raw)
)""",
    """
SELECT symbol, min(date) AS first_missing, max(date) AS last_missing, count(*) AS missing_days,
       max(date) = (SELECT max(date) FROM calendar) AS ongoing
FROM missed GROUP BY symbol, stretch""",
)

CORRELATED_SYMBOLS_SQL = _with(
    _CLOSES
    + """,
pairs AS (
  SELECT a.symbol, b.symbol AS other_symbol, corr(a.daily_return, b.daily_return) AS correlation, count(*) AS shared_days
  FROM returns a JOIN returns b ON a.date = b.date AND a.symbol <> b.symbol
  GROUP BY a.symbol, b.symbol
  HAVING count(*) >= 30 AND min(a.daily_return) < max(a.daily_return) AND min(b.daily_return) < max(b.daily_return)
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY symbol ORDER BY correlation DESC, other_symbol) AS INTEGER) AS rank FROM pairs
)""",
    "SELECT symbol, rank, other_symbol, correlation, shared_days FROM ranked WHERE rank <= 10",
)

MARKET_BETA_SQL = _with(
    _CLOSES,
    """
SELECT s.symbol, count(*) AS days,
       CASE WHEN min(m.daily_return) < max(m.daily_return) THEN regr_slope(s.daily_return, m.daily_return) END AS beta,
       CASE WHEN min(m.daily_return) < max(m.daily_return) THEN regr_intercept(s.daily_return, m.daily_return) END AS intercept,
       CASE WHEN min(m.daily_return) < max(m.daily_return) AND min(s.daily_return) < max(s.daily_return)
            THEN corr(s.daily_return, m.daily_return) ^ 2 END AS r_squared
FROM returns s JOIN returns m ON m.date = s.date AND m.symbol = 'HAQ3J'
WHERE s.symbol <> 'HAQ3J' GROUP BY s.symbol HAVING count(*) >= 30""",
)


def _exponential(days: int) -> str:
    """The recurrence written out: each close by its weight, the first by the rest."""
    keep = f"(1 - 2.0 / {days + 1})"
    weight = f"CASE WHEN place = 1 THEN 1 ELSE 2.0 / {days + 1} END"
    return f"pow({keep}, place) * sum(close * {weight} / pow({keep}, place)) OVER (PARTITION BY symbol ORDER BY place)"


EXPONENTIAL_AVERAGES_SQL = _with(
    _CLOSES + ",\nplaced AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) AS place FROM closes)",
    f"""
SELECT symbol, date AS trading_date, close AS close_price,
       {_exponential(50)} AS ema_50_day,
       {_exponential(200)} AS ema_200_day
FROM placed""",
)

CLEAN_RETURNS_SQL = _with(
    _CLEAN + _FACTS,
    "SELECT sector, trading_date, daily_return FROM facts WHERE sector IS NOT NULL AND daily_return IS NOT NULL",
)

DRAWDOWNS_SQL = _with(
    _CLEAN
    + _CUMULATIVE
    + """,
totals AS (SELECT DISTINCT symbol, trading_date AS day, cumulative_alpha AS total FROM cumulative WHERE cumulative_alpha IS NOT NULL),
falls AS (
  SELECT a.symbol, a.day AS peak_date, b.day AS trough_date, a.total AS peak, a.total - b.total AS fall,
         max(a.total - b.total) OVER (PARTITION BY a.symbol) AS worst_fall
  FROM totals a JOIN totals b ON a.symbol = b.symbol AND a.day < b.day
),
worst AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trough_date, peak_date) AS place
  FROM falls WHERE worst_fall >= 1e-9 AND fall > worst_fall - 1e-9
)""",
    """
SELECT s.symbol, COALESCE(w.worst_fall, 0) AS worst_fall, w.peak_date, w.trough_date,
       (SELECT min(t.day) FROM totals t WHERE t.symbol = w.symbol AND t.day > w.trough_date AND t.total >= w.peak - 1e-9)
         AS recovered_date
FROM (SELECT DISTINCT symbol FROM totals) s LEFT JOIN worst w ON w.symbol = s.symbol AND w.place = 1""",
)

BACKTEST_SQL = _with(
    _CLEAN
    + _VS_SECTOR
    + """,
months AS (
  SELECT symbol, CAST(date_trunc('month', trading_date) AS DATE) AS month_start,
         sum(excess_return_vs_sector) AS alpha, sum(stock_return) AS gain
  FROM vs_sector GROUP BY 1, 2
),
candidates AS (
  SELECT m.month_start, m.gain, b.alpha > 1e-9 AS held
  FROM months m JOIN months b ON b.symbol = m.symbol AND b.month_start = m.month_start - INTERVAL 1 MONTH
  WHERE m.gain IS NOT NULL AND b.alpha IS NOT NULL
),
results AS (
  SELECT month_start, count(*) AS candidates, count(*) FILTER (WHERE held) AS held,
         avg(gain) FILTER (WHERE held) AS held_return, avg(gain) AS candidate_return
  FROM candidates GROUP BY month_start
)""",
    """
SELECT *, sum(COALESCE(held_return - candidate_return, 0)) OVER (ORDER BY month_start) AS running_lead FROM results""",
)

SIMILAR_NAMES_SQL = """
WITH names AS (
  SELECT DISTINCT symbol, trim(regexp_replace(lower(company_name), '\\s+', ' ', 'g')) AS name
  FROM listings WHERE symbol IS NOT NULL AND company_name IS NOT NULL
),
parts AS (
  SELECT symbol, name, CASE WHEN length(name) < 3 THEN [name]
         ELSE list_distinct(list_transform(range(1, length(name) - 1), lambda i: substring(name, i, 3))) END AS parts
  FROM names
),
pairs AS (
  SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, len(list_intersect(a.parts, b.parts)) AS shared,
         len(a.parts) + len(b.parts) AS total
  FROM parts a JOIN parts b ON a.symbol < b.symbol
)
SELECT symbol_a, symbol_b, max(shared / (total - shared)) AS similarity
FROM pairs WHERE 2 * shared >= total - shared GROUP BY symbol_a, symbol_b"""

_FIGURES = ("avg_close_price", "max_close_price", "min_close_price", "total_monthly_return", "monthly_volatility_stddev")

_EARLY = _CLEAN.replace("FROM clean_feed", "FROM clean_feed WHERE loaded_at < TIMESTAMPTZ '2025-12-17 00:00:00+00'")

# Both summaries from scratch, compared month by month.
SUMMARY_UPKEEP_SQL = f"""
WITH now AS ({_with(_CLEAN + _MONTHLY, "SELECT * FROM monthly")}),
before AS ({_with(_EARLY + _MONTHLY, "SELECT *, TRUE AS known FROM monthly")})
SELECT n.*, b.known IS NULL
       OR {" OR ".join(f"COALESCE(abs(n.{f} - b.{f}) > abs(b.{f}) / 1000000, (n.{f} IS NULL) <> (b.{f} IS NULL))" for f in _FIGURES)} AS changed
FROM now n LEFT JOIN before b ON n.month_start = b.month_start AND n.symbol = b.symbol
     AND n.sector IS NOT DISTINCT FROM b.sector AND n.industry IS NOT DISTINCT FROM b.industry"""
