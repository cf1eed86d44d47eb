"""Compare a Spark DataFrame with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = (
    "price_feed",
    "fetch_requests",
    "listings",
    "panel_downloads",
    "clean_feed",
    "clean_requests",
    "clean_listings",
)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if value == 0:
            return 0.0
        return float(f"{value:.{digits}g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def normalized(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def diff(spark_rows, duck_rows, digits: int = 9) -> tuple[Counter, Counter]:
    a = normalized(spark_rows, digits)
    b = normalized(duck_rows, digits)
    return a - b, b - a


def close_enough(spark_rows, duck_rows, rel: float = 1e-9, abs_tol: float = 1e-12) -> tuple[int, int]:
    """Count rows of each side without a tolerant match on the other side.

    Rows are matched by their non-float values first, then float values are
    compared with a relative tolerance.
    """
    def key(row):
        return tuple("f" if isinstance(v, float) else _norm(v, 9) for v in row)

    def floats(row):
        return [v for v in row if isinstance(v, float)]

    buckets: dict = {}
    for row in duck_rows:
        buckets.setdefault(key(row), []).append(floats(row))
    unmatched_spark = 0
    for row in spark_rows:
        cands = buckets.get(key(row), [])
        fl = floats(row)
        hit = None
        for i, c in enumerate(cands):
            if len(c) == len(fl) and all(
                (x is None and y is None)
                or (x is not None and y is not None and (math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol)
                                                         or (math.isnan(x) and math.isnan(y))))
                for x, y in zip(fl, c)
            ):
                hit = i
                break
        if hit is None:
            unmatched_spark += 1
        else:
            cands.pop(hit)
    unmatched_duck = sum(len(v) for v in buckets.values())
    return unmatched_spark, unmatched_duck
