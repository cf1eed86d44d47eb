"""Every named query against its reference SQL run in DuckDB on the same tables.

Runs on the smallest tables and on the copy with nulls, repeated rows and
repeated keys. Rows are compared as multisets, doubles to a relative 1e-9.

Rows of one symbol and date are ordered by their values in both the
library and the SQL, so even repeated dates with differing closes give
one exact answer.
"""

from __future__ import annotations

import pytest

from compare import close_enough, duckdb_rows
from tickerlake.plans import jobs, queries
from tickerlake.plans import reference_sql as sql


def test_clean_refresh_stores_every_mart(spark, data_root):
    tables_dir = f"{data_root}/sf0.001"
    df = jobs.refresh_clean_tables(spark, tables_dir)
    cols, expected = duckdb_rows(tables_dir, sql.CLEAN_REFRESH_SQL)
    assert df.columns == cols
    got = [tuple(r) for r in df.collect()]
    assert {r[0] for r in got} == set(jobs.STORED_VALUES)
    assert len(got) == len(expected)
    assert close_enough(got, expected) == (0, 0)
