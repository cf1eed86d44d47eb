"""Invariants on generated panels: order and partitioning do not matter,
appending later days leaves earlier rows unchanged, and excess returns sum to
zero per date and sector."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickerlake import schemas
from tickerlake.operators import metrics, peers

# Tickers, company names, prices and landing times in this file are made up for the test.
SYMBOLS = ["AAA", "BBB", "CCC", "DDD", "EEE"]
SECTORS = {"AAA": "Tech", "BBB": "Tech", "CCC": "Auto", "DDD": "Tech", "EEE": None}

prices = st.one_of(
    st.none(),
    st.sampled_from([0.0, -1.0]),
    st.floats(min_value=0.5, max_value=500, allow_nan=False).map(lambda x: round(x, 2)),
)
rows = st.lists(
    st.tuples(st.sampled_from(SYMBOLS), st.integers(min_value=0, max_value=60), prices),
    min_size=5,
    max_size=120,
)


def staged(spark, data):
    base = dt.date(2024, 1, 1)
    tuples = [(s, base + dt.timedelta(days=d), c, 1, c, c, c) for s, d, c in data]
    return spark.createDataFrame(tuples, schemas.STAGED_PRICES)


def dim(spark):
    return spark.createDataFrame(
        [(s, f"{s} Corp.", sector, "Any") for s, sector in SECTORS.items()], schemas.METADATA_CSV
    )


def rounded(rows_):
    def norm(v):
        return round(v, 9) if isinstance(v, float) else v

    return sorted((tuple(norm(v) for v in r) for r in rows_), key=repr)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, seed=st.integers(min_value=0, max_value=1000))
def test_order_and_partitioning_do_not_matter(spark, data, seed):
    a = staged(spark, data)
    b = staged(spark, list(reversed(data))).repartition(7).orderBy(F.rand(seed))
    fa = metrics.price_facts(metrics.price_metrics(a), dim(spark))
    fb = metrics.price_facts(metrics.price_metrics(b), dim(spark))
    assert rounded(fa.collect()) == rounded(fb.collect())
    ca = peers.cumulative_alpha(peers.stock_vs_sector(fa))
    cb = peers.cumulative_alpha(peers.stock_vs_sector(fb))
    assert rounded(ca.collect()) == rounded(cb.collect())


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, later=rows)
def test_appending_later_days_keeps_earlier_rows(spark, data, later):
    shifted = [(s, d + 61, c) for s, d, c in later]
    before = metrics.price_metrics(staged(spark, data)).collect()
    after = metrics.price_metrics(staged(spark, data + shifted)).where(
        F.col("trading_date") <= dt.date(2024, 3, 1)
    )
    assert rounded(before) == rounded(after.collect())


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows)
def test_excess_returns_sum_to_zero(spark, data):
    facts = metrics.price_facts(metrics.price_metrics(staged(spark, data)), dim(spark))
    balance = peers.sector_alpha_balance(peers.stock_vs_sector(facts)).collect()
    # Generated closes go from 0.5 to 500, so single returns reach about 1000;
    # the rounding allowance scales with that magnitude.
    for row in balance:
        if row["excess_sum"] is not None:
            assert math.isclose(row["excess_sum"], 0.0, abs_tol=1e-12 * max(1, row["members"]) * 1e3)
    assert all(r["sector"] is not None for r in balance)
