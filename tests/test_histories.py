"""Histories and returns on small tables. All prices and names are made up."""

import datetime as dt
import itertools
import random
import re

import numpy as np
import pytest

from compare import duckdb_rows
from tickerlake.operators import adjustment, alpha_reports, gaps, joins, loads, similar_names
from tickerlake.operators.dated_listings import with_listing_in_force
from tickerlake.plans import history_sql, queries

MONDAY = dt.date(2025, 6, 2)


def day(n):
    return MONDAY + dt.timedelta(days=n)


def tasks_by_rows(df, capsys):
    """The numbers of partitions that a query asks for itself."""
    df.explain()
    return [int(n) for n in re.findall(r", (\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out)]


def test_listing_in_force_against_a_nested_loop(spark):
    rng = random.Random(1)
    edits = [("AAA1A", dt.datetime(2025, 6, 5, hour), f"Name {hour}") for hour in (3, 9, 6)]  # three on one day
    edits += [("AAA1A", dt.datetime(2025, 6, 9, 23, 59), None), ("BBB2B", dt.datetime(2025, 6, 20), "Late"), (None, dt.datetime(2025, 6, 1), "X")]
    edits += [("DDD4D", dt.datetime(2025, 6, 1) + dt.timedelta(minutes=i * 97), f"D {i}") for i in range(400)]
    prices = [(s, day(rng.randrange(25)), float(i)) for i, s in enumerate(["AAA1A", "BBB2B", "CCC3C", "DDD4D", None] * 30)]
    listings = spark.createDataFrame(
        [(s, at.replace(tzinfo=dt.timezone.utc), name, "Energy", None) for s, at, name in edits],
        "symbol string, updated_at timestamp, company_name string, sector string, industry string",
    )
    expected = []
    for symbol, date, close in prices:
        own = sorted((e for e in edits if e[0] == symbol and symbol is not None), key=lambda e: e[1])
        so_far = [e for e in own if e[1].date() <= date]
        chosen = so_far[-1] if so_far else own[0] if own else (None, None, None)
        expected.append((symbol, date, close, chosen[2], "Energy" if own else None, None))
    table = spark.createDataFrame(prices, "symbol string, trading_date date, close_price double")
    found = [tuple(r) for r in with_listing_in_force(table, listings).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert with_listing_in_force(table, listings.limit(0)).where("sector IS NULL").count() == len(prices)


def test_adjusted_closes_by_hand(spark):
    nan = float("nan")
    rows = [  # load, day, close, adj_close, dividend, split
        (1, 0, 100.0, 44.1, 0.0, 0.0),
        (1, 1, 100.0, 44.1, None, None),
        (1, 1, 101.0, 44.1, 0.0, 0.0),  # repeated day: the lesser close counts
        (1, 2, nan, None, 10.0, 0.0),  # a dividend of a tenth on a day without a close
        (1, 3, 49.0, 48.02, 0.0, 2.0),  # two for one: halves what is before it
        (1, 4, 50.0, 50.0, 1.0, 0.0),
        (2, 0, 10.0, None, 1.0, 0.0),  # already adjusted
        (3, 0, 10.0, 10.0, None, None),  # no dividends known
    ]
    feed = spark.createDataFrame(
        [(load, "AAA1A", day(d), *rest) for load, d, *rest in rows],
        "load_id long, symbol string, date date, close double, adj_close double, dividends double, stock_splits double",
    )
    found = {r.date: r for r in adjustment.rebuilt_adjusted_prices(feed).collect()}
    last = 1 - 1 / 49
    expected = {day(0): 100 * 0.9 / 2 * last, day(1): 100 * 0.9 / 2 * last, day(3): 49 * last, day(4): 50.0}
    assert {d: r.adjusted_close for d, r in found.items()} == pytest.approx(expected)
    assert {d: r.differs for d, r in found.items()} == {day(0): True, day(1): True, day(3): True, day(4): False}


def test_longer_feeds_are_rebuilt_in_more_tasks_not_larger_ones(spark, monkeypatch, capsys):
    monkeypatch.setattr(joins, "TASK_ROWS", 10)
    feed = spark.range(95).selectExpr(
        "id % 9 load_id", "'AAA1A' symbol", "date_add(DATE'2025-06-02', int(id)) date", "10D close", "10D adj_close", "0D dividends", "0D stock_splits"
    )
    rebuilt = adjustment.rebuilt_adjusted_prices(feed)
    assert tasks_by_rows(rebuilt, capsys) == [10]
    assert rebuilt.where("adjusted_close = 10 AND NOT differs").count() == 95


def test_gaps_at_the_start_the_end_and_over_a_weekend(spark):
    present = {
        "ALL1A": range(5),  # Monday to Friday, then
        "ALL2A": [7, 8, 9],  # Monday to Wednesday: together they make the calendar
        "GAP1A": [1, 3, 9],  # starts on Tuesday; lacks Wednesday, then Friday to Tuesday
        "END1A": [0, 1],
        "SAT1A": [5, 8],  # starts on a Saturday, so Monday is missing
    }
    rows = [(s, day(d)) for s, days in present.items() for d in days] * 2
    found = gaps.missing_trading_days(spark.createDataFrame(rows, "symbol string, date date"))
    assert sorted(map(tuple, found.collect())) == [
        ("ALL1A", day(7), day(9), 3, True),
        ("END1A", day(2), day(9), 6, True),
        ("GAP1A", day(2), day(2), 1, False),
        ("GAP1A", day(4), day(8), 3, False),
        ("SAT1A", day(7), day(7), 1, False),
        ("SAT1A", day(9), day(9), 1, True),
    ]
    assert gaps.missing_trading_days(spark.createDataFrame([], "symbol string, date date")).count() == 0


def test_longer_feeds_are_compared_in_more_tasks_not_larger_ones(spark, monkeypatch, capsys):
    monkeypatch.setattr(joins, "TASK_ROWS", 10)
    feed = spark.range(60).selectExpr(
        "id % 3 load_id", "'AAA1A' symbol", "date_add(DATE'2025-06-02', int(id / 3)) date", "1D + id % 3 close", "double(NULL) adj_close",
        "timestamp_seconds(id % 3) fetched_at",
    )
    found = loads.restated_history(feed)
    assert sorted(tasks_by_rows(found, capsys)) == [6, 12]
    assert sorted(tuple(r)[1:] for r in found.collect()) == [(1, 0, 0, 0, 20, 0), (2, 1, 0, 0, 20, 0)]


def test_quantiles_keep_their_rank_error(spark, data_root):
    folder = f"{data_root}/sf0.01"
    values = {}
    for sector, date, daily_return in duckdb_rows(folder, history_sql.CLEAN_RETURNS_SQL)[1]:
        for period, start in (("month", date.replace(day=1)), ("year", date.replace(month=1, day=1))):
            values.setdefault((period, start, sector), []).append(daily_return)
    found = queries.sector_return_quantiles(spark, folder).collect()
    assert {(r.period, r.period_start, r.sector): r.returns for r in found} == {k: len(v) for k, v in values.items()}
    for r in found:
        own = np.array(values[r.period, r.period_start, r.sector])
        for p, value in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert (own < value).mean() <= p + 0.01 and (own <= value).mean() >= p - 0.01


def test_worst_falls_equal_those_of_all_pairs_of_days(spark):
    rng = random.Random(5)
    totals = {"ONE1A": [0.5], "UP1A": [0.1, 0.2, 0.2], "TIE1A": [1.0, 0.5, 1.0, 0.5, 1.0 - 5e-10]}
    totals |= {f"R{i}": [rng.randint(0, 6) / 10 for _ in range(25)] for i in range(20)}
    expected = {}
    for symbol, own in totals.items():
        falls = [(own[a] - own[b], b, a) for a, b in itertools.combinations(range(len(own)), 2)]
        worst = max(falls, default=(0,))[0]
        if worst < 1e-9:
            expected[symbol] = 0, None, None, None
            continue
        trough, peak = min((b, a) for fall, b, a in falls if fall > worst - 1e-9)
        good = next((day(i) for i in range(trough + 1, len(own)) if own[i] >= own[peak] - 1e-9), None)
        expected[symbol] = pytest.approx(worst), day(peak), day(trough), good
    rows = [(s, day(d), t) for s, own in totals.items() for d, t in enumerate(own)] * 2 + [("NONE1A", day(0), None)]
    table = spark.createDataFrame(rows, "symbol string, trading_date date, cumulative_alpha double")
    assert {r[0]: tuple(r[1:]) for r in alpha_reports.worst_falls(table).collect()} == expected


def test_held_stocks_are_chosen_by_the_month_before(spark):
    months = [dt.date(2025, m, 10) for m in (1, 2, 3, 5)]
    rows = [  # symbol, excess and own return by month
        ("WIN1A", [0.1, -0.1, 0.1, 0.1], [0.2, 0.3, 0.1, 0.1]),
        ("LOSE1A", [-0.1, 0.1, -0.1, 0.1], [0.0, 0.1, 0.5, 0.2]),
        ("SAME1A", [1e-12, None, 0.1, 0.1], [0.1, 0.2, None, 0.3]),
    ]
    table = spark.createDataFrame(
        [(s, m, x, r) for s, excess, own in rows for m, x, r in zip(months, excess, own)],
        "symbol string, trading_date date, excess_return_vs_sector double, stock_return double",
    )
    found = sorted(tuple(r) for r in alpha_reports.alpha_backtest(table).collect())
    # In February only the January winner is held; May has no April before it.
    assert found == [
        (dt.date(2025, 2, 1), 3, 1, pytest.approx(0.3), pytest.approx(0.2), pytest.approx(0.1)),
        (dt.date(2025, 3, 1), 2, 1, pytest.approx(0.5), pytest.approx(0.3), pytest.approx(0.3)),
    ]


def test_similar_names_equal_those_of_all_pairs(spark):
    rng = random.Random(6)
    names = ["".join(rng.choices("abé ", [5, 4, 2, 1], k=rng.randint(0, 9))) for _ in range(120)]
    names += ["Acme Holdings", " ACME  holdings ", "Acme Holding", "Acme Hldgs", "Ltd", "Ltd"]
    rows = [(f"S{i % 100:03}", name) for i, name in enumerate(names)] + [(None, "Ltd"), ("S001", None)]

    def parts(name):
        name = " ".join(name.lower().split())
        return {name[i : i + 3] for i in range(len(name) - 2)} or {name}

    expected = {}
    for (a, x), (b, y) in itertools.product(rows[:-2], repeat=2):
        similarity = len(parts(x) & parts(y)) / len(parts(x) | parts(y))
        if a < b and similarity >= 0.5:
            expected[a, b] = max(similarity, expected.get((a, b), 0))
    found = similar_names.similar_names(spark.createDataFrame(rows * 2, "symbol string, company_name string")).collect()
    assert {(r.symbol_a, r.symbol_b): pytest.approx(r.similarity) for r in found} == expected
    assert len(found) == len(expected) > 20


def test_a_part_of_many_names_is_dealt_out(spark, monkeypatch, capsys):
    monkeypatch.setattr(similar_names, "CROWD", 2)
    monkeypatch.setattr(similar_names, "TASK_NAMES", 2)
    rows = [(f"S{i:02}", f"Holding {chr(97 + i)}") for i in range(26)]  # every two share 6 of 8 or more parts
    found = similar_names.similar_names(spark.createDataFrame(rows, "symbol string, company_name string"))
    assert 14 in tasks_by_rows(found, capsys)
    assert {(r.symbol_a, r.symbol_b) for r in found.collect()} == set(itertools.combinations([s for s, _ in rows], 2))
