"""Physical plan shape: shuffles, broadcasts, pushdown, top-k and no Python UDFs."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from tickerlake import schemas
from tickerlake.operators import quality
from tickerlake.plans import queries


def plan_text(df, capsys, mode: str = "simple") -> str:
    capsys.readouterr()
    df.explain(mode)
    return capsys.readouterr().out


def window_shuffles(text: str) -> int:
    """Exchanges by symbol that feed a sort by symbol (a window's input)."""
    lines = text.splitlines()
    return sum(
        1
        for above, line in zip(lines, lines[1:])
        if "Exchange hashpartitioning(symbol" in line and re.search(r"Sort \[symbol#\d+ ASC NULLS FIRST, trading_date", above)
    )


def scan_sections(formatted: str) -> list[str]:
    """The blocks of a formatted plan that describe Parquet scans."""
    blocks = re.split(r"\n(?=\(\d+\) )", formatted)
    return [block for block in blocks if re.match(r"\(\d+\) Scan parquet", block)]


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


def test_metrics_use_one_shuffle_and_one_sort(spark, tables, capsys):
    text = plan_text(queries.price_metrics(spark, tables), capsys)
    # The running sums and their lags share one exchange and one sort.
    assert len(re.findall(r"\bWindow \[", text)) == 2
    assert window_shuffles(text) == 1
    assert len(re.findall(r"Sort \[symbol#\d+ ASC NULLS FIRST, trading_date", text)) == 1


def test_averages_aggregate_no_sliding_frame(spark, tables, capsys):
    text = plan_text(queries.price_metrics(spark, tables), capsys)
    # The 30 rows of the deviation; a lag's frame is a single row.
    assert set(re.findall(r"RowFrame, (-\d+), currentrow", text)) == {"-29"}


def test_quality_report_reads_prices_once(spark, scratch, capsys):
    # Prices and names are made up for the test.
    prices = spark.createDataFrame([("AAA", dt.date(2024, 1, 2), 1.0, 1, 1.0, 1.0, 1.0)], schemas.STAGED_PRICES)
    prices.write.parquet(f"{scratch}/staged")
    dim = spark.createDataFrame([("AAA", "Aster", "Tech", "Chips")], schemas.METADATA_CSV)
    facts = prices.select("symbol", "trading_date")
    text = plan_text(quality.quality_report(spark.read.parquet(f"{scratch}/staged"), dim, facts), capsys)
    assert text.count("FileScan parquet") == 1


def test_symbol_filter_reaches_every_scan(spark, tables, capsys):
    text = plan_text(queries.price_vs_averages(spark, tables), capsys, "formatted")
    scans = [b for b in scan_sections(text) if "price_feed.parquet" in b or "listings.parquet" in b]
    assert len(scans) == 3
    assert all("EqualTo(symbol,HAQ3J)" in block for block in scans)


def test_feed_scan_reads_only_needed_columns_and_pushes_date_bounds(spark, tables, capsys):
    text = plan_text(queries.stage_prices(spark, tables), capsys)
    feed_scan = next(line for line in text.splitlines() if "price_feed.parquet" in line)
    assert "GreaterThanOrEqual(date," in feed_scan and "LessThan(date," in feed_scan
    assert "fetched_at" not in feed_scan.split("ReadSchema:")[1]


def test_dimension_and_peer_average_are_broadcast(spark, tables, capsys):
    text = plan_text(queries.stock_vs_sector(spark, tables), capsys)
    assert "BroadcastHashJoin [trading_date" in text
    facts_text = plan_text(queries.price_facts(spark, tables), capsys)
    assert re.search(r"BroadcastHashJoin \[symbol#\d+\], \[symbol#\d+\], LeftOuter", facts_text)


def test_monthly_summary_reuses_symbol_partitioning(spark, tables, capsys):
    text = plan_text(queries.monthly_summary(spark, tables), capsys)
    assert window_shuffles(text) == 1
    assert "Exchange hashpartitioning(month_start" not in text


def test_top_k_is_limited_before_the_shuffle(spark, tables, capsys):
    text = plan_text(queries.alpha_leaders(spark, tables), capsys)
    assert re.search(r"WindowGroupLimit .*Partial", text)


@pytest.mark.parametrize(
    "name",
    [
        "price_metrics",
        "price_facts",
        "cumulative_alpha",
        "monthly_summary",
        "quality_report",
        "late_landed_loads",
        "flatten_panel_download",
        "latest_snapshot",
        "metric_labels",
    ],
)
def test_no_python_udf(spark, tables, capsys, name):
    text = plan_text(getattr(queries, name)(spark, tables), capsys)
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_large_feeds_are_not_shuffled_by_symbol_to_select_loads(spark, tables, capsys, monkeypatch):
    """A hot symbol's rows would otherwise meet in one task."""
    from tickerlake.operators import joins

    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", 0)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        lines = plan_text(queries.ingest_price_feed(spark, tables), capsys).splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    below = [b for a, b in zip(lines, lines[1:]) if re.search(r"Exchange hashpartitioning\(symbol#\d+, \d+\)", a)]
    assert below and all("Aggregate(" in line for line in below)
