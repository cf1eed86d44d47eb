"""Column expressions: returns, trend flags, labels and moving windows.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def symbol_date_window(
    partition: str = "symbol", order: str = "trading_date"
) -> WindowSpec:
    """Rows of one symbol in date order; NULL dates sort first."""
    return Window.partitionBy(partition).orderBy(F.asc_nulls_first(order))


# Rows of one symbol and date are ordered by their values, so that results
# over repeated dates with differing values are reproducible.
PRICE_ROW_ORDER = ("trading_date", "close_price", "open", "high", "low", "volume")


def price_row_order(descending: bool = False) -> list[Column]:
    """Date order with the row's values as tie-breakers (NULLs smallest)."""
    if descending:
        return [F.desc_nulls_last(c) for c in PRICE_ROW_ORDER]
    return [F.asc_nulls_first(c) for c in PRICE_ROW_ORDER]


def price_window(descending: bool = False) -> WindowSpec:
    """Rows of one symbol in date order, ties broken by the row's values."""
    return Window.partitionBy("symbol").orderBy(*price_row_order(descending))


def nan_to_null(c: ColumnOrName) -> Column:
    """NaN means "no value" in a download, so it is stored as NULL."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def simple_return(close: ColumnOrName, previous: ColumnOrName) -> Column:
    """(close - previous) / previous; NULL when previous is NULL or 0."""
    c, p = _col(close), _col(previous)
    return F.try_divide(c - p, p)


def excess_return(own: ColumnOrName, peer: ColumnOrName) -> Column:
    """Own return minus the peer-group average: a plain difference."""
    return _col(own) - _col(peer)


def is_above(price: ColumnOrName, average: ColumnOrName) -> Column:
    """Strictly greater; never NULL."""
    return F.coalesce(_col(price) > _col(average), F.lit(False))


def movement_direction(ret: ColumnOrName) -> Column:
    """'Up' for a positive return, 'Down' for a negative one, else 'Flat'."""
    r = _col(ret)
    return F.when(r > 0, F.lit("Up")).when(r < 0, F.lit("Down")).otherwise(F.lit("Flat"))


def month_start(date: ColumnOrName) -> Column:
    """First day of the month, as a date."""
    return F.trunc(_col(date), "month")


def composite_key(symbol: ColumnOrName, date: ColumnOrName) -> Column:
    """symbol-yyyy-mm-dd; NULL when either part is NULL."""
    return F.concat(_col(symbol), F.lit("-"), F.date_format(_col(date), "yyyy-MM-dd"))


def price_label(price: ColumnOrName) -> Column:
    """'$' and the price with thousands separators and two decimals."""
    return F.concat(F.lit("$"), F.format_number(_col(price), 2))


def percent_label(ret: ColumnOrName) -> Column:
    """The return times 100 with two decimals and no separators, then '%'."""
    return F.concat(
        F.regexp_replace(F.format_number(_col(ret) * F.lit(100.0), 2), ",", ""), F.lit("%")
    )


def previous_value(c: ColumnOrName, w: WindowSpec) -> Column:
    """Value on the preceding row of the window."""
    return F.lag(_col(c)).over(w)


def moving_average(c: ColumnOrName, w: WindowSpec, rows: int) -> Column:
    """Mean of the current and up to ``rows - 1`` preceding rows, no warm-up."""
    return F.avg(_col(c)).over(w.rowsBetween(-(rows - 1), Window.currentRow))


def rolling_stddev(c: ColumnOrName, w: WindowSpec, rows: int) -> Column:
    """Sample deviation over the current and up to ``rows - 1`` preceding rows."""
    return F.stddev_samp(_col(c)).over(w.rowsBetween(-(rows - 1), Window.currentRow))


def running_total(c: ColumnOrName, w: WindowSpec) -> Column:
    """Running sum on a RANGE frame: rows tied on the order key share one total,
    NULLs add nothing and the total stays NULL until the first value."""
    return F.sum(_col(c)).over(w.rangeBetween(Window.unboundedPreceding, Window.currentRow))


def utc_day(ts: ColumnOrName) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(micros_per_day)).cast("int"))
