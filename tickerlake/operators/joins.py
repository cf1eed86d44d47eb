"""Join helpers: broadcast only behind a checked size bound.

A broadcast hint skips the shuffle of the large side, but a broadcast side
that grows with the data would exhaust executor memory at scale. These
helpers count the candidate side
and broadcast only when it is within the bound; otherwise the join is left
to the planner (sort-merge join, with adaptive skew-join splitting).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.session import shared_work_dir

# Rows of a small relation (a dimension, a per-symbol control table) that may
# be broadcast: a few tens of megabytes at most for the narrow rows used here.
BROADCAST_MAX_ROWS = 500_000
# Rows of one task that groups or sorts them: some hundreds of megabytes.
TASK_ROWS = 500_000


def within_rows(df: DataFrame, max_rows: int | None = None) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (``BROADCAST_MAX_ROWS`` if not given)."""
    return df.count() <= (BROADCAST_MAX_ROWS if max_rows is None else max_rows)


def broadcast_if_within(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``df`` with a broadcast hint when its row count is within ``max_rows``."""
    return F.broadcast(df) if within_rows(df, max_rows) else df


def broadcast_if_bounded(
    df: DataFrame, row_bound: int | None, max_rows: int | None = None
) -> DataFrame:
    """Broadcast ``df`` when a proven upper bound on its rows is within
    ``max_rows``, without computing it first; with no bound, materialize it
    and check its actual size."""
    if row_bound is None:
        return materialize_small(df, max_rows)
    return F.broadcast(df) if row_bound <= (BROADCAST_MAX_ROWS if max_rows is None else max_rows) else df


def materialize_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Checkpoint a small derived table to the shared checkpoint folder and
    broadcast it when its size is within bound.

    The checkpoint computes the table once (so the size check does not
    recompute it), survives executor loss, and cuts its lineage.
    """
    shared_work_dir(df.sparkSession)
    stored = df.checkpoint(eager=True)
    return broadcast_if_within(stored, max_rows)


def dealt_by(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` partitioned by ``keys``, into more partitions the more ``rows``
    it has at most, so that the memory of a task doesn't grow with the input."""
    return df.repartition(max(1, math.ceil(rows / TASK_ROWS)), *keys)
