"""Intermediate tables that are written once and read by several steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickerlake.session import new_run_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` as Parquet in a fresh folder below the shared work folder.

    This cuts the lineage: a lost executor costs a read, not a recomputation.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
