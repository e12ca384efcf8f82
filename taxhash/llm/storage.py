"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from taxhash.session import scratch_path


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write the rows once and read them from there: later steps don't compute them again."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)
