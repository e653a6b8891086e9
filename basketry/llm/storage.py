"""Intermediate tables in the cluster's shared folder, so that lost executors cost no recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from basketry.session import run_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder below the shared one and read it back."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
