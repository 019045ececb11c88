"""Intermediate tables on shared storage, which cut lineage and survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from citepulse.config import new_work_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the session's checkpoint folder and return it as read from there."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
