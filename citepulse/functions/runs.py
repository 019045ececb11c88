"""Collection runs are named by their start time, as text ``yyyyMMdd_HHmmss``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN_ID_FORMAT = "yyyyMMdd_HHmmss"


def run_time(run_id: Column) -> Column:
    """Start time of a run as a naive timestamp; null when the id does not parse."""
    fmt = F.lit(RUN_ID_FORMAT)
    return F.when(
        F.try_to_timestamp(run_id, fmt).isNotNull(), F.to_timestamp_ntz(run_id, fmt)
    )


def newest_run_ids(df: DataFrame, n: int = 1, column: str = "run_id") -> list[str]:
    """The ``n`` newest run ids of a table, newest first.

    Only the distinct run ids travel to the driver (a handful per table).  Run
    ids that do not parse are ignored; a table without any parseable run id is
    an error.
    """
    # One global aggregate: each task reduces its rows to a set of run ids, so
    # only the distinct ids (one per collection run) reach the driver.
    rid = F.col(column)
    found = df.agg(F.collect_set(F.when(run_time(rid).isNotNull(), rid)).alias("runs")).first().runs
    if not found:
        raise ValueError(f"no {column} parses as {RUN_ID_FORMAT}")
    # Valid ids have a fixed-width digit layout, so text order is time order.
    return sorted(found, reverse=True)[:n]


def newest_run_id(df: DataFrame, column: str = "run_id") -> str:
    """The newest run id of a table: one fixed-size global aggregate (a max)."""
    rid = F.col(column)
    found = df.agg(F.max(F.when(run_time(rid).isNotNull(), rid)).alias("run")).first().run
    if found is None:
        raise ValueError(f"no {column} parses as {RUN_ID_FORMAT}")
    return found
