"""Run DuckDB SQL over the stored tables and compare its rows with a Spark result."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import glob
import os

import duckdb


def _norm(v):
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _maps_from_duckdb(v):
    # DuckDB returns MAP values as {'key': [...], 'value': [...]} in some versions.
    if isinstance(v, dict) and set(v) == {"key", "value"} and isinstance(v["key"], list):
        return dict(zip(v["key"], v["value"]))
    return v


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(_norm(_maps_from_duckdb(x)) for x in row) for row in con.execute(sql).fetchall()]


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x.asDict(recursive=True) if hasattr(x, "asDict") else x) for x in row)
            for row in df.collect()]


def compare(spark_df, tables_dir: str, sql: str) -> tuple[int, int, list, list]:
    """Rows only in Spark and only in DuckDB (as multisets), with a few examples of each."""
    a = collections.Counter(spark_rows(spark_df))
    b = collections.Counter(duckdb_rows(tables_dir, sql))
    only_a = a - b
    only_b = b - a
    return sum(only_a.values()), sum(only_b.values()), list(only_a)[:3], list(only_b)[:3]
