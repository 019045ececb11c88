"""Record the outcome of a caller-supplied lookup once per distinct key.

This is the one step that runs user Python on executors: ``fetch`` may call a
remote service, so it runs over Arrow batches in ``mapInPandas`` with
concurrency bounded by the number of partitions.

The keys are asked in portions, and the answers of each are committed to the
log before the next begins.  The log is the ledger: a rerun after a stop asks
only for the keys that it lacks.  A task that is retried after an executor
loss calls ``fetch`` again for its own keys; the log still holds each key once.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citepulse.config import new_work_dir
from citepulse.sinks.files import read_parquet_or_none

PORTIONS = 16


def unanswered(rows: DataFrame, key: str, log: DataFrame | None) -> DataFrame:
    """The distinct non-null keys of ``rows`` that ``log`` doesn't hold."""
    keys = rows.select(F.col(key).alias("key")).where(F.col("key").isNotNull()).distinct()
    return keys if log is None else keys.join(log.select("key"), "key", "left_anti")


def enrich_with(
    rows: DataFrame,
    key: str,
    fetch: Callable[[Any], Any],
    out_path: str,
    clock: Callable[[], dt.datetime] | None = None,
    partitions: int | None = None,
    portions: int = PORTIONS,
) -> DataFrame:
    """Log ``fetch(key)`` for every distinct non-null key of ``rows`` that the log at ``out_path`` lacks.

    Output columns: ``key`` (the key's type), ``resp`` (the JSON text of the
    result, null when ``fetch`` returns None), ``err`` (the exception text of a
    failed call) and ``ts`` (the time just before the call, from ``clock``
    when given).  A failure is recorded and does not stop the job.  ``fetch``
    and ``clock`` are shipped to the executors by value, so they may be
    closures.  A stop loses at most the answers of one of the ``portions``.
    """
    spark = rows.sparkSession
    schema = T.StructType([
        T.StructField("key", rows.schema[key].dataType),
        T.StructField("resp", T.StringType()),
        T.StructField("err", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
    ])

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for k in pdf["key"].tolist():
                started = clock() if clock is not None else dt.datetime.now()
                try:
                    result = fetch(k)
                    resp = None if result is None else json.dumps(result, ensure_ascii=False)
                    err = None
                except Exception as exc:
                    resp, err = None, f"{type(exc).__name__}: {exc}"
                out.append((k, resp, err, started))
            yield pd.DataFrame(out, columns=["key", "resp", "err", "ts"])

    # The open keys are found once and stored by portion.
    open_keys = new_work_dir(spark, "open-keys")
    portion = F.pmod(F.xxhash64("key"), F.lit(portions)).cast("int").alias("portion")
    unanswered(rows, key, read_parquet_or_none(spark, out_path)).select("key", portion).write.partitionBy("portion").parquet(open_keys)
    stored = spark.read.schema(T.StructType([schema["key"], T.StructField("portion", T.IntegerType())])).parquet(open_keys)
    for number in sorted(r["portion"] for r in stored.select("portion").distinct().collect()):
        keys = stored.where(F.col("portion") == number).select("key")
        if partitions:
            keys = keys.repartition(partitions, "key")
        keys.mapInPandas(call, schema).write.mode("append").parquet(out_path)
    # Without any key, an empty log is still a log.
    if read_parquet_or_none(spark, out_path) is None:
        spark.createDataFrame([], schema).write.mode("append").parquet(out_path)
    return spark.read.schema(schema).parquet(out_path)
