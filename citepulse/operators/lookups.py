"""Provider lookups as joins against provider tables.

A provider table holds one answer per key: ``status``, ``body``, ``err`` and
``fetched_at`` (a bulk export or a response cache).  A lookup gives every
asking row one log row with three possible outcomes: a hit (``resp`` set), a
miss (``resp`` and ``err`` null) or a failure (``err`` set).  A row without a
key fails with a fixed message.  The lookup is a left equi-join: Spark
broadcasts the provider side when it is small at run time and otherwise uses
a sort-merge join whose skewed partitions adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citepulse.operators.logs import ATTENTION, EVENTS

OK_STATUS = 200

MISSING_KEY_ERROR = {"pmid": "missing pmid", "doi": "missing doi"}


def _outcome(key_missing: Column, missing_error: Column) -> tuple[Column, Column]:
    """``resp`` and ``err`` of a joined row (source columns prefixed ``_``)."""
    ok = F.coalesce(F.col("_status") == F.lit(OK_STATUS), F.lit(False))
    resp = F.when(ok, F.col("_body"))
    err = (
        F.when(key_missing, missing_error)
        .when(ok, F.lit(None).cast("string"))
        .otherwise(F.col("_err"))
    )
    return resp, err


def _answers(source: DataFrame, *keys: Column) -> DataFrame:
    return source.select(
        *keys,
        F.col("status").alias("_status"),
        F.col("body").alias("_body"),
        F.col("err").alias("_err"),
        F.col("fetched_at").alias("_fetched"),
    )


def lookup(rows: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Answer each row by exact, case-sensitive equality on ``key``.

    Adds ``resp``, ``err`` and ``ts`` (the answer's fetch time, null without a
    match).  Status 200 gives the body; any other matched answer gives its
    error text or nothing.
    """
    src = _answers(source, F.col(key).alias("_k"))
    joined = rows.join(src, rows[key] == src["_k"], "left")
    resp, err = _outcome(F.col(key).isNull(), F.lit(MISSING_KEY_ERROR.get(key, f"missing {key}")))
    return joined.select(
        *[F.col(c) for c in rows.columns],
        resp.alias("resp"),
        err.alias("err"),
        F.col("_fetched").alias("ts"),
    )


def provider_asks(rows: DataFrame) -> DataFrame:
    """Each row twice, with ``provider`` and ``key``: attention asks by pmid (as text), events by doi."""
    asks = F.inline(F.array(
        F.struct(F.lit(ATTENTION).alias("provider"), F.col("pmid").cast("string").alias("key")),
        F.struct(F.lit(EVENTS).alias("provider"), F.col("doi").alias("key")),
    ))
    return rows.select("*", asks)


def lookup_asks(asks: DataFrame, attention_source: DataFrame, events_source: DataFrame) -> DataFrame:
    """Answer provider asks (from ``provider_asks``) with both provider tables in one join.

    The tables are stacked into one keyed by (provider, key), so the rows are
    read and shuffled once for both providers.  The outcome rules are those of
    ``lookup``; a missing key fails with the provider's key in the message.
    """
    source = _answers(attention_source, F.lit(ATTENTION).alias("provider"),
                      F.col("pmid").cast("string").alias("key")).unionByName(
        _answers(events_source, F.lit(EVENTS).alias("provider"), F.col("doi").alias("key")))
    joined = asks.join(source, ["provider", "key"], "left")
    missing = F.when(F.col("provider") == F.lit(ATTENTION), F.lit(MISSING_KEY_ERROR["pmid"])).otherwise(
        F.lit(MISSING_KEY_ERROR["doi"]))
    resp, err = _outcome(F.col("key").isNull(), missing)
    return joined.select(
        *[F.col(c) for c in asks.columns],
        resp.alias("resp"),
        err.alias("err"),
        F.col("_fetched").alias("ts"),
    )


def answered_flag(rows: DataFrame, log: DataFrame, keys: list[str], flag: str) -> DataFrame:
    """``rows`` with ``flag`` true when the log has a row with the same ``keys``, else false.

    A left join with the log's distinct keys, so the row count is kept; null
    keys never match.
    """
    answered = log.select(*keys).distinct().withColumn(flag, F.lit(True))
    return rows.join(answered, keys, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
