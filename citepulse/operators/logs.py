"""Provider response logs: one row per request, in request order (``log_id``).

Logs spell a missing answer as the text ``null`` and a missing error as the
text ``None``.  "First" always means smallest ``log_id``, which is unique within
a log (it is the request order).  First rows are found with an aggregate rather
than a window: the aggregate combines map-side, so a hot key that holds a large
share of the log is reduced inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citepulse.functions.aggregates import values_of_min
from citepulse.functions.runs import run_time
from citepulse.operators.joins import left_join_spread

NULL_RESP = "null"
NULL_ERR = "None"

ATTENTION = "attention"
EVENTS = "events"

# Which article key each provider answers.
PROVIDER_KEY = {ATTENTION: "pmid", EVENTS: "doi"}

OUTCOME_HIT = "hit"
OUTCOME_MISS = "miss"
OUTCOME_FAILURE = "failure"


def with_null_markers(log: DataFrame) -> DataFrame:
    """Read the text markers ``null`` (resp) and ``None`` (err) as real nulls."""
    return log.withColumn(
        "resp", F.when(F.col("resp") != F.lit(NULL_RESP), F.col("resp"))
    ).withColumn("err", F.when(F.col("err") != F.lit(NULL_ERR), F.col("err")))


def outcome() -> Column:
    """hit (an answer), failure (no answer but an error) or miss (neither)."""
    return (
        F.when(F.col("resp").isNotNull(), F.lit(OUTCOME_HIT))
        .when(F.col("err").isNotNull(), F.lit(OUTCOME_FAILURE))
        .otherwise(F.lit(OUTCOME_MISS))
    )


def first_per_key(log: DataFrame, keys: list[str], values: list[str], count_as: str | None = None) -> DataFrame:
    """The first row (smallest log_id) per key, whatever its content; null keys dropped.

    ``values`` are carried from the winning row.  ``count_as`` names an optional
    column with the number of rows of each key.  Unpacked counts and times are
    hash-aggregated; rows that carry text use a sort-based aggregate.
    """
    not_null = None
    for k in keys:
        cond = F.col(k).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    counted = {count_as: F.count(F.lit(1))} if count_as else {}
    return values_of_min(log.where(not_null), keys, "log_id", values, counted)


def provider_logs(attention_log: DataFrame, events_log: DataFrame) -> DataFrame:
    """Both logs in one table with a ``provider`` column and their key as text."""
    att = attention_log.select(
        F.lit(ATTENTION).alias("provider"), "*", F.col("pmid").cast("string").alias("key"))
    ev = events_log.select(F.lit(EVENTS).alias("provider"), "*", F.col("doi").alias("key"))
    return att.unionByName(ev)


def first_response_per_key(attention_log: DataFrame, events_log: DataFrame) -> DataFrame:
    """Per provider, run, part and key: the first logged row and the number of rows."""
    logs = with_null_markers(provider_logs(attention_log, events_log))
    return first_per_key(
        logs, ["provider", "run_id", "part", "key"], ["resp", "err", "ts"], count_as="n_rows"
    ).select("provider", "run_id", "part", "key", "log_id", "resp", "err", "ts", "n_rows")


def join_first(articles: DataFrame, log: DataFrame, key: str) -> DataFrame:
    """Attach the first log row of the same run, part and key to every article row.

    The join is a left equi-join, so null keys never match and unmatched
    articles stay.  The first row is chosen before its content is looked at.
    Hot and missing keys are spread over tasks.
    """
    first = first_per_key(with_null_markers(log), ["run_id", "part", key], ["resp", "err", "ts"])
    return left_join_spread(articles, first, ["run_id", "part", key])


def outcome_counts(attention_log: DataFrame, events_log: DataFrame) -> DataFrame:
    """Hits, misses and failures per provider, run and part, with distinct keys."""
    logs = with_null_markers(provider_logs(attention_log, events_log))
    return (
        logs.withColumn("outcome", outcome())
        .groupBy("provider", "run_id", "part", "outcome")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("key").alias("n_keys"))
    )


def late_rows(attention_log: DataFrame, events_log: DataFrame, hours: float = 24.0) -> DataFrame:
    """Log rows stamped more than ``hours`` after their run started."""
    logs = provider_logs(attention_log, events_log)
    start = run_time(F.col("run_id"))
    lag = F.timestamp_diff("MICROSECOND", start, F.col("ts")) / F.lit(3.6e9)
    return (
        logs.select("provider", "log_id", "run_id", "ts", lag.alias("lag_hours"))
        .where(F.col("lag_hours").isNotNull() & (F.col("lag_hours") > F.lit(hours)))
    )
