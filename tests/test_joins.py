"""Joins of stored articles in which few keys hold most of the rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from citepulse.operators import logs, metrics
from citepulse.operators.joins import left_join_spread

N = 12000
CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def shuffled(spark):
    before = {k: spark.conf.get(k, None) for k in CONF}
    for k, v in CONF.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.fixture
def stored(shuffled, tmp_path):
    """Made-up articles and log: a third of the articles share a pmid, a third have none."""
    run, part = F.concat(F.lit("r"), F.col("id") % 2).alias("run_id"), F.lit("p").alias("part")
    pmid = F.when(F.col("id") % 3 == 0, F.lit(7)).when(F.col("id") % 3 == 1, F.col("id")).cast("long").alias("pmid")
    shuffled.range(N).select(
        F.col("id").alias("record_id"), run, part, pmid, F.concat(F.lit("d"), pmid).alias("doi"), F.lit("2020").alias("pub_year")
    ).repartition(8).write.parquet(str(tmp_path / "articles"))
    shuffled.range(N).select(
        F.col("id").alias("log_id"), run, part, (F.col("id") % 3000).alias("pmid"), F.concat(F.lit("d"), F.col("id") % 3000).alias("doi"),
        F.lit('{"score": 1}').alias("resp"), F.lit("None").alias("err"), F.current_timestamp().cast("timestamp_ntz").alias("ts")
    ).write.parquet(str(tmp_path / "log"))
    return tuple(shuffled.read.parquet(str(tmp_path / name)) for name in ("articles", "log"))


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_joined_first_rows_are_those_of_a_plain_join(stored):
    articles, log = stored
    joined = logs.join_first(articles, log, "pmid")
    first = logs.first_per_key(logs.with_null_markers(log), ["run_id", "part", "pmid"], ["resp", "err", "ts"])
    expected = articles.join(first, ["run_id", "part", "pmid"], "left")
    assert joined.columns == expected.columns
    assert Counter(map(tuple, joined.collect())) == Counter(map(tuple, expected.collect()))
    assert "skew=true" in plan(joined) and "skew=true" not in plan(expected)


def test_rows_without_a_key_spread_over_tasks(stored):
    articles, log = stored
    stored[0].sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = logs.join_first(articles, log, "pmid").select("pmid", "log_id", F.spark_partition_id().alias("task"))
        per_task = Counter(r.task for r in joined.collect() if r.pmid is None).values()
    finally:
        stored[0].sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(per_task) == N // 3 and len(per_task) == 16 and max(per_task) < N // 3 / 8


def test_metrics_of_stored_articles_split_hot_keys(stored):
    articles, log = stored
    rows = metrics.article_metrics(articles, log, log, metrics.FieldMappings.of({"points": "score"}, {}))
    found = rows.collect()
    assert Counter((r.record_id % 3 == 1 and r.record_id >= 3000 or r.pmid is None, r.points) for r in found) == Counter(
        (k % 3 == 1 and k >= 3000 or k % 3 == 2, None if k % 3 == 2 or k % 3 == 1 and k >= 3000 or k % 3 == 0 and k % 2 == 0 else 1) for k in range(N))
    assert plan(rows).count("skew=true") >= 2


def test_clashing_and_missing_rows(spark):
    rows = spark.createDataFrame([(1, "a", None), (1, "a", None), (2, None, 3), (3, "b", 3)], "id long, key string, other long")
    answers = spark.createDataFrame([("a", 5)], "key string, value long")
    found = left_join_spread(rows, answers, ["key"])
    assert Counter(map(tuple, found.select("id", "key", "value").collect())) == Counter([(1, "a", 5), (1, "a", 5), (2, None, None), (3, "b", None)])
    assert left_join_spread(rows.limit(0), answers, ["key"]).count() == 0 and left_join_spread(rows, answers.limit(0), ["key"]).count() == 4
