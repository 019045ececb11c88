"""Plan shape: no cartesian products, no nested-loop joins, no Python in the jobs."""

import pytest
from citepulse.plans import articles, cohorts, metrics, reports


def test_scan_prunes_nested_columns(spark, sf0001):
    plan = articles.extract_journal(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "AbstractText" not in plan and "MeshHeading" not in plan


@pytest.mark.parametrize("job", [reports.top_articles_by_attention, reports.top_journals_by_attention],
                         ids=lambda j: j.__name__)
def test_top_k_is_limited_before_the_shuffle(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_first_answer_combines_before_the_shuffle(spark, sf0001):
    plan = metrics.first_response_per_key(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan


def test_hot_key_keeps_one_first_row(spark):
    # Made-up log: one key holds a third of the rows, spread over many partitions.
    import datetime as dt

    from citepulse.operators.logs import first_per_key

    rows = [(i, "r", "p", 7 if i % 3 == 0 else i, f"resp{i}", dt.datetime(2020, 1, 1)) for i in range(3000)]
    log = spark.createDataFrame(rows, "log_id long, run_id string, part string, pmid long, resp string, ts timestamp_ntz")
    first = first_per_key(log.repartition(16), ["run_id", "part", "pmid"], ["resp"])
    hot = first.where("pmid = 7").collect()
    assert [(r.log_id, r.resp) for r in hot] == [(0, "resp0")]
    assert first.count() == 2000


def test_metrics_first_answers_are_hash_aggregated(spark, sf0001):
    plan = metrics.article_metrics(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "partial_min_by" in plan and "SortAggregate" not in plan


def test_hot_key_keeps_one_first_row_of_counts(spark):
    # Made-up log of unpacked counts: one key holds a third of the rows (and row 7), with nulls among the values.
    from citepulse.operators.logs import first_per_key

    rows = [(i, "r", "p", 7 if i % 3 == 0 else i, None if i % 2 else i * 10) for i in range(3000)]
    log = spark.createDataFrame(rows, "log_id long, run_id string, part string, pmid long, count long")
    first = first_per_key(log.repartition(16), ["run_id", "part", "pmid"], ["count"], count_as="n")
    assert "SortAggregate" not in first._jdf.queryExecution().executedPlan().toString()
    assert [(r.log_id, r["count"], r.n) for r in first.where("pmid = 7").collect()] == [(0, 0, 1001)]
    # The first row's null value wins over later non-null ones.
    assert [(r.log_id, r["count"]) for r in first.where("pmid = 1").collect()] == [(1, None)]
    assert first.count() == 2000


def test_hot_and_null_article_keys_are_split_in_the_metrics_join(spark, sf001):
    from pyspark.sql import functions as F

    from citepulse.operators import metrics as M
    from citepulse.plans.metrics import mappings
    from citepulse.sources.tables import read_table

    small = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    before = {k: spark.conf.get(k, None) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        # Made-up article rows: a third share one key, a third have no pmid and no doi.
        n = 30000
        hot = F.col("id") % 3 == 0
        keyless = F.col("id") % 3 == 1
        articles = spark.range(n).select(
            F.col("id").alias("record_id"), F.lit("20251117_044521").alias("run_id"), F.lit("cardio1").alias("part"),
            F.when(hot, F.lit(29999917)).when(~keyless, F.col("id")).cast("long").alias("pmid"),
            F.when(~keyless, F.concat(F.lit("10.1/"), F.col("id").cast("string"))).alias("doi"),
            F.lit("2020").alias("pub_year"))
        rows = M.article_metrics(articles, read_table(spark, sf001, "attention_log"),
                                 read_table(spark, sf001, "events_log"), mappings(spark, sf001))
        assert len(rows.collect()) == n
        assert "skew=true" in rows._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_record_labels_read_no_author_lists(spark, sf0001):
    from citepulse.plans import articles, cohorts

    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        for job in (articles.classify_records, articles.valid_articles, articles.extract_ids, cohorts.tag_cohorts):
            plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
            assert "PMID:string" in plan and "AuthorList" not in plan, job
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_repeated_deliveries_shuffle_no_nested_records(spark, sf0001):
    plan = reports.dedup_citation_deliveries(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan and plan.count("FileScan") == 1
