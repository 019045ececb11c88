import datetime as dt

import pytest


def test_normalize_needs_no_shuffle_or_python(spark, sf0001):
    from citepulse.plans import articles as plans

    plan = plans.normalize_articles(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_normalize_keeps_row_count(spark, sf001):
    from citepulse.plans import articles as plans
    from citepulse.sources.tables import read_table

    assert plans.normalize_articles(spark, sf001).count() == read_table(spark, sf001, "citation_records").count()


def test_timestamps_are_naive(spark, sf0001):
    from citepulse.sources.tables import read_table

    assert dict(read_table(spark, sf0001, "attention_log").dtypes)["ts"] == "timestamp_ntz"
    assert isinstance(dt.datetime(2020, 1, 1), dt.datetime)
