import datetime as dt

import pytest
from pyspark.sql import functions as F
from citepulse.operators import metrics as M
from tests import golden

LOG_SCHEMA = "log_id long, pmid long, doi string, resp string, err string, ts string"


def _log(spark, rows):
    return spark.createDataFrame(rows, LOG_SCHEMA).select(
        "log_id", F.lit("run").alias("run_id"), F.lit("p").alias("part"), "pmid", "doi", "resp", "err",
        F.col("ts").cast("timestamp_ntz").alias("ts"))


def _ts(s):
    return None if s is None else dt.datetime.fromisoformat(s)


@pytest.fixture(scope="module")
def mappings():
    return M.FieldMappings.of(golden.ATTENTION_MAPPING, golden.EVENTS_MAPPING)


def test_layout_sorts_aliases_by_code_point(mappings):
    names = [c for _, c, _ in M.metrics_layout(mappings)]
    assert names[6:] == ["facebook_am", "reddit_am", "twitter_am", "wiki_am",
                         "reddit-links_ced", "reddit_ced", "twitter_ced", "wiki_ced"]


def test_clashing_aliases_are_rejected():
    with pytest.raises(ValueError):
        M.FieldMappings.of({"Wiki": "a"}, {"wiki": "b"})


def test_integer_values_follow_json_types(spark, mappings):
    # Made-up answers: integers, digit strings, floats, booleans and broken JSON.
    rows = [
        (1, 1, None, '{"altmetric_id": 5, "cited_by_tweeters_count": "3.0", "cited_by_fbwalls_count": 7.0}', "None", "2020-01-01 00:00:00"),
        (2, 2, None, '{"altmetric_id": "12", "cited_by_tweeters_count": true, "cited_by_tweeters_count": 4}', "None", "2020-01-01 00:00:00"),
        (3, 3, None, '{"altmetric_id": 5, "cited_by_tw', "None", "2020-01-01 00:00:00"),
        (4, 4, None, "null", "None", "2020-01-01 00:00:00"),
    ]
    from citepulse.operators.logs import with_null_markers

    got = {r.log_id: r for r in M.attention_fields(with_null_markers(_log(spark, rows)), mappings).collect()}
    assert (got[1].altmetric_id, got[1].twitter_am, got[1].facebook_am) == (5, 3, None)
    assert (got[2].altmetric_id, got[2].twitter_am) == (12, 4)
    assert got[3].altmetric_id is None and got[3].altmetric_queried is not None
    assert got[4].altmetric_queried is None


def test_first_row_wins_even_when_empty(spark):
    from citepulse.operators.logs import first_per_key, with_null_markers

    first = first_per_key(with_null_markers(_log(spark, golden.ATTENTION_LOG)), ["pmid"], ["resp", "err"])
    row = first.where("pmid = 102").first()
    assert row.log_id == 2 and row.resp is None and row.err == "timed out"


def test_first_row_is_independent_of_partitioning(spark):
    from citepulse.operators.logs import first_per_key

    log = _log(spark, golden.ATTENTION_LOG + golden.EVENTS_LOG[:0])
    a = first_per_key(log, ["pmid"], ["resp"]).collect()
    b = first_per_key(log.repartition(3), ["pmid"], ["resp"]).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
