"""The approximate reports against exact answers computed by DuckDB, within their stated bounds."""

import collections

import pytest

from citepulse.plans import reports
from citepulse.plans.articles_sql import ARTICLE_ROWS
from citepulse.plans.cohorts_sql import COHORT_METRICS, _PARTS
from tests.oracle import duckdb_rows

EXACT_DISTINCT = ARTICLE_ROWS + ", " + _PARTS + """
SELECT p.cohort, count(DISTINCT a.pmid) AS n_pmids, count(*) AS n_rows
FROM articles a JOIN parts p ON a.part = p.part_name GROUP BY p.cohort
"""

TWEETERS = "SELECT cohort, twitter_am FROM (" + COHORT_METRICS + ") WHERE twitter_am IS NOT NULL"


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_distinct_pmids_within_five_percent(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    exact = {c: (n, rows) for c, n, rows in duckdb_rows(tables_dir, EXACT_DISTINCT)}
    got = {r.cohort: (r.n_pmids, r.n_rows) for r in reports.approx_distinct_articles_per_cohort(
        spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for cohort, (n, rows) in exact.items():
        assert got[cohort][1] == rows
        assert abs(got[cohort][0] - n) <= 0.05 * n


def _ranks(values, v):
    """The 1-based ranks that value ``v`` takes among the sorted ``values``."""
    below = sum(x < v for x in values)
    return range(below + 1, below + sum(x == v for x in values) + 1)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_quantiles_have_ranks_near_the_exact_ones(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    by_cohort = collections.defaultdict(list)
    for cohort, value in duckdb_rows(tables_dir, TWEETERS):
        by_cohort[cohort].append(value)
    got = reports.approx_attention_quantiles(spark, tables_dir).collect()
    assert {r.cohort for r in got} == set(by_cohort)
    for r in got:
        values = by_cohort[r.cohort]
        n = len(values)
        assert r.n == n
        slack = max(0.01 * n, 1)
        for p, v in ((0.5, r.p50), (0.9, r.p90)):
            assert any(abs(rank - p * n) <= slack for rank in _ranks(values, v)), (r.cohort, p, v)
