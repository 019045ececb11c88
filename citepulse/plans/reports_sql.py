"""DuckDB SQL that states what the report jobs return, used to test them."""

from citepulse.plans.articles_sql import ARTICLE_ROWS
from citepulse.plans.cohorts_sql import COHORT_METRICS
from citepulse.plans.metrics_sql import METRIC_ROWS, NEWEST_RUN

_RUN_TIME = "try_strptime(run_id, '%Y%m%d_%H%M%S')"

# PMIDs per part added or removed between the two newest runs.
SNAPSHOT_CHANGES = ARTICLE_ROWS + f"""
, runs AS (
  SELECT run_id, row_number() OVER (ORDER BY {_RUN_TIME} DESC) AS k
  FROM (SELECT DISTINCT run_id FROM citation_records) WHERE {_RUN_TIME} IS NOT NULL
), pairs AS (
  SELECT DISTINCT a.part, a.pmid, r.k FROM articles a JOIN runs r USING (run_id)
  WHERE r.k <= 2 AND a.pmid IS NOT NULL
)
SELECT part, pmid, CASE WHEN bool_or(k = 1) THEN 'added' ELSE 'removed' END AS change
FROM pairs GROUP BY part, pmid HAVING bool_or(k = 1) <> bool_or(k = 2)
"""

_PER_RUN = f"""
, per_run AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY pmid, run_id ORDER BY record_id) AS rn_run
    FROM metric_rows WHERE pmid IS NOT NULL) WHERE rn_run = 1
)
"""

# Change of the wiki and twitter counts between each pmid's two latest responsive runs.
METRIC_CHANGES = METRIC_ROWS + _PER_RUN + f"""
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pmid ORDER BY {_RUN_TIME} DESC) AS k FROM per_run
  WHERE (altmetric_id IS NOT NULL OR reddit_links_ced IS NOT NULL OR reddit_ced IS NOT NULL
         OR twitter_ced IS NOT NULL OR wiki_ced IS NOT NULL) AND {_RUN_TIME} IS NOT NULL
)
SELECT a.pmid, a.run_id, b.run_id AS prev_run_id,
       a.twitter_am - b.twitter_am AS d_twitter_am, a.wiki_am - b.wiki_am AS d_wiki_am,
       a.twitter_ced - b.twitter_ced AS d_twitter_ced, a.wiki_ced - b.wiki_ced AS d_wiki_ced
FROM ranked a JOIN ranked b ON a.pmid = b.pmid AND a.k = 1 AND b.k = 2
"""

# Per pmid, the metrics row of its newest run (smallest record_id within the run).
CURRENT_METRICS = METRIC_ROWS + _PER_RUN + f"""
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pmid ORDER BY {_RUN_TIME} DESC) AS k FROM per_run
  WHERE {_RUN_TIME} IS NOT NULL
)
SELECT pmid, run_id, record_id, altmetric_id, twitter_am, wiki_am, twitter_ced, wiki_ced
FROM ranked WHERE k = 1
"""

_OBJECT = "(CASE WHEN json_valid(nullif(resp, 'null')) AND json_type(resp) = 'OBJECT' THEN resp END)"

# Top-level keys of the attention answers, with how many hold integers.
ATTENTION_KEYS = f"""
WITH j AS (SELECT {_OBJECT} AS j FROM attention_log),
k AS (SELECT j, unnest(list_distinct(json_keys(j))) AS field FROM j WHERE j IS NOT NULL),
v AS (
  SELECT field, json_type(j, '$."' || field || '"') AS t, json_extract_string(j, '$."' || field || '"') AS s FROM k
)
SELECT field, count(*) AS n_responses,
       count(*) FILTER (WHERE t IN ('BIGINT', 'UBIGINT')
                        OR (t = 'VARCHAR' AND regexp_full_match(s, '[0-9]+(\\.0)?'))) AS n_integer
FROM v GROUP BY field
"""

# Event sources carried by the events answers.
EVENT_SOURCES = f"""
WITH j AS (SELECT row_number() OVER () AS row_id, {_OBJECT} AS j FROM events_log),
a AS (SELECT row_id, CAST(json_extract(j, '$.altmetrics_sources[*]') AS JSON[]) AS srcs FROM j
      WHERE j IS NOT NULL AND json_type(j, '$.altmetrics_sources') = 'ARRAY'),
e AS (SELECT row_id, json_extract_string(unnest(srcs), '$.source_id') AS source_id FROM a)
SELECT source_id, count(DISTINCT row_id) AS n_responses, count(*) AS n_elements,
       source_id IN (SELECT field FROM field_mappings WHERE provider = 'events') AS mapped
FROM e WHERE source_id IS NOT NULL GROUP BY source_id
"""

# Per cohort of the newest run: answered articles, Wikipedia mentions, tweeters.
COHORT_ATTENTION = "WITH cm AS (" + COHORT_METRICS + """)
SELECT cohort, count(*) AS n_articles, count(altmetric_queried) AS n_attention,
       count(paperbuzz_queried) AS n_events,
       count(*) FILTER (WHERE coalesce(wiki_am, 0) > 0 OR coalesce(wiki_ced, 0) > 0) AS n_wikipedia,
       sum(twitter_am) AS tweeters
FROM cm GROUP BY cohort
"""

# Per run and provider: requests, answers and hours from the run start to the last request.
RUN_COLLECTION = """
WITH l AS (
  SELECT 'attention' AS provider, run_id, nullif(resp, 'null') AS resp, ts FROM attention_log
  UNION ALL SELECT 'events', run_id, nullif(resp, 'null'), ts FROM events_log
)
SELECT provider, run_id, count(*) AS n_requests, count(resp) AS n_answered,
       count(resp) / count(*) AS answered_share,
       (epoch_us(max(ts)) - epoch_us(try_strptime(run_id, '%Y%m%d_%H%M%S'))) / 3600000000.0 AS hours_to_last
FROM l GROUP BY provider, run_id
"""

# Newest-run article rows where both providers count a shared metric differently.
PROVIDER_DISAGREEMENTS = METRIC_ROWS + ", " + NEWEST_RUN + """
, pairs AS (
  SELECT record_id, pmid, doi, 'twitter' AS metric, twitter_am AS attention_count, twitter_ced AS events_count
  FROM metric_rows WHERE run_id = (SELECT run_id FROM newest) AND pmid IS NOT NULL
  UNION ALL
  SELECT record_id, pmid, doi, 'wikipedia', wiki_am, wiki_ced
  FROM metric_rows WHERE run_id = (SELECT run_id FROM newest) AND pmid IS NOT NULL
  UNION ALL
  SELECT record_id, pmid, doi, 'reddit', reddit_am, reddit_ced
  FROM metric_rows WHERE run_id = (SELECT run_id FROM newest) AND pmid IS NOT NULL
)
SELECT *, events_count - attention_count AS gap FROM pairs WHERE attention_count <> events_count
"""

# The ten journals per cohort of the newest run with the most tweeters.
TOP_JOURNALS = "WITH cm AS (" + COHORT_METRICS + "), j AS (" + ARTICLE_ROWS + """
SELECT record_id, journal FROM articles
), per_journal AS (
  SELECT cm.cohort, j.journal, count(*) AS n_articles, sum(cm.twitter_am) AS tweeters
  FROM cm JOIN j USING (record_id) WHERE j.journal IS NOT NULL GROUP BY cm.cohort, j.journal
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cohort ORDER BY tweeters DESC NULLS LAST, journal) AS rank
  FROM per_journal
)
SELECT cohort, rank::INT AS rank, journal, n_articles, tweeters FROM ranked WHERE rank <= 10
"""
