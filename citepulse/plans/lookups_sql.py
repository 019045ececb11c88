"""DuckDB SQL that states what the lookup and DOI-list jobs return, used to test them."""

from citepulse.plans.articles_sql import ARTICLE_ROWS
from citepulse.plans.cohorts_sql import COHORT_METADATA
from citepulse.plans.metrics_sql import ATTENTION_UNPACKED, LOGS, source_count


def _answer(key: str, missing: str) -> str:
    return f"""
    CASE WHEN s.status = 200 THEN s.body END AS resp,
    CASE WHEN q.{key} IS NULL THEN '{missing}' WHEN s.status = 200 THEN NULL ELSE s.err END AS err,
    s.fetched_at AS ts"""


# Events answers for each valid article, by DOI.
EVENTS_LOOKUP = ARTICLE_ROWS + f"""
SELECT q.record_id, q.pmid, q.doi, {_answer('doi', 'missing doi')}
FROM (SELECT * FROM articles WHERE error IS NULL) q LEFT JOIN events_source s ON q.doi = s.doi
"""

# Attention answers for each valid article, by PMID.
ATTENTION_LOOKUP = ARTICLE_ROWS + f"""
SELECT q.record_id, q.pmid, q.doi, {_answer('pmid', 'missing pmid')}
FROM (SELECT * FROM articles WHERE error IS NULL) q LEFT JOIN attention_source s ON q.pmid = s.pmid
"""

# Events answers for each DOI list entry.
DOI_LIST_LOOKUP = f"""
SELECT q.entry_id, CAST(NULL AS BIGINT) AS pmid, q.doi, {_answer('doi', 'missing doi')}
FROM doi_lists q LEFT JOIN events_source s ON q.doi = s.doi
"""

# Valid article keys per run and part that a log does not answer.
UNANSWERED_KEYS = ARTICLE_ROWS + """
, v AS (SELECT * FROM articles WHERE error IS NULL)
SELECT DISTINCT 'attention' AS provider, run_id, part, CAST(pmid AS VARCHAR) AS key FROM v
WHERE NOT EXISTS (SELECT 1 FROM attention_log l WHERE l.run_id = v.run_id AND l.part = v.part AND l.pmid = v.pmid)
UNION
SELECT DISTINCT 'events', run_id, part, doi FROM v
WHERE NOT EXISTS (SELECT 1 FROM events_log l WHERE l.run_id = v.run_id AND l.part = v.part AND l.doi = v.doi)
"""

_ENTRIES = r"""
entries AS (
  SELECT entry_id, regexp_replace(list_name, '\.csv$', '') AS list, doi,
         regexp_replace(pub_year, '\.0$', '') AS pub_year,
         CASE WHEN regexp_full_match(regexp_replace(pmid, '\.0$', ''), '[0-9]+')
              THEN TRY_CAST(regexp_replace(pmid, '\.0$', '') AS BIGINT) END AS pmid,
         note
  FROM doi_lists
)
"""

# The DOI lists as one typed table.
DOI_LIST_ENTRIES = "WITH " + _ENTRIES + (
    "SELECT entry_id, list AS cohort, doi, pub_year, pmid, note FROM entries")

# Metrics of each DOI list entry from both logs, matched on DOI over all runs.
DOI_LIST_METRICS = "WITH " + _ENTRIES + ", " + LOGS + ", " + ATTENTION_UNPACKED + """
, fa AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doi ORDER BY log_id) rn
                        FROM att_u WHERE doi IS NOT NULL) WHERE rn = 1),
  fe AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doi ORDER BY log_id) rn
                        FROM ev_u WHERE doi IS NOT NULL) WHERE rn = 1)
SELECT e.entry_id, e.list, e.doi, e.pub_year, CAST(NULL AS BIGINT) AS pmid,
       fa.altmetric_id, fa.altmetric_queried, fe.paperbuzz_queried,
       fa.facebook_am, fa.reddit_am, fa.twitter_am, fa.wiki_am,
       fe.reddit_links_ced, fe.reddit_ced, fe.twitter_ced, fe.wiki_ced
FROM entries e LEFT JOIN fa ON e.doi = fa.doi LEFT JOIN fe ON e.doi = fe.doi
"""

_BODY = "(CASE WHEN s.status = 200 AND json_valid(s.body) AND json_type(s.body) = 'OBJECT' THEN s.body END)"

# Events-provider metrics of each DOI list entry.
DOI_LIST_EVENT_METRICS = "WITH " + _ENTRIES + f"""
SELECT e.entry_id, e.list, e.doi, e.pub_year, e.pmid,
       CASE WHEN s.status = 200 AND s.body IS NOT NULL THEN s.fetched_at END AS paperbuzz_queried,
       {source_count(_BODY, 'reddit-links')} AS reddit_links_ced,
       {source_count(_BODY, 'reddit')} AS reddit_ced,
       {source_count(_BODY, 'twitter')} AS twitter_ced,
       {source_count(_BODY, 'wikipedia')} AS wiki_ced
FROM entries e LEFT JOIN events_source s ON e.doi = s.doi
"""

# For each DOI list entry: collected articles carrying exactly its DOI.
DOI_LIST_ARTICLE_MATCHES = ARTICLE_ROWS + """
, per_doi AS (SELECT doi, count(DISTINCT pmid) AS n, min(pmid) AS m FROM articles
              WHERE doi IS NOT NULL AND pmid IS NOT NULL GROUP BY doi)
SELECT d.entry_id, d.doi, coalesce(p.n, 0) AS n_articles, p.m AS min_pmid
FROM doi_lists d LEFT JOIN per_doi p ON d.doi = p.doi
"""



# Both providers' log rows for the valid articles of the newest run.
NEWEST_RUN_PROVIDER_LOG = ARTICLE_ROWS + """
, newest AS (
  SELECT max_by(run_id, try_strptime(run_id, '%Y%m%d_%H%M%S')) AS run_id
  FROM citation_records WHERE try_strptime(run_id, '%Y%m%d_%H%M%S') IS NOT NULL
), q AS (SELECT * FROM articles WHERE error IS NULL AND run_id = (SELECT run_id FROM newest))
SELECT 'attention' AS provider, q.record_id, q.run_id, q.part, q.pmid, q.doi,
       CASE WHEN s.status = 200 THEN s.body END AS resp,
       CASE WHEN q.pmid IS NULL THEN 'missing pmid' WHEN s.status = 200 THEN NULL ELSE s.err END AS err,
       s.fetched_at AS ts
FROM q LEFT JOIN attention_source s ON q.pmid = s.pmid
UNION ALL
SELECT 'events', q.record_id, q.run_id, q.part, q.pmid, q.doi,
       CASE WHEN s.status = 200 THEN s.body END,
       CASE WHEN q.doi IS NULL THEN 'missing doi' WHEN s.status = 200 THEN NULL ELSE s.err END,
       s.fetched_at
FROM q LEFT JOIN events_source s ON q.doi = s.doi
"""

# Per DOI list and cohort of the newest run: distinct list DOIs the cohort carries.
DOI_LIST_COHORT_RECALL = "WITH cm AS (" + COHORT_METADATA + "), " + _ENTRIES + """
, listed AS (SELECT DISTINCT list, doi FROM entries WHERE doi IS NOT NULL)
, sizes AS (SELECT list, count(*) AS n_list_dois FROM listed GROUP BY list)
, found AS (
  SELECT l.list, c.cohort, count(DISTINCT l.doi) AS n_found
  FROM listed l JOIN (SELECT DISTINCT cohort, doi FROM cm) c ON l.doi = c.doi
  GROUP BY l.list, c.cohort
)
SELECT f.list, f.cohort, s.n_list_dois, f.n_found, f.n_found / s.n_list_dois AS recall
FROM found f JOIN sizes s USING (list)
"""

# Keys of the newest run whose first request failed, with the answer of the provider table.
REPAIRED_LOOKUPS = """
WITH run AS (SELECT max(run_id) AS run_id FROM citation_records WHERE try_strptime(run_id, '%Y%m%d_%H%M%S') IS NOT NULL),
logs AS (
    SELECT 'attention' AS provider, log_id, run_id, part, CAST(pmid AS VARCHAR) AS key, resp, err FROM attention_log
    UNION ALL SELECT 'events', log_id, run_id, part, doi, resp, err FROM events_log),
firsts AS (
    SELECT provider, part, key, log_id, nullif(resp, 'null') AS resp, nullif(err, 'None') AS err
    FROM logs JOIN run USING (run_id) WHERE key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY provider, part, key ORDER BY log_id) = 1),
failed AS (
    SELECT * FROM firsts WHERE CASE WHEN resp IS NULL THEN err IS NOT NULL
        WHEN json_valid(resp) THEN json_type(resp) != 'OBJECT' ELSE true END),
source AS (
    SELECT 'attention' AS provider, CAST(pmid AS VARCHAR) AS key, status, body, err, fetched_at FROM attention_source
    UNION ALL SELECT 'events', doi, status, body, err, fetched_at FROM events_source),
answered AS (
    SELECT f.provider, f.part, f.key, f.log_id AS failed_log_id, f.err AS failed_err,
        CASE WHEN s.status = 200 THEN s.body END AS resp,
        CASE WHEN s.status = 200 THEN NULL ELSE s.err END AS err, s.fetched_at AS ts
    FROM failed f LEFT JOIN source s ON s.provider = f.provider AND s.key = f.key)
SELECT provider, part, key, failed_log_id, failed_err,
    CASE WHEN resp IS NOT NULL THEN 'hit' WHEN err IS NOT NULL THEN 'failure' ELSE 'miss' END AS outcome, resp, err, ts
FROM answered
"""
