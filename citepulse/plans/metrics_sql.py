"""DuckDB SQL that states what the log and metrics jobs return, used to test them."""

from citepulse.plans.articles_sql import ARTICLE_ROWS


def json_integer(doc: str, path: str) -> str:
    """A JSON integer, or a text of digits with an optional '.0', as BIGINT."""
    return f"""(CASE WHEN json_type({doc}, '{path}') IN ('BIGINT', 'UBIGINT')
                  THEN TRY_CAST(json_extract_string({doc}, '{path}') AS BIGINT)
              WHEN json_type({doc}, '{path}') = 'VARCHAR'
                   AND regexp_full_match(json_extract_string({doc}, '{path}'), '[0-9]+(\\.0)?')
                  THEN TRY_CAST(regexp_replace(json_extract_string({doc}, '{path}'), '\\.0$', '') AS BIGINT)
         END)"""


def source_count(doc: str, source_id: str) -> str:
    """events_count of the last source element naming ``source_id``."""
    last = (f"list_filter(CAST(json_extract({doc}, '$.altmetrics_sources[*]') AS JSON[]), "
            f"lambda s: json_extract_string(s, '$.source_id') = '{source_id}')[-1]")
    return json_integer(last, "$.events_count")


def _object(col: str) -> str:
    return f"(CASE WHEN json_valid({col}) AND json_type({col}) = 'OBJECT' THEN {col} END)"


ATTENTION_FIELDS = {
    "facebook_am": "cited_by_fbwalls_count",
    "reddit_am": "cited_by_rdts_count",
    "twitter_am": "cited_by_tweeters_count",
    "wiki_am": "cited_by_wikipedia_count",
}
EVENTS_FIELDS = {
    "reddit_links_ced": "reddit-links",
    "reddit_ced": "reddit",
    "twitter_ced": "twitter",
    "wiki_ced": "wikipedia",
}

LOGS = """
att AS (
  SELECT log_id, run_id, part, pmid, doi, nullif(resp, 'null') AS resp, nullif(err, 'None') AS err, ts
  FROM attention_log
), ev AS (
  SELECT log_id, run_id, part, pmid, doi, nullif(resp, 'null') AS resp, nullif(err, 'None') AS err, ts
  FROM events_log
)
"""

_ATT_COLS = ", ".join(
    [json_integer("j", "$.altmetric_id") + " AS altmetric_id",
     "CASE WHEN resp IS NOT NULL THEN ts END AS altmetric_queried"]
    + [json_integer("j", f'$."{f}"') + f" AS {a}" for a, f in ATTENTION_FIELDS.items()])

_EV_COLS = ", ".join(
    ["CASE WHEN resp IS NOT NULL THEN ts END AS paperbuzz_queried"]
    + [source_count("j", f) + f" AS {a}" for a, f in EVENTS_FIELDS.items()])

ATTENTION_UNPACKED = f"""
att_u AS (
  SELECT log_id, run_id, part, pmid, doi, {_ATT_COLS}
  FROM (SELECT *, {_object('resp')} AS j FROM att)
), ev_u AS (
  SELECT log_id, run_id, part, pmid, doi, {_EV_COLS}
  FROM (SELECT *, {_object('resp')} AS j FROM ev)
)
"""

# Attention answers unpacked per log row.
ATTENTION_FIELD_VALUES = "WITH " + LOGS + ", " + ATTENTION_UNPACKED + """
SELECT log_id, altmetric_id, altmetric_queried, facebook_am, reddit_am, twitter_am, wiki_am FROM att_u
"""

# Events answers pivoted per log row.
EVENT_COUNT_VALUES = "WITH " + LOGS + ", " + ATTENTION_UNPACKED + """
SELECT log_id, paperbuzz_queried, reddit_links_ced, reddit_ced, twitter_ced, wiki_ced FROM ev_u
"""

# First logged row per provider, run, part and key.
FIRST_RESPONSES = "WITH " + LOGS + """
, both_logs AS (
  SELECT 'attention' AS provider, run_id, part, CAST(pmid AS VARCHAR) AS key, log_id, resp, err, ts FROM att
  UNION ALL
  SELECT 'events', run_id, part, doi, log_id, resp, err, ts FROM ev
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY provider, run_id, part, key ORDER BY log_id) AS rn,
         count(*) OVER (PARTITION BY provider, run_id, part, key) AS n_rows
  FROM both_logs WHERE key IS NOT NULL
)
SELECT provider, run_id, part, key, log_id, resp, err, ts, n_rows FROM ranked WHERE rn = 1
"""

_FIRST_BY = """
, first_{name} AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, part, {key} ORDER BY log_id) AS rn
    FROM {log} WHERE {key} IS NOT NULL) WHERE rn = 1
)
"""

ARTICLE_FIRST_ATTENTION = ARTICLE_ROWS + ", " + LOGS + _FIRST_BY.format(name="a", key="pmid", log="att") + """
SELECT a.record_id, a.pmid, f.log_id, f.resp, f.err, f.ts
FROM articles a LEFT JOIN first_a f ON a.run_id = f.run_id AND a.part = f.part AND a.pmid = f.pmid
"""

ARTICLE_FIRST_EVENTS = ARTICLE_ROWS + ", " + LOGS + _FIRST_BY.format(name="e", key="doi", log="ev") + """
SELECT a.record_id, a.doi, f.log_id, f.resp, f.err, f.ts
FROM articles a LEFT JOIN first_e f ON a.run_id = f.run_id AND a.part = f.part AND a.doi = f.doi
"""

_METRIC_ROWS = (ARTICLE_ROWS + ", " + LOGS + ", " + ATTENTION_UNPACKED
                + _FIRST_BY.format(name="a", key="pmid", log="att_u")
                + _FIRST_BY.format(name="e", key="doi", log="ev_u") + """
, metric_rows AS (
  SELECT a.record_id, a.run_id, a.part, a.pmid, a.doi, a.pub_year,
         fa.altmetric_id, fa.altmetric_queried, fe.paperbuzz_queried,
         fa.facebook_am, fa.reddit_am, fa.twitter_am, fa.wiki_am,
         fe.reddit_links_ced, fe.reddit_ced, fe.twitter_ced, fe.wiki_ced
  FROM articles a
  LEFT JOIN first_a fa ON a.run_id = fa.run_id AND a.part = fa.part AND a.pmid = fa.pmid
  LEFT JOIN first_e fe ON a.run_id = fe.run_id AND a.part = fe.part AND a.doi = fe.doi
)
""")

METRIC_ROWS = _METRIC_ROWS

# One wide metrics row per article row.
ARTICLE_METRIC_ROWS = _METRIC_ROWS + "SELECT * FROM metric_rows"

NEWEST_RUN = """
newest AS (
  SELECT max_by(run_id, try_strptime(run_id, '%Y%m%d_%H%M%S')) AS run_id
  FROM citation_records WHERE try_strptime(run_id, '%Y%m%d_%H%M%S') IS NOT NULL
)
"""

# Wikipedia mentions of the newest run's articles by both providers.
WIKIPEDIA_MENTIONS = _METRIC_ROWS + ", " + NEWEST_RUN + """
SELECT record_id, pmid, doi, wiki_am, wiki_ced,
       CASE WHEN wiki_am IS NOT NULL AND wiki_ced IS NOT NULL THEN wiki_am = wiki_ced END AS agree
FROM metric_rows WHERE run_id = (SELECT run_id FROM newest) AND pmid IS NOT NULL
"""

# Hits, misses and failures per provider log, run and part.
OUTCOME_COUNTS = "WITH " + LOGS + """
, both_logs AS (
  SELECT 'attention' AS provider, run_id, part, CAST(pmid AS VARCHAR) AS key, resp, err FROM att
  UNION ALL SELECT 'events', run_id, part, doi, resp, err FROM ev
)
SELECT provider, run_id, part,
       CASE WHEN resp IS NOT NULL THEN 'hit' WHEN err IS NOT NULL THEN 'failure' ELSE 'miss' END AS outcome,
       count(*) AS n_rows, count(DISTINCT key) AS n_keys
FROM both_logs GROUP BY ALL
"""

# Log rows stamped more than a day after their run started.
LATE_RESPONSES = """
WITH both_logs AS (
  SELECT 'attention' AS provider, log_id, run_id, ts FROM attention_log
  UNION ALL SELECT 'events', log_id, run_id, ts FROM events_log
), t AS (
  SELECT *, (epoch_us(ts) - epoch_us(try_strptime(run_id, '%Y%m%d_%H%M%S'))) / 3600000000.0 AS lag_hours
  FROM both_logs
)
SELECT provider, log_id, run_id, ts, lag_hours FROM t WHERE lag_hours > 24
"""

# The attention log exactly as stored (a stage CSV must read back to this).
STAGE_LOG_ROWS = "SELECT log_id, run_id, part, pmid, doi, resp, err, ts FROM attention_log"

# Both logs with null markers read as nulls and the log order as seq.
MARKED_LOG_ROWS = "WITH " + LOGS + """
SELECT 'attention' AS provider, log_id AS seq, run_id, part, pmid, doi, resp, err, ts FROM att
UNION ALL
SELECT 'events', log_id, run_id, part, pmid, doi, resp, err, ts FROM ev
"""

# The metrics table without run and part (a metrics CSV must read back to this).
METRICS_TABLE_ROWS = _METRIC_ROWS + """
SELECT record_id, pmid, doi, pub_year, altmetric_id, altmetric_queried, paperbuzz_queried,
       facebook_am, reddit_am, twitter_am, wiki_am, reddit_links_ced, reddit_ced, twitter_ced, wiki_ced
FROM metric_rows
"""

# Metrics once every streamed log row has arrived.
STREAMED_METRICS = _METRIC_ROWS + """
SELECT record_id, pmid, doi, altmetric_id, altmetric_queried, paperbuzz_queried,
       facebook_am, reddit_am, twitter_am, wiki_am, reddit_links_ced, reddit_ced, twitter_ced, wiki_ced
FROM metric_rows
"""

# First answers once every streamed log row has arrived.
STREAMED_FIRST_RESPONSES = "SELECT provider, run_id, part, key, log_id, resp, err, ts FROM (" + FIRST_RESPONSES + ")"

# Requests per provider, hour and outcome.
HOURLY_OUTCOMES = "WITH " + LOGS + """
, both_logs AS (
  SELECT 'attention' AS provider, resp, err, ts FROM att
  UNION ALL SELECT 'events', resp, err, ts FROM ev
)
SELECT provider, date_trunc('hour', ts) AS hour,
       CASE WHEN resp IS NOT NULL THEN 'hit' WHEN err IS NOT NULL THEN 'failure' ELSE 'miss' END AS outcome,
       count(*) AS n_rows
FROM both_logs WHERE ts IS NOT NULL GROUP BY ALL
"""

# Metrics columns in order, from the field mappings.
METRICS_LAYOUT = """
WITH fixed AS (
  SELECT * FROM (VALUES (1, 'pmid'), (2, 'doi'), (3, 'pub_year'), (4, 'altmetric_id'),
                        (5, 'altmetric_queried'), (6, 'paperbuzz_queried')) t(position, column_name)
), aliases AS (
  SELECT alias, provider,
         row_number() OVER (ORDER BY CASE provider WHEN 'attention' THEN 0 ELSE 1 END, alias COLLATE "binary") AS k
  FROM field_mappings
)
SELECT position::INT AS position, column_name, CAST(NULL AS VARCHAR) AS provider FROM fixed
UNION ALL
SELECT (6 + k)::INT, alias, provider FROM aliases
"""
