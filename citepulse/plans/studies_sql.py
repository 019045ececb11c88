"""DuckDB SQL that states what the study jobs return, used to test them."""

from citepulse.plans.cohorts_sql import COHORT_METADATA, COHORT_METRICS

# Each known count's percentile among the articles of its cohort and year.
YEARLY_PERCENTILES = "WITH cm AS (" + COHORT_METRICS + """
), counts AS (
  SELECT cohort, record_id, m.alias AS metric, pub_year,
         CASE m.alias WHEN 'facebook_am' THEN facebook_am WHEN 'reddit_am' THEN reddit_am WHEN 'twitter_am' THEN twitter_am
           WHEN 'wiki_am' THEN wiki_am WHEN 'reddit-links_ced' THEN reddit_links_ced WHEN 'reddit_ced' THEN reddit_ced
           WHEN 'twitter_ced' THEN twitter_ced WHEN 'wiki_ced' THEN wiki_ced END AS value
  FROM cm CROSS JOIN field_mappings m WHERE regexp_full_match(pub_year, '[0-9]{4}')
)
SELECT a.cohort, a.record_id, a.metric, a.pub_year, a.value, count(*) AS n_peers,
       100 * (count(*) FILTER (b.value < a.value) + count(*) FILTER (b.value = a.value) / 2) / count(*) AS percentile
FROM counts a JOIN counts b ON a.cohort = b.cohort AND a.metric = b.metric AND a.pub_year = b.pub_year
WHERE a.value IS NOT NULL AND b.value IS NOT NULL GROUP BY ALL
"""

# Share of answered articles with a Wikipedia mention per cohort and descriptor, against the whole cohort's.
TOPIC_MENTIONS = "WITH cm AS (" + COHORT_METRICS + "), md AS (" + COHORT_METADATA + """
), answered AS (
  SELECT cohort, record_id, coalesce(wiki_am > 0, false) OR coalesce(wiki_ced > 0, false) AS mentioned
  FROM cm WHERE altmetric_queried IS NOT NULL OR paperbuzz_queried IS NOT NULL
), whole AS (SELECT cohort, avg(mentioned::INT) AS share FROM answered GROUP BY cohort),
terms AS (SELECT cohort, record_id, unnest(map_keys(mesh_terms)) AS descriptor FROM md)
SELECT a.cohort, descriptor, count(*) AS n_answered, count(*) FILTER (mentioned) AS n_mentioned,
       avg(mentioned::INT) AS share, avg(mentioned::INT) / nullif(any_value(whole.share), 0) AS lift
FROM answered a JOIN terms USING (cohort, record_id) JOIN whole ON whole.cohort = a.cohort GROUP BY a.cohort, descriptor
"""
