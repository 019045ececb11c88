"""DuckDB SQL that states what the cohort jobs return, used to test them."""

from citepulse.plans.articles_sql import ARTICLE_ROWS
from citepulse.plans.metrics_sql import METRIC_ROWS, NEWEST_RUN

_SEARCH_WORDS = r"""
words AS (
  SELECT record_id, run_id, part, medline_citation AS mc,
         regexp_split_to_array(lower(concat_ws(' ',
             medline_citation.Article.ArticleTitle,
             array_to_string(medline_citation.Article.Abstract.AbstractText, ' '),
             array_to_string(list_transform(medline_citation.MeshHeadingList.MeshHeading,
                                            lambda h: h.DescriptorName), ' '),
             array_to_string(medline_citation.Article.PublicationTypeList.PublicationType, ' '))),
           '[^\p{L}\p{N}]+') AS words,
         medline_citation.Article."Language" AS langs
  FROM citation_records
), searches AS (
  SELECT cohort, part_no,
         CASE WHEN part_no IS NULL THEN cohort ELSE cohort || CAST(part_no AS VARCHAR) END AS part,
         list_transform(all_words, lambda w: lower(w)) AS aw,
         list_transform(none_words, lambda w: lower(w)) AS nw, language
  FROM cohort_searches
), matches AS (
  SELECT w.record_id, s.cohort, s.part_no, s.part
  FROM words w, searches s
  WHERE w.mc IS NOT NULL AND list_has_all(w.words, s.aw) AND NOT list_has_any(w.words, s.nw)
    AND (s.language IS NULL OR coalesce(list_contains(w.langs, s.language), false))
)
"""

# Every record tagged with every search part it matches.
COHORT_TAGS = "WITH " + _SEARCH_WORDS + "SELECT record_id, cohort, part_no, part FROM matches"

# Records matching the search of cohort 'cardio', part 2.
CARDIO_PART_2_MATCHES = "WITH " + _SEARCH_WORDS + (
    "SELECT record_id FROM matches WHERE cohort = 'cardio' AND part_no = 2")

_PARTS = """
parts AS (
  SELECT cohort, part_no,
         CASE WHEN part_no IS NULL THEN cohort ELSE cohort || CAST(part_no AS VARCHAR) END AS part_name,
         bool_or(part_no IS NOT NULL) OVER (PARTITION BY cohort) AS merged
  FROM cohort_searches
)
"""

# Rows of the list-valued cohorts' parts, stacked.
LIST_PART_ROWS = "WITH " + _PARTS + """
SELECT r.record_id, r.run_id, p.cohort, p.part_no, r.part
FROM citation_records r JOIN parts p ON r.part = p.part_name WHERE p.part_no IS NOT NULL
"""

# One row per run, list-valued cohort and pmid: the earliest part wins.
EARLIEST_PART_PER_PMID = ARTICLE_ROWS + ", " + _PARTS + """
, u AS (
  SELECT a.run_id, p.cohort, a.pmid, a.record_id, p.part_no,
         row_number() OVER (PARTITION BY a.run_id, p.cohort, a.pmid ORDER BY p.part_no, a.record_id) AS rn
  FROM articles a JOIN parts p ON a.part = p.part_name WHERE p.part_no IS NOT NULL
)
SELECT run_id, cohort, pmid, record_id, part_no FROM u WHERE rn = 1
"""

# Rows of the newest run.
NEWEST_RUN_ROWS = "WITH " + NEWEST_RUN + """
SELECT record_id, run_id, part FROM citation_records WHERE run_id = (SELECT run_id FROM newest)
"""

_MESH_MAPS = """
, heads AS (
  SELECT record_id,
         unnest(list_transform(mc.MeshHeadingList.MeshHeading,
                               lambda x, i: {'d': x.DescriptorName, 'q': x.QualifierName, 'i': i})) AS h
  FROM articles WHERE mc IS NOT NULL
), per_descriptor AS (
  SELECT record_id, h.d AS d, min(h.i) AS first_i, (list(h.q ORDER BY h.i DESC))[1] AS q
  FROM heads WHERE h.d IS NOT NULL GROUP BY record_id, h.d
), mesh AS (
  SELECT record_id,
         map_from_entries(list({'key': d, 'value': CASE WHEN len(q) > 0 THEN q END} ORDER BY first_i)) AS m
  FROM per_descriptor GROUP BY record_id
)
"""

# Article metadata per cohort of the newest run, list-valued cohorts merged by pmid.
COHORT_METADATA = ARTICLE_ROWS + ", " + NEWEST_RUN + ", " + _PARTS + _MESH_MAPS + """
, rows AS (
  SELECT p.cohort, p.part_no, p.merged, a.*,
         CASE WHEN a.mc IS NOT NULL THEN coalesce(mesh.m, MAP {}::MAP(VARCHAR, VARCHAR[])) END AS mesh_terms
  FROM articles a JOIN parts p ON a.part = p.part_name
  LEFT JOIN mesh ON mesh.record_id = a.record_id
  WHERE a.run_id = (SELECT run_id FROM newest)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cohort, pmid ORDER BY part_no, record_id) AS rn FROM rows
)
SELECT cohort, record_id, pmid, doi, title, journal, pub_year, pub_types, mesh_terms, grants, authors,
       author_affils, error
FROM ranked WHERE NOT merged OR rn = 1
"""

# Metrics per cohort of the newest run, merged like the metadata.
COHORT_METRICS = METRIC_ROWS + ", " + NEWEST_RUN + ", " + _PARTS + """
, rows AS (
  SELECT p.cohort, p.part_no, p.merged, m.*
  FROM metric_rows m JOIN parts p ON m.part = p.part_name
  WHERE m.run_id = (SELECT run_id FROM newest)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cohort, pmid ORDER BY part_no, record_id) AS rn FROM rows
)
SELECT cohort, record_id, pmid, doi, pub_year, altmetric_id, altmetric_queried, paperbuzz_queried,
       facebook_am, reddit_am, twitter_am, wiki_am, reddit_links_ced, reddit_ced, twitter_ced, wiki_ced
FROM ranked WHERE NOT merged OR rn = 1
"""

# The ten articles per cohort with the most tweeters.
TOP_TWEETED = "WITH cm AS (" + COHORT_METRICS + """
), ranked AS (
  SELECT cohort, record_id, pmid, twitter_am,
         row_number() OVER (PARTITION BY cohort ORDER BY twitter_am DESC, pmid ASC NULLS LAST, record_id) AS rank
  FROM cm WHERE twitter_am IS NOT NULL
)
SELECT cohort, rank::INT AS rank, record_id, pmid, twitter_am FROM ranked WHERE rank <= 10
"""

# Articles per cohort and MeSH descriptor in the merged metadata.
MESH_FREQUENCY = "WITH md AS (" + COHORT_METADATA + """
), k AS (SELECT cohort, unnest(map_keys(mesh_terms)) AS descriptor FROM md),
sizes AS (SELECT cohort, count(*) AS n FROM md GROUP BY cohort)
SELECT k.cohort, descriptor, count(*) AS n_articles, count(*) / any_value(sizes.n) AS share
FROM k JOIN sizes USING (cohort) GROUP BY k.cohort, descriptor
"""

# Distinct pmids shared by each pair of search parts in the newest run.
PART_OVERLAP = ARTICLE_ROWS + ", " + NEWEST_RUN + ", " + _PARTS + """
, pp AS (
  SELECT DISTINCT a.part, a.pmid FROM articles a JOIN parts p ON a.part = p.part_name
  WHERE a.run_id = (SELECT run_id FROM newest) AND a.pmid IS NOT NULL
)
SELECT x.part AS part_a, y.part AS part_b, count(*) AS n_shared
FROM pp x JOIN pp y ON x.pmid = y.pmid AND x.part < y.part
GROUP BY 1, 2
"""

# Rows published per cohort, and the distinct pmids of the metadata.
PUBLISHED_COUNTS = "WITH md AS (" + COHORT_METADATA + """)
SELECT cohort, count(*) AS n_metadata, count(*) AS n_metrics, count(DISTINCT pmid) AS n_pmids
FROM md GROUP BY cohort
"""
