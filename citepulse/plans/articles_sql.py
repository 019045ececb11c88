"""DuckDB SQL that states what the article jobs return, used to test them.

Each statement reads the stored tables registered as views under their own
names and computes the answer straight from the nested record columns.
"""

# Shared: one typed article row per citation record (without the MeSH map).
ARTICLE_ROWS = """
WITH r AS (
  SELECT record_id, run_id, part,
         medline_citation AS mc, book_document AS bd, pubmed_data AS pd,
         medline_citation.Article AS art,
         list_filter(pubmed_data.ArticleIdList.ArticleId, lambda x: x._IdType = 'pubmed') AS pm_ids,
         list_filter(pubmed_data.ArticleIdList.ArticleId, lambda x: x._IdType = 'doi') AS doi_ids,
         medline_citation.Article.AuthorList.Author AS au,
         medline_citation.Article.PublicationTypeList.PublicationType AS pt,
         list_transform(medline_citation.Article.GrantList."Grant", lambda g: g.GrantID) AS gr
  FROM citation_records
), articles AS (
  SELECT record_id, run_id, part, mc, pd, bd,
    CASE WHEN mc IS NOT NULL THEN
           CASE WHEN regexp_full_match(pm_ids[-1]._VALUE, '[0-9]+') THEN TRY_CAST(pm_ids[-1]._VALUE AS BIGINT) END
         WHEN bd IS NOT NULL THEN
           CASE WHEN regexp_full_match(bd.PMID, '[0-9]+') THEN TRY_CAST(bd.PMID AS BIGINT) END
    END AS pmid,
    CASE WHEN mc IS NOT NULL THEN doi_ids[-1]._VALUE END AS doi,
    CASE WHEN mc IS NOT NULL THEN
      CASE WHEN art.ArticleTitle <> '' AND NOT regexp_matches(art.ArticleTitle, '</?[A-Za-z]+>') THEN art.ArticleTitle
           WHEN art.VernacularTitle <> '' AND NOT regexp_matches(art.VernacularTitle, '</?[A-Za-z]+>') THEN art.VernacularTitle
      END
    END AS title,
    CASE WHEN mc IS NOT NULL THEN nullif(art.Journal.Title, '') END AS journal,
    CASE WHEN mc IS NOT NULL THEN coalesce(art.ArticleDate[1]."Year", art.Journal.JournalIssue.PubDate."Year",
                                           substr(art.Journal.JournalIssue.PubDate.MedlineDate, 1, 4)) END AS pub_year,
    CASE WHEN mc IS NOT NULL THEN
      CASE WHEN pt IS NULL OR len(list_filter(pt, lambda x: x IS NULL OR x = '')) > 0 THEN []::VARCHAR[] ELSE pt END
    END AS pub_types,
    CASE WHEN mc IS NOT NULL THEN
      CASE WHEN gr IS NULL OR len(list_filter(gr, lambda x: x IS NULL OR x = '')) > 0 THEN []::VARCHAR[] ELSE gr END
    END AS grants,
    CASE WHEN mc IS NOT NULL THEN
      CASE WHEN coalesce(len(au), 0) = 0 THEN []::VARCHAR[]
           WHEN au[1].CollectiveName IS NOT NULL THEN [au[1].CollectiveName]
           ELSE list_transform(au, lambda a: coalesce(a.ForeName, 'nan') || ', ' || coalesce(a.LastName, 'nan'))
      END
    END AS authors,
    CASE WHEN mc IS NOT NULL THEN
      CASE WHEN coalesce(len(au), 0) = 0 OR au[1].CollectiveName IS NOT NULL THEN []::VARCHAR[]
           ELSE list_transform(au, lambda a: coalesce(a.AffiliationInfo[1].Affiliation, 'nan'))
      END
    END AS author_affils,
    CASE WHEN mc IS NOT NULL THEN NULL WHEN bd IS NOT NULL THEN 'InvalidRecord: Book'
         ELSE 'InvalidRecord: Unknown' END AS error
  FROM r
)
"""

CLASSIFIED_RECORDS = ARTICLE_ROWS + "SELECT record_id, pmid, error FROM articles"

VALID_ARTICLE_KEYS = ARTICLE_ROWS + "SELECT record_id, pmid, doi FROM articles WHERE error IS NULL"

ARTICLE_IDS = ARTICLE_ROWS + "SELECT record_id, pmid, doi FROM articles WHERE mc IS NOT NULL"

ARTICLE_TITLES = ARTICLE_ROWS + "SELECT record_id, title FROM articles WHERE mc IS NOT NULL"

ARTICLE_JOURNALS = ARTICLE_ROWS + "SELECT record_id, journal FROM articles WHERE mc IS NOT NULL"

ARTICLE_YEARS = ARTICLE_ROWS + "SELECT record_id, pub_year FROM articles WHERE mc IS NOT NULL"

ARTICLE_AUTHORS = ARTICLE_ROWS + (
    "SELECT record_id, authors, len(authors)::INT AS n_authors FROM articles WHERE mc IS NOT NULL")

ARTICLE_AFFILIATIONS = ARTICLE_ROWS + "SELECT record_id, author_affils FROM articles WHERE mc IS NOT NULL"

ARTICLE_PUB_TYPES = ARTICLE_ROWS + "SELECT record_id, pub_types FROM articles WHERE mc IS NOT NULL"

ARTICLE_GRANTS = ARTICLE_ROWS + "SELECT record_id, grants FROM articles WHERE mc IS NOT NULL"

# One row per record and distinct MeSH descriptor: first position, last qualifiers.
MESH_TERM_ROWS = """
WITH h AS (
  SELECT record_id,
         unnest(list_transform(medline_citation.MeshHeadingList.MeshHeading,
                               lambda x, i: {'d': x.DescriptorName, 'q': x.QualifierName, 'i': i})) AS h
  FROM citation_records WHERE medline_citation IS NOT NULL
), g AS (
  SELECT record_id, h.d AS descriptor, min(h.i) AS first_i, (list(h.q ORDER BY h.i DESC))[1] AS q
  FROM h WHERE h.d IS NOT NULL GROUP BY record_id, h.d
)
SELECT record_id, descriptor,
       (row_number() OVER (PARTITION BY record_id ORDER BY first_i) - 1)::INT AS position,
       CASE WHEN len(q) > 0 THEN q END AS qualifiers
FROM g
"""

# Records naming several DOIs: the last one wins, the others are listed in order.
STALE_DOIS = """
WITH d AS (
  SELECT record_id,
         list_transform(list_filter(pubmed_data.ArticleIdList.ArticleId, lambda x: x._IdType = 'doi'),
                        lambda x: x._VALUE) AS dois
  FROM citation_records
)
SELECT record_id, dois[-1] AS kept_doi, dois[1:len(dois) - 1] AS dropped_dois FROM d WHERE len(dois) >= 2
"""

# One row per author position of each valid article.
AUTHOR_AFFILIATION_PAIRS = ARTICLE_ROWS + """
, p AS (
  SELECT record_id, unnest(list_transform(authors, lambda a, i: {'a': a, 'i': i})) AS x, author_affils
  FROM articles WHERE error IS NULL
)
SELECT record_id, (x.i - 1)::INT AS position, x.a AS author, author_affils[x.i] AS affiliation FROM p
"""

# Reasons for quarantining a record, the first that applies.
RECORD_CHECKS = """
WITH r AS (
  SELECT record_id, medline_citation AS mc, book_document AS bd,
         pubmed_data.ArticleIdList.ArticleId AS ids,
         list_filter(pubmed_data.ArticleIdList.ArticleId, lambda x: x._IdType = 'pubmed') AS pm
  FROM citation_records
), c AS (
  SELECT record_id,
    CASE WHEN mc IS NULL AND bd IS NOT NULL THEN 'book'
         WHEN mc IS NULL THEN 'unknown'
         WHEN coalesce(len(ids), 0) = 0 THEN 'no_ids'
         WHEN len(pm) = 0 THEN 'no_pmid'
         WHEN NOT coalesce(regexp_full_match(pm[-1]._VALUE, '[0-9]+'), false) THEN 'pmid_not_numeric'
    END AS reason
  FROM r
)
SELECT record_id, reason IS NULL AS valid, reason FROM c
"""

# Groups of identical deliveries within a run and part.
REPEATED_DELIVERIES = """
SELECT min(record_id) AS kept_record_id, run_id, part, count(*) AS n_copies
FROM citation_records
GROUP BY run_id, part, batch_file, batch_pos, medline_citation, pubmed_data, book_document
HAVING count(*) >= 2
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
), full_articles AS (
  SELECT a.record_id, a.run_id, a.part, a.pmid, a.doi, a.title, a.journal, a.pub_year, a.pub_types,
         CASE WHEN a.mc IS NOT NULL THEN coalesce(mesh.m, MAP {}::MAP(VARCHAR, VARCHAR[])) END AS mesh_terms,
         a.grants, a.authors, a.author_affils, a.error
  FROM articles a LEFT JOIN mesh ON mesh.record_id = a.record_id
)
"""

# Every record as one typed article row, the MeSH map included.
NORMALIZED_ARTICLES = ARTICLE_ROWS + _MESH_MAPS + "SELECT * FROM full_articles"

# The articles of the newest run (greatest run id that parses as a time).
NEWEST_RUN_ARTICLES = ARTICLE_ROWS + _MESH_MAPS + """
, newest AS (
  SELECT max_by(run_id, try_strptime(run_id, '%Y%m%d_%H%M%S')) AS run_id
  FROM citation_records WHERE try_strptime(run_id, '%Y%m%d_%H%M%S') IS NOT NULL
)
SELECT * FROM full_articles WHERE run_id = (SELECT run_id FROM newest)
"""

# Stored snapshot counts per run and part.
SNAPSHOT_COUNTS = """
SELECT run_id, part, count(*) AS n_rows, count(DISTINCT record_id) AS n_records
FROM citation_records GROUP BY run_id, part
"""
