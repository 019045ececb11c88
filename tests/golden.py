"""Small invented citation records, logs and provider answers for the golden tests.

Every name, id, DOI and count below is made up for the tests.
"""

BATCH_XML = """<?xml version="1.0" ?>
<!DOCTYPE PubmedArticleSet PUBLIC "-//NLM//DTD PubMedArticle, 1st January 2019//EN" "pubmed_190101.dtd">
<PubmedArticleSet>
  <PubmedArticle>
    <MedlineCitation Status="MEDLINE">
      <PMID Version="1">101</PMID>
      <Article>
        <Journal><JournalIssue><PubDate><Year>2018</Year></PubDate></JournalIssue><Title>Journal A</Title></Journal>
        <ArticleTitle>Blood markers, "early" cancer</ArticleTitle>
        <AuthorList CompleteYN="Y">
          <Author><LastName>Lane</LastName><ForeName>Ada</ForeName>
            <AffiliationInfo><Affiliation>Lab 1</Affiliation></AffiliationInfo>
            <AffiliationInfo><Affiliation>Lab 2</Affiliation></AffiliationInfo></Author>
          <Author><LastName>Okoro</LastName></Author>
          <Author><CollectiveName>Late Group</CollectiveName></Author>
        </AuthorList>
        <Language>eng</Language>
        <GrantList CompleteYN="Y"><Grant><GrantID>007</GrantID></Grant><Grant><GrantID>G2</GrantID></Grant></GrantList>
        <PublicationTypeList><PublicationType UI="T1">Journal Article</PublicationType><PublicationType UI="T2">Review</PublicationType></PublicationTypeList>
        <ArticleDate DateType="Electronic"><Year>2017</Year></ArticleDate>
      </Article>
      <MeshHeadingList>
        <MeshHeading><DescriptorName UI="M1">Neoplasms</DescriptorName><QualifierName UI="Q1">surgery</QualifierName></MeshHeading>
        <MeshHeading><DescriptorName UI="M2">Humans</DescriptorName></MeshHeading>
        <MeshHeading><DescriptorName UI="M1">Neoplasms</DescriptorName><QualifierName UI="Q2">blood</QualifierName><QualifierName UI="Q3">therapy</QualifierName></MeshHeading>
      </MeshHeadingList>
    </MedlineCitation>
    <PubmedData><ArticleIdList><ArticleId IdType="pubmed">101</ArticleId><ArticleId IdType="doi">10.5555/old</ArticleId><ArticleId IdType="doi">10.5555/a</ArticleId></ArticleIdList></PubmedData>
  </PubmedArticle>
  <PubmedArticle>
    <MedlineCitation><Article>
      <Journal><JournalIssue><PubDate><Year>2015</Year></PubDate></JournalIssue><Title>Journal B</Title></Journal>
      <ArticleTitle>Role of <i>TP53</i> in cancer</ArticleTitle>
      <Abstract><AbstractText Label="AIM">Blood flow in the <b>heart</b>.</AbstractText></Abstract>
      <AuthorList><Author><CollectiveName>Study Group</CollectiveName></Author><Author><LastName>Roy</LastName></Author></AuthorList>
      <Language>eng</Language>
      <GrantList><Grant><GrantID>G3</GrantID></Grant><Grant><Agency>Fund</Agency></Grant></GrantList>
      <VernacularTitle>Rôle de TP53</VernacularTitle>
    </Article></MedlineCitation>
    <PubmedData><ArticleIdList><ArticleId IdType="pubmed">102</ArticleId><ArticleId IdType="doi">10.5555/b</ArticleId></ArticleIdList></PubmedData>
  </PubmedArticle>
  <PubmedArticle>
    <MedlineCitation><Article>
      <Journal><JournalIssue><PubDate><MedlineDate>Winter 2016</MedlineDate></PubDate></JournalIssue></Journal>
      <ArticleTitle>Cancer, blood and heartburn</ArticleTitle>
      <AuthorList CompleteYN="Y"><Author><ForeName>Kim</ForeName></Author><Author><LastName>Diaz</LastName></Author></AuthorList>
    </Article></MedlineCitation>
    <PubmedData><ArticleIdList><ArticleId IdType="pubmed">103</ArticleId></ArticleIdList></PubmedData>
  </PubmedArticle>
  <PubmedBookArticle><BookDocument><PMID Version="1">104</PMID></BookDocument></PubmedBookArticle>
  <PubmedArticle><Note>no citation</Note></PubmedArticle>
</PubmedArticleSet>
"""

# Expected article rows for BATCH_XML, in document order.
ARTICLES = [
    (101, "10.5555/a", 'Blood markers, "early" cancer', "Journal A", "2017", ["Journal Article", "Review"],
     {"Neoplasms": ["blood", "therapy"], "Humans": None}, ["007", "G2"],
     ["Ada, Lane", "nan, Okoro", "nan, nan"], ["Lab 1", "nan", "nan"], None),
    (102, "10.5555/b", "Rôle de TP53", "Journal B", "2015", [], {}, [], ["Study Group"], [], None),
    (103, None, "Cancer, blood and heartburn", None, "Wint", [], {}, [], ["Kim, nan", "nan, Diaz"], ["nan", "nan"], None),
    (104, None, None, None, None, None, None, None, None, None, "InvalidRecord: Book"),
    (None, None, None, None, None, None, None, None, None, None, "InvalidRecord: Unknown"),
]

# Attention log rows: (log_id, pmid, doi, resp, err, ts).  Article 102 fails first and
# succeeds later; the first row wins.
ATTENTION_LOG = [
    (1, 101, "10.5555/a", '{"altmetric_id": 9001, "cited_by_tweeters_count": 12, "cited_by_wikipedia_count": 0}', "None", "2019-03-01 10:00:00.000001"),
    (2, 102, "10.5555/b", "null", "timed out", "2019-03-01 10:00:01"),
    (3, 102, "10.5555/b", '{"altmetric_id": 9002}', "None", "2019-03-01 10:00:02"),
    (4, 103, None, '{"altmetric_id": 9003, "cited_by_rdts_count": 1}', "None", "2019-03-01 10:00:03"),
]

# Events log rows: a repeated and an unmapped source, a DOI in the wrong case, a null DOI.
EVENTS_LOG = [
    (1, 101, "10.5555/a", '{"altmetrics_sources": [{"source_id": "wikipedia", "events_count": 5}, {"source_id": "newsfeed", "events_count": 8}, {"source_id": "wikipedia", "events_count": 2}, {"source_id": "reddit-links", "events_count": 1}]}', "None", "2019-03-01 09:00:00"),
    (2, 102, "10.5555/B", '{"altmetrics_sources": [{"source_id": "twitter", "events_count": 7}]}', "None", "2019-03-01 09:00:01"),
    (3, 102, "10.5555/b", '{"altmetrics_sources": []}', "None", "2019-03-01 09:00:02"),
    (4, 103, None, '{"altmetrics_sources": [{"source_id": "twitter", "events_count": 99}]}', "None", "2019-03-01 09:00:03"),
]

ATTENTION_MAPPING = {
    "twitter_am": "cited_by_tweeters_count",
    "facebook_am": "cited_by_fbwalls_count",
    "reddit_am": "cited_by_rdts_count",
    "wiki_am": "cited_by_wikipedia_count",
}
EVENTS_MAPPING = {
    "wiki_ced": "wikipedia",
    "twitter_ced": "twitter",
    "reddit_ced": "reddit",
    "reddit-links_ced": "reddit-links",
}

# Expected metrics rows (pmid, doi, pub_year, altmetric_id, altmetric_queried,
# paperbuzz_queried, facebook_am, reddit_am, twitter_am, wiki_am,
# reddit_links_ced, reddit_ced, twitter_ced, wiki_ced).
METRICS = [
    (101, "10.5555/a", "2017", 9001, "2019-03-01 10:00:00.000001", "2019-03-01 09:00:00", None, None, 12, 0, 1, None, None, 2),
    (102, "10.5555/b", "2015", None, None, "2019-03-01 09:00:02", None, None, None, None, None, None, None, None),
    (103, None, "Wint", 9003, "2019-03-01 10:00:03", None, None, 1, None, None, None, None, None, None),
    (104, None, None, None, None, None, None, None, None, None, None, None, None, None),
    (None, None, None, None, None, None, None, None, None, None, None, None, None, None),
]
