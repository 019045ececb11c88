import datetime as dt

from pyspark.sql import functions as F

from citepulse.operators import articles as A
from citepulse.operators import cohorts as C
from citepulse.operators import lookups as K


SEARCHES = [
    C.Search("single", None, ("cancer", "BLOOD"), (), None),
    C.Search("merged", 1, ("cancer", "blood"), ("heart",), None),
    C.Search("merged", 2, ("cancer", "blood"), (), "eng"),
]


def test_dedup_keeps_earliest_part_and_is_idempotent(spark):
    rows = spark.createDataFrame(
        [(10, "m1", 1, 101), (11, "m2", 2, 101), (12, "m2", 2, 102), (13, "m1", 1, None), (14, "m2", 2, None)],
        "record_id long, part string, part_no int, pmid long").withColumn("cohort", F.lit("m"))
    once = C.dedup_by_pmid(rows, ["cohort"])
    twice = C.dedup_by_pmid(once, ["cohort"])
    got = sorted((r.pmid or 0, r.record_id) for r in once.collect())
    assert got == [(0, 13), (101, 10), (102, 12)]
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.select(*once.columns).collect()))


def test_cohort_results_pass_single_searches_through(spark):
    rows = spark.createDataFrame(
        [(1, "single", 5), (2, "single", 5), (3, "merged1", 5), (4, "merged2", 5), (5, "other", 5)],
        "record_id long, part string, pmid long")
    got = sorted((r.cohort, r.record_id) for r in C.cohort_results(rows, SEARCHES).collect())
    assert got == [("merged", 3), ("single", 1), ("single", 2)]


def test_lookup_outcomes(spark):
    # Made-up provider answers: hit, 404 miss, error, absent key and null key.
    source = spark.createDataFrame([
        ("a", 200, '{"x": 1}', None, dt.datetime(2020, 1, 1)),
        ("b", 404, None, None, dt.datetime(2020, 1, 2)),
        ("c", 503, None, "unavailable", dt.datetime(2020, 1, 3)),
    ], "doi string, status int, body string, err string, fetched_at timestamp_ntz")
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "d"), (5, None)], "record_id long, doi string")
    got = {r.record_id: (r.resp, r.err, r.ts) for r in K.lookup(rows, source, "doi").collect()}
    assert got[1] == ('{"x": 1}', None, dt.datetime(2020, 1, 1))
    assert got[2] == (None, None, dt.datetime(2020, 1, 2))
    assert got[3] == (None, "unavailable", dt.datetime(2020, 1, 3))
    assert got[4] == (None, None, None)
    assert got[5] == (None, "missing doi", None)


def test_any_number_of_searches_tags_records(spark, sf001):
    from citepulse.functions.text import lower_words
    from citepulse.sources.tables import read_table

    records = read_table(spark, sf001, "citation_records").limit(50).cache()
    # Made-up searches: each bans one common word and requires none.
    searches = [C.Search("many", k, (), (word,), None) for k, word in enumerate(["the", "of", "and"] * 100)]
    found = C.tag_cohorts(records, searches).groupBy("part_no").count().collect()
    texts = [set(r[0] or []) for r in records.where(A.is_article()).select(
        lower_words(C.search_text())).collect()]
    expected = {k: sum(not set(s.none_words) & text for text in texts) for k, s in enumerate(searches)}
    assert {r.part_no: r["count"] for r in found} == {k: n for k, n in expected.items() if n}


def test_ten_thousand_searches_tag_as_a_loop_does(spark, sf001):
    import random

    from citepulse.functions.text import lower_words
    from citepulse.sources.tables import read_table

    records = read_table(spark, sf001, "citation_records").limit(300).cache()
    texts = {r.record_id: (set(r.words or []), r.languages or []) for r in records.where(A.is_article()).select(
        "record_id", lower_words(C.search_text()).alias("words"), F.col("medline_citation.Article.Language").alias("languages")).collect()}
    vocabulary = sorted(set().union(*(words for words, _ in texts.values())))
    rng = random.Random(5)
    some = lambda most: tuple(rng.choice(vocabulary).title() for _ in range(rng.randint(0, most)))
    # Made-up searches of random words; some require none, some a word that no text has.
    searches = [C.Search("many", k, some(3) + ("nowhere",) * (k % 50 == 0), some(2), rng.choice([None, None, "eng", "ger"])) for k in range(10000)]
    searches = [s for s in searches if s.all_words or s.part_no % 100 == 0]
    expected = set()
    for record_id, (words, languages) in texts.items():
        for s in searches:
            if words.issuperset(w.lower() for w in s.all_words) and not words.intersection(w.lower() for w in s.none_words) and (
                    s.language is None or s.language in languages):
                expected.add((record_id, s.part))
    found = [(r.record_id, r.part) for r in C.tag_cohorts(records, searches).collect()]
    assert len(found) == len(expected) > 1000 and set(found) == expected


def test_searches_are_filed_under_their_rarest_word():
    searches = [C.Search("a", None, ("the", "Heart"), (), None), C.Search("b", None, ("the", "liver"), ("heart",), None),
                C.Search("c", None, ("the",), (), None), C.Search("d", None, (), ("the",), None)]
    assert C.index_words(searches) == ["heart", "liver", "the", ""]


def test_rows_of_unknown_parts_have_no_cohort(spark):
    searches = [C.Search("a", None, ("x",), (), None), C.Search("b", 1, ("y",), (), None)]
    rows = spark.createDataFrame([(1, "a"), (2, "b1"), (3, "no_such_part")], "record_id long, part string")
    assert sorted(map(tuple, C.with_cohort(rows, searches).collect())) == [(1, "a", "a", None), (2, "b1", "b", 1)]
    assert [r.record_id for r in C.with_cohort(rows, searches, only_lists=True).collect()] == [2]


def test_cohort_results_merge_rules_on_odd_rows(spark):
    searches = [C.Search("solo", None, ("a",), (), None),
                C.Search("multi", 1, ("a",), (), None), C.Search("multi", 2, ("b",), (), None)]
    # Made-up article rows: repeated and null pmids in both kinds of cohort, and an unknown part.
    rows = spark.createDataFrame([
        (1, "solo", 5), (2, "solo", 5), (3, "solo", None), (4, "solo", None),
        (10, "multi2", 5), (11, "multi1", 5), (12, "multi1", 5),
        (13, "multi2", None), (14, "multi1", None), (15, "multi2", 6),
        (20, "other", 5),
    ], "record_id long, part string, pmid long")
    assert sorted(map(tuple, C.cohort_rows(rows, searches).select("cohort", "record_id", "pmid", "part_no", "part").collect()), key=str) == sorted(
        map(tuple, C.cohort_results(rows, searches).select("cohort", "record_id", "pmid", "part_no", "part").collect()), key=str)
    got = sorted((r.cohort, r.record_id) for r in C.cohort_results(rows, searches).collect())
    assert got == [("multi", 11), ("multi", 14), ("multi", 15),
                   ("solo", 1), ("solo", 2), ("solo", 3), ("solo", 4)]
