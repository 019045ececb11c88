"""Named searches, cohort tags and the per-cohort merge.

A cohort is a named search, or a list of searches whose parts are numbered
from 1.  The part name is the cohort, followed by the part number if any.
Searches are configuration: they are read once and filed under one of their
required words each, so a record is held only against searches whose word it has.

Search semantics: a record's searchable text is its title, abstract, MeSH
descriptors and publication types.  A word matches when it equals a maximal
run of letters and digits of that text, ignoring case.  A record matches when
it has all ``all_words``, none of ``none_words`` and, if a language is set, that
language.  Missing text matches no word.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citepulse.functions.text import NON_WORD
from citepulse.operators.articles import is_article


@dataclass(frozen=True)
class Search:
    cohort: str
    part_no: int | None
    all_words: tuple[str, ...]
    none_words: tuple[str, ...]
    language: str | None

    @property
    def part(self) -> str:
        return self.cohort if self.part_no is None else f"{self.cohort}{self.part_no}"


def load_searches(searches: DataFrame) -> list[Search]:
    """Read a search table into validated Search objects."""
    rows = searches.select("cohort", "part_no", "all_words", "none_words", "language").collect()
    out = [
        Search(r.cohort, r.part_no, tuple(r.all_words or ()), tuple(r.none_words or ()), r.language)
        for r in rows
    ]
    parts = [s.part for s in out]
    if len(parts) != len(set(parts)):
        raise ValueError("two searches share a part name")
    return out


def list_valued(searches: list[Search]) -> set[str]:
    """Cohorts whose searches are numbered parts: these are merged by pmid."""
    return {s.cohort for s in searches if s.part_no is not None}


def search_text() -> Column:
    """Title, abstract, MeSH descriptors and publication types of a record, as one text."""
    art = F.col("medline_citation.Article")
    return F.concat_ws(
        " ",
        art["ArticleTitle"],
        F.array_join(art["Abstract"]["AbstractText"], " "),
        F.array_join(
            F.transform(
                F.col("medline_citation.MeshHeadingList.MeshHeading"), lambda h: h["DescriptorName"]
            ),
            " ",
        ),
        F.array_join(art["PublicationTypeList"]["PublicationType"], " "),
    )


def _string_array(words: list[str]) -> Column:
    return F.array(*[F.lit(w) for w in words]).cast("array<string>")


def search_predicate(s: Search, words: Column) -> Column:
    """Whether a record matches one search; ``words`` holds its searched words, lower case."""
    required = sorted({w.lower() for w in s.all_words})
    banned = sorted({w.lower() for w in s.none_words})
    cond = F.size(F.array_except(_string_array(required), words)) == 0
    if banned:
        cond = cond & ~F.arrays_overlap(words, _string_array(banned))
    if s.language is not None:
        cond = cond & F.coalesce(
            F.array_contains(F.col("medline_citation.Article.Language"), F.lit(s.language)),
            F.lit(False),
        )
    return is_article() & cond


def searched_words(searches: list[Search]) -> Column:
    """The record's words that some search names, each once.

    Words are looked up in a set that is built once, however many there are.
    """
    vocabulary = sorted({w.lower() for s in searches for w in s.all_words + s.none_words} - {""})
    words = F.split(F.lower(search_text()), NON_WORD)
    return F.array_distinct(F.filter(words, lambda w: w.isin(vocabulary)))


def index_words(searches: list[Search]) -> list[str]:
    """For each search the required word to find it by, or the empty string if it requires none.

    Of its words, that is the one that the fewest searches require, and of
    those the longest, as long words are rare in texts.
    """
    required = [{w.lower() for w in s.all_words} for s in searches]
    uses = Counter(w for words in required for w in words)
    return [min(words, key=lambda w: (uses[w], -len(w), w), default="") for words in required]


def search_index(spark: SparkSession, searches: list[Search]) -> DataFrame:
    """One row per search: its word, its part and what else it asks for."""
    lower = lambda words: sorted({w.lower() for w in words})
    words = pa.list_(pa.string())
    return spark.createDataFrame(pa.table({
        "_word": pa.array(index_words(searches), pa.string()),
        "cohort": pa.array([s.cohort for s in searches], pa.string()),
        "part_no": pa.array([s.part_no for s in searches], pa.int32()),
        "part": pa.array([s.part for s in searches], pa.string()),
        "_required": pa.array([lower(s.all_words) for s in searches], words),
        "_banned": pa.array([lower(s.none_words) for s in searches], words),
        "_language": pa.array([s.language for s in searches], pa.string()),
    }))


def tag_cohorts(records: DataFrame, searches: list[Search], carry: list[str] | None = None) -> DataFrame:
    """One row per record and matching search part, with cohort, part_no and part.

    Each search is filed under one word that it requires.  A record meets only
    the searches filed under its own words, so its cost doesn't grow with the
    number of searches.  The index is configuration and joins as a local table
    of known size, which Spark broadcasts while it is small enough.
    """
    carry = carry or ["record_id"]
    filed = sorted(set(index_words(searches)) - {""})
    found = F.filter("_words", lambda w: w.isin(filed))
    asked = (
        records.where(is_article())
        .select(*carry, searched_words(searches).alias("_words"),
                F.col("medline_citation.Article.Language").alias("_languages"))
        .select(*carry, "_words", "_languages", F.explode(F.concat(found, F.array(F.lit("")))).alias("_word"))
    )
    matches = ((F.size(F.array_except("_required", "_words")) == 0) & ~F.arrays_overlap("_banned", "_words")
               & (F.col("_language").isNull() | F.coalesce(F.array_contains("_languages", F.col("_language")), F.lit(False))))
    return asked.join(search_index(records.sparkSession, searches), "_word").where(matches).select(*carry, "cohort", "part_no", "part")


def search_articles(records: DataFrame, search: Search) -> DataFrame:
    """Records that match one search."""
    return records.where(search_predicate(search, searched_words([search])))


def with_cohort(rows: DataFrame, searches: list[Search], only_lists: bool = False) -> DataFrame:
    """Attach cohort and part_no by the rows' part; rows of unknown parts are dropped.

    The searches join as a local table of known size, so Spark broadcasts them
    as long as they are small enough.
    """
    chosen = [s for s in searches if s.part_no is not None] if only_lists else searches
    table = rows.sparkSession.createDataFrame(pa.table({
        "part": pa.array([s.part for s in chosen], pa.string()),
        "cohort": pa.array([s.cohort for s in chosen], pa.string()),
        "part_no": pa.array([s.part_no for s in chosen], pa.int32()),
    }))
    return rows.join(table, "part").select(*rows.columns, "cohort", "part_no")


def union_parts(records: DataFrame, searches: list[Search]) -> DataFrame:
    """The rows of every part of each list-valued cohort, stacked (a bag)."""
    return with_cohort(records, searches, only_lists=True)


def dedup_by_pmid(rows: DataFrame, group: list[str]) -> DataFrame:
    """Keep one whole row per group and pmid: smallest part_no, then smallest record_id.

    Null pmids form one group.  ``min_by`` is an aggregate that combines
    map-side, so a pmid that holds a large share of the rows is reduced in
    each task before the shuffle.  Applying it twice changes nothing.
    """
    cols = [c for c in rows.columns if c not in group and c != "pmid"]
    return (
        rows.groupBy(*group, "pmid")
        .agg(F.min_by(F.struct(*cols), F.struct("part_no", "record_id")).alias("_w"))
        .select(*group, "pmid", "_w.*")
    )


def cohort_results(rows: DataFrame, searches: list[Search]) -> DataFrame:
    """Rows per cohort: list-valued cohorts merged by pmid, the others passed through.

    One aggregate does both, so the input is computed once: a list-valued
    cohort groups by pmid (smallest part_no, then smallest record_id wins), a
    single-search cohort groups by its own record_id, which keeps every row.
    The partial step combines a hot pmid map-side; single-cohort rows spread
    over the shuffle by record_id.
    """
    tagged = with_cohort(rows, searches)
    lists = sorted(list_valued(searches))
    own_row = F.when(~F.col("cohort").isin(lists), F.col("record_id"))
    cols = [c for c in tagged.columns if c not in ("cohort", "pmid")]
    return (
        tagged.withColumn("_row", own_row)
        .groupBy("cohort", "pmid", "_row")
        .agg(F.min_by(F.struct(*cols), F.struct("part_no", "record_id")).alias("_w"))
        .select("cohort", "pmid", "_w.*")
    )


def cohort_rows(rows: DataFrame, searches: list[Search]) -> DataFrame:
    """What ``cohort_results`` gives, for wide rows that are stored or cheap to read again.

    The rows that win a merge are chosen by their ids alone, so no text enters
    the aggregate; then only the rows of merged cohorts are matched with the
    winners.  Rows of single-search cohorts are passed through unshuffled.
    """
    tagged = with_cohort(rows, searches)
    merged = F.col("cohort").isin(sorted(list_valued(searches)))
    winners = tagged.where(merged).groupBy("cohort", "pmid").agg(F.min(F.struct("part_no", "record_id")).alias("_won"))
    winners = winners.select("cohort", "_won.*")
    return tagged.where(~merged).unionByName(tagged.where(merged).join(winners, winners.columns, "left_semi"))
