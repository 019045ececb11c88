"""Citation records to article rows.

A citation record carries three nested structs: ``medline_citation`` for a
journal article, ``book_document`` for a book and ``pubmed_data`` with the
article id list.  Every rule here is a native column expression (higher-order
functions over the nested arrays), so normalising records is a single narrow
projection: no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citepulse.functions.text import MISSING_TEXT, digits_to_long, nonempty, usable_text

BOOK_ERROR = "InvalidRecord: Book"
UNKNOWN_ERROR = "InvalidRecord: Unknown"

ARTICLE_COLUMNS = [
    "pmid",
    "doi",
    "title",
    "journal",
    "pub_year",
    "pub_types",
    "mesh_terms",
    "grants",
    "authors",
    "author_affils",
    "error",
]

# Row-identity columns carried through when present.
PASS_THROUGH = ["record_id", "run_id", "part"]

_EMPTY_STRINGS = "cast(array() as array<string>)"
_EMPTY_MESH = "cast(map() as map<string,array<string>>)"


def _citation() -> Column:
    return F.col("medline_citation")


def _article() -> Column:
    return F.col("medline_citation.Article")


def is_article() -> Column:
    """Whether a record holds a citation; also reading one small field keeps Spark from reading them all."""
    return _citation().isNotNull() & (F.coalesce(_citation()["PMID"], F.lit("")) >= F.lit(""))


def article_ids(id_type: str) -> Column:
    """Values of the ArticleId elements of one IdType, in document order."""
    ids = F.col("pubmed_data.ArticleIdList.ArticleId")
    return F.transform(
        F.filter(ids, lambda x: x["_IdType"] == F.lit(id_type)), lambda x: x["_VALUE"]
    )


def last_article_id(id_type: str) -> Column:
    """The last ArticleId value of one IdType; later ids override earlier ones."""
    return F.try_element_at(article_ids(id_type), F.lit(-1))


def error_label() -> Column:
    return (
        F.when(is_article(), F.lit(None).cast("string"))
        .when(F.col("book_document").isNotNull(), F.lit(BOOK_ERROR))
        .otherwise(F.lit(UNKNOWN_ERROR))
    )


def pmid() -> Column:
    """PubMed id: the last 'pubmed' ArticleId of an article, the PMID of a book."""
    return (
        F.when(is_article(), digits_to_long(last_article_id("pubmed")))
        .when(F.col("book_document").isNotNull(), digits_to_long(F.col("book_document.PMID")))
    )


def doi() -> Column:
    return last_article_id("doi")


def title() -> Column:
    art = _article()
    return F.coalesce(usable_text(art["ArticleTitle"]), usable_text(art["VernacularTitle"]))


def journal() -> Column:
    return nonempty(_article()["Journal"]["Title"])


def pub_year() -> Column:
    """First ArticleDate year, else the issue year, else the first four characters of MedlineDate."""
    art = _article()
    pub_date = art["Journal"]["JournalIssue"]["PubDate"]
    return F.coalesce(
        F.get(art["ArticleDate"], 0)["Year"],
        pub_date["Year"],
        F.substring(pub_date["MedlineDate"], 1, 4),
    )


def _author_list() -> Column:
    return _article()["AuthorList"]["Author"]


def _no_authors() -> Column:
    return F.coalesce(F.size(_author_list()), F.lit(0)) == 0


def _collective_led() -> Column:
    return F.get(_author_list(), 0)["CollectiveName"].isNotNull()


def authors() -> Column:
    """'ForeName, LastName' per author, or the collective name of a collective-led list."""
    missing = F.lit(MISSING_TEXT)
    return (
        F.when(_no_authors(), F.expr(_EMPTY_STRINGS))
        .when(_collective_led(), F.array(F.get(_author_list(), 0)["CollectiveName"]))
        .otherwise(
            F.transform(
                _author_list(),
                lambda a: F.concat(
                    F.coalesce(a["ForeName"], missing),
                    F.lit(", "),
                    F.coalesce(a["LastName"], missing),
                ),
            )
        )
    )


def author_affils() -> Column:
    """Each author's first affiliation, aligned with ``authors``."""
    return (
        F.when(_no_authors() | _collective_led(), F.expr(_EMPTY_STRINGS))
        .otherwise(
            F.transform(
                _author_list(),
                lambda a: F.coalesce(
                    F.get(a["AffiliationInfo"], 0)["Affiliation"], F.lit(MISSING_TEXT)
                ),
            )
        )
    )


def mesh_headings() -> Column:
    """MeSH headings that name a descriptor."""
    return F.filter(
        F.col("medline_citation.MeshHeadingList.MeshHeading"),
        lambda h: h["DescriptorName"].isNotNull(),
    )


def mesh_terms() -> Column:
    """Descriptor -> qualifiers of its last heading, keys in first-appearance order.

    A heading without qualifiers maps to null; a record without headings gives
    an empty map.
    """
    heads = F.coalesce(mesh_headings(), F.array().cast(
        "array<struct<DescriptorName:string,QualifierName:array<string>>>"))
    names = F.array_distinct(F.transform(heads, lambda h: h["DescriptorName"]))
    qualifiers = F.transform(
        names,
        lambda n: F.try_element_at(
            F.filter(heads, lambda h: h["DescriptorName"] == n), F.lit(-1)
        )["QualifierName"],
    )
    qualifiers = F.transform(qualifiers, lambda q: F.when(F.size(q) > 0, q))
    return F.when(F.size(names) == 0, F.expr(_EMPTY_MESH)).otherwise(
        F.map_from_arrays(names, qualifiers)
    )


def _all_or_nothing(values: Column) -> Column:
    """The list when every element is a non-empty text, else the empty list."""
    return F.when(
        F.forall(values, lambda x: x.isNotNull() & (x != F.lit(""))), values
    ).otherwise(F.expr(_EMPTY_STRINGS))


def pub_types() -> Column:
    return F.coalesce(
        _all_or_nothing(_article()["PublicationTypeList"]["PublicationType"]),
        F.expr(_EMPTY_STRINGS),
    )


def grants() -> Column:
    grant_ids = F.transform(_article()["GrantList"]["Grant"], lambda g: g["GrantID"])
    return F.coalesce(_all_or_nothing(grant_ids), F.expr(_EMPTY_STRINGS))


def _only_articles(c: Column) -> Column:
    return F.when(is_article(), c)


def article_columns() -> list[Column]:
    """The eleven article columns, in export order."""
    return [
        pmid().alias("pmid"),
        _only_articles(doi()).alias("doi"),
        _only_articles(title()).alias("title"),
        _only_articles(journal()).alias("journal"),
        _only_articles(pub_year()).alias("pub_year"),
        _only_articles(pub_types()).alias("pub_types"),
        _only_articles(mesh_terms()).alias("mesh_terms"),
        _only_articles(grants()).alias("grants"),
        _only_articles(authors()).alias("authors"),
        _only_articles(author_affils()).alias("author_affils"),
        error_label().alias("error"),
    ]


def _carried(records: DataFrame, extra: list[str] | None = None) -> list[str]:
    keep = PASS_THROUGH + (extra or [])
    return [c for c in keep if c in records.columns]


def normalize_articles(records: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One typed article row per citation record, invalid records included."""
    return records.select(*_carried(records, carry), *article_columns())


def classify_records(records: DataFrame) -> DataFrame:
    """record_id, pmid and the error label of every record, each judged by itself."""
    return records.select(*_carried(records), pmid().alias("pmid"), error_label().alias("error"))


def valid_articles(articles: DataFrame) -> DataFrame:
    """Article rows without an error label: the only ones sent to providers."""
    return articles.where(F.col("error").isNull())


def articles_only(records: DataFrame) -> DataFrame:
    """Records that carry a journal citation."""
    return records.where(is_article())


def extract(records: DataFrame, **columns: Column) -> DataFrame:
    """Project named article expressions over the journal citations."""
    return articles_only(records).select(
        *_carried(records), *[c.alias(name) for name, c in columns.items()]
    )


def mesh_term_rows(records: DataFrame) -> DataFrame:
    """One row per record and distinct descriptor, with its first position."""
    heads = mesh_headings()
    names = F.array_distinct(F.transform(heads, lambda h: h["DescriptorName"]))
    return (
        articles_only(records)
        .select(*_carried(records), F.posexplode(names).alias("position", "descriptor"), heads.alias("_heads"))
        .select(
            *_carried(records),
            "descriptor",
            F.col("position").cast("int").alias("position"),
            F.try_element_at(
                F.filter(F.col("_heads"), lambda h: h["DescriptorName"] == F.col("descriptor")),
                F.lit(-1),
            )["QualifierName"].alias("_q"),
        )
        .withColumn("qualifiers", F.when(F.size("_q") > 0, F.col("_q")))
        .drop("_q")
    )


def stale_dois(records: DataFrame) -> DataFrame:
    """Records whose id list names several DOIs: the winning one and those it overrides."""
    dois = article_ids("doi")
    return (
        records.select("record_id", dois.alias("_dois"))
        .where(F.size("_dois") >= 2)
        .select(
            "record_id",
            F.element_at("_dois", -1).alias("kept_doi"),
            F.slice("_dois", 1, F.size("_dois") - 1).alias("dropped_dois"),
        )
    )


def author_affiliation_pairs(articles: DataFrame) -> DataFrame:
    """One row per author position of each valid article, with the aligned affiliation."""
    return (
        valid_articles(articles)
        .select("record_id", F.posexplode("authors").alias("position", "author"), "author_affils")
        .select(
            "record_id",
            F.col("position").cast("int").alias("position"),
            "author",
            F.get(F.col("author_affils"), F.col("position")).alias("affiliation"),
        )
    )
