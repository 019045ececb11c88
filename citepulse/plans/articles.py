"""Jobs over citation records: classification, extraction and quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citepulse.operators import articles as A
from citepulse.sources.tables import CITATION_RECORDS, read_table


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CITATION_RECORDS)


def normalize_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every citation record as one typed article row."""
    return A.normalize_articles(_records(spark, tables_dir))


def classify_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.classify_records(_records(spark, tables_dir)).select("record_id", "pmid", "error")


def valid_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.valid_articles(normalize_articles(spark, tables_dir)).select("record_id", "pmid", "doi")


def extract_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.extract(_records(spark, tables_dir), pmid=A.pmid(), doi=A.doi()).select(
        "record_id", "pmid", "doi")


def extract_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.extract(_records(spark, tables_dir), title=A.title()).select("record_id", "title")


def extract_journal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.extract(_records(spark, tables_dir), journal=A.journal()).select("record_id", "journal")


def extract_pub_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.extract(_records(spark, tables_dir), pub_year=A.pub_year()).select("record_id", "pub_year")


def extract_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.extract(_records(spark, tables_dir), authors=A.authors()).select(
        "record_id", "authors", F.size("authors").cast("int").alias("n_authors"))


def extract_affiliations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.extract(_records(spark, tables_dir), author_affils=A.author_affils()).select(
        "record_id", "author_affils")


def extract_mesh_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.mesh_term_rows(_records(spark, tables_dir)).select(
        "record_id", "descriptor", "position", "qualifiers")


def extract_pub_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.extract(_records(spark, tables_dir), pub_types=A.pub_types()).select("record_id", "pub_types")


def extract_grants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.extract(_records(spark, tables_dir), grants=A.grants()).select("record_id", "grants")


def stale_doi_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with several DOIs in their id list: which one wins, which are overridden."""
    return A.stale_dois(_records(spark, tables_dir))


def author_affiliation_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.author_affiliation_pairs(normalize_articles(spark, tables_dir))
