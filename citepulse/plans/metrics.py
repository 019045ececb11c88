"""Jobs that join articles to provider logs and unpack the answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citepulse.functions.runs import newest_run_id
from citepulse.operators import articles as A
from citepulse.operators import logs as L
from citepulse.operators import metrics as M
from citepulse.sources.tables import (
    ATTENTION_LOG,
    CITATION_RECORDS,
    EVENTS_LOG,
    FIELD_MAPPINGS,
    read_table,
)


def mappings(spark: SparkSession, tables_dir: str) -> M.FieldMappings:
    return M.load_field_mappings(read_table(spark, tables_dir, FIELD_MAPPINGS))


def _logs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, ATTENTION_LOG), read_table(spark, tables_dir, EVENTS_LOG)


def first_response_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.first_response_per_key(*_logs(spark, tables_dir))


def join_first_by_pmid(spark: SparkSession, tables_dir: str) -> DataFrame:
    articles = A.normalize_articles(read_table(spark, tables_dir, CITATION_RECORDS))
    joined = L.join_first(articles, read_table(spark, tables_dir, ATTENTION_LOG), "pmid")
    return joined.select("record_id", "pmid", "log_id", "resp", "err", "ts")


def join_first_by_doi(spark: SparkSession, tables_dir: str) -> DataFrame:
    articles = A.normalize_articles(read_table(spark, tables_dir, CITATION_RECORDS))
    joined = L.join_first(articles, read_table(spark, tables_dir, EVENTS_LOG), "doi")
    return joined.select("record_id", "doi", "log_id", "resp", "err", "ts")


def extract_attention_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = mappings(spark, tables_dir)
    log = L.with_null_markers(read_table(spark, tables_dir, ATTENTION_LOG))
    return M.attention_fields(log, m).select(
        "log_id", "altmetric_id", "altmetric_queried", *m.attention_columns())


def extract_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = mappings(spark, tables_dir)
    log = L.with_null_markers(read_table(spark, tables_dir, EVENTS_LOG))
    return M.event_counts(log, m).select("log_id", "paperbuzz_queried", *m.events_columns())


def metrics_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = M.metrics_layout(mappings(spark, tables_dir))
    schema = T.StructType([
        T.StructField("position", T.IntegerType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("provider", T.StringType(), True),
    ])
    return spark.createDataFrame(rows, schema)


def article_metrics_for(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """Metrics of every article row, or of one run's rows when ``run_id`` is given."""
    records = read_table(spark, tables_dir, CITATION_RECORDS)
    att, ev = _logs(spark, tables_dir)
    if run_id is not None:
        records = records.where(F.col("run_id") == F.lit(run_id))
        att = att.where(F.col("run_id") == F.lit(run_id))
        ev = ev.where(F.col("run_id") == F.lit(run_id))
    return M.article_metrics(A.normalize_articles(records), att, ev, mappings(spark, tables_dir))


def article_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide metrics row per article row of every run."""
    return article_metrics_for(spark, tables_dir)


def wikipedia_mentions_by_provider(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wikipedia mentions of each article of the newest run, by each provider."""
    m = mappings(spark, tables_dir)
    run = newest_run_id(read_table(spark, tables_dir, CITATION_RECORDS))
    am = m.alias_for(L.ATTENTION, "cited_by_wikipedia_count")
    ced = m.alias_for(L.EVENTS, "wikipedia")
    rows = article_metrics_for(spark, tables_dir, run).where(F.col("pmid").isNotNull())
    return rows.select(
        "record_id", "pmid", "doi",
        F.col(am).alias("wiki_am"), F.col(ced).alias("wiki_ced"),
    ).withColumn(
        "agree",
        F.when(F.col("wiki_am").isNotNull() & F.col("wiki_ced").isNotNull(),
               F.col("wiki_am") == F.col("wiki_ced")),
    )


def lookup_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.outcome_counts(*_logs(spark, tables_dir)).select(
        "provider", "run_id", "part", "outcome", "n_rows", "n_keys")


def late_response_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.late_rows(*_logs(spark, tables_dir))
