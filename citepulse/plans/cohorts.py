"""Jobs that select cohorts and build the per-cohort results of the newest run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citepulse.functions.runs import newest_run_id
from citepulse.operators import articles as A
from citepulse.operators import cohorts as C
from citepulse.plans.metrics import article_metrics_for
from citepulse.sources.tables import CITATION_RECORDS, COHORT_SEARCHES, read_table

METADATA_COLUMNS = ["cohort", "record_id"] + A.ARTICLE_COLUMNS


def searches(spark: SparkSession, tables_dir: str) -> list[C.Search]:
    return C.load_searches(read_table(spark, tables_dir, COHORT_SEARCHES))


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CITATION_RECORDS)


def search_articles(spark: SparkSession, tables_dir: str, cohort: str = "cardio", part_no: int | None = 2) -> DataFrame:
    """record_id of the records matching one named search (by default cardio, part 2)."""
    chosen = [s for s in searches(spark, tables_dir) if s.cohort == cohort and s.part_no == part_no]
    if not chosen:
        raise ValueError(f"no search {cohort!r} part {part_no}")
    return C.search_articles(_records(spark, tables_dir), chosen[0]).select("record_id")


def tag_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.tag_cohorts(_records(spark, tables_dir), searches(spark, tables_dir)).select(
        "record_id", "cohort", "part_no", "part")


def union_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = C.union_parts(_records(spark, tables_dir).select("record_id", "run_id", "part"),
                         searches(spark, tables_dir))
    return rows.select("record_id", "run_id", "cohort", "part_no", "part")


def dedup_by_pmid(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = _records(spark, tables_dir)
    rows = C.union_parts(records.select("record_id", "run_id", "part", A.pmid().alias("pmid"),
                                        ), searches(spark, tables_dir))
    return C.dedup_by_pmid(rows.select("run_id", "cohort", "pmid", "record_id", "part_no"),
                           ["run_id", "cohort"]).select("run_id", "cohort", "pmid", "record_id", "part_no")


def newest_run(spark: SparkSession, tables_dir: str) -> str:
    return newest_run_id(_records(spark, tables_dir))


def latest_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the newest collection run."""
    records = _records(spark, tables_dir)
    run = newest_run_id(records)
    return records.where(F.col("run_id") == F.lit(run)).select("record_id", "run_id", "part")


def cohort_results_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article metadata per cohort of the newest run, list-valued cohorts merged."""
    run = newest_run(spark, tables_dir)
    records = _records(spark, tables_dir).where(F.col("run_id") == F.lit(run))
    rows = A.normalize_articles(records).drop("run_id")
    return C.cohort_rows(rows, searches(spark, tables_dir)).select(*METADATA_COLUMNS)


def cohort_results_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics per cohort of the newest run, list-valued cohorts merged like the metadata."""
    run = newest_run(spark, tables_dir)
    rows = article_metrics_for(spark, tables_dir, run).drop("run_id")
    merged = C.cohort_results(rows, searches(spark, tables_dir))
    metric_cols = [c for c in rows.columns if c not in ("record_id", "part")]
    return merged.select("cohort", "record_id", *metric_cols)
