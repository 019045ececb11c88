"""Per-cohort results of the newest run, kept current while the provider logs stream in.

Which article row represents a pmid in a merged cohort (the earliest part,
then the smallest record_id) depends only on the stored articles, so the
cohort membership is computed once, as a batch job, and stored.  The changing
part is the metrics of those rows: the article-metrics stream, restricted to
the newest run's articles and log rows, keeps them current.  The current
cohort results are the stored members joined with the current metrics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from citepulse.operators import cohorts as C
from citepulse.operators import metrics as M
from citepulse.streaming import metrics as SM


def cohort_members(articles: DataFrame, searches: list[C.Search]) -> DataFrame:
    """(cohort, record_id, pub_year) of every row that represents an article in a cohort."""
    rows = articles.select("record_id", "part", "pmid", "pub_year")
    return C.cohort_results(rows, searches).select("cohort", "record_id", "pub_year")


def run_cohort_results(spark: SparkSession, articles: DataFrame, run_id: str, searches: list[C.Search],
                       m: M.FieldMappings, attention_landing: str, events_landing: str,
                       checkpoint: str, out: str, files_per_batch: int = 1,
                       interval: str | None = None) -> StreamingQuery:
    """Store the members of ``run_id``'s cohorts, then process the logs that have landed.

    ``articles`` are normalized article rows (record_id, run_id, part, pmid,
    doi, pub_year).  Rewriting the members table on every start is idempotent:
    it is a function of the stored articles.
    """
    newest = articles.where(articles["run_id"] == run_id)
    cohort_members(newest, searches).write.mode("overwrite").parquet(f"{out}/members")
    return SM.run_article_metrics(spark, newest.select("record_id", "run_id", "part", "pmid", "doi"), m,
                                  attention_landing, events_landing, checkpoint, out,
                                  files_per_batch, run_id=run_id, interval=interval)


def read_cohort_results(spark: SparkSession, articles: DataFrame, run_id: str, m: M.FieldMappings,
                        out: str) -> DataFrame:
    """Current metrics per cohort: one row per member, laid out like the batch cohort metrics."""
    newest = articles.where(articles["run_id"] == run_id).select("record_id", "run_id", "part", "pmid", "doi")
    members = spark.read.parquet(f"{out}/members")
    current = SM.read_article_metrics(spark, newest, m, out)
    return members.join(current, "record_id").select("cohort", "record_id", *m.metric_columns())
