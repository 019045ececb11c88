"""Reports over records, logs and cohorts: coverage, quality, history and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citepulse.config import new_work_dir
from citepulse.functions.runs import newest_run_id, newest_run_ids, run_time
from citepulse.operators import articles as A
from citepulse.operators import cohorts as C
from citepulse.operators import history as H
from citepulse.operators import logs as L
from citepulse.operators import metrics as M
from citepulse.operators import quality as Q
from citepulse.plans.cohorts import cohort_results_metadata, cohort_results_metrics, searches
from citepulse.plans.metrics import article_metrics_for, mappings
from citepulse.sinks import files
from citepulse.sources.tables import ATTENTION_LOG, CITATION_RECORDS, EVENTS_LOG, read_table

TWEETERS = "cited_by_tweeters_count"
WIKIPEDIA_ATTENTION = "cited_by_wikipedia_count"
TWITTER_SOURCE = "twitter"
WIKIPEDIA_SOURCE = "wikipedia"

# Merges between two compactions of the keyed table's (pmid, run time) keys.
KEY_COMPACTION_INTERVAL = 8

# Counts that both providers report, as (metric, attention field, events source).
SHARED_COUNTS = [
    ("twitter", "cited_by_tweeters_count", "twitter"),
    ("wikipedia", "cited_by_wikipedia_count", "wikipedia"),
    ("reddit", "cited_by_rdts_count", "reddit"),
]


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CITATION_RECORDS)


def validate_citation_records(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Check every record; rows with a reason also go to a quarantine table."""
    checked = Q.validate_records(_records(spark, tables_dir))
    quarantine = quarantine or new_work_dir(spark, "quarantine")
    checked.where(~F.col("valid")).write.mode("overwrite").parquet(quarantine)
    return checked


def dedup_citation_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.repeated_deliveries(_records(spark, tables_dir))


def attention_field_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = L.with_null_markers(read_table(spark, tables_dir, ATTENTION_LOG))
    return Q.attention_field_coverage(log).select("field", "n_responses", "n_integer")


def events_source_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = mappings(spark, tables_dir)
    log = L.with_null_markers(read_table(spark, tables_dir, EVENTS_LOG))
    return Q.events_source_coverage(log, [f for _, f in m.events]).select(
        "source_id", "n_responses", "n_elements", "mapped")


def run_snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PMIDs per part that appeared or disappeared between the two newest runs."""
    records = _records(spark, tables_dir)
    runs = newest_run_ids(records, 2)
    pairs = records.select("part", "run_id", A.pmid().alias("pmid"))
    if len(runs) < 2:
        return H.snapshot_diff(pairs.limit(0), runs[0], runs[0])
    return H.snapshot_diff(pairs, runs[0], runs[1])


def metrics_change_between_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = mappings(spark, tables_dir)
    rows = article_metrics_for(spark, tables_dir)
    responsive = F.col("altmetric_id").isNotNull()
    for c in m.events_columns():
        responsive = responsive | F.col(c).isNotNull()
    deltas = {
        "d_twitter_am": m.alias_for(L.ATTENTION, TWEETERS),
        "d_wiki_am": m.alias_for(L.ATTENTION, WIKIPEDIA_ATTENTION),
        "d_twitter_ced": m.alias_for(L.EVENTS, TWITTER_SOURCE),
        "d_wiki_ced": m.alias_for(L.EVENTS, WIKIPEDIA_SOURCE),
    }
    keep = ["record_id", "altmetric_id", *m.events_columns(), *deltas.values()]
    rows = rows.select("pmid", "run_id", *dict.fromkeys(keep))
    return H.change_between_latest_runs(rows, responsive, deltas).select(
        "pmid", "run_id", "prev_run_id", *deltas.keys())


def upsert_current_metrics(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Apply each run's metrics, oldest first, as a merge into a table keyed by pmid.

    The table is kept merge-on-read: each merge writes, as a new version, only
    the run's rows that win (pmids the table lacks or holds from an older
    run).  Winners are decided against the table's keys, a narrow table of
    (pmid, run time) stored every ``KEY_COMPACTION_INTERVAL`` merges, plus the
    keys of the versions written since.  A merge thus reads two columns per
    pmid and writes only its own run's winners, instead of rewriting the
    whole table.  Each run's rows come from a table partitioned
    by run (partition pruning), and every version is read back from storage,
    which bounds the lineage.  The newest run is replayed at the end: its
    version is empty by design.  The result resolves the versions: per pmid,
    the row of its newest run.
    """
    m = mappings(spark, tables_dir)
    out = out or new_work_dir(spark, "current-metrics")
    cols = {
        "twitter_am": m.alias_for(L.ATTENTION, TWEETERS),
        "wiki_am": m.alias_for(L.ATTENTION, WIKIPEDIA_ATTENTION),
        "twitter_ced": m.alias_for(L.EVENTS, TWITTER_SOURCE),
        "wiki_ced": m.alias_for(L.EVENTS, WIKIPEDIA_SOURCE),
    }
    rows = article_metrics_for(spark, tables_dir).select(
        "pmid", "run_id", "record_id", "altmetric_id", *[F.col(c).alias(o) for o, c in cols.items()])
    per_run = H.one_row_per_run(rows)
    files.write_partitioned(per_run, f"{out}/by_run", ["run_id"])
    by_run = spark.read.parquet(f"{out}/by_run")
    runs = [r.run_id for r in by_run.select("run_id").distinct()
            .where(run_time(F.col("run_id")).isNotNull()).orderBy(run_time(F.col("run_id"))).collect()]
    columns = ["pmid", "run_id", "record_id", "altmetric_id", *cols.keys()]
    def read_versions(paths: list[str]) -> DataFrame:
        # Version folders named one by one: each is complete and never changes.
        return spark.read.option("basePath", f"{out}/versions").parquet(*paths)

    written: list[str] = []
    keys = None  # the stored key table, compacted every KEY_COMPACTION_INTERVAL merges
    recent: list[str] = []  # versions written since
    for i, run in enumerate(runs + runs[-1:]):
        stored = H.merge_keys(keys, read_versions(recent)) if recent else keys
        incoming = by_run.where(F.col("run_id") == F.lit(run)).select(*columns)
        written.append(f"{out}/versions/v={i:05d}")
        recent.append(written[-1])
        H.winning_rows(stored, incoming).write.mode("overwrite").parquet(written[-1])
        if len(recent) == KEY_COMPACTION_INTERVAL:
            H.merge_keys(keys, read_versions(recent)).write.mode("overwrite").parquet(f"{out}/keys/k={i:05d}")
            keys, recent = spark.read.parquet(f"{out}/keys/k={i:05d}"), []
    return H.resolve(read_versions(written).select(*columns)).select(*columns)


def mesh_term_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged articles per cohort of the newest run that carry each MeSH descriptor.

    One pass: every article emits one row without a descriptor (map keys are
    never null, so null marks it) and one row per descriptor.  After the
    aggregate, each cohort's null row holds its size; a window over the
    aggregated rows of a cohort, bounded by the descriptor vocabulary, attaches it.
    """
    meta = cohort_results_metadata(spark, tables_dir)
    descriptors = F.concat(F.array(F.lit(None).cast("string")),
                           F.coalesce(F.map_keys("mesh_terms"), F.array().cast("array<string>")))
    counts = (
        meta.select("cohort", F.explode(descriptors).alias("descriptor"))
        .groupBy("cohort", "descriptor")
        .agg(F.count(F.lit(1)).alias("n_articles"))
    )
    size = F.max(F.when(F.col("descriptor").isNull(), F.col("n_articles"))).over(Window.partitionBy("cohort"))
    return (
        counts.withColumn("_rows", size)
        .where(F.col("descriptor").isNotNull())
        .select("cohort", "descriptor", "n_articles", (F.col("n_articles") / F.col("_rows")).alias("share"))
    )


def top_articles_by_attention(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` articles per cohort with the most tweeters, in the published results."""
    m = mappings(spark, tables_dir)
    tw = m.alias_for(L.ATTENTION, TWEETERS)
    rows = cohort_results_metrics(spark, tables_dir).where(F.col(tw).isNotNull())
    w = Window.partitionBy("cohort").orderBy(F.col(tw).desc(), F.col("pmid").asc_nulls_last(), "record_id")
    return (
        rows.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("cohort", F.col("rank").cast("int").alias("rank"), "record_id", "pmid",
                F.col(tw).alias("twitter_am"))
    )


def cohort_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct PMIDs shared by each pair of search parts in the newest run.

    Each pmid is reduced to the sorted set of parts it occurs in (at most the
    number of searches; duplicates are dropped map-side), and pmids are counted
    per distinct set.  Pairs are expanded only once per distinct set, after
    both aggregates, so no pair is emitted per record or per pmid and the work
    per pmid does not grow with the square of the number of parts.
    """
    parts = sorted({s.part for s in searches(spark, tables_dir)})
    records = _records(spark, tables_dir)
    run = newest_run_id(records)
    memberships = (
        records.where(F.col("run_id") == F.lit(run))
        .select("part", A.pmid().alias("pmid"))
        .where(F.col("pmid").isNotNull() & F.col("part").isin(parts))
        .groupBy("pmid")
        .agg(F.array_sort(F.collect_set("part")).alias("parts"))
    )
    per_set = memberships.groupBy("parts").agg(F.count(F.lit(1)).alias("n"))
    s = F.col("parts")
    pairs = F.flatten(F.transform(s, lambda a, i: F.transform(
        F.slice(s, i + 2, F.size(s)), lambda b: F.struct(a.alias("part_a"), b.alias("part_b")))))
    return (
        per_set.select(F.explode(pairs).alias("_p"), "n")
        .groupBy(F.col("_p.part_a").alias("part_a"), F.col("_p.part_b").alias("part_b"))
        .agg(F.sum("n").cast("long").alias("n_shared"))
    )


def approx_distinct_articles_per_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct PMIDs per cohort over all runs (HyperLogLog++, 1% target error)."""
    rows = C.with_cohort(_records(spark, tables_dir).select("part", A.pmid().alias("pmid")),
                         searches(spark, tables_dir))
    return rows.groupBy("cohort").agg(
        F.approx_count_distinct("pmid", 0.01).alias("n_pmids"), F.count(F.lit(1)).alias("n_rows"))


def approx_attention_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of tweeter counts per cohort of the newest run."""
    m = mappings(spark, tables_dir)
    tw = m.alias_for(L.ATTENTION, TWEETERS)
    rows = cohort_results_metrics(spark, tables_dir).where(F.col(tw).isNotNull())
    q = F.percentile_approx(F.col(tw), [0.5, 0.9], 10000)
    return rows.groupBy("cohort").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "cohort", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def cohort_attention_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cohort of the newest run: answered articles, Wikipedia mentions and total tweeters.

    Reads the merged per-cohort metrics, so each article counts once per cohort.
    """
    m = mappings(spark, tables_dir)
    tw = m.alias_for(L.ATTENTION, TWEETERS)
    wiki_am = m.alias_for(L.ATTENTION, WIKIPEDIA_ATTENTION)
    wiki_ced = m.alias_for(L.EVENTS, WIKIPEDIA_SOURCE)
    rows = cohort_results_metrics(spark, tables_dir)
    wiki = (F.coalesce(F.col(wiki_am), F.lit(0)) > 0) | (F.coalesce(F.col(wiki_ced), F.lit(0)) > 0)
    return rows.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.count("altmetric_queried").alias("n_attention"),
        F.count("paperbuzz_queried").alias("n_events"),
        F.count(F.when(wiki, F.lit(1))).alias("n_wikipedia"),
        F.sum(F.col(tw)).alias("tweeters"),
    )


def run_collection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collection run and provider: requests, answers and how long collection took."""
    logs = L.with_null_markers(L.provider_logs(read_table(spark, tables_dir, ATTENTION_LOG),
                                               read_table(spark, tables_dir, EVENTS_LOG)))
    start = run_time(F.col("run_id"))
    return (
        logs.groupBy("provider", "run_id")
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            F.count("resp").alias("n_answered"),
            F.max("ts").alias("last_ts"),
        )
        .select(
            "provider", "run_id", "n_requests", "n_answered",
            (F.col("n_answered") / F.col("n_requests")).alias("answered_share"),
            (F.timestamp_diff("MICROSECOND", start, F.col("last_ts")) / F.lit(3.6e9)).alias("hours_to_last"),
        )
    )


def provider_disagreement_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article rows of the newest run where the providers report different counts of one kind.

    One row per article row and shared metric (tweeters, Wikipedia, Reddit)
    that both providers answered with a count and where the counts differ;
    ``gap`` is the events count minus the attention count.  Metrics whose
    field or source is not mapped are left out.  The unpivot is a narrow
    projection of the article metrics, so it adds no shuffle.
    """
    m = mappings(spark, tables_dir)
    mapped_att = {f for _, f in m.attention}
    mapped_ev = {f for _, f in m.events}
    shared = [(name, m.alias_for(L.ATTENTION, f), m.alias_for(L.EVENTS, src))
              for name, f, src in SHARED_COUNTS if f in mapped_att and src in mapped_ev]
    if not shared:
        return spark.createDataFrame(
            [], "record_id long, pmid long, doi string, metric string, "
                "attention_count long, events_count long, gap long")
    run = newest_run_id(_records(spark, tables_dir))
    rows = article_metrics_for(spark, tables_dir, run).where(F.col("pmid").isNotNull())
    pairs = F.inline(F.array(*[
        F.struct(F.lit(name).alias("metric"), F.col(a).alias("attention_count"), F.col(e).alias("events_count"))
        for name, a, e in shared
    ]))
    return (
        rows.select("record_id", "pmid", "doi", pairs)
        .where(F.col("attention_count") != F.col("events_count"))
        .withColumn("gap", F.col("events_count") - F.col("attention_count"))
    )


def top_journals_by_attention(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` journals per cohort of the newest run whose merged articles have the most tweeters.

    The newest run is normalized once: its metrics carry the journal, are
    merged per cohort, then summed per (cohort, journal).  The ranking window
    runs over those aggregated rows, so a cohort's group is bounded by its
    number of journals, and the top-k limit applies before the shuffle.
    Articles without a journal are left out; journals whose articles have no
    tweeter count rank last.
    """
    m = mappings(spark, tables_dir)
    tw = m.alias_for(L.ATTENTION, TWEETERS)
    records = _records(spark, tables_dir)
    run = newest_run_id(records)
    this_run = F.col("run_id") == F.lit(run)
    rows = M.article_metrics(A.normalize_articles(records.where(this_run)),
                             read_table(spark, tables_dir, ATTENTION_LOG).where(this_run),
                             read_table(spark, tables_dir, EVENTS_LOG).where(this_run), m, carry=["journal"])
    merged = C.cohort_results(rows.select("record_id", "part", "pmid", "journal", tw), searches(spark, tables_dir))
    per_journal = (
        merged.where(F.col("journal").isNotNull())
        .groupBy("cohort", "journal")
        .agg(F.count(F.lit(1)).alias("n_articles"), F.sum(tw).alias("tweeters"))
    )
    w = Window.partitionBy("cohort").orderBy(F.col("tweeters").desc_nulls_last(), "journal")
    return (
        per_journal.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("cohort", "rank", "journal", "n_articles", "tweeters")
    )
