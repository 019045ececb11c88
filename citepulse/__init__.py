"""citepulse: online-attention metrics for research articles, as Spark jobs.

The package turns nested citation records into typed article tables, selects
named cohorts with word searches, joins each article to the first answer of
two attention providers and publishes deduplicated metadata and metrics per
cohort and collection run.  Every step is an ordinary DataFrame transformation
so that Catalyst plans it and the cluster scales it.

Layout:
    functions/  Column builders (text rules, run ids, JSON payloads)
    sources/    Readers: parquet tables, XML and JSON batches, stage CSVs
    sinks/      Writers: partitioned snapshots, stage CSVs, published results
    operators/  DataFrame -> DataFrame steps (articles, cohorts, logs, metrics)
    plans/      End-to-end jobs taking (spark, tables_dir)
    streaming/  Structured Streaming variants of the log processing
"""

__version__ = "0.1.0"
