"""The project's stored tables: one Parquet dataset per table in a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

CITATION_RECORDS = "citation_records"
CITATION_BATCHES = "citation_batches"
CITATION_JSON_BATCHES = "citation_json_batches"
ATTENTION_LOG = "attention_log"
EVENTS_LOG = "events_log"
ATTENTION_SOURCE = "attention_source"
EVENTS_SOURCE = "events_source"
DOI_LISTS = "doi_lists"
COHORT_SEARCHES = "cohort_searches"
FIELD_MAPPINGS = "field_mappings"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))
