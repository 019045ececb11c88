"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept, as read back from
storage, and all but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citepulse.llm import line_dedup, mixing, near_duplicates, packing, quality_rules
from citepulse.llm.queries import SOURCE_WEIGHTS, tokenizer_file
from citepulse.llm.staging import staged
from citepulse.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the documents that the quality rules reject; those without an id stay if any of them passes."""
    kept = quality_rules.judge_documents(docs).filter("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Remove lines that nearly repeat an earlier one."""
    return line_dedup.without_repeats(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    dropped = near_duplicates.near_duplicates(docs).filter("not kept").select(F.col("doc_id").alias("dropped_id")).distinct()
    return docs.join(dropped, F.col("doc_id") == F.col("dropped_id"), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share of the words."""
    return mixing.mix_documents(docs, SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the documents into token sequences."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", keep_one_of_each),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored before the next stage reads it."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
