"""The operators applied to whole tables, with the columns that users of the results read."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citepulse.llm import html_text, licences, line_dedup, mixing, near_duplicates, packing, personal_data, quality_model, quality_rules, sentence_pieces, token_alignment, vector_search
from citepulse.llm.staging import staged
from citepulse.sources.tables import read_table

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def tokenizer_file(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document the mix takes, repeats counted."""
    docs = read_table(spark, tables, "documents")
    sizes = mixing.staged(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"),
                                      mixing.document_key(F.col("text"), F.col("doc_id")).alias("key")), "sizes")
    mix = mixing.plan_mix(sizes, SOURCE_WEIGHTS)
    return mixing.drawn_documents(sizes, mix).select(
        "doc_id", "source", "size", "source_size", "target", (F.size("draws") * F.col("size")).alias("taken"))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document lies in which sequence, with a checksum of its ids."""
    pieces = packing.pack_documents(read_table(spark, tables, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def extracted_pages(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    texts = html_text.extract_pages(read_table(spark, tables, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def judged_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The rule counts and the verdict of the quality rules for every document."""
    return quality_rules.judge_documents(read_table(spark, tables, "documents"))


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """The known licences that each document states."""
    return licences.find_licences(read_table(spark, tables, "documents"), licences.known_licences(spark))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, by two-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, tables, "documents"), shingle_words=2)


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = read_table(spark, tables, "embeddings")
    return vector_search.nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), wanted=20)


def scored_documents(spark: SparkSession, tables: str) -> DataFrame:
    """A quality score for every document, learnt from two thirds of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, tables, "labels").filter(~held_out).select("doc_id", F.col("quality").alias("label"))
    scores = quality_model.score_documents(read_table(spark, tables, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document holds personal data, with counts and a digest of what the strict rules find."""
    found = personal_data.personal_spans(read_table(spark, tables, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.RULES), F.sha2(personal_data.written(F.col("base")), 256).alias("base_sha256"),
                        personal_data.written(F.col("spans")).alias("spans"))


def deduplicated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the lines that nearly repeat an earlier line of the corpus."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return line_dedup.without_repeats(docs).select("doc_id", "text", "removed", F.size("removed").alias("n_removed"))


def piece_encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How many pieces each document has, with digests of their ids and of the text that these give back."""
    model = tokenizer_file(PIECE_MODEL)
    encoded = read_table(spark, tables, "documents").select("doc_id", sentence_pieces.piece_ids(F.col("text"), model).alias("ids"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2(sentence_pieces.piece_text(F.col("ids"), model), 256).alias("decoded_sha256"))


def aligned_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how usual its links are in the corpus."""
    docs = read_table(spark, tables, "documents")
    groups = token_alignment.token_groups(docs, tokenizer_file(), tokenizer_file(PIECE_MODEL))
    digest = F.when(F.size("links") > 0, F.sha2("groups", 256)).otherwise("")
    groups = staged(groups.withColumn("groups_sha256", digest).drop("groups"), "token-groups")
    n_groups = F.size("links").cast("long")
    return groups.withColumn("strength", token_alignment.link_strength(groups)).select(
        "doc_id", "n_a", "n_b", n_groups.alias("n_groups"), n_groups.alias("n_links"),
        F.col("strength.best").alias("n_best"), F.col("strength.total").alias("count_sum"), "groups_sha256")
