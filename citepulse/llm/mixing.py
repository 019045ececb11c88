"""Mix sources to target weights.

Every source gets a share of the words, at most three times what it has.
Its documents lie in hashed blocks.  Whole passes over all blocks, then as many
further blocks as fit, fill the share; the last block is filled document by
document.  A splitting tree deals the block quotas to the output shards: each
node halves its draws by a multivariate hypergeometric choice and hands each
child its own range of each source's permuted blocks.  Documents are shuffled
within their shard.  Everything follows from hashes and a seed, so reruns agree.

Null and empty texts have size 0 and are never drawn.  Sources may be null.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citepulse.llm.staging import staged
from citepulse.llm.words import WORD

MAX_REPEATS = 3
BLOCK_WORDS = 1_000_000
SHARD_BLOCKS = 16


class Mix(NamedTuple):
    """``sources``: a row per source with its share; ``blocks``: a row per drawn block with its draws."""

    sources: DataFrame
    blocks: DataFrame


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def document_key(text: Column, doc_id: Column) -> Column:
    """The hash that places a document; equal rows stay together."""
    return F.xxhash64(doc_id, text)


def source_shares(sizes: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Each source's size and target; what a source can't fill goes to the others by weight.

    Sources are ordered by code point with null last and take the weights in
    turn.  The table has one row per source, which is what the windows sort.
    """
    totals = staged(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "sources")
    ranked = totals.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = ranked.withColumn("weight", F.get(cycle, F.col("source_no") % len(weights)))
    cap = F.col("source_size") * float(MAX_REPEATS)
    by_room = Window.orderBy(F.col("source_size") / F.col("weight"), "source_no")
    every = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(every) - F.coalesce(F.sum(cap).over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = left / F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    levels = ranked.withColumn("level", level)
    fits = F.when(F.col("level") * F.col("weight") <= cap, F.struct(F.col("source_size") / F.col("weight"), "source_no", "level"))
    return levels.withColumn("target", F.least(cap, F.col("weight") * F.min(fits).over(every)["level"])).select(
        "source", "source_no", "source_size", "target"
    )


def split_draws(quotas: np.ndarray, shards: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """First draw and number of draws of each source in one shard, down the splitting tree.

    A node's choice is seeded by its place in the tree, so all shards agree on it.
    """
    first, count = np.zeros_like(quotas), quotas.copy()
    low, high, node = 0, shards, 1
    while high - low > 1:
        middle = (low + high) // 2
        total = int(count.sum())
        taken = total * (middle - low) // (high - low)
        rng = np.random.default_rng([seed, node])
        left = rng.multivariate_hypergeometric(count, taken, method="marginals") if total else count.copy()
        if shard < middle:
            count, high, node = left, middle, 2 * node
        else:
            first, count, low, node = first + left, count - left, middle, 2 * node + 1
    return first, count


def dealt_draws(quotas: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """A row per block draw with its output shard; ``quotas`` has one row per source."""
    spark = quotas.sparkSession
    rows = quotas.orderBy("source_no").collect()  # one small row per source
    names = np.array([r.source_no for r in rows], np.int64)
    counts = np.array([r.draws for r in rows], np.int64)
    shards = max(1, -(-int(counts.sum()) // shard_blocks))

    def ranges(batches):
        for batch in batches:
            for shard in batch["id"]:
                first, count = split_draws(counts, shards, int(shard), seed)
                some = count > 0
                yield pd.DataFrame({"source_no": names[some], "shard": shard, "first": first[some], "n": count[some]})

    leaves = spark.range(shards).mapInPandas(ranges, "source_no long, shard long, first long, n long")
    return leaves.select("source_no", "shard", F.explode(F.expr("sequence(first, first + n - 1)")).alias("draw"))


def plan_mix(sizes: DataFrame, weights: tuple[float, ...], block_words: int = BLOCK_WORDS,
             shard_blocks: int = SHARD_BLOCKS, seed: int = 7) -> Mix:
    """Decide what the mix takes; ``sizes`` has ``source``, ``size`` and ``key`` of each document."""
    sources = source_shares(sizes, weights).withColumns({
        "n_blocks": F.ceil(F.greatest(F.col("source_size"), F.lit(1)) / F.lit(block_words)),
        "wanted": F.round("target").cast("long"),
    })
    sources = staged(sources.withColumn("passes", F.expr("if(source_size = 0, 0, wanted div source_size)")).withColumn(
        "rest", F.col("wanted") - F.col("passes") * F.col("source_size")), "shares")

    placed = in_blocks(sizes.filter("size > 0"), sources)
    totals = placed.groupBy("source_no", "block").agg(F.sum("size").alias("words"))
    numbers = sources.select("source_no", "n_blocks", "passes", "rest")
    order = Window.partitionBy("source_no").orderBy("block")
    blocks = (
        totals.join(numbers, "source_no")
        .withColumn("before", F.sum("words").over(order) - F.col("words"))
        .withColumn("room", F.col("rest") - F.col("before"))
        .withColumn("place", F.row_number().over(order) - 1)
        .withColumn("n_full", F.count("*").over(Window.partitionBy("source_no")))
    )
    blocks = staged(blocks, "blocks")

    last = blocks.filter("room > 0 and room < words").select("source_no", "block", "room")
    units = placed.join(last, ["source_no", "block"]).groupBy("source_no", "block", "room", "key").agg(F.sum("size").alias("size"))
    # Documents in hash order, each taken if it still fits: a block's few thousand at most.
    chosen = units.groupBy("source_no", "block", "room").agg(F.sort_array(F.collect_list(F.struct("key", "size"))).alias("units")).select(
        "source_no", "block",
        F.expr("""aggregate(units, struct(room as room, cast(array() as array<bigint>) as taken),
            (a, u) -> if(u.size <= a.room, struct(a.room - u.size as room, array_append(a.taken, u.key) as taken), a)).taken""").alias("chosen"),
    )

    quotas = blocks.groupBy("source_no").agg(
        (F.max("passes") * F.max("n_full") + F.sum(F.when(F.col("room") > 0, 1).otherwise(0))).alias("draws"))
    draws = dealt_draws(quotas, shard_blocks, seed)
    sized = draws.join(blocks.groupBy("source_no").agg(F.max("n_full").alias("n_full")), "source_no")
    drawn = sized.select("source_no", (F.col("draw") % F.col("n_full")).alias("place"), F.struct(
        F.expr("draw div n_full").alias("pass"), "shard").alias("draw"))
    drawn = drawn.groupBy("source_no", "place").agg(F.sort_array(F.collect_list("draw")).alias("draws"))
    out = blocks.join(drawn, ["source_no", "place"]).join(chosen, ["source_no", "block"], "left")
    return Mix(sources, staged(out.select("source_no", "block", "passes", "draws", "chosen"), "draws"))


def in_blocks(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """Documents with ``source_no`` and ``block``; needs ``source`` and ``key``."""
    at = sources.select(F.col("source").alias("_source"), "source_no", "n_blocks", "source_size", "target")
    return docs.join(at, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "block", F.pmod("key", "n_blocks")).drop("_source", "n_blocks")


def drawn_documents(docs: DataFrame, mix: Mix) -> DataFrame:
    """Every document with ``draws``, the passes and shards that take it (empty: none), and its source's numbers."""
    placed = in_blocks(docs, mix.sources).join(mix.blocks, ["source_no", "block"], "left")
    fits = "coalesce(filter(draws, d -> d.pass < passes or chosen is null or array_contains(chosen, key)), array())"
    return placed.withColumn("draws", F.expr(f"if(size > 0, {fits}, array())")).drop("source_no", "block", "passes", "chosen")


def mix_documents(docs: DataFrame, weights: tuple[float, ...], block_words: int = BLOCK_WORDS,
                  shard_blocks: int = SHARD_BLOCKS, seed: int = 7) -> DataFrame:
    """The mix itself: the rows of ``docs``, some repeated, in shuffled shards.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are kept.
    """
    columns = docs.columns
    held = docs.select(F.struct(*[docs[c] for c in columns]).alias("doc"))
    held = held.select("doc", F.col("doc.source").alias("source"), word_count(F.col("doc.text")).alias("size"),
                       document_key(F.col("doc.text"), F.col("doc.doc_id")).alias("key"))
    mix = plan_mix(staged(held.select("source", "size", "key"), "sizes"), weights, block_words, shard_blocks, seed)
    taken = drawn_documents(held, mix).select("doc", "key", F.explode("draws").alias("draw"))
    dealt = taken.select("doc", F.col("draw.shard").alias("shard"), F.xxhash64("key", "draw", F.lit(seed)).alias("order"))
    return dealt.repartition(F.col("shard")).sortWithinPartitions("shard", "order").select("doc.*")
