"""Hard negatives: rows of other labels that score close to, but below, an anchor's best rows of its own label.

Vectors become whole numbers, so scores are exact inner products and come out
the same on every machine.  Each is found from the products of the vectors'
remainders by a few small primes, which fit 32-bit floats without rounding and
so run as fast matrix products; the Chinese remainder theorem gives the signed
score back.

All rows are dealt to blocks and the anchors stream past each of them, so a
task holds one block.  The first pass finds the positives, the second the
negatives in the score window of each positive.

Rows with a null id, label, vector or component take no part, nor do those with
a component that isn't finite or a length of 2**31 or more in whole numbers.
Shorter vectors count as ending in zeros.  Of repeated rows each counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import isqrt, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citepulse.llm.staging import staged

BLOCKS = 16  # at least
BLOCK_VALUES = 1 << 20
TOGETHER = 64  # anchors that meet a block at once
COLUMNS = 1 << 14  # components summed before the next remainder
EXACT = 1 << 24  # whole numbers up to here are exact in 32-bit floats


def moduli(components: int, largest: int) -> list[int]:
    """Primes whose remainders give back every product up to ``largest``, either sign, over so many components."""
    most = 2 * isqrt(EXACT // max(1, min(components, COLUMNS))) + 1
    chosen: list[int] = []
    for n in range(min(most, 1023), 2, -2):
        if all(n % k for k in range(3, isqrt(n) + 1, 2)):
            chosen.append(n)
            if prod(chosen) > 2 * largest:
                break
    return chosen


def remainder(values: np.ndarray, prime: int) -> np.ndarray:
    """The remainder nearest to zero."""
    half = prime // 2
    return (values + half) % prime - half


class Block:
    """Rows that anchors are scored against: ids, labels and the remainders of their vectors."""

    def __init__(self, rows: pa.Table, primes: list[int]):
        self.primes = primes
        self.row, self.id, self.label = (rows.column(name).to_numpy() for name in ("row", "vec_id", "label"))
        values = matrix(rows)
        self.parts = [remainder(values, p).astype(np.float32).T for p in primes]

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """The exact inner product of each anchor with each row."""
        total, scale = np.zeros((len(anchors), len(self.id)), np.int64), 1
        for prime, part in zip(self.primes, self.parts):
            own, found = remainder(anchors, prime).astype(np.float32), 0
            for first in range(0, max(1, own.shape[1]), COLUMNS):
                found = found + (own[:, first : first + COLUMNS] @ part[first : first + COLUMNS]).astype(np.int64)
            # The next digit of the score in the mixed radix of the primes; only the last sum can pass 64 bits, and wraps back.
            total += remainder((found - total) % prime * pow(scale, -1, prime), prime) * scale
            scale *= prime
        return total


def matrix(rows: pa.Table) -> np.ndarray:
    return rows.column("whole").combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


def nearest_alike(block: Block, scores: np.ndarray, anchor: dict, wanted: int) -> Iterator[tuple]:
    """The best other rows of the anchor's label."""
    alike = np.flatnonzero((block.label == anchor["label"]) & (block.row != anchor["row"]))
    for k in alike[np.argsort(-scores[alike], kind="stable")[:wanted]]:
        yield anchor["row"], 0, block.id[k], scores[k]


def nearest_unlike(block: Block, scores: np.ndarray, anchor: dict, wanted: int) -> Iterator[tuple]:
    """For each window of scores, from its highest to its lowest, the best rows of other labels."""
    unlike = np.flatnonzero(block.label != anchor["label"])
    unlike = unlike[np.argsort(-scores[unlike], kind="stable")]
    falling = -scores[unlike]
    for n, window in enumerate(anchor["windows"]):
        first, last = np.searchsorted(falling, -window["highest"]), np.searchsorted(falling, -window["lowest"], "right")
        for k in unlike[first : min(last, first + wanted)]:
            yield anchor["row"], n, block.id[k], scores[k]


def met(rows: DataFrame, anchors: DataFrame, blocks: int, primes: list[int], choose: Callable, wanted: int) -> DataFrame:
    """What ``choose`` takes for each anchor from all rows: the best ``wanted`` of each anchor and window."""
    windows = "array<struct<highest:bigint,lowest:bigint>>"
    placed = rows.withColumns({"windows": F.lit(None).cast(windows), "asks": F.lit(False), "block": F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int")})
    asking = anchors.withColumns({"asks": F.lit(True), "block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))})
    # A block's rows come before the anchors, by id, so that ties keep that order.
    ordered = placed.unionByName(asking, allowMissingColumns=True).repartitionById(blocks, "block").sortWithinPartitions("block", "asks", "vec_id", "row")

    def chosen(batches):
        number, held, block = None, [], None
        for batch in batches:
            at, asks = batch.column("block").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((at[1:] != at[:-1]) | (asks[1:] != asks[:-1])) + 1
            for first, last in zip([0, *cuts], [*cuts, len(batch)]):
                part = pa.Table.from_batches([batch.slice(first, last - first)])
                if not len(part):
                    continue
                if at[first] != number:
                    number, held, block = at[first], [], None
                if not asks[first]:
                    held.append(part)
                elif held or block:
                    if held:
                        block, held = Block(pa.concat_tables(held), primes), []
                    for start in range(0, len(part), TOGETHER):
                        some = part.slice(start, TOGETHER)
                        scores = block.scores(matrix(some))
                        details = some.select(["row", "label", "windows"]).to_pylist()
                        picks = [pick for own, anchor in zip(scores, details) for pick in choose(block, own, anchor, wanted)]
                        if picks:
                            types = pa.int64(), pa.int32(), pa.int64(), pa.int64()
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*picks), types)], names=["row", "window", "vec_id", "score"])

    found = ordered.mapInArrow(chosen, "row long, window int, vec_id long, score long")
    best = Window.partitionBy("row", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= wanted)


def share(score: str, percent: int, up: bool) -> Column:
    """A percentage of a whole score, rounded up or down, without leaving 64 bits."""
    rounded = F.ceil if up else F.floor
    return F.floor(F.expr(f"{score} div 100")) * percent + rounded(F.expr(f"({score} % 100) * {percent}") / 100)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """For each row of ``vectors`` where ``anchors`` holds, and each of its positives, the best negatives in the window.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``, whose components
    become whole numbers after multiplication by ``scale``.  The positives are the anchor's best
    other rows of its label; a negative has another label and a score within
    ``percent`` of the positive's.  Ties go to the smaller id.
    """
    component = lambda x: F.floor(x.cast("double") * scale)
    finite = "forall(embedding, x -> coalesce(abs(x) < double('infinity') and not isnan(x), false))"
    length = F.aggregate("whole", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    rows = vectors.select(vectors["vec_id"].cast("long").alias("vec_id"), vectors["label"].cast("long").alias("label"), "embedding",
                          F.coalesce(anchors, F.lit(False)).alias("anchor"))
    rows = rows.filter(f"vec_id is not null and label is not null and embedding is not null and {finite}")
    rows = rows.select("vec_id", "label", "anchor", F.transform("embedding", component).alias("whole"), F.monotonically_increasing_id().alias("row"))
    rows = staged(rows.withColumn("length", length).filter(F.col("length") < 2.0**62), "whole-vectors")
    count, components, largest = rows.agg(F.count("*"), F.max(F.size("whole")), F.max("length")).first()
    components = max(1, components or 0)
    primes = moduli(components, int(largest or 0) + 1)
    blocks = max(BLOCKS, -(-count * components // BLOCK_VALUES))
    rows = rows.withColumn("whole", F.concat("whole", F.array_repeat(F.lit(0).cast("long"), F.lit(components) - F.size("whole"))))

    asking = rows.filter("anchor").select("row", "vec_id", "label", "whole")
    rows = rows.select("row", "vec_id", "label", "whole")
    alike = staged(met(rows, asking, blocks, primes, nearest_alike, positives), "positives")
    window = F.struct(F.col("rank"), share("score", percent[1], up=False).alias("highest"), share("score", percent[0], up=True).alias("lowest"))
    windows = alike.groupBy("row").agg(F.transform(F.array_sort(F.collect_list(window)), lambda w: F.struct(w["highest"].alias("highest"), w["lowest"].alias("lowest"))).alias("windows"))
    unlike = met(rows, asking.join(windows, "row"), blocks, primes, nearest_unlike, negatives)

    found = unlike.select("row", (F.col("window") + 1).alias("place"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    known = alike.select("row", F.col("rank").alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    names = asking.select("row", F.col("vec_id").alias("anchor_id"))
    return found.join(known, ["row", "place"]).join(names, "row").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
