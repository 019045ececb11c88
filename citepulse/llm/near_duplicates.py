"""Near-duplicate documents by MinHash bands and sequential Bayesian verification.

Documents are sets of word shingles.  Equal sets are one class from the start.
Classes that share a band of their MinHash signature are candidates.  Their
signatures are compared batch by batch, and a pair is dropped as soon as its
similarity is unlikely, by the posterior, to reach the threshold.  What is
left is verified on the full shingle sets, so no false link remains.

A band can be shared by many copies of one text.  Comparing all of them would
grow with the square of their number, so each is first compared with the
band's smallest member.  Only where that leaves several components in a band
are members outside its largest component compared with the others, in blocks
that pass on similar pairs alone.

Texts that are null or without words have no shingles and are linked with
nothing.  Rows with a null id take no part in any link and are kept.
"""

from __future__ import annotations

from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citepulse.llm.components import components
from citepulse.llm.staging import staged
from citepulse.llm.words import hashed_words, mixed, slices

BANDS, ROWS = 32, 5
BATCH = 32
MISS = 1e-5
BLOCK = 2048
PERCENT = 80

_RANDOM = np.random.default_rng(8)
_TIMES = _RANDOM.integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)
_PLUS = _RANDOM.integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """The sorted distinct hashes of a text's word shingles; a shorter text is one shingle."""
    if not len(words):
        return words
    size = min(size, len(words))
    out = words[: len(words) - size + 1]
    for k in range(1, size):
        out = mixed(out * np.uint64(0x9E3779B97F4A7C15) + words[k : len(words) - size + 1 + k])
    return np.unique(mixed(out + np.uint64(size)))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set, 32 bits each."""
    least = np.full(BANDS * ROWS, ~np.uint64(0))
    for first in range(0, len(shingles), 1024):
        part = shingles[first : first + 1024, None] * _TIMES + _PLUS
        np.minimum(least, part.min(axis=0), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def shingled(batch: pa.RecordBatch, size: int):
    """Row number and shingle set of each text of a batch."""
    done = 0
    for part in slices(batch):
        words, at = hashed_words(part.column("text"), lower=True)
        for k in range(len(part)):
            yield done + k, shingle_set(words[at[k] : at[k + 1]], size)
        done += len(part)


def text_set(text: str, size: int) -> np.ndarray:
    """The shingle set of one text."""
    return shingle_set(hashed_words(pa.array([text], pa.string()), lower=True)[0], size)


def document_signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, the size and two 64-bit digests of its set, its signature and its band keys."""

    def signed(batches):
        for batch in batches:
            rows = []
            for _, found in shingled(batch, shingle_words):
                sums = (int(found.sum(dtype=np.uint64)), int(np.bitwise_xor.reduce(mixed(found * np.uint64(3))))) if len(found) else (0, 0)
                least = signature(found) if len(found) else np.zeros(0, np.uint32)
                keys = least.reshape(-1, ROWS).astype(np.uint64)
                key = np.zeros(len(keys), np.uint64)
                for k in range(ROWS):
                    key = mixed(key * np.uint64(31) + keys[:, k] + np.uint64(1))
                rows.append((len(found), *(np.array(sums, np.uint64).view(np.int64)), (least & np.uint32(0xFFFF)).astype("<u2").tobytes(),
                             (key + np.arange(len(key), dtype=np.uint64)).view(np.int64)))
            columns = list(zip(*rows)) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.binary()), pa.array(columns[4], pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "digest", "digest2", "signature", "bands"])

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"]).mapInArrow(
        signed, "doc_id long, n_shingles long, digest long, digest2 long, signature binary, bands array<long>")


@cache
def fewest_matches(seen: int) -> int:
    """The fewest equal values among the first ``seen`` that leave a similar pair more likely than ``MISS``.

    With an even prior, the posterior of the similarity is a beta distribution,
    whose upper tail is a binomial sum.
    """
    t = PERCENT / 100
    likely = lambda equal: sum(comb(seen + 1, k) * t**k * (1 - t) ** (seen + 1 - k) for k in range(equal + 1)) >= MISS
    return next(equal for equal in range(seen + 1) if likely(equal))


def likely(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The rows where two arrays of signatures leave a similarity of the threshold possible."""
    n = BANDS * ROWS
    rows, equal = np.arange(len(right)), np.zeros(len(right), np.int64)
    for first in range(0, n, BATCH):
        here = left[:, first : first + BATCH] if len(left) == 1 else left[rows, first : first + BATCH]
        equal = equal + (here == right[rows, first : first + BATCH]).sum(axis=1)
        enough = equal >= fewest_matches(min(n, first + BATCH))
        rows, equal = rows[enough], equal[enough]
    return rows


def signatures_of(batch: pa.RecordBatch | pa.Table, column: str) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column(column).to_pylist()), "<u2").reshape(-1, BANDS * ROWS)


def likely_pairs(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    """The pairs whose signatures leave a similarity of the threshold possible."""

    def pruned(batches):
        for batch in batches:
            yield batch.select(["a", "b"]).take(pa.array(likely(signatures_of(batch, "x"), signatures_of(batch, "y"))))

    of = lambda node, name: signatures.select(F.col("doc_id").alias(node), F.col("signature").alias(name))
    return pairs.join(of("a", "x"), "a").join(of("b", "y"), "b").select("a", "b", "x", "y").mapInArrow(pruned, "a long, b long")


def similar_among(one: np.ndarray, sets: list[np.ndarray]) -> np.ndarray:
    """Which of the non-empty ``sets`` are similar enough to ``one``."""
    sizes = np.array(list(map(len, sets)))
    every = np.concatenate(sets)
    at = np.minimum(np.searchsorted(one, every), len(one) - 1)
    both = np.add.reduceat((one[at] == every).astype(np.int64), np.cumsum(sizes) - sizes)
    return 100 * both >= PERCENT * (len(one) + sizes - both)


def similar_across(members: DataFrame, signatures: DataFrame, docs: DataFrame, shingle_words: int) -> DataFrame:
    """Similar pairs between different components that met in some band.

    ``members`` has ``main``, the largest component of a band, with the
    ``doc_id`` and ``component`` of all that met it.  Those outside it are compared
    with all others, in blocks of bounded size, by signature and then by full set.
    """
    sizes = members.groupBy("main").agg(
        F.ceil(F.count("*") / BLOCK).alias("columns"), F.ceil(F.sum((F.col("component") != F.col("main")).cast("int")) / BLOCK).alias("lines"))
    placed = members.join(sizes, "main").join(signatures, "doc_id").join(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), "doc_id")
    at = lambda n: F.pmod(F.xxhash64("doc_id"), n)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    values = ["doc_id", "component", "signature", "text"]
    outside = placed.filter("component != main").select("main", at(F.col("lines")).alias("line"), every("columns").alias("column"), *values)
    others = placed.select("main", every("lines").alias("line"), at(F.col("columns")).alias("column"), *values)

    def compared(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            x, y = signatures_of(left, "signature"), signatures_of(right, "signature")
            names, groups = (right.column(c).to_numpy() for c in ("doc_id", "component"))
            texts = right.column("text")
            sets: dict[int, np.ndarray] = {}
            for k, (doc_id, component, text) in enumerate(zip(*(left.column(c).to_pylist() for c in ("doc_id", "component", "text")))):
                rows = likely(x[k : k + 1], y)
                rows = rows[groups[rows] != component]
                if len(rows):
                    for row in rows:
                        if row not in sets:
                            sets[row] = text_set(texts[row].as_py(), shingle_words)
                    near = names[rows[similar_among(text_set(text, shingle_words), [sets[row] for row in rows])]]
                    found.append(np.stack([np.maximum(near, doc_id), np.minimum(near, doc_id)]))
        pairs = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
        return pa.table({"a": pa.array(pairs[0], pa.int64()), "b": pa.array(pairs[1], pa.int64())})

    cell = ["main", "line", "column"]
    others = others.toDF(*cell, *values)  # fresh columns, as both sides come from one table
    return outside.groupBy(*cell).cogroup(others.groupBy(*cell)).applyInArrow(compared, "a long, b long").distinct()


def similar_pairs(pairs: DataFrame, docs: DataFrame, shingle_words: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""

    def verified(batches):
        for batch in batches:
            for first in range(0, len(batch), 512):
                part = batch.slice(first, 512)
                left, right = ([found for _, found in shingled(pa.RecordBatch.from_arrays([part.column(c)], names=["text"]), shingle_words)]
                               for c in ("x", "y"))
                keep = [similar_among(x, [y])[0] for x, y in zip(left, right)]
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    of = lambda node, name: docs.select(F.col("doc_id").cast("long").alias(node), F.col("text").alias(name))
    return pairs.join(of("a", "x"), "a").join(of("b", "y"), "b").select("a", "b", "x", "y").mapInArrow(verified, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5) -> DataFrame:
    """Per row of ``docs`` its id, the size of its set, its component and whether it is kept.

    A component is named by its smallest document, which is the one kept.
    """
    signed = staged(document_signatures(docs, shingle_words), "signatures")
    usable = signed.filter("n_shingles > 0 and doc_id is not null")
    same = ["n_shingles", "digest", "digest2"]
    classes = staged(usable.groupBy(*same).agg(F.min("doc_id").alias("rep")), "classes")
    firsts = usable.join(classes, same).filter("doc_id = rep").dropDuplicates(["doc_id", *same])
    firsts = staged(firsts.select("doc_id", "signature", "bands"), "class-signatures")
    shared = Window.partitionBy("band")
    signatures, texts = firsts.select("doc_id", "signature"), docs.select("doc_id", "text")

    members = firsts.select(F.explode("bands").alias("band"), "doc_id").withColumns({
        "first": F.min("doc_id").over(shared), "last": F.max("doc_id").over(shared)})
    members = staged(members.filter("first < last").select("band", "doc_id", "first"), "bands")
    pairs = members.filter("doc_id > first").select(F.col("doc_id").alias("a"), F.col("first").alias("b")).distinct()
    stars = staged(similar_pairs(staged(likely_pairs(pairs, signatures), "likely-pairs"), texts, shingle_words), "similar-pairs")

    grouped = staged(components(stars), "components")
    named = members.join(grouped, F.col("doc_id") == F.col("node"), "left").select(
        "band", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    counts = named.groupBy("band", "component").agg(F.count("*").alias("n"))
    largest = counts.groupBy("band").agg(
        F.max(F.struct("n", "component"))["component"].alias("main"), F.count("*").alias("parts"), F.sum("n").alias("all"))
    open_ = largest.filter("parts > 1 and all > 2")  # two members have been compared
    split = staged(named.join(open_, "band").select("main", "doc_id", "component").distinct(), "split-bands")
    more = staged(similar_across(split, signatures, texts, shingle_words), "similar-pairs")
    final = staged(components(stars.union(more)), "components")

    placed = signed.join(classes, same, "left").join(final, F.col("rep") == F.col("node"), "left")
    component = F.coalesce("component", "rep", "doc_id")
    return placed.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
