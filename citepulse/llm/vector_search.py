"""Nearest neighbours by inner product from navigable small-world graphs.

Vectors are dealt at random to shards.  Each shard's task builds a hierarchical
navigable small-world graph as flat neighbour arrays, then streams the queries
through it and passes on its best; the best of all shards are merged.  To turn
largest inner product into smallest distance, vectors get one more component
that brings all to the same length.  Links are chosen by distances from
component differences, so one very long vector doesn't round away how the others
differ.  Equal vectors are one node of the graph.

Vectors that are null, zero, or hold null or non-finite components take no
part, nor do rows with a null id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LINKS = 16  # neighbours of a node; twice as many on the lowest level
BREADTH = 96  # candidates kept while searching
SHARDS, SHARD_ROWS = 8, 250_000
TOGETHER = 512  # vectors that search the graph in step


def products(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Inner products of each vector with its own row of others."""
    return np.einsum("ij,ikj->ik", one, others)


def closeness(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Negative squared distances of each vector to its own row of others."""
    apart = others - one[:, None]
    return -np.einsum("ikj,ikj->ik", apart, apart)


class Graph:
    """A hierarchical navigable small-world graph over vectors.

    ``levels[l]`` holds a row of neighbours for each node, -1 where there are
    fewer.  Searches run for many vectors at once, one step of each at a time.
    """

    def __init__(self, vectors: np.ndarray, seed: int = 1):
        self.vectors = vectors
        n = len(vectors)
        height = np.minimum((-np.log(np.random.default_rng(seed).random(n)) / np.log(LINKS)).astype(int), 6)
        height[0] = height.max(initial=0)  # the entry stands on every level
        self.levels = [np.full((n, LINKS * (2 if level == 0 else 1)), -1, np.int32) for level in range(int(height[0]) + 1)] if n else []
        done = 1
        while done < n:
            new = np.arange(done, min(n, done + min(TOGETHER, max(1, done))))
            entry = np.zeros(len(new), np.int64)
            for level in range(len(self.levels) - 1, -1, -1):
                here = height[new] >= level
                found, near = self.search(vectors[new], entry, level, BREADTH if here.any() else 1)
                entry = found[:, 0]
                if here.any():
                    self.join(level, new[here], found[here], near[here])
            done += len(new)

    def search(self, queries: np.ndarray, entry: np.ndarray, level: int, breadth: int, measure=closeness) -> tuple[np.ndarray, np.ndarray]:
        """The nearest nodes found on a level for each query, nearest first, with their measure; -1 for none."""
        links, m = self.levels[level], len(queries)
        rows = np.arange(m)
        found = np.full((m, breadth), -1, np.int64)
        near = np.full((m, breadth), -np.inf, np.float32)
        open_ = np.zeros((m, breadth), bool)
        found[:, 0], open_[:, 0] = entry, True
        near[:, 0] = measure(queries, self.vectors[entry][:, None])[:, 0]
        seen = np.zeros((m, len(links)), bool)
        seen[rows, entry] = True
        active = rows
        while len(active):
            best = np.where(open_[active], near[active], -np.inf).argmax(axis=1)
            going = open_[active, best]
            active, best = active[going], best[going]
            if not len(active):
                break
            open_[active, best] = False
            next_ = links[found[active, best]].astype(np.int64)
            fresh = (next_ >= 0) & ~seen[active[:, None], next_]
            seen[active[:, None], np.where(fresh, next_, entry[active][:, None])] = True
            measured = np.where(fresh, measure(queries[active], self.vectors[next_]), -np.inf)
            all_near = np.concatenate([near[active], measured], axis=1)
            order = np.argsort(-all_near, axis=1, kind="stable")[:, :breadth]
            at = np.arange(len(active))[:, None]
            near[active] = all_near[at, order]
            found[active] = np.concatenate([found[active], np.where(fresh, next_, -1)], axis=1)[at, order]
            open_[active] = np.concatenate([open_[active], fresh], axis=1)[at, order]
        return found, near

    def spread(self, node: np.ndarray, found: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
        """Choose neighbours: those nearer to the node than to a chosen one come first, the nearest others fill up."""
        out = np.full((len(node), most), -1, np.int32)
        vectors = self.vectors[found]
        chosen = np.zeros(found.shape, bool)
        valid = (found >= 0) & np.isfinite(near)
        for k in range(found.shape[1]):
            hidden = (chosen & (closeness(vectors[:, k], vectors) > near[:, k : k + 1])).any(axis=1)
            chosen[:, k] = valid[:, k] & ~hidden & (chosen.sum(axis=1) < most)
        order = np.argsort(np.where(chosen, 0, np.where(valid, 1, 2)), axis=1, kind="stable")[:, :most]
        at = np.arange(len(node))[:, None]
        out[:, : order.shape[1]] = np.where(valid[at, order], found[at, order], -1)
        return out

    def join(self, level: int, new: np.ndarray, found: np.ndarray, near: np.ndarray) -> None:
        """Link new nodes with what their search found, both ways."""
        links = self.levels[level]
        most = links.shape[1]
        width = min(found.shape[1], 3 * LINKS)
        links[new] = self.spread(new, found[:, :width], near[:, :width], most)
        ends = links[new].ravel()
        starts = np.repeat(new, most)[ends >= 0]
        ends = ends[ends >= 0]
        order = np.argsort(ends, kind="stable")
        ends, starts = ends[order], starts[order]
        nodes, first, count = np.unique(ends, return_index=True, return_counts=True)
        for low in range(0, len(nodes), 4096):
            part, begin, n = nodes[low : low + 4096], first[low : low + 4096], count[low : low + 4096]
            more = np.full((len(part), int(n.max())), -1, np.int64)
            place = np.arange(int(n.max()))[None, :] < n[:, None]
            more[place] = starts[begin[0] : begin[-1] + n[-1]]
            every = np.concatenate([links[part].astype(np.int64), more], axis=1)
            close = np.where(every >= 0, closeness(self.vectors[part], self.vectors[every]), -np.inf)
            order = np.argsort(-close, axis=1, kind="stable")[:, : 3 * LINKS]
            at = np.arange(len(part))[:, None]
            links[part] = self.spread(part, every[at, order], close[at, order], most)

    def nearest(self, queries: np.ndarray, breadth: int) -> np.ndarray:
        """The nodes of largest inner product with each query, largest first."""
        entry = np.zeros(len(queries), np.int64)
        for level in range(len(self.levels) - 1, 0, -1):
            entry = self.search(queries, entry, level, 1, products)[0][:, 0]
        return self.search(queries, entry, 0, breadth, products)[0]


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class Shard:
    """One shard's distinct vectors, their graph and the ids of each vector."""

    def __init__(self, names: np.ndarray, vectors: np.ndarray, longest: float):
        self.values, self.of = np.unique(vectors, axis=0, return_inverse=True)
        order = np.lexsort((names, self.of.ravel()))
        self.names, self.first = names[order], np.searchsorted(self.of.ravel()[order], np.arange(len(self.values) + 1))
        square = (self.values.astype(np.float64) ** 2).sum(axis=1, keepdims=True)
        # The added component less the greatest length: distances stay, and it is small for all but long vectors.
        rest = -square / (longest + np.sqrt(np.maximum(0, longest**2 - square)))
        order = np.random.default_rng(2).permutation(len(self.values))
        self.order, self.graph = order, Graph(np.hstack([self.values, rest]).astype(np.float32)[order])

    def best(self, queries: np.ndarray, ids: np.ndarray, wanted: int) -> tuple[list, list, list]:
        """Query, neighbour and exact score of the best ``wanted`` of each query, its own row apart."""
        wide = np.hstack([queries, np.zeros((len(queries), 1), queries.dtype)]).astype(np.float32)
        out: tuple[list, list, list] = ([], [], [])
        for first in range(0, len(queries), TOGETHER):
            found = self.graph.nearest(wide[first : first + TOGETHER], max(BREADTH, 2 * wanted))
            for k, nodes in enumerate(found, first):
                nodes = self.order[nodes[nodes >= 0]]
                scores = (self.values[nodes].astype(np.float64) * queries[k].astype(np.float64)).sum(axis=1)
                # Of equal vectors the smallest ids win, so no more than were asked for are needed.
                names = [self.names[self.first[node] : min(self.first[node + 1], self.first[node] + wanted + 1)] for node in nodes]
                score, name = np.repeat(scores, list(map(len, names))), np.concatenate(names)
                score, name = score[name != ids[k]], name[name != ids[k]]
                top = np.lexsort((name, -score))[:wanted]
                out[0].extend([ids[k]] * len(top))
                out[1].extend(name[top])
                out[2].extend(score[top])
        return out


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, wanted: int, shards: int = SHARDS, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``wanted`` nearest vectors of each query other than its own row.

    Both tables have ``vec_id`` and ``embedding``.  Ties go to the smaller id.
    """
    usable = ("vec_id is not null and size(embedding) > 0 and forall(embedding, x -> coalesce(abs(x) < double('infinity'), false) and not isnan(x))"
              " and exists(embedding, x -> x != 0)")
    rows = lambda df: df.select(df["vec_id"].cast("long").alias("vec_id"), df["embedding"].cast("array<float>").alias("embedding")).filter(usable)
    vectors, queries = rows(vectors), rows(queries)
    square = F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    count, longest = vectors.agg(F.count("*"), F.sqrt(F.max(square))).first()
    shards = max(shards, -(-count // shard_rows))
    longest = longest or 0.0

    placed = vectors.withColumns({"shard": F.pmod(F.xxhash64("vec_id"), F.lit(shards)), "asks": F.lit(False)})
    asking = queries.withColumns({"shard": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))), "asks": F.lit(True)})
    # A shard's vectors come before its queries, which stream past the finished graph.
    ordered = placed.unionByName(asking).repartition(shards, "shard").sortWithinPartitions("shard", "asks")

    def searched(batches):
        shard, held, index = None, [], None
        for batch in batches:
            numbers, asks = batch.column("shard").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((numbers[1:] != numbers[:-1]) | (asks[1:] != asks[:-1])) + 1
            for first, last in zip([0, *cuts], [*cuts, len(batch)]):
                if first == last:
                    continue
                if numbers[first] != shard:
                    shard, held, index = numbers[first], [], None
                part = batch.slice(first, last - first)
                ids, values = part.column("vec_id").to_numpy(), matrix(part.column("embedding"))
                if not asks[first]:
                    held.append((ids, values))
                elif held or index:
                    if index is None:
                        index, held = Shard(*map(np.concatenate, zip(*held)), longest), []
                    found = index.best(values, ids, wanted)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found[0], pa.int64()), pa.array(found[1], pa.int64()), pa.array(found[2], pa.float64())],
                        names=["query_id", "vec_id", "score"])

    found = ordered.mapInArrow(searched, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= wanted).select("query_id", "rank", "vec_id", "score")
