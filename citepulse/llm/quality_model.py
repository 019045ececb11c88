"""Quality scores of documents from a regularised quadratic discriminant.

A document is a vector of transformed text statistics.  Each class has a mean
and a covariance, which is shrunk towards the covariance of both classes and
towards its diagonal.  The score is the probability that follows from the
difference of the two log densities, each from a Mahalanobis distance by a
Cholesky factor that is computed once.  The fit uses sums over all labelled
rows, so nothing is sampled.

Null and empty texts are scored by their statistics too, all of them zero.
Labels other than 0 and 1 are ignored.  With labels of one class only, every
score is that class's.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citepulse.llm.staging import staged
from citepulse.llm.words import mixed, slices, span_hashes, text_bytes, word_spans

SHRINK = 0.1  # share of the common covariance
RIDGE = 0.02  # share of the diagonal

# Characters whose share of the text is a statistic.
GROUPS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "stop": b".?",
    "shout": b"!",
    "comma": b",;:",
    "symbol": b"#*$%&|<>@^~=+_{}[]\\/",
    "break": b"\n",
}
STATISTICS = 14


def statistics(batch: pa.RecordBatch) -> np.ndarray:
    """A row of transformed statistics for each text of a batch."""
    data, offsets = text_bytes(batch.column("text"))
    size = np.diff(offsets)
    starts, ends = word_spans(data, offsets)
    words, at = span_hashes(data, starts, ends), np.searchsorted(starts, offsets)
    n = np.diff(at)
    share = lambda count, of: np.log((count + 0.5) / (of + 50.0))
    within = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[offsets])
    out = [share(within(np.isin(data, np.frombuffer(group, np.uint8))), size) for group in GROUPS.values()]
    out.append(share(within(data >= 128), size))
    length = ends - starts
    by_word = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[at])
    mean = by_word(length) / np.maximum(n, 1)
    spread = np.sqrt(np.maximum(0, by_word(length**2) / np.maximum(n, 1) - mean**2))
    distinct, fresh = np.zeros(len(n)), np.zeros(len(n))
    for k in range(len(n)):
        own = words[at[k] : at[k + 1]]
        distinct[k] = len(np.unique(own))
        if len(own) > 2:
            fresh[k] = len(own) - 2 - len(np.unique(mixed(mixed(own[:-2] + own[1:-1] * np.uint64(3)) + own[2:])))
    short = by_word(length <= 3)
    out += [np.log1p(n), np.log1p(mean), np.log1p(spread), share(fresh, n), share(short, n), np.log1p(distinct) - np.log1p(n)]
    return np.stack(out, axis=1)


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``statistics`` of each document."""

    def measured(batches):
        for batch in batches:
            for part in slices(batch):
                rows = statistics(part)
                flat = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), pa.array(rows.ravel()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), flat], names=["doc_id", "statistics"])

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"]).mapInArrow(
        measured, "doc_id long, statistics array<double>")


class Discriminant(NamedTuple):
    """Per class the mean, the inverse Cholesky factor of the covariance, and the log of its weight."""

    means: list[np.ndarray]
    factors: list[np.ndarray]
    weights: list[float]

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1, softened by the number of statistics, which aren't independent."""
        logs = [w - 0.5 * (((rows - m) @ f.T) ** 2).sum(axis=1) for m, f, w in zip(*self)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -600, 600) / 4))


def fit_discriminant(labelled: DataFrame) -> Discriminant | float:
    """Fit on all rows of ``statistics`` and ``label``; a single class gives its constant score."""

    def sums(batches):
        for batch in batches:
            rows = batch.column("statistics").flatten().to_numpy().reshape(-1, STATISTICS)
            labels = batch.column("label").to_numpy()
            for label in np.unique(labels):
                own = np.hstack([np.ones((int((labels == label).sum()), 1)), rows[labels == label]])
                flat = (own.T @ own).ravel()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(flat), label, np.int32)), pa.array(np.arange(len(flat), dtype=np.int32)), pa.array(flat)],
                    names=["label", "place", "value"])

    # One row for each class and pair of statistics.
    rows = labelled.select("statistics", F.col("label").cast("int").alias("label")).mapInArrow(
        sums, "label int, place int, value double").groupBy("label", "place").agg(F.sum("value").alias("value")).collect()
    moments = {label: np.zeros((STATISTICS + 1) ** 2) for label in {row["label"] for row in rows}}
    for row in rows:
        moments[row["label"]][row["place"]] = row["value"]
    if len(moments) < 2:
        return float(next(iter(moments), 1))
    counts, means, spreads = [], [], []
    for label in (0, 1):
        m = moments[label].reshape(STATISTICS + 1, -1)
        counts.append(m[0, 0])
        means.append(m[0, 1:] / m[0, 0])
        spreads.append(m[1:, 1:] / m[0, 0] - np.outer(means[-1], means[-1]))
    common = sum(n * s for n, s in zip(counts, spreads)) / sum(counts)
    factors, weights = [], []
    for n, spread in zip(counts, spreads):
        mixed_ = (1 - SHRINK) * spread + SHRINK * common
        mixed_ = (1 - RIDGE) * mixed_ + RIDGE * np.diag(np.diag(common) + 1e-3)
        factor = np.linalg.cholesky(mixed_)
        factors.append(np.linalg.inv(factor))
        weights.append(float(np.log(n / sum(counts)) - np.log(np.diag(factor)).sum()))
    return Discriminant(means, factors, weights)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score``, the probability of label 1, of every document.

    ``labels`` has ``doc_id`` and ``label`` of the documents to learn from.
    """
    measured = staged(document_statistics(docs), "statistics")
    known = labels.filter("label in (0, 1)").select(F.col("doc_id").alias("known_id"), "label")
    model = fit_discriminant(measured.join(known, F.col("doc_id") == F.col("known_id")))

    def scored(batches):
        for batch in batches:
            rows = batch.column("statistics").flatten().to_numpy().reshape(-1, STATISTICS)
            scores = np.full(len(rows), model) if isinstance(model, float) else model.scores(rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    return measured.mapInArrow(scored, "doc_id long, score double")
