"""Hard negatives against a loop over all pairs in Python's own whole numbers."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from citepulse.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, row string"


def mined(rows, is_anchor):
    """The expected result; rows are tuples of the schema."""
    usable = [(v, label, [math.floor(256 * x) for x in e]) for v, label, e, _ in rows
              if None not in (v, label, e) and all(x is not None and math.isfinite(x) for x in e)]
    usable = [row for row in usable if sum(x * x for x in row[2]) < 2**62]
    out = Counter()
    for k, (anchor, label, own) in enumerate(usable):
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(own, e)), v, other) for n, (v, other, e) in enumerate(usable) if n != k)
        for positive, positive_id, _ in [s for s in scored if s[2] == label][:5]:
            fit = [s for s in scored if s[2] != label and 30 * -positive <= 100 * -s[0] <= 90 * -positive]
            out.update((anchor, positive_id, rank, s[1], -positive, -s[0]) for rank, s in enumerate(fit[:10], 1))
    return out


@pytest.mark.parametrize("length,size", [(1, 24), (3e5, 24), (1, 300)])
def test_negatives_are_those_of_all_pairs(spark, length, size):
    rng = random.Random(4)
    rows = [(k, k % 3, [length * (rng.gauss(0, 1) + k % 2) for _ in range(size)], "x") for k in range(400)]
    rows += [rows[20], rows[20], rows[21], rows[0]]  # repeated rows
    rows += [(1000 + k, k % 4, [float(length)] * size, "x") for k in range(30)]  # ties
    rows += [(2000, None, [1.0], "x"), (2010, 1, None, "x"), (2020, 1, [None, 1.0], "x"), (2030, 1, [math.nan], "x"), (2040, 1, [math.inf], "x"),
             (2050, 1, [], "x"), (2060, 1, [2.0], "x"), (None, 1, [1.0], "x"), (2070, 1, [1e300], "x"), (2080, 1, [0.0] * size, "x")]
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    expected = mined(rows, lambda v: v % 10 == 0)
    assert Counter(map(tuple, found.collect())) == expected and len(expected) > 1000


def test_scores_are_exact_at_any_size():
    rng = np.random.default_rng(3)
    for components, largest in ((3, 2**30), (64, 256), (5000, 2**24), (40000, 10)):
        values = rng.integers(-largest, largest, (50, components))
        values[:2] = [[largest] * components, [-largest] * components]
        primes = hard_negatives.moduli(components, int(components * largest**2))
        block = hard_negatives.Block.__new__(hard_negatives.Block)
        block.primes, block.id = primes, np.arange(50)
        block.parts = [hard_negatives.remainder(values, p).astype(np.float32).T for p in primes]
        assert (block.scores(values[:9]) == values[:9] @ values.T).all()


def test_tables_without_rows_anchors_or_other_labels(spark):
    one = spark.createDataFrame([(1, 0, [1.0], "x"), (2, 0, [1.0], "x")], SCHEMA)
    for table, anchors in ((one.limit(0), F.lit(True)), (one, F.lit(False)), (one, F.lit(True))):
        assert hard_negatives.hard_negatives(table, anchors).count() == 0
