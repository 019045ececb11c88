import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from citepulse.llm import line_dedup


def words(line):
    return frozenset(re.findall(r"[^\x20\x09-\x0D]+", line))


def expected(docs):
    """The kept text of each document, by comparing every line with all earlier ones."""
    earlier, out = [], {}
    for doc_id, text in sorted((d for d in docs if d[0] is not None), key=lambda d: d[0]):
        kept = []
        for line in (text or "").split("\n"):
            own = words(line)
            near = len(own) >= 5 and any(100 * len(own & e) >= 80 * len(own | e) for e in earlier)
            if len(own) >= 5:
                earlier.append(own)
            if not near:
                kept.append(line)
        out[doc_id] = None if text is None else "\n".join(kept)
    return out


def random_documents(seed):
    rng = np.random.default_rng(seed)
    vocabulary = [f"w{k}" for k in range(400)]
    bases = [list(rng.choice(vocabulary, rng.integers(3, 40))) for _ in range(30)]

    def line():
        own = list(bases[rng.integers(len(bases))])
        for _ in range(rng.integers(0, 6)):
            own[rng.integers(len(own))] = vocabulary[min(399, int(rng.pareto(1) * 5))]
        return " ".join(own)

    return [(k, "\n".join(line() for _ in range(rng.integers(0, 8)))) for k in range(60)]


@pytest.mark.parametrize("seed, frequent", [(1, 1 << 17), (2, 2), (3, 30), (4, 100)])
def test_agrees_with_comparing_all_lines(spark, seed, frequent):
    docs = random_documents(seed)
    found = line_dedup.without_repeats(spark.createDataFrame(docs, "doc_id long, text string"), frequent).collect()
    assert {row["doc_id"]: row["text"] for row in found} == expected(docs)


def test_odd_rows_keep_their_lines_and_columns(spark):
    same = "one two three four five six"
    docs = [(None, same, 1), (1, None, 2), (2, "", 3), (3, f"{same}\nshort line\n\n{same}", 4), (4, same, 5), (5, "a\n" * 3000 + same, 6)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, words int")
    found = {row["words"]: row for row in line_dedup.without_repeats(frame).collect()}
    assert [found[k]["text"] for k in range(1, 7)] == [same, None, "", f"{same}\nshort line\n", "", "a\n" * 2999 + "a"]
    assert found[4]["removed"] == [3]
    assert line_dedup.without_repeats(frame.limit(0)).count() == 0


def test_repeated_lines_of_few_words_are_removed(spark):
    chinese = "河水在夜里上涨，镇上的居民逃到了山上。"
    texts = [f"All rights reserved.\n{chinese}\n| --- | --- | --------- |\nYes", f"{chinese}\nAll rights reserved.\nYes\n| --- | --- | --------- |",
             "reserved. rights All\nhahaha hahaha hahaha hahaha hahaha hahaha", "hahaha hahaha hahaha hahaha hahaha hahaha\nhahaha hahaha hahaha"]
    found = line_dedup.without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {row["doc_id"]: row["removed"] for row in found} == {0: [], 1: [0, 1], 2: [], 3: [0]}


def test_long_lines_and_frequent_words_agree_with_comparing_all_lines(spark):
    rng = np.random.default_rng(8)
    vocabulary = np.array([f"w{k}" for k in range(900)])
    docs = []
    for k in range(60):
        if k % 3 == 0:
            base = rng.choice(vocabulary, rng.integers(100, 400), replace=False)
        own = base.copy()
        changed = rng.choice(len(own), int(len(own) * rng.uniform(0, 0.2)), replace=False)
        own[changed] = rng.choice(vocabulary, len(changed))
        docs.append((k, " ".join(own)))
    want = expected(docs)
    assert 10 < sum(not text for text in want.values()) < 40
    for frequent in (1 << 17, 16):
        found = line_dedup.without_repeats(spark.createDataFrame(docs, "doc_id long, text string"), frequent).collect()
        assert {row["doc_id"]: row["text"] for row in found} == want


def test_different_texts_of_one_id_are_told_apart(spark):
    old, new = "one two three four five six seven", "nothing here was ever written before today"
    docs = [(1, old), (2, old), (2, new), (3, new)]
    found = line_dedup.without_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((row["doc_id"], row["text"]) for row in found) == [(1, old), (2, ""), (2, new), (3, "")]


def test_short_lines_of_other_texts_with_the_same_ids_stay(spark):
    old, new = "one two three four five six seven", "one two three four five six seven eight"
    docs = [(1, old), (2, new), (1, "Introduction and overview"), (2, "Quite another heading")]
    found = line_dedup.without_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((row["doc_id"], row["text"]) for row in found) == [(1, "Introduction and overview"), (1, old), (2, ""), (2, "Quite another heading")]


def test_keys_travel_many_to_a_row_and_none_is_lost(spark):
    docs = spark.createDataFrame([*random_documents(5), (60, "ha " * 200 + "\n" + " ".join(f"w{k}" for k in range(300)))], "doc_id long, text string")
    lines = line_dedup.line_sets(docs, line_dedup.rarity_levels(line_dedup.word_counts(docs)), 30).coalesce(1).cache()
    want = sorted(tuple(row) for row in line_dedup.keyed(lines).select("word", "doc_id", "line", "n", "low", "high").collect())
    hot = np.array([word for word, *_ in want if word & 1][:1])
    packed = line_dedup.packed_keys(lines, 3, hot).collect()
    found = [(row["group"], key) for row in packed for key in np.frombuffer(row["keys"], line_dedup.KEY)]
    signed = lambda key: tuple(int(key[name].astype(np.int64)) for name in line_dedup.KEY.names)
    assert sorted(signed(key) for _, key in found) == [key for key in want if key[0] not in hot]
    assert len(hot) == 1 and len(packed) == 3 and len(found) > 100
    groups = {}
    for group, key in found:
        groups.setdefault(int(line_dedup.key_of(key["word"])), set()).add(group)
    assert all(len(of) == 1 for of in groups.values())
    outlines = lines.filter(F.size("wide") > 0).select(F.sum(F.size("wide") * (F.size("rare") + F.size("couples")))).first()[0]
    assert sum(len(row["wide"]) for row in packed) == 8 * outlines > 0
