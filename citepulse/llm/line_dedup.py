"""Remove lines that nearly repeat an earlier line, by an exact set-similarity join.

A line is the set of its words.  Words are ordered by rarity over all documents.
Two sets of Jaccard similarity 0.8 or more share one of their rarest words, so
only lines that share such a word are compared, if their lengths, the places of
the shared word and outlines of the sets allow the similarity.  What is left is
verified on the full sets.

A frequent word alone would bring too many lines together.  If all words that two
similar sets share are frequent, then two of them stand next to each other in both
sets, near the rare end: each word that only one set has can part one such couple,
and there are more couples than such words.  So frequent words count in couples.

Lines of equal sets count as one.  A line needs only one earlier match, so it is
first paired with the earliest lines that it may match for each shared key, up to a
likely match or the fourth.  Only lines whose pairs all fail although candidates are
left are compared with all of them, so large groups of copies cost no more than their number.  Lines that share a couple too
frequent for one task are met by joins that Spark can split.

A line is removed if any earlier line, by document id and then by place, matches
it.  Lines of fewer than five different words, as most are in scripts without
spaces, match only if they have the same words in the same order; they stay if
they are shorter than 20 bytes or hold no word that begins with a letter or digit.  Null texts stay null, and
documents with a null id keep all their lines.  Rows of the same id and text lose the
same lines; different texts of one id are told apart.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citepulse.llm.staging import staged
from citepulse.llm.words import hashed_words, mixed, slices, span_hashes, text_bytes, word_spans

PERCENT = 80
MIN_WORDS = 5
MIN_BYTES = 20  # of lines with fewer words
BUCKET_BITS, PART = 22, 1 << 14
FREQUENT = 1 << 17  # lines that one task may compare for one key
LONG, WIDE = 128, 512  # sets of more words than LONG also have an outline of WIDE bits
TRIES = 4  # possible matches of a line that are verified before all others for one key
TOGETHER = 1 << 17  # keys that are compared at a time, about
PACKED = 1 << 19  # keys that are packed at a time
SMALL = 1_000_000  # keys that may be broadcast

COUNT = np.dtype([("bucket", np.uint16), ("count", np.int64)])
KEY = np.dtype([("word", np.int64), ("doc_id", np.int64), ("line", np.int32), ("n", np.int32), ("low", np.uint64), ("high", np.uint64)])
LINE = ["doc_id", "line", "digest"]
PAIR = ["doc_id", "line", "other_doc", "other_line"]
PAIR_TYPES = "doc_id long, line int, other_doc long, other_line int, more boolean"


def buckets(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def word_counts(docs: DataFrame) -> np.ndarray:
    """How often words occur over all documents, by hash bucket: a table of fixed size."""
    n_parts = (1 << BUCKET_BITS) // PART

    def packed(counts: np.ndarray) -> bytes:
        used = np.flatnonzero(counts)
        return np.rec.fromarrays([used, counts[used]], COUNT).tobytes()

    def counted(batches):
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for part in slices(batch):
                np.add.at(total, buckets(hashed_words(part.column("text"))[0]), 1)
        found = total.reshape(-1, PART)
        some = np.flatnonzero(found.any(axis=1))
        group = TaskContext.get().partitionId() % 256
        yield pa.RecordBatch.from_arrays(
            [pa.array(some, pa.int32()), pa.array(np.full(len(some), group), pa.int32()), pa.array([packed(found[k]) for k in some], pa.binary())],
            names=["part", "group", "counts"])

    def summed(table: pa.Table) -> pa.Table:
        total = np.zeros(PART, np.int64)
        for counts in table.column("counts"):
            found = np.frombuffer(counts.as_buffer(), COUNT)
            total[found["bucket"]] += found["count"]
        return pa.table({"part": table.column("part")[:1], "group": table.column("group")[:1], "counts": pa.array([packed(total)], pa.binary())})

    schema = "part int, group int, counts binary"
    sums = docs.select("text").mapInArrow(counted, schema).groupBy("part", "group").applyInArrow(summed, schema)
    out = np.zeros((n_parts, PART), np.int64)
    for row in sums.groupBy("part").applyInArrow(summed, schema).toLocalIterator():
        found = np.frombuffer(row["counts"], COUNT)
        out[row["part"], found["bucket"]] = found["count"]
    return out.ravel()


def rarity_levels(counts: np.ndarray) -> np.ndarray:
    """A byte for each bucket: 0 for a word that occurs once, and more for more frequent ones."""
    return np.minimum(255, np.ceil(4 * np.log2(np.maximum(counts, 1)))).astype(np.uint8)


def wide_outlines(spread: np.ndarray, n: np.ndarray) -> pa.Array:
    """The parity of how many words of a set fall on each of ``WIDE`` bits, for long sets; others have none."""
    long_ = n > LONG
    of = np.repeat(np.cumsum(long_) - 1, n)
    chosen = np.repeat(long_, n)
    bits = np.bincount(of[chosen] * WIDE + (spread[chosen] >> np.uint64(7) & np.uint64(WIDE - 1)).astype(np.int64), minlength=long_.sum() * WIDE)
    outlines = np.packbits((bits & 1).astype(np.uint8)).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(long_ * (WIDE // 64))), pa.int32()), pa.array(outlines))


def sets_of_lines(words: np.ndarray, line: np.ndarray, levels: np.ndarray, frequent: int, whole: bool) -> tuple[np.ndarray, list[pa.Array]]:
    """The lines with enough different words, and the columns that describe their sets, or the ``whole`` sets.

    ``line`` numbers the line of each word, ascending from 0 and below 2**24.
    A word is 32 bits of its hash, the last of which marks frequent words.
    """
    level = levels[buckets(words)].astype(np.uint64)
    short = (words & np.uint64(0xFFFFFFFE)) | (level >= np.uint64(4 * np.log2(frequent)))
    keys = np.sort((line.astype(np.uint64) << np.uint64(40)) | (level << np.uint64(32)) | short)
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    of = (keys >> np.uint64(40)).astype(np.int64)
    n = np.bincount(of)
    keys = keys[n[of] >= MIN_WORDS]
    lines = np.flatnonzero(n >= MIN_WORDS)
    if not len(lines):
        return lines, []
    n = n[lines]
    ends = np.cumsum(n)
    starts = ends - n
    short = keys & np.uint64(0xFFFFFFFF)
    spread = mixed(short + np.uint64(1))
    digest = pa.array(np.add.reduceat(mixed(spread), starts).view(np.int64))
    lists = lambda ends, values: pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(values))
    listed = short.astype(np.uint32).view(np.int32)
    if whole:
        return lines, [digest, lists(ends, listed)]
    bit = np.uint64(1) << (spread & np.uint64(63))
    upper = (spread & np.uint64(64)) > 0
    parity = lambda half: pa.array(np.bitwise_xor.reduceat(np.where(half, bit, np.uint64(0)), starts).view(np.int64))

    place = np.arange(len(keys)) - np.repeat(starts, n)
    shared = -(-n * PERCENT // 100)  # words that a similar set has at least
    own = n - shared
    often = (short & np.uint64(1)) > 0
    first = place <= np.repeat(own, n)
    once = first & (keys >> np.uint64(32) & np.uint64(255) == 0)
    rare = first & ~once & ~often
    # Words of either set alone part as many couples, and those of this set also move the next couple on.
    reach = np.where(often[starts + own], np.minimum(own + shared * (100 - PERCENT) // PERCENT, n - 2), -1)
    couple = np.flatnonzero(often & (place <= np.repeat(reach, n)))
    couples = mixed(short[couple] << np.uint64(32) | short[couple + 1]) | np.uint64(1)

    return lines, [
        pa.array(n, pa.int32()), digest, parity(~upper), parity(upper),
        wide_outlines(spread, n), pa.array(np.add.reduceat(once.astype(np.int32), starts), pa.int32()), lists(np.cumsum(rare)[ends - 1], listed[rare]),
        lists(np.searchsorted(couple, ends), couples.view(np.int64)),
    ]


def long_lines_of_few_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, words: np.ndarray, at: np.ndarray,
                            few: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """Those of the ``few`` lines that are long enough, and columns that let only equal lines match.

    ``at`` has the first word of each line.  The digest takes whole hashes, as one word may be all there is.
    """
    few = few[ends[at[few + 1] - 1] - starts[at[few]] >= MIN_BYTES]
    if not len(few):
        return few, []
    size = at[few + 1] - at[few]
    begins = np.cumsum(size) - size
    place = np.arange(size.sum()) - np.repeat(begins, size)
    chosen = place + np.repeat(at[few], size)
    first = data[starts[chosen]]
    lettered = (first >= 128) | ((first >= 48) & (first <= 57)) | (((first | 32) >= 97) & ((first | 32) <= 122))
    digest = np.add.reduceat(mixed(words[chosen] + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), begins)
    good = np.logical_or.reduceat(lettered, begins)
    n = int(good.sum())
    none = pa.array(np.zeros(n, np.int64))
    words_, longs = (pa.ListArray.from_arrays(pa.array(np.zeros(n + 1), pa.int32()), pa.array([], kind)) for kind in (pa.int32(), pa.int64()))
    return few[good], [pa.array(size[good], pa.int32()), pa.array(digest[good].view(np.int64)), none, none, longs, none.cast(pa.int32()),
                       words_, longs]


def line_sets(docs: DataFrame, levels: np.ndarray, frequent: int, whole: bool = False) -> DataFrame:
    """Each line of enough words or bytes: its place, and the size, digest, outlines and keys of its set.

    ``rare`` are the words that a similar line may share first, without the frequent ones and the ``once`` that
    occur once, which come before them.  ``couples`` are hashes of neighbouring frequent words.
    With ``whole``, only lines of enough words, with the digest and all words of their sets.
    """
    described = "digest long, words array<int>" if whole else (
        "n int, digest long, low long, high long, wide array<long>, once int, rare array<int>, couples array<long>")
    names = ["doc_id", "text_id", "line", *(column.split()[0] for column in described.split(", "))]
    shared = docs.sparkSession.sparkContext.broadcast(levels)  # 4 MB

    def split(batches):
        for batch in batches:
            for part in slices(batch.filter(batch.column("doc_id").is_valid())):
                data, offsets = text_bytes(part.column("text"))
                starts, ends = word_spans(data, offsets)
                words = span_hashes(data, starts, ends)
                breaks = np.flatnonzero(data == 10)
                firsts = np.union1d(offsets[:-1], breaks + 1)
                at = np.searchsorted(starts, np.append(firsts, len(data)))
                full = np.flatnonzero(np.diff(at) >= MIN_WORDS)
                few = [np.flatnonzero((np.diff(at) > 0) & (np.diff(at) < MIN_WORDS))]

                def placed(lines, columns):
                    begin = firsts[lines]
                    doc = np.searchsorted(offsets, begin, "right") - 1
                    number = np.searchsorted(breaks, begin) - np.searchsorted(breaks, offsets[doc])
                    return pa.RecordBatch.from_arrays(
                        [part.column("doc_id").take(pa.array(doc)), part.column("text_id").take(pa.array(doc)), pa.array(number, pa.int32()), *columns],
                        names=names)

                for first in range(0, len(full), 1 << 20):
                    here = full[first : first + (1 << 20)]
                    size = at[here + 1] - at[here]
                    chosen = np.arange(size.sum()) + np.repeat(at[here] - (np.cumsum(size) - size), size)
                    lines, columns = sets_of_lines(words[chosen], np.repeat(np.arange(len(here)), size), shared.value, frequent, whole)
                    few.append(np.delete(here, lines))
                    if len(lines):
                        yield placed(here[lines], columns)
                lines, columns = ([], []) if whole else long_lines_of_few_words(data, starts, ends, words, at, np.concatenate(few))
                if len(lines):
                    yield placed(lines, columns)

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_id")).mapInArrow(
        split, f"doc_id long, text_id long, line int, {described}")


def key_of(word: np.ndarray) -> np.ndarray:
    """What similar lines share of a ``word``: all of a couple, which is odd, and a rare word without its place."""
    return np.where(word & 1, word, word & 0xFFFFFFFF)


def packed_keys(lines: DataFrame, groups: int, hot: np.ndarray) -> DataFrame:
    """The keys of all lines but the ``hot`` couples, dealt to ``groups`` by key, many to a row.

    ``keys`` holds records of type ``KEY``, and ``wide`` the wide outlines of those that have one.
    """
    unwanted = lines.sparkSession.sparkContext.broadcast(np.sort(hot))

    def packed(batch: pa.RecordBatch) -> pa.RecordBatch:
        rare, couples = batch.column("rare"), batch.column("couples")
        size = rare.value_lengths().to_numpy()
        place = np.arange(size.sum()) + np.repeat(batch.column("once").to_numpy() - (np.cumsum(size) - size), size)
        word = np.append(place << 32 | rare.flatten().to_numpy().view(np.uint32), couples.flatten().to_numpy())
        of = np.append(np.repeat(np.arange(len(batch)), size), np.repeat(np.arange(len(batch)), couples.value_lengths().to_numpy()))
        if len(unwanted.value):
            kept = ~np.isin(word, unwanted.value)
            word, of = word[kept], of[kept]
        group = (mixed(key_of(word).view(np.uint64)) % np.uint64(groups)).astype(np.int32)
        order = np.argsort(group, kind="stable")
        group, of = group[order], of[order]
        rows = np.empty(len(of), KEY)
        rows["word"] = word[order]
        for name in KEY.names[1:]:
            rows[name] = batch.column(name).to_numpy().view(KEY[name])[of]
        long_ = batch.column("wide").value_lengths().to_numpy() > 0  # long lines of few different words have neither outline nor keys
        wide = batch.column("wide").flatten().to_numpy().reshape(-1, WIDE // 64)[(np.cumsum(long_) - 1)[of[long_[of]]]]
        at = np.append(np.flatnonzero(np.diff(group, prepend=-1)), len(group))
        binary = lambda ends, values: pa.Array.from_buffers(
            pa.large_binary(), len(at) - 1, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(values.tobytes())]).cast(pa.binary())
        return pa.RecordBatch.from_arrays(
            [pa.array(group[at[:-1]]), binary(at * KEY.itemsize, rows), binary(np.append(0, np.cumsum(long_[of]))[at] * (WIDE // 8), wide)],
            names=["group", "keys", "wide"])

    def pack(batches):
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += len(batch.column("rare").flatten()) + len(batch.column("couples").flatten())
            if size >= PACKED:
                yield packed(pa.concat_batches(waiting))
                waiting, size = [], 0
        if size:
            yield packed(pa.concat_batches(waiting))

    return lines.select("doc_id", "line", "n", "low", "high", "wide", "once", "rare", "couples").mapInArrow(pack, "group int, keys binary, wide binary")


def first_matches(table: pa.Table) -> pa.Table:
    """Pair each line of a group of packed keys with the first earlier lines that it may match for a key, and tell if there may be ``more``."""
    joined = lambda name, kind: np.frombuffer(b"".join(part.as_buffer() for part in table.column(name)), kind)
    rows, wide = joined("keys", KEY), joined("wide", np.uint64).reshape(-1, WIDE // 64)
    key, at = key_of(rows["word"]), np.cumsum(rows["n"] > LONG) - 1
    order = np.argsort(key)
    same = np.diff(key[order]) == 0
    order = order[np.append(same, False) | np.append(False, same)]  # keys of one line bring nothing together
    order = order[np.lexsort((rows["line"][order], rows["doc_id"][order], key[order]))]
    rows, key, at = rows[order], key[order], at[order]
    doc, line, n, low, high = (np.ascontiguousarray(rows[name]) for name in ("doc_id", "line", "n", "low", "high"))
    n = n.astype(np.int64)
    k = np.where(key & 1, 0, rows["word"] >> 32)
    new = np.append(True, key[1:] != key[:-1])[: len(key)]
    start = np.flatnonzero(new)[np.cumsum(new) - 1]
    open_, step, found = np.flatnonzero(~new), 0, [np.zeros((2, 0), np.int64)]
    tries, more = np.zeros(len(key), np.int64), np.zeros(len(key), bool)
    while len(open_):
        other = start[open_] + step
        need = -(-(n[open_] + n[other]) * PERCENT // (100 + PERCENT))
        good = np.minimum(n[open_] - k[open_], n[other] - k[other]) >= need
        x, y = open_[good], other[good]
        allowed = n[x] + n[y] - 2 * need[good]
        differ = np.bitwise_count(low[x] ^ low[y]).astype(np.int64) + np.bitwise_count(high[x] ^ high[y])
        near = (differ <= allowed) & ((doc[x] != doc[y]) | (line[x] != line[y]))
        both = np.flatnonzero(near & (n[x] > LONG) & (n[y] > LONG))
        differ[both] = np.bitwise_count(wide[at[x[both]]] ^ wide[at[y[both]]]).sum(axis=1, dtype=np.int64)
        near &= differ <= allowed
        found.append(np.stack([x[near], y[near]]))
        tries[x[near]] += np.where(2 * differ <= allowed, TRIES, 1)[near]
        step += 1
        open_ = open_[start[open_] + step < open_]
        enough = tries[open_] >= TRIES
        more[open_[enough]] = True
        open_ = open_[~enough]
    x, y = np.concatenate(found, axis=1)
    return pa.table({"doc_id": doc[x], "line": line[x], "other_doc": doc[y], "other_line": line[y], "more": more[x]})


def keyed(lines: DataFrame) -> DataFrame:
    """A row for each key of each line.

    ``word`` is a hash of two frequent words, which is odd, or has a rare word in its lower half and its place in the upper.
    """
    columns = ["doc_id", "line", "digest", "n", "low", "high", "wide"]
    found = lines.select(*columns, "once", F.posexplode(F.concat(F.col("rare").cast("array<long>"), "couples")).alias("k", "word"))
    placed = F.shiftleft((F.col("k") + F.col("once")).cast("long"), 32).bitwiseOR(F.col("word").bitwiseAND(F.lit(0xFFFFFFFF)))
    return found.select(*columns, F.when(F.col("word").bitwiseAND(F.lit(1)) == 1, F.col("word")).otherwise(placed).alias("word"))


def possible(x: str, y: str) -> Column:
    """Whether two lines that share a key, and no word before their places ``k``, can be similar enough."""
    c = lambda side, name: F.col(f"{side}.{name}")
    differ = F.bit_count(c(x, "low").bitwiseXOR(c(y, "low"))) + F.bit_count(c(x, "high").bitwiseXOR(c(y, "high")))
    bits = F.zip_with(c(x, "wide"), c(y, "wide"), lambda a, b: F.coalesce(F.bit_count(a.bitwiseXOR(b)), F.lit(0)))
    need = F.ceil((c(x, "n") + c(y, "n")) * PERCENT / (100 + PERCENT))
    allowed = c(x, "n") + c(y, "n") - 2 * need
    return (F.least(c(x, "n") - c(x, "k"), c(y, "n") - c(y, "k")) >= need) & (differ <= allowed) & (
        F.aggregate(bits, F.lit(0), lambda total, bit: total + bit) <= allowed)


def among(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows whose key columns are among the stored ``keys``, which are broadcast only if they are few."""
    return rows.join(F.broadcast(keys) if keys.count() <= SMALL else keys, keys.columns, "left_semi")


def similar(pairs: DataFrame, docs: DataFrame, levels: np.ndarray, frequent: int) -> DataFrame:
    """The later lines of the stored pairs whose full sets are similar enough."""
    ends = staged(pairs.select("doc_id", "line").union(pairs.select("other_doc", "other_line")).distinct(), "paired-lines")
    texts = among(docs, staged(ends.select("doc_id").distinct(), "paired-documents"))
    sets = staged(among(line_sets(texts, levels, frequent, whole=True).drop("text_id"), ends), "line-sets")
    others = sets.select("doc_id", "line", "words").toDF("other_doc", "other_line", "other_words")
    both = F.size(F.array_intersect("words", "other_words"))
    total = F.size("words") + F.size("other_words")
    return pairs.join(sets, ["doc_id", "line"]).join(others, ["other_doc", "other_line"]).filter(
        100 * both >= PERCENT * (total - both)).select(*LINE).distinct()


def repeated_lines(docs: DataFrame, frequent: int) -> DataFrame:
    """``doc_id``, ``text_id`` and the sorted numbers of the lines that nearly repeat an earlier one, from 0."""
    docs = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"])
    counts = word_counts(docs)
    levels = rarity_levels(counts)
    lines = staged(line_sets(docs, levels, frequent), "lines")
    firsts = staged(lines.groupBy("digest").agg(
        F.min(F.struct("doc_id", "line", "text_id")).alias("first"), F.count("*").alias("copies"),
        *[F.first(c).alias(c) for c in ("n", "low", "high", "wide", "once", "rare", "couples")]).select("first.*", "*").drop("first"), "first-lines")

    rows = keyed(firsts)
    couple = F.col("word").bitwiseAND(F.lit(1)) == 1
    key = F.when(couple, F.col("word")).otherwise(F.col("word").bitwiseAND(F.lit(0xFFFFFFFF)))
    k = F.when(couple, 0).otherwise(F.shiftright("word", 32)).cast("int")
    one = F.struct("doc_id", "line", "n", k.alias("k"), "low", "high", "wide")
    as_pair = lambda met: met.filter(
        (F.struct("x.doc_id", "x.line") > F.struct("y.doc_id", "y.line")) & possible("x", "y")).select("x.doc_id", "x.line", "y.doc_id", "y.line").toDF(*PAIR)

    # Rare words bring at most ``frequent`` lines together; a couple may bring more.
    hot = staged(firsts.select(F.explode("couples").alias("word")).groupBy("word").count().filter(F.col("count") > frequent).select("word"), "hot-couples")
    n_hot = hot.count()
    # A line has about a key for every four words.  There is at most one hot couple for every ``frequent`` keys.
    packed = packed_keys(firsts, 1 + int(counts.sum()) // (4 * TOGETHER), hot.toArrow().column("word").to_numpy())
    pairs = packed.groupBy("group").applyInArrow(first_matches, PAIR_TYPES)
    if n_hot:
        crowded = among(rows, hot)
        heads = crowded.select("word", one.alias("y")).groupBy("word").agg(F.min("y").alias("y"))
        pairs = pairs.union(as_pair(crowded.select("word", one.alias("x")).join(heads, "word")).withColumn("more", F.lit(False)))
    pairs = staged(pairs.groupBy(*PAIR).agg(F.max("more").alias("more")), "first-pairs")
    settled = staged(similar(pairs, docs, levels, frequent), "settled")

    failed = staged(among(firsts.select(*LINE), staged(pairs.filter("more").select("doc_id", "line").distinct(), "later-lines")).join(settled, LINE, "left_anti"), "failed")
    open_ = among(rows, failed)
    if n_hot:
        open_ = open_.union(crowded.join(settled, LINE, "left_anti").select(*open_.columns)).distinct()
    open_ = staged(open_.select(key.alias("key"), one.alias("x")), "open-lines")
    others = among(rows.select(key.alias("key"), one.alias("y")), staged(open_.select("key").distinct(), "open-keys"))
    more = similar(staged(as_pair(open_.join(others, "key")).distinct(), "other-pairs"), docs, levels, frequent)
    near = settled.union(more).distinct().withColumn("near", F.lit(True))

    first = F.struct("doc_id", "line", "text_id")
    repeats = firsts.select(*LINE, "text_id", "copies").join(near, LINE, "left").filter("copies > 1 or near").select("digest", "near", first.alias("first"))
    removed = lines.select(*LINE, "text_id").join(repeats, "digest").filter(F.col("near") | (first != F.col("first")))
    return removed.groupBy("doc_id", "text_id").agg(F.sort_array(F.collect_set("line")).alias("removed"))


def without_repeats(docs: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """``docs`` without repeated lines in ``text``, and with the numbers of the ``removed`` ones.

    Words of ``frequent`` occurrences or more count in couples, and couples of more lines are met by joins.
    """
    found = staged(repeated_lines(docs, frequent), "removed-lines").toDF("_found", "_text", "_removed")
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, k: ~F.array_contains("_removed", k)), "\n")
    joined = docs.join(found, (F.col("doc_id") == F.col("_found")) & (F.xxhash64("text") == F.col("_text")), "left")
    return joined.withColumns({
        "text": F.when(F.col("_removed").isNull(), F.col("text")).otherwise(kept),
        "removed": F.coalesce("_removed", F.array().cast("array<int>")),
    }).drop("_found", "_text", "_removed")
