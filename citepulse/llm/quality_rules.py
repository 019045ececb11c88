"""Quality rules by distribution divergence, in column expressions only.

Each document's character classes and common words are counted once.  Their
histograms are compared with those of each language by Jensen-Shannon
divergence, and the nearest language counts.  Language references are the
pooled histograms of all documents labelled with that language.  Few words
make a histogram uneven by chance, so shorter texts are allowed more, and
texts under the minimum length are rejected before any comparison.

Only texts that have a reference are compared: those labelled with one of its
languages and written mostly in its script.  Texts in other languages and
scripts, or without a label, are kept if they pass the counts alone.

Null and empty texts have no words and are rejected.  Repeated rows are judged each.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citepulse.llm.staging import staged

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# The commonest words of each language.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "ein"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "une", "que"],
    "es": ["de", "la", "que", "el", "en", "y", "los", "las", "un", "por"],
}
LISTED = sorted({word for words in COMMON_WORDS.values() for word in words})

SYMBOLS = r"[#*$%&|<>]"
# Character classes by the pattern of their runs; bytes beyond one a character make the class of non-ASCII letters.
CLASSES = {"upper": r"\p{Lu}++", "digit": r"[0-9]++", "mark": r"[.,;:!?'\"()\[\]{}=+/\\_@-]++"}

# Letters of scripts that no listed language uses.
OTHER_LETTERS = r"[\p{L}&&[^\p{IsLatin}]]++"

# Most bits of divergence, for long texts and more for few words.
MAX_CLASS_DIVERGENCE, MORE_CLASS_DIVERGENCE = 0.025, 4.0
MAX_WORD_DIVERGENCE, MORE_WORD_DIVERGENCE = 0.03, 5.0


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur more than once."""

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda w, k: F.struct(w.alias("w"), k.alias("k"))))
        again = lambda s: F.filter(s, lambda x, k: (F.get(s, k - 1)["w"] == x["w"]) | (F.get(s, k + 1)["w"] == x["w"]))
        places = F.sort_array(F.transform(let(placed, again), lambda x: x["k"]))
        start = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last"))
        step = lambda a, k: F.struct((a["n"] + F.least(F.lit(3), k - a["last"])).alias("n"), k.alias("last"))
        return F.aggregate(places, start, step, lambda a: a["n"])

    def counted(hashes: Column) -> Column:
        n = F.size(hashes) - 2
        joined = lambda a, b: F.xxhash64(a, b)
        at = lambda first: F.slice(hashes, F.lit(first), F.greatest(n, F.lit(0)))
        windows = F.zip_with(at(1), F.zip_with(at(2), at(3), joined), joined)
        return F.when(n < 2, F.lit(0)).otherwise(let(
            windows, lambda w: F.when(F.size(F.array_distinct(w)) == n, F.lit(0)).otherwise(covered(w))))

    return let(F.transform(words, lambda w: F.xxhash64(w)), counted)


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))) > 0)
    return let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))


def document_counts(docs: DataFrame) -> DataFrame:
    """Per document its ``lang`` (null if most letters are of another script), the rule counts, and histograms of character ``classes`` and common ``words``."""
    text = F.coalesce(docs["text"], F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]++"), lambda w: w != "")
    listed = F.array(*map(F.lit, LISTED))

    def from_words(found: Column) -> Column:
        places = F.filter(F.transform(found, lambda w: F.array_position(listed, w).cast("int")), lambda k: k > 0)
        each = lambda hits: F.transform(F.sequence(F.lit(1), F.lit(len(LISTED))), lambda k: F.size(F.filter(hits, lambda x: x == k)))
        return F.struct(
            F.size(found).cast("long").alias("n_words"),
            F.aggregate(found, F.lit(0).cast("long"), lambda a, w: a + F.length(w)).alias("word_chars"),
            repeated_words(found).cast("long").alias("n_repeat_words"),
            let(places, each).alias("words"),
        )

    removed = lambda pattern: (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("long")
    counted = docs.select(
        "doc_id", "lang", let(words, from_words).alias("w"), F.length(text).cast("long").alias("chars"),
        removed(SYMBOLS + "++").alias("n_symbols"), repeated_lines(text).cast("long").alias("n_dup_lines"),
        (F.octet_length(text) - F.length(text)).cast("long").alias("wide"),
        # Such letters take more than one byte, so most texts need no search for them.
        F.when(3 * (F.octet_length(text) - F.length(text)) > F.length(text), removed(OTHER_LETTERS)).otherwise(0).alias("other_letters"),
        *[removed(pattern).alias(name) for name, pattern in CLASSES.items()],
    )
    return counted.select(
        "doc_id", F.when(2 * F.col("other_letters") <= F.col("w.word_chars"), F.col("lang")).alias("lang"), "w.n_words", "w.word_chars", "n_symbols", "n_dup_lines", "w.n_repeat_words",
        F.array("upper", "digit", "mark", "n_symbols", F.least("wide", "w.word_chars"), F.greatest(
            F.lit(0).cast("long"), F.expr("w.word_chars - upper - digit - mark - n_symbols - least(wide, w.word_chars)"))).alias("classes"),
        F.concat("w.words", F.array(F.col("w.n_words").cast("int") - F.aggregate("w.words", F.lit(0), lambda a, n: a + n))).alias("words"),
    )


def language_references(counts: DataFrame) -> dict[str, tuple[list[float], list[float]]]:
    """Per known language the shares of character classes and of common words; a row for each at most."""
    sized = {"classes": len(CLASSES) + 3, "words": len(LISTED) + 1}
    sums = [F.sum(F.col(name)[k]).alias(f"{name}{k}") for name, n in sized.items() for k in range(n)]
    rows = counts.filter(F.col("lang").isin(*COMMON_WORDS) & (F.col("n_words") >= MIN_WORDS)).groupBy("lang").agg(*sums).collect()
    share = lambda row, name: [row[f"{name}{k}"] / max(1, sum(row[f"{name}{j}"] for j in range(sized[name]))) for k in range(sized[name])]
    return {row["lang"]: (share(row, "classes"), share(row, "words")) for row in rows}


def divergence(shares: Column, reference: list[float]) -> Column:
    """Jensen-Shannon divergence, in bits, of a histogram's shares from reference shares.

    With h(x) = x log2 x it is 1 + (sum h(p) + sum h(q) - sum h(p + q)) / 2.
    """
    h = lambda x: x * F.log2(F.greatest(x, F.lit(1e-300)))
    each = F.zip_with(shares, F.array(*map(F.lit, reference)), lambda p, q: h(p) - h(p + q))
    constant = sum(q * math.log2(q) for q in reference if q > 0)
    return F.aggregate(each, F.lit(2.0 + constant), lambda a, x: a + x) / 2


def judge_documents(docs: DataFrame) -> DataFrame:
    """The rule counts of each document, its divergences, and whether it is ``kept``."""
    counts = staged(document_counts(docs), "rule-counts")
    references = language_references(counts)
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    total = lambda name: F.greatest(F.aggregate(name, F.lit(0).cast("long"), lambda a, n: a + n), F.lit(1))
    shares = lambda name: let(total(name), lambda n: F.transform(name, lambda x: x / n))
    nearest = lambda k, name: let(shares(name), lambda p: F.least(
        *[divergence(p, r[k]) for r in references.values()], F.lit(1.0), F.lit(1.0)))
    judged = counts.withColumns({
        "base_failed": base, "class_divergence": nearest(0, "classes"), "word_divergence": nearest(1, "words")})
    allowed = lambda most, more: most + more / F.greatest(F.col("n_words"), F.lit(1))
    alike = (F.col("class_divergence") <= allowed(MAX_CLASS_DIVERGENCE, MORE_CLASS_DIVERGENCE)) & (
        F.col("word_divergence") <= allowed(MAX_WORD_DIVERGENCE, MORE_WORD_DIVERGENCE))
    compared = F.coalesce(F.col("lang").isin(*references), F.lit(False)) if references else F.lit(False)
    return judged.withColumn("kept", ~base & (alike | ~compared)).drop("classes", "words", "lang")
