"""Find personal data by rules and by boosted trees over candidates, in column expressions only.

Strict rules find e-mail and IP addresses, card and phone numbers; these spans
always stay.  High-recall generators propose further spans: anything like an
address, a long number or a key.  Each candidate is described by yes-or-no
features of its format and of the words before it.  Boosted trees learn from the
candidates that a strict format or their context confirms, over counts of all
candidates by feature pattern, and the threshold is calibrated for precision.
Plausible phone numbers that nothing confirms count neither as good nor as bad.  Candidates
above it that overlap no strict span are added.

Positions are code points from 0, ends exclusive.  Null and empty texts have no
spans.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citepulse.llm.quality_rules import let
from citepulse.llm.staging import staged

# The order breaks ties between spans with the same start.  Runs are possessive, so long ones are read once.
# Patterns test the character at hand before those around it, as most positions of a text fail there.
RULES = {
    "email": r"(?:\G|(?<![\w.%+-]))[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    # Only groups of 14 digits or more, from their first digit on.
    "card": r"[0-9](?<![0-9][\x20-]?[0-9])(?=(?:[\x20-]?+[0-9]){13})[0-9]*+(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
GENERATORS = {
    "address": r"(?<![^\s<(\[\"'])[^\s@<(\[\"']++(?:@| ?[(\[]at[)\]] ?)[^\s@]+[^\s@.,;:!?)>\]\"']",
    "number": r"(?=[+0-9(])(?<![\w.+-])\+?[0-9(][0-9()\x20./-]{7,}[0-9](?!\w)",
    "key": r"(?<![\w+/-])(?=[\w+/-]{12})(?=[A-Za-z_+/-]*+[0-9])[\w+/-]++",
}
# Every match holds one of these, so texts without them need no search; the other patterns need a digit.
SIGNS = {"email": ["@"], "phone": ["+"], "address": ["@", "at)", "at]"]}
OCTETS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"

SECRET_CUES = r"(?:pass(?:word|wd|wort)?|pwd|token|secret|api.?key|auth|kennwort|contraseña|mot de passe)\W*$"
CONTACT_CUES = r"(?:tel|phone|fon|call|fax|mobile|mail|e-mail|card|karte|carte|tarjeta|iban|konto)\W*$"

PHONE_CUES = r"(?:tel|phone|fon|call|fax|mobile)\W*$"
# An area code in brackets, a leading zero, or groups of 3, 3 and 4 digits.
PHONE_FORMAT = (r"^(?:\([0-9]{2,5}\)\x20?[0-9][0-9\x20./-]{4,}[0-9]|0[1-9][0-9]{1,4}[\x20./-][0-9][0-9\x20./-]{3,}[0-9]"
                r"|(?:1[\x20.-])?[0-9]{3}[\x20.-][0-9]{3}[\x20.-][0-9]{4})$")
SPELLED_ADDRESS = r"^[A-Za-z0-9._%+-]+\x20?[(\[]at[)\]]\x20?(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}$"

# Format and context features of a candidate's text ``v`` and the text ``b`` before it.
FEATURES = [
    lambda v, b: v.contains("@"),
    lambda v, b: v.startswith("+"),
    lambda v, b: digits(v) >= 10,
    lambda v, b: digits(v) >= 14,
    lambda v, b: v.rlike(r"[a-z]"),
    lambda v, b: v.rlike(r"^[A-Z0-9]+$"),
    lambda v, b: v.rlike(r"^[0-9a-f]+$"),
    lambda v, b: F.length(v) >= 18,
    lambda v, b: F.length(v) >= 32,
    lambda v, b: v.rlike(r"[\x20()/-]"),
    lambda v, b: v.rlike(r"\.[A-Za-z]{2,}$"),
    lambda v, b: v.rlike(PHONE_FORMAT),
    lambda v, b: F.lower(b).rlike(SECRET_CUES),
    lambda v, b: F.lower(b).rlike(CONTACT_CUES),
    lambda v, b: b.rlike(r"[=:\"']\s*$"),
]
TREES, RATE, PRECISION = 40, 0.3, 0.97
MATCHES = "array<struct<start:int,end:int,value:string,before:string>>"


def digits(value: Column) -> Column:
    return F.length(F.regexp_replace(value, "[^0-9]", ""))


def valid(kind: str, value: Column) -> Column:
    """Whether a rule's match is what it looks like."""
    if kind == "ip":
        return value.rlike(OCTETS)
    if kind == "phone":
        return digits(value).between(10, 15)
    if kind == "card":
        return digits(value).between(14, 19) & F.call_function("luhn_check", F.regexp_replace(value, "[^0-9]", ""))
    return F.lit(True)


def confirmed(value: Column, before: Column) -> Column:
    """Whether a strict format or the context confirms a candidate, null if that is open: the labels to learn from."""
    whole = lambda kind: value.rlike(f"^(?:{RULES[kind]})$") & valid(kind, value)
    secret = value.rlike("^AKIA[0-9A-Z]{16}$") | (value.rlike("^[0-9a-f]{16,}$") & F.lower(before).rlike(SECRET_CUES))
    phone = value.rlike(PHONE_FORMAT) & digits(value).between(8, 15)
    good = whole("email") | whole("ip") | whole("card") | whole("phone") | secret | value.rlike(SPELLED_ADDRESS)
    return F.when(good | (phone & F.lower(before).rlike(PHONE_CUES)), True).when(~phone, False)


def matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern: ``start``, ``end``, ``value``, and up to 24 characters ``before``."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast(MATCHES).alias("out"))

    def step(a: Column, x: Column) -> Column:
        begin = a["at"] + F.length(x["gap"])
        end = begin + F.length(x["value"])
        found = F.struct(begin.alias("start"), end.alias("end"), x["value"].alias("value"), F.right(x["gap"], F.lit(24)).alias("before"))
        return F.struct(end.alias("at"), F.array_append(a["out"], found).alias("out"))

    placed = lambda values: F.aggregate(
        F.zip_with(values, F.slice(F.split(text, pattern, -1), F.lit(1), F.size(values)), lambda v, g: F.struct(v.alias("value"), g.alias("gap"))),
        start, step, lambda a: a["out"])
    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
               lambda values: F.when(F.size(values) == 0, F.array().cast(MATCHES)).otherwise(placed(values)))


def found_spans(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` its id, the strict spans in ``base`` and the described ``candidates``."""
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("has_digit", F.col("text").rlike("[0-9]"))

    def searched(kind: str, pattern: str) -> Column:
        possible = reduce(or_, map(F.col("text").contains, SIGNS[kind])) if kind in SIGNS else F.col("has_digit")
        return F.when(possible, matches(F.col("text"), pattern)).otherwise(F.array().cast(MATCHES))

    def strict(order: int, kind: str) -> Column:
        good = F.filter(searched(kind, RULES[kind]), lambda m: valid(kind, m["value"]))
        return F.transform(good, lambda m: F.struct(m["start"].alias("start"), F.lit(order).alias("order"), m["end"].alias("end"), F.lit(kind).alias("kind")))

    def loose(order: int, kind: str) -> Column:
        def described(m: Column) -> Column:
            v, b = m["value"], m["before"]
            pattern = sum((f(v, b).cast("int") * (1 << k) for k, f in enumerate(FEATURES)), F.lit(order << len(FEATURES)))
            return F.struct(m["start"].alias("start"), F.lit(len(RULES) + order).alias("order"), m["end"].alias("end"), F.lit(kind).alias("kind"),
                            pattern.alias("pattern"), confirmed(v, b).alias("sure"))

        return F.transform(searched(kind, GENERATORS[kind]), described)

    return docs.select(
        "doc_id", F.sort_array(F.concat(*[strict(k, kind) for k, kind in enumerate(RULES)])).alias("base"),
        F.concat(*[loose(k, kind) for k, kind in enumerate(GENERATORS)]).alias("candidates"))


def boosted_scores(features: np.ndarray, good: np.ndarray, bad: np.ndarray) -> np.ndarray:
    """Scores of feature patterns by boosted trees of two splits, learnt from counts of good and bad ones."""
    n = good + bad
    score = np.full(len(n), np.log((good.sum() + 1) / (bad.sum() + 1)))

    def split(rows: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> int:
        gain = lambda s, c: s**2 / (c + 1)
        with_, all_ = rows[:, None] & features, (slope[rows].sum(), curve[rows].sum())
        s, c = slope @ with_, curve @ with_
        return int(np.argmax(gain(s, c) + gain(all_[0] - s, all_[1] - c)))

    for _ in range(TREES):
        p = 1 / (1 + np.exp(-score))
        slope, curve = good - n * p, n * p * (1 - p)
        first = split(np.ones(len(n), bool), slope, curve)
        for side in (features[:, first], ~features[:, first]):
            second = split(side, slope, curve)
            for leaf in (side & features[:, second], side & ~features[:, second]):
                score[leaf] += RATE * slope[leaf].sum() / (curve[leaf].sum() + 1)
    return 1 / (1 + np.exp(-score))


def selected_patterns(spans: DataFrame) -> list[int]:
    """The feature patterns whose candidates are redacted; there are a few thousand patterns at most."""
    found = spans.select(F.explode("candidates").alias("c")).groupBy("c.pattern").agg(
        F.count_if("c.sure").alias("good"), F.count("c.sure").alias("n")).orderBy("pattern").collect()
    if not found:
        return []
    patterns, good, n = (np.array([row[name] for row in found]) for name in ("pattern", "good", "n"))
    width = len(FEATURES) + len(GENERATORS).bit_length()
    features = (patterns[:, None] >> np.arange(width) & 1).astype(bool)
    scores = boosted_scores(features, good.astype(float), (n - good).astype(float))
    order = np.argsort(-scores, kind="stable")
    precise = np.cumsum(good[order]) >= PRECISION * np.cumsum(n[order])
    threshold = max(0.5, scores[order][precise].min(initial=1.0))
    return [int(p) for p in patterns[scores >= threshold]]


def written(spans: Column) -> Column:
    """Spans as comma-joined kind:start:end."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_spans(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` its id, the strict spans in ``base``, and all ``spans``, both by start."""
    found = staged(found_spans(docs), "spans")
    patterns = selected_patterns(found)
    chosen = lambda base: lambda c: c["pattern"].isin(patterns) & ~F.exists(base, lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"]))
    bare = lambda c: F.struct(c["start"].alias("start"), c["order"].alias("order"), c["end"].alias("end"), c["kind"].alias("kind"))
    more = F.transform(F.filter("candidates", chosen(F.col("base"))), bare) if patterns else F.slice("base", 1, 0)
    return found.select("doc_id", "base", F.sort_array(F.concat("base", more)).alias("spans"))
