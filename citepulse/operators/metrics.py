"""Field mappings and the wide metrics table.

A field mapping names an output alias for a provider field: a top-level key
of the attention answer, or a ``source_id`` of the events answer.  Mappings are
configuration: they are read once, checked for size and clashes, and turned
into literal column expressions, so the metrics schema is fixed before any
data is read.  Answers are parsed before the first-row aggregation, so only
a handful of integers per request travel through the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citepulse.functions import payloads
from citepulse.operators.joins import left_join_spread
from citepulse.operators.logs import ATTENTION, EVENTS, first_per_key, with_null_markers


FIXED_METRIC_COLUMNS = [
    "pmid",
    "doi",
    "pub_year",
    "altmetric_id",
    "altmetric_queried",
    "paperbuzz_queried",
]


def column_name(alias: str) -> str:
    """Output column of an alias: '-' is written as '_'."""
    return alias.replace("-", "_")


@dataclass(frozen=True)
class FieldMappings:
    """Aliases per provider, each sorted by code point of the alias."""

    attention: tuple[tuple[str, str], ...]
    events: tuple[tuple[str, str], ...]

    @staticmethod
    def of(attention: dict[str, str], events: dict[str, str]) -> "FieldMappings":
        m = FieldMappings(tuple(sorted(attention.items())), tuple(sorted(events.items())))
        m.validate()
        return m

    def validate(self) -> None:
        seen: dict[str, str] = {}
        for alias, _ in self.attention + self.events:
            for name in {alias.lower(), column_name(alias).lower()}:
                if name in seen and seen[name] != alias:
                    raise ValueError(f"aliases {seen[name]!r} and {alias!r} clash")
                seen[name] = alias
            if alias.lower() in {c.lower() for c in FIXED_METRIC_COLUMNS}:
                raise ValueError(f"alias {alias!r} clashes with a fixed column")
        names = [a.lower() for a, _ in self.attention + self.events]
        if len(names) != len(set(names)):
            raise ValueError("an alias is mapped twice")

    def attention_columns(self) -> list[str]:
        return [column_name(a) for a, _ in self.attention]

    def events_columns(self) -> list[str]:
        return [column_name(a) for a, _ in self.events]

    def metric_columns(self) -> list[str]:
        return FIXED_METRIC_COLUMNS + self.attention_columns() + self.events_columns()

    def alias_for(self, provider: str, field: str) -> str:
        pairs = self.attention if provider == ATTENTION else self.events
        for alias, f in pairs:
            if f == field:
                return column_name(alias)
        raise KeyError(f"no {provider} alias maps {field!r}")


def load_field_mappings(mappings: DataFrame) -> FieldMappings:
    """Read a mapping table (provider, alias, field) into a validated FieldMappings."""
    rows = mappings.select("provider", "alias", "field").collect()
    attention: dict[str, str] = {}
    events: dict[str, str] = {}
    for r in rows:
        target = attention if r.provider == ATTENTION else events if r.provider == EVENTS else None
        if target is None:
            raise ValueError(f"unknown provider {r.provider!r}")
        if r.alias in attention or r.alias in events:
            raise ValueError(f"alias {r.alias!r} is mapped twice")
        target[r.alias] = r.field
    return FieldMappings.of(attention, events)


def metrics_layout(m: FieldMappings) -> list[tuple[int, str, str | None]]:
    """(position, column, provider) of every metrics column, from 1."""
    rows: list[tuple[int, str, str | None]] = []
    for name in FIXED_METRIC_COLUMNS:
        rows.append((len(rows) + 1, name, None))
    for alias, _ in m.attention:
        rows.append((len(rows) + 1, alias, ATTENTION))
    for alias, _ in m.events:
        rows.append((len(rows) + 1, alias, EVENTS))
    return rows


def attention_fields(log: DataFrame, m: FieldMappings, queried: str = "altmetric_queried") -> DataFrame:
    """Unpack attention answers: provider id, query time and one column per alias.

    The query time is the request time when an answer exists, even an
    unreadable one.  Values that are not integers give null, never 0.
    """
    fields = [payloads.PROVIDER_ID_FIELD] + [f for _, f in m.attention]
    parsed = payloads.top_level_fields(F.col("resp"), fields)
    return log.withColumn("_p", parsed).withColumns(
        {
            "altmetric_id": payloads.integer_field(F.col("_p"), payloads.PROVIDER_ID_FIELD),
            queried: F.when(F.col("resp").isNotNull(), F.col("ts")),
            **{column_name(a): payloads.integer_field(F.col("_p"), f) for a, f in m.attention},
        }
    ).drop("_p")


def event_counts(log: DataFrame, m: FieldMappings, queried: str = "paperbuzz_queried") -> DataFrame:
    """Pivot each events answer's source list into one count per alias."""
    sources = payloads.event_sources(F.col("resp"))
    return log.withColumn("_s", sources).withColumns(
        {
            queried: F.when(F.col("resp").isNotNull(), F.col("ts")),
            **{column_name(a): payloads.source_count(F.col("_s"), f) for a, f in m.events},
        }
    ).drop("_s")


def first_attention(log: DataFrame, m: FieldMappings, keys: list[str]) -> DataFrame:
    """Unpacked attention fields of the first log row per key."""
    values = ["altmetric_id", "altmetric_queried"] + m.attention_columns()
    parsed = attention_fields(with_null_markers(log), m).select("log_id", *keys, *values)
    return first_per_key(parsed, keys, values).drop("log_id")


def first_events(log: DataFrame, m: FieldMappings, keys: list[str]) -> DataFrame:
    """Unpacked event counts of the first log row per key."""
    values = ["paperbuzz_queried"] + m.events_columns()
    parsed = event_counts(with_null_markers(log), m).select("log_id", *keys, *values)
    return first_per_key(parsed, keys, values).drop("log_id")


def article_metrics(
    articles: DataFrame, attention_log: DataFrame, events_log: DataFrame, m: FieldMappings,
    carry: list[str] | None = None,
) -> DataFrame:
    """One wide metrics row per article row.

    Attention answers match on (run_id, part, pmid), events answers on
    (run_id, part, doi); the first logged row of each key wins even when it
    holds no answer.  Both are left joins, so the row count is that of
    ``articles``; hot and missing keys are spread over tasks.
    """
    carry = carry or []
    base = articles.select("record_id", "run_id", "part", "pmid", "doi", "pub_year", *carry)
    att = first_attention(attention_log, m, ["run_id", "part", "pmid"])
    ev = first_events(events_log, m, ["run_id", "part", "doi"])
    joined = left_join_spread(left_join_spread(base, att, ["run_id", "part", "pmid"]), ev, ["run_id", "part", "doi"])
    return joined.select("record_id", "run_id", "part", *carry, *m.metric_columns())
