"""Provider payloads: JSON text parsed with fixed schemas inside the JVM.

Attention answers are flat JSON objects; a field is a literal top-level key.
Events answers carry ``altmetrics_sources``, a list of per-source counts.
Parsing into a struct keeps the last of repeated keys, skips everything that
is not requested and gives nulls for text that is not a JSON object.  Values
are parsed as VARIANT, which keeps their JSON type: a JSON integer ``7`` and a
float ``7.0`` stay apart, and so do the number ``3`` and the text ``"3"``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citepulse.functions.text import integer_value

# Variant type names of JSON integers.
INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]

PROVIDER_ID_FIELD = "altmetric_id"
SOURCES_FIELD = "altmetrics_sources"

EVENTS_SCHEMA = T.StructType(
    [
        T.StructField(
            SOURCES_FIELD,
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("source_id", T.StringType()),
                        T.StructField("events_count", T.VariantType()),
                    ]
                )
            ),
        )
    ]
)


def variant_integer(v: Column) -> Column:
    """A JSON integer, or a text of digits with an optional '.0', as a long; else null."""
    kind = F.schema_of_variant(v)
    return F.when(kind.isin(INTEGER_TYPES), F.try_variant_get(v, "$", "bigint")).when(
        kind == F.lit("STRING"), integer_value(F.variant_get(v, "$", "string")))


def json_object(text: Column) -> Column:
    """The one JSON object that ``text`` holds with nothing but white space around it, else null.

    A parser stops at the end of the first value, so the text is read as the
    first of two elements; the second shows that nothing else follows.
    """
    held = F.from_json(F.concat(F.lit("["), text, F.lit(',"end"]')), "array<string>", {"allowSingleQuotes": "false"})
    # The filter looks at the parsed text without parsing it again.
    whole = F.filter(F.array(held), lambda h: (F.size(h) == 2) & (F.get(h, 1) == F.lit("end")))
    return F.when(text.rlike(r"^[ \t\r\n]*\{"), F.get(F.get(whole, 0), 0))


def top_level_fields(resp: Column, fields: Iterable[str]) -> Column:
    """Parse ``resp`` into a struct holding the given top-level keys as variants."""
    unique = list(dict.fromkeys(fields))
    schema = T.StructType([T.StructField(f, T.VariantType()) for f in unique])
    return F.from_json(resp, schema)


def top_level_entries(resp: Column) -> Column:
    """All top-level (key, value) entries of a JSON object, in document order; null otherwise."""
    return F.from_json(resp, T.MapType(T.StringType(), T.VariantType()))


def integer_field(parsed: Column, field: str) -> Column:
    """A parsed top-level value as an integer, else null (never 0)."""
    return variant_integer(parsed.getField(field))


def event_sources(resp: Column) -> Column:
    """The ``altmetrics_sources`` array of an events answer, or null."""
    return F.from_json(resp, EVENTS_SCHEMA).getField(SOURCES_FIELD)


def source_count(sources: Column, source_id: str) -> Column:
    """Count of the last element naming ``source_id``; repeated sources are not summed."""
    last = F.try_element_at(
        F.filter(sources, lambda s: s["source_id"] == F.lit(source_id)), F.lit(-1)
    )
    return variant_integer(last.getField("events_count"))
