"""Text rules of the article tables, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A markup tag: '<', an optional '/', letters and '>' (such as <i> or </sup>).
MARKUP_TAG = r"</?[A-Za-z]+>"

# Any inline tag, attributes allowed; used when stripping markup from titles.
ANY_TAG = r"</?[A-Za-z][^<>]*>"

# Words are maximal runs of letters and digits.
NON_WORD = r"[^\p{L}\p{N}]+"

# The text 'nan' stands for a missing name or affiliation in exports.
MISSING_TEXT = "nan"

# The separator of list cells in exported tables.
LIST_SEPARATOR = "; "


def usable_text(c: Column) -> Column:
    """The text itself when it is non-null, non-empty and free of markup, else null."""
    return F.when(c.isNotNull() & (c != F.lit("")) & ~c.rlike(MARKUP_TAG), c)


def nonempty(c: Column) -> Column:
    """Null for the empty string."""
    return F.when(c != F.lit(""), c)


def strip_point_zero(c: Column) -> Column:
    """Remove one trailing '.0', as left by tools that turned integers into floats."""
    return F.regexp_replace(c, r"\.0\z", "")


def digits_to_long(c: Column) -> Column:
    """A text of digits only as a long; null for anything else or on overflow."""
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("long"))


def integer_value(c: Column) -> Column:
    """A JSON-ish integer: digits with an optional trailing '.0', as a long."""
    return F.when(c.rlike(r"^[0-9]+(\.0)?\z"), strip_point_zero(c).try_cast("long"))


def lower_words(text: Column) -> Column:
    """Distinct lower-case words of a text (maximal runs of letters and digits)."""
    return F.array_distinct(
        F.filter(F.split(F.lower(text), NON_WORD), lambda w: w != F.lit(""))
    )


def strip_tags(c: Column) -> Column:
    """Remove inline markup tags and trim the result."""
    return F.trim(F.regexp_replace(c, ANY_TAG, ""))
