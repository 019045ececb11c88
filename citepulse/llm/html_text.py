"""Main text of web pages, by block rules in two passes.

A page is cut into text blocks at its block-level tags.  The first pass
decides blocks by where they stand (a navigation, footer, form, advert or
comment container is never main text; an article container is), and otherwise
by link density, length and stop-word density.  Short blocks stay open; the
second pass gives them the label of the nearest decided blocks.

Null and empty pages have an empty text.  Pages cut off in the middle are read
as far as they go.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

# Frequent words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
the of and to in a is that for it as was with be by on not he his but at are this have from or had an they which
der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass
le la les de des et un une du que est pour qui dans par plus pas au sur ne se ce il sont avec son elle nous
el los las y en por con una su para se lo como más pero sus del al no fue este ha entre cuando muy sin sobre
""".split())

BLOCK_TAGS = frozenset("""
address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure
footer form frameset h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary
table tbody td tfoot th thead tr ul
""".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN_TAGS = frozenset("""
head script style noscript template iframe object svg canvas audio video select textarea button form nav footer aside
menu dialog
""".split())
RAW_TAGS = frozenset("script style textarea title noscript iframe".split())
MAIN_TAGS = frozenset(("article", "main"))

# Words of class, id and role values that name what isn't main text.
HIDDEN_NAMES = frozenset("""
ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies consent
disqus footer gdpr header masthead menu nav navbar navigation newsletter notice pagination popup promo promoted related
reply replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget
contentinfo complementary search
""".split())
# Words that may stand beside those in a name, as in "site-footer"; with any other word it names something else.
PLACE_NAMES = frozenset("""
area bar body block bottom box container desktop first global inner item items last left link links list main mobile outer
page post primary right secondary section site sub top wrap wrapper
""".split())
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))

SHORT = 70
LONG = 200
MANY_LINKS = 0.3
STOP_HIGH = 0.3

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)", re.S)
_NAMED = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_PART = re.compile(r"[A-Za-z]+")
_SPACE = re.compile(r"\s+")


class Block(NamedTuple):
    """A run of text between block-level tags. ``inside``: True in an article, False in a hidden container, else None."""

    text: str
    linked: int
    heading: bool
    inside: bool | None


def named_hidden(tag: str, attributes: str, inside: bool | None) -> bool:
    """Whether the names of an element say that it isn't main text.

    Ids of headings and of an article's sections are often made from their titles, so they say nothing.
    """
    if not attributes or tag in ("html", "body"):
        return False
    titled = tag in HEADINGS or (tag == "section" and inside is True)
    for kind, *values in _NAMED.findall(attributes):
        if titled and kind.lower() == "id":
            continue
        for name in "".join(values).lower().split():
            parts = set(_PART.findall(name))
            if parts & HIDDEN_NAMES and parts <= HIDDEN_NAMES | PLACE_NAMES:
                return True
    return False


def blocks(html: str) -> Iterator[Block]:
    """The non-empty text blocks of a page, in order."""
    stack: list[tuple[str, bool | None, bool]] = []
    parts: list[str] = []
    linked, links, at, heading = 0, 0, 0, False
    inside: bool | None = None
    by_name = met = False  # whether only a name hides this place, and whether an article container came before

    def taken() -> str:
        text = _SPACE.sub(" ", unescape("".join(parts))).strip()
        parts.clear()
        return text

    while at < len(html):
        found = _TOKEN.search(html, at)
        text = html[at : found.start() if found else len(html)]
        if text:
            parts.append(text)
            linked += len(text.strip()) if links else 0
        if not found:
            break
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        closing = bool(found[1])
        if tag == "br":
            parts.append(" ")
        if tag == "a":
            links = 0 if closing else 1
        named = not closing and named_hidden(tag, found[3], inside)
        turns = tag in BLOCK_TAGS or tag in HIDDEN_TAGS or (named and tag not in MAIN_TAGS)
        if turns or (closing and any(name == tag and state is not None for name, state, _ in stack)):
            if text := taken():
                yield Block(text, linked, heading, inside)
            linked = 0
        heading = tag in HEADINGS and not closing if turns else heading
        if closing:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == tag:
                    _, inside, by_name = stack[k]
                    del stack[k:]
                    break
        elif tag in RAW_TAGS:
            end = re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag not in VOID_TAGS and not found[0].endswith("/>"):
            if tag in BLOCK_TAGS or turns:
                stack.append((tag, inside, by_name))
            if tag in MAIN_TAGS:
                # A comment or a teaser may be an article too, but not the first one, or its name tells.
                if inside is None or (by_name and not met and not named):
                    inside, by_name, met = True, False, True
            elif tag in HIDDEN_TAGS or (tag == "header" and inside is None):
                inside, by_name = False, False
            elif named:
                inside, by_name = False, by_name or inside is not False
    if text := taken():
        yield Block(text, linked, heading, inside)


def decided(block: Block) -> bool | None:
    """First pass: main text, not main text, or None where the block is too short to tell."""
    if block.inside is not None:
        return block.inside
    size = len(block.text)
    if block.linked > MANY_LINKS * size or "©" in block.text:
        return False
    words = block.text.lower().split()
    stops = sum(word.strip(".,;:!?") in STOP_WORDS for word in words) / max(1, len(words))
    if size < SHORT:
        return None
    if stops >= STOP_HIGH:
        return True
    # Few stop words may also mean a language that isn't listed, so length decides.
    return True if size > LONG else None


def settled(labels: list[bool | None], headings: list[bool]) -> list[bool]:
    """Second pass: an open block is main text if the nearest decided blocks on both sides are.

    Between a kept and a dropped one, the nearer decides; a heading looks ahead.
    """
    def nearest(order: range) -> list[tuple[int, bool]]:
        out, last = [(0, False)] * len(labels), (1 << 30, False)
        for k in order:
            last = (0, labels[k]) if labels[k] is not None else (last[0] + 1, last[1])
            out[k] = last
        return out

    before, after = nearest(range(len(labels))), nearest(range(len(labels) - 1, -1, -1))
    return [
        label if label is not None
        else after[k][1] if headings[k]
        else before[k][1] if before[k][1] == after[k][1]
        else min(before[k], after[k])[1]
        for k, label in enumerate(labels)
    ]


def main_text(html: str | None) -> str:
    """The main text of a page, a line for each block."""
    found = list(blocks(html or ""))
    labels = [decided(block) for block in found]
    if True not in labels:  # short paragraphs in an unlisted language: the longer open blocks are all there is
        labels = [True if label is None and len(block.text) >= SHORT else label for block, label in zip(found, labels)]
    keep = settled(labels, [block.heading for block in found])
    return "\n".join(block.text for block, good in zip(found, keep) if good)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page."""

    def texts(batches):
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                found = [main_text(html) for html in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(found, pa.string())],
                                                 names=["page_id", "url", "text"])

    return pages.select(pages["page_id"].cast("long").alias("page_id"), pages["url"], pages["html"]).mapInArrow(
        texts, "page_id long, url string, text string")
