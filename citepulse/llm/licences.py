"""Find known licence texts by the digest of their canonical form.

A text is brought to a canonical form: lower case, no punctuation, no
copyright lines, one spelling of equivalent words.  Whole texts, single lines
and the terms of longer licences, wherever they stand and however their lines
are broken, are then hash-joined to the digests of known licences, so a licence
is found only where its entire terms stand.

Null and empty texts have no licence, and equal rows get equal results.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spellings and phrases that mean the same in licence texts, applied in this order to lower-case words.
EQUIVALENTS = {
    "licence": "license", "licenced": "licensed", "organisation": "organization", "favour": "favor",
    "honour": "honor", "sublicence": "sublicense", "sub license": "sublicense", "noncommercial": "non commercial",
    "merchantibility": "merchantability", "and or": "and", "per cent": "percent", "copyright owner": "copyright holder",
    "copyright owners": "copyright holders", "creative commons attribution noncommercial": "cc by nc",
    "creative commons attribution": "cc by", "general public license": "gpl", "gnu gpl": "gpl",
    "the": "", "version": "", "v2": "2", "v3": "3", "this work is": "", "this software is": "", "this file is": "",
    "this project is": "", "released under": "licensed under", "distributed under": "licensed under",
    "available under": "licensed under", "published under": "licensed under", "terms of": "",
}

# Short notices by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Licensed under the MIT License.",
    "ISC": "Licensed under the ISC License.",
    "BSD-2-Clause": "Licensed under the BSD 2-Clause License.",
    "BSD-3-Clause": "Licensed under the BSD 3-Clause License.",
    "MPL-2.0": "Licensed under the Mozilla Public License, version 2.0.",
    "GPL-2.0-only": "Licensed under the GNU General Public License, version 2.",
    "GPL-3.0-only": "Licensed under the GNU General Public License, version 3.",
    "LGPL-3.0-only": "Licensed under the GNU Lesser General Public License, version 3.",
    "AGPL-3.0-only": "Licensed under the GNU Affero General Public License, version 3.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-ND-4.0": "Licensed under CC BY-ND 4.0.",
    "CC-BY-NC-SA-4.0": "Licensed under CC BY-NC-SA 4.0.",
    "CC0-1.0": "Licensed under CC0 1.0.",
}

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
%s
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

# Full licence texts without their copyright lines; those of the other licences are in ``licence_texts``.
TEXTS = {
    "MIT": """MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """ISC License

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.""",
    "BSD-2-Clause": "BSD 2-Clause License\n\n" + _BSD % "",
    "BSD-3-Clause": "BSD 3-Clause License\n\n" + _BSD % """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
""",
}

# Where the terms of each full text begin and what follows them; titles and instructions around them may be missing.
_CC_TERMS = ("By exercising the Licensed Rights", "=====")
TERMS = {
    "MIT": ("Permission is hereby granted", None),
    "ISC": ("Permission to use", None),
    "BSD-2-Clause": ("Redistribution and use", None),
    "BSD-3-Clause": ("Redistribution and use", None),
    "Apache-2.0": ("1. Definitions.", "END OF TERMS AND CONDITIONS"),
    "MPL-2.0": ("1. Definitions", "Exhibit A - Source Code Form License Notice"),
    "GPL-2.0-only": ("0. This License applies", "END OF TERMS AND CONDITIONS"),
    "GPL-3.0-only": ("0. Definitions.", "END OF TERMS AND CONDITIONS"),
    "LGPL-3.0-only": ("This version of the GNU Lesser", None),
    "AGPL-3.0-only": ("0. Definitions.", "END OF TERMS AND CONDITIONS"),
    "CC-BY-4.0": _CC_TERMS,
    "CC-BY-SA-4.0": _CC_TERMS,
    "CC-BY-NC-4.0": _CC_TERMS,
    "CC-BY-ND-4.0": _CC_TERMS,
    "CC-BY-NC-SA-4.0": _CC_TERMS,
    "CC0-1.0": ("Statement of Purpose", None),
}

# Lines of running text may begin with "copyright" or an item "(c)" too.
_COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\n(©]*+(?:copyright\b(?!\W+(?:notices?|holders?|owners?|ownership|and|or|on|in|is|are|if|also|then|that|those|like|more"
    r"|laws?|licen[sc]es?|treaty|interest|doctrines|patent|statement|permission|disclaimer|including|resulting|line)\b)"
    r"|\(c\)(?! (?:you|under)\b)|©|all rights reserved)[^\n]*+$")


def without_notices(text: Column) -> Column:
    """A text in lower case without its copyright lines."""
    return F.regexp_replace(F.lower(text), _COPYRIGHT_LINE, "")


def reworded(text: Column) -> Column:
    """Words alone, in one spelling; lines stay apart."""
    out = F.regexp_replace(text, r"[^\p{L}\p{N}\n]++", " ")
    out = F.concat(F.lit(" "), F.replace(out, F.lit("\n"), F.lit(" \n ")), F.lit(" "))
    for spelling, word in EQUIVALENTS.items():
        out = F.replace(out, F.lit(f" {spelling} "), F.lit(f" {word} " if word else " "))
    return out


def canonical(text: Column) -> Column:
    """The canonical form of a text; its lines stay apart."""
    return reworded(without_notices(text))


def running(text: Column) -> Column:
    """The canonical form of a text as one line, wherever its lines were broken."""
    out = reworded(F.replace(without_notices(text), F.lit("\n"), F.lit(" ")))
    return F.regexp_replace(F.replace(out, F.lit(" https "), F.lit(" http ")), " {2,}", " ")


def digest(text: Column) -> Column:
    """The digest of a canonical text, whatever its white space."""
    return F.sha2(F.array_join(F.array_remove(F.split(text, r"[ \n]+"), ""), " "), 256)


def versions(licence: str, text: str) -> set[str]:
    """A full licence text, the same without what follows its terms, and the terms alone."""
    begin, after = TERMS[licence]
    start = text.index(begin)
    short = text[: text.index(after, start)] if after else text
    out = {text, short, short[start:]}
    # The conditions of these are often listed without numbers.
    return out | {re.sub(r"(?m)^\d\. ", "", t) for t in out} if licence.startswith("BSD") else out


def known_licences(spark: SparkSession) -> DataFrame:
    """``licence`` and ``text`` of the licences that the library knows."""
    folder = files("citepulse.llm") / "licence_texts"
    texts = {name: TEXTS.get(name) or (folder / f"{name}.txt").read_text("utf-8") for name in NOTICES}
    full = [(name, version) for name, text in texts.items() for version in sorted(versions(name, text))]
    return spark.createDataFrame([*NOTICES.items(), *full], "licence string, text string")


def find_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Per document the ``licences`` that it holds, and ``licence_text``, the one that is its whole text.

    ``known`` has ``licence`` and ``text``; the one it names first by order of
    ``licence`` wins where two texts are canonically equal.  Texts of several
    lines are also found inside longer documents; these texts are held by the
    plan, which suits some hundreds of them.
    """
    known = known.select("licence", running(F.col("text")).alias("form"), F.contains("text", F.lit("\n")).alias("long"))
    digests = known.groupBy(digest(F.col("form")).alias("digest")).agg(F.min("licence").alias("licence"))
    long = {(row["licence"], row["form"]) for row in known.filter("long").collect()}
    inner = sorted({form for name, form in long if not any(name == n and f != form and f in form for n, f in long)})
    # Only documents with the longest word of such a text can hold it.
    cues = sorted({max(form.split(), key=len) for form in inner if form.strip()})

    form = docs.filter("text is not null").select("doc_id", "text", canonical(docs["text"]).alias("form"))
    near = form["form"].rlike("|".join(cues)) if cues else F.lit(False)
    form = form.select("doc_id", "form", F.when(near, running(F.col("text"))).alias("run"))
    held = F.filter(F.lit(inner) if inner else F.array().cast("array<string>"), lambda text: F.contains(F.col("run"), text))
    unit = lambda whole: lambda part: F.struct(F.lit(whole).alias("whole"), part.alias("part"))
    units = form.select("doc_id", F.explode(F.concat(
        F.array(unit(True)(F.coalesce("run", "form"))),
        F.transform(F.split("form", "\n"), unit(False)),
        F.transform(F.when(F.col("run").isNull(), F.array().cast("array<string>")).otherwise(held), unit(False)),
    )).alias("unit")).select("doc_id", "unit.whole", digest(F.col("unit.part")).alias("digest"))
    found = units.join(digests, "digest").groupBy("doc_id").agg(
        F.sort_array(F.collect_set("licence")).alias("licences"),
        F.max(F.when(F.col("whole"), F.col("licence"))).alias("licence_text"))
    found = found.withColumnRenamed("doc_id", "found_id")
    joined = docs.select("doc_id").join(found, F.col("doc_id") == F.col("found_id"), "left")
    return joined.select("doc_id", F.coalesce("licences", F.array().cast("array<string>")).alias("licences"), "licence_text")
