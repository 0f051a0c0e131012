"""Find licences by the digest of their canonical text.

Texts that differ only in case, punctuation, copyright lines or usual spellings have
one canonical form. The whole document, each of its paragraphs and each of its lines
is brought to that form and its digest joined to the digests of known licences. A known
text of several paragraphs is also found inside a longer document, where all of them
follow each other. A text matches as a whole or not at all, so prose that mentions a
licence doesn't.
"""

from __future__ import annotations

from functools import reduce
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from whorl.llm.text import evaluated, filled

# Licence ids with the names that notices give them.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0"],
    "MIT": ["MIT License", "MIT"],
    "ISC": ["ISC License", "ISC"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License", "BSD-2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "Modified BSD License", "BSD-3-Clause"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "MPL 2.0", "MPL-2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2", "GPLv2", "GPL-2.0"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3", "GPLv3", "GPL-3.0"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "LGPLv2.1", "LGPL-2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPLv3", "LGPL-3.0"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPLv3", "AGPL-3.0"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "CC0-1.0"],
} | {
    f"CC-{kind}-{version}": [f"CC {kind} {version}", f"CC-{kind}-{version}"]
    for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND") for version in ("3.0", "4.0")
}
NOTICES = ["{}", "Licensed under {}", "Licensed under the {}", "Released under the {}", "Released under {}",
           "Distributed under the {}", "This work is licensed under the {}", "This work is licensed under {}",
           "This project is licensed under the {}", "SPDX-License-Identifier: {}"]
# Standard notices for the top of a file or page, by licence id.
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at"""
_GNU = """This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License
as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."""
_MOZILLA = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
_CC = "This work is licensed under {} Creative Commons {} {} License."
HEADERS = [("Apache-2.0", _APACHE), ("MPL-2.0", _MOZILLA)] + [
    ("Apache-2.0", f"{_APACHE} {scheme}://www.apache.org/licenses/LICENSE-2.0") for scheme in ("http", "https")] + [
    ("MPL-2.0", f"{_MOZILLA} If a copy of the MPL was not distributed with this file, You can obtain one at {scheme}://mozilla.org/MPL/2.0/.")
    for scheme in ("http", "https")] + [
    (i, _GNU.format(what, kind, version)) for what in ("program", "library", "file", "software") for i, kind, version in (
        ("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.1", "Lesser ", "2.1"), ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3"))] + [
    (f"CC-{kind}-{version}", _CC.format(article, name, f"{version} {scope}".strip()))
    for kind, name in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                       ("BY-ND", "Attribution-NoDerivatives"), ("BY-ND", "Attribution-NoDerivs"),
                       ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                       ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivs"))
    for version, scopes in (("3.0", ("", "Unported")), ("4.0", ("", "International"))) for scope in scopes for article in ("a", "the")]
# What ends the terms of a text that goes on with advice on how to apply them.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"

# Other spellings as regular expressions on lower-case text: the usual one, and what a text must contain to be changed.
SPELLINGS = {"licen[cs]e": ("license", ["licenc"]), "licen[cs]ed": ("licensed", ["licenc"]),
             "sub-?licen[cs]e": ("sublicense", ["licenc", "sub-licen"]), "copyright owner": ("copyright holder", ["copyright owner"]),
             "merchantib?ility": ("merchantability", ["merchanti"]), "non-?commercial": ("noncommercial", ["non-commercial"]),
             "per cent": ("percent", ["per cent"]), "&": ("and", ["&"]), "ver\\.|version": ("v", ["ver.", "version"]),
             # Some licences name their owner here.
             "neither[^\\p{L}]+the[^\\p{L}]+names?[^\\p{L}]+of[^.;]{1,200}?[^\\p{L}]nor[^\\p{L}]+the[^\\p{L}]+names":
             ("neither the name nor the names", ["neither"])}
# Lines that state a copyright, not those of a licence text that happen to start with the word.
COPYRIGHT_LINE = ("(?im)^[^\\p{L}\\p{N}\\n]*(copyright(?![\\x20\\t]*$|[\\x20\\t,]+(and|are|as|by|disclaimer|doctrines|holders?|if|in|interest|is|law|laws|"
                  "license|licenses|like|notices?|on|or|owners?|ownership|permission|resulting|rights?|status|statements?|that|the[\\x20\\t]+(software|library)|to|treaty)\\b)|"
                  "\\(c\\)[\\x20\\t]*(copyright|[0-9<\\[])|©|all rights reserved)[^\\n]*$")
# Beginnings of words of which any longer known text has one, in canonical and in any spelling.
LEGAL, LEGAL_SPELT = "licens|warrant|permission", ["licens", "licenc", "warrant", "permission"]


# No spelling is more than so many times as long as the word that replaces it.
SHRINKAGE = 8


def _without_copyright(text: Column) -> Column:
    return F.lower(F.regexp_replace(text, COPYRIGHT_LINE, " "))


def _words_and_numbers(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, "[^\\p{L}\\p{N}]+", " "))


def _usual_spelling(text: Column) -> Column:
    for spelling, (word, _) in SPELLINGS.items():
        text = F.regexp_replace(text, f"(?<![\\p{{L}}\\p{{N}}])(?:{spelling})(?![\\p{{L}}])" if spelling[0].isalpha() else spelling, word)
    return text


def _has_any(text: Column, pieces: list[str]) -> Column:
    """Whether the text contains one of ``pieces``: much faster than a regular expression."""
    return reduce(lambda a, b: a | b, [F.contains(text, F.lit(piece)) for piece in pieces])


def canonical(text: Column) -> Column:
    """Lower-case words and numbers in one spelling, joined by blanks, without copyright lines."""
    return _words_and_numbers(_usual_spelling(_without_copyright(text)))


def _full_texts() -> list[tuple[str, str]]:
    """The whole texts that come with the library: with and without a title, and up to the end of their terms."""
    rows = []
    for file in files("whorl.llm").joinpath("license_texts").iterdir():
        license_id = next(i for i in sorted(NAMES, key=len, reverse=True) if file.name.startswith(i))
        text = file.read_text(encoding="utf-8")
        titles = [t for name in NAMES[license_id] for t in (name, f"The {name}", f"The {name} ({license_id})", f"{name} ({license_id})")]
        rows += [(license_id, text)] + [(license_id, f"{title}\n\n{text}") for title in titles if len(text) < 3_000]
        if END_OF_TERMS in text:
            rows.append((license_id, text[:text.index(END_OF_TERMS)]))
            rows.append((license_id, text[:text.index(END_OF_TERMS)] + END_OF_TERMS))
    return rows


def known_licenses(spark: SparkSession) -> DataFrame:
    """Notices, standard headers and full texts of common licences: license_id and text. Add rows for further ones."""
    rows = [(i, notice.format(name)) for i, names in NAMES.items() for name in names for notice in NOTICES]
    return spark.createDataFrame(rows + HEADERS + _full_texts(), "license_id string, text string")


def _parts(text: Column, pattern: str) -> Column:
    """The text cut at ``pattern``, without copyright lines and then without parts that have no letter or digit."""
    return F.filter(F.transform(F.split(text, pattern), _without_copyright), lambda part: part.rlike("[\\p{L}\\p{N}]"))


# A paragraph ends at a line without letters, as in comments; no text holds the last pattern.
PARAGRAPH, LINE, WHOLE = "\\n[^\\p{L}\\p{N}\\n]*\\n", "\\n", "(?!)"


def find_licenses(documents: DataFrame, known: DataFrame) -> DataFrame:
    """One row per document row: doc_id, licenses (ids in order), whole.

    ``whole`` tells whether the entire document is a known licence text. Null and
    empty texts have none, nor do parts without a letter or digit. Rows that repeat a
    doc_id share their licences; a row without one has none. A text known under
    several ids matches all of them.
    """
    known = known.where("license_id is not null").select("license_id", "text", canonical(filled(F.col("text"))).alias("form")).where("form != ''")
    longest = lambda rows: SHRINKAGE * (rows.agg(F.max(F.char_length("form")).alias("n")).first()["n"] or 0)
    longest_any, longest_plain = longest(known), longest(known.where(~F.col("form").rlike(LEGAL)))
    # Each known text as one part, and as a run of ``n`` paragraphs of which this is number ``k``.
    named = known.select("license_id", F.sha2("form", 256).alias("known"), _parts(F.col("text"), PARAGRAPH).alias("run"))
    runs = named.where(F.size("run") > 1).select("license_id", "known", F.size("run").alias("n"), F.posexplode("run").alias("k", "p"))
    digests = named.select("license_id", "known", F.lit(1).alias("n"), F.lit(0).alias("k"), F.col("known").alias("digest")).unionByName(
        runs.select("license_id", "known", "n", "k", F.sha2(canonical(F.col("p")), 256).alias("digest"))).distinct()

    text = F.col("text")
    texts = documents.where("doc_id is not null").select("doc_id", filled(text).alias("text"))
    texts = evaluated(texts, ["doc_id", "text"], row=F.xxhash64("text"))
    split = {kind: texts.select("doc_id", "row", F.lit(kind == WHOLE).alias("whole"), F.posexplode(_parts(text, kind)).alias("at", "part"))
             for kind in (PARAGRAPH, LINE, WHOLE)}
    # Only paragraphs form runs; a line or whole text has to match alone.
    parts = split[PARAGRAPH].withColumn("alone", F.lit(False)).unionByName(
        split[LINE].unionByName(split[WHOLE]).withColumn("alone", F.lit(True)))
    # A part with more letters than any known text could be spelt with needs no digest. Most are told by their beginning.
    part = F.col("part")
    too_long = part.rlike(f"^(?:[^\\p{{L}}\\p{{N}}]*+[\\p{{L}}\\p{{N}}]){{{longest_plain + 1}}}")
    keep = ["doc_id", "row", "at", "whole", "alone"]
    parts = evaluated(parts.where(_has_any(part, LEGAL_SPELT) | ~too_long), [*keep, "part"], plain=_words_and_numbers(part))
    other = _has_any(part, sorted({piece for _, pieces in SPELLINGS.values() for piece in pieces}))
    form = F.when(other, _words_and_numbers(_usual_spelling(part))).otherwise(F.col("plain"))
    looked_up = evaluated(parts.where(F.char_length("plain") <= longest_any), keep, digest=F.sha2(form, 256))
    found = (looked_up.join(F.broadcast(digests) if digests.count() <= 100_000 else digests, "digest").where("n = 1 or not alone")
             .groupBy("doc_id", "row", "license_id", "known", "n", (F.col("at") - F.col("k")).alias("start"))
             .agg(F.count_distinct("k").alias("found"), F.max("whole").alias("whole")).where("found = n")
             .groupBy("doc_id").agg(F.sort_array(F.collect_set("license_id")).alias("licenses"), F.max("whole").alias("whole")))
    return documents.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"),
        F.coalesce("whole", F.lit(False)).alias("whole"))
