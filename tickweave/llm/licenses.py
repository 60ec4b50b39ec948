"""Licence scan: texts and lines that are a known licence or licence notice, whatever their spelling or layout."""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.llm.license_texts import EQUIVALENT_WORDS, LICENSES, NOTICES, license_names, published

# A holder's line: the sign or word with another sign, "by" or a year.
COPYRIGHT_LINE = re.compile(r"\W*(?:copyright|\(c\)|©)(?:\s*(?:\(c\)|©|by\b)|.*\b(?:19|20)\d\d\b)")
WORD = re.compile(r"[^\W_]+")
# A canonical sentence that puts a work under a licence, with the licence's name at its end.
NOTICE = re.compile(r"(?:spdx license identifier|license|(?:(?:this|these|the|all) (?:\w+ ){1,4}(?:is|are) )?"
                    r"(?:(?:made )?(?:licensed|released|distributed|published|provided|available) under|subject to))"
                    r" (?:the terms of )?(?:an? )?(.+)")
NOTICE_LENGTH = 300
# What spellings of one licence's name differ in.
FILLER = {"the", "license", "version", "international", "unported", "generic", "universal"}
VERSION = re.compile(r"(?<!\d)v? ?(?=\d)")
AFTER_NAME = re.compile(r"(?: only| or later| or (?:at your option )?any later"
                        r"| you may not use this \w+ except in compliance with"
                        r"|(?: to view a copy of this visit)? http creativecommons org [a-z ]+\d \d)+$")
# Canonical lines at which copies of a long licence begin when title or preamble are left out, and at which they end
# when the advice on its use is.
BEGINNING = re.compile(r"everyone is permitted to copy|this is the first released version|(?:0 )?preamble$"
                       r"|terms and conditions(?: for .*)?$|0 this license (?:agreement )?applies"
                       r"|0 (?:additional )?definitions$|1 definitions$|cc0 1 0 universal$|creative commons corporation is|statement of purpose$"
                       r"|this version of the gnu lesser|the intent of this document")
END = re.compile(r"end of terms and conditions$|(?:appendix |addendum )?how to (?:apply|use) th\w+ .*\byour\b"
                 r"|exhibit [ab] (?:mozilla|source|incompatible)|the end$")
PLACEHOLDER = re.compile(r"copyright yyyy name of")
# What editions of one GNU licence differ in: the foundation's address and names in examples.
EDITIONS = [(re.compile(x), y) for x, y in [
    (r" (?:675 mass ave(?:nue)?|59 temple pl(?:ace)?|51 franklin st(?:reet)?)(?: suite 330| fifth floor)?"
     r" (?:boston|cambridge) ma \d{5}(?: \d{4})?(?: usa)?\b", ""),
    (r" http (?:www )?fsf org\b", ""),
    (r"\bif not see http www gnu org licenses\b", "if not write to the free software foundation inc"),
    (r"\borg philosophy why not lgpl\b", "org licenses why not lgpl"),
    (r"\buse the gnu library general public license instead\b", "use the gnu lesser general public license instead"),
    (r"\b19yy\b", "year"), (r"\bmoe ghoul\b", "ty coon")]]


def canonical_lines(text: str) -> list[str]:
    """Each line in lower case without punctuation, with one spelling per word; copyright lines become empty."""
    spelling = EQUIVALENT_WORDS.get
    out = []
    for line in text.lower().split("\n"):
        if ("copyright" in line or "(c)" in line or "©" in line) and COPYRIGHT_LINE.match(line):
            out.append("")
        else:
            words = WORD.findall(line)
            out.append(" ".join(map(spelling, words, words)))
    return out


def without_wording(canonical: str) -> str:
    """A notice as its licence's bare name behind a colon, which no canonical text holds; any other text as it is."""
    notice = NOTICE.fullmatch(canonical) if len(canonical) <= NOTICE_LENGTH else None
    if not notice:
        return canonical
    name = " ".join(x for x in VERSION.sub(" ", notice[1]).split() if x not in FILLER)
    return ":" + re.sub(r"(?<=\d) 0\b", "", AFTER_NAME.sub("", name))


def digest(canonical: str) -> bytes | None:
    canonical = without_wording(canonical)
    return hashlib.blake2b(canonical.encode(), digest_size=16).digest() if canonical else None


def whole(lines: list[str]) -> str:
    """Canonical lines as one text, alike for all editions of a licence and whether or not rights are reserved above it."""
    text = " ".join(x for x in lines if x and x != "all rights reserved") or " ".join(x for x in lines if x)
    if "general public license" in text or "free documentation license" in text:
        for old, new in EDITIONS:
            text = old.sub(new, text)
    return text


def digests(text: str) -> list[bytes | None]:
    """The digest of the whole text, then one for each line; null where nothing is left to compare."""
    lines = canonical_lines(text)
    return [digest(whole(lines)), *(digest(x) for x in lines)]


def parts_digests(text: str) -> set[bytes]:
    """Digests of a long licence with and without its title, preamble and advice on use."""
    lines = canonical_lines(text)
    ends = [i for i, x in enumerate(lines) if END.match(x)]
    starts = [i for i, x in enumerate(lines[:ends[0] if ends else None]) if BEGINNING.match(x)]
    parts = [lines[a:b] for a in (0, *starts) for b in (*ends, *(i + 1 for i in ends), len(lines))]
    # A placeholder that was filled in is a copyright line.
    return {digest(whole(x)) for part in parts for x in (part, [y for y in part if not PLACEHOLDER.match(y)])}


def all_digests(text: Column) -> Column:
    """:func:`digests` of each text."""
    @F.pandas_udf("array<binary>")
    def found(texts: pd.Series) -> pd.Series:
        return texts.fillna("").map(digests)
    # Spark would repeat this in a filter that it derives from an explode of a deterministic function.
    return found.asNondeterministic()(text)


def known_digests(spark: SparkSession, more: dict[str, str] | None = None) -> DataFrame:
    """(digest, license_id) of the built-in licences and notices and of ``more``, a small dictionary of texts by id."""
    named = [(name, f"Licensed under {x}") for name, x in license_names()]
    rows = {(digests(text)[0], name) for name, text in [*LICENSES, *NOTICES, *named, *(more or {}).items()]}
    rows |= {(d, name) for name, text in published() for d in parts_digests(text)}
    return spark.createDataFrame(sorted((bytearray(d), name) for d, name in rows if d),
                                 "digest binary, license_id string")


def license_matches(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where known licences stand: ``id_col``, license_id and line (from 0; null when the whole text is the licence).

    Null, empty and unknown texts give no row; a repeated row gives its matches again.  The known digests are
    broadcast: their number is that of published licences and does not grow with the documents.
    """
    found = docs.select(F.col(id_col), F.posexplode(all_digests(F.col(text_col))).alias("position", "digest"))
    return (found.join(F.broadcast(known), "digest")
            .select(id_col, "license_id", F.when(F.col("position") > 0, F.col("position") - 1).alias("line")))


def license_scan(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each distinct key: ``id_col``, license_id (of the whole text, the least if several; null if none)
    and notices, the sorted ids found on single lines.  A null key stands for all rows without one."""
    found = license_matches(docs, known, id_col, text_col).groupBy(F.col(id_col).alias("found_in")).agg(
        F.min(F.when(F.col("line").isNull(), F.col("license_id"))).alias("license_id"),
        F.array_sort(F.collect_set(F.when(F.col("line").isNotNull(), F.col("license_id")))).alias("notices"))
    keys = docs.select(id_col).distinct()
    return (keys.join(found, F.col(id_col).eqNullSafe(F.col("found_in")), "left")
            .select(id_col, "license_id", F.coalesce("notices", F.array().cast("array<string>")).alias("notices")))
