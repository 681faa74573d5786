"""Licences named or quoted in texts, recognised sentence by sentence.

Licence texts are made of a small stock of sentences.  Each sentence of a text
is normalised (case, punctuation and line breaks aside) and looked up; known
ones get an identifier.  The sequence of identifiers is then matched against
ordered rules: the first rule that fits at a place names the licence there, so
longer texts win over the sentences they share with others.  A sentence that names
several licences ("under the MIT License or the Apache License 2.0") gives an
identifier for each; one that denies a licence ("not licensed under") names none.

Defined results: a null or empty text names no licence; sentences that speak of
licensing but are not known are counted; repeated rows are scanned each; a table
without rows gives none.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from zonepulse.llm.tables import arrow_function

#: Known sentences, normalised: identifier and pattern of the whole sentence.
SENTENCES = {
    "copyright": r"(?:portions )?copyright .+",
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy of this software and"
    r" associated documentation files .*",
    "mit-notice": r"the above copyright notice and this permission notice shall be included in all copies or"
    r" substantial portions of the software",
    "as-is": r"the software is provided as is without warranty of any kind .*",
    "no-liability": r"in no event shall the authors or copyright holders be liable .*",
    "isc-grant": r"permission to use copy modify and or distribute this software for any purpose with or without fee is"
    r" hereby granted .*",
    "apache-2-terms": r"you may not use this file except in compliance with the license",
    "apache-2-copy": r"you may obtain a copy of the license at(?: .*)?",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification are permitted .*",
    "bsd-source": r"(?:1 )?redistributions of source code must retain the above copyright notice .*",
    "bsd-binary": r"(?:2 )?redistributions in binary form must reproduce the above copyright notice .*",
    "bsd-names": r"(?:3 )?neither the name of .* may be used to endorse or promote products derived .*",
    "unlicense": r".*free and unencumbered software released into the public domain",
    "gnu-warranty": r".* is distributed in the hope that it will be useful but without any warranty .*",
    "gnu-details": r"see the gnu (?:\w+ )?general public license for more details",
    "gnu-copy": r"(?:if not see .*|you should have received a copy of the gnu (?:\w+ )?general public license .*)",
    "mpl-copy": r"if a copy of the mpl was not distributed with this file you can obtain one at .*",
    "cc-copy": r"to view a copy of this license visit .*",
}
#: Licences and the sentences that make them, in the order in which they are tried.
RULES = (
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-notice", "as-is", "no-liability")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("ISC", ("isc-grant",)),
    ("Unlicense", ("unlicense",)),
)
#: Words that put something under a licence.
PUTS = r"(?:licen[sc]ed|released|distributed|available|provided|published|covered)(?: (?!except|unless)\w+){0,2}? under"
#: What comes before the name of a licence in a sentence that puts something under it.
UNDER = (
    r"(?:.* )?(?:(?:licen[sc]ed|released|distributed|available|provided|published|covered|modify it)(?: \w+){0,2}? under"
    r"|subject to|spdx license identifier) (?:the )?(?:terms (?:and conditions )?of )?"
    r"(?:either |both )?(?:of )?(?:the |an? )?"
)
LICENSE = r"(?: public)?(?: licen[sc]e)?"
VERSION = r"(?: licen[sc]e)?(?: version| v)? ?v?"
#: Licences by name, normalised: identifier of the sentence, licence and pattern of the name.
NAMED = (
    ("mit-name", "MIT", r"(?:mit|expat)(?: x11)? licen[sc]e|mit(?= at your option|$)"),
    ("apache-2-name", "Apache-2.0", rf"apache(?: software)?{VERSION}2(?: 0)?"),
    ("apache-1-name", "Apache-1.1", rf"apache(?: software)?{VERSION}1 1"),
    ("bsd-3-name", "BSD-3-Clause", r"(?:(?:new|modified|revised|(?:3|three) clause) bsd|bsd (?:3|three) clause)"),
    ("bsd-2-name", "BSD-2-Clause", r"(?:(?:simplified|(?:2|two) clause) bsd|freebsd|bsd (?:2|two) clause)"),
    ("isc-name", "ISC", r"isc(?= licen[sc]e|$)"),
    ("mpl-2-name", "MPL-2.0", rf"(?:mozilla public|mpl){VERSION}2(?: 0)?"),
    ("mpl-1-name", "MPL-1.1", rf"(?:mozilla public|mpl){VERSION}1 1"),
    ("epl-2-name", "EPL-2.0", rf"(?:eclipse public|epl){VERSION}2(?: 0)?"),
    ("epl-1-name", "EPL-1.0", rf"(?:eclipse public|epl){VERSION}1(?: 0)?"),
    ("boost-name", "BSL-1.0", r"boost software licen[sc]e"),
    ("zlib-name", "Zlib", r"zlib(?= licen[sc]e|$)"),
    ("unlicense-name", "Unlicense", r"unlicense"),
    ("cc0-name", "CC0-1.0", r"(?:creative commons )?(?:cc0|cc zero|zero)(?: v?1 0)?"),
)
#: Headings of licence texts and short tags, normalised: identifier, licence and pattern of the whole sentence.
HEADINGS = (
    ("mit-heading", "MIT", r"(?:the )?mit license(?: mit)?"),
    ("mit-tag", "MIT", r"(?:.* )?spdx license identifier mit(?!\w).*"),
    ("apache-2-heading", "Apache-2.0", r"apache license version 2 0 january 2004(?: .*)?"),
    ("gpl-3-heading", "GPL-3.0-only", r"gnu general public license version 3 29 june 2007(?: .*)?"),
    ("gpl-2-heading", "GPL-2.0-only", r"gnu general public license version 2 june 1991(?: .*)?"),
)
#: GNU licences differ by kind, version and whether later versions may be chosen.
GNU = re.compile(
    UNDER + r"(?:gnu )?(?:(affero |lesser |library )?general public licen[sc]e|([al]?)gpl)(?: licen[sc]e)?"
    r"(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?v?([123])(?: ([01])(?!\w))?(?!\w)(.*)"
)
GNU_KINDS = {"affero ": "AGPL", "a": "AGPL", "lesser ": "LGPL", "library ": "LGPL", "l": "LGPL"}
#: Creative Commons licences differ by the elements in their name.
CC = re.compile(UNDER + r"((?:cc|creative commons) (?:[a-z]+ )+?[1-4] [05])(?!\w).*")
CREATIVE_COMMONS = {
    "attribution": "BY", "noncommercial": "NC", "commercial": "NC", "sharealike": "SA", "alike": "SA",
    "noderivatives": "ND", "noderivs": "ND", "derivatives": "ND", "derivs": "ND",
}

PATTERNS = [("copyright", re.compile(r".* all rights reserved"))]
PATTERNS += [(name, re.compile(pattern)) for name, pattern in SENTENCES.items()]
PATTERNS += [("gnu-name", GNU), ("cc-name", CC)]
PATTERNS += [(name, re.compile(rf"{UNDER}(?:{pattern}){LICENSE}(?!\w).*")) for name, _, pattern in NAMED]
PATTERNS += [(name, re.compile(pattern)) for name, _, pattern in HEADINGS]
#: Patterns of sentences that begin with known words; all others fit whatever comes before.
BEGINNINGS = [(name, pattern) for name, pattern in PATTERNS if not pattern.pattern.startswith((".*", "(?:.* )?"))]
BY_NAME = {name: license_name for name, license_name, _ in NAMED + HEADINGS}
#: Identifiers of sentences that name a licence.
NAMING = {"gnu-name", "cc-name", *BY_NAME}
NAMES = [(name, pattern) for name, pattern in PATTERNS if name in NAMING]
#: Where a sentence goes on with another licence, or puts something under one anew.
NEXT_NAME = re.compile(
    rf" (but|or|and|as well as) (?=(?:(?:it|they) )?(?:(?:is|are) )?(?:(?:not|also|now) )?{PUTS} |(?:under )?(?:the |an? |terms of )*"
    r"(?:(?:\w+ clause|new|modified|revised|simplified) )?(?:mit|expat|apache|bsd|freebsd|isc|mozilla|mpl|eclipse|epl|boost|zlib"
    r"|unlicense|cc0?|creative commons|gnu|[al]?gpl)(?!\w))"
)
PUT = re.compile(PUTS)
DENIED = re.compile(rf"(?<!\w)(?:not|never|no longer|isn t|aren t)(?! only| just)(?: (?!except|unless)\w+){{0,2}}? {PUTS}")
SPEAKS = re.compile(r"licen[sc]|copyright|redistribut|permission|liable|warrant|rights reserved|compliance|unencumbered software|modify it under|subject to the terms|(?:released|available|distributed|published) under", re.I)
SENTENCE_END = re.compile(r"(?<!\b[vV])(?<!Identifier)[.!?;:]+(?=\s|$)|\n\s*\n")
NOT_WORD = re.compile(r"[\W_]+")

RESULT = pa.struct(
    [("licenses", pa.list_(pa.string())), ("sentences", pa.list_(pa.string())), ("n_unknown", pa.int64())]
)


def identify(sentence: str) -> tuple[str, str] | None:
    """Identifier and normalised text of a sentence, or of its last lines if what is before is no part of it."""
    lines = [NOT_WORD.sub(" ", line).strip() for line in sentence.lower().split("\n")]
    plain = " ".join(filter(None, lines))
    for name, pattern in PATTERNS:
        if pattern.fullmatch(plain):
            return name, plain
    # known words may also begin at a later line, as long as licensing is spoken of from there on
    last = max((m.start() for m in SPEAKS.finditer(sentence)), default=0)
    start = 0
    for line in lines[: sentence.count("\n", 0, last)]:
        start += len(line) + 1 if line else 0
        for name, pattern in BEGINNINGS:
            if pattern.fullmatch(plain, start):
                return name, plain[start:]
    return None


def named(sentence: str) -> list[tuple[str, str]]:
    """Identifier and text for each licence that a normalised sentence names; ``denied`` where it says that one does not apply."""
    first, *more = NEXT_NAME.split(sentence)
    out, denied = [], False
    for joint, part in [("", first), *zip(more[::2], more[1::2])]:
        puts = PUT.search(part)
        if puts or joint == "but":  # otherwise what was said before goes on
            denied = DENIED.search(part) is not None
        text = part if puts or not joint else "licensed under " + part.removeprefix("under ")
        name = next((name for name, pattern in NAMES if pattern.fullmatch(text)), None)
        if name:
            out.append(("denied" if denied else name, text))
    return out


def known_sentences(text: str) -> tuple[list[tuple[str, str]], int]:
    """Identifiers of the known sentences, in order, with their texts; and how many others speak of licensing."""
    known, unknown = [], 0
    for sentence in speaking_sentences(text):
        found = identify(sentence)
        if found is None:
            unknown += 1
        else:
            known += found[0] in NAMING and named(found[1]) or [found]
    return known, unknown


def speaking_sentences(text: str) -> Iterator[str]:
    """The sentences that speak of licensing, each once and in order."""
    free = 0
    while speaks := SPEAKS.search(text, free):
        # the sentence starts after the last end before the word
        start = free
        for end in SENTENCE_END.finditer(text, free, speaks.start()):
            start = end.end()
        end = SENTENCE_END.search(text, speaks.end())
        free = end.end() if end else len(text)
        yield text[start : end.start() if end else free]


def gnu(sentence: str) -> str:
    kind, short, major, minor, rest = GNU.fullmatch(sentence).groups()
    return f"{GNU_KINDS.get(kind or short, 'GPL')}-{major}.{minor or 0}-{'or-later' if 'later' in rest.split() else 'only'}"


def creative_commons(sentence: str) -> str:
    words = CC.fullmatch(sentence)[1].split()
    version = ".".join(w for w in words if w.isdigit())
    parts = [CREATIVE_COMMONS.get(w, w.upper()) for w in words]
    return "-".join(["CC", *(p for p in ("BY", "NC", "ND", "SA") if p in parts), *([version] if version else [])])


def licenses(found: list[tuple[str, str]]) -> list[str]:
    """Licences that the rules see in a sequence of known sentences, each once."""
    names, out, i = [name for name, _ in found if name != "copyright"], [], 0
    plain = [text for name, text in found if name != "copyright"]
    while i < len(names):
        step = 1
        if names[i] == "cc-name":
            out.append(creative_commons(plain[i]))
        elif names[i] == "gnu-name":
            out.append(gnu(plain[i]))
        elif names[i] in BY_NAME:
            out.append(BY_NAME[names[i]])
        for license_name, rule in RULES:
            if tuple(names[i : i + len(rule)]) == rule:
                out.append(license_name)
                step = len(rule)
                break
        i += step
    return list(dict.fromkeys(out))


@arrow_function(RESULT)
def scan_texts(texts: pa.Array) -> pa.Array:
    out = []
    for text in texts.to_pylist():
        known, unknown = known_sentences(text or "")
        out.append((licenses(known), [name for name, _ in known], unknown))
    return pa.array(out, RESULT)


def scan(docs: DataFrame, text_col: str = "text", into: str = "license_scan") -> DataFrame:
    """``docs`` with struct column ``into``: licenses, sentences (identifiers in order), n_unknown."""
    return docs.withColumn(into, scan_texts(text_col))
