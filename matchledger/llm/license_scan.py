"""Licence and rights statements in texts, found by ordered signature rules.

Texts are read as lower-cased words joined by single spaces, so punctuation and line
breaks don't matter to a rule. A rule is tried only if the text has one of its keywords
in each keyword group. Where detections overlap, the rule of higher priority stands and
detections that lie within it are suppressed.

Most rules come from a table of licences: each licence gets a rule for its machine-readable
identifier, for a grant ("licensed under ..."), and for a mention of its name. Statements
that name no licence have rules of their own.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchledger.llm.words import folded

#: Phrases whose every place is reported, and the label of each.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Licences: label, the words of its name as a pattern, its versions if it has any, and words
#: of which every match of the name has one.
LICENCES = [
    ("afl", "academic free", "1 1|1 2|2 0|2 1|3 0", "academic"),
    ("agpl", "(?:gnu )?affero general public", "1|3", "affero"),
    ("apache", "apache(?: software)?", "1 0|1 1|2 0", "apache"),
    ("apsl", "apple public source", "1 0|1 1|1 2|2 0", "apple"),
    ("artistic", "artistic", "1 0|2 0", "artistic"),
    ("beerware", "beer ?ware", "", "beerware ware"),
    ("bsd-2-clause", "(?:simplified|freebsd|2 clause|two clause) bsd|bsd (?:2|two) clause", "", "bsd"),
    ("bsd-3-clause", "(?:new|modified|revised|3 clause|three clause) bsd|bsd (?:3|three) clause", "", "bsd"),
    ("bsd-4-clause", "(?:original|old|4 clause|four clause) bsd|bsd (?:4|four) clause", "", "bsd"),
    ("bsd", "bsd(?: style)?", "", "bsd"),
    ("bsl", "boost software", "1 0", "boost"),
    ("busl", "business source", "1 0|1 1", "business"),
    ("cc-by", "(?:cc|creative commons) (?:by|attribution)", "1 0|2 0|2 5|3 0|4 0", "cc commons"),
    ("cc-by-nc", "(?:cc|creative commons) (?:by|attribution) (?:nc|non ?commercial)|attribution non ?commercial", "1 0|2 0|2 5|3 0|4 0", "cc commons attribution"),
    ("cc-by-nc-nd", "(?:cc|creative commons) (?:by|attribution) (?:nc nd|non ?commercial no ?deriv(?:s|atives))|attribution non ?commercial no ?deriv(?:s|atives)", "2 0|2 5|3 0|4 0", "cc commons attribution"),
    ("cc-by-nc-sa", "(?:cc|creative commons) (?:by|attribution) (?:nc sa|non ?commercial share ?alike)|attribution non ?commercial share ?alike", "1 0|2 0|2 5|3 0|4 0", "cc commons attribution"),
    ("cc-by-nd", "(?:cc|creative commons) (?:by|attribution) (?:nd|no ?deriv(?:s|atives))|attribution no ?deriv(?:s|atives)", "1 0|2 0|2 5|3 0|4 0", "cc commons attribution"),
    ("cc-by-sa", "(?:cc|creative commons) (?:by|attribution) (?:sa|share ?alike)|attribution share ?alike", "1 0|2 0|2 5|3 0|4 0", "cc commons attribution"),
    ("cc0", "cc0|cc zero|creative commons zero", "1 0", "cc0 zero"),
    ("cddl", "common development and distribution", "1 0|1 1", "development"),
    ("cecill", "cecill(?: b| c)?", "1 0|1 1|2 0|2 1", "cecill"),
    ("cpl", "common public", "1 0", "common"),
    ("ecl", "educational community", "1 0|2 0", "educational"),
    ("epl", "eclipse public", "1 0|2 0", "eclipse"),
    ("eupl", "european union public|eupl", "1 0|1 1|1 2", "european eupl"),
    ("gfdl", "(?:gnu )?free documentation", "1 1|1 2|1 3", "documentation"),
    ("gpl", "(?:gnu )?general public|gnu gpl|gpl", "1 0|2 0|3 0|1|2|3", "general gpl"),
    ("isc", "isc|internet systems consortium", "", "isc consortium"),
    ("lgpl", "(?:gnu )?(?:lesser|library) general public|gnu lgpl|lgpl", "2 0|2 1|3 0|2|3", "lesser library lgpl"),
    ("lppl", "latex project public", "1 0|1 1|1 2|1 3", "latex"),
    ("mit", "mit(?: style)?|expat", "", "mit expat"),
    ("mpl", "mozilla public", "1 0|1 1|2 0", "mozilla"),
    ("ms-pl", "microsoft public", "", "microsoft"),
    ("ms-rl", "microsoft reciprocal", "", "reciprocal"),
    ("odbl", "open database|odbl", "1 0", "database odbl"),
    ("odc-by", "open data commons attribution", "1 0", "commons"),
    ("ofl", "(?:sil )?open font", "1 0|1 1", "font"),
    ("osl", "open software", "1 0|1 1|2 0|2 1|3 0", "software"),
    ("pddl", "public domain dedication and", "1 0", "dedication"),
    ("php", "php", "3 0|3 01", "php"),
    ("postgresql", "postgresql", "", "postgresql"),
    ("psf", "python software foundation|python", "2 0", "python"),
    ("qpl", "q public", "1 0", "q"),
    ("sspl", "server side public", "1", "server"),
    ("unicode", "unicode(?: data files and software)?", "", "unicode"),
    ("unlicense", "unlicense", "", "unlicense"),
    ("upl", "universal permissive", "1 0", "universal"),
    ("wtfpl", "wtfpl|do what the fuck you want to public", "1|2", "wtfpl fuck"),
    ("x11", "x11|x consortium", "", "x11 consortium"),
    ("zlib", "zlib(?: libpng)?", "", "zlib"),
    ("zpl", "zope public", "1 0|1 1|2 0|2 1", "zope"),
]

#: Statements that stand for themselves: label, priority, pattern, and a word that each has.
STATEMENTS = [
    ("copyright", 2, r"copyright (?:c )?(?:by )?(?:1[89]|20)\d\d(?: (?:1[89]|20)\d\d)*", "copyright"),
    ("copyright", 1, r"(?:copyright|copr) (?:c|by|holders?|owners?|notice)", "copyright copr"),
    ("gpl", 5, r"either version \d of the license or at your option any later version", "license"),
    ("mit", 5, r"permission is hereby granted free of charge to any person obtaining a copy", "permission"),
    ("isc", 5, r"permission to use copy modify and or distribute this software for any purpose", "permission"),
    ("bsd", 5, r"redistribution and use in source and binary forms with or without modification", "redistribution"),
    ("apache", 5, r"you may not use this file except in compliance with the license", "license"),
    ("unlicense", 5, r"this is free and unencumbered software released into the public domain", "unencumbered"),
    ("zlib", 5, r"this software is provided as is without any express or implied warranty in no event will the authors", "warranty"),
    ("public-domain", 3, r"(?:released|dedicated|placed|is) (?:in|in to|into|to) the public domain", "domain"),
    ("proprietary", 4, r"(?:proprietary and confidential|confidential and proprietary)", "confidential"),
    ("proprietary", 4, r"unauthori[sz]ed (?:copying|reproduction|use|distribution)(?: \w+){0,6} prohibited", "prohibited"),
    ("proprietary", 3, r"(?:may not|must not) be (?:reproduced|copied|redistributed|republished)", "reproduced copied redistributed republished"),
    ("reserved", 3, r"(?:all|some|no) rights? reserved", "reserved"),
    ("reserved", 3, r"alle rechte vorbehalten", "vorbehalten"),
    ("reserved", 3, r"tous droits réservés", "réservés"),
    ("reserved", 3, r"todos los derechos reservados", "reservados"),
]

#: How sure a detection is, by its rule's priority.
CERTAINTY = {1: 0.3, 2: 0.5, 3: 0.8, 4: 0.9, 5: 1.0}


@dataclass(frozen=True)
class Rule:
    """A signature: matched only in texts that have a word of every group in ``keywords``."""

    label: str
    priority: int
    pattern: re.Pattern
    keywords: tuple[frozenset[bytes], ...]


def _rule(label: str, priority: int, pattern: str, *keywords: str) -> Rule:
    return Rule(label, priority, re.compile(f" (?:{pattern})(?= )".encode()),
                tuple(frozenset(k.encode().split()) for k in keywords if k))


@cache
def rules() -> tuple[Rule, ...]:
    """All rules, highest priority first."""
    licence, out = "licen[cs]e", [_rule(*s) for s in STATEMENTS]
    grant = r"(?:licen[cs]ed|released|distributed|available|published|provided)(?: \w+)?(?: under| subject to)(?: the)?(?: terms)?(?: of)?(?: the| an?)?"
    grants = "licensed licenced released distributed available published provided"
    for label, names, versions, named in LICENCES:
        identifier = label.replace("-", " ")
        out.append(_rule(label, 5, rf"spdx {licence} identifier {identifier}(?: \d+)*(?: only| or later)?", "spdx"))
        out.append(_rule(label, 4, rf"{grant} (?:{names})(?: public)?(?: {licence})?(?: international)?(?: version| v)?(?: \d+)*", grants, named))
        out.append(_rule(label, 3, rf"(?:{names}) {licence}", "license licence", named))
        out.append(_rule(label, 2, rf"{licence} (?:{identifier})", "license licence", identifier.split()[0]))
        for version in filter(None, versions.split("|")):
            out.append(_rule(f"{label}-{version.replace(' ', '.')}", 4, rf"(?:{names})(?: {licence})?(?: international)?(?: version| v)? v?{version}(?! \d)", named, version.split()[0] + " v" + version.split()[0]))
    return tuple(sorted(out, key=lambda r: -r.priority))


@dataclass(frozen=True)
class Detection:
    """A rule's match: byte range in the joined words, label and priority."""

    start: int
    end: int
    label: str
    priority: int


def standing(found: list[Detection]) -> list[Detection]:
    """Detections not contained in one of higher priority, or in a longer one of the same."""
    kept: list[Detection] = []
    reach: dict[int, int] = {}  # start -> furthest end among kept detections up to that start
    starts: list[int] = []
    for priority in sorted({d.priority for d in found}, reverse=True):
        level = sorted((d for d in found if d.priority == priority), key=lambda d: (d.start, -d.end))
        new, end = [], -1
        for d in level:
            at = bisect_right(starts, d.start)
            within = at and reach[starts[at - 1]] >= d.end
            tie = new and (new[-1].start, new[-1].end) == (d.start, d.end)
            if not within and (d.end > end or tie):
                new.append(d)
                end = max(end, d.end)
        kept += new
        reach, end = {}, -1
        for d in sorted(kept, key=lambda d: d.start):
            end = max(end, d.end)
            reach[d.start] = end
        starts = list(reach)
    return kept


def scan(text: str | None, phrases: dict[str, str] = PHRASES) -> tuple[int, list[int], set[str], list[Detection]]:
    """Number of words, first word of each phrase's places, their labels, and the detections."""
    words = folded(text).split()
    have = _keywords().intersection(words)
    if not have and phrases is PHRASES:
        return len(words), [], set(), []
    joined = b" " + b" ".join(words) + b" "
    places, labels = [], set()
    for phrase, label in phrases.items():
        wanted = f" {phrase} ".encode()
        at = joined.find(wanted)
        while at >= 0:
            places.append(at)
            labels.add(label)
            at = joined.find(wanted, at + 1)
    places.sort()
    numbers, seen, word = [], 0, 0
    for at in places:
        word += joined.count(b" ", seen, at)
        seen = at
        numbers.append(word)
    found = [
        Detection(m.start(), m.end(), rule.label, rule.priority)
        for rule in rules() if all(not have.isdisjoint(k) for k in rule.keywords)
        for m in rule.pattern.finditer(joined)
    ]
    return len(words), numbers, labels, standing(found)


@cache
def _keywords() -> frozenset[bytes]:
    phrase_words = {max(p.split(), key=len).encode() for p in PHRASES}
    return frozenset().union(*(k for r in rules() for k in r.keywords)) | phrase_words


def with_licences(docs: DataFrame, text: str = "text", into: str = "licences") -> DataFrame:
    """``docs`` with a struct column ``into`` that says what each whole text holds.

    Its fields: ``n_words``; ``n_base``, ``first_word`` and ``last_word``, the number of places
    of the fixed phrases and the smallest and largest word they start at (null if none);
    ``base_labels`` and ``labels``, sorted and comma-joined; ``score``, how sure the surest
    detection is (0 if none); ``spans``, the standing rule detections as (label, matched words).
    Null text counts as empty. Every row and column is kept.
    """
    schema = ("struct<n_words:long,n_base:long,first_word:long,last_word:long,base_labels:string,"
              "labels:string,score:double,spans:array<struct<label:string,words:string>>>")

    def row(t: str | None) -> Sequence:
        n, at, base, found = scan(t)
        spans = []
        if found:
            joined = b" " + b" ".join(folded(t).split()) + b" "
            spans = [{"label": d.label, "words": joined[d.start + 1 : d.end].decode("utf-8", "replace")} for d in found]
        labels = base | {d.label for d in found}
        sure = max([0.8 if at else 0.0, *(CERTAINTY[d.priority] for d in found)])
        return n, len(at), at[0] if at else None, at[-1] if at else None, ",".join(sorted(base)), ",".join(sorted(labels)), sure, spans

    @F.pandas_udf(schema)
    def found(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame([row(t) for t in texts], columns=["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"])
        return out.astype({"first_word": "Int64", "last_word": "Int64"})

    return docs.withColumn(into, found(F.col(f"`{text}`")))
