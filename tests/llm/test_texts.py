"""Languages, licence statements and main texts of pages."""

from __future__ import annotations

import os
import random
import re
import time

import numpy as np
from llm.samples import documents, empty_documents, odd_documents, odd_texts, words
from pyspark.sql import functions as F

from matchledger.llm import language_id, license_scan, queries

FOLDED = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_held_out_documents_get_their_language(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = queries.document_languages(spark, base).join(spark.read.parquet(f"{base}/documents.parquet"), "doc_id")
    right = found.where("held_out and lang is not null and lang_pred != 'und'").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.95


def test_texts_without_letters_or_training_have_no_language(spark):
    docs = odd_documents(spark)
    labelled = docs.withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "a").otherwise("b"))
    rows = docs.select("text", language_id.predicted(docs, language_id.fit(labelled)).alias("p")).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert (r["p"]["lang"] == "und") == (not re.search(r"[^\W\d_]", r["text"] or ""))
        assert 0 <= r["p"]["score"] <= 1
    untrained = language_id.fit(empty_documents(spark).withColumn("lang", F.lit("a")))
    assert {r[0] for r in docs.select(language_id.predicted(docs, untrained)["lang"]).collect()} == {"und"}


def test_phrases_of_longest_matches():
    automaton = language_id.SuffixAutomaton(["banana", "bandit"])
    assert [automaton.phrases(w) for w in ("banana", "anan", "dita", "xa", "xx", "nanband")] == [1, 1, 2, 2, 2, 2]


def test_every_place_of_the_fixed_phrases_is_counted(spark):
    texts = odd_texts() + ["CC-BY cc by, cc by-sa", "The GNU General Public License; all rights reserved. All rights\nreserved",
                           "general public  license", "accc by all rights", "Licensed under the Apache License, Version 2.0", "cc by cc by"]
    docs = documents(spark, texts)
    rows = license_scan.with_licences(docs).collect()
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    for r in rows:
        w, places, labels = FOLDED.findall(re.sub("[A-Z]", lambda m: m[0].lower(), texts[r["doc_id"]] or "")), [], set()
        for phrase, label in phrases.items():
            p = phrase.split()
            at = [i for i in range(len(w)) if w[i : i + len(p)] == p]
            places += at
            labels |= {label} if at else set()
        got = r["licences"]
        want = (len(w), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels)))
        assert (got["n_words"], got["n_base"], got["first_word"], got["last_word"], got["base_labels"]) == want
        assert labels <= set(got["labels"].split(",")) and 0 <= got["score"] <= 1
    by = {r["doc_id"]: r["licences"]["labels"] for r in rows}
    assert by[len(odd_texts()) + 4] == "apache"
    assert license_scan.with_licences(empty_documents(spark)).count() == 0


def spellings(pattern: str) -> set[str]:
    """Every text that a pattern of groups, alternatives and optional parts matches."""

    def alternatives(i: int) -> tuple[set[str], int]:
        found, now = set(), {""}
        while i < len(pattern) and pattern[i] != ")":
            if pattern[i] == "|":
                found, now, i = found | now, {""}, i + 1
                continue
            part, i = alternatives(i + 3) if pattern.startswith("(?:", i) else ({pattern[i]}, i)
            i += 1
            if pattern[i : i + 1] == "?":
                part, i = part | {""}, i + 1
            now = {a + b for a in now for b in part}
        return found | now, i

    return alternatives(0)[0]


def found_labels(text: str) -> set[str]:
    return {d.label for d in license_scan.scan(text)[3]}


def test_every_licence_rule_finds_every_spelling():
    missed = []
    for label, names, versions, _ in license_scan.LICENCES:
        wanted = [(f"SPDX-License-Identifier: {label}", label), (f"License: {label}", label)]
        for name in spellings(names):
            wanted += [(f"Licensed under {name}", label), (f"the {name} licence", label)]
            wanted += [(f"{name} {v}", f"{label}-{v.replace(' ', '.')}") for v in versions.split("|") if v]
        missed += [(text, want) for text, want in wanted if want not in found_labels(text)]
    assert not missed


def test_every_statement_rule_finds_an_example():
    examples = [
        "Copyright (c) 2019 2020", "copyright holders", "either version 2 of the License, or (at your option) any later version",
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
        "Permission to use, copy, modify, and/or distribute this software for any purpose",
        "Redistribution and use in source and binary forms, with or without modification",
        "you may not use this file except in compliance with the License",
        "This is free and unencumbered software released into the public domain",
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors",
        "placed in the public domain", "proprietary and confidential", "unauthorised copying of this file is prohibited",
        "must not be republished", "Some rights reserved", "Alle Rechte vorbehalten", "Tous droits réservés", "Todos los derechos reservados",
    ]
    for (label, *_), text in zip(license_scan.STATEMENTS, examples, strict=True):
        assert label in found_labels(text), text


def test_licences_without_derivatives_are_named():
    assert found_labels("Licensed under CC BY-ND 4.0") >= {"cc-by-nd"}
    assert found_labels("Licensed under CC BY-NC-ND 4.0") >= {"cc-by-nc-nd"}
    assert "cc-by-nc-nd-4.0" in found_labels("Attribution-NonCommercial-NoDerivatives 4.0 International")


def test_a_contained_detection_of_lower_priority_is_suppressed():
    d = license_scan.Detection
    found = [d(0, 10, "a", 3), d(2, 8, "b", 2), d(8, 12, "c", 2), d(0, 10, "d", 3), d(3, 5, "e", 3)]
    assert {x.label for x in license_scan.standing(found)} == {"a", "c", "d"}


PAGE = """<!DOCTYPE html><html><head><title>t</title><style>p{}</style><script>var a="</p><p>no";</script></head><body>
<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad">Buy &amp; save</div>
<article><h1>Head&eacute;</h1><p>One <b>two</b>
 three.<p>a &lt;b&gt; c<br>d</p><div id="comments"><p>first!</p></div></article><footer>&copy; me</footer></body></html>"""


def test_number_characters_are_no_letters(spark):
    docs = documents(spark, ["the cat and the dog", "the dog", "²", "½ ①", "Ⅷ", "12 _"]).withColumn("lang", F.lit("en"))
    model = language_id.fit(docs)
    got = {r["doc_id"]: r["lang"] for r in docs.select("doc_id", language_id.predicted(docs, model)["lang"].alias("lang")).collect()}
    assert got == {0: "en", 1: "en"} | dict.fromkeys(range(2, 6), "und")
