"""Licence scans against a plain comparison with every template."""

from __future__ import annotations

import re

from ledgerline.llm.licences import TEMPLATES, scan_licences


def bigrams(text):
    words = [w for w in re.split(r"[^a-z0-9é]+", text.lower()) if w]
    return set(zip(words, words[1:]))


def plain(text):
    best = (0, None)
    passages = (text or "").split("\n") + [p.replace("\n", " ") for p in re.split(r"\n\s*\n", text or "")]
    words = [w for w in re.split(r"[^a-z0-9é]+", (text or "").lower()) if w]
    for name, template in TEMPLATES:
        length = len(re.findall(r"[a-z0-9]+", template.lower()))
        runs = [" ".join(words[i:i + length]) for i in range(len(words) - length + 1)]
        for passage in passages + runs:
            a, b = bigrams(passage), bigrams(template)
            if a and 2 * len(a & b) / (len(a) + len(b)) >= 0.8:
                best = min(best, (-2 * len(a & b) / (len(a) + len(b)), name), key=lambda x: (x[0], x[1] or ""))
    return best[1]


def test_same_as_plain_comparison(spark):
    grant = next(text for name, text in TEMPLATES if len(text) > 300)
    wrapped = re.sub(r"((?:\S+ ){9})", r"\1\n", grant)
    texts = ["Released under the MIT License.", "some prose\n  released UNDER the -- MIT license!\nmore prose", "Released under the Moon",
             f"intro\n\n{wrapped}\n\nthe end", grant[:200], "Licensed under CC BY-NC 4.0.\nReleased under the MIT License.",
             "licence " * 500, None, "", "\n\n", "Licensed under the Apache License, Version 2.0 now"]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts + texts[:2])], "doc_id long, text string, licence string")
    found = scan_licences(spark, frame)
    assert found.columns == ["doc_id", "licence", "licence_score", "licence_matches"]
    assert {r.doc_id: r.licence for r in found.collect()} == {i: plain(t) for i, t in enumerate(texts + texts[:2])}
    assert found.count() == len(texts) + 2


def test_notices_among_other_words(spark):
    grant = next(text for name, text in TEMPLATES if len(text) > 300)
    edited = grant.replace("free of charge", "gratis").replace("without limitation ", "")
    texts = ["Copyright 2020 X. Released under the MIT License. See LICENSE for details.",
             "Some prose. " * 40 + grant + " More prose." * 40, "Some prose. " * 40 + edited + " More prose." * 40,
             "One part is licensed under CC BY-SA 4.0. The other was released under the Moon.",
             "The software is released under a licence that permits copies of the Software to be sold."]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.licence, r.licence_matches) for r in scan_licences(spark, frame).collect()}
    assert {i: licence for i, (licence, _) in found.items()} == {i: plain(t) for i, t in enumerate(texts)}
    assert found == {0: ("MIT", 1), 1: ("MIT", 1), 2: ("MIT", 1), 3: ("CC-BY-SA-4.0", 1), 4: (None, 0)}


def test_empty_table(spark):
    assert scan_licences(spark, spark.createDataFrame([], "text string, doc_id long")).count() == 0
