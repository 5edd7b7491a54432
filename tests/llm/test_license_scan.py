"""Licence rules on made-up notices, and base phrases against a word-by-word search."""

import random
import re

import pytest

from logflow.llm import license_scan as ls

NOTICES = {
    "Released under the GNU General Public License, version 2 or any later version.": {"gpl-2-or-later"},
    "GPL v3": {"gpl-3"},
    "the General Public License": {"gpl"},
    "LGPL v2.1 only": {"lgpl-2.1"},
    "Licensed under the Apache License, Version 2.0": {"apache-2.0"},
    "(c) CC BY-SA 4.0": {"cc-by-sa-4.0"},
    "Creative Commons Attribution-NonCommercial 4.0 International": {"cc-by-nc-4.0"},
    "MIT License. Copyright (c) 2020-2021 Somebody": {"mit", "copyright"},
    "Permission is hereby granted, free of charge, to any person obtaining a copy": {"mit"},
    "GPLv3": {"gpl-3"},
    "LGPLv2.1": {"lgpl-2.1"},
    "AGPLv3 or later": {"agpl-3-or-later"},
    "Apache-2.0": {"apache-2.0"},
    "Apache 2.0": {"apache-2.0"},
    "ApacheV2": {"apache-2.0"},
    "served by Apache 2.4.41 and Apache 2.0.52": set(),
    "SPDX-License-Identifier: MIT": {"mit"},
    "SPDX-License-Identifier: (BSD-3-Clause OR MIT-0 OR Apache-2.0)": {"bsd-3-clause", "mit-0", "apache-2.0"},
    "SPDX-License-Identifier: MIT\nBindings for Python and Ruby, by people of Harvard and MIT": {"mit"},
    "SPDX-License-Identifier: GPL-2.0-or-later": {"gpl-2-or-later"},
    "Artistic-2.0": {"artistic-2.0"},
    "This is free and unencumbered software released into the public domain.": {"unlicense"},
    "a permit, an artist, common sense and a general": set(),
}


@pytest.mark.parametrize("text", NOTICES)
def test_notices(text):
    assert {d.label for d in ls.detections(ls.words_of(text.encode())[1])} == NOTICES[text]


def test_there_are_hundreds_of_rules_in_order():
    assert len(ls.rules()) > 200
    assert [r.priority for r in ls.rules()] == sorted(r.priority for r in ls.rules())


def base(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for p, label in ls.BASE_PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.decode().split()]
    return len(words), len(places), min((i for i, _ in places), default=None), max((i for i, _ in places), default=None), ",".join(sorted({x for _, x in places}))


def test_base_phrases_match_a_word_search(spark):
    rng = random.Random(4)
    words = ["CC", "by", "cc-by", "General", "public", "LICENSE.", "all", "rights", "reserved", "é", "\n", "x\x00y"]
    texts = [None, "", " ", "cc by " * 30_000, "ccby", "cc  -  by"] + [" ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "mit license", None)], "doc_id long, text string, labels string")
    found = ls.scan_documents(docs).collect()
    assert len(found) == len(texts) + 1
    for r in found:
        if r.doc_id is not None:
            assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == base(texts[r.doc_id])
            assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1
    assert ls.scan_documents(docs.limit(0)).count() == 0


def test_long_text_of_phrases():
    """Five megabytes of one phrase, and the spans of many detections against all pairs."""
    n_words, line = ls.words_of(b"cc by " * 800_000)
    assert n_words == 1_600_000
    assert [at for at, _ in ls.base_places(line)] == list(range(0, 1_600_000, 2))
    found = ls.detections(line)
    assert len(found) == 800_000 and (found[-1].first_word, found[-1].last_word) == (1_599_998, 1_599_999)
    rng, spans, accepted = random.Random(3), ls.Spans(), []
    for _ in range(2_000):
        start = rng.randrange(300)
        end = start + rng.randrange(1, 30)
        fits = not any(a <= start and end <= b for a, b in accepted)
        assert spans.add(start, end) == fits
        accepted += [(start, end)] * fits
