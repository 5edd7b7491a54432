"""Find licence mentions with ordered signature rules.

Texts are reduced to lower-case words with one space between them. Each rule is
a regular expression over that form, with a keyword that must occur before the
expression is tried at all. Rules are ordered: an exact version beats the bare
name of a family, which beats general wording. A detection that lies inside one
already accepted is suppressed, so "gnu general public license version 2 or
later" is one licence and not three.

The three base phrases are counted apart from the rules; their labels always stay.

Defined results: a null text has no words and no labels; overlapping places of a
phrase all count; repeated rows are scanned one by one.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.sources.tables import read_table

# Phrases that always count, and their labels.
BASE_PHRASES = {
    b"cc by": "cc-by",
    b"general public license": "gpl",
    b"all rights reserved": "reserved",
}

# Licence families with numbered versions: label, name before "license", abbreviation if any, versions.
VERSIONED = [
    ("gpl", "(?:gnu )?general public", "gpl", "1 2 3"),
    ("lgpl", "(?:gnu )?(?:lesser|library) general public", "lgpl", "2 2.1 3"),
    ("agpl", "(?:gnu )?affero general public", "agpl", "1 3"),
    ("gfdl", "(?:gnu )?free documentation", "gfdl", "1.1 1.2 1.3"),
    ("apache", "apache(?: software)?", "", "1.0 1.1 2.0"),
    ("mpl", "mozilla public", "mpl", "1.0 1.1 2.0"),
    ("epl", "eclipse public", "epl", "1.0 2.0"),
    ("eupl", "european union public", "eupl", "1.0 1.1 1.2"),
    ("cddl", "common development and distribution", "cddl", "1.0 1.1"),
    ("cpl", "common public", "cpl", "1.0"),
    ("osl", "open software", "osl", "1.0 1.1 2.0 2.1 3.0"),
    ("afl", "academic free", "afl", "1.1 1.2 2.0 2.1 3.0"),
    ("artistic", "artistic", "", "1.0 2.0"),
    ("ofl", "(?:sil )?open font", "ofl", "1.0 1.1"),
    ("bsl", "boost software", "bsl", "1.0"),
    ("odbl", "open database", "odbl", "1.0"),
]
# Creative Commons terms: the label's ending, and the words after "attribution".
CREATIVE_COMMONS = {
    "": "",
    "-sa": r" share ?alike",
    "-nd": r" no ?deriv(?:ative)?s?(?: works)?",
    "-nc": r" non ?commercial",
    "-nc-sa": r" non ?commercial share ?alike",
    "-nc-nd": r" non ?commercial no ?deriv(?:ative)?s?(?: works)?",
}
CREATIVE_COMMONS_VERSIONS = "1.0 2.0 2.5 3.0 4.0"
# Licences known by one wording: label, keyword, expression.
SINGLE = [
    ("mit", "mit", r"mit licen[cs]ed?|licen[cs]ed under (?:the )?(?:terms of the )?mit"),
    ("mit", "permission is hereby", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "isc", r"isc licen[cs]e"),
    ("isc", "permission to use", r"permission to use copy modify and or distribute this software"),
    ("bsd-2-clause", "bsd", r"(?:simplified|freebsd|2 clause) bsd(?: licen[cs]e)?|bsd 2 clause(?: licen[cs]e)?"),
    ("bsd-3-clause", "bsd", r"(?:modified|revised|new|3 clause) bsd(?: licen[cs]e)?|bsd 3 clause(?: licen[cs]e)?"),
    ("bsd", "bsd", r"bsd(?: style)? licen[cs]e"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[cs]e"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("cc0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("public-domain", "public domain", r"(?:in|into|to) the public domain|public domain dedication"),
    ("copyright", "copyright", r"copyright (?:c )?(?:19|20)[0-9]{2}(?: (?:19|20)[0-9]{2})*"),
    ("proprietary", "proprietary", r"proprietary and confidential|proprietary licen[cs]e"),
    ("apache", "apache2", r"apache2"),
    ("apache", "except in compliance", r"you may not use this file except in compliance with the licen[cs]e"),
    ("mit", "mit", r"(?:released|distributed|available|published) under (?:the )?(?:terms of the )?mit|mit x11(?: licen[cs]e)?"),
    ("mit", "expat", r"expat licen[cs]e"),
    ("x11", "x11", r"x11 licen[cs]e"),
    ("bsd", "neither the name", r"neither the names? of .{1,200}? may be used to endorse or promote products"),
    ("bsd", "bsd", r"(?:licen[cs]ed|released|distributed) under (?:the )?(?:terms of the )?bsd"),
    ("gpl", "this program is free", r"this program is free software you can redistribute it and or modify it"),
    ("lgpl", "this library is free", r"this library is free software you can redistribute it and or modify it"),
    ("lgpl", "lesser gpl", r"(?:gnu )?lesser gpl"),
    ("agpl", "affero gpl", r"(?:gnu )?affero gpl"),
    ("zlib", "altered source", r"altered source versions must be plainly marked as such"),
    ("unlicense", "unencumbered", r"free and unencumbered software released into the public domain"),
    ("wtfpl", "what the fuck", r"do what the fuck you want to public licen[cs]e"),
    ("cc0", "no rights reserved", r"no rights reserved"),
    ("ms-pl", "microsoft public", r"microsoft public licen[cs]e"),
    ("ms-rl", "microsoft reciprocal", r"microsoft reciprocal licen[cs]e"),
    ("python", "python", r"python software foundation licen[cs]e|psf licen[cs]e"),
    ("postgresql", "postgresql", r"postgresql licen[cs]e"),
    ("php", "php", r"php licen[cs]e"),
    ("openssl", "openssl", r"openssl licen[cs]e"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa(?: open source)? licen[cs]e"),
    ("beerware", "beer", r"beer ?ware(?: licen[cs]e)?"),
    ("sspl", "server side public", r"server side public licen[cs]e"),
    ("busl", "business source", r"business source licen[cs]e"),
    ("ogl", "open government", r"open government licen[cs]e"),
    ("json", "good not evil", r"the software shall be used for good not evil"),
]
# Names that mean a licence only with its version: "Apache 2.4" is a server.
EXACT_NAMES = [
    ("apache-2.0", "apache", r"(?:apache(?: v?| ?v| version )2(?: 0)?|apache2 0)(?! [0-9]{1,2} )"),
    ("apache-1.1", "apache", r"apache(?: v?| ?v| version )1 1(?! [0-9]{1,2} )"),
    ("apache-1.0", "apache", r"apache(?: v?| ?v| version )1 0(?! [0-9]{1,2} )"),
    ("artistic-2.0", "artistic", r"artistic 2 0"),
    ("artistic-1.0", "artistic", r"artistic 1 0"),
]
# SPDX identifiers that say too little without "SPDX-License-Identifier:" or another identifier before them.
SPDX = (
    "MIT MIT-0 ISC 0BSD BSD-2-Clause BSD-3-Clause BSD-4-Clause Zlib libpng-2.0 X11 NCSA PostgreSQL Python-2.0 PSF-2.0 PHP-3.01 "
    "Ruby Vim curl OpenSSL Beerware MS-PL MS-RL UPL-1.0 BlueOak-1.0.0 MulanPSL-2.0 SSPL-1.0 BUSL-1.1 Unicode-3.0 W3C JSON"
).split()

EXACT, FAMILY, WORDING = 0, 1, 2
CERTAINTY = {EXACT: 1.0, FAMILY: 0.8, WORDING: 0.6}
BASE_CERTAINTY = 0.5


class Rule(NamedTuple):
    priority: int
    label: str
    keyword: bytes
    pattern: re.Pattern[bytes]


class Detection(NamedTuple):
    label: str
    first_word: int
    last_word: int
    certainty: float


def _rule(priority: int, label: str, keyword: str, expression: str) -> Rule:
    return Rule(priority, label, keyword.encode(), re.compile(rf"(?<= )(?:{expression})(?= )".encode()))


def _version(number: str) -> str:
    """"2.0" as it stands after a name: 2 0, v2 0, version 2, or joined to the name as in gplv2."""
    major, _, minor = number.partition(".")
    tail = f" {minor}" if minor not in ("", "0") else "(?: 0)?"
    return rf"(?: version| v| ver)? ?v?{major}{tail}"


@lru_cache(maxsize=1)
def rules() -> list[Rule]:
    """All rules, in the order in which their detections are accepted."""
    found = [_rule(WORDING if label == "copyright" else FAMILY, label, key, expression) for label, key, expression in SINGLE]
    found += [_rule(EXACT, *name) for name in EXACT_NAMES]
    for name in SPDX:
        words = re.sub("[-.]", " ", name.lower())
        found.append(_rule(EXACT, name.lower(), "spdx", f"(?:identifier|(?:[0-9]+|clause|only|later|mit|isc|zlib) (?:or|and)) {words}"))
    for label, spelt, short, versions in VERSIONED:
        for keyword, name in [("licen", f"{spelt} licen[cs]e"), (short, short)][: 1 + bool(short)]:
            found.append(_rule(FAMILY, label, keyword, name))
            for number in versions.split():
                exact = name + _version(number)
                found.append(_rule(EXACT, f"{label}-{number}", keyword, f"{exact}(?: only)?"))
                found.append(_rule(EXACT, f"{label}-{number}-or-later", keyword, f"{exact} (?:or (?:at your option )?(?:any )?later|plus)(?: version)?"))
    for ending, words in CREATIVE_COMMONS.items():
        short = "cc by" + ending.replace("-", " ")
        spelt = f"creative commons attribution{words}"
        for keyword, name in (("cc by", short), ("creative commons", spelt)):
            found.append(_rule(FAMILY, f"cc-by{ending}", keyword, name))
            for number in CREATIVE_COMMONS_VERSIONS.split():
                found.append(_rule(EXACT, f"cc-by{ending}-{number}", keyword, f"{name}(?: international| unported| generic)?{_version(number)}"))
    return sorted(found, key=lambda rule: rule.priority)


# A-Z become a-z, everything in ASCII that is no letter or digit becomes a space.
_WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20 for b in range(256)
)


def words_of(text: bytes | None) -> tuple[int, bytes]:
    """Number of words, and the words with one space before, between and after them."""
    words = (text or b"").translate(_WORD_BYTES).split()
    return len(words), b" ".join([b"", *words, b""])


def word_numbers(line: bytes, places: list[int]) -> list[int]:
    """How many words end before each place of the line."""
    spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 0x20) if places else []
    return np.searchsorted(spaces, places).tolist()


def base_places(line: bytes) -> list[tuple[int, str]]:
    """First word and label of every place of a base phrase."""
    found = []
    for phrase, label in BASE_PHRASES.items():
        places, at = [], line.find(b" " + phrase + b" ")
        while at >= 0:
            places.append(at)
            at = line.find(b" " + phrase + b" ", at + 1)
        found += [(number, label) for number in word_numbers(line, places)]
    return found


class Spans:
    """Accepted spans, without those that lie inside others: sorted by start, they are sorted by end too."""

    def __init__(self) -> None:
        self.starts: list[int] = []
        self.ends: list[int] = []

    def add(self, start: int, end: int) -> bool:
        """Whether the span lies in none of those before it, and so was added."""
        at = bisect_right(self.starts, start)
        if at and self.ends[at - 1] >= end:
            return False
        first, last = bisect_left(self.starts, start), bisect_right(self.ends, end)
        self.starts[first:last], self.ends[first:last] = [start], [end]
        return True


def detections(line: bytes) -> list[Detection]:
    """Accepted detections. Within a priority, longer ones are accepted first."""
    present = {keyword: keyword in line for keyword in {rule.keyword for rule in rules()}}
    found = [
        (rule.priority, m.start() - m.end(), m.start(), m.end(), rule.label)
        for rule in rules()
        if present[rule.keyword]
        for m in rule.pattern.finditer(line)
    ]
    spans = Spans()
    accepted = [row for row in sorted(found) if spans.add(row[2], row[3])]
    first = word_numbers(line, [start for _, _, start, _, _ in accepted])
    last = word_numbers(line, [end for _, _, _, end, _ in accepted])
    return [Detection(row[4], a - 1, b - 1, CERTAINTY[row[0]]) for row, a, b in zip(accepted, first, last)]


SCAN = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
    "found array<struct<label:string,first_word:long,last_word:long,certainty:double>>"
)


def _scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            n_words, line = words_of(text)
            base, found = base_places(line), detections(line)
            starts, base_labels = [at for at, _ in base], {label for _, label in base}
            labels = base_labels | {d.label for d in found}
            score = max([BASE_CERTAINTY * bool(base), *[d.certainty for d in found]])
            span = (min(starts), max(starts)) if starts else (None, None)
            texts = (",".join(sorted(base_labels)), ",".join(sorted(labels)))
            rows.append((doc_id, n_words, len(base), *span, *texts, score, [d._asdict() for d in found]))
        columns = [c.split()[0] for c in SCAN.split(", ")]
        yield pd.DataFrame(rows, columns=columns).astype({"first_word": "Int64", "last_word": "Int64"})


def scan_documents(docs: DataFrame) -> DataFrame:
    """Licence labels of every document and where they were found."""
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInPandas(_scanned, SCAN)


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licence labels, base phrases and certainty for every document."""
    return scan_documents(read_table(spark, base, "documents")).drop("found")
