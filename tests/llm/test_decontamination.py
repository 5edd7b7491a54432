"""Contamination against a brute-force search for every window."""

import re

from logflow.llm import decontamination

DOCS = "doc_id long, text string, lang string, key string, n int"
ITEMS = "item_id long, text string, key string"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items):
    w, hit, found = words(text), set(), set()
    for item, item_text in items:
        v = words(item_text)
        for i in range(max(1, len(v) - 12) if v else 0):
            window = v[i : i + 13]
            for s in range(len(w) - len(window) + 1):
                if w[s : s + len(window)] == window:
                    hit |= set(range(s, s + len(window)))
                    found.add(str(item) if item is not None else "")
    return len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w)


LONG = " ".join(f"q{i}" for i in range(30))
ITEM_ROWS = [
    (1, LONG),
    (2, "The quick, brown"),
    (10, "Éa"),
    (11, None),
    (12, " .,- "),
    (13, "so so so so so so so so so so so so so so so"),
    (14, LONG),
    (None, "one item without any id that still has a text of more than thirteen words here"),
]
DOC_ROWS = [
    (1, "before " + LONG.upper() + " after"),
    (2, "x " * 500 + " ".join(LONG.split()[3:16]) + " y" * 500),
    (3, " ".join(LONG.split()[3:15])),
    (4, "the QUICK-brown fox, éa Éa ÉA"),
    (5, None),
    (6, ""),
    (7, "so " * 40),
    (8, "so " * 12),
    (9, "One item without any id that still has a text of more than thirteen words here."),
    (None, LONG),
    (None, "clean"),
    (20, " ".join(reversed(LONG.split()))),
    (21, ("z " * 9 + LONG + " ") * 300),
]


def test_matches_brute_force(spark):
    docs = spark.createDataFrame([(i, t, "en", "k", 1) for i, t in DOC_ROWS + DOC_ROWS[:2]], DOCS)
    items = spark.createDataFrame([(i, t, "k") for i, t in ITEM_ROWS], ITEMS)
    found = decontamination.contamination(docs, items).collect()
    expected = [(i, *brute_force(t, ITEM_ROWS)) for i, t in DOC_ROWS]
    assert sorted(map(str, ((r.key.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated) for r in found))) == sorted(map(str, expected))

    kept = decontamination.drop_contaminated_documents(docs, items)
    assert kept.columns == docs.columns
    clean = [(i, t) for i, t in DOC_ROWS + DOC_ROWS[:2] if not brute_force(t, ITEM_ROWS)[3]]
    assert sorted(map(str, ((r.doc_id, r.text) for r in kept.collect()))) == sorted(map(str, clean))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text", "en", "k", 1)], DOCS)
    no_docs, no_items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    assert [r.contaminated for r in decontamination.contamination(docs, no_items).collect()] == [False]
    assert decontamination.contamination(no_docs, no_items).count() == 0
