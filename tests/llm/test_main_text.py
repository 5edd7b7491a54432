"""Page trees, exact marginals, and extraction from pages laid out for the test."""

import itertools
import math
import random

import pytest

from logflow.llm import main_text as mt
from logflow.llm.page_tree import PageTree

PROSE = "This made up paragraph has some twenty words in it, so that it looks like the prose of an article on a site."
PAGE = (
    "<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t='</p>';</script></head><body>"
    "<nav><ul><li><a href='/'>Home</a><li><a href='/b'>More</a></ul></nav><!-- note --><div class='ad'>Buy this now.</div>"
    f"<article><h1>A  title &amp; more</h1><p><b>{PROSE}<br><p>\n {PROSE}\tCaf&eacute; &#233;</p></article><footer>&copy; us</footer></body></html>"
)


@pytest.fixture(scope="module")
def model():
    return mt.trained_model([PAGE])


def test_article_without_its_surroundings(model):
    assert mt.main_text(PAGE, model) == f"A title & more\n{PROSE}\n{PROSE} Café é"
    for empty in (None, "", "<html></html>", "<script>x", "</div></p>"):
        assert mt.main_text(empty, model) == ""


def test_head_and_body_tags_may_be_left_out(model):
    for start in ("<html><head><title>T</title><meta charset=utf-8><script>x</script>", "<title>T</title>", "<head>\n<link href=x>\n"):
        assert [n.text for n in PageTree(start + "<article><p>Text").nodes if n.text] == ["Text"]
        assert [n.text for n in PageTree(start + "Text").nodes if n.text] == ["Text"]
    assert mt.main_text(PAGE.replace("</head><body>", ""), model) == mt.main_text(PAGE, model)


def test_marginals_match_all_states(model):
    nodes = PageTree("<div class='post'><p>One two.<p>Three <a>four</a></div><nav>x</nav>").nodes
    weights = {}
    for states in itertools.product((0, 1), repeat=len(nodes)):
        score = sum(model.weights.get(s, 0.0) for n, on in zip(nodes, states) if on for s in n.signs)
        score += sum(model.agree[states[n.parent], states[i]] for i, n in enumerate(nodes) if i)
        weights[states] = math.exp(score)
    total = sum(weights.values())
    expected = [sum(w for states, w in weights.items() if states[i]) / total for i in range(len(nodes))]
    assert model.marginals(nodes)[0] == pytest.approx(expected)


def test_labels_of_unseen_layouts(model):
    rng, right, count = random.Random(99), 0, 0
    for _ in range(200):
        nodes, labels = mt.labelled_page(["A title", PROSE, PROSE, PROSE], ["Home", "Contact", "A short note."], rng)
        chances, _ = model.marginals(nodes)
        right += sum((c > 0.5) == bool(label) for c, label, n in zip(chances, labels, nodes) if n.text)
        count += sum(n.text is not None for n in nodes)
    assert right / count > 0.93


def test_pages_table(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, "t"), (2, None, None, None), (None, "v", "", "x"), (1, "u", PAGE, "t")], "page_id long, url string, html string, text string")
    found = mt.extracted_pages(pages).collect()
    assert sorted(len(r.text) for r in found)[:2] == [0, 0] and len({r.text for r in found}) == 2 and len(found) == 4
    assert mt.extracted_pages(pages.limit(0)).count() == 0


def test_unfinished_tags_take_no_time():
    for broken in ("<a " * 300_000, "<div " * 200_000, "&lt;" * 250_000):
        texts = [node.text for node in PageTree(f"<article><p>{PROSE}</p>{broken}").nodes if node.text]
        assert texts[0] == PROSE


def test_an_open_button_hides_nothing_else():
    page = f"<article><p>One</p><button>Press<p>{PROSE}</p></article><p>Two"
    assert PROSE in "".join(node.text or "" for node in PageTree(page).nodes)
    assert "Press" not in "".join(node.text or "" for node in PageTree(page.replace("Press", "Press</button>")).nodes)
