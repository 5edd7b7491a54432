"""Take the main text out of web pages with a tree-structured graphical model.

Every block element and every block of text is a variable: part of the article
or not. Tags, names of classes, links and lengths speak for or against each one,
and a potential between parent and child lets them agree. Messages passed up and
down the tree (sum-product) give the exact marginal of every block, and the text
blocks that are more likely content than not form the text.

The weights are trained by gradient ascent on labelled pages. These are laid out
from the articles and the surroundings of a bounded sample of stored pages, with
the element and class names that sites commonly use, so every block's label is
known and sites without an ``article`` element are covered.

Defined results: a null, empty or textless page gives an empty text; character
references are decoded; a line break inside a block counts as white space;
repeated rows are extracted one by one.
"""

from __future__ import annotations

import math
import random
from collections import defaultdict
from collections.abc import Iterator
from html import escape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.llm.page_tree import Node, PageTree
from logflow.sources.tables import read_table

# Pages whose texts fill the labelled layouts.
TRAINING_PAGES = 300
EPOCHS, STEP, SHRINK = 8, 0.3, 1e-4

ARTICLE_ELEMENTS = ["article", "main", "div", "section"]
ARTICLE_NAMES = ["article", "content", "post", "entry", "story", "main", "text", "body"]
OTHER_ELEMENTS = {
    "nav": ["nav", "menu", "navigation", "breadcrumb"],
    "header": ["header", "top", "masthead", "banner"],
    "footer": ["footer", "bottom", "copyright", "legal"],
    "aside": ["sidebar", "related", "widget", "ad", "ads", "advert", "promo", "sponsored", "share", "social"],
    "form": ["form", "login", "search", "newsletter", "subscribe", "signup"],
    "section": ["comments", "comment", "replies", "discussion", "respond"],
    "div": ["ad", "advertisement", "cookie", "notice", "consent", "popup", "banner", "alert"],
}


class TreeModel:
    """Weights of the signs, and the potentials between a parent and a child."""

    def __init__(self) -> None:
        self.weights: dict[str, float] = defaultdict(float)
        self.agree = {(parent, child): 1.0 if parent == child else 0.0 for parent in (0, 1) for child in (0, 1)}

    def marginals(self, nodes: list[Node]) -> tuple[list[float], list[dict[tuple[int, int], float]]]:
        """Chance of being content for each node, and of each pair of states for a node and its parent."""
        n, weigh = len(nodes), self.weights.get
        scores = [sum(weigh(sign, 0.0) for sign in node.signs) for node in nodes]
        table = {states: math.exp(value) for states, value in self.agree.items()}
        own = [(1.0, math.exp(max(-30.0, min(30.0, score)))) for score in scores]
        up, sent = list(own), [(1.0, 1.0)] * n
        for i in range(n - 1, 0, -1):  # children come after their parents
            no, yes = up[i]
            a, b = table[0, 0] * no + table[0, 1] * yes, table[1, 0] * no + table[1, 1] * yes
            sent[i] = (a / (a + b), b / (a + b))
            p = nodes[i].parent
            x, y = up[p][0] * sent[i][0], up[p][1] * sent[i][1]
            up[p] = (x / (x + y), y / (x + y))
        chances, pairs = [up[0][1] / sum(up[0])] * n, [{}] * n
        for i in range(1, n):
            p = nodes[i].parent
            outside = ((1 - chances[p]) / max(sent[i][0], 1e-300), chances[p] / max(sent[i][1], 1e-300))
            joint = {(s, t): outside[s] * table[s, t] * up[i][t] for s in (0, 1) for t in (0, 1)}
            total = sum(joint.values())
            pairs[i] = {states: value / total for states, value in joint.items()}
            chances[i] = pairs[i][0, 1] + pairs[i][1, 1]
        return chances, pairs

    def learn(self, nodes: list[Node], labels: list[int]) -> None:
        """One step towards the labels of one page."""
        chances, pairs = self.marginals(nodes)
        for i, node in enumerate(nodes):
            for sign in node.signs:
                self.weights[sign] += STEP * (labels[i] - chances[i]) - SHRINK * self.weights[sign]
            if i:
                for states, chance in pairs[i].items():
                    seen = states == (labels[node.parent], labels[i])
                    self.agree[states] += STEP / 10 * (seen - chance)


def labelled_page(article: list[str], other: list[str], rng: random.Random) -> tuple[list[Node], list[int]]:
    """A page laid out around an article, and whether each of its nodes belongs to it."""

    def surroundings() -> str:
        element = rng.choice(list(OTHER_ELEMENTS))
        name = rng.choice(OTHER_ELEMENTS[element])
        texts = [escape(t) for t in rng.choices(other, k=rng.randint(1, 5))]
        if element == "nav":
            inside = "<ul>" + "".join(f"<li><a href='/'>{t[:20]}</a></li>" for t in texts) + "</ul>"
        else:
            inside = rng.choice([" ".join(texts), "".join(f"<p>{t}</p>" for t in texts)])
        tag = element if rng.random() < 0.6 else "div"
        named = f" class='{name}'" if tag == "div" or rng.random() < 0.5 else ""
        return f"<{tag}{named}>{inside}</{tag}>"

    def paragraph(text: str) -> str:
        if rng.random() < 0.1:
            text = " ".join(text.split()[: rng.randint(1, 6)])
        start, end = rng.choices([("<p>", "</p>"), ("<h2>", "</h2>"), ("<ul><li>", "</li></ul>"), ("<blockquote>", "</blockquote>")], [12, 2, 1, 1])[0]
        return start + text + end

    tag = rng.choice(ARTICLE_ELEMENTS)
    names = " ".join(rng.sample(ARTICLE_NAMES, rng.randint(1, 2)))
    named = f" class='{names}'" if tag in ("div", "section") or rng.random() < 0.3 else ""
    title, *texts = [escape(t) for t in article]
    inside = [f"<h1>{title}</h1>", *[paragraph(t) for t in texts]]
    if rng.random() < 0.3:
        inside.insert(rng.randint(1, len(inside)), surroundings())
    before, after = ["".join(surroundings() for _ in range(rng.randint(0, 3))) for _ in range(2)]
    body = f"{before}<{tag}{named}>{''.join(inside)}</{tag}>{after}"
    nodes = PageTree(f"<html><body>{body}</body></html>").nodes

    # The article's element is the one at its place; inside, only surroundings do not belong to it.
    start = len(PageTree(f"<html><body>{before}</body></html>").nodes)
    end = len(PageTree(f"<html><body>{before}<{tag}>{''.join(inside)}</{tag}></body></html>").nodes)
    labels = [int(start <= i < end) for i in range(len(nodes))]
    for i in range(start + 1, end):
        node, parent = nodes[i], nodes[i].parent
        outside = parent == start and node.text is None and node.signs[0].removeprefix("tag:") in OTHER_ELEMENTS
        labels[i] = int(labels[parent] and not outside)
    return nodes, labels


def trained_model(pages: list[str], seed: int = 7) -> TreeModel:
    """A model trained on layouts filled with the texts of these pages."""
    rng, articles, other = random.Random(seed), [], ["Home", "About us", "All rights reserved."]
    for html in pages:
        nodes = PageTree(html).nodes
        inside = [False] * len(nodes)
        for i, node in enumerate(nodes):
            inside[i] = node.parent >= 0 and (inside[node.parent] or node.signs[0] in ("tag:article", "tag:main"))
        found = [n.text for n, within in zip(nodes, inside) if within and n.text]
        other += [n.text for n, within in zip(nodes, inside) if not within and n.text]
        if found:
            articles.append(found)
    articles = articles or [["A title", "A first paragraph with a few words.", "And another one."]]
    model, examples = TreeModel(), [labelled_page(a, other, rng) for a in articles for _ in range(max(1, TRAINING_PAGES // len(articles)))]
    for _ in range(EPOCHS):
        rng.shuffle(examples)
        for nodes, labels in examples:
            model.learn(nodes, labels)
    return model


def main_text(html: str | None, model: TreeModel) -> str:
    nodes = PageTree(html or "").nodes
    chances, _ = model.marginals(nodes)
    return "\n".join(node.text for node, chance in zip(nodes, chances) if node.text and chance > 0.5)


def extracted_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every page; the model is trained on a sample of the same pages."""
    sample = pages.where("html is not null").select("html").limit(TRAINING_PAGES).collect()
    model = trained_model([r.html for r in sample])

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["page_id", "url"]].assign(text=[main_text(html, model) for html in batch["html"]])

    return pages.select("page_id", "url", "html").mapInPandas(extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every stored page."""
    texts = extracted_pages(read_table(spark, base, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
