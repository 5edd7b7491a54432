"""HTML pages as small trees of block elements and the text blocks in them."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

# Elements that end the line of text before them.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th "
    "thead tr ul".split()
)
# Elements whose text is never shown as prose.
HIDDEN_TAGS = frozenset("head script style noscript template textarea select button svg iframe object title".split())
# Elements that can stand in a head; any other, or text, ends a head that was not closed.
HEAD_TAGS = frozenset("title meta link base style script noscript template".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An element of the first kind ends an open one of the second kind.
ENDS_OPEN = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


@dataclass(slots=True)
class Node:
    """A block element, or with ``text`` a block of text; ``parent`` is the index of the element around it."""

    parent: int
    signs: list[str]
    text: str | None = None


class PageTree(HTMLParser):
    """Parses a page into ``nodes``; every parent comes before its children."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node(-1, ["tag:page"])]
        self.open: list[tuple[str, int]] = [("page", 0)]
        self.hidden: list[str] = []
        self.pieces: list[str] = []
        self.link_depth = self.linked = 0
        ended = {tag.lower() for tag in re.findall(r"</([a-zA-Z]+)", html)}
        self.hiding = (HIDDEN_TAGS & ended) | {"head"}  # one that nothing ends would hide all the rest
        # After the last ">" no tag is complete: what follows the first one begun there is not shown.
        whole = html.rfind(">") + 1
        self.feed(html[:whole] + re.split(r"<(?=[a-zA-Z/!?])", html[whole:], maxsplit=1)[0])
        self.close()
        self.end_text()

    def end_text(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                share = self.linked / len(text)
                signs = [
                    "text",
                    "links:" + ("none" if not share else "some" if share < 0.6 else "most"),
                    f"words:{min(text.count(' ') + 1, 255).bit_length()}",
                    "ends:" + ("stop" if text[-1] in ".!?" else "open"),
                ]
                self.nodes.append(Node(self.open[-1][1], signs, text))
            self.pieces, self.linked = [], 0

    def end_element(self, tags: set[str]) -> None:
        """Close the innermost open element with one of these tags, and what is open inside it."""
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] in tags:
                del self.open[depth:]
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden == ["head"] and tag not in HEAD_TAGS:
            self.hidden.clear()
        if self.hidden or tag in self.hiding:
            if tag not in VOID_TAGS and (tag in self.hiding or tag == self.hidden[0]):
                self.hidden.append(tag)
            if tag == "body":  # a head that was never closed
                self.hidden.clear()
            else:
                return
        if tag == "br":
            self.pieces.append(" ")
        elif tag == "a":
            self.link_depth += 1
        elif tag in BLOCK_TAGS:
            self.end_text()
            if self.open[-1][0] == "p":
                self.open.pop()
            if tag in ENDS_OPEN:
                if self.open[-1][0] in ENDS_OPEN[tag]:
                    self.open.pop()
            if tag not in VOID_TAGS:
                names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
                words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower())
                self.nodes.append(Node(self.open[-1][1], [f"tag:{tag}", *[f"name:{w}" for w in dict.fromkeys(words)]]))
                self.open.append((tag, len(self.nodes) - 1))

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            if tag in self.hidden:
                del self.hidden[self.hidden.index(tag) :]
        elif tag == "a":
            self.link_depth = max(0, self.link_depth - 1)
        elif tag in BLOCK_TAGS:
            self.end_text()
            self.end_element({tag})

    def handle_data(self, data: str) -> None:
        if self.hidden == ["head"] and data.strip():
            self.hidden.clear()
        if not self.hidden:
            self.pieces.append(data)
            if self.link_depth:
                self.linked += len(data.strip())
