"""Main text of web pages by minimum-cut labelling.

A page becomes a sequence of text blocks.  A linear classifier weighs what is
known about each block by itself: the elements that enclose it, the names of
their classes, its length and its share of link text.  Boilerplate stays
boilerplate however many content elements are around or inside it.  The result becomes the
capacity of the block's edge to one of two terminals, content or boilerplate.
Edges between neighbouring blocks and between blocks of one parent element make
it costly to label blocks apart that stand together.  The minimum cut, found by
maximum flow, is the cheapest labelling of the whole page, and the blocks on the
content side are its main text.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwise.llm.batches import arrow_type

#: Elements whose text is never shown as text.
UNSEEN = {"head", "script", "style", "noscript", "template", "svg", "iframe", "object", "canvas", "math"}
#: Elements inside a line of text; every other element begins a new block.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark "
    "q ruby rt rp s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that an opening element of the same name, or of a name listed, closes.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
SCOPES = {"ul", "ol", "dl", "table", "article", "section", "div", "body"}

#: Weight of evidence for content (positive) or boilerplate (negative) of enclosing elements.
ELEMENT_WEIGHTS = {
    "article": 4.0, "main": 3.0, "blockquote": 1.0, "p": 1.0, "pre": 1.0, "h1": 0.5,
    "nav": -9.0, "aside": -9.0, "footer": -9.0, "form": -9.0, "menu": -9.0, "dialog": -9.0,
    "button": -9.0, "select": -9.0, "textarea": -9.0,
}
#: Words that class names, ids and roles are about, telling boilerplate or content, and their weights.
NAME_WEIGHTS = {
    -9.0: "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion "
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar footer cookie cookies consent notice "
    "newsletter subscribe popup modal comment comments commentlist disqus replies related share sharing "
    "social toolbar pagination pager login signup search widget masthead complementary contentinfo",
    2.0: "article content entry post story body text main",
}
#: Words that may follow what a name is about: ``comments-area``, ``menu-item``.
BOXES = set(
    "area bar block box button buttons column container form group holder icons inner item items left link links "
    "list outer panel posts right row section top bottom wrap wrapper".split()
)
#: First words of names that say what a page or post has or how it is filed, not what the element is.
FLAGS = set("category format has hide is no show status tag type with without".split())
#: Elements whose names tell the layout of the whole page (``has-sidebar``), so that they tell no boilerplate.
WHOLE_PAGE = {"html", "body"}
NAMES = {name: weight for weight, names in NAME_WEIGHTS.items() for name in names.split()}
HEADER_OUTSIDE_ARTICLE = -9.0
WORD_WEIGHT, LINK_WEIGHT, BIAS = 0.6, -4.0, -1.5
NEIGHBOUR, SIBLING = 0.6, 0.4


def name_weight(name: str) -> float:
    """Weight of one class name, id or role by the word that it is about, 0 if that word tells nothing.

    This is the last word but for boxes, so ``footer-content`` is about a
    footer, and ``search-engines`` not about a search form.
    """
    words = re.findall("[a-z]{2,}", name.lower())
    if len(words) > 1 and words[0] in FLAGS:
        return 0.0
    content = 0.0
    while len(words) > 1 and (words[-1] in BOXES or NAMES.get(words[-1], 0.0) > 0):
        content = max(content, NAMES.get(words.pop(), 0.0))
    return NAMES.get(words[-1], content) if words else 0.0


@dataclass
class Block:
    text: str
    score: float
    parent: int


@dataclass
class _Element:
    """An open element.  Its weight is negative exactly if it is or lies in boilerplate."""

    name: str
    number: int
    weight: float
    article: bool = False
    unseen: bool = False


@dataclass
class _Blocks(HTMLParser):
    """Collects the text blocks of a page with the classifier's score of each."""

    blocks: list[Block] = field(default_factory=list)

    def __post_init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [_Element("", 0, 0.0)]
        self.opened = 0
        self.parts: list[str] = []
        self.link_chars = 0
        self.in_link = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            words = text.count(" ") + 1
            links = min(1.0, self.link_chars / len(text))
            score = self.open[-1].weight + BIAS + WORD_WEIGHT * min(words, 10) ** 0.5 + LINK_WEIGHT * links
            self.blocks.append(Block(text, score, self.open[-2].number if len(self.open) > 1 else 0))
        self.parts, self.link_chars = [], 0

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self.in_link = 1
        if tag in INLINE:
            if tag == "br":
                self.parts.append(" ")
            return
        self.end_block()
        if tag in VOID:
            return
        self.in_link = 0
        self._close_implied(tag)
        above = self.open[-1]
        named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        found = [name_weight(name) for name in named.split()]
        if tag in WHOLE_PAGE:
            found = [weight for weight in found if weight > 0]
        article = above.article or tag in ("article", "main")
        own = ELEMENT_WEIGHTS.get(tag, 0.0)
        if tag == "header" and not article:
            own = HEADER_OUTSIDE_ARTICLE
        against = min([own, *found])
        # A page has one main element, which is content whatever the elements around it are named.
        around = 0.0 if tag == "main" else above.weight
        if around < 0:
            weight = around
        elif against < 0:
            weight = against
        else:
            weight = around + own + max(found, default=0.0)
        self.opened += 1
        self.open.append(_Element(tag, self.opened, weight, article, above.unseen or tag in UNSEEN))

    def _close_implied(self, tag):
        if self.open[-1].name == "p":
            self.open.pop()
        for name in CLOSES.get(tag, ()):
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i].name == name:
                    del self.open[i:]
                    break
                if self.open[i].name in SCOPES:
                    break
        if tag == "body":
            self.open = [e for e in self.open if e.name != "head"]

    def handle_endtag(self, tag):
        if tag == "a":
            self.in_link = 0
        if tag in INLINE:
            return
        self.end_block()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].name == tag:
                del self.open[i:]
                break

    def handle_data(self, data):
        if not self.open[-1].unseen:
            self.parts.append(data)
            if self.in_link:
                self.link_chars += len(data)


def page_blocks(html: str) -> list[Block]:
    """The text blocks of a page in page order."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


def minimum_cut(scores: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Which nodes lie on the content side of the cheapest cut.

    A positive score is the capacity from the content terminal, a negative one
    the capacity to the boilerplate terminal.  A node whose score outweighs all
    of its edges keeps its own side in every minimum cut, so it is settled
    first and its edges move to the other nodes' scores.  What is left is
    small, and shortest augmenting paths solve it.  A tie counts as boilerplate.
    """
    near: list[dict[int, float]] = [{} for _ in scores]
    for (a, b), w in edges.items():
        near[a][b] = near[a].get(b, 0.0) + w
        near[b][a] = near[b].get(a, 0.0) + w
    score = list(scores)
    side: list[bool | None] = [None] * len(score)
    queue = deque(range(len(score)))
    while queue:
        i = queue.popleft()
        if side[i] is None and abs(score[i]) >= sum(near[i].values()):
            side[i] = score[i] > 0
            for j, w in near[i].items():
                del near[j][i]
                score[j] += w if side[i] else -w
                queue.append(j)
            near[i] = {}
    left = [i for i, s in enumerate(side) if s is None]
    source, sink = len(score), len(score) + 1
    flow = {i: dict(near[i]) for i in left} | {source: {}, sink: {}}
    for i in left:
        a, b = (source, i) if score[i] > 0 else (i, sink)
        flow[a][b] = abs(score[i])
        flow[b].setdefault(a, 0.0)
    while left:
        came = {source: source}
        queue = deque([source])
        while queue and sink not in came:
            i = queue.popleft()
            for j, room in flow[i].items():
                if room > 1e-9 and j not in came:
                    came[j] = i
                    queue.append(j)
        if sink not in came:
            for i in left:
                side[i] = i in came
            break
        path, j = [], sink
        while j != source:
            path.append((came[j], j))
            j = came[j]
        least = min(flow[a][b] for a, b in path)
        for a, b in path:
            flow[a][b] -= least
            flow[b][a] = flow[b].get(a, 0.0) + least
    return [bool(s) for s in side]


def main_text(html: str | None) -> str:
    """The main text of a page: its content blocks, parted by blank lines."""
    blocks = page_blocks(html or "")
    edges = {(i, i + 1): NEIGHBOUR for i in range(len(blocks) - 1)}
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if block.parent in last:
            pair = (last[block.parent], i)
            edges[pair] = edges.get(pair, 0.0) + SIBLING
        last[block.parent] = i
    content = minimum_cut([b.score for b in blocks], edges)
    return "\n\n".join(b.text for b, keep in zip(blocks, content, strict=True) if keep)


def extract_main_text(pages: DataFrame, keys: tuple[str, ...] = ("page_id", "url"), html: str = "html") -> DataFrame:
    """The keys, ``text`` and ``n_chars`` (code points) of every page.

    Character references are decoded, and white space inside a block becomes one
    space.  A null or empty page, and one without main text, has an empty text.
    Unclosed elements and cut-off pages are read as far as they go.
    """
    names = [f"key{i}" for i in range(len(keys))]

    def tasks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            text = part.pop("html").map(lambda x: main_text(x if isinstance(x, str) else None))
            yield part.assign(text=text.astype(object), n_chars=text.map(len).astype("int64"))

    rows = pages.select(*[F.col(k).alias(n) for k, n in zip(keys, names, strict=True)], F.col(html).alias("html"))
    types = ", ".join(f"{n} {arrow_type(pages, k)}" for k, n in zip(keys, names, strict=True))
    out = rows.mapInPandas(tasks, f"{types}, text string, n_chars long")
    return out.withColumnsRenamed(dict(zip(names, keys, strict=True)))
