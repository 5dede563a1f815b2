"""Main text of web pages by a minimum cut between content and boilerplate.

A page becomes a row of text blocks. Blocks that follow each other inside the
same container are one node, as menus and articles come in runs. A classifier
prices each node for both labels from its containers' tags and class names, its
link density and its text; these prices are the capacities from the source and
to the sink. Nodes next to each other, and nodes whose containers share an
ancestor other than the body, are tied by smoothness edges. The cheapest cut
labels all nodes at once, so a short line inside an article is carried along by
its neighbours.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from fleetmart.llm.common import map_batches, packed, row_and, texts

#: Elements whose text is never shown as text, or belongs to a form's controls. A head has no text besides theirs.
HIDDEN = frozenset("script style noscript template title svg math iframe object canvas video audio select textarea button datalist".split())

#: Elements that hold blocks, and those that start a block without holding others.
CONTAINERS = frozenset("html body div article main section nav header footer aside form ul ol dl table thead tbody tfoot tr figure blockquote details fieldset menu dialog".split())
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th caption figcaption pre hr address legend summary option".split())
VOID = frozenset("br hr img input meta link area base col embed source track wbr".split())

#: Elements that may lack an end tag -> elements whose start ends them. The end of an element around them does so too.
_ROWS = frozenset("tr thead tbody tfoot".split())
ENDED_BY = {
    "p": BLOCKS, "li": frozenset({"li"}), "dt": frozenset({"dt", "dd"}), "dd": frozenset({"dt", "dd"}), "option": frozenset({"option"}),
    "td": _ROWS | {"td", "th"}, "th": _ROWS | {"td", "th"}, "tr": _ROWS, "caption": _ROWS, "thead": _ROWS - {"tr"}, "tbody": _ROWS - {"tr"}, "tfoot": _ROWS - {"tr"},
}

#: What the tag of an enclosing element says about content (positive) or boilerplate.
TAG_EVIDENCE = {
    "article": 4.0, "main": 3.0, "nav": -8.0, "footer": -8.0, "aside": -8.0, "form": -8.0, "menu": -8.0, "dialog": -8.0, "header": -8.0,
}

#: Words in a class, id or role that mark boilerplate or content.
BOILERPLATE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|side-?bar|foot\w*|head(?:er)?|masthead|cookies?|consent|notice|popup|modal|"
    r"newsletter|subscri\w*|share|sharing|social|related|recommend\w*|comments?|replies|respond|disqus|widget|pagination|pager|login|search|copyright|legal|toolbar)(?=$|[\s_-])", re.I)
CONTENT_NAMES = re.compile(r"(?:^|[\s_-])(?:article\w*|content|post|entry|story|main|text|body)(?=$|[\s_-])", re.I)

#: Prices of parting neighbours, and nodes under one ancestor.
NEXT, KIN = 0.6, 0.4

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<![^>]*(?:>|\Z)|<\?[^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<(?=/?[a-zA-Z])[^>]*\Z|[^<]+|<", re.S)
_BLOCK_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(?:script|style)(?=[\s/>]).*?(?:</(?:script|style)|\Z)|<(/?)(" + "|".join(sorted(BLOCKS - VOID, key=len, reverse=True)) + r")(?=[\s/>])(?:[^>\"']|\"[^\"]*\"|'[^']*')*>", re.S | re.I)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
_MAY_CONCEAL = re.compile(r"hidden|none", re.I)
_NO_DISPLAY = re.compile(r"(?:^|;)\s*display\s*:\s*none", re.I)


@dataclass
class Node:
    """Consecutive blocks of one container."""

    path: tuple[int, ...]
    evidence: float
    blocks: list[str] = field(default_factory=list)
    linked: int = 0


def _attributes(written: str) -> Iterator[tuple[str, str]]:
    """Name and value of each attribute of a tag."""
    return ((name.lower(), value.strip("\"'")) for name, value in _ATTRIBUTE.findall(written))


def _concealed(attributes: str) -> bool:
    """Whether an element with these attributes is not shown."""
    return bool(_MAY_CONCEAL.search(attributes)) and any(
        name == "hidden" or name == "aria-hidden" and value.lower() == "true" or name == "style" and _NO_DISPLAY.search(value) is not None
        for name, value in _attributes(attributes))


def _evidence(tag: str, attributes: str) -> float:
    """What an element says about the text in it. Names on the root and the body describe the page's layout, not its text."""
    found = TAG_EVIDENCE.get(tag, 0.0)
    if not attributes or tag in ("html", "body"):
        return found
    for attribute, name in _attributes(attributes):
        if attribute not in ("class", "id", "role"):
            continue
        if BOILERPLATE_NAMES.search(name):
            found -= 8.0
        elif CONTENT_NAMES.search(name):
            found += 2.0
    return found


def read_nodes(page: str) -> list[Node]:
    """The page's text as nodes in page order, hidden elements left out."""
    nodes: list[Node] = []
    stack: list[tuple[str, int, float]] = [("", 0, 0.0)]  # containers: tag, number, evidence with that of those around
    parts: list[str] = []
    numbered = linked = links = 0
    ends: dict[str, dict[int, int]] = {}

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split()) if parts else ""
        parts.clear()
        if text:
            path = tuple(number for _, number, _ in stack)
            if not nodes or nodes[-1].path != path:
                nodes.append(Node(path, stack[-1][2]))
            nodes[-1].blocks.append(text)
            nodes[-1].linked += linked
        linked = 0

    at, end = 0, len(page)
    while at < end:
        m = _TOKEN.match(page, at)
        at = m.end()
        tag = m[2]
        if tag is None:
            if m[0][0] != "<" or m[0] == "<":
                parts.append(m[0])
                linked += len(m[0]) if links else 0
            continue
        tag, closing = tag.lower(), bool(m[1])
        if not closing and tag not in VOID and (tag in HIDDEN or m[3] and _concealed(m[3])) and not m[3].endswith("/"):
            at = _after(page, tag, m.start(), at, ends)
            if tag in BLOCKS:
                close_block()
            continue
        if tag == "a":
            links = 0 if closing else 1
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCKS:
            close_block()
            links = 0
            if tag in CONTAINERS:
                if not closing:
                    numbered += 1
                    stack.append((tag, numbered, stack[-1][2] + _evidence(tag, m[3])))
                elif any(t == tag for t, _, _ in stack):
                    while stack.pop()[0] != tag:
                        pass
    close_block()
    return nodes


def _after(page: str, tag: str, start: int, at: int, ends: dict[str, dict[int, int]]) -> int:
    """The place behind the hidden element whose tag is at ``start`` to ``at``; only behind the tag when the element has no end.

    ``ends`` keeps what is known of the page. A script or style without an end goes on to the page's end.
    """
    if tag in ("script", "style"):
        m = re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I).search(page, at)
        return m.end() if m else len(page)
    kind = "" if tag in ENDED_BY else tag
    if kind not in ends:
        ends[kind] = _ends(page, tag) if kind else _implied_ends(page)
    return ends[kind].get(start, at)


def _ends(page: str, tag: str) -> dict[int, int]:
    """Start of each element of this name -> the place behind its end tag; such elements may be nested."""
    found, opened = {}, []
    for m in re.compile(rf"<(/?){re.escape(tag)}(?=[\s/>])[^>]*>", re.I).finditer(page):
        if not m[1]:
            opened.append(m.start())
        elif opened:
            found[opened.pop()] = m.end()
    return found


def _implied_ends(page: str) -> dict[int, int]:
    """Start of each element that may lack an end tag -> the place behind its end, written or implied."""
    found: dict[int, int] = {}
    opened: list[tuple[str, int]] = []
    held: Counter = Counter()

    def close(end: int) -> str:
        tag, start = opened.pop()
        held[tag] -= 1
        if tag in ENDED_BY:
            found[start] = end
        return tag

    for m in _BLOCK_TAG.finditer(page):
        if m[2] is None:
            continue
        tag = m[2].lower()
        if not m[1]:
            while opened and tag in ENDED_BY.get(opened[-1][0], ()):
                close(m.start())
            opened.append((tag, m.start()))
            held[tag] += 1
        elif held[tag]:
            while opened[-1][0] != tag:
                close(m.start())
            close(m.end())
    while opened:
        close(len(page))
    return found


def _price(node: Node) -> float:
    """How much more the node looks like content than like boilerplate."""
    size = sum(map(len, node.blocks))
    sentences = sum(b[-1] in ".!?:;\"”»…" for b in node.blocks) / len(node.blocks)
    return node.evidence + 1.5 * min(1.0, size / 400) + sentences - 0.8 - 4.0 * min(1.0, node.linked / size)


def minimum_cut(prices: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source (content) in the cheapest cut.

    Each node priced as content sends its price along shortest paths to nodes
    priced as boilerplate. When some of it is left and no such node can be
    reached, the node is content, and so is all it reaches. Later searches need
    not enter those nodes, so long pages take little more time per node.
    """
    room: list[dict[int, float]] = [{} for _ in prices]
    takes = [max(0.0, -price) for price in prices]
    content = [False] * len(prices)
    for a, b, price in ties:
        room[a][b] = room[a].get(b, 0.0) + price
        room[b][a] = room[b].get(a, 0.0) + price
    for start, left in enumerate(prices):
        while left > 1e-9 and not content[start]:
            came, todo, end = {start: start}, deque([start]), None
            while todo and end is None:
                a = todo.popleft()
                for b, free in room[a].items():
                    if free > 1e-9 and b not in came and not content[b]:
                        came[b] = a
                        todo.append(b)
                        if takes[b] > 1e-9:
                            end = b
                            break
            if end is None:
                for a in came:
                    content[a] = True
                break
            path, b = [], end
            while b != start:
                path.append((came[b], b))
                b = came[b]
            flow = min(left, takes[end], *(room[a][b] for a, b in path))
            left -= flow
            takes[end] -= flow
            for a, b in path:
                room[a][b] -= flow
                room[b][a] += flow
    return content


def main_text(page: str) -> str:
    """The page's main text: blocks in page order, joined by one space."""
    nodes = read_nodes(page)
    prices = [_price(node) for node in nodes]
    if all(p > 0 for p in prices) or all(p <= 0 for p in prices):
        chosen = [p > 0 for p in prices]
    else:
        ties = [(k, k + 1, NEXT) for k in range(len(nodes) - 1)]
        last: dict[int, int] = {}
        for k, node in enumerate(nodes):
            for ancestor in node.path[3:]:  # below the root, html and body
                if ancestor in last and last[ancestor] < k - 1:
                    ties.append((last[ancestor], k, KIN))
                last[ancestor] = k
        chosen = minimum_cut(prices, ties)
    return " ".join(b for node, content in zip(nodes, chosen) if content for b in node.blocks)


def extract_main_text(pages: DataFrame, page: str = "html") -> DataFrame:
    """Extract every page's main text; returns a struct ``row`` (the caller's columns) beside ``main_text``.

    Character references are decoded, white space inside a block becomes one
    space. Null and empty pages, and pages of boilerplate alone, give an empty
    text. Pages cut off in the middle are read as far as they go.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [main_text(t) if t else "" for t in texts(batch, "page")]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(found, pa.string())], ["row", "main_text"])

    rows = packed(pages, page=pages[f"`{page}`"])
    return map_batches(rows, run, row_and(rows, "main_text string"))
