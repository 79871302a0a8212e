"""The main text of web pages, by message passing over the tree of their elements.

Every block element and every run of text is a node: main text, something else,
or a frame around main text. A node's tag, its class, id and role words and the
length and links of its text speak for one of them; potentials between parent and
child make what lies inside main text main text too. Both are counted on labelled pages. Sums of
products passed up and down the tree give each text's probability, and texts at
one half or more are kept.

Defined results: null or empty pages and pages without main text give an empty
text. Character references are decoded, white space in a block becomes one
space, and blocks are joined in page order by an empty line. A line break element
is white space. Unclosed and misnested tags are closed as browsers roughly do.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from dinerlake.llm.labelled_pages import LABELLED_PAGES

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe|select|object)\b(?>[^>]*)>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)|[^>]*)>"
    r"|<[!?/][^>]*>",
    re.S | re.I,
)
# A comment or an element without markup inside, and the end of one.
_OPEN_ENDED = re.compile(r"<!--|<(?:script|style|noscript|template|textarea|title|svg|iframe|select|object)\b", re.I)
_ENDED = re.compile(r"(?:-->|</[a-z]+\s*>)\Z", re.I)
_NAMES = re.compile(r"""\b(class|id|role|data-main)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_WORD = re.compile(r"[a-z]+|[A-Z][a-z]*|\d+")
# Elements inside a line of text; all others begin a block of their own.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An opening tag closes an open element of these kinds first.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_SCOPES = frozenset("ul ol dl table body html div section article main aside nav".split())


@dataclass(slots=True)
class Node:
    """An element, or a run of text if ``text`` is set."""

    parent: int
    features: list[str]
    text: str | None = None
    label: int | None = None
    tag: str = ""


@dataclass
class _Builder:
    nodes: list[Node] = field(default_factory=lambda: [Node(-1, ["tag=page"], tag="page", label=0)])
    open: list[int] = field(default_factory=lambda: [0])
    parts: list[str] = field(default_factory=list)
    counts: Counter[str] = field(default_factory=Counter)
    linked: int = 0
    in_link: int = 0

    def flush(self) -> None:
        """End the current run of text."""
        text = " ".join(html.unescape("".join(self.parts)).split())
        if text:
            words = text.count(" ") + 1
            size = "few" if words < 5 else "some" if words < 15 else "many"
            links = "links" if 2 * self.linked > len(text) else "plain"
            parent = self.nodes[self.open[-1]]
            self.nodes.append(Node(self.open[-1], [f"text={size}", f"text={links}"], text, parent.label))
        self.parts, self.linked = [], 0

    def close(self, tags: set[str] | frozenset[str], scopes: frozenset[str]) -> None:
        """Close the innermost open element of ``tags`` unless one of ``scopes`` lies within it."""
        if not any(self.counts[tag] for tag in tags):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.nodes[self.open[depth]].tag
            if tag in tags:
                self.flush()
                self.counts.subtract(self.nodes[i].tag for i in self.open[depth:])
                del self.open[depth:]
                return
            if tag in scopes:
                return

    def start(self, tag: str, rest: str) -> None:
        self.flush()
        if tag in _CLOSES:
            self.close(_CLOSES[tag], _SCOPES)
        if self.nodes[self.open[-1]].tag == "p":
            self.counts[self.nodes[self.open.pop()].tag] -= 1
        features, label = [f"tag={tag}"], self.nodes[self.open[-1]].label
        if "=" in rest:
            for name, value in _NAMES.findall(rest):
                if name.lower() == "data-main":
                    label = int(value.strip("\"'") == "1")
                else:
                    features += [f"name={w.lower().removesuffix('s')}" for w in _WORD.findall(value)]
        self.nodes.append(Node(self.open[-1], list(dict.fromkeys(features)), None, label, tag))
        if tag not in _VOID:
            self.open.append(len(self.nodes) - 1)
            self.counts[tag] += 1


def parse(page: str) -> list[Node]:
    """The page's tree in page order; every parent comes before its children."""
    tree, at, token = _Builder(), 0, None
    # No tag ends behind the last ">", so the search for one stops there.
    end = page.rfind(">") + 1
    for token in _TOKEN.finditer(page, 0, end):
        if token.start() > at:
            part = page[at : token.start()]
            tree.parts.append(part)
            tree.linked += len(part) * (tree.in_link > 0)
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag in _INLINE:
            if tag == "a":
                tree.in_link = 0 if token["end"] else 1
            elif tag == "br":
                tree.parts.append(" ")
        elif token["end"]:
            tree.close({tag}, frozenset())
            tree.in_link = 0
        else:
            tree.start(tag, token["rest"])
    if not (token and at == end and _OPEN_ENDED.match(token[0]) and not _ENDED.search(token[0][-64:])):
        # Only a comment may begin in the rest.
        tree.parts.append(page[at:].partition("<!--")[0])
    tree.flush()
    return tree.nodes


# What a node can be: a frame around main text, something else, or main text.
FRAME, OTHER, MAIN = range(3)
_STATES = (FRAME, OTHER, MAIN)


@dataclass(frozen=True)
class PageModel:
    """Likelihood of each feature by state, and ``child[s][t]``: how often a parent in s has a child in t."""

    likelihood: dict[str, tuple[float, float, float]]
    child: tuple[tuple[float, float, float], ...]

    def marginals(self, nodes: list[Node]) -> list[float]:
        """Each node's probability of being main text, by sum-product over the tree."""
        up, messages = [], []
        for node in nodes:
            a = b = c = 1.0
            for name in node.features:
                if name in self.likelihood:
                    x, y, z = self.likelihood[name]
                    a, b, c = a * x, b * y, c * z
            up.append((a, b, c))
        up[0] = (1.0, 1e-3, 1e-3)
        # Upward: what each subtree says of its parent.
        messages = [(1.0, 1.0, 1.0)] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):
            a, b, c = up[i]
            x, y, z = (t[0] * a + t[1] * b + t[2] * c for t in self.child)
            top = max(x, y, z)
            messages[i] = x, y, z = x / top, y / top, z / top
            a, b, c = up[nodes[i].parent]
            a, b, c = a * x, b * y, c * z
            top = max(a, b, c)
            up[nodes[i].parent] = max(a / top, 1e-100), max(b / top, 1e-100), max(c / top, 1e-100)
        # Downward: the rest of the page, seen from each node.
        out = [up[0]] * len(nodes)
        for i in range(1, len(nodes)):
            rest = [p / m for p, m in zip(out[nodes[i].parent], messages[i])]
            belief = [u * sum(rest[s] * self.child[s][t] for s in _STATES) for t, u in enumerate(up[i])]
            total = sum(belief)
            out[i] = belief[0] / total, belief[1] / total, belief[2] / total
        return [x[MAIN] for x in out]


def _states(nodes: list[Node]) -> list[int]:
    """The labelled state of each node; an element around main text is a frame."""
    states = [MAIN if x.label else OTHER for x in nodes]
    for i in range(len(nodes) - 1, 0, -1):
        if states[i] != OTHER and states[nodes[i].parent] == OTHER:
            states[nodes[i].parent] = FRAME
    return states


def train(pages: list[str]) -> PageModel:
    """Count features and parent-child states on pages whose elements carry ``data-main`` marks."""
    seen, pairs = Counter(), Counter()
    names = set()
    for page in pages:
        nodes = parse(page)
        states = _states(nodes)
        for node, state in zip(nodes[1:], states[1:]):
            names.update(node.features)
            seen.update([state, *((state, f) for f in node.features)])
            pairs[states[node.parent], state] += 1
    likelihood = {f: tuple((seen[s, f] + 0.05) / (seen[s] + 1) for s in _STATES) for f in names}
    child = tuple(tuple((pairs[s, t] + 0.1) / (sum(pairs[s, u] for u in _STATES) + 0.3) for t in _STATES) for s in _STATES)
    return PageModel(likelihood, child)


def main_text(page: str | None, model: PageModel) -> str:
    """The page's main text, blocks joined by an empty line."""
    nodes = parse(page or "")
    chances = model.marginals(nodes)
    return "\n\n".join(x.text for x, p in zip(nodes, chances) if x.text is not None and p >= 0.5)


def extract_main_text(pages: DataFrame, labelled: list[str] | None = None) -> DataFrame:
    """(page_id, url, text, n_chars) per row of ``pages`` (page_id, url, html)."""
    model = train(labelled or LABELLED_PAGES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, 256):
                part = batch.slice(row, 256)
                texts = [main_text(x.as_py(), model) for x in part.column(2)]
                yield pa.record_batch(
                    [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    names=["page_id", "url", "text", "n_chars"],
                )

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kind}, url string, text string, n_chars long")
