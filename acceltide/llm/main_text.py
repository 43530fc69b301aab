"""Main text of web pages by a tree-structured graphical model.

Every element of a page is a node that is content, boilerplate, part of the
readers' comments, or a frame around these. Comments are a state of their own:
their text reads like content, and only names and places tell them apart.
A node's tag, the words of its class and id, its amount of text and its share
of links speak for one of the states; so does the state of its parent.
Sum-product message passing, once up the tree and once down, gives each node's
probability given the whole page. Text is kept where content is the likeliest.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acceltide.llm.labelled_pages import LABELLED_PAGES

CONTENT, REST, FRAME, COMMENTS = STATES = range(4)
VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup "
             "time tt u var wbr".split())
NEVER_SHOWN = set("head title script style noscript template button select textarea option iframe svg".split())
# A start tag of the first kind ends an open element of the second.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
IN_PARAGRAPH = INLINE | {"br", "img", "input", "button", "script", "style", "svg", "select", "textarea"}
NAME = re.compile(r"[A-Za-z]+")


@dataclass
class Node:
    tag: str
    parent: int
    names: tuple[str, ...] = ()
    mark: str = ""
    chars: int = 0
    link_chars: int = 0


class PageTree(HTMLParser):
    """Elements of a page in document order, and its pieces of text with the
    element that holds each. Missing end tags are made up for."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("#page", -1)]
        self.open = [0]
        self.texts: list[tuple[int, str]] = []
        self.feed(html)
        self.close()
        for node in reversed(self.nodes[1:]):
            self.nodes[node.parent].chars += node.chars
            self.nodes[node.parent].link_chars += node.chars if node.tag == "a" else node.link_chars

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections that the parser doesn't know, like ``<![foo[``, are comments."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i)

    def _end(self, tags: set[str], within: set[str]) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.nodes[self.open[depth]].tag
            if tag in tags:
                del self.open[depth:]
                return
            if tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_PARAGRAPH:
            self._end({"p"}, {"td", "th", "button", "object"})
        if tag in ENDS:
            self._end(ENDS[tag], {"ul", "ol", "dl", "table", "select"})
        given = dict(attrs)
        names = " ".join(given.get(k) or "" for k in ("class", "id", "role"))
        mark = next((m for m in ("main", "rest", "comments") if f"data-{m}" in given), "")
        self.nodes.append(Node(tag, self.open[-1], tuple(sorted({w.lower() for w in NAME.findall(names)})), mark))
        if tag in VOID:
            self.texts.append((len(self.nodes) - 1, ""))
        else:
            self.open.append(len(self.nodes) - 1)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in {"p", "div", "span", "a", "b", "i", "script", "style"}:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self._end({tag}, {"table"} if tag in {"p", "li"} else set())

    def handle_data(self, data: str) -> None:
        self.texts.append((self.open[-1], data))
        self.nodes[self.open[-1]].chars += len(data.strip())


def _features(node: Node) -> tuple[str, ...]:
    links = "links" if node.link_chars > 0.5 * node.chars else "prose"
    size = "long" if node.chars > 400 else "medium" if node.chars > 60 else "short"
    return ("tag " + node.tag, f"text {size} {links}", *("name " + n for n in node.names))


@dataclass
class ContentModel:
    """Log potentials: of a feature in each state, and of a state below its
    parent's state."""

    node: dict[str, tuple[float, ...]] = field(default_factory=dict)
    edge: list[list[float]] = field(default_factory=list)

    def content(self, page: PageTree) -> list[float]:
        """Probability of being content for every node."""
        nodes, none = page.nodes, (0.0,) * len(STATES)
        own = []
        for n in nodes:
            found = [self.node.get(f, none) for f in _features(n)]
            own.append([math.exp(max(-30.0, sum(f[s] for f in found))) for s in STATES])
        own[0] = [float(s == FRAME) for s in STATES]
        edge = [[math.exp(x) for x in row] for row in self.edge]
        # Comments begin only at an element with a name that speaks for them.
        shut = [[x if s != COMMENTS or above == COMMENTS else 0.0 for s, x in enumerate(row)] for above, row in enumerate(edge)]
        edges = [edge if any(self.node.get("name " + w, (-1.0,) * len(STATES))[COMMENTS] == 0.0 for w in n.names) else shut
                 for n in nodes]
        up = [None] * len(nodes)  # message to the parent
        for i in range(len(nodes) - 1, 0, -1):  # children come after their parent
            a, b, c, d = own[i]
            message = [row[0] * a + row[1] * b + row[2] * c + row[3] * d for row in edges[i]]
            total = sum(message)
            up[i] = [m / total for m in message]
            above = own[nodes[i].parent]
            scaled = [x * m for x, m in zip(above, up[i], strict=True)]
            total = sum(scaled) or 1.0
            own[nodes[i].parent] = [x / total for x in scaled]
        belief = [own[0]]
        for i in range(1, len(nodes)):
            above = [b / m if m else 0.0 for b, m in zip(belief[nodes[i].parent], up[i], strict=True)]
            mixed = [own[i][s] * sum(above[r] * edges[i][r][s] for r in STATES) for s in STATES]
            total = sum(mixed) or 1.0
            belief.append([m / total for m in mixed])
        return [b[CONTENT] for b in belief]


def train_content_model(pages: list[str] | None = None) -> ContentModel:
    """Count features and parent-child states in labelled pages, by default
    those that come with the library."""
    seen, states, pairs = Counter(), Counter(), Counter()
    for html in LABELLED_PAGES if pages is None else pages:
        tree = PageTree(html)
        state = [REST] * len(tree.nodes)
        for i, node in enumerate(tree.nodes[1:], 1):
            inside = state[node.parent] if state[node.parent] != FRAME else REST
            state[i] = {"main": CONTENT, "rest": REST, "comments": COMMENTS}.get(node.mark, inside)
            above = node.parent
            while node.mark == "main" and above >= 0:
                state[above], above = FRAME, tree.nodes[above].parent
        for i, node in enumerate(tree.nodes[1:], 1):
            pairs[state[node.parent], state[i]] += 1
            states[state[i]] += 1
            seen.update((f, state[i]) for f in _features(node))
    total = sum(states.values())
    model = ContentModel()
    for feature in {f for f, _ in seen}:
        rate = [(seen[feature, s] + 0.1) / (states[s] + 1) for s in STATES]
        if not feature.startswith("name "):  # comments have the markup of content
            both = seen[feature, CONTENT] + seen[feature, COMMENTS]
            rate[CONTENT] = rate[COMMENTS] = (both + 0.1) / (states[CONTENT] + states[COMMENTS] + 1)
        model.node[feature] = tuple(math.log(r / max(rate)) for r in rate)
    for above in STATES:
        count = sum(pairs[above, s] for s in STATES)
        model.edge.append([math.log((pairs[above, s] + 0.05 * states[s] / total) / (count + 0.05)) for s in STATES])
    # Alike in both, or each further element of a long article would speak for comments.
    model.edge[COMMENTS][COMMENTS] = model.edge[CONTENT][CONTENT]
    return model


def _shown(page: PageTree, content: list[float]) -> list[bool]:
    """Which nodes can show text. A form that holds most of the page's content
    is a frame around it, of which only the controls and their labels are left
    out; other forms are left out whole."""
    shown, in_form = [True] * len(page.nodes), [False] * len(page.nodes)
    for i, node in enumerate(page.nodes[1:], 1):
        in_form[i] = in_form[node.parent] or node.tag == "form"
        shown[i] = shown[node.parent] and node.tag not in NEVER_SHOWN and not (in_form[i] and node.tag == "label")
    if any(in_form):
        held = [0] * len(page.nodes)
        for i, text in page.texts:
            held[i] += len(text.strip()) if shown[i] and content[i] > 0.5 else 0
        for i in range(len(held) - 1, 0, -1):
            held[page.nodes[i].parent] += held[i]
        for i, node in enumerate(page.nodes[1:], 1):
            shown[i] = shown[i] and shown[node.parent] and (node.tag != "form" or 2 * held[i] > held[0])
    return shown


def main_text(html: str | None, model: ContentModel) -> str:
    """The page's main text: blocks in page order, joined by one space."""
    page = PageTree(html or "")
    content, out = model.content(page), []
    shown = _shown(page, content)
    block = [0] * len(page.nodes)
    for i, node in enumerate(page.nodes[1:], 1):
        block[i] = block[node.parent] if node.tag in INLINE else i
    last = -1
    for node, text in page.texts:
        if shown[node] and content[node] > 0.5:
            if block[node] != last:
                out.append(" ")
            last = block[node]
            out.append(text)
    return " ".join("".join(out).split())


def extract_main_text(pages: DataFrame, model: ContentModel | None = None, id_col: str = "page_id",
                      url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``text`` and its length ``n_chars`` in code points for every page, with
    the page's id and URL. NULL and empty pages have an empty text; a page that
    breaks off gives what it holds; repeated rows are read alike."""
    model = model or train_content_model()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py(), model) for h in batch.column("html")]
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "url": batch.column("url"), "text": texts,
                                              "n_chars": pa.array([len(t) for t in texts], pa.int64())})

    rows = pages.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{url_col}`").alias("url"),
                        F.col(f"`{html_col}`").alias("html"))
    return rows.mapInArrow(run, "id long, url string, text string, n_chars long").withColumnsRenamed(
        {"id": id_col, "url": url_col})
