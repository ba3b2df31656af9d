"""Extract the main text of web pages by a minimum cut.

A page is a row of text blocks.  A small classifier says what it costs to call
each block content or boilerplate; edges between neighbouring blocks, and
between blocks of the same container, say what it costs to label them apart.
The cheapest labelling of the whole page is a minimum cut, found by max-flow.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

#: Elements that stay inside the block around them.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr "
                   "math semantics mfrac mi mn mo mover mroot mrow ms mspace msqrt mstyle msub msubsup msup mtext munder munderover".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as page text.
HIDDEN = frozenset("head script style noscript template title svg annotation object iframe canvas audio video select option "
                   "textarea button datalist".split())
BOILERPLATE = frozenset("nav footer aside form menu dialog".split())
CONTENT = frozenset("article main".split())
#: Words in class, id or role names that mark boilerplate, and those that mark content.
BOILERPLATE_NAMES = re.compile(
    r"(?:^|[^a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|"
    r"gdpr|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|pager|popup|promo\w*|recommended|"
    r"related|replies|respond|search|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[^a-z])")
CONTENT_NAMES = re.compile(r"(?:^|[^a-z])(?:article|articlebody|main|post|story|entry)(?:$|[^a-z])")

#: Names that also tell how a page is laid out; an element named so may hold the article as well.
LAYOUT_NAMES = re.compile(r"(?:^|[^a-z])(?:ads?|banner|cookies?|menu|modal|nav|navbar|navigation|sidebar|toolbar|widget)(?:$|[^a-z])")
#: Words that make a name tell a state, such as "no-comments", and not what the element is.
STATE_WORDS = frozenset("no not has have with without is enabled disabled on off open opened closed active allowed hidden visible layout".split())
#: Elements whose id is often the target of a link to a heading; few names count there once the article has begun.
ANCHORS = frozenset("section h1 h2 h3 h4 h5 h6 p li dt dd table figure".split())
ANCHOR_ROLES = re.compile(r"comments?|replies|respond|disqus|related|recommended|newsletter|sidebar")

_SURE = 24.0
#: Inside an element of a layout name, and inside an article in there.
_LAYOUT, _DOUBT = -20.0, -16.0


def role_of(tag: str, attrs: list[tuple[str, str | None]], inside: float) -> float:
    """What an element's tag and names say about it: above 0 for content, below for boilerplate, 0 for nothing.

    ``inside`` is what holds around it.  A name that speaks for content and one
    that speaks against it cancel out.
    """
    if tag in BOILERPLATE or tag == "header" and inside <= 0:
        return -_SURE
    names = []
    for key, value in attrs if tag not in ("html", "body") else ():
        if key in ("class", "role", "id") and value:
            value = value.lower()
            if key != "id" or inside <= 0 or tag not in ANCHORS or ANCHOR_ROLES.fullmatch(value):
                names += [n for n in value.split() if STATE_WORDS.isdisjoint(re.split(r"[^a-z]+", n))]
    against = [n for n in names if BOILERPLATE_NAMES.search(n)]
    speaks_for = any(CONTENT_NAMES.search(n) for n in names if n not in against)
    if against and not speaks_for:
        return _LAYOUT if all(LAYOUT_NAMES.search(n) for n in against) else -_SURE
    return _SURE if tag in CONTENT or speaks_for and not against else 0.0


class Blocks(HTMLParser):
    """Cut a page into text blocks with what the classifier needs to know of each."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, bool, float, int]] = []  # tag, hidden, evidence for content, container
        self.containers = 0
        self.text: list[str] = []
        self.linked = 0
        self.links = 0
        self.blocks: list[tuple[str, float, int, float]] = []  # text, evidence, container, share of linked text

    def flush(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            if text:
                _, _, evidence, container = self.stack[-1] if self.stack else ("", False, 0.0, 0)
                self.blocks.append((text, evidence, container, min(1.0, self.linked / len(text))))
            self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag not in INLINE:
            self.flush()
            if tag == "p" or tag == "li":
                self._close(tag, {"p"} if tag == "p" else {"li", "p"})
        if tag in VOID:
            return
        _, hidden, evidence, container = self.stack[-1] if self.stack else ("", False, 0.0, 0)
        if tag not in INLINE:
            role = role_of(tag, attrs, evidence)
            if role < 0 and evidence != -_SURE or role > 0 and evidence >= 0:
                evidence = role
            elif role > 0 and evidence == _LAYOUT and tag in CONTENT:
                evidence = _DOUBT
            if tag not in ("p", "li", "h1", "h2", "h3", "h4", "h5", "h6"):
                self.containers += 1
                container = self.containers
        hidden = hidden or tag in HIDDEN or any(
            k == "hidden" or k == "style" and v and "display:none" in v.replace(" ", "").lower() for k, v in attrs)
        self.links += tag == "a"
        self.stack.append((tag, hidden, evidence, container))

    def _close(self, tag: str, through: set[str] | None = None) -> None:
        """Close the innermost open ``tag``; with ``through``, only if nothing but such and inline elements are inside it."""
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                self.links -= sum(s[0] == "a" for s in self.stack[i:])
                del self.stack[i:]
                return
            if through is not None and self.stack[i][0] not in through and self.stack[i][0] not in INLINE:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag not in INLINE:
            self.flush()
        if tag not in VOID:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not (self.stack and self.stack[-1][1]):
            self.text.append(data)
            if self.links:
                self.linked += len(data)


def leaning(text: str, evidence: float, linked: float) -> float:
    """What a block speaks for: above 0 for content, below for boilerplate."""
    words = text.count(" ") + 1
    own = min(words, 40) / 12 - 1.0 + (0.5 if text[-1] in ".!?:;\"')" else 0.0) - 4.0 * linked
    return evidence + own


def cut(leanings: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Label each node content (true) so that the total cost is smallest.

    A node labelled against its leaning costs the leaning's size; an edge whose
    ends differ costs its weight.  Max-flow by shortest augmenting levels; the
    nodes that content can still reach afterwards are content.
    """
    n = len(leanings)
    source, sink = n, n + 1
    out: list[list[int]] = [[] for _ in range(n + 2)]
    to: list[int] = []
    room: list[float] = []

    def link(a: int, b: int, forth: float, back: float) -> None:
        out[a].append(len(to))
        out[b].append(len(to) + 1)
        to.extend((b, a))
        room.extend((forth, back))

    for i, x in enumerate(leanings):
        link(source, i, x, 0.0) if x > 0 else link(i, sink, -x, 0.0)
    for a, b, weight in edges:
        link(a, b, weight, weight)
    while True:
        level = [-1] * (n + 2)
        level[source] = 0
        queue = deque([source])
        while queue:
            a = queue.popleft()
            for e in out[a]:
                if room[e] > 1e-9 and level[to[e]] < 0:
                    level[to[e]] = level[a] + 1
                    queue.append(to[e])
        if level[sink] < 0:
            return [level[i] >= 0 for i in range(n)]
        tried = [0] * (n + 2)
        path: list[int] = []
        at = source
        while True:
            if at == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                first = next(i for i, e in enumerate(path) if room[e] <= 1e-9)
                at = to[path[first] ^ 1]
                del path[first:]
            elif tried[at] < len(out[at]):
                e = out[at][tried[at]]
                if room[e] > 1e-9 and level[to[e]] == level[at] + 1:
                    path.append(e)
                    at = to[e]
                else:
                    tried[at] += 1
            elif path:
                at = to[path.pop() ^ 1]
                tried[at] += 1
            else:
                break


def main_text(page: str | None) -> str:
    """The article text of a page, one line per block; empty if there is none."""
    parser = Blocks()
    parser.feed(page or "")
    parser.close()
    parser.flush()
    blocks = parser.blocks
    if not blocks:
        return ""
    # An article inside an element of a layout name counts if the page has no other.
    doubt = -_SURE if any(evidence > 0 for _, evidence, _, _ in blocks) else _SURE
    edges, last = [], {}
    for i, (_, _, container, _) in enumerate(blocks):
        if i:
            edges.append((i - 1, i, 1.0 if blocks[i - 1][2] == container else 0.3))
        if last.get(container, i - 1) != i - 1:
            edges.append((last[container], i, 0.6))
        last[container] = i
    content = cut([leaning(text, doubt if evidence == _DOUBT else evidence, linked) for text, evidence, _, linked in blocks], edges)
    return "\n".join(b[0] for b, keep in zip(blocks, content) if keep)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page.as_py()) for page in batch.column(2)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
            ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages``.

    Null, empty and text-free pages give an empty text.  Null ids and urls and
    repeated rows are passed on as they are; other columns are ignored.
    """
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"))
    return rows.mapInArrow(_extract, "page_id long, url string, text string, n_chars long")


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every crawled page."""
    return extract_main_text(read_table(spark, root, "pages"))
