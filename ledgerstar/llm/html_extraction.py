"""Main text of web pages by gradient-boosted trees over DOM nodes.

Each page becomes a tree of block elements. Features of a node are its text and link density, its depth
and place among its siblings. Boosted trees give each node the log-odds of being main content, and what its
tag, class, id and role declare overrides them. Decoding then chooses the best consistent set of nodes: a node can only be
kept if its ancestors are, so a menu inside an article goes and nothing inside a dropped sidebar stays.

The trees learn from pages that mark their parts by tag and name: what these pages declare as content or as
furniture teaches the weight of density and position for nodes that declare nothing. The declarations
themselves are no features, since the trees would then look at nothing else.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.llm.storage import save

#: Most pages that the trees are learned from.
FIT_PAGES = 1_500

#: Elements whose content is never text of the page.
HIDDEN = frozenset("script style noscript template head title svg math iframe object textarea select option canvas".split())
#: Those that take all that follows as theirs if they have no end tag.
ENDLESS = frozenset("script style title textarea iframe".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stand within a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time "
    "tt u var wbr br img".split()
)
#: Elements that an opening tag of the same group closes.
SIBLINGS = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "p": "p"}
#: Tags, and words in class, id or role, of page furniture.
FURNITURE = frozenset(
    "nav navigation navbar menu header masthead footer aside sidebar form button dialog ad ads advert advertisement adverts banner "
    "sponsor sponsored promo promotion cookie cookies consent notice alert popup modal newsletter subscribe signup login breadcrumb "
    "breadcrumbs pagination pager toolbar widget related recommended share sharing social comment comments disqus reply replies "
    "respond copyright legal toc skip search complementary contentinfo".split()
)
#: The same for main content.
CONTENT = frozenset("article main content story post entry prose".split())

# No part of a tag is tried twice: a tag whose quotes don't pair up ends at the first ">".
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>|<[!?][^>]*+>", re.DOTALL
)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)|\b(hidden)\b", re.IGNORECASE)
_SPACE = re.compile(r"\s+")


@dataclass
class Node:
    """A block element: where it hangs, what it is called and the text that stands directly in it."""

    tag: str
    names: frozenset
    parent: int
    depth: int
    place: int
    children: int = 0
    text: int = 0
    linked: int = 0
    marks: int = 0
    blocks: int = 0
    own: int = 0
    pieces: list = field(default_factory=list)


def parse_page(page: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """The block elements of a page and its text blocks as (node, text), in page order.

    Unclosed and misplaced tags are mended as browsers do in simple cases: a paragraph ends where the next
    block begins, and an end tag without a start is ignored. Of a hidden element without an end tag only the
    tag is skipped, unless it is one whose text runs to the end of the page.
    """
    nodes, blocks, buffer = [Node("#page", frozenset(), -1, 0, 0)], [], []
    stack: list[tuple[str, int]] = [("#page", 0)]
    links = linked = 0
    unended: set[str] = set()

    def flush() -> None:
        nonlocal linked
        text = _SPACE.sub(" ", html.unescape("".join(buffer))).strip()
        if text:
            node = nodes[stack[-1][1]]
            node.own += len(text)
            node.text += len(text)
            node.linked += min(linked, len(text))
            node.marks += sum(text.count(mark) for mark in ".,;:!?")
            node.blocks += 1
            blocks.append((stack[-1][1], text))
        buffer.clear()
        linked = 0

    at, last = 0, page.rfind(">") + 1
    while at < len(page):
        match = _TAG.search(page, at, last)
        text = page[at : match.start()] if match else page[at:]
        buffer.append(text)
        linked += len(text) if links else 0
        if not match:
            break
        at = match.end()
        if match[0].startswith("<!--") and not match[0].endswith("-->"):
            break
        tag = (match[2] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag in ("br", "img"):
                buffer.append(" ")
            elif tag == "a":
                links = 0 if match[1] else 1
            continue
        if match[1]:
            if any(name == tag for name, _ in stack[1:]):
                flush()
                while stack.pop()[0] != tag:
                    pass
            continue
        if tag in HIDDEN:
            if tag in unended or tag in ("svg", "math") and match[3].endswith("/"):
                continue
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(page, at)
            if end:
                at = end.end()
            elif tag in ENDLESS:
                at = len(page)
            else:
                unended.add(tag)
            continue
        flush()
        if tag in VOID:
            continue
        closes = SIBLINGS.get(tag, "").split()
        if stack[-1][0] == "p" or stack[-1][0] in closes:
            stack.pop()
            while closes and stack[-1][0] in closes:
                stack.pop()
        names = frozenset(
            word for value in _NAMES.findall(match[3]) for word in re.split(r"[^a-z]+", "".join(value).lower()) if word
        )
        parent = stack[-1][1]
        nodes.append(Node(tag, names, parent, len(stack), nodes[parent].children))
        nodes[parent].children += 1
        stack.append((tag, len(nodes) - 1))
    flush()
    for number in range(len(nodes) - 1, 0, -1):
        node, above = nodes[number], nodes[nodes[number].parent]
        above.text, above.linked = above.text + node.text, above.linked + node.linked
        above.marks, above.blocks = above.marks + node.marks, above.blocks + node.blocks
    return nodes, blocks


def declared_parts(nodes: list[Node]) -> np.ndarray:
    """What the tag and names of a node, or of the nearest ancestor that says something, declare.

    -1 is furniture, 1 is content and 0.5 is unknown. All within furniture is furniture. A node with names of
    both kinds is furniture unless it has most of the page's text.
    """
    part = np.full(len(nodes), 0.5)
    for number, node in enumerate(nodes[1:], 1):
        named, above = node.names | {node.tag}, part[node.parent]
        content = bool(named & CONTENT)
        if above < 0 or named & FURNITURE and not (content and 2 * node.text > nodes[0].text):
            part[number] = -1
        else:
            part[number] = 1 if content else above
    return part


def node_features(nodes: list[Node]) -> np.ndarray:
    """One row of numbers for each node, without what tags and names declare."""
    total = max(nodes[0].text, 1)
    rows = []
    for node in nodes:
        above = nodes[max(node.parent, 0)]
        rows.append((
            node.text / total, np.log1p(node.text), node.linked / max(node.text, 1), node.marks / max(node.text, 1),
            node.own / max(node.text, 1), node.text / max(node.blocks, 1), node.depth, node.place / max(above.children, 1),
            above.children, node.children, node.text / max(above.text, 1), above.linked / max(above.text, 1),
            node.tag == "p", node.tag in ("li", "td", "dt", "dd"),
        ))
    return np.array(rows, float)


def declared_content(nodes: list[Node]) -> np.ndarray:
    """Training labels: 1 for content, 0 for furniture, -1 for nodes about which the page says nothing."""
    part = declared_parts(nodes)
    return np.where(part == 1, 1, np.where(part < 0, 0, -1))


@dataclass
class BoostedTrees:
    """Regression trees as arrays: split feature (-1 for a leaf), threshold, children and value."""

    trees: list[tuple[np.ndarray, ...]]
    weights: list[float]

    @classmethod
    def of(cls, model) -> BoostedTrees:
        """Read the trees of a fitted boosted model."""
        trees = []
        for tree in model.trees:
            rows, todo = [], [(tree._call_java("rootNode"), -1, 0)]
            while todo:
                node, above, side = todo.pop()
                inner = node.getClass().getSimpleName() == "InternalNode"
                if above >= 0:
                    rows[above][2 + side] = len(rows)
                split = node.split() if inner else None
                rows.append([split.featureIndex() if inner else -1, split.threshold() if inner else 0.0, 0, 0, node.prediction()])
                if inner:
                    todo += [(node.leftChild(), len(rows) - 1, 0), (node.rightChild(), len(rows) - 1, 1)]
            table = np.array(rows, float)
            trees.append((table[:, 0].astype(int), table[:, 1], table[:, 2:4].astype(int), table[:, 4]))
        return cls(trees, list(model.treeWeights))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        total = np.zeros(len(features))
        for (feature, threshold, child, value), weight in zip(self.trees, self.weights):
            at = np.zeros(len(features), int)
            while (inner := feature[at] >= 0).any():
                rows = np.flatnonzero(inner)
                node = at[rows]
                right = features[rows, feature[node]] > threshold[node]
                at[rows] = child[node, right.astype(int)]
            total += weight * value[at]
        return 2 * total


def kept_nodes(nodes: list[Node], odds: np.ndarray) -> np.ndarray:
    """The best set of nodes in which every kept node has a kept parent.

    A node is worth its log-odds times its own text; dropping a node drops all below it.
    """
    value = odds * np.array([node.own for node in nodes])
    for number in range(len(nodes) - 1, 0, -1):
        if odds[number] < 0 and (nodes[number].names | {nodes[number].tag}) & FURNITURE:
            value[number] = -1.0
        value[nodes[number].parent] += max(value[number], 0.0)
    keep = value > 0
    for number, node in enumerate(nodes[1:], 1):
        keep[number] &= keep[node.parent]
    return keep


def fit_extractor(pages: DataFrame, most: int = FIT_PAGES) -> BoostedTrees | None:
    """Learn the trees from about ``most`` of the pages, chosen by a hash of their html; None without any."""
    rows = pages.where("html IS NOT NULL AND html != ''").select("html")
    share = most / max(rows.count(), 1)
    drawn = rows.where(F.pmod(F.xxhash64("html"), F.lit(1 << 40)) < int((1 << 40) * min(share, 1.0)))

    def describe(batches):
        for batch in batches:
            features, labels = [np.zeros((0, 14))], [np.zeros(0, int)]
            for page in batch.column(0).to_pylist():
                nodes, _ = parse_page(page)
                features.append(node_features(nodes))
                labels.append(declared_content(nodes))
            features, labels = np.concatenate(features), np.concatenate(labels)
            clear = labels >= 0
            values = pa.array(list(features[clear]), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([values, pa.array(labels[clear].astype(float))], ["features", "label"])

    table = save(drawn.mapInArrow(describe, "features array<double>, label double"), "nodes")
    if table.select("label").distinct().count() < 2:
        return None
    learner = GBTClassifier(maxIter=8, maxDepth=4, seed=7, stepSize=0.5)
    return BoostedTrees.of(learner.fit(table.select(array_to_vector("features").alias("features"), "label")))


def content_odds(nodes: list[Node], trees: BoostedTrees | None) -> np.ndarray:
    """Log-odds of each node: never in favour of declared furniture nor against declared content; the trees judge the rest."""
    declared = declared_content(nodes)
    if trees is None:
        return np.where(declared == 0, -1.0, 1.0)
    odds = trees.log_odds(node_features(nodes))
    return np.where(declared == 0, np.minimum(odds, -1.0), np.where(declared == 1, np.maximum(odds, 1.0), odds))


def main_text(page: str | None, trees: BoostedTrees | None) -> str:
    """Text blocks of the main content, one to a line; empty if there are none."""
    if not page:
        return ""
    nodes, blocks = parse_page(page)
    keep = kept_nodes(nodes, content_odds(nodes, trees))
    return "\n".join(text for node, text in blocks if keep[node])


def extract_main_text(pages: DataFrame, trees: BoostedTrees | None) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page.

    Every input row gives one row. A null or empty page, and one without main content, has an empty text.
    Character references are decoded, white space within a block becomes one space and blocks are joined by
    a line feed. Without trees, what a page declares as furniture is dropped and the rest kept.
    """
    shared = pages.sparkSession.sparkContext.broadcast(trees)

    def scan(batches):
        for batch in batches:
            texts = [main_text(page, shared.value) for page in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(scan, "page_id long, url string, text string")
