"""Main text of HTML pages, by boosted trees over page elements.

Every element and every run of text is a node with features: how dense its text
is, how much of it is linked, which words its tag and attributes hold, how deep it
stands and how it compares with its siblings. Gradient-boosted trees score each node.
A node can only be kept with all nodes above it, and of all choices of that kind the one
with the best total score is taken, so no kept text stands in a dropped part.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from math import log1p

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.page_layouts import MARK, training_pages

TRAINING_PAGES = 600
TREES, TREE_DEPTH = 20, 5

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
NO_TEXT = frozenset("script style template noscript title textarea select button iframe object svg canvas annotation".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var "
    "math mfrac mi mn mo mover mroot mrow ms msqrt mstyle msub msubsup msup mtext munder munderover semantics".split())
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr "
    "main menu nav ol p pre section table ul".split())
REPLACES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
# What cannot stand in an element without text ends it, if its end tag was forgotten.
ENDS_SILENCE = {"button": ENDS_PARAGRAPH - {"div"}, "select": ENDS_PARAGRAPH | {"li", "td", "th", "tr", "input", "button", "a"}}
KINDS = {"p": 1, "blockquote": 1, "pre": 1, "h1": 2, "h2": 2, "h3": 2, "h4": 2, "h5": 2, "h6": 2, "ul": 3, "ol": 3, "li": 4,
         "table": 5, "tr": 5, "td": 5, "th": 5, "header": 6, "#text": 7}

# Words in tag, class, id and role names that speak against and for main text.
AGAINST = frozenset(
    "ad ads advert advertisement alert aside banner breadcrumb breadcrumbs comment comments consent cookie copyright "
    "disqus footer form login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "recommended related reply respond responses search share sidebar signup social sponsor sponsored subscribe toolbar "
    "topnav widget".split())
SPEAKS_FOR = frozenset("article articlebody content entry main post story text".split())
NAME_PART = re.compile(r"[a-z]+")
STOPS = re.compile(r"[.,;:!?]")


class PageTree(HTMLParser):
    """Elements that form blocks, and runs of text between their borders."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.tag, self.against, self.speaks_for = [-1], ["#root"], [0], [0]
        self.text: dict[int, list[str]] = {}
        self.linked: dict[int, int] = {}
        self.open: list[tuple[str, int]] = [("#root", 0)]
        self.opened = Counter()
        self.run, self.silent, self.hidden, self.in_link = -1, None, [], 0
        self.feed(html)
        self.close()

    def _node(self, tag: str, names: set[str]) -> int:
        self.parent.append(self.open[-1][1])
        self.tag.append(tag)
        self.against.append(len(names & AGAINST))
        self.speaks_for.append(len(names & SPEAKS_FOR))
        return len(self.tag) - 1

    def parse_marked_section(self, i, report=1):
        """``<![`` outside of XML is a comment up to the next ``>``, whatever follows."""
        return self.parse_bogus_comment(i, 0)

    def _open(self, tag: str, node: int) -> None:
        self.open.append((tag, node))
        self.opened[tag] += 1

    def _close(self, depth: int) -> None:
        self.in_link -= sum(tag == "a" for tag, _ in self.open[depth:])
        self.opened.subtract(tag for tag, _ in self.open[depth:])
        del self.open[depth:]
        self.run = -1

    def _close_last(self, tags: set[str], within: frozenset[str] = frozenset()) -> None:
        """Close the last open element of ``tags``, unless one of ``within`` is in between."""
        if not any(self.opened[tag] for tag in tags):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.open[depth][0]
            if tag in tags:
                self._close(depth)
            if tag in tags or tag in within:
                return

    def _close_inline(self, tag: str) -> None:
        """An inline element ends within its block, and the run of text goes on."""
        if not self.opened[tag]:
            return
        for depth in range(len(self.open) - 1, 0, -1):
            found = self.open[depth][0]
            if found == tag:
                del self.open[depth]
                self.opened[tag] -= 1
                self.in_link -= tag == "a"
            if found == tag or found not in INLINE:
                return

    def handle_starttag(self, tag, attrs):
        if self.silent and tag in ENDS_SILENCE.get(self.silent, ()):
            self.silent = None
        if self.silent:
            if tag not in VOID:
                self.hidden.append(tag)
            return
        if tag in NO_TEXT:
            self.silent, self.hidden = tag, []
        elif tag == "br":
            self.handle_data(" ")
        elif tag in INLINE:
            self._open(tag, self.open[-1][1])
            self.in_link += tag == "a"
        else:
            self.run = -1
            if tag in VOID:
                return
            if tag in ENDS_PARAGRAPH:
                self._close_last({"p"}, frozenset(("td", "th", "li", "div", "section", "article")))
            elif tag in REPLACES:
                self._close_last(REPLACES[tag], frozenset(("ul", "ol", "dl", "table")))
            names = {tag}
            for key, value in attrs:
                if value and key in ("class", "id", "role", "itemprop"):
                    names.update(NAME_PART.findall(value.lower()))
            self._open(tag, self._node(tag, names))

    def handle_startendtag(self, tag, attrs):
        if tag not in NO_TEXT:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if self.silent:
            if tag in self.hidden:
                del self.hidden[len(self.hidden) - 1 - self.hidden[::-1].index(tag):]
                return
            # The end of an element around it ends an element whose end tag was forgotten.
            closed = tag == self.silent
            if not closed and not self.opened[tag]:
                return
            self.silent = None
            if closed:
                return
        if tag in INLINE:
            self._close_inline(tag)
        elif tag not in VOID:
            self._close_last({tag})

    def handle_data(self, data):
        if self.silent:
            return
        if self.run < 0:
            if data.isspace():
                return
            self.run = self._node("#text", set())
            self.text[self.run], self.linked[self.run] = [], 0
        self.text[self.run].append(data)
        self.linked[self.run] += len(data) * (self.in_link > 0)


def node_features(tree: PageTree) -> np.ndarray:
    """One row per node. Children follow their parents, so sums over subtrees run
    backwards and what stands above runs forwards."""
    n, parent = len(tree.tag), [0, *tree.parent[1:]]
    chars, links, stops, nodes = [0] * n, [0] * n, [0] * n, [1] * n
    for i, pieces in tree.text.items():
        text = "".join(pieces)
        chars[i], links[i], stops[i] = len(text), tree.linked[i], len(STOPS.findall(text))
    ahead, seen = [0] * n, 0
    for i in range(n):
        ahead[i] = seen
        seen += chars[i]
    children, place = [0] * n, [0] * n
    depth, against, speaks_for = [0] * n, [0] * n, [0] * n
    for i in range(1, n):
        p = parent[i]
        place[i] = children[p]
        children[p] += 1
        depth[i] = depth[p] + 1
        against[i] = against[p] + tree.against[p]
        speaks_for[i] = speaks_for[p] + tree.speaks_for[p]
    for i in range(n - 1, 0, -1):
        p = parent[i]
        chars[p] += chars[i]
        links[p] += links[i]
        stops[p] += stops[i]
        nodes[p] += nodes[i]
    total = max(1, chars[0])
    rows = [(
        depth[i], log1p(chars[i]), links[i] / max(1, chars[i]), stops[i] / max(1, chars[i]), log1p(chars[i] / nodes[i]),
        log1p(nodes[i]), chars[i] / total, tree.against[i], against[i], tree.speaks_for[i], speaks_for[i],
        KINDS.get(tree.tag[i], 0), KINDS.get(tree.tag[parent[i]], 0), place[i] / max(1, children[parent[i]]),
        log1p(children[parent[i]]), log1p((chars[parent[i]] - chars[i]) / max(1, children[parent[i]])), ahead[i] / total)
        for i in range(n)]
    return np.array(rows, dtype=np.float64)


def keep_best_subtree(parent: list[int], scores: list[float]) -> list[bool]:
    """The choice of nodes with the greatest sum of scores in which every kept
    node's parent is kept too. The root is always kept."""
    gain = list(scores)
    for i in range(len(parent) - 1, 0, -1):
        if gain[i] > 0:
            gain[parent[i]] += gain[i]
    kept = [True] * len(parent)
    for i in range(1, len(parent)):
        kept[i] = kept[parent[i]] and gain[i] > 0
    return kept


class BoostedTrees:
    """A fitted Spark model as arrays, to score nodes inside tasks."""

    BRANCH = re.compile(r"If \(feature (\d+) <= (\S+)\)")

    def __init__(self, description: str):
        self.trees: list[tuple[float, list[list[float]]]] = []
        lines = [x.strip() for x in description.splitlines()]
        for at, line in enumerate(lines):
            if line.startswith("Tree "):
                nodes: list[list[float]] = []
                self._read(lines, at + 1, nodes)
                self.trees.append((float(line.split("weight ")[1].rstrip("):")), nodes))

    def _read(self, lines: list[str], at: int, nodes: list[list[float]]) -> int:
        """Add the node described from line ``at`` on: feature (-1: leaf), threshold
        or value, left and right child. Returns the line after it."""
        own = len(nodes)
        branch = self.BRANCH.match(lines[at])
        if not branch:
            nodes.append([-1, float(lines[at].removeprefix("Predict: ")), own, own])
            return at + 1
        nodes.append([int(branch[1]), float(branch[2]), own + 1, 0])
        at = self._read(lines, at + 1, nodes)
        nodes[own][3] = len(nodes)
        return self._read(lines, at + 1, nodes)

    def scores(self, features: np.ndarray) -> np.ndarray:
        total, rows = np.zeros(len(features)), np.arange(len(features))
        for weight, nodes in self.trees:
            table = np.array(nodes)
            feature, left, right = (table[:, c].astype(int) for c in (0, 2, 3))
            at = np.zeros(len(features), int)
            for _ in range(TREE_DEPTH):
                low = features[rows, feature[at]] <= table[at, 1]
                at = np.where(low, left[at], right[at])
            total += weight * table[at, 1]
        return total


def fit_page_model(spark: SparkSession, pages: int = TRAINING_PAGES, seed: int = 5) -> BoostedTrees:
    """Trees fitted on the nodes of ``pages`` made-up pages. A node counts as main
    text if it holds any, since it must then be kept."""
    features, labels = [], []
    for html in training_pages(pages, seed):
        tree = PageTree(html)
        label = [0.0] * len(tree.tag)
        for i, pieces in tree.text.items():
            words = "".join(pieces).split()
            label[i] = float(sum(w.rstrip(".,").endswith(MARK) for w in words) * 2 > len(words))
            plain = "".join(pieces).replace(MARK, "")
            tree.linked[i] = tree.linked[i] * len(plain) // max(1, len("".join(pieces)))
            tree.text[i] = [plain]
        for i in range(len(label) - 1, 0, -1):
            label[tree.parent[i]] = max(label[tree.parent[i]], label[i])
        features.append(node_features(tree))
        labels += label
    rows = list(zip(np.concatenate(features).tolist(), labels, strict=True))
    nodes = spark.createDataFrame(rows, "features array<double>, label double").coalesce(2)
    model = GBTClassifier(maxIter=TREES, maxDepth=TREE_DEPTH, stepSize=0.3, seed=seed).fit(
        nodes.select(array_to_vector("features").alias("features"), "label"))
    return BoostedTrees(model.toDebugString)


def main_text(tree: PageTree, scores: np.ndarray) -> str:
    kept = keep_best_subtree(tree.parent, scores.tolist())
    return " ".join(" ".join("".join(pieces).split()) for i, pieces in tree.text.items() if kept[i])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per row of ``pages`` (``page_id``, ``url``, ``html``; others are
    ignored): ``page_id``, ``url``, ``text`` and ``n_chars``.

    ``text`` is the article: character references decoded, white space in a block
    turned into one blank, blocks joined in page order by one blank. Null, empty and
    unreadable markup give an empty text. Whole pages are read; repeated rows stay.
    The model is fitted on ``TRAINING_PAGES`` made-up pages, whatever the input.
    """
    model = fit_page_model(pages.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 64):
                part = batch.iloc[start : start + 64]
                trees = [PageTree(html or "") for html in part["html"]]
                features = [node_features(tree) for tree in trees]
                scores = np.split(model.scores(np.concatenate(features)), np.cumsum([len(x) for x in features])[:-1])
                texts = [main_text(tree, s) for tree, s in zip(trees, scores, strict=True)]
                yield pd.DataFrame({"page_id": part["page_id"].astype("Int64"), "url": part["url"], "text": texts,
                                    "n_chars": [len(t) for t in texts]})

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInPandas(
        run, "page_id long, url string, text string, n_chars long")
