"""Main text of web pages, chosen node by node with gradient-boosted trees.

A page becomes a tree of elements.  Trees score each element from its text and
link density, attribute words, depth and neighbours.  Decoding then goes from the
root down: an element is kept or dropped as a whole where its own score beats the
best choice among its descendants, so no kept element lies in a dropped one.

There are no hand-labelled pages.  The training pages are laid out anew from the
paragraphs of real ones, with menus, notices, comments and other extras in known
places, so each element's label is known.
"""

from __future__ import annotations

import html
import random
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# A quote opens a value only after "="; elsewhere it is part of a name or value, as in browsers.
ATTRIBUTES = r"""((?:=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)|[^>=]++|=)*+)"""
TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|template|noscript|iframe|textarea|title)\b[^>]*>.*?(?:</\1\s*>|$)"
    rf"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*){ATTRIBUTES}>|<[!?/][^>]*>", re.DOTALL | re.IGNORECASE)
# A slash at the end of an unquoted value does not close the element.
SLASH_IN_VALUE = re.compile(r"=\s*[^\s\"'>]+/$")
ATTRIBUTE_WORDS = re.compile(r"(?:class|id|role|aria-label|itemprop)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
WORDS = re.compile(r"[A-Za-z][a-z]*")
SPACE = re.compile(r"\s+")
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set("""address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
BLOCKS_BUT_P = frozenset(BLOCKS - {"p"})
# Elements that are kept or dropped; all others go with the one around them.
CHOSEN = BLOCKS | {"dialog", "button", "label", "head"}
# An open element of the value ends when the key begins.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
SCORED_TOGETHER = 64

# Tags and attribute words that say what an element is for.
TAG_GROUPS = ("article main", "nav menu", "footer", "header", "aside", "form button select input label fieldset",
              "p", "h1 h2 h3 h4 h5 h6", "ul ol li dl dt dd", "table tbody thead tr td th", "div section", "a", "body html",
              "blockquote pre figure figcaption", "dialog head")
ATTRIBUTE_GROUPS = (
    "article content post entry story main text body", "nav menu navbar navigation breadcrumb breadcrumbs toc pager",
    "footer foot copyright legal", "header masthead banner top logo", "sidebar aside side widget rail related recommended",
    "ad ads advert adverts advertisement sponsor sponsored promo promoted", "comment comments reply replies discussion respond",
    "cookie cookies consent notice notices alert gdpr popup modal overlay newsletter subscribe signup paywall",
    "share social sharing follow tags tag meta byline author date", "form search login input")
TAG_OF = {t: i for i, g in enumerate(TAG_GROUPS) for t in g.split()}
ATTRIBUTE_OF = {w: i for i, g in enumerate(ATTRIBUTE_GROUPS) for w in g.split()}


class Node:
    __slots__ = ("tag", "parts", "groups", "depth", "chars", "link_chars", "nodes", "stops", "label", "parent", "in_link",
                 "block", "inner")

    def __init__(self, tag: str, attributes: str, depth: int, parent: Node | None):
        self.tag, self.depth, self.parent = tag, depth, parent
        self.parts: list = []       # texts and child nodes in page order
        words = WORDS.findall(" ".join(ATTRIBUTE_WORDS.findall(attributes)) if attributes else "")
        self.groups = {ATTRIBUTE_OF[w] for w in map(str.lower, words) if w in ATTRIBUTE_OF}
        self.chars = self.link_chars = self.stops = 0
        self.nodes = 1
        self.label = "data-main=1" in attributes
        self.in_link = tag == "a" or (parent is not None and parent.in_link)
        self.inner: list[Node] = []     # the next elements below that are kept or dropped on their own
        self.block = self
        if parent is not None:
            parent.parts.append(self)
            if tag in CHOSEN:
                parent.block.inner.append(self)
            else:
                self.block = parent.block

    def add_text(self, text: str) -> None:
        self.parts.append(text)
        self.chars += len(text)
        self.link_chars += len(text) * self.in_link
        self.stops += text.count(". ") + text.count(", ")


class OpenNodes(list):
    """The open elements, outermost first, with the number of each tag."""

    def __init__(self, root: Node):
        super().__init__([root])
        self.count: Counter[str] = Counter()

    def open(self, node: Node) -> None:
        self.append(node)
        self.count[node.tag] += 1

    def close(self, tag: str, within: frozenset = frozenset()) -> None:
        """Ends the innermost ``tag`` and what is open in it, unless one of ``within`` lies between."""
        if self.count[tag]:
            at = next(i for i in range(len(self) - 1, -1, -1) if i == 0 or self[i].tag == tag or self[i].tag in within)
            if at and self[at].tag == tag:
                self.count.subtract(n.tag for n in self[at:])
                del self[at:]


def parse(page: str) -> list[Node]:
    """All elements, parents first; scripts, styles, drawings, comments and the title are left out."""
    root = Node("html", "", 0, None)
    nodes, open_nodes, at = [root], OpenNodes(root), 0
    for m in TOKEN.finditer(page):
        drawing = open_nodes.count["svg"] > 0
        if m.start() > at and not drawing:
            open_nodes[-1].add_text(page[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag or (drawing and tag not in BLOCKS and tag != "svg"):
            continue
        if m[2]:
            open_nodes.close(tag)
            continue
        if tag in VOID:
            open_nodes[-1].add_text(" ")
            continue
        if tag in BLOCKS:       # a block ends an open paragraph, as in browsers
            open_nodes.close("p", BLOCKS_BUT_P)
            open_nodes.close("svg")
        if tag in ENDS and open_nodes[-1].tag in ENDS[tag]:
            open_nodes.close(open_nodes[-1].tag)
        node = Node(tag, m[4], len(open_nodes), open_nodes[-1])
        nodes.append(node)
        if not m[4].endswith("/") or SLASH_IN_VALUE.search(m[4]):
            open_nodes.open(node)
    if at < len(page) and not open_nodes.count["svg"]:
        open_nodes[-1].add_text(page[at:])
    for node in reversed(nodes[1:]):
        above = node.parent
        above.chars += node.chars
        above.link_chars += node.link_chars
        above.stops += node.stops
        above.nodes += node.nodes
    return nodes


N_BASE = 10
N_FEATURES = N_BASE + 2 * len(TAG_GROUPS) + 2 * len(ATTRIBUTE_GROUPS)


def blocks_of(parsed: list[Node]) -> tuple[list[Node], np.ndarray]:
    """Elements that are blocks, parents first, and their features."""
    root = parsed[0]
    nodes, rows, present = [n for n in parsed if n.block is n], [], []
    place = {id(child): (node, i) for node in nodes for i, child in enumerate(node.inner)}
    around: dict[int, tuple[set, set]] = {}     # tag and attribute groups of the blocks around each block
    for node in nodes:
        outer, index = place.get(id(node), (None, 0))
        siblings, outer_chars = (len(outer.inner), outer.chars) if outer else (1, root.chars)
        tags, groups = around.get(id(outer), (set(), set()))
        rows.append((node.chars, node.link_chars / (node.chars + 1), node.chars / node.nodes,
                     node.stops / (node.chars + 1), node.depth, siblings, index / siblings,
                     node.chars / (outer_chars + 1), node.nodes, node.chars / (root.chars + 1)))
        at = len(rows) * N_FEATURES - N_FEATURES + N_BASE
        own = {TAG_OF[node.tag]} if node.tag in TAG_OF else set()
        for offset, found in ((0, own), (len(TAG_GROUPS), tags), (2 * len(TAG_GROUPS), node.groups),
                              (2 * len(TAG_GROUPS) + len(ATTRIBUTE_GROUPS), groups)):
            present.extend([at + offset + f for f in found])
        around[id(node)] = tags | own, groups | node.groups
    features = np.zeros((len(nodes), N_FEATURES), np.float32)
    features[:, :N_BASE] = rows
    features.ravel()[present] = 1
    return nodes, features


# Pulls the values of small leaves to zero.
SHRINK = 5


class BoostedTrees:
    """Gradient-boosted regression trees for a yes-or-no label, on binned features."""

    def __init__(self, trees: int = 30, depth: int = 4, rate: float = 0.2, bins: int = 32):
        self.trees, self.depth, self.rate, self.bins = trees, depth, rate, bins

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        self.edges = [np.unique(np.quantile(c, np.linspace(0, 1, self.bins + 1)[1:-1])) for c in x.T]
        binned = np.stack([np.searchsorted(e, c) for e, c in zip(self.edges, x.T, strict=True)], 1)
        score, self.forest = np.zeros(len(y)), []
        for _ in range(self.trees):
            p = 1 / (1 + np.exp(-score))
            # a full binary tree: (feature, edge) for inner nodes, then leaf values
            feature, edge = np.zeros(2 ** self.depth - 1, int), np.full(2 ** self.depth - 1, np.inf)
            leaf_of, value = np.zeros(len(y), int), np.zeros(2 ** (self.depth + 1) - 1)
            gradient, weight = y - p, p * (1 - p) + 1e-6
            for node in range(len(value)):
                own = leaf_of == node
                if not own.any():
                    continue
                g, h = gradient[own], weight[own]
                value[node] = g.sum() / (h.sum() + SHRINK)
                if node >= len(feature):
                    continue
                best = self._split(binned[own], g, h)
                if best:
                    feature[node], k = best
                    edge[node] = self.edges[feature[node]][k]
                leaf_of[own] = 2 * node + 1 + (x[own, feature[node]] > edge[node])
            leaves = value[-(2 ** self.depth):] * self.rate
            self.forest.append((feature, edge, leaves))
            score += leaves[leaf_of - len(feature)]
        return self

    def _split(self, binned: np.ndarray, g: np.ndarray, h: np.ndarray) -> tuple[int, int] | None:
        best, choice = 1e-3 + g.sum() ** 2 / (h.sum() + SHRINK), None
        for f, edges in enumerate(self.edges):
            left_g = np.bincount(binned[:, f], g, len(edges) + 1).cumsum()[:-1]
            left_h = np.bincount(binned[:, f], h, len(edges) + 1).cumsum()[:-1]
            gain = left_g ** 2 / (left_h + SHRINK) + (g.sum() - left_g) ** 2 / (h.sum() - left_h + SHRINK)
            if len(gain) and gain.max() > best:
                best, choice = gain.max(), (f, int(gain.argmax()))
        return choice

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of each row."""
        score, rows = np.zeros(len(x)), np.arange(len(x))
        for feature, edge, leaves in self.forest:
            node = np.zeros(len(x), int)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > edge[node])
            score += leaves[node - len(feature)]
        return score


def choose(nodes: list[Node], scores: np.ndarray) -> set[int]:
    """Ids of the kept nodes: the labelling of the tree that the scores favour most.

    Each text belongs to its nearest block, which is kept or dropped; below a dropped
    block everything is dropped, so no two choices contradict each other.
    """
    score = {id(n): s for n, s in zip(nodes, scores, strict=True)}
    total: dict[int, float] = {}
    for node in reversed(nodes):
        # gain of entering this block: its own evidence and the best of what lies in it
        total[id(node)] = score[id(node)] + sum(max(0.0, total[id(c)]) for c in node.inner)
    kept, todo = set(), [nodes[0]]
    while todo:
        node = todo.pop()
        kept.add(id(node))
        todo.extend(c for c in node.inner if total[id(c)] > 0)
    return kept


def page_texts(pages: list[str], model: BoostedTrees) -> list[str]:
    """The main text of each page; the pages are scored together."""
    trees = [blocks_of(parse(p)) for p in pages]
    scores = model.predict(np.concatenate([f for _, f in trees]))
    ends = np.cumsum([len(n) for n, _ in trees])
    return [_text_of(nodes, s) for (nodes, _), s in zip(trees, np.split(scores, ends[:-1]), strict=True)]


def _text_of(nodes: list[Node], scores: np.ndarray) -> str:
    """Blocks of the main text in page order, one per line."""
    kept = choose(nodes, scores)
    lines: list[str] = []
    line: list[str] = []

    def end_line() -> None:
        text = SPACE.sub(" ", html.unescape("".join(line))).strip()
        if text:
            lines.append(text)
        line.clear()

    todo = [(nodes[0], iter(nodes[0].parts))]
    while todo:
        node, parts = todo[-1]
        part = next(parts, None)
        if isinstance(part, str):
            line.append(part)
            continue
        if part is None:
            todo.pop()
        elif part.block is not part or id(part) in kept:
            todo.append((part, iter(part.parts)))
        if (part or node).block is (part or node):      # a block begins, ends or is left out
            end_line()
    return "\n".join(lines)


def lay_out(paragraphs: list[str], rng: random.Random) -> str:
    """A training page: real paragraphs in one of many layouts, main blocks marked."""
    def text(most: int) -> str:
        words = rng.choice(paragraphs).split()
        start = rng.randrange(len(words))
        return html.escape(" ".join(words[start:start + rng.randint(1, most)]))

    def extra(tags: str, words: str, kind: str) -> str:
        name = rng.choice(words.split())
        mark = rng.choice([f' class="{name}"', f' id={name}', f' class="box {name}-area"'])
        tag = rng.choice(tags.split())
        if tag not in ("div", "section", "ul"):
            mark = rng.choice(["", mark])
        links = "".join(f'<li><a href="/{i}">{text(3)}</a></li>' for i in range(rng.randint(2, 8)))
        body = {"links": f"<ul>{links}</ul>", "text": text(30), "p": f"<p>{text(40)}</p>" * rng.randint(1, 4),
                "form": f"<label>{text(3)}</label><input name=q><button>{text(2)}</button>"}[kind]
        return f"<{tag}{mark}>{body}</{tag}>"

    before = [extra("nav div", ATTRIBUTE_GROUPS[1], "links"), extra("header div", ATTRIBUTE_GROUPS[3], "text"),
              extra("div aside", ATTRIBUTE_GROUPS[5], "text"), extra("div dialog", ATTRIBUTE_GROUPS[7], rng.choice(["text", "p"])),
              extra("form div", ATTRIBUTE_GROUPS[9], "form")]
    after = [extra("footer div", ATTRIBUTE_GROUPS[2], rng.choice(["text", "links"])),
             extra("aside div", ATTRIBUTE_GROUPS[4], rng.choice(["links", "p"])),
             extra("section div", ATTRIBUTE_GROUPS[6], "p"), extra("div ul", ATTRIBUTE_GROUPS[8], "links")]
    before, after = (rng.sample(x, rng.randint(0, len(x))) for x in (before, after))
    inside = rng.choice([[], [], rng.sample(before + after, min(1, len(before + after)))])
    mark = "data-main=1"
    # a paragraph of a word or two is main text as well
    shown = [p if rng.random() < 0.7 else " ".join(p.split()[:rng.randint(1, 6)]) for p in paragraphs]
    main = [f"<{t} {mark}>{html.escape(p)}</{t}>" for p in shown
            for t in rng.choices(["p", "li", "blockquote", "div", "h2"], [20, 1, 1, 2, 2])]
    main[rng.randrange(len(main) + 1):0] = inside
    if rng.random() < 0.7:
        main.insert(0, f"<h1 {mark}>{text(12)}</h1>")
    tag = rng.choice(["article", "article", "main", "div", "section"])
    name = "" if tag in ("article", "main") and rng.random() < 0.6 else f" class={rng.choice(ATTRIBUTE_GROUPS[0].split())}"
    body = "".join(before) + f"<{tag}{name} {mark}>{''.join(main)}</{tag}>" + "".join(after)
    if rng.random() < 0.4:
        body = f"<div {mark}>{body}</div>"
    return f"<html><head></head><body {mark}>{body}</body></html>"


def train(pages: list[str], layouts: int = 800, seed: int = 8) -> BoostedTrees:
    """Trees fitted on ``layouts`` training pages made from the paragraphs of ``pages``."""
    rng = random.Random(seed)
    texts = []
    for page in pages:
        found = [SPACE.sub(" ", html.unescape(re.sub("<[^>]*>", " ", p))).strip()[:600]
                 for p in re.findall(r"<p\b[^>]*>(.+?)</p>", page, re.DOTALL)]
        if found := [p for p in found if p]:
            texts.append(found[:30])
    texts = texts or [["A plain paragraph with a few words, and some more. It ends here."]]
    x, y = [], []
    for _ in range(layouts):
        nodes, features = blocks_of(parse(lay_out(rng.choice(texts), rng)))
        x.append(features)
        y.extend(n.label or n.tag == "html" for n in nodes)
    return BoostedTrees().fit(np.concatenate(x), np.array(y, float))


def extract_text(pages: DataFrame, column: str = "html", keep: tuple[str, ...] = ("page_id", "url"),
                 sample: int = 200) -> DataFrame:
    """Main text of each page: the ``keep`` columns, text and n_chars.

    The trees learn from the paragraphs of ``sample`` pages.  NULL or empty html has an
    empty text, as has a page without main text.  Broken markup is read as browsers
    do in the common cases, at any depth; no part of a page is cut off.  No shuffle.
    """
    shown = pages.select(column).filter(f"length({column}) between 500 and 50000").limit(sample)
    model = train([r[0] for r in shown.collect()])
    fields = ", ".join(f"{c} {pages.schema[c].dataType.simpleString()}" for c in keep)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for at in range(0, batch.num_rows, SCORED_TOGETHER):
                texts += page_texts([v or "" for v in batch.column(column)[at:at + SCORED_TOGETHER].to_pylist()], model)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                [*keep, "text", "n_chars"])

    return pages.select(*keep, column).mapInArrow(extract, f"{fields}, text string, n_chars long")
