"""Extract the main text of web pages by labelling their text blocks with a minimum cut.

A page is cut into text blocks.  For each block a classifier adds up what its text and the names of the
elements around it say: the logarithm of the odds that it is content.  That becomes the block's capacity
towards the source (content) or the sink (boilerplate).  Neighbouring blocks and blocks of one parent
element are tied by edges, so the minimum cut labels whole regions instead of single blocks, and can
overrule a misleading name.  What texts say is learnt from blocks whose elements tell what they hold, so
pages built of plain ``div``s are judged as well.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)"""
                     r"""((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>""", re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements whose text is never shown as text.
_SILENT = {"script", "style", "noscript", "template", "svg", "head", "title", "textarea", "select", "iframe",
           "object", "canvas", "math", "button"}
_RAW = {"script", "style", "title", "textarea", "iframe", "noscript", "template"}
#: Elements that can stand in a head; any other one ends it, as its end tag may be left out.
_IN_HEAD = {"base", "basefont", "bgsound", "head", "link", "meta", "noframes", "noscript", "script", "style", "template",
            "title"}
_INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font",
           "i", "img", "input", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span",
           "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_CONTAINERS = {"article", "aside", "blockquote", "body", "details", "dialog", "div", "dl", "figure", "footer", "form",
               "header", "main", "menu", "nav", "ol", "section", "table", "ul"}
_CONTENT_TAGS = {"article", "main"}
_OTHER_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav"}
_CONTENT_NAMES = {"article", "content", "entry", "main", "post", "story"}
_OTHER_NAMES = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "consent", "cookie",
                "cookies", "footer", "login", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
                "pagination", "popup", "promo", "promoted", "related", "search", "share", "sharing", "sidebar",
                "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
_COMMENT_NAMES = {"comment", "comments", "disqus", "replies", "reply"}
#: Words that make a name the state of an element, such as "no-sidebar" or "share-enabled".
_STATES = {"disabled", "enabled", "has", "hidden", "hide", "is", "no", "not", "off", "on", "show", "with", "without"}

#: What names add to the logarithm of a block's odds to be content.  Comments read like articles, so
#: only their names can tell them and no text outweighs those.
CONTENT_NAMED = 2.5
OTHER_NAMED = -3.5
COMMENT_NAMED = -12.0
#: Least and most that a block's text can add.
TEXT_ODDS = (-6.0, 2.5)
#: Capacity of the ties between blocks.
NEXT_TO = 0.25
SAME_PARENT = 0.25
#: Pages to learn from; more are thinned out evenly by a hash of their text.
SAMPLE = 2_000


@dataclass
class Block:
    """``told`` is what the names of the elements around the text add to its odds; 0 if none tells."""

    text: str
    told: float
    parent: int
    linked: float
    heading: bool


def _tells(tag: str, attributes: str, inside: float) -> float:
    """What an element says of its text; ``inside`` is what the elements around it say.

    An element that says nothing passes on what those around it say.  Names of both kinds cancel each other
    out, as do an article and something else around it; then only the text and its ties decide.
    """
    content = other = comment = False
    if "=" in attributes and tag != "body":
        for match in _NAMES.finditer(attributes):
            for name in (match[1] or match[2] or match[3] or "").split():
                parts = {part.lower() for part in _NAME_PARTS.findall(name)}
                if parts & _STATES:
                    continue
                if parts & _COMMENT_NAMES:
                    comment = True
                elif parts & _OTHER_NAMES:
                    other = True
                elif parts & _CONTENT_NAMES:
                    content = True
    if comment or inside <= COMMENT_NAMED:
        return COMMENT_NAMED
    if tag in _OTHER_TAGS or (tag == "header" and inside <= 0):
        return OTHER_NAMED
    if tag in _CONTENT_TAGS:
        content, other = True, other or inside < 0
    if other:
        return 0.0 if content else OTHER_NAMED
    return CONTENT_NAMED if content and inside >= 0 else inside


def cut_blocks(page: str | None) -> list[Block]:
    """The text blocks of a page in order, character references decoded and white space joined."""
    page = page or ""
    blocks: list[Block] = []
    stack: list[tuple[str, float, int]] = [("", 0.0, 0)]  # open elements: tag, what it tells, number
    parts: list[str] = []
    in_link = linked = heading = number = at = 0

    def close() -> None:
        nonlocal linked, in_link, heading
        if parts:
            raw = "".join(parts)
            text = " ".join((html.unescape(raw) if "&" in raw else raw).split())
            if text:
                blocks.append(Block(text, stack[-1][1], stack[-1][2], min(1.0, linked / len(text)), bool(heading)))
            parts.clear()
        linked = in_link = heading = 0

    silent = None
    inner: list[str] = []  # elements opened inside the silent one
    around: Counter[str] = Counter()  # elements open outside it
    while True:
        match = _MARKUP.search(page, at)
        text = page[at:match.start() if match else len(page)]
        if silent == "head" and text.strip():
            silent = None
        if text and not silent:
            parts.append(text)
            linked += len(text) * in_link
        if not match:
            break
        at = match.end()
        if not match[2]:
            continue
        tag, closes = match[2].lower(), bool(match[1])
        if silent == "head" and not closes and tag not in _IN_HEAD:
            silent = None
        if silent and (closes or tag not in _RAW):
            if not closes:
                if tag == silent in ("button", "select"):  # these don't nest: the next one ends the last
                    inner.clear()
                elif not match[3].endswith("/"):
                    inner.append(tag)
                continue
            if tag in inner:
                while inner.pop() != tag:
                    pass
                continue
            if tag != silent and not around[tag]:
                continue
            ended, silent = silent, None
            if tag == ended:
                continue
        if tag in _SILENT:
            if closes or match[3].endswith("/"):
                continue
            if tag in _RAW:  # their text may look like markup
                end = re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page)
            else:
                silent = tag
                inner.clear()
            continue
        around[tag] = max(around[tag] + (-1 if closes else 1), 0)
        if tag in _INLINE:
            if tag == "a":
                in_link = int(not closes)
            elif tag == "br":
                parts.append(" ")
            continue
        close()
        if tag not in _CONTAINERS:
            heading = int(not closes and tag in ("h1", "h2", "h3", "h4", "h5", "h6"))
        elif not closes:
            number += 1
            stack.append((tag, _tells(tag, match[3], stack[-1][1]), number))
        elif any(open_tag == tag for open_tag, _, _ in stack):
            while stack.pop()[0] != tag:
                pass
    close()
    return blocks


def _features(block: Block) -> list[float]:
    text = block.text
    words = text.count(" ") + 1
    return [1.0, min(np.log1p(words), 5.0) / 5, 0.0 if block.heading else block.linked, float(block.heading), float(text[-1] in ".!?:;\"'"),
            min(len(text) / words, 20) / 20, min(sum(map(text.count, "|©»›•·")), 3) / 3]


def minimum_cut(pull: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay on the source's side of a minimum cut.

    A node with a positive pull hangs on the source, one with a negative pull on the sink, each with
    that capacity; ``ties`` are edges that cost their weight if cut.  Flow is pushed along shortest
    paths, all paths of one length at a time.
    """
    n = len(pull)
    source, sink = n, n + 1
    to: list[int] = []
    room: list[float] = []
    out: list[list[int]] = [[] for _ in range(n + 2)]

    def edge(a: int, b: int, there: float, back: float) -> None:
        out[a].append(len(to))
        out[b].append(len(to) + 1)
        to.extend((b, a))
        room.extend((there, back))

    for node, value in enumerate(pull):
        edge(source, node, max(value, 0.0), 0.0)
        edge(node, sink, max(-value, 0.0), 0.0)
    for a, b, weight in ties:
        edge(a, b, weight, weight)
    while True:
        depth = [-1] * (n + 2)
        depth[source] = 0
        queue = deque([source])
        while queue:
            node = queue.popleft()
            for e in out[node]:
                if room[e] > 1e-9 and depth[to[e]] < 0:
                    depth[to[e]] = depth[node] + 1
                    queue.append(to[e])
        if depth[sink] < 0:
            return [d >= 0 for d in depth[:n]]
        tried = [0] * (n + 2)
        path: list[int] = []
        node = source
        while True:
            if node == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                path, node = [], source
                continue
            while tried[node] < len(out[node]):
                e = out[node][tried[node]]
                if room[e] > 1e-9 and depth[to[e]] == depth[node] + 1:
                    path.append(e)
                    node = to[e]
                    break
                tried[node] += 1
            else:
                if not path:
                    break
                node = to[path.pop() ^ 1]
                tried[node] += 1


def main_text(page: str | None, weights: np.ndarray) -> str:
    """The page's content blocks, one a line; empty for a null page or one without content."""
    blocks = cut_blocks(page)
    if not blocks:
        return ""
    odds = np.array([_features(b) for b in blocks]) @ weights
    pull = [b.told + float(o) for b, o in zip(blocks, np.clip(odds, *TEXT_ODDS), strict=True)]
    if min(pull) < 0 < max(pull):
        ties, last = [], {}
        for i, block in enumerate(blocks):
            if i:
                ties.append((i - 1, i, NEXT_TO))
            if block.parent in last:
                ties.append((last[block.parent], i, SAME_PARENT))
            last[block.parent] = i
        content = minimum_cut(pull, ties)
    else:
        content = [p > 0 for p in pull]
    return "\n".join(b.text for b, keep in zip(blocks, content, strict=True) if keep)


#: Weights of ``_features`` where no page tells content from the rest: long, unlinked blocks are content.
_DEFAULT = np.array([-2.5, 5.0, -4.0, 0.5, 1.0, 0.0, -2.0])


def learn_weights(pages: DataFrame, text_column: str = "html") -> np.ndarray:
    """Fit the block classifier on a bounded sample of pages whose elements tell what they hold."""
    total = pages.count()
    draw = F.pmod(F.xxhash64(text_column), F.lit(1 << 20)) / float(1 << 20)
    sample = pages.where(draw < min(1.0, SAMPLE / max(total, 1))).select(F.col(text_column).alias("html"))

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(*_features(b), float(b.told > 0)) for page in batch["html"] for b in cut_blocks(page) if b.told]
            if not rows:
                continue
            counted = pd.DataFrame(np.round(np.array(rows).reshape(-1, 8), 2)).value_counts().reset_index()
            yield pd.DataFrame({"features": counted.iloc[:, :7].to_numpy().tolist(), "content": counted.iloc[:, 7],
                                "n": counted.iloc[:, 8].astype("int64")})

    known = (sample.mapInPandas(sums, "features array<double>, content double, n long")
             .groupBy("features", "content").agg(F.sum("n").alias("n")).orderBy("features", "content").toPandas())
    if known["content"].nunique() < 2:
        return _DEFAULT
    x, y, n = np.stack(known["features"]), known["content"].to_numpy(), known["n"].to_numpy(float)
    n = n * np.where(y > 0, 0.5 / n[y > 0].sum(), 0.5 / n[y == 0].sum())
    weights = np.zeros(x.shape[1])
    for _ in range(30):  # Newton steps
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (n * (p - y)) + 1e-3 * weights
        curve = (x * (n * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(x.shape[1])
        weights -= np.linalg.solve(curve, slope)
    return weights


def page_texts(pages: DataFrame) -> DataFrame:
    """Per page its id, url, main text and the text's length in code points.

    Null and empty pages give an empty text; repeated rows and null ids each keep their row; other
    columns are ignored.
    """
    weights = learn_weights(pages)

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(page, weights) for page in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"].astype("Int64"), "url": batch["url"], "text": texts,
                                "n_chars": [len(t) for t in texts]})

    return pages.select("page_id", "url", "html").mapInPandas(
        extract, "page_id long, url string, text string, n_chars long")
