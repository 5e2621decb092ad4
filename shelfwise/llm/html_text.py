"""The main text of web pages from flat text blocks.

A page becomes a flat list of text blocks. Each block is described by its own and
its neighbours' number of words and link density, and by whether it stands inside
an article or inside a part of the page that is no article text. A decision tree
trained on a small labelled table tells the blocks of the article from the rest.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_ATTRIBUTES = r"""(?:[^>"']|"[^"]*"|'[^']*')*+"""
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg\b{_ATTRIBUTES}(?<=/)>|<(script|style|title|textarea|noscript|template|svg)\b{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*)({_ATTRIBUTES})>|<[a-z/!?][^>]*>|([^<]+|<)", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_WORD = re.compile(r"[a-z]+")
_OPEN, _STAND_IN = re.compile("<(?!!--)"), "\ufdd0"

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that can hold blocks; others, such as p, are often left open and never hold any.
CONTAINERS = frozenset("article aside body button dialog div dl fieldset figure footer form header iframe main menu nav "
                       "object ol section select span table td tr ul".split())
ARTICLE_TAGS = frozenset(("article", "main"))
MARGIN_TAGS = frozenset("aside button dialog footer form header iframe menu nav object select".split())
ARTICLE_NAMES = frozenset(("article", "articlebody", "main", "story", "entry", "post"))
#: Words in the class, id or role of page parts that are never article text: adverts, notices, reader comments.
FOREIGN_NAMES = frozenset(
    "ad ads advert advertisement adverts comment commentarea commentform commentlist comments commentsection consent "
    "cookie cookies discussion disqus gdpr newsletter notice notices popup promo promoted replies reply respond sponsor "
    "sponsored subscribe".split())
#: Words of other parts beside the article. Pages also use them for wrappers of the whole page.
MARGIN_NAMES = frozenset(
    "banner breadcrumb breadcrumbs contentinfo footer menu modal nav navbar navigation pagination recommended related "
    "share sharing sidebar social teaser toolbar widget".split())
#: Names such as has-sidebar or comments-open tell what a part has or lacks, not what it is.
STATE_WORDS = frozenset("closed disabled enabled has have hide is no not open show with without".split())
#: Margin parts inside each other that are told apart.
DEEPEST = 8
#: Words of running text that are enough for the main text of a page.
ENOUGH = 100

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "article", "margin")
#: Blocks labelled by hand: FEATURES (links are shares of words), then 1 for article text.
LABELLED_BLOCKS = """
  6 1.0   0 0.0   8 0.0 0 1 0 |  9 0.0   6 1.0  10 0.0 0 1 0 |  5 0.0  90 0.0   0 0.0 0 1 0 | 60 0.0  80 0.0  40 0.0 0 1 0
 30 0.1 100 0.0  25 0.0 0 1 0 | 12 0.2   4 1.0   0 0.0 0 1 0 | 45 0.0  12 0.0  70 0.0 1 1 0 |  7 0.3  60 0.0  50 0.0 1 1 0
  1 0.0  70 0.0   3 1.0 1 1 0 | 20 1.0  30 0.0  80 0.0 1 1 0 |  3 0.0   0 0.0   9 1.0 1 1 0 | 90 0.0   0 0.0  10 0.0 1 1 0
 10 0.0   9 0.0  60 0.0 1 0 1 |  1 0.0  40 0.0  40 0.0 1 0 1 |  1 0.0   1 0.0   1 0.0 1 0 1 | 80 0.0  10 0.0  70 0.0 1 0 1
 90 0.1  60 0.0   8 0.0 1 0 1 | 25 0.4  70 0.1  60 0.0 1 0 1 |  3 1.0  60 0.0  80 0.0 1 0 1 |  5 0.0  50 0.0   0 0.0 1 0 1
  2 0.0   0 0.0   0 0.0 1 0 1 |300 0.0   1 0.0   2 0.0 1 0 1 |  8 0.6  90 0.0  30 0.0 1 0 1 | 40 1.0  20 0.0  20 0.1 1 0 1
 60 0.0   8 0.0  70 0.0 0 0 1 | 90 0.0  80 0.0  90 0.1 0 0 1 | 35 0.1  60 0.0  45 0.0 0 0 1 |120 0.2   5 0.0   6 1.0 0 0 1
 25 0.0  70 0.0   4 1.0 0 0 1 | 50 0.0   3 1.0   0 0.0 0 0 1 |  7 0.0  70 0.0  80 0.0 0 0 1 | 10 0.1  40 0.0  55 0.0 0 0 1
  4 1.0   3 1.0   5 1.0 0 0 0 |  3 1.0   0 0.0   4 1.0 0 0 0 |  6 0.8  80 0.0   5 1.0 0 0 0 |  2 1.0   4 1.0  70 0.0 0 0 0
  5 0.0   3 1.0   4 1.0 0 0 0 |  8 0.0   0 0.0   2 1.0 0 0 0 |  2 0.0   5 1.0   3 1.0 0 0 0 |  3 0.0   0 0.0   6 1.0 0 0 0
  6 0.0   0 0.0   0 0.0 0 0 1 | 10 0.0   0 0.0   9 0.0 0 0 1 |  9 0.0  10 0.0   0 0.0 0 0 1 |  5 0.0   6 0.0   7 0.0 0 0 1
 30 0.0   5 0.0   4 1.0 1 0 1 |  6 0.0   0 0.0   3 1.0 1 0 1 |  8 0.0  12 0.0  10 1.0 1 0 1 |  4 0.0   2 1.0   3 1.0 1 0 1
  3 0.0   3 0.0   1 1.0 0 0 1 |  4 0.0   5 0.0   2 1.0 0 0 1 | 12 0.0   2 0.0   9 1.0 0 0 1 |  7 0.0  30 0.0   6 1.0 0 0 1
  4 0.0   3 1.0   8 0.0 0 0 1 |  6 0.0   9 0.0   4 1.0 0 0 1 |  2 0.0   5 0.0   0 0.0 0 0 1 |  8 0.2   7 0.0   5 0.1 0 0 1
 40 0.9   5 1.0   6 1.0 0 0 0 | 25 0.8  60 0.0  10 1.0 0 0 0 | 70 0.9   8 0.0  80 0.0 0 0 0 |  3 0.0   4 1.0   5 1.0 0 0 0
"""


@dataclass
class Block:
    parts: list[str] = field(default_factory=list)
    words: int = 0
    linked: int = 0
    article: bool = False
    marks: tuple[int, ...] = ()  # the margin parts around it; 0 for those that never hold the main text

    @property
    def running(self) -> int:
        """Words outside links, if they are the larger part."""
        return self.words - self.linked if 2 * self.linked < self.words else 0

    def features(self) -> tuple[float, float]:
        return self.words, self.linked / self.words if self.words else 0.0


def labelled_table() -> tuple[np.ndarray, np.ndarray]:
    rows = np.array([row.split() for row in LABELLED_BLOCKS.replace("\n", "|").split("|") if row.strip()], float)
    return rows[:, :-1], rows[:, -1] == 1


def grow_tree(table: np.ndarray, label: np.ndarray, depth: int = 6):
    """A decision tree by Gini impurity: a bool, or (feature, threshold, tree below it, tree above it)."""
    if depth == 0 or label.all() or not label.any():
        return bool(2 * label.sum() >= len(label))
    best = (np.inf, 0, 0.0)
    for feature in range(table.shape[1] - 1, -1, -1):
        values = np.unique(table[:, feature])
        for threshold in (values[1:] + values[:-1]) / 2:
            low = table[:, feature] < threshold
            impurity = sum(side.sum() * p * (1 - p) for side in (low, ~low) for p in (label[side].mean(),))
            best = min(best, (round(impurity, 9), -feature, threshold))
    if best[0] == np.inf:
        return bool(2 * label.sum() >= len(label))
    feature, threshold = -best[1], best[2]
    low = table[:, feature] < threshold
    return feature, threshold, grow_tree(table[low], label[low], depth - 1), grow_tree(table[~low], label[~low], depth - 1)


def _part_names(attributes: str) -> set[str]:
    """The words of the names in a tag's class, id and role, without names that tell a state."""
    names = (_WORD.findall(name) for value in _NAMES.findall(attributes) for name in value.lower().split())
    return {word for words in names if STATE_WORDS.isdisjoint(words) for word in words}


def _unmark_wrappers(blocks: list[Block]) -> None:
    """Where margin parts leave a page without main text, those that hold it are wrappers: lift their marks."""
    while True:
        free = [b for b in blocks if not b.marks]
        if any(b.article for b in free) or sum(b.running for b in free) >= ENOUGH:
            return
        held = Counter()
        for b in blocks:
            if 0 not in b.marks:
                held.update(dict.fromkeys(b.marks, b.running + ENOUGH * b.article))
        wrapper = max(held, key=lambda mark: (held[mark], -mark), default=0)
        if held[wrapper] < ENOUGH:
            return
        for b in blocks:
            b.marks = tuple(mark for mark in b.marks if mark != wrapper)


def _without_open_tags(page: str) -> str:
    """The page with a stand-in for each < that no > follows: it begins no tag, and need not be tried."""
    end = page.rfind(">") + 1
    return page[:end] + _OPEN.sub(_STAND_IN, page[end:])


def text_blocks(page: str) -> list[Block]:
    """The page's text blocks in order, with character references decoded. Comments, scripts,
    styles, the title and other raw elements are no text; elements left open end with the page."""
    blocks, block = [], Block()
    open_parts: list[tuple[str, bool, tuple[int, ...]]] = []  # containers: tag, inside an article, margin parts around
    opened: Counter[str] = Counter()
    links = marked = 0
    for token in _TOKEN.finditer(_without_open_tags(page)):
        text, tag = token[5], (token[3] or "").lower()
        if text is not None:
            text = html.unescape(text.replace(_STAND_IN, "<"))
            count = len(text.split())
            block.parts.append(text)
            block.words += count
            block.linked += count if links else 0
            continue
        if tag == "a":
            links = 0 if token[2] else 1
        if tag in INLINE and tag not in CONTAINERS or token[1] or not tag:
            continue
        names = set() if token[2] else _part_names(token[4])
        if tag == "span" and not names & (MARGIN_NAMES | FOREIGN_NAMES) and not opened["span"]:
            continue
        if tag == "br":
            block.parts.append(" ")
            continue
        if block.words:
            blocks.append(block)
        if tag in CONTAINERS:
            if token[2]:
                while opened[tag]:  # what was left open inside ends, too
                    ended = open_parts.pop()[0]
                    opened[ended] -= 1
                    if ended == tag:
                        break
            elif not token[4].endswith("/"):
                _, article, marks = open_parts[-1] if open_parts else ("", False, ())
                if tag in MARGIN_TAGS and tag != "form" and not (tag == "header" and article) or tag != "body" and names & FOREIGN_NAMES:
                    marks = (0,)
                elif 0 not in marks and len(marks) < DEEPEST and (tag == "form" or tag != "body" and names & MARGIN_NAMES):
                    marked += 1
                    marks = (*marks, marked)
                opened[tag] += 1
                open_parts.append((tag, article or tag in ARTICLE_TAGS or bool(names & ARTICLE_NAMES), marks))
        links = 0
        _, article, marks = open_parts[-1] if open_parts else ("", False, ())
        block = Block(article=article, marks=(0,) if tag not in CONTAINERS and tag != "html" and names & FOREIGN_NAMES else marks)
    if block.words:
        blocks.append(block)
    _unmark_wrappers(blocks)
    return blocks


def article_text(page: str | None, tree) -> str:
    """The text of the blocks that ``tree`` takes for the article, white space as single spaces."""
    blocks = text_blocks(page or "")
    edge = (0, 0.0)
    sides = [edge, *(b.features() for b in blocks), edge]
    kept = []
    for i, block in enumerate(blocks):
        row = (*sides[i + 1], *sides[i], *sides[i + 2], block.article, bool(block.marks))
        node = tree
        while isinstance(node, tuple):
            node = node[2] if row[node[0]] < node[1] else node[3]
        if node:
            kept.append(" ".join("".join(block.parts).split()))
    return " ".join(kept)


def main_text(page: str | Column) -> Column:
    """The article text of an HTML column; '' for null, empty and article-free pages."""
    tree = grow_tree(*labelled_table())

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([article_text(p, tree) for p in pages.to_pylist()], pa.string())

    return extract.asNondeterministic()(page)
