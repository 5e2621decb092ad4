"""Removing benchmark passages from training documents.

The benchmark's items form one generalised suffix automaton over words. Each
document's words stream through it, and the automaton's state and match length
tell at every word how long a passage shared with some item ends there. Shared
passages of ``window`` words, and whole items that are shorter, count as leaks.

Items are matched in blocks of bounded size: one automaton is built and broadcast
per block, so a large benchmark costs more passes, not more memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.words import plain_word_bytes, plain_words
from shelfwise.session import run_dir

#: Words of benchmark items matched in one pass; a word takes about 1 KB of each worker's memory.
BLOCK_WORDS = 200_000


class ItemAutomaton:
    """Generalised suffix automaton of items: the words of every item and of all its parts."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends: list[list[int]] = []  # by item, the state after each of its words
        for _, words in items:
            state, path = 0, []
            for word in words:
                state = self._extend(state, word)
                path.append(state)
            ends.append(path)
        #: State of a window -> items that contain it; a window's state is found by ``window_of``.
        self.items: dict[int, list[str]] = {}
        whole: dict[int, int] = {}  # state of a short item -> its number of words
        for (name, words), path in zip(items, ends):
            size = min(window, len(words))
            for state in path[size - 1:] if words else []:
                state = self._suffix(state, size)
                if name not in self.items.setdefault(state, [])[-1:]:
                    self.items[state].append(name)
            if 0 < len(words) < window:
                whole[self._suffix(path[-1], size)] = size
        #: By state, the windows that end with it, longest first: (words, state of the window).
        self.windows: list[tuple[tuple[int, int], ...]] = [()] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            own = self.windows[self.link[state]]
            if state in whole:
                own = ((whole[state], state), *own)
            if self.length[self.link[state]] < window <= self.length[state]:
                own = ((window, state), *own)
            self.windows[state] = own

    def _suffix(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of ``state``'s longest passage."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def _extend(self, last: int, word: bytes) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        state = self._add({}, self.length[last] + 1, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            self.link[state] = known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        return state

    def _split(self, last: int, word: bytes, known: int) -> int:
        """Give the passages of ``known`` that end shorter ones, too, a state of their own."""
        copy = self._add(dict(self.next[known]), self.length[last] + 1, self.link[known])
        self.link[known] = copy
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def _add(self, following: dict[bytes, int], length: int, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def leaks(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Disjoint word ranges (start, end) that windows cover, and the states of the windows."""
        step, link, length, windows = self.next, self.link, self.length, self.windows
        state = matched = 0
        spans: list[tuple[int, int]] = []
        found: set[int] = set()
        for at, word in enumerate(words):
            following = step[state].get(word)
            if following is None:
                while state and following is None:
                    state = link[state]
                    following = step[state].get(word)
                matched = length[state]
                if following is None:
                    continue
            state = following
            matched += 1
            if windows[state]:
                fit = [(size, which) for size, which in windows[state] if size <= matched]
                if fit:
                    found.update(which for _, which in fit)
                    start = at + 1 - fit[0][0]
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append((start, at + 1))
        return spans, found

    def items_of(self, states: set[int]) -> set[str]:
        return {name for state in states for name in self.items[state]}


def _item_blocks(items: DataFrame, item_id: str, text: str, block_words: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The items with words, in blocks of about ``block_words`` words (at least one item)."""
    sized = items.select(F.col(item_id).cast("string").alias("item"), F.col(text).cast("binary").alias("text"),
                         (F.length(text) / 2).cast("long").alias("words")).filter("text IS NOT NULL")
    path = run_dir(items.sparkSession, "benchmark-items")
    # Items are dealt by their hash, so that no task has to see all of them to find the blocks.
    blocks = max(1, -(-(sized.agg(F.sum("words")).first()[0] or 0) // block_words))
    sized.withColumn("block", F.pmod(F.xxhash64("item", "text"), F.lit(blocks))).write.partitionBy("block").parquet(path)
    stored = items.sparkSession.read.schema("item string, text binary, words long, block long").parquet(path)
    for block in range(blocks):
        rows = stored.filter(F.col("block") == block).select("item", "text").collect()
        yield [(r.item or "", plain_words(bytes(r.text))) for r in rows]


def find_leaks(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
               window: int = 10, block_words: int = BLOCK_WORDS, into: str = "leaks") -> DataFrame:
    """Add column ``into`` to ``docs``: a struct of ``n_words``, ``spans`` (disjoint word ranges
    inside windows that occur in items, end exclusive), ``n_hit`` (words in them) and ``items``
    (ids, as text, of the items with such windows; sorted).

    Words are lower-case runs of ASCII letters, digits and characters beyond ASCII. A window
    is ``window`` consecutive words of an item, or a whole item of fewer words. Null and empty
    texts have no words; items without words match nothing; an item with a null id has id ''.
    """
    out = docs.withColumn(into, F.lit(None).cast(_LEAKS))
    for block in _item_blocks(items, item_id, item_text, block_words):
        automaton = docs.sparkSession.sparkContext.broadcast(ItemAutomaton(block, window))
        out = out.withColumn(into, _matcher(automaton)(F.col(text).cast("binary"), F.col(into)))
    return out


_LEAKS = "struct<n_words: long, spans: array<struct<start: int, end: int>>, n_hit: long, items: array<string>>"


def _matcher(automaton: Broadcast):
    """A function of a text and of what earlier blocks of items found in it."""
    kind = pa.struct({"n_words": pa.int64(), "spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
                      "n_hit": pa.int64(), "items": pa.list_(pa.string())})

    @F.arrow_udf(_LEAKS)
    def match(texts: pa.Array, before: pa.Array) -> pa.Array:
        found = []
        for raw, old in zip(texts.to_pylist(), before.to_pylist()):
            words = plain_words(raw)
            spans, states = automaton.value.leaks(words)
            names = automaton.value.items_of(states)
            if old and old["items"]:
                spans = _merged(spans + [(s["start"], s["end"]) for s in old["spans"]])
                names |= set(old["items"])
            found.append({"n_words": len(words), "spans": [{"start": s, "end": e} for s, e in spans],
                          "n_hit": sum(e - s for s, e in spans), "items": sorted(names)})
        return pa.array(found, kind)

    return match.asNondeterministic()


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def cut_words(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``text`` without the words of ``spans`` and what stands between them."""
    inside = np.frombuffer(plain_word_bytes(text), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate([[0], inside, [0]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    kept, at = [], 0
    for first, end in spans:
        kept.append(text[at:starts[first]])
        at = int(ends[end - 1])
    return b"".join([*kept, text[at:]])


def decontaminate(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", window: int = 10, max_share: float = 0.5) -> DataFrame:
    """Cut leaked passages out of the documents' texts and drop documents of which they
    make up more than ``max_share`` of the words. Other columns and clean rows are unchanged.

    Cutting can bring two halves of a passage together; ``find_leaks`` on the result shows
    such rare cases, and a second call removes them.
    """
    into = "__leaks"
    found = find_leaks(docs, items, text, item_id, item_text, window, into=into)

    @F.arrow_udf("binary")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([cut_words(t, [(s["start"], s["end"]) for s in at]) if at else t
                         for t, at in zip(texts.to_pylist(), spans.to_pylist())], pa.binary())

    kept = found.filter(F.col(f"{into}.n_hit") <= max_share * F.col(f"{into}.n_words"))
    cleaned = F.when(F.col(f"{into}.n_hit") > 0, cut(F.col(text).cast("binary"), F.col(f"{into}.spans")).cast("string"))
    return kept.withColumn(text, F.coalesce(cleaned, text)).drop(into)
