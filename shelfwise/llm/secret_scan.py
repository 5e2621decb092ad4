"""Finding credentials in documents with a trigram index.

Every rule is a regular expression. From its pattern follows a Boolean query over
trigrams that any matching text contains. Each run of documents is indexed by
the trigrams that rules ask for; a rule's regular expression runs only on the
documents that its query leaves. Rules without mandatory trigrams scan every text.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from re import _constants as sre
from re import _parser as sre_parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.words import LOWER, portions

#: A query is met by a text that has, for every clause, all trigrams of one of its options.
Query = list[list[frozenset[bytes]]]

#: Strings that a part of a pattern may stand for before it counts as "anything".
MAX_OPTIONS = 64


@dataclass(frozen=True)
class Rule:
    """``pattern`` is matched against UTF-8 bytes; ``accept`` may refuse a match afterwards. The secret
    is the group of that name, or else the whole match."""
    kind: str
    pattern: bytes
    accept: Callable[[re.Match], bool] = lambda match: True


RULES = (
    Rule("assign", rb"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""",
         lambda match: len(match[2]) >= 8),
    Rule("access", rb"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    Rule("hex", rb"[0-9a-f]{32,}"),
    Rule("github", rb"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", rb"xox[abprs]-[A-Za-z0-9-]{10,}"),
    # Only the first eyJ of a run of these characters is tried: if what follows the run does not fit, no other can match.
    Rule("jwt", rb"(?<![A-Za-z0-9_-])(?:(?!eyJ)[A-Za-z0-9_-])*+"
                rb"(?P<secret>eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,})"),
    Rule("private_key", rb"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(-----END [A-Z ]*PRIVATE KEY-----)?"),
    Rule("url_login", rb"[a-z][a-z0-9+]{1,10}://[^\s:/@]*+:[^\s:/@]++@"),
)


def trigram_query(pattern: bytes) -> Query:
    """The trigrams, in lower case, that every match of ``pattern`` contains; empty if none."""
    clauses: Query = []

    def close(strings: set[bytes]) -> None:
        if all(len(s) >= 3 for s in strings):
            clauses.append([frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings])

    def options(tree) -> set[bytes] | None:
        """All strings that ``tree`` stands for, or None if they are too many."""
        strings = {b""}
        for node in tree:
            one = choices(*node)
            if one is None or len(strings) * len(one) > MAX_OPTIONS:
                return None
            strings = {a + b for a in strings for b in one}
        return strings

    def choices(kind, value) -> set[bytes] | None:
        if kind is sre.LITERAL:
            return {bytes([value]).translate(LOWER)}
        if kind is sre.IN and all(k is sre.LITERAL for k, _ in value):
            return {bytes([v]).translate(LOWER) for _, v in value}
        if kind is sre.SUBPATTERN:
            return options(value[3])
        if kind is sre.BRANCH:
            parts = [options(branch) for branch in value[1]]
            return None if None in parts else set().union(*parts)
        if kind is sre.MAX_REPEAT and value[1] <= 4:
            one = options(value[2])
            return None if one is None else options_between(one, value[0], value[1])
        return None

    def options_between(one: set[bytes], least: int, most: int) -> set[bytes] | None:
        out, grown = set(), {b""}
        for times in range(most + 1):
            if times >= least:
                out |= grown
            grown = {a + b for a in grown for b in one}
            if len(out) + len(grown) > MAX_OPTIONS:
                return None
        return out

    def walk(tree) -> None:
        """Gather runs of parts with known strings; any other part ends a run."""
        run = {b""}
        for node in tree:
            one = choices(*node)
            if one is not None and len(run) * len(one) <= MAX_OPTIONS:
                run = {a + b for a in run for b in one}
                continue
            close(run)
            run = one or {b""}
            if one is None and node[0] is sre.SUBPATTERN:
                walk(node[1][3])
        close(run)

    walk(sre_parser.parse(pattern))
    return clauses


class TrigramIndex:
    """Which texts of a batch hold which of the trigrams that queries ask for."""

    def __init__(self, queries: list[Query]):
        self.queries = queries
        grams = sorted({g for query in queries for clause in query for option in clause for g in option})
        self.number = {gram: i for i, gram in enumerate(grams)}
        self.wanted = np.full(1 << 24, -1, np.int16)
        for gram, i in self.number.items():
            self.wanted[int.from_bytes(gram, "big")] = i
        self.lower = np.frombuffer(LOWER, np.uint8)

    def candidates(self, texts: list[bytes]) -> list[np.ndarray]:
        """By query, the numbers of the texts that meet it."""
        every = np.arange(len(texts))
        # Two zero bytes between texts keep trigrams from reaching into the next text.
        data = self.lower[np.frombuffer(b"\0\0".join(texts) + b"\0\0", np.uint8)].astype(np.int32)
        ends = np.cumsum([len(t) + 2 for t in texts])
        found = self.wanted[(data[:-2] << 16) | (data[1:-1] << 8) | data[2:]]
        places = np.flatnonzero(found >= 0)
        postings = np.unique(found[places].astype(np.int64) * len(texts) + np.searchsorted(ends, places, "right"))
        lists = np.split(postings % len(texts), np.searchsorted(postings, np.arange(1, len(self.number)) * len(texts)))

        def meets(query: Query) -> np.ndarray:
            left = every
            for clause in query:
                some = [every[:0]]
                for option in clause:
                    both = left
                    for gram in option:
                        both = np.intersect1d(both, lists[self.number[gram]], assume_unique=True)
                    some.append(both)
                left = np.unique(np.concatenate(some))
            return left

        return [meets(query) for query in self.queries]


def secret_spans(text: str | Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The secrets in a text column: an array of (kind, start, end), by start and then in the
    order of ``rules``. Positions are in code points, the end is exclusive. Matches of one rule
    do not overlap; those of several may. Null and empty texts have none."""
    kind = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}))
    state: list[TrigramIndex] = []

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def scan(column: pa.Array) -> pa.Array:
        if not state:  # once in each Python worker
            state.append(TrigramIndex([trigram_query(rule.pattern) for rule in rules]))
        texts = [t or b"" for t in column.to_pylist()]
        found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for first, some in portions(texts):
            for order, (rule, numbers) in enumerate(zip(rules, state[0].candidates(some))):
                pattern = re.compile(rule.pattern)
                secret = pattern.groupindex.get("secret", 0)
                for i in numbers:
                    found[first + i] += [(m.start(secret), order, m.end(secret)) for m in pattern.finditer(some[i]) if rule.accept(m)]
        return pa.array([_in_code_points(t, sorted(f), rules) for t, f in zip(texts, found)], kind)

    return scan.asNondeterministic()((F.col(text) if isinstance(text, str) else text).cast("binary"))


def _in_code_points(text: bytes, found: list[tuple[int, int, int]], rules: tuple[Rule, ...]) -> list[dict]:
    if not found:
        return []
    before = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])
    return [{"kind": rules[order].kind, "start": int(before[start]), "end": int(before[end])}
            for start, order, end in found]


def redact_secrets(docs: DataFrame, text: str = "text", marker: str = "[REDACTED]",
                   rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Replace every secret in ``docs``' texts by ``marker``, overlapping ones by a single one.
    Rows, other columns and texts without secrets are unchanged."""
    @F.arrow_udf("string")
    def replace(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([_replaced(t, at, marker) if at else t for t, at in zip(texts.to_pylist(), spans.to_pylist())],
                        pa.string())
    return docs.withColumn(text, replace.asNondeterministic()(F.col(text), secret_spans(text, rules)))


def _replaced(text: str, spans: list[dict], marker: str) -> str:
    kept, at = [], 0
    for span in spans:
        if span["start"] >= at:
            kept += [text[at:span["start"]], marker]
        at = max(at, span["end"])
    return "".join([*kept, text[at:]])
