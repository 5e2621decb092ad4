"""Source divergence against sums over every term, on rows made up for the test."""

import random
from collections import Counter

import numpy as np

from shelfwise.llm.source_divergence import difference, frequencies, runs, source_divergence


def test_intersected_runs_equal_the_sum_over_terms():
    random_ = np.random.default_rng(3)
    for length in (1, 2, 50, 400):
        a, b = np.sort(random_.integers(0, 6, length)), random_.integers(0, 2, length)
        assert difference(runs(a), runs(b), length) == np.abs(a - b).sum()


def test_frequencies_are_exact():
    total = 7 * 10**12 + 3
    for count in (0, 1, 12345, 6 * 10**12):
        assert frequencies(np.array([count]), total)[0] == 1 + (count + 5) * 10**9 // total


def expected(rows, least_docs, top):
    docs, counts = {}, {}
    for lang, source, text, _ in rows:
        words = (text or "").encode().lower().decode().replace("1", " ").replace("-", " ").split()
        docs.setdefault(lang or "", Counter()).update(set(words))
        counts.setdefault((lang or "", source or ""), Counter()).update(words)
    out = set()
    for lang, found in docs.items():
        kept = [w for w, n in found.items() if n >= least_docs]
        sources = {s: c for (of, s), c in counts.items() if of == lang}

        def shares(count):
            total = sum(count[w] for w in kept) + 5 * len(kept)
            return {w: 1 + (count[w] + 5) * 10**9 // total for w in kept}

        every, own = shares(sum(sources.values(), Counter())), {s: shares(c) for s, c in sources.items()}
        for s, p in own.items():
            pairs = [(-sum(abs(p[w] - own[o][w]) for w in kept), o) for o in own if o != s]
            terms = [(every[w] - p[w], w) for w in kept if sources[s][w] and p[w] > every[w]]
            for part, some in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item, -value, i + 1) for i, (value, item) in enumerate(some)}
    return out


def test_divergence_equals_brute_force(spark):
    chance = random.Random(5)
    words = ["Été", "a", "b", "C", "dd", "e-e", "f1g", "zu"]
    rows = [(lang, source, " ".join(chance.choices(words, range(1, 9), k=chance.randint(0, 30))), "own")
            for lang in ("en", "fr", None) for source in ("x", "y", "z", None) for _ in range(6)]
    rows += [("en", "mute", None, "own"), ("de", "p", "alone", "own"), ("de", "q", "", "own"), ("", "x", "a a", "own")] + rows[:3]
    table = spark.createDataFrame(rows, "lang string, source string, text string, value string")
    out = [tuple(r) for r in source_divergence(table, least_docs=4, top=3).collect()]
    assert len(out) == len(set(out)) and set(out) == expected(rows, 4, 3)
    assert source_divergence(table.limit(0)).count() == 0
