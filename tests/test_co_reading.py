"""Books that share readers, by hand and with lists that are counted in parts."""

import itertools
from collections import Counter

import numpy as np

from shelfwise.operators import co_reading


def test_neighbours_by_hand(spark):
    seen = spark.createDataFrame([(1, 1), (1, 2), (1, 3), (2, 1), (2, 2), (2, 3), (3, 1), (3, 2), (4, 4), (4, 1)], "user_id int, book_id int")
    got = sorted(map(tuple, co_reading.read_together(seen).collect()))
    assert got == [(1, 1, 2, 3, 0.75), (1, 2, 3, 2, 0.5), (2, 1, 1, 3, 0.75), (2, 2, 3, 2, 2 / 3), (3, 1, 2, 2, 2 / 3), (3, 2, 1, 2, 0.5)]
    assert co_reading.read_together(seen.limit(0)).count() == 0


def test_a_reader_of_all_books_counts_in_full(spark, monkeypatch):
    rng = np.random.default_rng(6)
    lists = {0: set(range(60))} | {u: set(rng.choice(60, rng.integers(1, 9), False).tolist()) for u in range(1, 80)}
    common = Counter(pair for books in lists.values() for pair in itertools.permutations(books, 2))
    readers = Counter(b for books in lists.values() for b in books)
    want = set()
    for book in range(60):
        ranked = sorted((-n / (readers[book] + readers[o] - n), o) for (b, o), n in common.items() if b == book and n > 1)
        want |= {(book, i + 1, o) for i, (_, o) in enumerate(ranked[:4])}
    monkeypatch.setattr(co_reading, "_HELD", 50)
    monkeypatch.setattr(co_reading, "BLOCK_PAIRS", 100)
    seen = spark.createDataFrame([(u, int(b)) for u, books in lists.items() for b in books], "user_id int, book_id int")
    assert {(r.book_id, r.rank, r.other_id) for r in co_reading.read_together(seen, k=4).collect()} == want


def test_readers_of_most_books_are_not_sent_but_count_in_full(spark, monkeypatch):
    rng = np.random.default_rng(8)
    lists = {u: set(rng.choice(90, 70, False).tolist()) for u in range(3)} | {u: set(rng.choice(90, rng.integers(1, 5), False).tolist()) for u in range(3, 60)}
    common = Counter(pair for books in lists.values() for pair in itertools.permutations(books, 2))
    readers = Counter(b for books in lists.values() for b in books)
    want = set()
    for book in range(90):
        ranked = sorted((-n / (readers[book] + readers[o] - n), o, n) for (b, o), n in common.items() if b == book and n > 1)
        want |= {(book, i + 1, o, n) for i, (_, o, n) in enumerate(ranked[:5])}
    seen = spark.createDataFrame([(u, int(b)) for u, books in lists.items() for b in books], "user_id int, book_id int")
    for most, marked in ((20, 12), (20, 1), (1000, 12)):
        monkeypatch.setattr(co_reading, "LONG_LIST", most)
        monkeypatch.setattr(co_reading, "MARKED_READERS", marked)
        assert {(r.book_id, r.rank, r.other_id, r.common) for r in co_reading.read_together(seen, k=5).collect()} == want
