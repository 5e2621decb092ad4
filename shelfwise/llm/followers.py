"""The word restaurants of the language model: which word follows which.

Every word is a context with a restaurant of its own, whose customers are the words
that follow it. Every table there is one customer of the restaurant of all words, the
parent that the contexts share. All pairs of neighbouring words stand in one table that
is dealt out by context; the most frequent ones are held by every task, too, so that
only the others have to be looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.seating import most_frequent, seat
from shelfwise.llm.words import spaced_words
from shelfwise.session import run_dir

#: The token that ends a document, and stands before the first word of the next.
END = b"\n"
#: Word pairs that every task holds; all others are looked up by a join.
FREQUENT_PAIRS = 1_000_000
#: Words that a task counts pairs of before it hands them on, and customers that a task seats, on average.
_PORTION = 1 << 20
_RARE = np.iinfo(np.int64).min


def word_keys(numbers: dict[bytes, int], words: list[bytes]) -> np.ndarray:
    """The numbers of frequent words; for others a hash of 63 bits, below 0."""
    keys = np.fromiter(map(numbers.get, words, repeat(-1)), np.int64, len(words))
    rare = np.flatnonzero(keys < 0)
    if len(rare):
        keys[rare] = hash_array(np.array([words[i] for i in rare], object), categorize=False).view(np.int64) | _RARE
    return keys


@dataclass
class Followers:
    """``numbers`` tells the frequent words apart. A frequent pair is context << 32 | word;
    ``pairs`` rise and end with a pair above all others. ``shares`` is what a pair has of its
    context's probability, ``rest`` (by context) what is left to the parent; rare words, which
    share the last place, have 1 there. ``table(context, word, gain)`` holds every pair by
    ``word_keys``, with its share as a multiple of what its context leaves to the parent."""
    numbers: dict[bytes, int]
    pairs: np.ndarray
    shares: np.ndarray
    rest: np.ndarray
    table: DataFrame | None = None

    def log10(self, keys: np.ndarray, chance: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """log10 probability of a document's words, each after the one before it, as far as
        frequent words and pairs tell; ``chance`` is the parent's, by number. Also the contexts
        and words of the other pairs."""
        before = np.concatenate([word_keys(self.numbers, [END]), keys[:-1]])
        context, word = (np.where(x < 0, len(self.numbers), x) for x in (before, keys))
        pairs = context << 32 | word
        at = np.searchsorted(self.pairs, pairs)
        held = self.pairs[at] == pairs
        share = np.where(held, self.shares[at], 0)
        return np.log10(share + self.rest[context] * chance[word]).sum(), before[~held], keys[~held]


def _add_up(context: np.ndarray, word: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each pair once, by context, with its sum of ``n``."""
    order = np.lexsort((word, context))
    context, word = context[order], word[order]
    first = np.flatnonzero(np.concatenate([[True], (context[1:] != context[:-1]) | (word[1:] != word[:-1])])[:len(order)])
    return context[first], word[first], np.add.reduceat(n[order], first) if len(first) else n


def _count_pairs(numbers: dict[bytes, int], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of neighbouring words in ``batches(text)``."""
    def counted(gathered: list[np.ndarray]) -> pa.RecordBatch:
        contexts, words = (np.concatenate([np.zeros(0, np.int64), *(keys[part] for keys in gathered)])
                           for part in (slice(None, -1), slice(1, None)))
        return pa.record_batch(dict(zip(("context", "word", "n"), _add_up(contexts, words, np.ones(len(words), np.int64)))))

    gathered, total = [], 0
    for batch in batches:
        for text in batch["text"]:
            gathered.append(word_keys(numbers, [END, *spaced_words(text.as_py()), END]))
            total += len(gathered[-1])
            if total > _PORTION:
                yield counted(gathered)
                gathered, total = [], 0
    yield counted(gathered)


def seat_pairs(room: np.ndarray, n: np.ndarray, chance: np.ndarray, discount: float, strength: float, burn_in: int,
               samples: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """By pair, the mean number of tables over all samples and the number in the last. ``room``
    numbers the contexts, which must be complete; ``chance`` is the parent's."""
    random = np.random.default_rng(seed)
    tables, mean = np.ones(len(n), np.int64), np.zeros(len(n))
    for sweep in range(burn_in + samples):
        others = np.bincount(room, tables)[room].astype(np.int64) - tables
        tables = seat(n, others, chance, discount, strength, random)
        if sweep >= burn_in:
            mean += tables / samples
    return mean, tables


def fit_followers(texts: DataFrame, words: DataFrame, frequent: int, max_pairs: int = FREQUENT_PAIRS, discount: float = 0.7,
                  strength: float = 1.0, burn_in: int = 3, samples: int = 4, seed: int = 1) -> tuple[Followers, DataFrame]:
    """Fit the restaurants of all ``words(word, n)`` to all ``texts(text)``.

    The ``frequent`` most frequent words and ``max_pairs`` pairs of them are held by every task.
    Also returns ``words`` with ``customers``, how many their tables send to the restaurant of
    all words, and ``rest``, what each leaves to it as a context."""
    spark = texts.sparkSession
    top = most_frequent(words, frequent).select("word", "n").toArrow().sort_by("word")
    names, count = top["word"].to_pylist(), top["n"].to_numpy()
    size, numbers = len(names), dict(zip(names, range(len(names))))
    shared = spark.sparkContext.broadcast(numbers)
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # Rare words are seated with the chance that they have on average.
    chance = np.append(count, (total - count.sum()) / max(1, distinct - size)) / max(1, total)

    def seat_group(group: pd.DataFrame) -> pd.DataFrame:
        context, word, n = _add_up(*(group[name].to_numpy() for name in ("context", "word", "n")))
        _, first, room = np.unique(context, return_index=True, return_inverse=True)
        mean, last = seat_pairs(room, n, chance[np.where(word < 0, size, word)], discount, strength, burn_in, samples, seed)
        left = strength + discount * np.bincount(room, mean)
        rest = np.full(len(n), np.nan)  # given once for each context
        rest[first] = left / (strength + np.bincount(room, n))
        return pd.DataFrame({"context": context, "word": word, "n": n, "tables": last,
                             "gain": (n - discount * mean) / left[room], "rest": rest})

    path = run_dir(spark, "word-pairs")
    (texts.mapInArrow(lambda batches: _count_pairs(shared.value, batches), "context long, word long, n long")
     .groupBy(F.pmod("context", F.lit(64 + total // _PORTION)))
     .applyInPandas(seat_group, "context long, word long, n long, tables long, gain float, rest double").write.parquet(path))
    table = spark.read.parquet(path)
    rests = table.filter("rest IS NOT NULL AND NOT isnan(rest)").select(F.col("context").alias("key"), "rest")
    of_context = rests.filter("key >= 0").toArrow()  # one row for each frequent word
    rest = np.ones(size + 1)
    rest[of_context["key"].to_numpy()] = of_context["rest"].to_numpy()
    held = most_frequent(table.filter("context >= 0 AND word >= 0"), max_pairs).select(
        F.shiftleft("context", 32).bitwiseOR(F.col("word")).alias("pair"), "gain").toArrow().sort_by("pair")
    pairs = held["pair"].to_numpy()
    followers = Followers(numbers, np.append(pairs, np.iinfo(np.int64).max),
                          np.append(held["gain"].to_numpy() * rest[pairs >> 32], 0).astype(np.float32), rest,
                          table.select("context", "word", "gain"))

    @F.arrow_udf("long")
    def key(column: pa.Array) -> pa.Array:
        return pa.array(word_keys(shared.value, column.to_pylist()))

    sent = table.groupBy(F.col("word").alias("key")).agg(F.sum("tables").alias("customers"))
    return followers, words.withColumn("key", key("word")).join(sent, "key").join(rests, "key")
