"""Scoring documents with a hierarchical Pitman-Yor language model.

Each word is a context with a restaurant for the words that follow it (see
``followers``). The tables of all of them are customers of one restaurant, which knows
every word of the corpus. Its tables in turn are customers of restaurants that spell
words: each context of up to four bytes is one, in which a table serves the next byte,
and its tables are customers of its parent, the context without its first byte. So rare
words get their probability from how words are spelled, and contexts share what their
parents know. All words that the corpus lacks are one event, the unknown word, as
they are for plain word counts: its probability is that of a new table that serves
none of the known words. Numbers of tables are sampled by Gibbs sweeps, and predictive
probabilities are averaged over several sweeps.

Words and byte sequences are counted over the whole corpus by Spark. Restaurants
whose contexts end in the same byte depend on each other only, so each task seats
one such group. Frequent byte sequences, words and word pairs are broadcast; all others are joined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.followers import END, Followers, fit_followers, word_keys
from shelfwise.llm.seating import most_frequent, seat
from shelfwise.llm.words import spaced_words
from shelfwise.session import run_dir, short_shuffles

#: Bytes of the longest context; what stands before and after each word.
DEPTH, START, STOP = 4, b"\t", b" "
#: Byte sequences whose probabilities every task holds; all others are looked up by a join.
HELD_SEQUENCES = 1_000_000
#: Words whose counts every task holds; all others are looked up by a join.
FREQUENT_WORDS = 100_000
_SLICE = 1 << 20


# ---- byte sequences -------------------------------------------------------------------------------

def _stream(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The words, each between START and STOP bytes, in one array; where each begins."""
    parts = [b"".join((START * DEPTH, word, STOP)) for word in words]
    starts = np.cumsum([0, *map(len, parts)])[:-1]
    return np.frombuffer(b"".join(parts), np.uint8), starts


def _sequences(stream: np.ndarray, start: int, end: int) -> np.ndarray:
    """For each byte from start to end, itself (lowest) and the DEPTH bytes before it in one number."""
    some = np.concatenate([np.zeros(max(0, DEPTH - start), np.uint8), stream[max(0, start - DEPTH):end]]).astype(np.uint64)
    out = some[DEPTH:].copy()
    for back in range(1, DEPTH + 1):
        out |= some[DEPTH - back:len(some) - back] << np.uint64(8 * back)
    return out


def _add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique, place = np.unique(keys, return_inverse=True)
    return unique, np.bincount(place, counts, len(unique)).astype(np.int64)


def _count_sequences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Byte sequences of the words in ``batches(word, tables)``, each word as often as it has tables."""
    keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for batch in batches:
        stream, starts = _stream(batch["word"].tolist())
        times = np.repeat(batch["tables"].to_numpy(), np.diff([*starts, len(stream)]))
        for at in range(0, len(stream), _SLICE):
            end = min(at + _SLICE, len(stream))
            real = stream[at:end] != START[0]
            more, often = _add_up(_sequences(stream, at, end)[real], times[at:end][real])
            keys, counts = _add_up(np.concatenate([keys, more]), np.concatenate([counts, often]))
    yield pd.DataFrame({"sequence": keys.astype(np.int64), "n": counts})


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def table() -> pa.RecordBatch:
        return pa.record_batch({"word": pa.array(counts.keys(), pa.binary()), "n": pa.array(counts.values(), pa.int64())})

    for batch in batches:
        for text in batch["text"]:
            counts.update(spaced_words(text.as_py()))
            counts[END] += 1
            if len(counts) > 100_000:
                yield table()
                counts.clear()
    yield table()


# ---- seating --------------------------------------------------------------------------------------

def seat_contexts(sequences: np.ndarray, counts: np.ndarray, root: np.ndarray, discount: float, strength: float,
                  burn_in: int, samples: int, seed: int) -> np.ndarray:
    """Averaged probabilities of the last byte of each sequence after those before it, by Gibbs sampling.

    The contexts must be complete: those of all ``sequences`` that end in the same bytes.
    """
    random = np.random.default_rng(seed)
    keys, up = {DEPTH: sequences}, {}
    for depth in range(DEPTH, 1, -1):
        keys[depth - 1], up[depth] = np.unique(keys[depth] & np.uint64((1 << 8 * depth) - 1), return_inverse=True)
    room = {d: np.unique(k >> np.uint64(8), return_inverse=True)[1] for d, k in keys.items()}
    dish = (keys[1] & np.uint64(255)).astype(int)
    customers, tables = {DEPTH: counts}, {}
    for depth in range(DEPTH, 0, -1):
        tables[depth] = np.ones(len(keys[depth]), np.int64)
        if depth > 1:
            customers[depth - 1] = np.bincount(up[depth], minlength=len(keys[depth - 1]))

    def predict() -> dict[int, np.ndarray]:
        chance = {}
        for depth in range(1, DEPTH + 1):
            parent = root[dish] if depth == 1 else chance[depth - 1][up[depth]]
            total, seats = (np.bincount(room[depth], x[depth])[room[depth]] for x in (customers, tables))
            chance[depth] = (customers[depth] - discount * tables[depth]
                             + (strength + discount * seats) * parent) / (strength + total)
        return chance

    mean, chance = np.zeros(len(sequences)), predict()
    for sweep in range(burn_in + samples):
        for depth in range(DEPTH, 0, -1):
            parent = root[dish] if depth == 1 else chance[depth - 1][up[depth]]
            others = np.bincount(room[depth], tables[depth])[room[depth]] - tables[depth]
            tables[depth] = seat(customers[depth], others, parent, discount, strength, random)
            if depth > 1:
                customers[depth - 1] = np.bincount(up[depth], tables[depth], len(keys[depth - 1])).astype(np.int64)
        chance = predict()
        if sweep >= burn_in:
            mean += chance[DEPTH] / samples
    return mean


# ---- the finished model ---------------------------------------------------------------------------

class Lookup:
    """Numbers by 64-bit key, for whole arrays of keys at a time (open addressing). The table is
    built where it is first used, so that only keys and values travel."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.given = keys, values.astype(np.float32)
        self.keys: np.ndarray | None = None

    def __reduce__(self):
        return Lookup, self.given

    def _build(self) -> None:
        keys, values = self.given
        bits = max(4, (4 * len(keys)).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.full(1 << bits, ~np.uint64(0))
        self.values = np.full(1 << bits, np.nan, np.float32)
        place, left = self._slots(keys), np.arange(len(keys))
        while len(left):
            free = left[self.keys[place[left]] == ~np.uint64(0)]
            _, first = np.unique(place[free], return_index=True)
            put = free[first]
            self.keys[place[put]], self.values[place[put]] = keys[put], values[put]
            left = left[self.keys[place[left]] != keys[left]]
            place[left] = (place[left] + 1) & self.mask

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.intp)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The keys' values, NaN for unknown keys."""
        if self.keys is None:
            self._build()
        place = self._slots(keys)
        there = self.keys.take(place)
        out = self.values.take(place)
        left = np.flatnonzero(there != keys)
        while len(left):
            left = left[self.keys[place[left]] != ~np.uint64(0)]
            place[left] = (place[left] + 1) & self.mask
            out[left] = self.values[place[left]]
            left = left[self.keys[place[left]] != keys[left]]
        return out


@dataclass
class Spelling:
    """log10 probabilities of the bytes of all known words, each after the DEPTH bytes before it.
    ``held``, by sequence, are the most frequent ones; all others stand in the table ``others(sequence, log10)``."""
    held: Broadcast
    others: DataFrame | None = None

    def add_to(self, words: DataFrame) -> DataFrame:
        """Add to ``words(word)``, which the model was fitted to, the probability ``spelled`` of a table
        that is new to the restaurant of words."""
        held = self.held

        @F.arrow_udf("log10 double, others array<long>")
        def spell(column: pa.Array) -> pa.Array:
            sums, ends, others = _spell(column.to_pylist(), held.value)
            others = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(others.astype(np.int64)))
            return pa.StructArray.from_arrays([pa.array(sums, pa.float64()), others], ["log10", "others"])

        spelled = words.withColumn("_held", spell.asNondeterministic()("word"))
        more = F.lit(0.0)
        if self.others is not None:
            looked_up = (spelled.select("word", F.explode("_held.others").alias("sequence")).join(self.others, "sequence")
                         .groupBy("word").agg(F.sum("log10").alias("_more")))
            spelled, more = spelled.join(looked_up, "word", "left"), F.coalesce("_more", F.lit(0.0))
        return spelled.withColumn("spelled", F.pow(F.lit(10.0), F.col("_held.log10") + more)).drop("_held", "_more")


def _spell(words: list[bytes], held: Lookup) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """log10 probability of each word as far as ``held`` tells it; where each word's other sequences
    begin and end; and these sequences."""
    stream, starts = _stream(words)
    sums, counts, others = np.zeros(len(words)), np.zeros(len(words), np.int64), [np.zeros(0, np.uint64)]
    for at in range(0, len(stream), _SLICE):
        end = min(at + _SLICE, len(stream))
        sequences = _sequences(stream, at, end)
        logs = np.where(stream[at:end] == START[0], 0, held.get(sequences)).astype(float)
        left = np.flatnonzero(np.isnan(logs))
        logs[left] = 0
        others.append(sequences[left])
        counts += np.bincount(np.searchsorted(starts, at + left, "right") - 1, minlength=len(words))
        first = int(np.searchsorted(starts, at, "right")) - 1
        last = int(np.searchsorted(starts, end, "left"))
        sums[first:last] += np.add.reduceat(logs, np.maximum(starts[first:last] - at, 0))
    return sums, np.concatenate([[0], np.cumsum(counts)]), np.concatenate(others)


def fit_spelling(words: DataFrame, discount: float = 0.6, strength: float = 1.0, burn_in: int = 3, samples: int = 4,
                 held: int = HELD_SEQUENCES, seed: int = 1) -> Spelling:
    """Fit the spelling restaurants to all ``words(word, tables)``. Every task holds the ``held`` most
    frequent byte sequences; the others are kept in a table."""
    spark = words.sparkSession
    path = run_dir(spark, "byte-sequences")
    (words.select("word", "tables").mapInPandas(_count_sequences, "sequence long, n long")
     .groupBy("sequence").agg(F.sum("n").alias("n")).write.parquet(f"{path}/counted"))
    before = F.shiftright("sequence", 8).bitwiseAND(F.lit(255))
    counted = spark.read.parquet(f"{path}/counted").withColumn("before", before)
    # Without context, a byte is as likely as the number of different bytes it follows suggests.
    root = np.full(256, 0.5)
    pairs = counted.select("before", F.col("sequence").bitwiseAND(F.lit(255)).alias("byte")).distinct()
    for row in pairs.groupBy("byte").count().collect():
        root[row["byte"]] += row["count"]
    root /= root.sum()

    def seat_group(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("sequence")
        chances = seat_contexts(group["sequence"].to_numpy().astype(np.uint64), group["n"].to_numpy(), root, discount,
                                strength, burn_in, samples, seed)
        return pd.DataFrame({"sequence": group["sequence"], "n": group["n"], "log10": np.log10(chances.astype(np.float32))})

    counted.groupBy("before").applyInPandas(seat_group, "sequence long, n long, log10 float").write.parquet(f"{path}/seated")
    seated = spark.read.parquet(f"{path}/seated")
    frequent = most_frequent(seated, held).select("sequence", "n", "log10").toArrow()  # bounded by ``held``
    sequences, counts, logs = (column.to_numpy() for column in frequent.columns)
    lookup = spark.sparkContext.broadcast(Lookup(sequences.astype(np.uint64), logs))
    if seated.count() == len(sequences):
        return Spelling(lookup)
    others = seated.filter(F.col("n") < int(counts.min())) if len(counts) else seated
    return Spelling(lookup, others.select("sequence", "log10"))


# ---- the model of words ---------------------------------------------------------------------------

@dataclass
class WordModel:
    """``words(word, key, n, log10, rest)`` holds every word of the corpus with its count, its log10
    probability without context, as ``unknown`` is that of the unknown word, and what it leaves to
    that as a context; ``followers`` are the contexts. ``total`` counts tokens and ``distinct`` different words."""
    words: DataFrame
    followers: Followers
    total: int
    distinct: int
    unknown: float


def _seat_words(words: DataFrame, path: str, discount: float, strength: float, burn_in: int, samples: int, seed: int) -> DataFrame:
    """Sweep over the restaurant of all ``words(customers, tables, spelled)``. Returns them with the last
    sweep's ``tables`` and their ``mean`` over the samples. Words are seated in many tasks at once, each
    beside the tables that all others had after the sweep before; sweeps take turns in two folders."""
    spark = words.sparkSession
    seated = words.withColumn("mean", F.lit(0.0))
    for sweep in range(burn_in + samples):
        everywhere = seated.agg(F.coalesce(F.sum("tables"), F.lit(0))).first()[0]

        @F.arrow_udf("long")
        def seats(counts: pa.Array, tables: pa.Array, chances: pa.Array) -> pa.Array:
            customers, own, chance = (x.to_numpy(zero_copy_only=False) for x in (counts, tables, chances))
            random = np.random.default_rng([seed, sweep, len(customers), int(customers.sum())])
            return pa.array(seat(customers, everywhere - own, chance, discount, strength, random), pa.int64())

        share = 1 / samples if sweep >= burn_in else 0.0
        place = f"{path}/{sweep % 2}"
        (seated.withColumn("tables", seats.asNondeterministic()("customers", "tables", "spelled"))
         .withColumn("mean", F.col("mean") + share * F.col("tables")).write.mode("overwrite").parquet(place))
        seated = spark.read.parquet(place)
    return seated


def fit_language_model(texts: DataFrame, text: str = "text", frequent: int = FREQUENT_WORDS, strength: float = 1.0,
                       burn_in: int = 2, samples: int = 3, seed: int = 1) -> WordModel:
    """Fit the model to all ``texts``, whole; null counts as empty, each text ends with END."""
    spark = texts.sparkSession
    path = run_dir(spark, "word-counts")
    raw = texts.select(F.col(text).cast("binary").alias("text"))
    (raw.mapInArrow(_count_words, "word binary, n long")
     .groupBy("word").agg(F.sum("n").alias("n")).write.parquet(path))
    counted = spark.read.parquet(path)
    followers, sent = fit_followers(raw, counted, frequent, seed=seed)
    path = run_dir(spark, "word-customers")
    sent.write.parquet(path)
    words = spark.read.parquet(path).withColumn("tables", F.lit(1).cast("long"))
    total, everyone, distinct, once, twice = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("customers"), F.lit(0)), F.count("*"),
        F.count_if(F.col("customers") == 1), F.count_if(F.col("customers") == 2)).first()
    discount = min(0.95, max(0.1, once / max(1, once + 2 * twice)))  # the usual estimate from rare words
    spelling = fit_spelling(words, burn_in=1, samples=1, seed=seed)

    path = run_dir(spark, "word-tables")
    seated = _seat_words(spelling.add_to(words), path, discount, strength, burn_in, samples, seed)

    path = run_dir(spark, "word-spelling")
    fit_spelling(seated, seed=seed).add_to(seated.drop("spelled")).write.parquet(path)
    spelled = spark.read.parquet(path)
    tables, known = spelled.agg(F.coalesce(F.sum("mean"), F.lit(0.0)), F.coalesce(F.sum("spelled"), F.lit(0.0))).first()
    new, everything = strength + discount * tables, strength + everyone
    chance = (F.col("customers") - discount * F.col("mean") + new * F.col("spelled")) / everything
    return WordModel(spelled.select("word", "key", "n", F.log10(chance).alias("log10"), "rest"), followers, total, distinct,
                     float(np.log10(new * max(1 - known, 1e-9) / everything)))


def score_documents(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text",
                    frequent: int = FREQUENT_WORDS) -> DataFrame:
    """Score every document under the model and under plain word counts of the ``training`` rows.

    Tokens are the words between white space, with A-Z in lower case, and one end. Returns for
    each row its id, ``n_tokens``, ``n_known`` (tokens that occur in training), ``train_tokens``
    (all tokens there), ``base_score`` (log10 probability under word counts, each plus a half) and
    ``score`` (under the Pitman-Yor model). Null texts count as empty; repeated rows stay.
    """
    spark = docs.sparkSession
    with short_shuffles(spark):
        model = fit_language_model(docs.filter(training).select(text), text, frequent)
    scale = float(np.log10(model.total + 0.5 * (model.distinct + 1)))
    top = most_frequent(model.words, frequent).select(
        "word", (F.log10(F.col("n") + 0.5) - scale).alias("base"), F.pow(F.lit(10.0), "log10").alias("chance")).toArrow()
    at = word_keys(model.followers.numbers, top["word"].to_pylist())
    # Rare words, which share the last number, add nothing here.
    bases, chances = np.zeros(len(at) + 1), np.ones(len(at) + 1)
    bases[at], chances[at] = top["base"].to_numpy(), top["chance"].to_numpy()
    held = replace(model.followers, table=None)
    known = spark.sparkContext.broadcast((held, bases, chances))

    @F.arrow_udf("n_tokens long, known long, base double, score double, rare array<struct<word: binary, times: long>>, "
                 "pairs array<struct<context: long, word: long>>")
    def compute(column: pa.Array) -> pa.Array:
        followers, base, chance = known.value
        sums, rare_words, rare_times, ends = [], [], [], [0]
        contexts, followed, pair_ends = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [0]
        for raw in column:
            words = [*spaced_words(raw.as_py()), END]
            keys = word_keys(followers.numbers, words)
            rare = Counter(compress(words, (keys < 0).tolist()))
            score, before, after = followers.log10(keys, chance)
            contexts.append(before)
            followed.append(after)
            pair_ends.append(pair_ends[-1] + len(after))
            rare_words += rare.keys()
            rare_times += rare.values()
            ends.append(len(rare_words))
            sums.append((len(words), len(words) - rare.total(), base[np.maximum(keys, -1)].sum(), score))
        counts = list(zip(*sums)) or [()] * 4
        rare = pa.StructArray.from_arrays([pa.array(rare_words, pa.binary()), pa.array(rare_times, pa.int64())], ["word", "times"])
        pairs = pa.StructArray.from_arrays([np.concatenate(contexts), np.concatenate(followed)], ["context", "word"])
        return pa.StructArray.from_arrays(
            [pa.array(counts[0], pa.int64()), pa.array(counts[1], pa.int64()), pa.array(counts[2], pa.float64()),
             pa.array(counts[3], pa.float64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rare),
             pa.ListArray.from_arrays(pa.array(pair_ends, pa.int32()), pairs)],
            ["n_tokens", "known", "base", "score", "rare", "pairs"])

    path = run_dir(spark, "document-scores")
    (docs.select(F.col(doc_id).alias("id"), compute.asNondeterministic()(F.col(text).cast("binary")).alias("found"))
     .select(F.monotonically_increasing_id().alias("row"), "id", "found.*").write.parquet(path))
    scored = spark.read.parquet(path)
    # Each word of a document is also the context of one, as the end stands before the first word.
    looked_up = scored.select("row", F.inline("rare")).join(model.words, "word", "left").fillna(
        {"n": 0, "log10": model.unknown, "rest": 1.0})
    rare = looked_up.groupBy("row").agg(
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * (F.log10(F.col("n") + 0.5) - scale)).alias("more_base"),
        F.sum(F.col("times") * (F.col("log10") + F.log10("rest"))).alias("more_score"))
    parent = model.words.select(F.col("key").alias("word"), F.pow(F.lit(10.0), "log10").alias("chance"))
    table = model.followers.table
    gains = (table.filter("word >= 0").join(F.broadcast(parent.filter("word >= 0")), "word")
             .union(table.filter("word < 0").join(parent.filter("word < 0"), "word"))
             .select("context", "word", F.log10(1 + F.col("gain") / F.col("chance")).cast("float").alias("more")))
    paired = (scored.select("row", F.inline("pairs")).join(gains, ["context", "word"])
              .groupBy("row").agg(F.sum("more").alias("pair_score")))
    added = ["more_known", "more_base", "more_score", "pair_score"]
    return scored.drop("rare", "pairs").join(rare, "row", "left").join(paired, "row", "left").fillna(0, added).select(
        F.col("id").alias(doc_id), "n_tokens", (F.col("known") + F.col("more_known")).alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"), (F.col("base") + F.col("more_base")).alias("base_score"),
        (F.col("score") + F.col("more_score") + F.col("pair_score")).alias("score"))
