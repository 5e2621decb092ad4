"""Finding licence statements with a positional index of rare licence words.

Every document keeps the places of the words that licence texts use. The word of each
licence's key phrase that is rarest in the corpus points to that licence and to its own
place in the phrase. So only a document's rare licence words are looked up; the words
around them must stand at the same distances as in the licence, and the whole key phrase
must be there. All of it runs as Spark expressions within each document's row: no
document is joined, grouped or sent to Python. The time grows with the text's length.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.session import run_dir


@dataclass(frozen=True)
class License:
    """``text`` is a usual statement in lower-case words and contains the mandatory ``phrase``."""
    label: str
    phrase: str
    text: str = ""


#: Phrases that name a licence or a claim wherever they stand.
NOTICES = (License("cc-by", "cc by"), License("gpl", "general public license"), License("reserved", "all rights reserved"))

LICENSES = (
    *NOTICES,
    License("apache", "apache license", "licensed under the apache license version 2 0"),
    License("bsd", "redistribution and use in source and binary forms"),
    License("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    License("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    License("cc0", "cc0", "cc0 1 0 universal"),
    License("lgpl", "lesser general public license", "gnu lesser general public license version 3"),
    License("mit", "mit license", "released under the mit license"),
    License("mpl", "mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
)

#: Words of statements that are too common to tell anything; they are indexed only for key phrases.
COMMON = frozenset("a and in is of or the this to under".split())


def _words(text: str) -> Column:
    """Runs of letters, digits and characters beyond ASCII, with A-Z in lower case. The Kelvin
    sign, the only other character whose lower case is an ASCII letter alone, stays apart."""
    lower = F.lower(F.replace(F.coalesce(F.col(text), F.lit("")), F.lit("K"), F.lit("ķ")))
    words = F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.filter(words, lambda word: word != "")


def license_places(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   licenses: tuple[License, ...] = LICENSES) -> DataFrame:
    """For every row of ``docs``, its id, ``n_words`` (how many words its text has) and ``places``:
    an array of (label, start, share) with the word, from 0, at which a licence's key phrase
    starts, and how much of the licence's statement stands around it, weighted by the rarity of
    its words (0 to 1). Repeated rows stay; null and empty texts have no words and no places."""
    spark = docs.sparkSession
    statements = [(lic, (lic.text or lic.phrase).split(), lic.phrase.split()) for lic in licenses]
    vocabulary = {w for _, words, phrase in statements for w in (*phrase, *(w for w in words if w not in COMMON))}
    numbered = F.transform("words", lambda word, at: F.struct(at.alias("at"), word.alias("word")))
    indexed = F.filter(numbered, lambda hit: hit["word"].isin(sorted(vocabulary)))
    path = run_dir(spark, "license-words")
    (docs.select(F.col(doc_id).alias("id"), _words(text).alias("words"))
     .select("id", F.size("words").cast("long").alias("n_words"), indexed.alias("hits")).write.parquet(path))
    index = spark.read.parquet(path)
    # One row for each licence word at most comes back.
    seen = {r["word"]: r["count"] for r in index.select(F.explode(F.array_distinct("hits.word")).alias("word"))
            .groupBy("word").count().collect()}
    rows = index.count()
    rarity = {w: math.log((rows + 1) / (seen.get(w, 0) + 0.5)) for w in vocabulary}
    none = F.array().cast("array<struct<label: string, start: int, share: double>>")
    found = F.when(F.size("hits") > 0, _places(statements, rarity)).otherwise(none)
    return index.select(F.col("id").alias(doc_id), "n_words", found.alias("places"))


def _template(label: str, words: list[str], phrase: list[str], rarity: dict[str, float], rarest: int) -> Column:
    """A licence as it looks from the rarest word of its key phrase. ``own`` is the key phrase's part of
    the statement's weight, ``around`` the other words by their distance from the phrase's start."""
    ahead = next(i for i in range(len(words)) if words[i:i + len(phrase)] == phrase)
    weights = {i - ahead: (w, rarity[w]) for i, w in enumerate(words) if w in rarity and w not in COMMON}
    total = sum(weight for _, weight in weights.values()) or 1.0
    around = [F.struct(F.lit(i).alias("offset"), F.lit(w).alias("word"), F.lit(weight / total).alias("weight"))
              for i, (w, weight) in weights.items() if not 0 <= i < len(phrase)]
    own = sum(weight for i, (_, weight) in weights.items() if 0 <= i < len(phrase)) / total
    return F.struct(F.lit(label).alias("label"), F.lit(rarest).alias("rarest"), F.array(*map(F.lit, phrase)).alias("phrase"),
                    F.lit(float(own)).alias("own"),
                    F.array(*around).cast("array<struct<offset: int, word: string, weight: double>>").alias("around"))


def _places(statements: list[tuple[License, list[str], list[str]]], rarity: dict[str, float]) -> Column:
    """Where key phrases stand in the document whose licence words are in column ``hits``."""
    templates = defaultdict(list)
    for lic, words, phrase in statements:
        rarest = min(range(len(phrase)), key=lambda i: (-rarity[phrase[i]], i))
        templates[phrase[rarest]].append(_template(lic.label, words, phrase, rarity, rarest))
    postings = F.create_map(*chain.from_iterable((F.lit(word), F.array(*found)) for word, found in templates.items()))
    longest = max(len(words) for _, words, _ in statements)
    numbered = F.transform("hits", lambda hit, i: F.struct(hit["at"].alias("at"), hit["word"].alias("word"), i.alias("i")))
    rare = F.filter(numbered, lambda hit: hit["word"].isin(sorted(templates)))

    def stands(hit: Column, template: Column) -> Column:
        # All words of the phrase are licence words, so they follow each other in ``hits``, too.
        first, length = hit["i"] - template["rarest"], F.size(template["phrase"])
        here = F.slice("hits", F.greatest(first, F.lit(0)) + 1, length)
        last = F.get("hits", first + length - 1)["at"]
        return ((first >= 0) & (F.transform(here, lambda near: near["word"]) == template["phrase"])
                & (last - F.get("hits", first)["at"] == length - 1))

    def place(hit: Column, template: Column) -> Column:
        start = hit["at"] - template["rarest"]
        near = F.slice("hits", F.greatest(hit["i"] - longest, F.lit(0)) + 1, 2 * longest + 1)
        share = F.aggregate(template["around"], template["own"], lambda total, other: total + F.when(
            F.array_contains(near, F.struct((start + other["offset"]).alias("at"), other["word"].alias("word"))),
            other["weight"]).otherwise(0.0))
        return F.struct(template["label"].alias("label"), start.alias("start"), F.least(F.lit(1.0), share).alias("share"))

    return F.flatten(F.transform(rare, lambda hit: F.transform(
        F.filter(F.element_at(postings, hit["word"]), lambda template: stands(hit, template)),
        lambda template: place(hit, template))))
