"""Licence statements found in texts, against a plain search of the words."""

import random
import re
import time

from pyspark.sql import functions as F

from shelfwise.llm.license_scan import LICENSES, license_places


def plain_search(text):
    words = [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")) if w]
    phrases = [(lic.label, lic.phrase.split()) for lic in LICENSES]
    return len(words), sorted((label, i) for label, phrase in phrases for i in range(len(words))
                              if words[i:i + len(phrase)] == phrase)


def test_places_equal_a_plain_search(spark):
    chance = random.Random(4)
    pieces = [w for lic in LICENSES for w in (lic.phrase, lic.text, *lic.phrase.split())] + ["word", "of", "All Rights", "reserved."]
    texts = [" ".join(chance.choices(pieces, k=chance.randint(1, 40))) for _ in range(200)]
    texts += [None, "", "--", "cc", "cc by", "CC-BY CC BY-NC", "general public", texts[0], texts[0]]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumn("places", F.lit("also a column of the result"))
    rows = license_places(table).collect()
    assert len(rows) == len(texts)
    for row in rows:
        n_words, places = plain_search(texts[row.doc_id])
        assert row.n_words == n_words and sorted((p.label, p.start) for p in row.places) == places
        assert all(0 < p.share <= 1 for p in row.places)


def test_whole_statements_count_fully(spark):
    texts = ["Licensed under the Apache License, Version 2.0", "the apache license", "nothing at all"]
    rows = license_places(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()
    assert abs(rows[0].places[0].share - 1) < 1e-9 and 0 < rows[1].places[0].share < 0.9 and rows[2].places == []
    assert license_places(spark.createDataFrame([], "doc_id int, text string")).isEmpty()


def test_time_follows_the_length_of_a_text_that_repeats_a_phrase(spark):
    def seconds(times):
        table = spark.createDataFrame([(1, "general public license " * times)], "doc_id int, text string")
        start = time.perf_counter()
        assert len(license_places(table).first().places) == times
        return time.perf_counter() - start

    seconds(100)
    assert seconds(64_000) < 20
