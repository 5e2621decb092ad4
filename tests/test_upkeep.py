"""Catalog deliveries, merged books, the request backlog and lists for new readers."""

import numpy as np
from pyspark.sql import functions as F

from shelfwise.operators import consolidation as con
from shelfwise.operators.numbering import number_sorted
from shelfwise.plans import accounts, inputs, ranking

BOOKS = "book_id int, isbn string, title string, author string, url string"
LINES = "line_no bigint, value string, ok boolean, isbn string, title string, author string, url string"


def test_delivery_updates_known_books_and_numbers_new_ones(spark):
    stored = spark.createDataFrame([(1, "a", "old", "x", "u"), (2, "a", "older", "x", "u"), (3, " ", "blank", "x", "u")], BOOKS)
    parsed = spark.createDataFrame([
        (10, "l10", True, "b", "new b", "y", "v"), (12, "l12", True, "a", "first", "y", "v"),
        (14, "l14", True, "a", "last", "y", "v"), (16, "l16", True, " ", "no isbn", "y", "v"),
        (18, "l18", False, None, None, None, None), (8, "l8", True, "c", "new c", "y", "v")], LINES)
    once = con.apply_delivery(stored, parsed)
    rows = sorted((r.book_id, r.isbn, r.title) for r in once.collect())
    assert rows == [(1, "a", "last"), (2, "a", "last"), (3, " ", "blank"), (4, "c", "new c"), (5, "b", "new b")]
    assert sorted(con.apply_delivery(once, parsed).collect()) == sorted(once.collect())
    assert sorted(r.line_no for r in con.delivery_rejects(parsed).collect()) == [16, 18]


def test_best_of_each_ranks_null_and_nan_lowest(spark):
    nan = float("nan")
    recs = spark.createDataFrame([(1, 1, nan), (1, 1, -2.0), (1, 1, None), (1, 2, None), (2, 1, 3.0), (2, 1, 4.0)],
                                 "user_id int, book_id int, score float")
    got = {(r.user_id, r.book_id): r.score for r in con.best_of_each(recs).collect()}
    assert got == {(1, 1): -2.0, (1, 2): None, (2, 1): 4.0}


def test_number_sorted_is_dense_over_many_partitions(spark, tmp_path):
    rows = spark.range(5000).select("id", (F.col("id") % 7).alias("k")).repartition(13)
    got = number_sorted(rows, [F.col("k").desc(), F.col("id")], "n", str(tmp_path / "sorted")).collect()
    assert [r.n for r in sorted(got, key=lambda r: (-r.k, r.id))] == list(range(1, 5001))


def test_fold_in_lists_are_for_unknown_readers_only(spark, sf0001):
    rows = ranking.fold_in_new_readers(spark, sf0001).collect()
    known = {r.user_id for r in inputs.reader_factors(spark, sf0001).collect()}
    seen = {(r.user_id, r.book_id) for r in inputs.logged(spark, sf0001).collect()}
    assert rows and not known & {r.user_id for r in rows}
    assert all(r.score > 0 and (r.user_id, r.book_id) not in seen for r in rows)
