"""Ratings dump and rating log parsing on small made-up lines."""

from shelfwise.operators import catalog as cat
from shelfwise.operators import ratings as rat
from tests.test_catalog import DUMP

RATING_LINES = [
    (0, '"User-ID";"ISBN";"Book-Rating"'),
    (1, '"1";"0000000011";"8"'),
    (2, '"1";"000000002X";"0"'),
    (3, '"2";"000000002x";"7"'),
    (4, '"2";"9999999999";"5"'),
    (5, '"3";"000000002X";"10"'),
    (6, '"3";"000000002X";"4"'),
    (7, '"4";"000000002X"'),
    (8, '"5";"000000002X";"6"\r'),
    (9, ''),
    (10, '"6";"000000002X";"n/a"'),
    (11, '"7";"000000002X";"1";"x"'),
]


def test_build_ratings_small_case(spark):
    books = cat.build_catalog(spark.createDataFrame(DUMP, "line_no bigint, value string"))
    dump = spark.createDataFrame(RATING_LINES, "line_no bigint, value string")
    got = sorted(tuple(r) for r in rat.build_ratings(dump, cat.isbn_index(books)).collect())
    assert got == [(1, 3, 8.0), (3, 2, 4.0), (3, 2, 10.0), (5, 2, 6.0)]
    rejects = sorted(r.line_no for r in rat.rating_rejects(dump).collect())
    assert rejects == [7, 9, 10, 11]


def test_rating_log_parsing(spark):
    lines = spark.createDataFrame([
        ("278861;52;7.0",), ('"278862";"53";"6.5"',), ("278863;54;NaN",), ("278864;55;",),
        ("278865;56;inf",), ("garbage",), ("278866;57;3.0;extra",), (" 278867 ; 58 ; 2 ",),
        ("278861;52;7.0",), ("99999999999;1;1.0",), ("1;-1;1e3",),
    ], "value string")
    good = sorted(tuple(r) for r in rat.read_rating_log(lines).collect())
    assert good == [(1, -1, 1000.0), (278861, 52, 7.0), (278861, 52, 7.0), (278862, 53, 6.5),
                    (278866, 57, 3.0), (278867, 58, 2.0)]
    bad = sorted(r.value for r in rat.log_rejects(lines).collect())
    assert bad == sorted(["278863;54;NaN", "278864;55;", "278865;56;inf", "garbage", "99999999999;1;1.0"])


def test_training_keeps_repeats_and_seen_is_distinct(spark):
    hist = spark.createDataFrame([(1, 2, 5.0)], "user_id int, book_id int, rating float")
    log = spark.createDataFrame([(1, 2, 6.0), (1, 2, 6.0)], "user_id int, book_id int, rating float")
    assert rat.training_ratings(hist, log).count() == 3
    assert rat.seen_books(log).count() == 1
    assert rat.seen_books(log, hist).count() == 1
