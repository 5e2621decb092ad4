"""Raw Latin-1 dump files read as numbered lines, in file order across splits."""

import os
import tempfile

from shelfwise.operators import catalog as cat
from shelfwise.sources.dumps import read_catalog_dump, read_lines
from tests.test_catalog import DUMP


def test_latin1_dump_file_builds_the_catalog(spark):
    folder = tempfile.mkdtemp(prefix="shelfwise-dump-")
    with open(os.path.join(folder, "book.sql"), "wb") as f:
        f.write("\n".join(v for _, v in DUMP).encode("latin-1") + b"\n")
    lines = read_catalog_dump(spark, folder)
    assert sorted(tuple(r) for r in lines.collect()) == [(i, v) for i, v in DUMP]
    books = {r.book_id: r.title for r in cat.build_catalog(lines).collect()}
    assert books[1] == "Café Days" and books[2] == "It's Salt, Pepper"


def test_line_numbers_follow_file_order_across_many_splits(spark):
    folder = tempfile.mkdtemp(prefix="shelfwise-lines-")
    expected = []
    for name in ("a.txt", "b.txt"):
        rows = [f"{name} line {i} ñ" for i in range(3000)]
        expected += rows
        with open(os.path.join(folder, name), "wb") as f:
            f.write(("\r\n".join(rows) + "\r\n").encode("latin-1"))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = sorted((r.line_no, r.value) for r in read_lines(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == list(enumerate(expected))


def test_ratings_from_dump_files(spark):
    from shelfwise.plans.ingest import build_catalog_from_file, build_ratings_from_file
    from tests.test_ratings import RATING_LINES
    folder = tempfile.mkdtemp(prefix="shelfwise-files-")
    os.makedirs(os.path.join(folder, "books")), os.makedirs(os.path.join(folder, "ratings"))
    with open(os.path.join(folder, "books", "book.sql"), "wb") as f:
        f.write("\n".join(v for _, v in DUMP).encode("latin-1"))
    with open(os.path.join(folder, "ratings", "ratings.csv"), "wb") as f:
        f.write("\n".join(v for _, v in RATING_LINES).encode("latin-1"))
    books = build_catalog_from_file(spark, os.path.join(folder, "books"), os.path.join(folder, "out", "catalog"))
    ratings = build_ratings_from_file(spark, os.path.join(folder, "ratings"), books,
                                      os.path.join(folder, "out", "ratings"))
    assert sorted(tuple(r) for r in ratings.collect()) == [(1, 3, 8.0), (3, 2, 4.0), (3, 2, 10.0), (5, 2, 6.0)]
    again = build_catalog_from_file(spark, os.path.join(folder, "books"), os.path.join(folder, "out", "catalog"))
    assert again.count() == 5
