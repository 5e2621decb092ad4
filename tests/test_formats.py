"""Round trips of the text formats: SQL inserts in Latin-1, ratings CSV, the log."""

import glob
import os
import tempfile
from shelfwise.sources import catalog_sql, ratings_csv

BOOK_SCHEMA = "book_id int, isbn string, title string, author string, url string"


def test_catalog_sql_round_trip_in_latin1(spark):
    books = spark.createDataFrame([
        (1, "0000000011", "Café Días", "A. Núñez", "http://x/1m"),
        (2, "000000002X", "It's \"quoted\" \\ back", "O'Neil", ""),
        (3, "0000000033", "Ã© mojibake &amp; entity", "", "u"),
    ], BOOK_SCHEMA)
    out = tempfile.mkdtemp(prefix="shelfwise-sql-")
    catalog_sql.write_catalog_sql(books, f"{out}/book.sql")
    raw = b"".join(open(p, "rb").read() for p in glob.glob(f"{out}/book.sql/part-*"))
    assert "Café Días".encode("latin-1") in raw
    assert b"insert into book values (2, '000000002X', 'It\\'s \\\"quoted\\\" \\\\ back', 'O\\'Neil', '');" in raw
    back = catalog_sql.read_catalog_sql(spark, f"{out}/book.sql")
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in books.collect())


def test_ratings_csv_round_trip_and_header_switch(spark):
    ratings = spark.createDataFrame([(1, 2, 7.0), (1, 2, 7.0), (3, 4, 6.5)], "user_id int, book_id int, rating float")
    out = tempfile.mkdtemp(prefix="shelfwise-csv-")
    ratings_csv.write_ratings_csv(ratings.coalesce(1), f"{out}/r.csv")
    lines = sorted(r.value for r in spark.read.text(f"{out}/r.csv").collect())
    assert lines == ['"1";"2";"7.0"', '"1";"2";"7.0"', '"3";"4";"6.5"']
    assert ratings_csv.read_ratings_csv(spark, f"{out}/r.csv").count() == 3
    assert ratings_csv.read_ratings_csv(spark, f"{out}/r.csv", header=True).count() == 2
