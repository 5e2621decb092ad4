"""Input that is easily misread: garbled lines, trailing text, missing scores and column titles."""

from shelfwise.operators import catalog
from shelfwise.sources import ratings_csv


def test_a_next_line_character_does_not_lose_the_book(spark):
    lines = [(i, f"INSERT INTO `books` VALUES ('i{i}','t{mark}','a',2001,'p','s','m','l');") for i, mark in enumerate(["", "\u0085", ""])]
    books = catalog.build_catalog(spark.createDataFrame(lines, "line_no long, value string")).collect()
    assert sorted((b.book_id, b.isbn, b.title) for b in books) == [(1, "i0", "t"), (2, "i1", "t\u0085"), (3, "i2", "t")]


def test_column_titles_are_skipped_once(spark, tmp_path):
    path = str(tmp_path / "ratings")
    lines = ['"user";"book";"rating"', *(f'"{i}";"2";"3.0"' for i in range(40))]
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(4).write.text(path)
    assert ratings_csv.read_ratings_csv(spark, path, header=True).count() == 40
