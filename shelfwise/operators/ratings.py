"""Ratings: the historical ratings dump, the submitted-scores log and the
training set built from both."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import (
    finite_or_null, int32_or_null, isbn_key, strip_blanks, strip_blanks_and_quotes, strip_quotes,
)

# The header line of the ratings dump.
RATING_DUMP_HEADER = '"User-ID";"ISBN";"Book-Rating"'

RATING_COLUMNS = ["user_id", "book_id", "rating"]


def parse_rating_dump(dump: DataFrame) -> DataFrame:
    """Parse ratings dump lines (line_no, value), header excluded.

    A line is stripped of white space at both ends and split on ';'. It is good
    when it has exactly three fields and the user and rating fields, stripped of
    double quotes, are 32-bit integers. Returns line_no, value, ok, user_id, isbn, rating.
    """
    line = strip_blanks("value")
    parts = F.split(line, ";", -1)
    three = F.size(parts) == 3
    user = int32_or_null(strip_quotes(F.try_element_at(parts, F.lit(1))))
    rating = int32_or_null(strip_quotes(F.try_element_at(parts, F.lit(3))))
    isbn = F.when(three, strip_quotes(F.try_element_at(parts, F.lit(2))))
    # inline() evaluates the parse once per line; filters on its fields stay above it.
    parsed = dump.select("line_no", "value", F.inline(F.array(F.struct(
        (line == F.lit(RATING_DUMP_HEADER)).alias("_header"),
        (three & user.isNotNull() & rating.isNotNull()).alias("ok"),
        user.alias("user_id"), isbn.alias("isbn"), rating.alias("rating")))))
    return parsed.where(~F.col("_header")).drop("_header")


def rating_rejects(dump: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Ratings dump lines that cannot be parsed: line_no and value, unchanged.
    ``parsed`` may pass in ``parse_rating_dump(dump)`` already computed."""
    parsed = parse_rating_dump(dump) if parsed is None else parsed
    return parsed.where(~F.col("ok")).select("line_no", "value")


def build_ratings(dump: DataFrame, isbn_to_book: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Integer-keyed ratings: good dump lines with rating 0 dropped and the ISBN
    replaced by its book ID (exact match; unknown ISBNs dropped).
    ``parsed`` may pass in ``parse_rating_dump(dump)`` already computed."""
    return rating_lines(dump, parsed).join(isbn_to_book, "isbn").select(
        "user_id", F.col("book_id").cast("int"), "rating")


def rating_lines(dump: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Good dump lines with a rating other than 0: line_no, user_id, isbn, rating."""
    parsed = parse_rating_dump(dump) if parsed is None else parsed
    return (parsed.where(F.col("ok") & (F.col("rating") != 0))
            .select("line_no", F.col("user_id").cast("int"), "isbn", F.col("rating").cast("float")))


def match_respelled(lines: DataFrame, books: DataFrame) -> DataFrame:
    """Rating lines whose ISBN the catalog lacks, with the newest book whose ISBN is
    the same but for white space, hyphens and the case of A-Z (null if none).
    Returns line_no, user_id, isbn, rating, book_id."""
    unknown = lines.join(books.select("isbn"), "isbn", "left_anti")
    spelled = (books.withColumn("_key", isbn_key("isbn")).where(F.col("_key") != "")
               .groupBy("_key").agg(F.max("book_id").alias("book_id")))
    return (unknown.withColumn("_key", isbn_key("isbn")).join(spelled, "_key", "left")
            .select("line_no", "user_id", "isbn", "rating", F.col("book_id").cast("int")))


def requested_isbns(dump: DataFrame) -> DataFrame:
    """The distinct ISBN fields of well-split ratings dump lines (column ``requested``)."""
    parts = F.split(strip_blanks("value"), ";", -1)
    return (dump.where(strip_blanks("value") != F.lit(RATING_DUMP_HEADER))
            .where(F.size(parts) == 3)
            .select(strip_blanks_and_quotes(F.try_element_at(parts, F.lit(2))).alias("requested"))
            .distinct())


def parse_rating_log(lines: DataFrame) -> DataFrame:
    """Parse submitted-scores log lines (column ``value``).

    Fields are split on ';' (fields after the third ignored) and stripped of white
    space and double quotes. Good lines have a 32-bit user and book and a finite
    score. Returns value, ok, user_id, book_id, rating.
    """
    parts = F.split("value", ";", -1)
    enough = F.size(parts) >= 3
    user = int32_or_null(strip_blanks_and_quotes(F.try_element_at(parts, F.lit(1))))
    book = int32_or_null(strip_blanks_and_quotes(F.try_element_at(parts, F.lit(2))))
    score = finite_or_null(strip_blanks_and_quotes(F.try_element_at(parts, F.lit(3)))).cast("float")
    ok = (enough & user.isNotNull() & book.isNotNull() & score.isNotNull()
          & (F.abs(score) < F.lit(float("inf"))))
    return lines.select("value", F.inline(F.array(F.struct(
        F.coalesce(ok, F.lit(False)).alias("ok"),
        F.when(enough, user).alias("user_id"),
        F.when(enough, book).alias("book_id"),
        F.when(enough, score).alias("rating")))))


def read_rating_log(lines: DataFrame) -> DataFrame:
    """Typed rows of the good log lines: user_id, book_id, rating; repeats kept."""
    return parse_rating_log(lines).where("ok").select(*RATING_COLUMNS)


def log_rejects(lines: DataFrame) -> DataFrame:
    """Log lines that cannot be read, unchanged; a line rejected twice appears twice."""
    return parse_rating_log(lines).where(~F.col("ok")).select("value")


def training_ratings(history: DataFrame, logged: DataFrame) -> DataFrame:
    """All historical ratings followed by all logged scores (union all, repeats kept)."""
    return history.select(*RATING_COLUMNS).unionByName(logged.select(*RATING_COLUMNS))


def seen_books(logged: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Distinct (user_id, book_id) pairs the users have scored in the log, plus
    those rated in ``history`` when it is given."""
    pairs = logged.select("user_id", "book_id")
    if history is not None:
        pairs = pairs.unionByName(history.select("user_id", "book_id"))
    return pairs.distinct()
