"""The books catalog: parsing the SQL catalog dump, dense book IDs and lookups.

A catalog line is a dump line starting with upper-case ``INSERT``; its
``VALUES (...)`` list holds single-quoted strings with backslash escapes and bare
integers. A valid line has exactly eight fields (isbn, title, author, year,
publisher, small/medium/large cover URL) with a bare integer year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import name_key, sql_unescape
from shelfwise.operators.numbering import number_rows

# One field of a VALUES list: a quoted string with backslash escapes, or a bare
# token; (?s) lets garbled text hold characters that count as line ends. Possessive quantifiers keep matching linear on titles thousands of characters long.
VALUE_TOKEN = r"(?s)'(?:[^'\\]++|\\.)*+'|[^,'\s][^,]*+"
VALUES_BODY = r"(?s)VALUES\s*\((.*)\)\s*;?\s*$"
YEAR_PATTERN = r"^\s*-?[0-9]+\s*$"
CATALOG_FIELDS = 8

BOOK_COLUMNS = ["book_id", "isbn", "title", "author", "url"]


def _field(tokens, i: int):
    tok = F.try_element_at(tokens, F.lit(i))
    quoted = tok.startswith("'")
    return F.when(quoted, sql_unescape(tok.substr(F.lit(2), F.length(tok) - 2))).otherwise(tok)


def parse_catalog_lines(dump: DataFrame) -> DataFrame:
    """Parse the catalog lines of a dump (line_no, value).

    Returns line_no, value, ok and, for good lines, isbn, title, author, url.
    Lines not starting with ``INSERT`` are left out: they are not catalog lines.
    """
    lines = dump.where(F.col("value").startswith("INSERT")).select("line_no", "value")
    tokens = F.regexp_extract_all(F.regexp_extract("value", VALUES_BODY, 1), F.lit(VALUE_TOKEN), 0)
    parsed = lines.withColumn("_tok", tokens)
    ok = (F.size("_tok") == CATALOG_FIELDS) & F.try_element_at("_tok", F.lit(4)).rlike(YEAR_PATTERN)
    return parsed.select(
        "line_no", "value", ok.alias("ok"),
        _field(F.col("_tok"), 1).alias("isbn"),
        _field(F.col("_tok"), 2).alias("title"),
        _field(F.col("_tok"), 3).alias("author"),
        _field(F.col("_tok"), 7).alias("url"),
    )


def catalog_rejects(dump: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Catalog lines that cannot become books: line_no and value, unchanged.
    ``parsed`` may pass in ``parse_catalog_lines(dump)`` already computed."""
    parsed = parse_catalog_lines(dump) if parsed is None else parsed
    return parsed.where(~F.col("ok")).select("line_no", "value")


def build_catalog(dump: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """The books table: valid catalog lines numbered 1..n in line order.
    ``parsed`` may pass in ``parse_catalog_lines(dump)`` already computed."""
    parsed = parse_catalog_lines(dump) if parsed is None else parsed
    good = parsed.where("ok").select("line_no", "isbn", "title", "author", "url")
    return (number_rows(good, "line_no", "book_id")
            .select(F.col("book_id").cast("int").alias("book_id"), "isbn", "title", "author", "url"))


def isbn_index(books: DataFrame) -> DataFrame:
    """One book ID per ISBN (exact text): the highest, i.e. the newest catalog line."""
    return books.groupBy("isbn").agg(F.max("book_id").alias("book_id"))


def books_by_id(books: DataFrame, ids: DataFrame) -> DataFrame:
    """Catalog rows whose book_id is in ``ids`` (a frame with a book_id column)."""
    wanted = ids.select(F.col("book_id").cast("int").alias("book_id")).where(F.col("book_id").isNotNull())
    return books.join(wanted, "book_id", "left_semi").select(*BOOK_COLUMNS)


def books_by_isbn(books: DataFrame, requested: DataFrame) -> DataFrame:
    """Catalog rows matching requested ISBN texts (column ``requested``) the way the
    database compares text: ignoring case and trailing spaces."""
    req = requested.select("requested").where(F.col("requested").isNotNull()).distinct()
    keyed_books = books.withColumn("_key", name_key("isbn"))
    return (req.withColumn("_key", name_key("requested"))
            .join(keyed_books, "_key")
            .select("requested", *BOOK_COLUMNS))
