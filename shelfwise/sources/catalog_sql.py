"""The catalog as a Latin-1 file of SQL insert statements, for loading into the
relational store, and reading such a file back.

Spark's text writer writes the bytes of a string as they are, so each line is
encoded to ISO-8859-1 and the bytes are carried in a string column; reading
decodes the raw bytes of each line the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.text import sql_escape, sql_unescape

# Shape of one exported line: the ID and four quoted strings.
_QUOTED = r"'((?:[^'\\]++|\\.)*+)'"
INSERT_LINE = (r"^insert into book values \((-?[0-9]+), " + _QUOTED + ", " + _QUOTED + ", "
               + _QUOTED + ", " + _QUOTED + r"\);$")


def catalog_sql_lines(books: DataFrame) -> DataFrame:
    """One ``insert into book values (...)`` line per book: book_id, line."""
    line = F.format_string("insert into book values (%d, '%s', '%s', '%s', '%s');",
                           F.col("book_id"), sql_escape("isbn"), sql_escape("title"),
                           sql_escape("author"), sql_escape("url"))
    return books.select("book_id", line.alias("line"))


def write_catalog_sql(books: DataFrame, path: str) -> None:
    """Write the insert lines as ISO-8859-1 text to ``path``, replacing an earlier export."""
    latin1 = F.encode(F.col("line"), "ISO-8859-1").cast("string")
    catalog_sql_lines(books).select(latin1.alias("value")).write.mode("overwrite").text(path)


def read_catalog_sql(spark: SparkSession, path: str) -> DataFrame:
    """Parse the lower-case insert lines of an ISO-8859-1 export back into books."""
    text = spark.read.text(path).select(F.decode(F.col("value").cast("binary"), "ISO-8859-1").alias("line"))
    inserts = text.where(F.col("line").startswith("insert"))
    def field(i):
        return F.regexp_extract("line", INSERT_LINE, i)

    return inserts.select(
        field(1).try_cast("int").alias("book_id"),
        sql_unescape(field(2)).alias("isbn"), sql_unescape(field(3)).alias("title"),
        sql_unescape(field(4)).alias("author"), sql_unescape(field(5)).alias("url"))
