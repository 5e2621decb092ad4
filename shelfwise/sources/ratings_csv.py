"""Prepared ratings as quoted, semicolon-separated UTF-8 text (no header):
``"user";"book";"rating"`` per line, the file training reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.numbers import decimal_text

RATINGS_SCHEMA = "user_id INT, book_id INT, rating FLOAT"


def ratings_csv_lines(ratings: DataFrame) -> DataFrame:
    quoted = [F.concat(F.lit('"'), c, F.lit('"'))
              for c in (F.col("user_id").cast("string"), F.col("book_id").cast("string"),
                        decimal_text("rating"))]
    return ratings.select(F.concat_ws(";", *quoted).alias("value"))


def write_ratings_csv(ratings: DataFrame, path: str) -> None:
    """Write the ratings to ``path``, replacing an earlier export."""
    ratings_csv_lines(ratings).write.mode("overwrite").text(path)


def read_ratings_csv(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """Read a prepared ratings file. ``header=True`` skips its first line: that of the first
    part file only, as the others go on where it ends."""
    def read(paths: str | list[str], skip: bool = False) -> DataFrame:
        return spark.read.csv(paths, schema=RATINGS_SCHEMA, sep=";", header=skip, quote='"')

    if not header:
        return read(path)
    first, *others = sorted(read(path).inputFiles()) or [path]
    return read(first, skip=True).union(read(others)) if others else read(first, skip=True)
