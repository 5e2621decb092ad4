"""Raw dump files as numbered lines.

The catalog dump and the ratings dump arrive as Latin-1 text files. Spark's
text reader keeps each line's raw bytes, which are decoded here with the file's
charset. Lines are numbered 0.. in file order (files in path order) without a
global sort: rows of one file split are contiguous and ordered by
``monotonically_increasing_id``, so a line's number is the running total of the
line counts of the splits before its own plus its offset inside the split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """All lines of the text file(s) at ``path``: line_no BIGINT, value STRING."""
    raw = spark.read.text(path).select(
        F.decode(F.col("value").cast("binary"), encoding).alias("value"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_row"))
    splits = raw.groupBy("_file", "_start").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_file", "_start", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (raw.join(offsets, ["_file", "_start"])
            .select((F.col("_offset") + F.col("_row") - F.col("_first")).alias("line_no"), "value"))


def read_catalog_dump(spark: SparkSession, path: str) -> DataFrame:
    """The catalog dump file as (line_no, value), ready for ``build_catalog``."""
    return read_lines(spark, path)


def read_rating_dump(spark: SparkSession, path: str) -> DataFrame:
    """The ratings dump file as (line_no, value), ready for ``build_ratings``."""
    return read_lines(spark, path)
