"""Keeping the catalog in order: new deliveries of known books, and books listed twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import is_blank
from shelfwise.operators.catalog import BOOK_COLUMNS
from shelfwise.operators.numbering import block_width_for, number_rows


def apply_delivery(stored: DataFrame, parsed: DataFrame) -> DataFrame:
    """The ``stored`` books with a delivery of parsed catalog lines applied by exact ISBN.

    The last line of each ISBN counts. Stored books keep their ID and take over title,
    author and url; unknown ISBNs become new books, numbered in line order after the
    highest ID. Lines that are malformed or have a blank ISBN change nothing."""
    latest = (parsed.where(F.col("ok") & ~is_blank("isbn")).groupBy("isbn")
              .agg(F.max(F.struct("line_no", "title", "author", "url")).alias("new")))
    updated = stored.join(latest, "isbn", "left").select("book_id", "isbn", *[
        F.when(F.col("new").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(c)).alias(c)
        for c in ("title", "author", "url")])
    added = latest.join(stored.select("isbn"), "isbn", "left_anti").select("isbn", "new.*")
    top = stored.agg(F.max("book_id")).first()[0] or 0
    numbered = number_rows(added, "line_no", "book_id", first=top + 1, block_width=block_width_for(parsed, "line_no"))
    return updated.select(*BOOK_COLUMNS).unionByName(
        numbered.withColumn("book_id", F.col("book_id").cast("int")).select(*BOOK_COLUMNS))


def delivery_rejects(parsed: DataFrame) -> DataFrame:
    """Lines of a delivery that change nothing: malformed ones and those with a blank ISBN."""
    return parsed.where(~F.col("ok") | is_blank("isbn")).select("line_no", "value")


def merged_ids(books: DataFrame) -> DataFrame:
    """Books that another row of the same ISBN stands for: book_id, kept_id (the newest
    row). Rows with a blank ISBN stand for themselves."""
    named = books.where(~is_blank("isbn")).select("isbn", "book_id")
    newest = named.groupBy("isbn").agg(F.max("book_id").alias("kept_id"))
    return named.join(newest, "isbn").where(F.col("book_id") != F.col("kept_id")).select("book_id", "kept_id")


def move_rows(rows: DataFrame, moves: DataFrame) -> DataFrame:
    """``rows`` with the book_id of merged books replaced by the ID that stays."""
    columns = [F.coalesce("kept_id", "book_id").alias("book_id") if c == "book_id" else F.col(c) for c in rows.columns]
    return rows.join(moves, "book_id", "left").select(*columns)


def best_of_each(recs: DataFrame) -> DataFrame:
    """Stored recommendations with one row per user and book: the highest score, with
    null and NaN below all others."""
    usable = F.col("score").isNotNull() & ~F.isnan("score")
    return (recs.groupBy("user_id", "book_id").agg(F.max(F.struct(usable.alias("usable"), "score")).alias("best"))
            .select("user_id", "book_id", "best.score"))
