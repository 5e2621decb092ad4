"""Preparing the data: the catalog and ratings dumps become typed tables, the
rating log is read with its bad lines quarantined, and the tables are exported
to the text formats the database loader and the trainer read."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import catalog as cat
from shelfwise.operators import ratings as rat
from shelfwise.plans import inputs
from shelfwise.plans.locations import output_dir, write_parquet
from shelfwise.plans.reference_sql import BLANKS_SQL, CATALOG_CTE, HISTORY_CTE, LOGGED_CTE
from shelfwise.sources import catalog_sql, dumps, ratings_csv

# Reference results of the ingest jobs, over the raw tables.
BUILD_CATALOG_SQL = f"WITH {CATALOG_CTE} SELECT * FROM catalog"
CATALOG_REJECTS_SQL = f"""WITH {CATALOG_CTE}
SELECT l.line_no, d.value FROM catalog_lines l JOIN book_dump d USING (line_no)
WHERE l.line_no NOT IN (SELECT line_no FROM catalog_good)"""
ISBN_INDEX_SQL = f"WITH {CATALOG_CTE} SELECT isbn, max(book_id) AS book_id FROM catalog GROUP BY isbn"
BUILD_RATINGS_SQL = f"WITH {CATALOG_CTE}, {HISTORY_CTE} SELECT user_id, book_id, rating FROM history"
RATING_REJECTS_SQL = f"WITH {CATALOG_CTE}, {HISTORY_CTE} SELECT line_no, value FROM dump_checked WHERE NOT ok"
READ_RATING_LOG_SQL = f"WITH {LOGGED_CTE} SELECT user_id, book_id, rating FROM logged"
LOG_REJECTS_SQL = f"WITH {LOGGED_CTE} SELECT value FROM log_typed WHERE NOT ok"
TRAINING_RATINGS_SQL = f"""WITH {CATALOG_CTE}, {LOGGED_CTE}, {HISTORY_CTE}
SELECT user_id, book_id, rating FROM history UNION ALL SELECT user_id, book_id, rating FROM logged"""
SEEN_BOOKS_SQL = f"WITH {LOGGED_CTE} SELECT DISTINCT user_id, book_id FROM logged"
SEEN_BOOKS_WITH_HISTORY_SQL = f"""WITH {CATALOG_CTE}, {LOGGED_CTE}, {HISTORY_CTE}
SELECT user_id, book_id FROM history UNION SELECT user_id, book_id FROM logged"""
BOOKS_BY_ID_SQL = f"""WITH {CATALOG_CTE}
SELECT * FROM catalog WHERE book_id IN (SELECT book_id FROM recommendations)"""
BOOKS_BY_ISBN_SQL = f"""WITH {CATALOG_CTE},
req AS (
    SELECT DISTINCT trim(parts[2], {BLANKS_SQL} || '"') AS requested
    FROM (SELECT string_split(trim(value, {BLANKS_SQL}), ';') AS parts,
                 trim(value, {BLANKS_SQL}) AS line FROM rating_dump)
    WHERE len(parts) = 3 AND line <> '"User-ID";"ISBN";"Book-Rating"'
)
SELECT r.requested, c.book_id, c.isbn, c.title, c.author, c.url
FROM req r JOIN catalog c ON rtrim(lower(c.isbn), ' ') = rtrim(lower(r.requested), ' ')"""


# A SQL string literal body with backslash, single and double quote escaped.
_ESCAPED = r"""regexp_replace({0}, '([\\''"])', '\\\1', 'g')"""

EXPORT_CATALOG_SQL_SQL = f"""WITH {CATALOG_CTE}
SELECT book_id, 'insert into book values (' || CAST(book_id AS VARCHAR) || ', '''
       || {_ESCAPED.format('isbn')} || ''', ''' || {_ESCAPED.format('title')} || ''', '''
       || {_ESCAPED.format('author')} || ''', ''' || {_ESCAPED.format('url')} || ''');' AS line
FROM catalog"""

EXPORT_RATINGS_CSV_SQL = f"""WITH {CATALOG_CTE}, {HISTORY_CTE}
SELECT '"' || CAST(user_id AS VARCHAR) || '";"' || CAST(book_id AS VARCHAR) || '";"'
       || CASE WHEN rating = floor(rating) THEN CAST(CAST(rating AS BIGINT) AS VARCHAR) || '.0'
               ELSE CAST(rating AS VARCHAR) END || '"' AS value
FROM history"""


def build_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Catalog dump to the books table; malformed insert lines go to quarantine.
    Both outputs replace those of an earlier run over the same dump."""
    return prepare_catalog(inputs.book_dump(spark, base), output_dir(spark, base, "catalog"))


def catalog_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Catalog insert lines that cannot become books."""
    return cat.catalog_rejects(inputs.book_dump(spark, base))


def isbn_index(spark: SparkSession, base: str) -> DataFrame:
    """ISBN to the book ID ratings resolve to (the newest catalog line)."""
    return cat.isbn_index(inputs.catalog(spark, base))


def build_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Ratings dump to integer-keyed ratings; unparsable lines go to quarantine.
    Both outputs replace those of an earlier run over the same dump."""
    return prepare_ratings(inputs.rating_dump(spark, base), inputs.catalog(spark, base),
                           output_dir(spark, base, "ratings"))


def rating_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Ratings dump lines that cannot be parsed."""
    return rat.rating_rejects(inputs.rating_dump(spark, base))


def read_rating_log(spark: SparkSession, base: str) -> DataFrame:
    """Typed rows of the log; unreadable lines are written to quarantine."""
    lines = inputs.log_lines(spark, base)
    write_parquet(rat.log_rejects(lines), f"{output_dir(spark, base, 'rating_log')}/rejects")
    return rat.read_rating_log(lines)


def log_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Log lines that cannot be read."""
    return rat.log_rejects(inputs.log_lines(spark, base))


def training_ratings(spark: SparkSession, base: str) -> DataFrame:
    """History plus logged scores, every repeat kept."""
    return rat.training_ratings(inputs.history(spark, base), inputs.logged(spark, base))


def seen_books(spark: SparkSession, base: str, exclude_history: bool = False) -> DataFrame:
    """Distinct (user, book) pairs scored in the log; with ``exclude_history`` the
    pairs rated in the historical ratings count as seen too."""
    history = inputs.history(spark, base) if exclude_history else None
    return rat.seen_books(inputs.logged(spark, base), history)


def seen_books_with_history(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (user, book) pairs scored in the log or rated in history."""
    return seen_books(spark, base, exclude_history=True)


def books_by_id(spark: SparkSession, base: str) -> DataFrame:
    """Catalog records of the books that stored recommendations point to."""
    return cat.books_by_id(inputs.catalog(spark, base), inputs.recommendations(spark, base))


def books_by_isbn(spark: SparkSession, base: str) -> DataFrame:
    """Catalog books matching the ISBNs of the ratings dump, ignoring case and trailing blanks."""
    return cat.books_by_isbn(inputs.catalog(spark, base), rat.requested_isbns(inputs.rating_dump(spark, base)))


def export_catalog_sql(spark: SparkSession, base: str) -> DataFrame:
    """Write the books table as a Latin-1 SQL insert file; return its lines as read back."""
    path = f"{output_dir(spark, base, 'catalog_sql')}/book.sql"
    catalog_sql.write_catalog_sql(inputs.catalog(spark, base), path)
    text = spark.read.text(path).select(F.decode(F.col("value").cast("binary"), "ISO-8859-1").alias("line"))
    return text.select(F.regexp_extract("line", r"^insert into book values \((-?[0-9]+),", 1)
                       .cast("int").alias("book_id"), "line")


def import_catalog_sql(spark: SparkSession, base: str) -> DataFrame:
    """Export the catalog as SQL inserts, then read the file back into books."""
    path = f"{output_dir(spark, base, 'catalog_sql_roundtrip')}/book.sql"
    catalog_sql.write_catalog_sql(inputs.catalog(spark, base), path)
    return catalog_sql.read_catalog_sql(spark, path)


def export_ratings_csv(spark: SparkSession, base: str) -> DataFrame:
    """Write prepared ratings as quoted ';' text for training; return its lines."""
    path = f"{output_dir(spark, base, 'ratings_csv')}/ratings.csv"
    ratings_csv.write_ratings_csv(inputs.history(spark, base), path)
    return spark.read.text(path)


def read_ratings_csv(spark: SparkSession, base: str, header: bool = False) -> DataFrame:
    """Export the prepared ratings, then read the file back for training."""
    path = f"{output_dir(spark, base, 'ratings_csv_roundtrip')}/ratings.csv"
    ratings_csv.write_ratings_csv(inputs.history(spark, base), path)
    return ratings_csv.read_ratings_csv(spark, path, header=header)


def prepare_catalog(dump: DataFrame, out_dir: str) -> DataFrame:
    """Catalog dump lines (line_no, value) to the books table at ``out_dir/books``,
    rejects at ``out_dir/rejects``; both replace an earlier run. The dump is
    parsed once for both outputs."""
    parsed = cat.parse_catalog_lines(dump).persist(StorageLevel.MEMORY_AND_DISK)
    write_parquet(cat.catalog_rejects(dump, parsed), f"{out_dir}/rejects")
    books = write_parquet(cat.build_catalog(dump, parsed), f"{out_dir}/books")
    parsed.unpersist()
    return books


def prepare_ratings(dump: DataFrame, books: DataFrame, out_dir: str) -> DataFrame:
    """Ratings dump lines to the ratings table at ``out_dir/ratings``, rejects at
    ``out_dir/rejects``; both replace an earlier run. The dump is parsed once."""
    parsed = rat.parse_rating_dump(dump).persist(StorageLevel.MEMORY_AND_DISK)
    write_parquet(rat.rating_rejects(dump, parsed), f"{out_dir}/rejects")
    ratings = write_parquet(rat.build_ratings(dump, cat.isbn_index(books), parsed), f"{out_dir}/ratings")
    parsed.unpersist()
    return ratings


def build_catalog_from_file(spark: SparkSession, dump_path: str, out_dir: str) -> DataFrame:
    """The catalog straight from the Latin-1 dump file(s) at ``dump_path``."""
    return prepare_catalog(dumps.read_catalog_dump(spark, dump_path), out_dir)


def build_ratings_from_file(spark: SparkSession, dump_path: str, books: DataFrame, out_dir: str) -> DataFrame:
    """Ratings straight from the Latin-1 ratings dump file(s) at ``dump_path``."""
    return prepare_ratings(dumps.read_rating_dump(spark, dump_path), books, out_dir)
