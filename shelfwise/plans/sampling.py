"""Books offered for rating: random catalog books, and per-user samples of
unrated books; plus the counts and candidate pairs they are drawn from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import recommendations as recs_op
from shelfwise.operators import sampling
from shelfwise.operators import submissions as sub
from shelfwise.operators.catalog import BOOK_COLUMNS
from shelfwise.plans import inputs
from shelfwise.plans.reference_sql import CATALOG_CTE, LOGGED_CTE
from shelfwise.plans.lists import SUBMITTERS_CTE

DEFAULT_SEED = 20240101

UNRATED_COUNTS_SQL = f"""WITH {CATALOG_CTE}, {LOGGED_CTE},
seen AS (SELECT DISTINCT user_id, book_id FROM logged WHERE book_id IN (SELECT book_id FROM catalog))
SELECT CAST(a.user_id AS INTEGER) AS user_id,
       (SELECT count(*) FROM catalog) - (SELECT count(*) FROM seen s WHERE s.user_id = a.user_id) AS unrated
FROM accounts a"""

CANDIDATE_PAIRS_SQL = f"""WITH {CATALOG_CTE}, {LOGGED_CTE}, {SUBMITTERS_CTE}
SELECT s.user_id, c.book_id FROM submitters s CROSS JOIN (SELECT DISTINCT book_id FROM catalog) c
WHERE NOT EXISTS (SELECT 1 FROM logged l WHERE l.user_id = s.user_id AND l.book_id = c.book_id)"""


UNRATED_RANGES_SQL = f"""WITH {CATALOG_CTE}, {LOGGED_CTE}, {SUBMITTERS_CTE},
unrated AS (
    SELECT s.user_id, c.book_id, c.book_id - row_number() OVER (PARTITION BY s.user_id ORDER BY c.book_id) AS island
    FROM submitters s CROSS JOIN catalog c
    WHERE NOT EXISTS (SELECT 1 FROM logged l WHERE l.user_id = s.user_id AND l.book_id = c.book_id)
)
SELECT user_id, CAST(min(book_id) AS INTEGER) AS first_book_id, CAST(max(book_id) AS INTEGER) AS last_book_id
FROM unrated GROUP BY user_id, island"""


def _catalog_size(books: DataFrame) -> int:
    return books.count()


def random_books(spark: SparkSession, base: str, seed: int = DEFAULT_SEED, n: int = 10) -> DataFrame:
    """Ten random catalog books, rated or not, for the rating page."""
    return sampling.random_books(inputs.catalog(spark, base), seed, n)


def unrated_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per account: catalog books it has not scored in the log."""
    books = inputs.catalog(spark, base)
    return sampling.unrated_counts(inputs.accounts(spark, base), _catalog_size(books), inputs.logged(spark, base))


def sample_books_to_rate(spark: SparkSession, base: str, seed: int = DEFAULT_SEED, n: int = 10) -> DataFrame:
    """Per account: up to ten random unrated catalog books with their details."""
    books = inputs.catalog(spark, base)
    picked = sampling.sample_unrated(inputs.accounts(spark, base), _catalog_size(books),
                                     inputs.logged(spark, base), seed, n)
    return picked.join(books, "book_id").select("user_id", "book_id", "isbn", "title", "author", "url")


def unrated_ranges(spark: SparkSession, base: str) -> DataFrame:
    """The ranges of catalog book IDs that each submitter has not scored yet."""
    kept = sub.submit_ratings(inputs.score_submissions(spark, base), inputs.accounts(spark, base))
    return sampling.unrated_ranges(kept, _catalog_size(inputs.catalog(spark, base)), inputs.logged(spark, base))


def candidate_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Every catalog book each submitter of this batch has not scored yet."""
    books = inputs.catalog(spark, base)
    kept = sub.submit_ratings(inputs.score_submissions(spark, base), inputs.accounts(spark, base))
    return sampling.candidate_pairs(kept.select("user_id"), _catalog_size(books), inputs.logged(spark, base))


def home_page_books(spark: SparkSession, base: str, seed: int = DEFAULT_SEED, n: int = 10) -> DataFrame:
    """What each account's main page shows: its stored catalog books, or, for an
    account without a stored list, the books of one random draw shared by all such accounts."""
    books, recs = inputs.catalog(spark, base), inputs.recommendations(spark, base)
    flags = recs_op.has_recommendations(inputs.accounts(spark, base), recs)
    columns = ["user_id", "source", *BOOK_COLUMNS]
    stored = (recs.join(flags.where("has_recs").select("user_id"), "user_id", "left_semi")
              .join(books, "book_id").withColumn("source", F.lit("stored")).select(*columns))
    # One draw of at most n books is shared by every account without a list, so its
    # details go into the plan: joined by ID, all these accounts would meet in n tasks.
    drawn = sampling.random_books(books, seed, n).select(*BOOK_COLUMNS).collect()
    if not drawn:
        return stored
    shared = F.array(*[F.struct(*[F.lit(book[c]).cast(books.schema[c].dataType).alias(c) for c in BOOK_COLUMNS])
                       for book in drawn])
    fresh = flags.where(~F.col("has_recs")).select("user_id", F.lit("random").alias("source"), F.inline(shared))
    return stored.unionByName(fresh)
