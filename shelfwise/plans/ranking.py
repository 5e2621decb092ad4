"""Ranking jobs: the best unrated books per user under a factor model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.vectors import dot
from shelfwise.operators import ranking
from shelfwise.operators import ratings as rat
from shelfwise.operators.fold_in import explain, fold_in
from shelfwise.operators.popularity import most_rated_unseen
from shelfwise.plans import inputs
from shelfwise.plans.locations import new_snapshot_dir
from shelfwise.plans.reference_sql import CATALOG_CTE, HISTORY_CTE, LOGGED_CTE

# Brute-force reference: score every (account reader, catalog book) pair.
RECOMMEND_FROM_SAVED_MODEL_SQL = f"""
WITH {CATALOG_CTE}, {LOGGED_CTE},
users AS (SELECT CAST(user_id AS INTEGER) AS user_id, features FROM reader_factors
          WHERE user_id IN (SELECT user_id FROM accounts)),
books AS (SELECT CAST(book_id AS INTEGER) AS book_id, features FROM book_factors
          WHERE book_id IN (SELECT book_id FROM catalog)),
scored AS (
    SELECT u.user_id, b.book_id,
           list_dot_product(CAST(u.features AS DOUBLE[]), CAST(b.features AS DOUBLE[])) AS score
    FROM users u CROSS JOIN books b
    WHERE NOT EXISTS (SELECT 1 FROM logged l WHERE l.user_id = u.user_id AND l.book_id = b.book_id)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, book_id) AS rank
    FROM scored WHERE score > 0
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, book_id, CAST(score AS FLOAT) AS score
FROM ranked WHERE rank <= 10
"""

# Brute-force reference: every reader with a vector, history and log both excluded.
RECOMMEND_ALL_READERS_SQL = f"""
WITH {CATALOG_CTE}, {LOGGED_CTE}, {HISTORY_CTE},
seen AS (SELECT user_id, book_id FROM logged UNION SELECT user_id, book_id FROM history),
books AS (SELECT CAST(book_id AS INTEGER) AS book_id, features FROM book_factors
          WHERE book_id IN (SELECT book_id FROM catalog)),
scored AS (
    SELECT CAST(u.user_id AS INTEGER) AS user_id, b.book_id,
           list_dot_product(CAST(u.features AS DOUBLE[]), CAST(b.features AS DOUBLE[])) AS score
    FROM reader_factors u CROSS JOIN books b
    WHERE NOT EXISTS (SELECT 1 FROM seen l WHERE l.user_id = u.user_id AND l.book_id = b.book_id)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, book_id) AS rank
    FROM scored WHERE score > 0
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, book_id, CAST(score AS FLOAT) AS score
FROM ranked WHERE rank <= 10
"""


_RECS = "(SELECT DISTINCT CAST(user_id AS INTEGER) AS user_id, CAST(book_id AS INTEGER) AS book_id, score FROM recommendations)"

SCORE_PAIRS_SQL = f"""
SELECT r.user_id, r.book_id, r.score,
       CAST(coalesce(list_dot_product(CAST(u.features AS DOUBLE[]), CAST(b.features AS DOUBLE[])),
                     CAST('NaN' AS DOUBLE)) AS FLOAT) AS model_score
FROM {_RECS} r
LEFT JOIN reader_factors u ON u.user_id = r.user_id
LEFT JOIN book_factors b ON b.book_id = r.book_id"""

RANK_STORED_RECOMMENDATIONS_SQL = f"""
SELECT user_id, CAST(rank AS INTEGER) AS rank, book_id, score
FROM (SELECT *, row_number() OVER (PARTITION BY user_id
                                   ORDER BY (score IS NULL OR isnan(score)), score DESC, book_id) AS rank
      FROM {_RECS})
WHERE rank <= 10"""

# Cosine of every two catalog books with a vector; the ten highest of each book.
SIMILAR_BOOKS_SQL = f"""
WITH {CATALOG_CTE},
books AS (SELECT CAST(book_id AS INTEGER) AS book_id, CAST(features AS DOUBLE[]) AS f FROM book_factors
          WHERE book_id IN (SELECT book_id FROM catalog)),
usable AS (SELECT *, sqrt(list_dot_product(f, f)) AS len FROM books WHERE list_dot_product(f, f) > 0),
pairs AS (
    SELECT a.book_id, b.book_id AS similar_id, round(list_dot_product(a.f, b.f) / (a.len * b.len), 10) AS similarity
    FROM usable a JOIN usable b ON a.book_id <> b.book_id
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY similarity DESC, similar_id) AS rank FROM pairs)
SELECT book_id, CAST(rank AS INTEGER) AS rank, similar_id, similarity FROM ranked WHERE rank <= 10"""

# The most-rated catalog books that each account without a vector has not scored.
COLD_START_RECOMMENDATIONS_SQL = f"""
WITH {CATALOG_CTE}, {LOGGED_CTE}, {HISTORY_CTE},
users AS (SELECT DISTINCT CAST(user_id AS INTEGER) AS user_id FROM accounts
          WHERE user_id NOT IN (SELECT user_id FROM reader_factors)),
counts AS (SELECT book_id, count(*) AS ratings
           FROM (SELECT book_id FROM history UNION ALL SELECT book_id FROM logged)
           WHERE book_id IN (SELECT book_id FROM catalog) GROUP BY book_id),
ranked AS (
    SELECT u.user_id, c.book_id, c.ratings,
           row_number() OVER (PARTITION BY u.user_id ORDER BY c.ratings DESC, c.book_id) AS rank
    FROM users u CROSS JOIN counts c
    WHERE NOT EXISTS (SELECT 1 FROM logged l WHERE l.user_id = u.user_id AND l.book_id = c.book_id)
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, book_id, ratings FROM ranked WHERE rank <= 10"""


def candidate_books(books: DataFrame, book_factors: DataFrame) -> DataFrame:
    """Catalog books that have a factor vector."""
    return book_factors.join(books.select("book_id").distinct(), "book_id", "left_semi")


def recommend_from_saved_model(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """For every account with a reader vector: its k best catalog books by the
    saved model, leaving out the books it has scored in the log."""
    users = inputs.reader_factors(spark, base).join(
        inputs.accounts(spark, base).select("user_id"), "user_id", "left_semi")
    books = candidate_books(inputs.catalog(spark, base), inputs.book_factors(spark, base))
    seen = rat.seen_books(inputs.logged(spark, base))
    return ranking.recommend_top_k(users, books, seen, k=k)


def recommend_all_readers(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """For every reader the saved model knows: its k best catalog books, leaving
    out the books it has rated in history or scored in the log."""
    books_table = inputs.catalog(spark, base)
    books = candidate_books(books_table, inputs.book_factors(spark, base))
    seen = rat.seen_books(inputs.logged(spark, base), inputs.history(spark, base, books_table))
    return ranking.recommend_top_k(inputs.reader_factors(spark, base), books, seen, k=k)


def similar_books(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """For every catalog book with a vector the k books at the smallest angle to it.
    Vectors are scaled to length 1, so the ranker's dot products are cosines."""
    books = candidate_books(inputs.catalog(spark, base), inputs.book_factors(spark, base))
    length = F.sqrt(dot("features", "features"))
    scaled = (books.withColumn("length", length).where(F.col("length") > 0)
              .select("book_id", F.transform("features", lambda x: x.cast("double") / F.col("length")).alias("features")))
    itself = scaled.select(F.col("book_id").alias("user_id"), "book_id")
    ranked = ranking.top_scores(scaled.withColumnRenamed("book_id", "user_id"), scaled, itself, k=k,
                                positive_only=False, decimals=10)
    return ranked.select(F.col("user_id").alias("book_id"), "rank", F.col("book_id").alias("similar_id"),
                         F.col("score").alias("similarity"))


def _unknown_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Accounts without a vector in the saved model."""
    return (inputs.accounts(spark, base).select("user_id").distinct()
            .join(inputs.reader_factors(spark, base), "user_id", "left_anti"))


def cold_start_recommendations(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """For every account the saved model does not know: the k most-rated catalog
    books that it has not scored."""
    books, logged = inputs.catalog(spark, base), inputs.logged(spark, base)
    rated = (rat.training_ratings(inputs.history(spark, base, books), logged)
             .join(books.select("book_id"), "book_id", "left_semi"))
    return most_rated_unseen(_unknown_accounts(spark, base), rat.seen_books(logged), rated,
                             new_snapshot_dir(spark, base, "popularity"), k)


def fold_in_new_readers(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """For every account the saved model does not know but that has scored books: the
    k best catalog books by a vector fitted to its own scores, without retraining."""
    factors = inputs.book_factors(spark, base)
    scored = inputs.logged(spark, base).join(_unknown_accounts(spark, base), "user_id", "left_semi")
    books = candidate_books(inputs.catalog(spark, base), factors)
    return ranking.top_scores(fold_in(scored, factors), books, rat.seen_books(scored), k=k, decimals=6)


def explain_recommendations(spark: SparkSession, base: str) -> DataFrame:
    """For every stored recommendation the book among those the user scored that speaks most for it."""
    return explain(inputs.recommendations(spark, base), inputs.logged(spark, base), inputs.book_factors(spark, base))


def score_stored_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Every stored recommendation with the saved model's score beside it."""
    scored = ranking.score_pairs(inputs.recommendations(spark, base),
                                 inputs.reader_factors(spark, base), inputs.book_factors(spark, base))
    return scored.select("user_id", "book_id", "score", "model_score")


def rank_stored_recommendations(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Each user's stored rows numbered best first, at most k."""
    ranked = ranking.rank_within_user(inputs.recommendations(spark, base), k)
    return ranked.select("user_id", F.col("rank").cast("int"), "book_id", "score")
