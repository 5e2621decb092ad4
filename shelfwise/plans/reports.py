"""Reports over the rating data and the submission traffic."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.operators import accounts as acc
from shelfwise.operators import ratings as rat
from shelfwise.operators import submissions as sub
from shelfwise.operators.co_reading import read_together
from shelfwise.operators.offsets import rating_offsets
from shelfwise.plans import inputs
from shelfwise.plans.accounts import LOGIN_CHECK_SQL, REGISTER_USERS_SQL
from shelfwise.plans.locations import new_snapshot_dir, write_parquet
from shelfwise.plans.reference_sql import CATALOG_CTE, HISTORY_CTE, LOGGED_CTE
from shelfwise.plans.submissions import SCREENED_SUBMISSIONS_CTE

BOOKS_READ_TOGETHER_SQL = f"""WITH {CATALOG_CTE}, {LOGGED_CTE}, {HISTORY_CTE},
seen AS (SELECT user_id, book_id FROM history UNION SELECT user_id, book_id FROM logged),
known AS (SELECT * FROM seen WHERE book_id IN (SELECT book_id FROM catalog)),
readers AS (SELECT book_id, count(*) AS n FROM known GROUP BY book_id),
shared AS (
    SELECT a.book_id, b.book_id AS other_id, count(*) AS common
    FROM known a JOIN known b ON a.user_id = b.user_id AND a.book_id <> b.book_id GROUP BY ALL HAVING count(*) >= 2
),
ranked AS (
    SELECT s.*, s.common / (a.n + b.n - s.common) AS overlap,
           row_number() OVER (PARTITION BY s.book_id ORDER BY s.common / (a.n + b.n - s.common) DESC, s.other_id) AS rank
    FROM shared s JOIN readers a ON a.book_id = s.book_id JOIN readers b ON b.book_id = s.other_id
)
SELECT book_id, CAST(rank AS INTEGER) AS rank, other_id, common, overlap FROM ranked WHERE rank <= 10"""

#: The counts of ``daily_activity``.
ACTIVITIES = ["signups", "signups_refused", "logins", "logins_failed", "submissions", "scores"]

BOOK_RATING_STATS_SQL = f"""WITH {CATALOG_CTE}, {LOGGED_CTE}, {HISTORY_CTE},
training AS (SELECT user_id, book_id, rating FROM history UNION ALL SELECT user_id, book_id, rating FROM logged),
stats AS (
    SELECT book_id, count(*) AS ratings, count(DISTINCT user_id) AS raters, avg(rating) AS mean_rating
    FROM training WHERE book_id IN (SELECT book_id FROM catalog) GROUP BY book_id
)
SELECT c.book_id, coalesce(s.ratings, 0) AS ratings, coalesce(s.raters, 0) AS raters, s.mean_rating,
       CAST(rank() OVER (ORDER BY coalesce(s.ratings, 0) DESC) AS INTEGER) AS popularity_rank
FROM catalog c LEFT JOIN stats s USING (book_id)"""


def book_rating_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per catalog book: ratings (history and log, repeats counted), distinct
    raters, mean rating (null when unrated) and popularity rank by rating count
    (ties share a rank). Unrated books are listed with zero counts."""
    books = inputs.catalog(spark, base)
    training = rat.training_ratings(inputs.history(spark, base, books), inputs.logged(spark, base))
    stats = (training.groupBy("book_id")
             .agg(F.count(F.lit(1)).alias("ratings"), F.countDistinct("user_id").alias("raters"),
                  F.avg("rating").alias("mean_rating")))
    per_book = (books.select("book_id").join(stats, "book_id", "left")
                .select("book_id", F.coalesce("ratings", F.lit(0)).alias("ratings"),
                        F.coalesce("raters", F.lit(0)).alias("raters"), "mean_rating"))
    # Ranking needs one global order: rank the per-count histogram (one row per
    # distinct count, far fewer than books) and join the rank back.
    counts = per_book.groupBy("ratings").agg(F.count(F.lit(1)).alias("_books"))
    above = Window.orderBy(F.col("ratings").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select("ratings", (F.coalesce(F.sum("_books").over(above), F.lit(0)) + 1)
                          .cast("int").alias("popularity_rank"))
    return per_book.join(ranks, "ratings").select("book_id", "ratings", "raters", "mean_rating", "popularity_rank")


USER_ACTIVITY_REPORT_SQL = f"""WITH {SCREENED_SUBMISSIONS_CTE},
per_user AS (
    SELECT user_id, count(*) AS submissions,
           count(*) FILTER (WHERE reason = 'bad_payload') AS bad_payloads,
           timezone('UTC', max(submitted_at)) AS last_submitted_at
    FROM screened WHERE user_id IS NOT NULL GROUP BY user_id
),
pair_counts AS (
    SELECT user_id, count(*) FILTER (WHERE ok) AS kept_pairs, count(*) FILTER (WHERE NOT ok) AS rejected_pairs
    FROM pair_checked GROUP BY user_id
)
SELECT CAST(a.user_id AS INTEGER) AS user_id,
       coalesce(p.submissions, 0) AS submissions, coalesce(p.bad_payloads, 0) AS bad_payloads,
       coalesce(c.kept_pairs, 0) AS kept_pairs, coalesce(c.rejected_pairs, 0) AS rejected_pairs,
       p.last_submitted_at
FROM accounts a LEFT JOIN per_user p ON p.user_id = a.user_id LEFT JOIN pair_counts c ON c.user_id = a.user_id"""


def user_activity_report(spark: SparkSession, base: str) -> DataFrame:
    """Per account: submissions attributed to it (by ID or by matching name,
    repeated deliveries once), those refused whole for a malformed payload,
    score pairs kept and rejected, and the time of its last submission."""
    screened = sub.screen_submissions(inputs.score_submissions(spark, base), inputs.accounts(spark, base))
    per_user = (screened.where(F.col("user_id").isNotNull()).groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("submissions"),
                     F.count(F.when(F.col("reason") == "bad_payload", True)).alias("bad_payloads"),
                     F.max("submitted_at").alias("last_submitted_at")))
    pairs = (sub.submission_pairs(screened).groupBy("user_id")
             .agg(F.count(F.when(F.col("ok"), True)).alias("kept_pairs"),
                  F.count(F.when(~F.col("ok"), True)).alias("rejected_pairs")))
    counts = ["submissions", "bad_payloads", "kept_pairs", "rejected_pairs"]
    joined = (inputs.accounts(spark, base).select("user_id")
              .join(per_user, "user_id", "left").join(pairs, "user_id", "left"))
    return joined.select("user_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
                         "last_submitted_at")


DAILY_ACTIVITY_SQL = f"""WITH {SCREENED_SUBMISSIONS_CTE},
registered AS ({REGISTER_USERS_SQL}),
checked AS ({LOGIN_CHECK_SQL}),
events AS (
    SELECT requested_at AS moment, CASE WHEN accepted THEN 'signups' ELSE 'signups_refused' END AS kind, NULL AS user_id
    FROM registered JOIN signup_requests USING (request_id)
    UNION ALL
    SELECT attempted_at, CASE WHEN result > 0 THEN 'logins' ELSE 'logins_failed' END, CASE WHEN result > 0 THEN result END
    FROM checked JOIN login_attempts USING (attempt_id)
    UNION ALL SELECT submitted_at, 'submissions', NULL FROM screened
    UNION ALL SELECT s.submitted_at, 'scores', p.user_id FROM submitted p JOIN screened s USING (submission_id)
)
SELECT CAST(timezone('UTC', moment) AS DATE) AS day, {', '.join(f"count(*) FILTER (WHERE kind = '{k}') AS {k}" for k in ACTIVITIES)},
       count(DISTINCT user_id) AS active_users
FROM events GROUP BY day"""


def daily_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day of their own time: sign-ups, logins and submissions, those refused, the
    score pairs kept, and the users who signed in or scored."""
    signups, attempts = inputs.signup_requests(spark, base), inputs.login_attempts(spark, base)
    known = inputs.accounts(spark, base)
    outcomes = acc.register_users(signups, inputs.accounts(spark, base, appended=False))[0]
    checked = acc.login_check(acc.parse_login_payloads(attempts), known)
    screened = sub.screen_submissions(inputs.score_submissions(spark, base), known)
    kept = sub.submission_pairs(screened).where("ok").select("submission_id", "user_id")
    signed_in = F.col("result") > 0

    def events(rows: DataFrame, at: str, kind: Column, user: Column | None = None) -> DataFrame:
        return rows.select(F.to_date(at).alias("day"), kind.alias("kind"),
                           (F.lit(None) if user is None else user).cast("int").alias("user_id"))

    every = [events(outcomes.join(signups.select("request_id", "requested_at"), "request_id"), "requested_at",
                    F.when(F.col("accepted"), "signups").otherwise("signups_refused")),
             events(checked.join(attempts.select("attempt_id", "attempted_at"), "attempt_id"), "attempted_at",
                    F.when(signed_in, "logins").otherwise("logins_failed"), F.when(signed_in, F.col("result"))),
             events(screened, "submitted_at", F.lit("submissions")),
             events(kept.join(screened.select("submission_id", "submitted_at"), "submission_id"), "submitted_at",
                    F.lit("scores"), F.col("user_id"))]
    return reduce(DataFrame.union, every).groupBy("day").agg(
        *(F.count_if(F.col("kind") == kind).alias(kind) for kind in ACTIVITIES), F.count_distinct("user_id").alias("active_users"))


def books_read_together(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """For every catalog book the others that share most of its readers, from history and log."""
    books = inputs.catalog(spark, base)
    seen = rat.seen_books(inputs.logged(spark, base), inputs.history(spark, base, books)).join(
        books.select("book_id"), "book_id", "left_semi")
    return read_together(write_parquet(seen, f"{new_snapshot_dir(spark, base, 'read_together')}/seen"), k)


def adjusted_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Every user's and book's mean rating, plain and without the other side's share in it."""
    training = rat.training_ratings(inputs.history(spark, base), inputs.logged(spark, base))
    return rating_offsets(training, new_snapshot_dir(spark, base, "rating_offsets"))
