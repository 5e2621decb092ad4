"""Random books to rate, unrated counts and candidate pairs, without pairing
every user with every book.

All operators here rely on catalog book IDs being dense, 1..n, as the catalog
build numbers them. A user's unrated books are then the gaps between its sorted
seen catalog books, and the r-th unrated book is ``r`` plus the number of seen
books whose count of unrated books below them is under ``r``.

Samples are drawn with Floyd's algorithm: k distinct ranks, uniform over all
k-subsets of 1..u, from a seeded hash of (seed, user, step). The same seed gives
the same rows whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK_BOOKS = 4096  # gap pieces expanded by one task each in candidate_pairs


def floyd_sample(n: Column, k: Column, seed: int, salt: Column) -> Column:
    """An array of ``k`` distinct integers drawn uniformly from 1..n (k <= n)."""
    steps = F.filter(F.sequence(F.lit(0).cast("bigint"), k.cast("bigint")), lambda i: i > 0)

    def draw(acc, i):
        j = n.cast("bigint") - k.cast("bigint") + i
        t = F.lit(1).cast("bigint") + F.pmod(F.xxhash64(F.lit(seed), salt, j), j)
        return F.when(F.array_contains(acc, t), F.array_append(acc, j)).otherwise(F.array_append(acc, t))

    return F.aggregate(steps, F.array().cast("array<bigint>"), draw)


def seen_in_catalog(seen: DataFrame, n_books: int) -> DataFrame:
    """Distinct (user_id, book_id) seen pairs whose book is a catalog ID 1..n."""
    return (seen.select(F.col("user_id").cast("int"), F.col("book_id").cast("int"))
            .where(F.col("book_id").between(1, n_books)).distinct())


def random_books(books: DataFrame, seed: int, n: int = 10) -> DataFrame:
    """min(n, catalog size) distinct catalog books, each equally likely."""
    count = books.agg(F.count(F.lit(1)).alias("_n"))
    drawn = count.select(F.explode(floyd_sample(F.col("_n"), F.least(F.col("_n"), F.lit(n)),
                                                seed, F.lit(0)).cast("array<int>")).alias("book_id"))
    return books.join(drawn, "book_id", "left_semi")


def unrated_counts(users: DataFrame, n_books: int, seen: DataFrame) -> DataFrame:
    """Per user: catalog books it has not scored (distinct; books outside the catalog ignored)."""
    scored = seen_in_catalog(seen, n_books).groupBy("user_id").agg(F.count(F.lit(1)).alias("_seen"))
    return (users.select(F.col("user_id").cast("int")).join(scored, "user_id", "left")
            .select("user_id", (F.lit(n_books) - F.coalesce("_seen", F.lit(0))).cast("bigint").alias("unrated")))


def sample_unrated(users: DataFrame, n_books: int, seen: DataFrame, seed: int, n: int = 10) -> DataFrame:
    """For each user: min(n, unrated) distinct unrated catalog books, each
    equally likely, independently per user. Returns user_id, book_id."""
    ids = users.select(F.col("user_id").cast("int")).distinct()
    seen_cat = seen_in_catalog(seen, n_books).join(ids, "user_id", "left_semi")
    per_user = Window.partitionBy("user_id").orderBy("book_id")
    # below = unrated catalog books with a smaller ID than this seen book
    seen_below = seen_cat.withColumn("below", F.col("book_id") - F.row_number().over(per_user))
    counts = seen_cat.groupBy("user_id").agg(F.count(F.lit(1)).alias("_m"))
    unrated = F.lit(n_books) - F.coalesce("_m", F.lit(0))
    ranks = (ids.join(counts, "user_id", "left")
             .select("user_id", F.explode(floyd_sample(unrated, F.least(unrated, F.lit(n)),
                                                       seed, F.col("user_id"))).alias("r")))
    # Interleave ranks and seen books per user on one axis: seen (2*below) sorts
    # before rank (2r-1) exactly when below < r; a running count then gives the shift.
    events = (seen_below.select("user_id", (F.col("below") * 2).alias("_at"), F.lit(1).alias("_is_seen"),
                                F.lit(None).cast("bigint").alias("r"))
              .unionByName(ranks.select("user_id", (F.col("r") * 2 - 1).alias("_at"),
                                        F.lit(0).alias("_is_seen"), "r")))
    running = Window.partitionBy("user_id").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    return (events.withColumn("_shift", F.sum("_is_seen").over(running))
            .where(F.col("_is_seen") == 0)
            .select("user_id", (F.col("r") + F.col("_shift")).cast("int").alias("book_id")))


def unrated_ranges(users: DataFrame, n_books: int, seen: DataFrame) -> DataFrame:
    """The catalog books 1..n that each user has not scored, as the longest ranges of consecutive
    IDs (user_id, first_book_id, last_book_id). Their number follows a user's scores, not the
    catalog: each scored book ends a range at most."""
    ids = users.select(F.col("user_id").cast("int")).distinct()
    seen_cat = seen_in_catalog(seen, n_books).join(ids, "user_id", "left_semi")
    # A book beyond either end of the catalog closes the first and the last range.
    ends = ids.select("user_id", F.explode(F.array(F.lit(0), F.lit(n_books + 1))).alias("book_id"))
    before = F.lag("book_id").over(Window.partitionBy("user_id").orderBy("book_id"))
    return (seen_cat.union(ends).select("user_id", (before + 1).alias("first_book_id"), (F.col("book_id") - 1).alias("last_book_id"))
            .where("first_book_id <= last_book_id"))


def candidate_pairs(users: DataFrame, n_books: int, seen: DataFrame) -> DataFrame:
    """Every (user, catalog book) the user has not scored: the unrated ranges, cut into
    pieces of at most CHUNK_BOOKS IDs that are spread over tasks before being expanded."""
    gaps = unrated_ranges(users, n_books, seen).toDF("user_id", "lo", "hi")
    piece = F.explode(F.sequence(F.lit(0), F.floor((F.col("hi") - F.col("lo")) / CHUNK_BOOKS).cast("int")))
    pieces = (gaps.select("user_id", "lo", "hi", piece.alias("_p"))
              .select("user_id", (F.col("lo") + F.col("_p") * CHUNK_BOOKS).alias("lo"),
                      F.least(F.col("hi"), F.col("lo") + F.col("_p") * CHUNK_BOOKS + CHUNK_BOOKS - 1).alias("hi")))
    # Pieces are tiny before expansion; an explicit partition count stops adaptive
    # execution from packing them, and the rows they expand to, into a few tasks.
    tasks = max(users.sparkSession.sparkContext.defaultParallelism,
                int(users.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    spread = pieces.repartition(tasks, "user_id", "lo")
    return spread.select("user_id", F.explode(F.sequence("lo", "hi").cast("array<int>")).alias("book_id"))
