"""Random books, unrated samples, unrated counts and candidate pairs."""

import collections

from pyspark.sql import functions as F

from shelfwise.operators import sampling

BOOK_SCHEMA = "book_id int, isbn string, title string, author string, url string"


def _books(spark, n):
    return spark.createDataFrame([(i, f"{i:010d}", f"t{i}", "a", "u") for i in range(1, n + 1)], BOOK_SCHEMA)


def test_floyd_sample_is_distinct_and_in_range(spark):
    df = spark.range(1, 300).select(F.col("id").alias("n"))
    got = df.select("n", sampling.floyd_sample(F.col("n"), F.least(F.col("n"), F.lit(10)), 5, F.col("n"))
                    .alias("s")).collect()
    for r in got:
        assert len(r.s) == min(r.n, 10) == len(set(r.s))
        assert all(1 <= x <= r.n for x in r.s)


def test_samples_have_exact_sizes_and_skip_seen(spark):
    n_books = 510
    users = spark.createDataFrame([(1,), (2,), (3,), (4,)], "user_id int")
    seen_rows = ([(1, b) for b in range(1, n_books + 1)]            # everything scored: 0 left
                 + [(2, b) for b in range(1, n_books + 1) if b not in (3, 70, 300, 510)]  # 4 left
                 + [(3, b) for b in range(1, 11)] + [(3, 10), (3, 9999), (3, 0)])  # 500 left, odd rows
    seen = spark.createDataFrame(seen_rows, "user_id int, book_id int")
    picked = sampling.sample_unrated(users, n_books, seen, seed=3).collect()
    by_user = collections.defaultdict(list)
    for r in picked:
        by_user[r.user_id].append(r.book_id)
    assert len(by_user[1]) == 0
    assert sorted(by_user[2]) == [3, 70, 300, 510]
    assert len(by_user[3]) == 10 == len(set(by_user[3])) and all(11 <= b <= n_books for b in by_user[3])
    assert len(by_user[4]) == 10 == len(set(by_user[4]))
    again = sorted(tuple(r) for r in sampling.sample_unrated(users, n_books, seen, seed=3).collect())
    assert again == sorted(tuple(r) for r in picked)


def test_samples_are_uniform_over_unrated_books(spark):
    n_books, users = 40, 4000
    ids = spark.range(1, users + 1).select(F.col("id").cast("int").alias("user_id"))
    seen = ids.select("user_id", F.explode(F.sequence(F.lit(1), F.lit(20))).alias("book_id"))
    picked = sampling.sample_unrated(ids, n_books, seen, seed=11, n=2)
    counts = {r.book_id: r["count"] for r in picked.groupBy("book_id").count().collect()}
    assert set(counts) == set(range(21, 41))
    expected = users * 2 / 20
    assert all(abs(c - expected) < 0.2 * expected for c in counts.values())


def test_random_books_draws_min_of_n_and_catalog(spark):
    assert sampling.random_books(_books(spark, 50), seed=1).count() == 10
    assert sampling.random_books(_books(spark, 4), seed=1).count() == 4
    assert sampling.random_books(_books(spark, 0).limit(0), seed=1).count() == 0


def test_candidate_pairs_and_unrated_counts_equal_brute_force(spark):
    n_books = 9000
    users = spark.createDataFrame([(1,), (2,), (3,)], "user_id int")
    seen_rows = [(1, b) for b in range(1, n_books + 1, 3)] + [(2, 1), (2, n_books), (2, n_books + 5)]
    seen = spark.createDataFrame(seen_rows, "user_id int, book_id int")
    got = sampling.candidate_pairs(users, n_books, seen)
    seen_set = set(seen_rows)
    expected = {(u, b) for u in (1, 2, 3) for b in range(1, n_books + 1) if (u, b) not in seen_set}
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(expected) and set(rows) == expected
    counts = {r.user_id: r.unrated for r in sampling.unrated_counts(users, n_books, seen).collect()}
    assert counts == {u: sum(1 for x in expected if x[0] == u) for u in (1, 2, 3)}
