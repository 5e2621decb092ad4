"""How strictly each reader scores, and how well each book is liked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Steps after which the search ends in any case; each gains about a decimal place.
MAX_STEPS = 60


def rating_offsets(ratings: DataFrame, folder: str, penalty: float = 5.0, tolerance: float = 1e-6) -> DataFrame:
    """One offset per user and per book, so that the squares of (rating - mean - user's offset -
    book's offset) plus ``penalty`` times those of all offsets have the least sum.

    The users' offsets follow from the books', so only the latter are searched, by conjugate
    gradients over tables: a step adds up the ratings once by user and once by book, and only two
    sums reach the driver. Repeated ratings count as often as they occur. Returns side ('user' |
    'book'), id, ratings, plain (their mean) and adjusted (the mean of all plus the offset). The
    steps are stored in ``folder``.
    """
    spark = ratings.sparkSession
    (ratings.groupBy("user_id", "book_id").agg(F.count("*").alias("n"), F.sum(F.col("rating").cast("double")).alias("total"))
     .write.parquet(f"{folder}/cells"))
    cells = spark.read.parquet(f"{folder}/cells")
    mean = cells.agg(F.sum("total") / F.sum("n")).first()[0] or 0.0

    def side(key: str) -> DataFrame:
        return cells.groupBy(key).agg(F.sum("n").alias("ratings"), F.sum("total").alias("total"))

    def weighted(values: DataFrame, value: str, to: str) -> DataFrame:
        """For each user or book (``to``) the sum of the other side's ``value`` over its ratings."""
        other = "book_id" if to == "user_id" else "user_id"
        return cells.join(values.select(other, value), other).groupBy(to).agg(F.sum(F.col("n") * F.col(value)).alias("seen"))

    def share(total: Column) -> Column:
        return total / (F.col("ratings") + penalty)

    side("user_id").write.parquet(f"{folder}/users")
    users = spark.read.parquet(f"{folder}/users")
    excess = F.col("total") - mean * F.col("ratings")
    first = weighted(users.withColumn("own", share(excess)), "own", "book_id")
    rest = excess - F.col("seen")
    state = side("book_id").join(first, "book_id").select(
        "book_id", "ratings", "total", F.lit(0.0).alias("x"), rest.alias("rest"), share(rest).alias("way"))

    def with_image(state: DataFrame) -> DataFrame:
        """Add what a step along ``way`` changes in the equations of each book."""
        by_user = users.join(weighted(state, "way", "user_id"), "user_id").withColumn("own", share(F.col("seen")))
        return (state.join(weighted(by_user, "own", "book_id"), "book_id")
                .withColumn("image", (F.col("ratings") + penalty) * F.col("way") - F.col("seen")).drop("seen"))

    for step in range(MAX_STEPS):
        with_image(state).write.parquet(f"{folder}/step={step}")
        state = spark.read.parquet(f"{folder}/step={step}").drop("step")
        sums = state.agg(F.sum(share(F.col("rest") * F.col("rest"))), F.sum(F.col("way") * F.col("image")),
                         F.max(share(F.abs("rest")))).first()
        if not sums[2] or sums[2] < tolerance:
            break
        length = sums[0] / sums[1]
        state = state.withColumns({"x": F.col("x") + length * F.col("way"), "rest": F.col("rest") - length * F.col("image")})
        turn = state.agg(F.sum(share(F.col("rest") * F.col("rest")))).first()[0] / sums[0]
        state = state.withColumn("way", share(F.col("rest")) + turn * F.col("way")).drop("image")

    books = state.withColumn("offset", F.col("x"))
    readers = users.join(weighted(books, "offset", "user_id"), "user_id").withColumn("offset", share(excess - F.col("seen")))
    both = [rows.select(F.lit(name).alias("side"), F.col(f"{name}_id").alias("id"), "ratings", (F.col("total") / F.col("ratings")).alias("plain"),
                        (mean + F.col("offset")).alias("adjusted")) for name, rows in (("user", readers), ("book", books))]
    return both[0].union(both[1])
