"""Typed views of the service's tables, and the tables derived from them that
several jobs share (catalog, historical ratings, logged scores)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shelfwise.operators import catalog as cat
from shelfwise.operators import ratings as rat
from shelfwise.plans.locations import output_dir
from shelfwise.sources.batches import read_batches
from shelfwise.sources.bucketed import open_bucketed
from shelfwise.sources.tables import read_table

#: Session setting: whether jobs also read the accounts and scores that earlier jobs added.
APPENDED = "spark.shelfwise.appended"

#: Session setting: whether jobs read accounts, logged scores and stored lists from the copy by user
#: (see ``upkeep.store_by_user``). Sessions that read rows as they are added do without it.
BY_USER = "spark.shelfwise.byUser"


def by_user_index(spark: SparkSession, base: str) -> str:
    """Where the copies by user are listed: one row (stamp, name, path) for each table of each copy."""
    return output_dir(spark, base, "by-user-index")


def _by_user(spark: SparkSession, base: str, name: str, by_user: bool | None, appended: bool | None = None) -> DataFrame | None:
    """The table in the latest copy by user, if ``by_user`` or else the session's setting says so."""
    wanted = spark.conf.get(BY_USER, "false") == "true" if by_user is None else by_user
    if not wanted or _reads_appended(spark, appended):
        return None
    latest = spark.read.parquet(by_user_index(spark, base)).where(F.col("name") == name).orderBy(F.desc("stamp")).first()
    return open_bucketed(spark, latest["path"])


def appended_dir(spark: SparkSession, base: str) -> str:
    """Where jobs over these tables add accounts and scores, batch by batch. Streams may write
    there, too."""
    return output_dir(spark, base, "appended")


def _reads_appended(spark: SparkSession, appended: bool | None) -> bool:
    return spark.conf.get(APPENDED, "false") == "true" if appended is None else appended


def spread(df: DataFrame) -> DataFrame:
    """Spread a table stored in fewer splits than the session has cores (a single
    large file, say) over all cores before CPU-heavy parsing. Tables already
    split wider are returned unchanged, so large inputs pay no extra shuffle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def book_dump(spark: SparkSession, base: str) -> DataFrame:
    return spread(read_table(spark, base, "book_dump").select("line_no", "value"))


def rating_dump(spark: SparkSession, base: str) -> DataFrame:
    return spread(read_table(spark, base, "rating_dump").select("line_no", "value"))


def log_lines(spark: SparkSession, base: str, appended: bool | None = None) -> DataFrame:
    """Lines of the submitted-scores log; a log that does not exist yet is empty. ``appended``:
    also those that jobs added (by default as the session's setting says)."""
    try:
        lines = spread(read_table(spark, base, "rating_log").select("value"))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        lines = spark.createDataFrame([], "value string")
    if _reads_appended(spark, appended):
        lines = lines.union(read_batches(spark, appended_dir(spark, base), "log", "value string", fmt="text").select("value"))
    return lines


def catalog(spark: SparkSession, base: str) -> DataFrame:
    return cat.build_catalog(book_dump(spark, base))


def history(spark: SparkSession, base: str, books: DataFrame | None = None) -> DataFrame:
    books = catalog(spark, base) if books is None else books
    return rat.build_ratings(rating_dump(spark, base), cat.isbn_index(books))


def logged(spark: SparkSession, base: str, appended: bool | None = None, by_user: bool | None = None) -> DataFrame:
    stored = _by_user(spark, base, "logged", by_user, appended)
    return rat.read_rating_log(log_lines(spark, base, appended)) if stored is None else stored


def accounts(spark: SparkSession, base: str, appended: bool | None = None, by_user: bool | None = None) -> DataFrame:
    """The accounts; with ``appended`` also those that registration jobs added."""
    stored = _by_user(spark, base, "accounts", by_user, appended)
    if stored is not None:
        return stored
    columns = [F.col("user_id").cast("int").alias("user_id"), "user_name", "credential"]
    given = read_table(spark, base, "accounts").select(*columns)
    if not _reads_appended(spark, appended):
        return given
    return given.union(read_batches(spark, appended_dir(spark, base), "accounts_added",
                                    "user_id int, user_name string, credential string").select(*columns))


def recommendations(spark: SparkSession, base: str, by_user: bool | None = None) -> DataFrame:
    """Stored lists; (user_id, book_id) is the key, so repeated copies count once."""
    stored = _by_user(spark, base, "recommendations", by_user)
    if stored is not None:
        return stored
    return (read_table(spark, base, "recommendations")
            .select(F.col("user_id").cast("int").alias("user_id"),
                    F.col("book_id").cast("int").alias("book_id"),
                    F.col("score").cast("float").alias("score"))
            .dropDuplicates(["user_id", "book_id"]))


def reader_factors(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "reader_factors").select(
        F.col("user_id").cast("int").alias("user_id"), "features")


def book_factors(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "book_factors").select(
        F.col("book_id").cast("int").alias("book_id"), "features")


def signup_requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "signup_requests").select(
        "request_id", "user_name", "credential", "requested_at")


def login_attempts(spark: SparkSession, base: str) -> DataFrame:
    return spread(read_table(spark, base, "login_attempts").select("attempt_id", "payload", "attempted_at"))


def score_submissions(spark: SparkSession, base: str) -> DataFrame:
    return spread(read_table(spark, base, "score_submissions").select(
        "submission_id", "user_id", "user_name", "payload", "submitted_at"))


def score_forms(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "score_forms").select("request_id", "field", "value", "position")
