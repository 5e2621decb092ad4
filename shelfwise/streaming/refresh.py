"""Refreshing the submitters' stored lists from the saved model as scores stream in.

The job follows the scores that the score-ingest stream logs. Its state holds the
books that each user has scored, so a batch ranks its submitters from its own rows and
their state, and reads nothing of earlier batches. Each batch stores the new lists and
the users they replace. The stored table is the base table with, for each replaced
user, the list of the latest batch that replaced it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from shelfwise.operators import ranking
from shelfwise.sources.batches import batch_path, read_batches
from shelfwise.streaming.scores import KEPT_SCHEMA

LIST_SCHEMA = "user_id int, book_id int, score float"
SEEN_SCHEMA = "user_id int, seen array<int>"
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


class SeenBooks(StatefulProcessor):
    """Keeps each user's scored books; gives them for every user with new scores."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._books = handle.getValueState("books", "seen array<int>")

    def handleInitialState(self, key: tuple, initialState: pd.DataFrame, timerValues: object) -> None:
        self._add(initialState["seen"].explode())

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object) -> Iterator[pd.DataFrame]:
        for table in rows:
            self._add(table["book_id"])
        yield pd.DataFrame({"user_id": [key[0]], "seen": [list(self._books.get()[0])]})

    def _add(self, books: pd.Series) -> None:
        held = self._books.get()[0] if self._books.exists() else []
        self._books.update((sorted({*held, *map(int, books.dropna())}),))

    def close(self) -> None:
        pass


def start_refresh(spark: SparkSession, sink_dir: str, seen_before: DataFrame, user_factors: DataFrame,
                  candidate_books: DataFrame, checkpoint_dir: str, k: int = 10,
                  available_now: bool = True) -> StreamingQuery:
    """Start the job on the scores that ``start_score_ingest`` logs in ``sink_dir``; it must have
    logged a batch. ``seen_before``: the (user_id, book_id) pairs scored before the stream;
    ``candidate_books``: catalog books with their factor vectors."""
    # A replayed batch replaces its files, whose rows the state may take in twice: sets do not mind.
    scores = (spark.readStream.schema(KEPT_SCHEMA).option("ignoreMissingFiles", "true").parquet(f"{sink_dir}/kept")
              .where("user_id IS NOT NULL").select("user_id", "book_id"))
    before = seen_before.groupBy("user_id").agg(F.collect_set("book_id").alias("seen"))
    states = scores.groupBy("user_id").transformWithStateInPandas(
        SeenBooks(), SEEN_SCHEMA, outputMode="Append", timeMode="None", initialState=before.groupBy("user_id"))

    def refresh_batch(batch: DataFrame, batch_id: int) -> None:
        path = batch_path(sink_dir, "replaced", batch_id)
        batch.write.mode("overwrite").parquet(path)
        submitters = spark.read.parquet(path)
        users = user_factors.join(submitters.select("user_id"), "user_id", "left_semi")
        seen = submitters.select("user_id", F.explode("seen").alias("book_id"))
        fresh = ranking.recommend_top_k(users, candidate_books, seen, k=k, cache_inputs=False)
        fresh.select("user_id", "book_id", "score").write.mode("overwrite").parquet(
            batch_path(sink_dir, "lists", batch_id))

    writer = states.writeStream.foreachBatch(refresh_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    provider = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        return writer.start()
    finally:
        spark.conf.set(_PROVIDER, provider)


def current_recommendations(spark: SparkSession, base_recs: DataFrame, sink_dir: str) -> DataFrame:
    """The stored table now: base rows of users never replaced, plus each
    replaced user's list from the latest batch that replaced it."""
    replaced = read_batches(spark, sink_dir, "replaced", SEEN_SCHEMA)
    latest = replaced.groupBy("user_id").agg(F.max("batch_id").alias("batch_id"))
    lists = read_batches(spark, sink_dir, "lists", LIST_SCHEMA).join(latest, ["user_id", "batch_id"])
    untouched = base_recs.join(latest.select("user_id"), "user_id", "left_anti")
    return untouched.select("user_id", "book_id", "score").unionByName(
        lists.select("user_id", "book_id", F.col("score").cast("float")))
