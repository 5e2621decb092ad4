"""Registering users from the sign-up request stream.

Each micro-batch is decided in request_id order against the accounts table and
every user accepted by an earlier batch, so the outcome equals one batch run
over all requests when the stream delivers them in request_id order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.operators import accounts as acc
from shelfwise.sources.batches import batch_path, read_batches

ACCOUNT_SCHEMA = "user_id int, user_name string, credential string"
OUTCOME_SCHEMA = "request_id bigint, user_name string, accepted boolean, user_id int"


def accounts_before(spark: SparkSession, accounts: DataFrame, sink_dir: str, batch_id: int) -> DataFrame:
    """The accounts table plus the users accepted by batches before ``batch_id``."""
    added = read_batches(spark, sink_dir, "accounts_added", ACCOUNT_SCHEMA, before=batch_id)
    return accounts.select("user_id", "user_name", "credential").unionByName(
        added.select("user_id", "user_name", "credential"))


def register_batch(requests: DataFrame, accounts: DataFrame, sink_dir: str, batch_id: int) -> DataFrame:
    """Decide one batch of requests (request_id, user_name, credential) and store the outcomes
    and the new accounts under its number. Returns the outcomes."""
    spark = requests.sparkSession
    known = accounts_before(spark, accounts, sink_dir, batch_id)
    outcomes, added = acc.register_users(requests.select("request_id", "user_name", "credential"), known)
    outcomes.write.mode("overwrite").parquet(batch_path(sink_dir, "outcomes", batch_id))
    added.write.mode("overwrite").parquet(batch_path(sink_dir, "accounts_added", batch_id))
    return spark.read.parquet(batch_path(sink_dir, "outcomes", batch_id))


def start_registration(requests: DataFrame, accounts: DataFrame, sink_dir: str, checkpoint_dir: str,
                       available_now: bool = True) -> StreamingQuery:
    """Start the job on a streaming frame of sign-up requests
    (request_id, user_name, credential, ...)."""
    def register(batch: DataFrame, batch_id: int) -> None:
        register_batch(batch, accounts, sink_dir, batch_id)

    writer = requests.writeStream.foreachBatch(register).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def registration_outcomes(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The outcome of every request consumed so far."""
    return read_batches(spark, sink_dir, "outcomes", OUTCOME_SCHEMA).select(
        "request_id", "user_name", "accepted", F.col("user_id").cast("int"))
