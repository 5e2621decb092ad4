"""From raw documents to training batches.

Each stage takes (spark, docs, tables folder) and returns the documents it keeps,
with the columns of ``docs``; the last returns their places in training batches.
``run`` writes each stage's result and hands the stored table to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm.decontamination import decontaminate
from shelfwise.llm.packing import pack, word_tokens
from shelfwise.llm.quality_classifier import quality_score
from shelfwise.llm.queries import quality_model
from shelfwise.llm.secret_scan import redact_secrets
from shelfwise.llm.simhash_dedup import drop_near_duplicates
from shelfwise.session import run_dir
from shelfwise.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return docs.filter(quality_score(quality_model(spark, base), "text") >= 0.5)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle=4, max_bits=4)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Cut benchmark passages out of texts; drop documents that mostly consist of them."""
    return decontaminate(docs, read_table(spark, base, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace credentials in texts by a marker."""
    return redact_secrets(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Place every document in a batch of similar lengths."""
    return pack(docs.withColumn("n_tokens", word_tokens("text")))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", remove_benchmark_passages),
    ("secrets", remove_secrets),
    ("packing", pack_batches),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        path = run_dir(spark, f"corpus-{name}")
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
