"""Packing documents into training batches with little padding.

A global histogram of document lengths is all the planning needs. Dynamic
programming over it finds the bucket lengths that minimise total padding;
inside each bucket, documents fill batches up to a token budget.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import run_dir

#: Documents that one task numbers within a bucket.
SHARD_ROWS = 50_000


def word_tokens(text: str) -> Column:
    """Words between white space plus one end token; 1 for null and empty texts."""
    return (F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)) + 1).cast("long")


def length_class(length: Column) -> Column:
    """Lengths up to 4,096 as they are, longer ones rounded up by less than 1/2,048, so that
    a histogram has some ten thousand classes at most, however long the texts are."""
    step = F.greatest(F.lit(1.0), F.pow(2.0, F.floor(F.log2(F.greatest(length, F.lit(1)))) - 11))
    return (F.ceil(length / step) * step).cast("long")


def bucket_lengths(lengths: list[int], counts: list[int], buckets: int) -> list[int]:
    """The upper lengths of at most ``buckets`` buckets with the least total padding, exactly.

    ``lengths`` rise. With n and s as running sums of documents and of tokens, a bucket from
    class i to j pads lengths[j] * (n[j] - n[i]) - (s[j] - s[i]) tokens.
    """
    size = np.asarray(lengths, float)
    n = np.concatenate([[0], np.cumsum(counts, dtype=float)])
    s = np.concatenate([[0], np.cumsum(size * counts)])
    cost, cuts = size * n[1:] - s[1:], []
    best = np.zeros(len(size), int)
    for _ in range(min(buckets, len(size)) - 1):
        cost, best = _one_more(np.concatenate([[0], cost]), size, n, s)
        cuts.append(best)
    out, j = [], len(size)
    for best in reversed(cuts):
        if j == 0:
            break
        out.append(lengths[j - 1])
        j = int(best[j - 1])
    if j:
        out.append(lengths[j - 1])
    return out[::-1]


def _one_more(cost: np.ndarray, size: np.ndarray, n: np.ndarray, s: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least padding of the classes up to each j with one more bucket, and where that starts.
    The best start never falls as j rises, so halving finds all of them in n log n steps."""
    total, start = np.empty(len(size)), np.empty(len(size), int)
    todo = [(0, len(size), 0, len(size))]
    while todo:
        low, high, first, last = todo.pop()
        if low == high:
            continue
        j = (low + high) // 2
        i = np.arange(first, min(j, last) + 1)
        padded = cost[i] + size[j] * (n[j + 1] - n[i]) - (s[j + 1] - s[i])
        k = int(padded.argmin())
        total[j], start[j] = padded[k], i[k]
        todo += [(low, j, first, int(i[k])), (j + 1, high, int(i[k]), last)]
    return total, start


def pack(docs: DataFrame, order: str = "doc_id", n_tokens: str = "n_tokens", buckets: int = 16,
         budget: int = 65_536) -> DataFrame:
    """Give every row of ``docs`` a place in a batch, by its number of tokens in ``n_tokens``.

    Adds ``bucket_length`` (to which a document's batch is padded), ``batch`` (from 0 within the
    bucket) and ``place`` (from 0 within the batch); columns of these names are replaced. A batch
    holds as many documents as fit in ``budget`` padded tokens, and one at least, so a longer
    document has a batch to itself. Every batch but the last of a bucket is full. Rows are dealt by
    a hash of ``order``; repeated rows and null ids are packed like others. A null length counts as 0.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "packing")
    length = F.coalesce(F.col(n_tokens).cast("long"), F.lit(0))
    docs.withColumn("__length", length).write.parquet(path)  # lengths are costly, and used three times
    measured = spark.read.parquet(path).withColumn("__length", length_class(F.col("__length")))
    histogram = measured.groupBy("__length").count().orderBy("__length").collect()  # bounded by length_class
    uppers = bucket_lengths([r["__length"] for r in histogram], [r["count"] for r in histogram], buckets)
    shards = max(1, math.ceil(sum(r["count"] for r in histogram) / SHARD_ROWS))

    bucket = reduce(lambda rest, upper: F.when(F.col("__length") <= upper, F.lit(upper)).otherwise(rest),
                    reversed(uppers), F.lit(0)).cast("long")
    dealt = measured.withColumns({"bucket_length": bucket,
                                  "__shard": F.pmod(F.xxhash64(F.col(order), F.col("__length")), F.lit(shards))})
    # Rows are numbered within shards of a bucket; the shards' sizes tell where each starts.
    sizes = dealt.groupBy("bucket_length", "__shard").count()
    before = Window.partitionBy("bucket_length").orderBy("__shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("bucket_length", "__shard", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__start"))
    number = F.row_number().over(Window.partitionBy("bucket_length", "__shard").orderBy(order)) - 1
    capacity = F.greatest(F.lit(1), F.floor(F.lit(budget) / F.greatest("bucket_length", F.lit(1)))).cast("long")
    at = F.col("__start") + F.col("__number")
    placed = dealt.withColumn("__number", number).join(starts, ["bucket_length", "__shard"])
    added = {"batch": F.floor(at / capacity).cast("long"), "place": (at % capacity).cast("int")}
    return placed.withColumns(added).select(
        *[c for c in docs.columns if c not in ("bucket_length", *added)], "bucket_length", *added)
