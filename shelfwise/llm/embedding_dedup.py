"""Near-duplicate embeddings by cross-polytope hashing.

A pseudo-random rotation (three rounds of random signs and a fast Hadamard
transform) turns each vector; the axis it then lies closest to is its hash. Two
such hashes name a bucket, several independent tables have one bucket each, and
every vector also visits the buckets of its next best axes. Vectors that meet in
a bucket are compared exactly.

Equal vectors are hashed once. Buckets are compared in blocks of bounded size,
so a bucket with a large share of all vectors is spread over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.session import run_dir

#: Vectors of one bucket that one comparison takes from each side.
BLOCK = 1024


def _hadamard(rows: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of each row, up to a constant factor."""
    n, step = rows.shape[1], 1
    while step < n:
        pairs = rows.reshape(len(rows), n // (2 * step), 2, step)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(rows), n)
        step *= 2
    return rows


def buckets_of(vectors: np.ndarray, tables: int, probes: int, seed: int) -> np.ndarray:
    """Bucket numbers by (vector, table, rank); rank 0 is the vector's own bucket, the others
    are the ``probes`` next likely ones, which differ in one of the two hashes."""
    count, size = vectors.shape
    width = 1 << max(0, size - 1).bit_length()
    padded = np.zeros((count, width))
    padded[:, :size] = vectors
    random = np.random.default_rng([seed, size])
    out = np.empty((count, tables, probes + 1), np.int64)
    each = np.arange(count)
    for table in range(tables):
        best, loss = [], []
        for _ in range(2):
            turned = padded
            for _ in range(3):
                turned = _hadamard(turned * random.choice([-1.0, 1.0], width))
            strength = np.concatenate([turned, -turned], axis=1) / np.linalg.norm(turned, axis=1, keepdims=True)
            top = np.argsort(-strength, axis=1)[:, :probes + 1]
            best.append(np.pad(top, ((0, 0), (0, probes + 1 - top.shape[1])), mode="edge"))
            values = strength[each[:, None], best[-1]]
            loss.append(values[:, :1] - values)
        out[:, table, 0] = best[0][:, 0] * 2 * width + best[1][:, 0]
        changes = np.concatenate([loss[0][:, 1:], loss[1][:, 1:]], axis=1)
        for rank, change in enumerate(np.argsort(changes, axis=1)[:, :probes].T, 1):
            first = np.where(change < probes, change + 1, 0)
            second = np.where(change < probes, 0, change - probes + 1)
            out[:, table, rank] = best[0][each, first] * 2 * width + best[1][each, second]
    return out


def _hashes(embedding: str, tables: int, probes: int, seed: int) -> Column:
    """By vector, its (table, bucket, own) entries; buckets of other vector lengths differ."""
    kind = pa.list_(pa.struct({"bucket": pa.int64(), "own": pa.bool_()}))

    @F.arrow_udf("array<struct<bucket: long, own: boolean>>")
    def compute(column: pa.Array) -> pa.Array:
        vectors = column.to_pylist()
        out: list[list[dict]] = [[] for _ in vectors]
        for size in {len(v) for v in vectors}:
            at = [i for i, v in enumerate(vectors) if len(v) == size]
            found = buckets_of(np.array([vectors[i] for i in at]), tables, probes, seed)
            for i, by_table in zip(at, found.tolist()):
                own = {(t, ranks[0]) for t, ranks in enumerate(by_table)}
                all_of = {(t, bucket) for t, ranks in enumerate(by_table) for bucket in ranks}
                out[i] = [{"bucket": (bucket * tables + t) * 65_536 + size, "own": (t, bucket) in own}
                          for t, bucket in sorted(all_of)]
        return pa.array(out, kind)

    return compute.asNondeterministic()(embedding)


def _compare(least: float):
    """Links within each (bucket, left block, right block) of a sorted partition."""
    def links(group: pd.DataFrame) -> pd.DataFrame:
        vectors = np.array(group["embedding"].tolist(), float)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        ids, block, own = group["id"].to_numpy(), group["block"].to_numpy(), group["own"].to_numpy()
        left = np.flatnonzero(block == group["i"].iloc[0])
        right = np.flatnonzero(block == group["j"].iloc[0])
        a, b = np.nonzero(vectors[left] @ vectors[right].T >= least)
        a, b = left[a], right[b]
        # Two vectors that are both only visiting this bucket meet elsewhere, if at all.
        fit = (ids[a] != ids[b]) & (own[a] | own[b])
        a, b = ids[a[fit]], ids[b[fit]]
        return pd.DataFrame({"a": np.maximum(a, b), "b": np.minimum(a, b)}).drop_duplicates()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            key = rest[["bucket", "i", "j"]].to_numpy()
            edges = np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1
            for start, end in zip([0, *edges], edges):
                if end - start > 1:
                    yield links(rest.iloc[start:end])
            rest = rest.iloc[edges[-1] if len(edges) else 0:]
        if rest is not None and len(rest) > 1:
            yield links(rest)
    return run


def similar_pairs(vectors: DataFrame, least: float = 0.9, tables: int = 8, probes: int = 3, seed: int = 7) -> DataFrame:
    """Pairs (a, b), a > b, of ``vectors(id, embedding)`` found with a cosine of ``least`` or more.

    Ids must be unique and vectors usable (see ``near_duplicate_vectors``). No pair below
    ``least`` is returned; more tables and probes miss fewer of those above.
    """
    spark = vectors.sparkSession
    path = run_dir(spark, "embedding-buckets")
    vectors.select("id", F.inline(_hashes("embedding", tables, probes, seed))).write.parquet(path)
    entries = spark.read.parquet(path)
    sizes = entries.groupBy("bucket").agg(F.count("*").alias("size"), F.max("own").alias("home")).filter("size > 1 AND home")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    dealt = entries.join(sizes, "bucket").withColumn("blocks", blocks).withColumn(
        "block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    # A block meets itself and every other block of its bucket once.
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    met = dealt.withColumn("other", other).select(
        "id", "bucket", "own", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    keys = ["bucket", "i", "j"]
    together = met.join(vectors, "id").repartition(*keys).sortWithinPartitions(*keys)
    return together.mapInPandas(_compare(least), "a long, b long").distinct()


def near_duplicate_vectors(rows: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding",
                           least: float = 0.9, tables: int = 8, probes: int = 3) -> DataFrame:
    """Link vectors with a cosine of ``least`` or more and group them.

    Returns for each row its id, ``n_links`` (other rows linked directly), ``component_id``
    (the smallest id reachable) and ``kept`` (whether that is its own). Vectors that are null,
    empty, zero or hold a null, NaN or infinity link with nothing, nor do rows without an id.
    Rows with an equal vector are linked; so are repeated rows, each of which is returned.
    """
    spark = rows.sparkSession
    vector = F.col("embedding")
    usable = (F.col("id").isNotNull() & (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(vector, lambda x: x != 0))
    all_rows = rows.select(F.col(vec_id).alias("id"), F.col(embedding).cast("array<double>").alias("embedding"))
    path = run_dir(spark, "embedding-classes")
    (all_rows.filter(usable).groupBy("embedding").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
     .write.parquet(path))
    classes = spark.read.parquet(path)  # one row for each different vector
    pairs = similar_pairs(_distinct_ids(classes), least, tables, probes).checkpoint()
    both = pairs.union(pairs.select("b", "a")).toDF("id", "other")
    linked = (both.join(classes.select(F.col("id").alias("other"), "copies"), "other")
              .groupBy("id").agg(F.sum("copies").alias("others")))
    groups = connected_components(pairs).toDF("id", "component")
    placed = classes.join(linked, "id", "left").join(groups, "id", "left").select(
        "embedding", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    found = all_rows.filter(usable).join(placed, "embedding").select("id", "n_links", "component_id")
    alone = all_rows.filter(~F.coalesce(usable, F.lit(False))).select("id", F.lit(0).cast("long"), "id")
    return found.union(alone).select(F.col("id").alias(vec_id), "n_links", "component_id",
                                     F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))


def _distinct_ids(classes: DataFrame) -> DataFrame:
    """An id that stands for two different vectors keeps the first; ids are unique in sound tables."""
    return classes.groupBy("id").agg(F.min("embedding").alias("embedding"))
