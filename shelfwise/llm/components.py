"""Connected components of a link table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component) for every node of ``links(a, b)``; the component is
    its smallest node.

    Each round hangs every node's larger neighbours, then its smaller ones, on the
    smallest neighbour, so components shrink to stars in about log(n) rounds and
    the link count never grows. Links to a null or to the node itself are ignored.
    A hub's links are spread by the skew join, never gathered in one task.
    """
    shared_dir(links.sparkSession)  # checkpoints go there
    pairs = (links.filter("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint())
    state = None
    while True:
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                pairs.select("b", "b").distinct())
        state = now
        pairs = _small_star(_large_star(pairs)).checkpoint()


def _large_star(pairs: DataFrame) -> DataFrame:
    both = pairs.union(pairs.select("b", "a"))
    lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(pairs: DataFrame) -> DataFrame:
    lowest = pairs.groupBy("a").agg(F.min("b").alias("low"))
    hung = pairs.join(lowest, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return hung.union(lowest).distinct()
