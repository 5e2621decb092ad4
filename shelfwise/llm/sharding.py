"""Sharding a corpus over fixed virtual slots.

Records are hashed into thousands of slots, and a small stored map says which shard
holds each slot. Rebalancing edits only the map: slots leave shards that hold more
than their share, and all others stay where they are. Each edit is a new version.

Records with equal keys share a slot. A key too large for that (a slot of more than
a shard's fair share) is dealt over a second range of as many slots, by record.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shelfwise.session import run_dir

SLOTS = 4096
#: The shard of a slot whose records are dealt over the second range.
SPREAD = -1
#: Records that one task numbers within a shard.
CELL_ROWS = 50_000


def rebalance(sizes: dict[int, int], owners: dict[int, int], shards: int) -> dict[int, int]:
    """The shard of each slot in ``sizes``, near equal in size, changing few of ``owners``.

    Shards keep their slots, largest first, up to a fair share; the rest go to the smallest shard.
    Empty slots are dealt in turn, ready for records to come.
    """
    share = sum(sizes.values()) / shards
    held, kept, homeless = [0] * shards, {}, []
    for slot in sorted(sizes, key=lambda s: (-sizes[s], s)):
        shard = owners.get(slot, SPREAD)
        if not sizes[slot]:
            kept[slot] = shard if 0 <= shard < shards else slot % shards
        elif 0 <= shard < shards and held[shard] + sizes[slot] <= share * 1.001:
            kept[slot] = shard
            held[shard] += sizes[slot]
        else:
            homeless.append(slot)
    smallest = [(size, shard) for shard, size in enumerate(held)]
    heapq.heapify(smallest)
    for slot in homeless:
        size, shard = smallest[0]
        kept[slot] = shard
        heapq.heapreplace(smallest, (size + sizes[slot], shard))
    return kept


def load_map(spark: SparkSession, path: str, version: int | None = None) -> tuple[int, dict[int, int]]:
    """The number of a version of the map at ``path`` (the last one by default) and the shard of each
    slot in it; version 0 is empty. Only complete versions count."""
    try:
        stored = spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return 0, {}
        raise
    if version is None:
        version = stored.agg(F.max("version")).first()[0] or 0
    return version, {r["slot"]: r["shard"] for r in stored.filter(F.col("version") == version).collect()}


def save_map(spark: SparkSession, path: str, version: int, owners: dict[int, int]) -> None:
    """Add a version to the map at ``path``, in one file, so that readers see all of it or nothing."""
    rows = spark.createDataFrame([(version, *entry) for entry in sorted(owners.items())], "version int, slot int, shard int")
    rows.coalesce(1).write.mode("append").parquet(path)


def assign_shards(records: DataFrame, shards: int, key: str, record_id: str, size: str, map_path: str,
                  slots: int = SLOTS) -> DataFrame:
    """Add ``shard`` (from 0), ``place`` (from 0 without gaps in each shard) and ``virtual_slot`` to
    every row of ``records``; columns of these names are replaced.

    Shards get near equal sums of ``size``. Rows with equal ``key`` share a shard, unless together
    they exceed a shard's fair share. The map at ``map_path`` is read, and gets a new version if
    slots move. A null size counts as 0, null keys are one key; repeated rows are rows of their own.
    An empty table gives an empty one. One record larger than a fair share leaves its shard too large.
    """
    spark = records.sparkSession

    def hashed(name: str) -> Column:
        return F.pmod(F.xxhash64(F.col(name), F.lit(slots)), F.lit(slots)).cast("int")

    amount = F.coalesce(F.col(size).cast("long"), F.lit(0))
    dealt = records.withColumns({"__slot": hashed(key), "__own": hashed(record_id) + slots, "__size": amount})
    path = run_dir(spark, "sharding")
    dealt.write.parquet(path)
    dealt = spark.read.parquet(path)

    def bytes_of(rows: DataFrame, slot: str) -> dict[int, int]:
        return {r[0]: r[1] for r in rows.groupBy(slot).agg(F.sum("__size")).collect()}  # one row per slot

    sizes = dict.fromkeys(range(2 * slots), 0) | bytes_of(dealt, "__slot")
    version, owners = load_map(spark, map_path)
    share = sum(sizes.values()) / shards
    heavy = sorted(slot for slot, held in sizes.items() if held > share or owners.get(slot) == SPREAD)
    if heavy:
        sizes |= dict.fromkeys(heavy, 0) | bytes_of(dealt.filter(F.col("__slot").isin(heavy)), "__own")
    edited = rebalance(sizes, owners, shards) | dict.fromkeys(heavy, SPREAD)
    if edited != owners:
        save_map(spark, map_path, version + 1, edited)

    slot = F.when(F.col("__slot").isin(heavy), F.col("__own")).otherwise(F.col("__slot")) if heavy else F.col("__slot")
    table = spark.createDataFrame(list(edited.items()), "virtual_slot int, shard int")
    cells = max(1, math.ceil(dealt.count() / shards / CELL_ROWS))
    cell = F.pmod(F.xxhash64(F.col(record_id), F.col("__size")), F.lit(cells))
    own = [c for c in records.columns if c not in ("shard", "place", "virtual_slot")]
    placed = (dealt.select(*own, "__size", slot.alias("virtual_slot"), cell.alias("__cell"))
              .join(F.broadcast(table), "virtual_slot"))
    # Rows are numbered within cells of a shard; the cells' sizes tell where each starts.
    before = Window.partitionBy("shard").orderBy("__cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "__cell").count().select(
        "shard", "__cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__start"))
    number = F.row_number().over(Window.partitionBy("shard", "__cell").orderBy(record_id, "__size")) - 1
    return (placed.withColumn("__number", number).join(starts, ["shard", "__cell"])
            .select(*own, "shard", (F.col("__start") + F.col("__number")).alias("place"), "virtual_slot"))
