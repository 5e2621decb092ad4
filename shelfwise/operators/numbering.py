"""Dense numbering of rows in the order of a unique integer column.

A global ``row_number()`` would move every row into one partition. Instead the
order column is cut into fixed-width blocks: rows are numbered inside their block
(a window bounded by the block width) and each block is offset by the running
total of the row counts of the blocks before it (a table of one row per block).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Keys in a block; one task sorts all rows of a block, so blocks stay small.
DEFAULT_BLOCK_WIDTH = 1 << 16
ROWS_PER_BLOCK = 1 << 20


def block_width_for(df: DataFrame, order_col: str, rows_per_block: int = ROWS_PER_BLOCK) -> int:
    """A block width giving about ``rows_per_block`` rows per block when the keys
    spread evenly over their range, for sparse keys (time-based IDs, say)."""
    lo, hi, n = df.agg(F.min(order_col), F.max(order_col), F.count(F.lit(1))).first()
    if not n:
        return DEFAULT_BLOCK_WIDTH
    blocks = max(1, -(-n // rows_per_block))
    return max(1, -(-(int(hi) - int(lo) + 1) // blocks))


def number_rows(df: DataFrame, order_col: str, id_col: str, first: int = 1,
                block_width: int = DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """Add ``id_col`` = first, first+1, ... in ascending ``order_col`` (unique, integer).
    Use ``block_width_for`` when the keys may be sparse."""
    blocked = df.withColumn("_block", F.floor(F.col(order_col) / F.lit(block_width)))
    counts = blocked.groupBy("_block").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    in_block = Window.partitionBy("_block").orderBy(order_col)
    start = F.lit(first)
    return (blocked.withColumn("_pos", F.row_number().over(in_block))
            .join(offsets, "_block")
            .withColumn(id_col, (start + F.col("_offset") + F.col("_pos") - 1))
            .drop("_block", "_pos", "_offset"))


def number_sorted(df: DataFrame, order: list[Column], id_col: str, path: str) -> DataFrame:
    """Add ``id_col`` = 1, 2, ... in any order that leaves no ties.

    The rows are sorted across range partitions and stored at ``path`` (a new folder)
    with their place in their partition; each partition is then offset by the rows
    before it. So no task sees more than one partition, whatever the keys' spread."""
    df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()).write.parquet(path)
    # The upper bits of a monotonic ID are the partition, the lower 33 the row in it.
    placed = df.sparkSession.read.parquet(path).withColumn("_part", F.shiftright("_at", 33))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
               .select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")))
    return (placed.join(offsets, "_part")
            .withColumn(id_col, F.col("_offset") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)) + 1)
            .drop("_part", "_at", "_offset"))
