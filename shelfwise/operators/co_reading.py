"""Books that share readers.

Counting shared readers by pairs of rows would take a row for every two books of every
reader. Instead each reader's list of books travels whole to the blocks of books that it
touches. A block thus sees all readers of its books and adds up in arrays how often each
other book stands beside them, so its books' best neighbours are final where they are counted.

The few readers with the longest lists would link most of the catalog with itself. Their lists
are not sent: each book carries a bit for every one of them that read it, and two books share
those whose bits both have. Pairs that share nobody else are the same for all books with the
same bits, so only the best few of each such group can be neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Pairs that one block counts, about, and that it gathers before it adds them up.
BLOCK_PAIRS, _HELD = 4_000_000, 1 << 20
_MAX_BLOCKS = 20_000
#: Readers of more books than this are marked on the books instead of sent, for the longest lists.
LONG_LIST, MARKED_READERS = 1000, 12


def _add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


def _neighbours(k: int, least: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best neighbours of the books in ``batches(own, books, readers, marks)``: own are a block's books of a
        reader, books all of the reader's, readers and marks those of each of these."""
        pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        known, readers, marks = (np.zeros(0, np.int64) for _ in range(3))
        gathered, held = [], 0
        for batch in batches:
            books, sizes, bits = (batch[c].flatten().to_numpy().astype(np.int64) for c in ("books", "readers", "marks"))
            known, first = np.unique(np.concatenate([known, books]), return_index=True)
            readers, marks = np.concatenate([readers, sizes])[first], np.concatenate([marks, bits])[first]
            for own, row in zip(batch["own"], batch["books"]):
                own, row = own.values.to_numpy().astype(np.int64), row.values.to_numpy().astype(np.int64)
                for some in np.array_split(own, 1 + len(own) * len(row) // _HELD):
                    gathered.append((some[:, None] << 32 | row).ravel())
                    held += len(gathered[-1])
                    if held > max(_HELD, len(pairs)):
                        more = np.concatenate(gathered)
                        pairs, counts = _add_up(np.concatenate([pairs, more]), np.concatenate([counts, np.ones(len(more), np.int64)]))
                        gathered, held = [], 0
        more = np.concatenate([np.zeros(0, np.int64), *gathered])
        pairs, counts = _add_up(np.concatenate([pairs, more]), np.concatenate([counts, np.ones(len(more), np.int64)]))
        book, other = pairs >> 32, pairs & 0xFFFFFFFF
        at, beside = np.searchsorted(known, book), np.searchsorted(known, other)
        counts = counts + np.bitwise_count(marks[at] & marks[beside])
        linked = (book != other) & (counts >= least)
        book, other, counts, at, beside = (x[linked] for x in (book, other, counts, at, beside))
        either = readers[at] + readers[beside] - counts
        overlap = counts / either
        order = np.lexsort((other, -overlap, book))
        book, other, counts, overlap = (x[order] for x in (book, other, counts, overlap))
        rank = np.arange(len(book)) - np.searchsorted(book, book) + 1
        best = rank <= k
        yield pa.record_batch({"book_id": pa.array(book[best], pa.int32()), "rank": pa.array(rank[best], pa.int32()),
                               "other_id": pa.array(other[best], pa.int32()), "common": pa.array(counts[best], pa.int64()),
                               "overlap": pa.array(overlap[best], pa.float64())})
    return count


def _by_marks(sizes: DataFrame, k: int, least: int) -> DataFrame:
    """For each book the ``k`` that share most of its readers if only marked readers count: book_id,
    other_id, common, overlap. What a pair shares beyond that can only raise it."""
    marked = sizes.where(F.bit_count("marks") >= least)
    order = Window.partitionBy("marks").orderBy("readers", "book_id")
    # At most 2 ** MARKED_READERS groups, of which a book may need k others.
    few = marked.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1).drop("place").toPandas()
    ids, sizes_, marks = (few[c].to_numpy(np.int64) for c in ("book_id", "readers", "marks"))

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (own, readers), books in batch.groupby(["marks", "readers"])["book_id"]:
                common = np.bitwise_count(marks & own).astype(np.int64)
                overlap = common / (readers + sizes_ - common)
                top = np.lexsort((ids, -overlap))
                top = top[common[top] >= least][:k + 1]
                pairs = pd.DataFrame({"book_id": np.repeat(books.to_numpy(), len(top)), "other_id": np.tile(ids[top], len(books)),
                                      "common": np.tile(common[top], len(books)), "overlap": np.tile(overlap[top], len(books))})
                yield pairs[pairs["book_id"] != pairs["other_id"]]

    return marked.mapInPandas(best, "book_id int, other_id int, common long, overlap double")


def read_together(seen: DataFrame, k: int = 10, least: int = 2) -> DataFrame:
    """For each book the ``k`` others that share most of its readers: common readers divided by
    those of either book, the lower ID on ties. Books with fewer than ``least`` readers in common
    are no neighbours. ``seen`` holds distinct (user_id, book_id) pairs with IDs from 0.

    Returns book_id, rank, other_id, common, overlap."""
    lengths = seen.groupBy("user_id").count()
    longest = lengths.where(F.col("count") > LONG_LIST).orderBy(F.desc("count"), "user_id").limit(MARKED_READERS).collect()
    bits = {row["user_id"]: 1 << i for i, row in enumerate(longest)}
    mark = F.lit(0).cast("long")
    for user, bit in bits.items():
        mark = F.when(F.col("user_id") == user, F.lit(bit).cast("long")).otherwise(mark)
    sizes = seen.groupBy("book_id").agg(F.count("*").alias("readers"), F.sum(mark).alias("marks")).where(F.col("readers") >= least)
    rest = seen.where(~F.col("user_id").isin(list(bits))) if bits else seen
    lists = (rest.join(sizes, "book_id").groupBy("user_id")
             .agg(F.sort_array(F.collect_list(F.struct("book_id", "readers", "marks"))).alias("read")).where(F.size("read") > 1))
    work = (lengths.agg(F.sum(F.col("count").cast("double") * F.col("count"))).first()[0] or 0) - sum(row["count"] ** 2 for row in longest)
    blocks = int(min(max(16, work / BLOCK_PAIRS), _MAX_BLOCKS))
    block = F.pmod(F.hash("book_id"), F.lit(blocks))
    # Which of a reader's books belong to which block, and the whole list beside each.
    own = (rest.join(sizes, "book_id", "left_semi").groupBy("user_id", block.alias("block"))
           .agg(F.collect_list("book_id").alias("own")))
    sent = own.join(lists, "user_id").select("block", "own", F.col("read.book_id").alias("books"), F.col("read.readers").alias("readers"),
                                             F.col("read.marks").alias("marks"))
    found = sent.repartition(blocks, "block").drop("block").mapInArrow(
        _neighbours(k, least), "book_id int, rank int, other_id int, common long, overlap double")
    if len(bits) < least:
        return found
    pairs = (found.drop("rank").unionByName(_by_marks(sizes, k, least)).groupBy("book_id", "other_id")
             .agg(F.max("common").alias("common"), F.max("overlap").alias("overlap")))
    order = Window.partitionBy("book_id").orderBy(F.desc("overlap"), "other_id")
    return (pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("book_id", "rank", "other_id", "common", "overlap"))
