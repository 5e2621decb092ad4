"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Equal fingerprints collapse to one entry first, so a large group of copies costs
no more than one document. Each fingerprint is cut into segments; two
fingerprints within the distance limit must nearly agree in one segment, so
looking up a small Hamming ball around each segment finds every pair. The join
verifies the complete distance before it returns a pair.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfwise.llm.components import connected_components
from shelfwise.llm.words import spaced_words
from shelfwise.session import run_dir

SEED = 42
#: The column that tells rows apart while copies are dropped.
_ROW = "near_duplicate_row"


def fingerprint_of(text: bytes | None, shingle: int) -> int:
    """The text's 64-bit SimHash: a bit is set if over half of the hashes of its word
    shingles, repeats included, have it. A shorter text is one shingle; no words give 0."""
    words = spaced_words(text)
    if not words:
        return 0
    if len(words) < shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), dtype=np.uint64)
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(0, dtype=np.uint32) > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text: str, shingle: int = 4) -> Column:
    """The SimHash of a text column as a signed long (``hex`` shows its 16 digits)."""
    @F.arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t, shingle) for t in texts.to_pylist()], pa.int64())
    return compute.asNondeterministic()(F.col(text).cast("binary"))


def _segments(max_bits: int, count: int) -> list[tuple[int, int, int]]:
    """(shift, width, radius) of the segments to look up. With radii r_1..r_n that sum to
    at least max_bits - n + 1, a pair within max_bits lies within r_i in some segment i."""
    edges = [64 * i // count for i in range(count + 1)]
    base, rest = divmod(max_bits, count)
    radii = [base if i <= rest else base - 1 for i in range(count)]
    return [(lo, hi - lo, r) for lo, hi, r in zip(edges, edges[1:], radii) if r >= 0]


def _key(value: Column, shift: int, width: int) -> Column:
    return F.shiftrightunsigned(value, shift).bitwiseAND(F.lit((1 << width) - 1))


def linked_fingerprints(prints: DataFrame, max_bits: int = 4, segments: int = 3) -> DataFrame:
    """All pairs (x, y), x < y, of the distinct longs in ``prints(fingerprint)`` that differ
    in at most ``max_bits`` bits, each once. Three segments suit up to some hundred million
    fingerprints; two make the keys longer for more."""
    cuts = _segments(max_bits, segments)
    value = F.col("fingerprint")

    def ball(segment: int, shift: int, width: int, radius: int) -> Column:
        flips = [sum(1 << b for b in some) for r in range(radius + 1) for some in combinations(range(width), r)]
        return F.transform(F.array(*map(F.lit, flips)), lambda flip: F.struct(
            F.lit(segment).alias("segment"), _key(value, shift, width).bitwiseXOR(flip).alias("key")))

    entries = [F.struct(F.lit(i).alias("segment"), _key(value, s, w).alias("key")) for i, (s, w, _) in enumerate(cuts)]
    probes = [ball(i, *cut) for i, cut in enumerate(cuts)]
    table = prints.select(value.alias("y"), F.inline(F.array(*entries)))
    wanted = prints.select(value.alias("x"), F.inline(F.concat(*probes)))
    differ = F.col("x").bitwiseXOR(F.col("y"))
    # A pair that several segments find is returned by the first of them only.
    missed = [F.bit_count(_key(differ, s, w)) > r for s, w, r in cuts]
    first = reduce(lambda rest, i: F.when(F.col("wanted.segment") == i, reduce(Column.__and__, missed[:i])).otherwise(rest),
                   range(1, len(cuts)), F.lit(True))
    return wanted.alias("wanted").join(table.alias("table"), [
        F.col("wanted.segment") == F.col("table.segment"), F.col("wanted.key") == F.col("table.key"),
        F.col("x") < F.col("y"), F.bit_count(differ) <= max_bits, first]).select("x", "y")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per row of ``docs``: its id under the same name, ``fingerprint``
    (long) and ``component_id``, the smallest id of its group. Null and empty texts
    share fingerprint 0. Repeated rows are kept. A row without an id belongs to the
    group of its fingerprint, or to none (null) if no such row has an id.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "simhash")
    docs.select(F.col(doc_id).alias("id"), fingerprint(text, shingle).alias("fingerprint")).write.parquet(path)
    marked = spark.read.parquet(path)
    prints = marked.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    ids = prints.select("fingerprint", "first_id")
    links = (linked_fingerprints(prints.select("fingerprint"), max_bits)
             .join(ids.toDF("x", "a"), "x").join(ids.toDF("y", "b"), "y").select("a", "b"))
    groups = connected_components(links).toDF("first_id", "component")
    placed = prints.join(groups, "first_id", "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id"))
    return marked.join(placed, "fingerprint").select(F.col("id").alias(doc_id), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Keep one document of each group of near duplicates, with all its columns: the one with
    the smallest id, and the first of them if that is repeated. One without an id stays only
    where no other has one."""
    path = run_dir(docs.sparkSession, "numbered-documents")
    docs.withColumn(_ROW, F.monotonically_increasing_id()).write.parquet(path)
    numbered = docs.sparkSession.read.parquet(path)
    groups = near_duplicates(numbered.select(_ROW, text), _ROW, text, shingle, max_bits).select(_ROW, "component_id")
    order = F.struct(F.col("id").isNull(), "id", _ROW)
    first = (groups.join(numbered.select(_ROW, F.col(doc_id).alias("id")), _ROW)
             .groupBy("component_id").agg(F.min(order)[_ROW].alias(_ROW)))
    copies = groups.join(first, _ROW, "left_anti").select(_ROW)
    return numbered.join(copies, _ROW, "left_anti").drop(_ROW)
