"""How far the sources of a language differ in the words they use.

Each source is a column of term counts over its language's vocabulary, far too
repetitive to compare term by term. The vocabulary is reordered so that terms with
equal counts stand together, and each column is run-length encoded. For a pair of
sources the runs' boundaries are intersected: in each piece both frequencies are
constant, so their difference is taken once and multiplied by the piece's length.

Spark deals the ordered vocabulary to tasks in ranges; their sums add up exactly,
as all arithmetic is on whole numbers.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.words import letter_words
from shelfwise.session import run_dir

#: Added to each count, so that unseen terms have a frequency, too.
EXTRA = 5
#: Frequencies are whole numbers: parts of a thousand million.
SCALE = 1_000_000_000
#: Terms that a task counts before it passes them on.
_HELD = 200_000


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term, for ``batches(lang, source, text)``."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def tables() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in counts.items():
            yield pa.record_batch({
                "lang": pa.array([lang] * len(n), pa.string()), "source": pa.array([source] * len(n), pa.string()),
                "term": pa.array(n.keys(), pa.binary()).cast(pa.string()), "n": pa.array(n.values(), pa.int64()),
                "docs": pa.array(map(docs.__getitem__, n), pa.int64())})
        counts.clear()

    held = 0
    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            n, docs = counts[lang, source]
            held -= len(n)
            terms = letter_words(text)
            n.update(terms)
            docs.update(set(terms))
            held += len(n)
            if held > _HELD:
                yield from tables()
                held = 0
    yield from tables()


def frequencies(counts: np.ndarray, total: int) -> np.ndarray:
    """1 + floor(SCALE * (count + EXTRA) / total), exactly: a long division, three digits at a time."""
    rest, out = counts.astype(np.int64) + EXTRA, np.zeros(len(counts), np.int64)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        out = out * 1000 + digits
    return out + 1


def runs(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal values starts, and the values."""
    starts = np.flatnonzero(np.concatenate([[True], column[1:] != column[:-1]]))
    return starts, column[starts]


def difference(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], length: int) -> int:
    """Sum of the absolute differences of two run-length encoded columns."""
    cuts = np.union1d(a[0], b[0])
    left, right = (values[np.searchsorted(starts, cuts, "right") - 1] for starts, values in (a, b))
    return int((np.abs(left - right) * np.diff(cuts, append=length)).sum())


def _differences(totals: dict[str, dict[str, int]]):
    """A function that sums the differences of all pairs of sources over ``batches(lang, columns)``.
    ``totals``: by language and source, the divisor of its frequencies."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: Counter[tuple[str, str, str]] = Counter()
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                columns = batch.filter(pc.equal(batch["lang"], lang))["columns"]
                names, entries = list(totals[lang]), columns.flatten()
                source = pc.index_in(entries.field("source"), pa.array(names)).to_numpy()
                term, n = columns.value_parent_indices().to_numpy(), entries.field("n").to_numpy()
                encoded = []
                for i, name in enumerate(names):
                    column = np.zeros(len(columns), np.int64)
                    column[term[source == i]] = n[source == i]
                    starts, values = runs(column)
                    encoded.append((starts, frequencies(values, totals[lang][name])))
                for i, name in enumerate(names):
                    for j in range(i):
                        sums[lang, name, names[j]] += difference(encoded[i], encoded[j], len(columns))
        keys = list(zip(*sums)) or [[], [], []]
        yield pa.record_batch([*(pa.array(k, pa.string()) for k in keys), pa.array(sums.values(), pa.int64())],
                              ["lang", "source", "item", "value"])
    return compute


def _frequency(count: str, total: str) -> Column:
    return F.expr(f"1 + cast({count} + {EXTRA} as decimal(28, 0)) * {SCALE} div {total}")


def source_divergence(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text",
                      least_docs: int = 30, top: int = 50) -> DataFrame:
    """Compare the word frequencies of each language's sources.

    Terms are runs of letters, A-Z in lower case; those in at least ``least_docs`` documents of the
    language count. Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1):
    in part ``pair``, item is every other source of the language and value how far their frequencies
    are apart, summed over all terms; in part ``term``, item is a term that the source uses more than
    its language does, value by how much, for the ``top`` first. Ties are ranked by item.

    Nulls count as empty strings. Repeated rows are documents of their own. Sources without terms
    are compared, too; where a language keeps no term, all values are 0. An empty table gives no row.
    The names of all sources are held by every task, as the result lists all their pairs.
    """
    spark = docs.sparkSession
    filled = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"))),
                         F.col(text).cast("binary").alias("text"))
    counted = filled.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    path = run_dir(spark, "term-columns")
    (counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
     .groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"),
                                  F.sort_array(F.collect_list(F.struct("source", "n"))).alias("columns"))
     .filter(F.col("docs") >= least_docs).drop("docs").write.parquet(path))
    kept = spark.read.parquet(path)

    entries = kept.select("lang", "term", F.col("n").alias("lang_n"), F.inline("columns"))
    terms = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    groups = (filled.select("lang", "source").distinct().join(entries.groupBy("lang", "source").agg(F.sum("n").alias("total")),
                                                              ["lang", "source"], "left")
              .join(terms, "lang", "left").select(
                  "lang", "source", (F.coalesce("total", F.lit(0)) + EXTRA * F.coalesce("terms", F.lit(0))).alias("total"),
                  (F.col("lang_total") + EXTRA * F.col("terms")).alias("lang_total")))
    totals: dict[str, dict[str, int]] = defaultdict(dict)
    for row in groups.orderBy("lang", "source").collect():
        totals[row["lang"]][row["source"]] = row["total"]
    known = spark.createDataFrame([(a, b, n) for a, of in totals.items() for b, n in of.items()],
                                  "lang string, source string, total long")

    order = ["lang", "columns", "term"]
    summed = (kept.repartitionByRange(*order).sortWithinPartitions(*order).select("lang", "columns")
              .mapInArrow(_differences(dict(totals)), "lang string, source string, item string, value long")
              .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    both = summed.union(summed.select("lang", "item", "source", "value"))
    pairs = (known.select("lang", "source").join(known.select("lang", F.col("source").alias("item")), "lang")
             .filter("source <> item").join(both, ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))
    more = (entries.join(F.broadcast(groups), ["lang", "source"])
            .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                    (_frequency("n", "total") - _frequency("lang_n", "lang_total")).alias("value")).filter("value > 0"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(more.withColumn("rank", rank).filter(F.col("rank") <= top))
