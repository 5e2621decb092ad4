"""The text operators over whole tables, with production settings.

Each function reads its table from a folder and returns one row per row of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.decontamination import find_leaks
from shelfwise.llm.embedding_dedup import near_duplicate_vectors
from shelfwise.llm.html_text import main_text
from shelfwise.llm.language_model import score_documents
from shelfwise.llm.license_scan import NOTICES, license_places
from shelfwise.llm.packing import pack, word_tokens
from shelfwise.llm.quality_classifier import Network, fit_quality, quality_score
from shelfwise.llm.secret_scan import secret_spans
from shelfwise.llm.sharding import assign_shards
from shelfwise.llm.simhash_dedup import near_duplicates
from shelfwise.llm.source_divergence import source_divergence
from shelfwise.llm.url_filter import judge_urls
from shelfwise.plans.locations import output_dir
from shelfwise.sources.tables import read_table


def _fold(folds: int) -> Column:
    """A document's fold, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document stand in passages of 10 words shared with benchmark
    items, and which items those are (as a digest of their sorted ids)."""
    found = find_leaks(read_table(spark, base, "documents").select("doc_id", "text"), read_table(spark, base, "benchmark"))
    items = F.col("leaks.items")
    return found.select("doc_id", "leaks.n_words", "leaks.n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        (F.col("leaks.n_hit") > 0).alias("contaminated"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The article text of each web page."""
    pages = read_table(spark, base, "pages").select("page_id", "url", main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def license_notices(spark: SparkSession, base: str) -> DataFrame:
    """The number of words of each document, the licences and rights claims in it, and how complete
    the best statement is."""
    found = license_places(read_table(spark, base, "documents"))
    base_labels = [notice.label for notice in NOTICES]
    notices = F.filter("places", lambda place: place["label"].isin(base_labels))

    def joined(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda place: place["label"]))), ",")

    starts = F.transform(notices, lambda place: place["start"].cast("long"))
    return found.select("doc_id", "n_words", F.size(notices).cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        joined(notices).alias("base_labels"), joined(F.col("places")).alias("labels"),
                        F.coalesce(F.array_max("places.share"), F.lit(0.0)).alias("score"))


def training_batches(spark: SparkSession, base: str) -> DataFrame:
    """The batch of padded training sequences that each document belongs to."""
    return pack(read_table(spark, base, "documents").select("doc_id", word_tokens("text").alias("n_tokens")))


def similar_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Each embedding's number of near duplicates (cosine of 0.9 or more) and their group."""
    return near_duplicate_vectors(read_table(spark, base, "embeddings"), least=0.9)


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether each page's URL may be used, and the host and path rule that says so, if any."""
    judged = judge_urls(read_table(spark, base, "pages").select("page_id", "url"))
    return judged.select("page_id", "host", "path", F.when(F.contains("rule", F.lit("/")), F.col("rule")).alias("rule"),
                         "verdict")


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Credentials in each document: numbers and a digest for assignments, access keys and long
    hexadecimal strings, and the places of all kinds."""
    found = read_table(spark, base, "documents").select("doc_id", secret_spans("text").alias("found"))
    kinds = ["assign", "access", "hex"]

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, kinds),
                        F.sha2(places(F.filter("found", lambda s: s["kind"].isin(kinds))), 256).alias("base_sha256"),
                        places(F.col("found")).alias("spans"))


def quality_model(spark: SparkSession, base: str) -> Network:
    """The quality network, trained on labelled documents outside the held-out third."""
    labels = read_table(spark, base, "labels").filter(_fold(3) != 1).select("doc_id", F.col("quality").alias("label"))
    return fit_quality(read_table(spark, base, "documents"), labels)


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """The probability that each document is of good quality."""
    score = quality_score(quality_model(spark, base), "text")
    scored = read_table(spark, base, "documents").select("doc_id", (_fold(3) == 1).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def language_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """The log10 probability of each document under word counts and under the language model,
    both learnt from four fifths of the documents."""
    held_out = _fold(5) == 1
    scored = score_documents(read_table(spark, base, "documents").select("doc_id", "text"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near duplicates."""
    groups = near_duplicates(read_table(spark, base, "documents"), shingle=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_shards(spark: SparkSession, base: str, shards: int = 8) -> DataFrame:
    """The shard of each document, and its place there. Shards hold near equal numbers of bytes."""
    text = F.col("text").cast("binary")
    records = read_table(spark, base, "documents").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"), F.xxhash64("text").alias("text_key"))
    placed = assign_shards(records, shards, key="text_key", record_id="doc_id", size="size",
                           map_path=output_dir(spark, base, "shard-map"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("place").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def source_differences(spark: SparkSession, base: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that set each apart."""
    return source_divergence(read_table(spark, base, "documents"))
