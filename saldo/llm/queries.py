"""Ready-to-run corpus queries: ``query(spark, folder) -> DataFrame`` over whole tables with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.llm import alignment, language_id, mixing, packing, pii, quality_rules, repeats, sharding, simhash, templates, winnowing


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _of_kind(kind: int):
    return lambda span: span["kind"] == kind


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and a keep-or-drop verdict for every document, by base checks and learned rules."""
    return quality_rules.judge(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix of all sources at target weights."""
    documents, taken = mixing.mix(_table(spark, folder, "documents"))
    per_row = taken.groupBy("row_no").agg(F.sum("words").alias("taken"))
    return documents.join(per_row, "row_no", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "source"
    )


def place_in_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document among 24 shards, and its shard once a 25th is added."""
    text = F.coalesce("text", F.lit(""))
    return sharding.place(
        _table(spark, folder, "documents"), "doc_id", sharding.even_tree(24),
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.shard_of(F.col("doc_id"), sharding.even_tree(25)).cast("int").alias("grown_shard"),
    ).select("doc_id", "size", "text_crc32", "law", F.col("shard").cast("int"), F.col("slot").cast("long"), "grown_shard")


def link_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked at three or fewer differing bits."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, radius=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document's token ids into as few sequences of 1024 ids as best fit finds."""
    packed = packing.pack(_table(spark, folder, "documents"), end_id=2, length=1024)
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the three quarters of labelled documents that are not held out."""
    docs = _table(spark, folder, "documents")
    profiles = language_id.learn_profiles(docs.where(~language_id.held_out(F.col("doc_id"))), "text", "lang", "doc_id")
    found = docs.select("doc_id", language_id.held_out(F.col("doc_id")).alias("held_out"), language_id.language(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def find_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 or more words that stand in more than one document."""
    return repeats.repeated_passages(_table(spark, folder, "documents"), passage_words=50)


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = pii.personal_data(_table(spark, folder, "documents"))
    counts = [
        F.size(F.filter("base", _of_kind(n))).cast("long").alias(f"n_{kind}") for n, kind in enumerate(pii.KINDS)
    ]
    return found.select(
        "doc_id", *counts, F.sha2(pii.span_text(F.col("base")), 256).alias("base_sha256"), pii.span_text(F.col("spans")).alias("spans")
    )


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    found = templates.main_text(_table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def align_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizations of every document lie on each other, and how common their linked pairs are."""
    found = alignment.align(_table(spark, folder, "documents"), digest=True)
    return found.withColumnRenamed("groups", "groups_sha256")


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in a ten-word passage of a benchmark item."""
    found = winnowing.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
