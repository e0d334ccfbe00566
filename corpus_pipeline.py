"""Prepare a training corpus: from raw documents to packed token sequences.

Every stage takes the documents that the one before it left, as a table with
the columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``, and
returns documents in the same form; the last returns packed sequences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.llm import language_id, mixing, packing, pii, simhash
from saldo.llm.common import SPACE_RUN, stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _row_key() -> Column:
    """Tells rows apart that share a ``doc_id`` but differ; rows equal in all of these are copies of one row."""
    return F.struct("doc_id", F.xxhash64("text").alias("text"), F.xxhash64("source").alias("source"))


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the language found in the text; documents without any letter go.

    Where no language is found, as when no document names one to learn from, ``lang`` stays as it is.
    """
    profiles = language_id.learn_profiles(docs, "text", "lang", "doc_id")
    lettered = docs.where(F.col("text").rlike(r"\p{L}"))
    if not profiles:
        return lettered.select(*COLUMNS)
    found = lettered.withColumn("found", language_id.language(F.col("text"), profiles)["lang_pred"])
    named = F.when(F.col("found") != language_id.UNKNOWN, F.col("found")).otherwise(F.col("lang"))
    return found.withColumn("lang", named).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints of three-word shingles are linked at three bits or fewer."""
    keyed = docs.select(*COLUMNS, _row_key().alias("row_key"))
    found = simhash.near_duplicates(keyed, "row_key", "text", shingle_words=3, radius=3)
    first = found.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("row_key")).distinct()
    return keyed.dropDuplicates(["row_key"]).join(first, "row_key", "left_semi").select(*COLUMNS)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets; all documents stay."""
    found = pii.personal_data(docs, "text", keep=COLUMNS)
    masked = found.withColumn("text", pii.redact(F.col("text"), F.col("spans")))
    return masked.withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take sources by target weight: a document comes once for each round that takes it, cut where its source's share ends."""
    keyed = docs.select(*COLUMNS, _row_key().alias("row_key"))
    documents, taken = mixing.mix(keyed, "row_key")
    rounds = taken.groupBy("row_no", "round").agg(F.min("skip").alias("skip"), F.sum("words").alias("words"))
    takes = documents.join(rounds, "row_no").select(F.col("doc_id").alias("row_key"), "size", "skip", "words")
    part = F.array_join(F.slice(F.array_remove(F.split("text", SPACE_RUN), ""), (F.col("skip") + 1).cast("int"), F.col("words").cast("int")), " ")
    mixed = keyed.dropDuplicates(["row_key"]).join(takes, "row_key")
    mixed = mixed.withColumn("text", F.when(F.col("words") == F.col("size"), F.col("text")).otherwise(part))
    return mixed.withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 1024 ids."""
    return packing.pack(docs, end_id=2, length=1024)


STAGES = [
    ("language ID", identify_language),
    ("SimHash near-dedup", drop_near_duplicates),
    ("PII", mask_personal_data),
    ("source mixing", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``; each stage's result is stored and read back by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "stage-" + name.replace(" ", "-").lower())
    return docs
