"""The training-data operators applied to the landed tables, one function per query.

Each takes a ``SparkSession`` and the folder holding ``<table>.parquet`` inputs and
returns one row per document, page or vector of the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchledger.llm import decontamination, embedding_dedup, language_id, level_packing, license_scan, near_dedup, packing, substring_dedup, token_counts, token_files
from matchledger.llm.storage import new_path
from matchledger.sources.tables import read_table


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = language_id.fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.predicted(docs, model).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, base, "documents"), length=2048, end_id=0)


def online_packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Every document's place in training windows of 1024 tokens, packed as they are read."""
    return level_packing.pack_online(read_table(spark, base, "documents"), length=1024, end_id=0)


def document_contamination(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document stands in passages of benchmark items."""
    return decontamination.contamination(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def document_licences(spark: SparkSession, base: str) -> DataFrame:
    """Licence and rights statements of every document."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return license_scan.with_licences(docs).select("doc_id", "licences.*")


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds 512 tokens."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return token_counts.with_token_counts(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"),
    )


def document_token_files(spark: SparkSession, base: str) -> DataFrame:
    """Write every document's token ids to compressed files and report what they hold."""
    path = new_path(spark, "tokens")
    token_files.write_tokens(read_table(spark, base, "documents"), path, end_id=2)
    return token_files.read_tokens(spark, path, digest=True)


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the runs of 13 words or more that an earlier one has."""
    docs = substring_dedup.without_repeats(read_table(spark, base, "documents").select("doc_id", "text"), width=13)
    spaced = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda n, r: n + r["length"])
    return docs.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2(F.trim(spaced), 256).alias("kept_sha256"))


def document_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Every document's group of near duplicates: five-word shingles alike in 0.8 or more."""
    return near_dedup.duplicate_groups(read_table(spark, base, "documents"), similarity=0.8, width=5)


def linked_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Links and component of every vector: same label and a cosine of 0.98 or more."""
    return embedding_dedup.linked_vectors(read_table(spark, base, "embeddings"), cosine=0.98)
