"""From raw documents to packed training sequences, in five stages.

Every stage takes the documents that the one before kept and returns them in the same
columns, except the last, which returns places in sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchledger.llm import decontamination, language_id, near_dedup, packing, substring_dedup
from matchledger.llm.storage import stored
from matchledger.sources.tables import read_table


def in_a_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents with a letter in their text, whose ``lang`` is the predicted language where it was null.

    It stays null if there were no labelled documents to learn from. Null and empty texts go.
    """
    lettered = docs.where(F.col("text").rlike(r"\p{L}"))
    told = F.nullif(language_id.predicted(docs, language_id.fit(docs))["lang"], F.lit(language_id.UNDETERMINED))
    return lettered.withColumn("lang", F.coalesce("lang", told)).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near duplicates: the one of smallest id. Texts without words all stay."""
    dropped = near_dedup.duplicate_groups(docs, similarity=0.8, width=5).where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, less the runs of 13 words or more that an earlier one has.

    A document of which nothing is left stays with an empty text; null stays null.
    """
    cut = substring_dedup.without_repeats(docs, width=13)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents of which less than a twentieth stands in benchmark passages; null and empty texts stay."""
    dropped = decontamination.contamination(docs, read_table(spark, base, "benchmark")).where("contaminated").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The place of every document's tokens in sequences of 2048, each of one language; a null text is one end token."""
    return packing.pack_documents(docs, length=2048, end_id=0, apart="lang")


STAGES = [
    ("language", in_a_language),
    ("near duplicates", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("benchmark text", without_benchmark_text),
    ("packing", packed),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents below ``base``; each is written before the next reads it."""
    docs = read_table(spark, base, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, base))
    return docs
