"""Small document tables made up for the tests, odd rows included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

#: Columns whose names clash with what operators use inside or add.
EXTRA = "id long, length long, n_words string, band long, _group long, c0 string, word string, matches string"


def words(seed: int, n: int, letters: str = "abcdefgh") -> str:
    """``n`` made-up words."""
    chance = random.Random(seed)
    return " ".join("".join(chance.choices(letters, k=chance.randint(2, 7))) for _ in range(n))


def odd_texts() -> list[str | None]:
    shared = words(1, 40)
    return [
        None, "", " ", "\n\t ", "...", "one", "One, TWO  three four\nfive", words(2, 12), words(3, 13), words(3, 13),
        shared, f"{words(4, 30)} {shared} {words(5, 30)}", shared.upper(), f"{shared} {shared}", words(6, 20_000),
        "x" * 50_000, "<|endoftext|> it's  a   test <|endoftext|>", "été 123 汉字 \U0001f600\r\n  don't",
        "a\u0085 b \x1c  c", " ".join(["same"] * 300), " ".join(["same"] * 300),
    ]


def documents(spark: SparkSession, texts: list[str | None], first: int = 0) -> DataFrame:
    """Documents with ids from ``first`` on and extra columns, dealt over three partitions."""
    rows = [(first + i, t, 7, 8, "n", 1, 2, "c", None, "m") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, " + EXTRA).repartition(3)


def odd_documents(spark: SparkSession) -> DataFrame:
    """Odd texts, rows without an id, and rows that repeat others."""
    docs = documents(spark, odd_texts())
    unnamed = docs.where("doc_id in (6, 10)").selectExpr("cast(null as long) as doc_id", *[f"`{c}`" for c in docs.columns[1:]])
    return docs.union(unnamed).union(docs.where("doc_id in (0, 11)"))


def empty_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "doc_id long, text string, " + EXTRA)
