"""Selections over history-shaped rows: clubs, recency, losses, links and scored rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchledger.functions.scores import int_from_text, outcome


def filter_home_team(rows: DataFrame, teams: Iterable[str]) -> DataFrame:
    """Rows whose trimmed ``idhometeam`` is one of ``teams`` (a null team never matches)."""
    return rows.where(F.trim(F.col("idhometeam")).isin([t.strip() for t in teams]))


def most_frequent_home_team(history: DataFrame) -> str | None:
    """The trimmed, non-blank home team id with the most stored rows (ties to the least id)."""
    row = (
        history.where(F.trim("idhometeam") != "")
        .groupBy(F.trim("idhometeam").alias("team"))
        .count()
        .agg(F.min(F.struct(-F.col("count"), F.col("team"))).alias("m"))
        .first()
    )
    return None if row is None or row["m"] is None else row["m"]["team"]


def filter_losses(rows: DataFrame) -> DataFrame:
    """Rows the home side lost (``result = 'L'``)."""
    return rows.where(F.col("result") == "L")


def video_links(history: DataFrame) -> DataFrame:
    """Each row's highlights link as stored, and whether it is a usable (non-blank) link."""
    v = F.col("strvideo")
    return history.select("idevent", "strvideo", (v.isNotNull() & (F.trim(v) != "")).alias("has_link"))


def with_int_scores(rows: DataFrame) -> DataFrame:
    """Add ``_hs`` (home score read as a trimmed integer) and ``_as`` (away score)."""
    return rows.withColumn("_hs", int_from_text("inthomescore")).withColumn(
        "_as", F.col("intawayscore").cast("int")
    )


def scored(rows: DataFrame) -> DataFrame:
    """Rows with both scores as integers, with ``_hs``, ``_as`` and ``_outcome`` added."""
    return (
        with_int_scores(rows)
        .where(F.col("_hs").isNotNull() & F.col("_as").isNotNull())
        .withColumn("_outcome", outcome("_hs", "_as"))
    )


def latest_n(rows: DataFrame, partition: list, n: int, order: list) -> DataFrame:
    """Keep the first ``n`` rows per partition by ``order``, adding ``rank`` (1-based).

    Spark plans this with a window group limit, so each task keeps at most ``n`` rows per
    group before the shuffle and a hot group is cut down before it reaches one task.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


LATEST_COLUMNS = ["idhometeam", "idevent", "dateevent", "inthomescore", "intawayscore", "result"]


def latest_n_per_team(history_one_per_key: DataFrame, n: int = 5) -> DataFrame:
    """Each home team's ``n`` most recent matches, newest first (null dates last)."""
    ranked = latest_n(
        history_one_per_key,
        [F.col("idhometeam")],
        n,
        [F.col("dateevent").desc_nulls_last(), F.col("idevent").desc()],
    )
    return ranked.select(
        "idhometeam", F.col("rank").cast("int").alias("rank"), "idevent", "dateevent",
        "inthomescore", "intawayscore", "result",
    )
