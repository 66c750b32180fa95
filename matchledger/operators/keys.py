"""Key handling: one row per key, stored/new marking and the new-row anti-join.

Choosing one row per key uses ``min`` over a struct of the row's other columns, each
preceded by its null flag, so the least row (ascending, nulls last, text by code point)
wins. This is an ordinary grouped aggregate with a map-side partial step: a key repeated
millions of times is reduced in every task before the shuffle, never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchledger.schema import HISTORY_NAMES, KEY


def least_row_per_key(df: DataFrame, key: str = KEY, order: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the least by ``order`` (default: the other columns in order)."""
    order = [c for c in (order or df.columns) if c != key]
    ordering = F.struct(
        *[x for i, c in enumerate(order) for x in (F.col(c).isNull().alias(f"_n{i}"), F.col(c).alias(c))]
    )
    least = df.groupBy(key).agg(F.min(ordering).alias("_least"))
    return least.select(key, *[F.col("_least")[c].alias(c) for c in order]).select(*df.columns)


#: As many repeated ids as this are sent to every task, rather than all rows to the tasks of their ids.
FEW_IDS = 500_000


def dedupe_history(history: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The history with the event key enforced: one row per stored idevent, only ``columns`` of it.

    Few ids are stored more than once, and only their rows need comparing in all 46 columns.
    All others pass with the columns asked for. The repeated ids are counted first: a planner
    that only knows the size of the history would shuffle all of its rows to find these few.
    """
    columns = columns or HISTORY_NAMES
    repeated = history.groupBy(F.col(KEY).alias("_key")).agg(F.count("*").alias("_n")).where("_n > 1").select("_key")
    if repeated.count() <= FEW_IDS:
        repeated = F.broadcast(repeated)
    same = F.col(KEY).eqNullSafe(F.col("_key"))
    single = history.select(*columns).join(repeated, same, "left_anti")
    several = history.select(*HISTORY_NAMES).join(repeated, same, "left_semi")
    return single.union(least_row_per_key(several, KEY, HISTORY_NAMES).select(*columns))


def stored_keys(history: DataFrame, trim: bool = True) -> DataFrame:
    """The distinct stored event ids as a one-column ``_key`` DataFrame (trimmed by default).

    De-duplicating first (a partial aggregate in every task) keeps a key stored many times
    from skewing the join that follows; the join then reuses the aggregate's partitioning.
    """
    k = F.trim(F.col(KEY)) if trim else F.col(KEY)
    return history.select(k.alias("_key")).distinct()


def key_scan(history: DataFrame) -> DataFrame:
    """Every stored event id as stored: no filter and no de-duplication."""
    return history.select(KEY)


def mark_stored(batch: DataFrame, history: DataFrame, key: str = KEY) -> DataFrame:
    """Add ``merge``: 'both' when the trimmed key is stored, else 'left_only'.

    Planned as an existence join, so a key stored twice never multiplies a batch row.
    """
    spark = batch.sparkSession
    keys = stored_keys(history)
    marked = spark.sql(
        f"SELECT b.*, EXISTS (SELECT 1 FROM {{keys}} h WHERE h._key = trim(b.`{key}`)) AS _hit "
        "FROM {batch} b",
        batch=batch,
        keys=keys,
    )
    return marked.withColumn(
        "merge", F.when(F.col("_hit"), "both").otherwise("left_only")
    ).drop("_hit")


def keep_unmatched(marked: DataFrame) -> DataFrame:
    """Rows marked 'left_only', without the marker."""
    return marked.where(F.col("merge") == "left_only").drop("merge")


def anti_join_new(batch: DataFrame, history: DataFrame, key: str = KEY) -> DataFrame:
    """Batch rows whose trimmed key matches no stored key; repeats within the batch survive."""
    keys = stored_keys(history)
    return batch.join(keys, F.trim(batch[key]) == keys["_key"], "left_anti")
