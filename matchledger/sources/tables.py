"""Reading the landed tables and maintaining the writable Parquet tables.

Writable tables live at paths on shared storage (the history, its staging twin, the
alert outbox and the side outputs of a load). Every write goes through Spark's own
committer, so a lost executor only re-runs its task and a failed job leaves the table
as it was.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchledger.schema import HISTORY_NAMES, history_schema


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A landed table stored as ``<base>/<name>.parquet`` (a file or a folder of files)."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """A history-shaped table, columns in table order."""
    return spark.read.schema(history_schema()).parquet(path).select(*HISTORY_NAMES)


def create_table_if_absent(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    """Create an empty table with ``schema`` unless one exists; True when it was created."""
    if table_exists(spark, path):
        return False
    spark.createDataFrame([], schema).coalesce(1).write.mode("errorifexists").parquet(path)
    return True


def create_history(spark: SparkSession, path: str) -> DataFrame:
    """Create the keyed 46-column history at ``path`` if it is missing, then read it.

    An existing table and its rows stay untouched. A new table is written with the event
    key declared NOT NULL in its file schema.
    """
    create_table_if_absent(spark, path, history_schema(key_nullable=False))
    return read_history(spark, path)


def reset_stage(spark: SparkSession, stage_path: str, like: T.StructType | None = None) -> DataFrame:
    """Replace the staging table by an empty twin of the history (same columns and types)."""
    schema = like or history_schema()
    spark.createDataFrame([], schema).coalesce(1).write.mode("overwrite").parquet(stage_path)
    return spark.read.schema(schema).parquet(stage_path)


def align_by_name(df: DataFrame, target: T.StructType) -> DataFrame:
    """Select ``df``'s columns in the target's order, matching names, never positions.

    Raises ``ValueError`` when a target column is missing or ``df`` has columns the target
    lacks, and casts each column to the target type.
    """
    have = {c.lower(): c for c in df.columns}
    want = [f.name.lower() for f in target.fields]
    missing = [n for n in want if n not in have]
    extra = [c for c in df.columns if c.lower() not in set(want)]
    if missing or extra:
        raise ValueError(f"append by name: missing columns {missing}, unknown columns {extra}")
    return df.select(
        *[F.col(have[f.name.lower()]).cast(f.dataType).alias(f.name) for f in target.fields]
    )


def append_by_name(df: DataFrame, path: str, target: T.StructType | None = None) -> None:
    """Append ``df`` to the table at ``path`` by column name (union-all, no de-duplication)."""
    spark = df.sparkSession
    schema = target or spark.read.parquet(path).schema
    align_by_name(df, schema).write.mode("append").parquet(path)


def clustered(df: DataFrame, by: str = "dateevent") -> DataFrame:
    """Range-partition on ``by`` and sort each partition, so files hold disjoint sorted ranges.

    The partition count follows ``spark.sql.shuffle.partitions`` and adaptive execution
    coalesces small ranges; nulls sort first.
    """
    return df.repartitionByRange(F.col(by).asc_nulls_first()).sortWithinPartitions(
        F.col(by).asc_nulls_first()
    )


def write_clustered(df: DataFrame, path: str, mode: str = "append", by: str = "dateevent") -> None:
    """Write ``df`` clustered by ``by`` (see ``clustered``)."""
    clustered(df, by).write.mode(mode).parquet(path)


def append_clustered_by_name(df: DataFrame, path: str, by: str = "dateevent") -> None:
    """Append by column name, clustered by ``by``."""
    schema = df.sparkSession.read.parquet(path).schema
    write_clustered(align_by_name(df, schema), path, "append", by)


def write_partitioned_by_season(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one directory per season (``season=...``), rows in each file sorted by date.

    The files keep ``strseason`` itself: as a directory name, an empty season would come back
    as null. Range partitioning on (season, date, event id) spreads a large season, and even a
    single date holding many matches, over many tasks instead of sending it to one task.
    """
    order = [F.col("strseason").asc_nulls_first(), F.col("dateevent").asc_nulls_first()]
    (
        df.repartitionByRange(*order, F.col("idevent").asc_nulls_first())
        .sortWithinPartitions(*order)
        .withColumn("season", F.col("strseason"))
        .write.mode(mode)
        .partitionBy("season")
        .parquet(path)
    )


def replace_table(rows: DataFrame, path: str, by: str = "dateevent") -> str:
    """Put ``rows``, clustered by ``by``, in place of the table at ``path``; returns where the old one went.

    The new table is written in full beside the old one before two renames exchange them, so
    ``rows`` may be computed from the old table, and a failed write leaves it as it was. The old
    table is kept under its new name for the caller to drop.
    """
    path, mark = path.rstrip("/"), uuid4().hex
    ready, before = f"{path}-next-{mark}", f"{path}-before-{mark}"
    write_clustered(rows, ready, "errorifexists", by)
    hadoop = rows.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = hadoop(path).getFileSystem(rows.sparkSession.sparkContext._jsc.hadoopConfiguration())
    if not files.rename(hadoop(path), hadoop(before)):
        raise OSError(f"cannot rename {path}")
    if not files.rename(hadoop(ready), hadoop(path)):
        files.rename(hadoop(before), hadoop(path))
        raise OSError(f"cannot rename {ready}")
    return before


EVENT_KEY = "event_key"


def write_bucketed_by_event(df: DataFrame, table: str, path: str, buckets: int = 32) -> None:
    """Create the catalog table ``table`` at ``path``, its rows bucketed and sorted by event id.

    Buckets follow the trimmed id, stored as a column of its own, because loads compare trimmed
    ids. Each bucket is one file, so a load joins them as they lie.
    """
    keyed = df.withColumn(EVENT_KEY, F.trim("idevent"))
    keyed.repartition(buckets, EVENT_KEY).write.bucketBy(buckets, EVENT_KEY).sortBy(EVENT_KEY).option("path", path).saveAsTable(table)


def unseen_in_bucketed(batch: DataFrame, table: str) -> DataFrame:
    """Rows of ``batch`` whose event id the bucketed table lacks; only the batch is shuffled."""
    stored = batch.sparkSession.table(table).select(EVENT_KEY)
    return batch.join(stored, F.trim(batch["idevent"]) == stored[EVENT_KEY], "left_anti")


#: Ranges into which each side of the combined layout is cut; 2 ** 8.
_RANGES = 256


def _text_rank(c: Column) -> Column:
    """A number that orders text by its first seven bytes."""
    return F.conv(F.rpad(F.hex(F.substring(F.trim(c).cast("binary"), 1, 7)), 14, "0"), 16, 10).cast("long")


def write_by_team_and_date(df: DataFrame, path: str, files: int = 16) -> None:
    """Write ``df`` so that each file holds few home teams and few dates.

    Team and date are each cut into ranges of equally many rows. The bits of the two range
    numbers are interleaved to a single sort key (a Z-order curve), whose ranges become the
    files. Their minima and maxima let a reader of one team or one month skip most files.
    """
    sides = {"team": _text_rank(F.col("idhometeam")), "day": F.unix_date("dateevent").cast("long")}
    shares = F.lit([i / _RANGES for i in range(1, _RANGES)]).cast("array<double>")
    cuts = df.agg(*[F.percentile_approx(c, shares, 10_000).alias(n) for n, c in sides.items()]).first()

    def rank(name: str) -> Column:
        """How many cuts are below the row's value, by bisection; 0 for a null team or date."""
        if not cuts[name]:
            return F.lit(0)
        steps = F.lit([_RANGES >> i for i in range(1, _RANGES.bit_length())])
        ends = F.lit(cuts[name]).cast("array<long>")
        return F.aggregate(steps, F.lit(0), lambda at, step: at + F.when(ends[at + step - 1] < sides[name], step).otherwise(0))

    def interleaved(ranks: Column) -> Column:
        bits = [F.shiftleft(F.getbit(ranks[n], F.lit(i)).cast("int"), 2 * i + (n == "team"))
                for n in sides for i in range(_RANGES.bit_length() - 1)]
        return sum(bits[1:], bits[0])

    # The one-element array names the ranks, so that they are computed once.
    curve = F.transform(F.array(F.struct(*[rank(n).alias(n) for n in sides])), interleaved)[0]
    df.withColumn("_curve", curve).repartitionByRange(files, "_curve", "idhometeam", "dateevent", "idevent").sortWithinPartitions(
        "_curve", "idhometeam", "dateevent").drop("_curve").write.mode("errorifexists").parquet(path)
