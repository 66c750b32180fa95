"""Jobs that write: the weekly incremental load and the maintenance jobs on the history.

The history is insert-only; the first write of a match wins. A load is idempotent: the
rows it appends are computed against the history as it stands, so re-running a run, or
re-running after a stop between two writes, adds no row and no alert twice. Rows that
are computed from a table and then written back to it are first cut from their lineage
with ``DataFrame.checkpoint()`` (stored under the session's checkpoint directory, on
shared storage), so they do not vanish or change when the table grows.

Only one writer may load into a history at a time: Parquet tables have no transactions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchledger.functions.scores import outcome_text_sql
from matchledger.operators.alerts import dedupe_outbox, render_alerts
from matchledger.operators.conform import conform_records
from matchledger.operators.keys import anti_join_new, dedupe_history, least_row_per_key
from matchledger.plans.feed_reports import (
    RejectedResponse,
    backfill_rows,
    conformed,
    latest_history,
    latest_run_id,
    run_responses,
)
from matchledger.plans.history_reports import relabel_history, resume_rows
from matchledger.schema import HISTORY_NAMES, KEY, OUTBOX_SCHEMA, history_schema
from matchledger.plans.versions import new_versions_by_response
from matchledger.sources.responses import parse_responses, raw_record_text, response_errors
from matchledger.sources.tables import (
    append_by_name,
    append_clustered_by_name,
    create_history,
    create_table_if_absent,
    read_history,
    replace_table,
    reset_stage,
    write_clustered,
    write_partitioned_by_season,
)
from matchledger.functions.text import DEFAULT_ALERT_LEAD, DEFAULT_ALERT_SUBJECT
from pyspark.sql import types as T

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("response_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("idevent", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("raw", T.StringType()),
    ]
)

ERRORS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("response_id", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("reason", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)


@dataclass(frozen=True)
class LoadTables:
    """Locations of the tables a load writes (all on shared storage)."""

    history: str
    stage: str
    outbox: str
    quarantine: str
    errors: str


def _materialize(df: DataFrame) -> DataFrame:
    """Cut ``df`` from its lineage with a reliable checkpoint (executor-loss safe)."""
    return df.checkpoint(eager=True)


def ensure_load_tables(spark: SparkSession, tables: LoadTables) -> None:
    """Create the history, outbox and side-output tables that are missing."""
    create_history(spark, tables.history)
    create_table_if_absent(spark, tables.outbox, OUTBOX_SCHEMA)
    create_table_if_absent(spark, tables.quarantine, QUARANTINE_SCHEMA)
    create_table_if_absent(spark, tables.errors, ERRORS_SCHEMA)


def _stage_unseen(spark: SparkSession, batch: DataFrame, tables: LoadTables) -> DataFrame:
    """Fill the staging table with one row per match of ``batch`` that the history lacks."""
    unseen = anti_join_new(batch, read_history(spark, tables.history))
    to_append = least_row_per_key(unseen, KEY, HISTORY_NAMES)
    reset_stage(spark, tables.stage, history_schema())
    append_by_name(to_append, tables.stage, history_schema())
    return read_history(spark, tables.stage)


def load_responses(
    spark: SparkSession,
    responses: DataFrame,
    tables: LoadTables,
    run_id: str,
    alerts: bool = True,
    teams: list[str] | None = None,
    subject: str = DEFAULT_ALERT_SUBJECT,
    lead: str = DEFAULT_ALERT_LEAD,
) -> DataFrame:
    """Load a set of landed responses into the history; return the rows appended.

    Steps, in order:

    1. create the history (and the outbox and side tables) if absent, keeping rows;
    2. reset the staging table and fill it with the rows to append: accepted records
       whose trimmed key is not stored, one row per key (the least by the other columns);
    3. write refused records, with reason and raw JSON, to the quarantine table;
    4. write responses that cannot deliver records to the errors table;
    5. append alerts for staged losses whose key has no outbox row yet (optionally only
       for home ``teams``), before the history append so a crash cannot lose them;
    6. append the staged rows to the history, clustered by match date.

    Side outputs skip rows already written under ``run_id``, so a rerun writes nothing twice.
    """
    ensure_load_tables(spark, tables)

    typed = conformed(responses).persist()  # without the bodies, which would repeat for every record
    try:
        staged = _stage_unseen(spark, typed.where(F.col("reason").isNull()).select(*HISTORY_NAMES), tables)

        refused = typed.where(F.col("reason").isNotNull()).select("response_id", "pos", KEY, "reason")
        done = spark.read.schema(QUARANTINE_SCHEMA).parquet(tables.quarantine).where(F.col("run_id") == run_id)
        refused = refused.join(done, ["response_id", "pos"], "left_anti").join(
            responses.select("response_id", "body"), "response_id"
        ).dropDuplicates(["response_id", "pos"]).select(
            F.lit(run_id).alias("run_id"), "response_id", "pos", KEY, "reason",
            raw_record_text("body", "pos").alias("raw"),
        )
        append_by_name(refused, tables.quarantine, QUARANTINE_SCHEMA)
    finally:
        typed.unpersist()

    failed = response_errors(responses).withColumn("run_id", F.lit(run_id))
    logged = spark.read.schema(ERRORS_SCHEMA).parquet(tables.errors)
    append_by_name(failed.join(logged, ["run_id", "response_id"], "left_anti"), tables.errors, ERRORS_SCHEMA)

    if alerts:
        losses = staged.where(F.col("result") == "L")
        if teams is not None:
            losses = losses.where(F.trim("idhometeam").isin([t.strip() for t in teams]))
        outbox = spark.read.schema(OUTBOX_SCHEMA).parquet(tables.outbox)
        alerted = outbox.select(F.trim(KEY).alias(KEY))
        fresh = render_alerts(losses.join(alerted, KEY, "left_anti"), subject, lead).select(
            F.lit(run_id).alias("run_id"), KEY, "subject", "body"
        )
        append_by_name(fresh, tables.outbox, OUTBOX_SCHEMA)

    append_clustered_by_name(staged, tables.history)
    # The stage is replaced by the next load, so hand back a copy of what was appended.
    return _materialize(staged)


def weekly_load(
    spark: SparkSession,
    requests: DataFrame,
    responses: DataFrame,
    tables: LoadTables,
    run_id: str | None = None,
    teams: list[str] | None = None,
    subject: str = DEFAULT_ALERT_SUBJECT,
    lead: str = DEFAULT_ALERT_LEAD,
) -> DataFrame:
    """One weekly load: the responses answering ``run_id``'s requests (default: latest run).

    See ``load_responses`` for the steps; returns the rows appended to the history.
    """
    run_id = run_id or latest_run_id(requests)
    resp = run_responses(requests, responses, run_id)
    return load_responses(spark, resp, tables, run_id, True, teams, subject, lead)


def original_rules_load(
    spark: SparkSession,
    requests: DataFrame,
    responses: DataFrame,
    tables: LoadTables,
    run_id: str | None = None,
    strict: bool = False,
    subject: str = DEFAULT_ALERT_SUBJECT,
    lead: str = DEFAULT_ALERT_LEAD,
) -> DataFrame:
    """One run by the original job's rules; returns the rows appended to the history.

    Scores compare as the texts received, so '10' against '2' is a loss. A match without scores
    is stored as a tie. Every loss in the run alerts, stored or new, once for each run. With
    ``strict``, a response that cannot deliver records raises ``RejectedResponse`` before
    anything is written. Stored rows never change, and a second load of a run adds nothing.
    """
    run_id = run_id or latest_run_id(requests)
    resp = run_responses(requests, responses, run_id)
    if strict:
        first = response_errors(resp).agg(F.min(F.struct("response_id", "reason", "message")).alias("e")).first()["e"]
        if first is not None:
            raise RejectedResponse(f"response {first['response_id']} ({first['reason']}): {first['message']}")
    create_history(spark, tables.history)
    create_table_if_absent(spark, tables.outbox, OUTBOX_SCHEMA)

    typed = conform_records(parse_responses(resp), outcome_of=outcome_text_sql)
    batch = typed.where("reason IS NULL OR reason = 'unscored'").select(*HISTORY_NAMES).persist()
    try:
        staged = _stage_unseen(spark, batch, tables)
        losses = least_row_per_key(batch.where(F.col("result") == "L"), KEY, HISTORY_NAMES)
        sent = spark.read.schema(OUTBOX_SCHEMA).parquet(tables.outbox).where(F.col("run_id") == run_id)
        fresh = losses.join(sent.select(F.trim(KEY).alias(KEY)), KEY, "left_anti")
        append_by_name(render_alerts(fresh, subject, lead).withColumn("run_id", F.lit(run_id)), tables.outbox, OUTBOX_SCHEMA)
    finally:
        batch.unpersist()
    append_clustered_by_name(staged, tables.history)
    return _materialize(staged)


def merge_latest_history(spark: SparkSession, responses: DataFrame, history_path: str) -> DataFrame:
    """Replace the history by one with every match in its latest version; read it back.

    The old table stays in use until the new one is complete, and is kept beside it (see
    ``replace_table``). Merging the same feed again changes nothing.
    """
    replace_table(latest_history(responses, read_history(spark, history_path)), history_path)
    return read_history(spark, history_path)


def compact_landing(spark: SparkSession, responses: DataFrame, target_path: str) -> DataFrame:
    """Write the responses that first show a version of a match to a new landing table.

    Returns what was decided for every response (see ``new_versions_by_response``).
    """
    decided = _materialize(new_versions_by_response(responses))
    responses.join(decided.where("kept").select("response_id"), "response_id", "left_semi").select(
        responses.columns).write.mode("errorifexists").parquet(target_path)
    return decided


def resume_interrupted_load(spark: SparkSession, stage_path: str, history_path: str) -> DataFrame:
    """Append the staged rows of a stopped load that have not reached the history.

    Returns the rows appended; running it again appends nothing.
    """
    history = read_history(spark, history_path)
    rows = _materialize(resume_rows(read_history(spark, stage_path), history))
    append_clustered_by_name(rows, history_path)
    return rows


def append_table(spark: SparkSession, source: DataFrame, history_path: str) -> DataFrame:
    """Append ``source`` to the history by column name (no de-duplication); read it back."""
    append_by_name(source, history_path)
    return read_history(spark, history_path)


def dedupe_history_in_place(spark: SparkSession, history_path: str) -> DataFrame:
    """Rewrite the history with one row per key, clustered by date; return the new rows."""
    rows = _materialize(dedupe_history(read_history(spark, history_path)))
    write_clustered(rows, history_path, mode="overwrite")
    return read_history(spark, history_path)


def relabel_history_to(spark: SparkSession, history: DataFrame, target_path: str) -> DataFrame:
    """Write the corrected history (one row per match, outcome recomputed) as a new table."""
    write_clustered(relabel_history(history), target_path, mode="errorifexists")
    return read_history(spark, target_path)


def date_clustered_copy(spark: SparkSession, history: DataFrame, target_path: str) -> DataFrame:
    """Write the history as a new table whose files hold disjoint, sorted date ranges."""
    write_clustered(history.select(*HISTORY_NAMES), target_path, mode="errorifexists")
    return read_history(spark, target_path)


def partition_by_season(spark: SparkSession, history: DataFrame, target_path: str) -> DataFrame:
    """Write the history partitioned by season, sorted by date within; read it back."""
    write_partitioned_by_season(history.select(*HISTORY_NAMES), target_path)
    return read_history(spark, target_path)


def backfill_from_landing(spark: SparkSession, responses: DataFrame, history_path: str) -> DataFrame:
    """Append every match seen in the feed but never stored; return the appended rows."""
    history = read_history(spark, history_path)
    rows = _materialize(backfill_rows(responses, history))
    append_clustered_by_name(rows, history_path)
    return rows


def append_new_alerts(spark: SparkSession, alerts: DataFrame, outbox_path: str) -> DataFrame:
    """Append alerts whose match has no outbox row yet; return the appended alerts."""
    create_table_if_absent(spark, outbox_path, OUTBOX_SCHEMA)
    outbox = spark.read.schema(OUTBOX_SCHEMA).parquet(outbox_path)
    fresh = _materialize(alerts.join(outbox.select(F.trim(KEY).alias(KEY)), KEY, "left_anti"))
    append_by_name(fresh, outbox_path, OUTBOX_SCHEMA)
    return fresh


def replace_outbox_with_first_alerts(spark: SparkSession, outbox_path: str) -> DataFrame:
    """Migrate the outbox to one alert per match (its earliest run's); return the new outbox."""
    rows = _materialize(dedupe_outbox(spark.read.schema(OUTBOX_SCHEMA).parquet(outbox_path)))
    rows.write.mode("overwrite").parquet(outbox_path)
    return spark.read.schema(OUTBOX_SCHEMA).parquet(outbox_path)


def history_as(spark: SparkSession, path: str) -> DataFrame:
    """The history table at ``path`` (creating it empty when absent)."""
    return create_history(spark, path)
