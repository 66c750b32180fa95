"""Structured Streaming over landed feed responses.

Responses land as Parquet files in a folder; each stream reads them with the file
source (no watermark: a response counts whatever its date or arrival time) and keeps
its progress in a checkpoint on shared storage, so a restart resumes after the last
committed micro-batch.

* ``start_ingest``          - every micro-batch is loaded like a weekly load
* ``start_loss_alerts``     - alerts for lost matches, at most one per match ever
* ``start_settled_loss_alerts`` - alerts for losses that later polls left standing
* ``start_request_progress``- attempts and answers of every request, and counters of every run
* ``start_distinct_matches``- register of every match id with first/last sighting
  (update mode; ``read_register`` gives the current register)

Sinks that write tables use ``foreachBatch``, which is at-least-once; each batch
function is idempotent (anti-joins against what is already written), so a replayed
micro-batch adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from matchledger.functions.text import DEFAULT_ALERT_LEAD, DEFAULT_ALERT_SUBJECT, alert_body
from matchledger.operators.alerts import chosen_rows, render_alerts
from matchledger.operators.conform import accepted, accepted_values, conform_records
from matchledger.plans.loads import LoadTables, load_responses
from matchledger.schema import HISTORY_NAMES, KEY, OUTBOX_SCHEMA, RESPONSES_SCHEMA
from matchledger.sources.responses import parse_responses, record_maps, response_error_reason
from matchledger.sources.tables import append_by_name, create_table_if_absent


def landed_responses(
    spark: SparkSession, landing_dir: str, file_glob: str | None = None, max_files_per_trigger: int | None = None,
    schema: StructType = RESPONSES_SCHEMA,
) -> DataFrame:
    """A streaming DataFrame of the responses landed in ``landing_dir``, or of requests with their schema."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def _start(stream: DataFrame, checkpoint: str, batch_fn=None, output_mode: str = "append",
           available_now: bool = True, name: str | None = None) -> StreamingQuery:
    w = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        w = w.queryName(name)
    if batch_fn is not None:
        w = w.foreachBatch(batch_fn)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def start_ingest(
    spark: SparkSession, responses: DataFrame, tables: LoadTables, checkpoint: str,
    available_now: bool = True, alerts: bool = False,
) -> StreamingQuery:
    """Load every micro-batch of landed responses into the history with the load's rules.

    Refused records and failed responses go to the load's side tables; each micro-batch
    is labelled ``stream-<batch id>`` there, so a replayed batch writes nothing twice.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        load_responses(spark, batch, tables, f"stream-{batch_id}", alerts=alerts)

    return _start(responses, checkpoint, load, available_now=available_now, name=None)


def loss_alerts_for(batch: DataFrame, outbox: DataFrame, run_id: str, teams: list[str] | None,
                    subject: str = DEFAULT_ALERT_SUBJECT, lead: str = DEFAULT_ALERT_LEAD) -> DataFrame:
    """Alerts for the lost matches in a set of responses whose key has no outbox row."""
    rows = accepted(conform_records(parse_responses(batch))).where(F.col("result") == "L")
    if teams is not None:
        rows = rows.where(F.trim("idhometeam").isin([t.strip() for t in teams]))
    rows = rows.join(outbox.select(F.trim(KEY).alias(KEY)), KEY, "left_anti")
    return render_alerts(chosen_rows(rows), subject, lead).select(
        F.lit(run_id).alias("run_id"), KEY, "subject", "body"
    )


def start_loss_alerts(
    spark: SparkSession, responses: DataFrame, outbox_path: str, checkpoint: str,
    teams: list[str] | None = None, available_now: bool = True,
    subject: str = DEFAULT_ALERT_SUBJECT, lead: str = DEFAULT_ALERT_LEAD,
) -> StreamingQuery:
    """Append an alert per newly seen lost match as each micro-batch completes."""
    create_table_if_absent(spark, outbox_path, OUTBOX_SCHEMA)

    def send(batch: DataFrame, batch_id: int) -> None:
        outbox = spark.read.schema(OUTBOX_SCHEMA).parquet(outbox_path)
        fresh = loss_alerts_for(batch, outbox, f"stream-{batch_id}", teams, subject, lead)
        append_by_name(fresh.checkpoint(eager=True), outbox_path, OUTBOX_SCHEMA)

    return _start(responses, checkpoint, send, available_now=available_now)


def _write_batches(path: str):
    """Each micro-batch into its own ``batch_id=<n>`` folder, overwritten if it is replayed."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")

    return write


def request_progress(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Per request: its run and what its responses brought so far, over two streams.

    Requests and responses meet in one grouped state, whichever comes first and however late
    the other is. ``run_id`` stays null while only responses have landed. Each response counts
    its records on its decoded array without exploding it.
    """
    answers = responses.select(
        "request_id", "response_id", "fetched_at", "status", "body",
    ).withColumn("_records", F.when(F.col("status") == 200, record_maps("body"))).select(
        "request_id", F.lit(None).cast("string").alias("run_id"), "response_id", "fetched_at", "status",
        response_error_reason().isNotNull().alias("failed"),
        F.coalesce(F.size(accepted_values(F.col("_records"))), F.lit(0)).alias("n"),
    )
    planned = requests.select("request_id", "run_id", *[
        F.lit(None).cast(answers.schema[c].dataType).alias(c) for c in answers.columns[2:]])
    return planned.union(answers).groupBy("request_id").agg(
        F.max("run_id").alias("run_id"),
        F.count("response_id").alias("attempts"),
        F.max(F.when(F.col("response_id").isNotNull(), F.struct("fetched_at", "response_id", "status"))).alias("last"),
        F.min(F.when(F.col("status") == 200, F.col("fetched_at"))).alias("answered_at"),
        F.count_if("failed").cast("bigint").alias("failed"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("records"),
    )


def start_request_progress(
    spark: SparkSession, requests: DataFrame, responses: DataFrame, progress_path: str, checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Follow every request over both streams; read with ``read_request_answers`` or ``read_run_metrics``.

    A micro-batch writes the requests it touched, so its cost doesn't grow with their number.
    """
    return _start(request_progress(requests, responses), checkpoint, _write_batches(progress_path), "update", available_now)


def _current_progress(spark: SparkSession, progress_path: str) -> DataFrame:
    rows = spark.read.parquet(progress_path)
    state = F.struct(*[c for c in rows.columns if c not in ("request_id", "batch_id")])
    return rows.groupBy("request_id").agg(F.max_by(state, "batch_id").alias("s")).select("request_id", "s.*").where("run_id IS NOT NULL")


def read_request_answers(spark: SparkSession, progress_path: str) -> DataFrame:
    """Every planned request with its attempts, the last one's status and when it was answered."""
    return _current_progress(spark, progress_path).select(
        "request_id", "run_id", "attempts", F.col("last.status").alias("last_status"), "answered_at")


def read_run_metrics(spark: SparkSession, progress_path: str) -> DataFrame:
    """Counters of every run that has a response."""
    return _current_progress(spark, progress_path).where("attempts > 0").groupBy("run_id").agg(
        F.sum("attempts").alias("responses"), F.sum("failed").alias("failed"), F.sum("records").alias("records"),
        F.max("last.fetched_at").alias("last_fetched"))


_SETTLED = "settled__"
_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def settled_losses(seen: DataFrame, wait: str) -> DataFrame:
    """Losses that no other result contradicted within ``wait``: id, ``settled_at`` and the alert body.

    ``seen`` has a row for every observation, with a ``body`` for losses that may alert, and one
    without an id for the latest response of each micro-batch.
    """
    until = F.col("fetched_at") + F.expr(f"INTERVAL {wait}")
    clock = seen.agg(F.max("fetched_at").alias("clock"))  # one row
    losses = seen.where("body IS NOT NULL").withColumn("until", until).join(F.broadcast(clock), F.col("until") <= F.col("clock"))
    other = seen.where("result != 'L'").select(F.col(KEY).alias("_key"), F.col("fetched_at").alias("_at"))
    stood = losses.join(other, (F.col(KEY) == F.col("_key")) & F.col("_at").between(F.col("fetched_at"), F.col("until")), "left_anti")
    first = stood.groupBy(KEY).agg(F.min(F.struct("until", "response_id", "pos", "body")).alias("f"))
    return first.select(KEY, F.col("f.until").alias("settled_at"), F.col("f.body").alias("body"))


def start_settled_loss_alerts(
    spark: SparkSession, responses: DataFrame, outbox_path: str, seen_path: str, checkpoint: str,
    teams: list[str], wait: str = "8 days", available_now: bool = True,
    subject: str = DEFAULT_ALERT_SUBJECT, lead: str = DEFAULT_ALERT_LEAD,
) -> StreamingQuery:
    """Alert on a home loss of ``teams`` once it has stood for ``wait``; read with ``read_settled_alerts``.

    Time is that of the responses: a loss is settled when one was fetched ``wait`` later and no
    other result of the match was fetched in between. What the stream saw is kept at
    ``seen_path`` in a few narrow columns, so responses count in any order of arrival.
    """
    create_table_if_absent(spark, outbox_path, OUTBOX_SCHEMA)
    keep = _write_batches(seen_path)

    def settle(batch: DataFrame, batch_id: int) -> None:
        rows = accepted(conform_records(parse_responses(batch, ("fetched_at",)), ("fetched_at",)))
        lost = (F.col("result") == "L") & F.trim("idhometeam").isin([t.strip() for t in teams])
        observed = rows.select(KEY, "fetched_at", "response_id", "pos", "result",
                               F.when(lost, alert_body(HISTORY_NAMES, lead)).alias("body"))
        clock = batch.agg(F.max("fetched_at").alias("fetched_at")).select(
            *[F.col(f.name) if f.name == "fetched_at" else F.lit(None).cast(f.dataType).alias(f.name) for f in observed.schema])
        keep(observed.union(clock), batch_id)
        outbox = spark.read.schema(OUTBOX_SCHEMA).parquet(outbox_path).select(F.trim(KEY).alias(KEY))
        fresh = settled_losses(spark.read.parquet(seen_path), wait).join(outbox, KEY, "left_anti")
        run = F.concat(F.lit(_SETTLED), F.date_format("settled_at", _MICROS))
        append_by_name(fresh.select(run.alias("run_id"), KEY, F.lit(subject).alias("subject"), "body").checkpoint(),
                       outbox_path, OUTBOX_SCHEMA)

    return _start(responses, checkpoint, settle, available_now=available_now)


def read_settled_alerts(spark: SparkSession, outbox_path: str) -> DataFrame:
    """The outbox's alerts on settled losses; their ``run_id`` tells when they settled."""
    sent = spark.read.schema(OUTBOX_SCHEMA).parquet(outbox_path).where(F.col("run_id").startswith(_SETTLED))
    at = F.to_timestamp(F.substring("run_id", len(_SETTLED) + 1, 40), _MICROS)
    return sent.select(KEY, at.alias("settled_at"), "subject", "body")


def match_sightings(responses: DataFrame) -> DataFrame:
    """Register of match ids: first and last ``fetched_at`` and the responses carrying it."""
    per_response = responses.select(
        "fetched_at",
        F.explode(
            F.array_distinct(
                F.transform(accepted_values(F.when(F.col("status") == 200, record_maps("body"))), lambda v: F.trim(v[KEY]))
            )
        ).alias(KEY),
    )
    return per_response.groupBy(KEY).agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count("*").alias("polls"),
    )


def start_distinct_matches(
    spark: SparkSession, responses: DataFrame, register_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Maintain the register of every match id ever seen in the feed (read it with ``read_register``).

    The stream runs in update mode: a micro-batch writes only the ids it saw, with their
    running first/last sighting and poll count, into its own ``batch_id=<n>`` folder
    (overwritten when a batch is replayed). The sink's cost follows the batch, not the
    number of matches ever seen.
    """
    return _start(match_sightings(responses), checkpoint, _write_batches(register_path), "update", available_now)


REGISTER_SCHEMA = "idevent STRING, first_seen TIMESTAMP, last_seen TIMESTAMP, polls BIGINT"


def read_register(spark: SparkSession, register_path: str) -> DataFrame:
    """The current register: one row per match id from the batches written so far.

    Each batch holds running values, and all three only grow (or, for ``first_seen``,
    only shrink), so the current row is a plain grouped min/max over every batch.
    """
    from matchledger.sources.tables import table_exists

    if not table_exists(spark, register_path):
        return spark.createDataFrame([], REGISTER_SCHEMA)
    return spark.read.parquet(register_path).groupBy(KEY).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.max("polls").cast("bigint").alias("polls"),
    )
