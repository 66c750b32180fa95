"""Loss alerts: rendering, de-duplication against the outbox, and the two alert scopes.

``scope='new'`` sends at most one alert per match ever (keyed by ``idevent``);
``scope='batch'`` reproduces the original job, one alert per lost match seen in a run
(keyed by ``run_id, idevent``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchledger.functions.text import DEFAULT_ALERT_LEAD, DEFAULT_ALERT_SUBJECT, alert_body
from matchledger.operators.keys import least_row_per_key
from matchledger.schema import HISTORY_NAMES


def render_alerts(
    rows: DataFrame, subject: str = DEFAULT_ALERT_SUBJECT, lead: str = DEFAULT_ALERT_LEAD
) -> DataFrame:
    """``idevent, subject, body`` for history-shaped rows."""
    return rows.select(
        "idevent", F.lit(subject).alias("subject"), alert_body(HISTORY_NAMES, lead).alias("body")
    )


def chosen_rows(batch: DataFrame) -> DataFrame:
    """One typed row per idevent of a batch: the least by the other columns, as the load keeps."""
    return least_row_per_key(batch.select(*HISTORY_NAMES), "idevent", HISTORY_NAMES)


def lost_keys(batch: DataFrame, teams: list[str] | None = None) -> DataFrame:
    """Distinct idevents having a batch row with result 'L' (optionally for home ``teams``)."""
    losses = batch.where(F.col("result") == "L")
    if teams is not None:
        losses = losses.where(F.trim(F.col("idhometeam")).isin([t.strip() for t in teams]))
    return losses.select("idevent").distinct()


def batch_scope_alerts(
    batch: DataFrame, run_id: str, subject: str = DEFAULT_ALERT_SUBJECT, lead: str = DEFAULT_ALERT_LEAD
) -> DataFrame:
    """One alert per lost match of the batch, whatever was alerted or stored before."""
    chosen = chosen_rows(batch).join(lost_keys(batch), "idevent", "left_semi")
    return render_alerts(chosen, subject, lead).select(
        F.lit(run_id).alias("run_id"), "idevent", "subject", "body"
    )


def new_alerts(
    batch: DataFrame,
    outbox: DataFrame,
    run_id: str,
    teams: list[str] | None = None,
    subject: str = DEFAULT_ALERT_SUBJECT,
    lead: str = DEFAULT_ALERT_LEAD,
) -> DataFrame:
    """One alert per lost match of the batch that has no outbox row yet."""
    alerted = outbox.select(F.trim("idevent").alias("idevent"))
    keys = lost_keys(batch, teams).join(alerted, "idevent", "left_anti")
    chosen = chosen_rows(batch).join(keys, "idevent", "left_semi")
    return render_alerts(chosen, subject, lead).select(
        F.lit(run_id).alias("run_id"), "idevent", "subject", "body"
    )


def dedupe_outbox(outbox: DataFrame) -> DataFrame:
    """One alert per match: its earliest run's row (run ids sort in time order)."""
    return least_row_per_key(
        outbox.select("run_id", "idevent", "subject", "body"), "idevent", ["run_id", "subject", "body"]
    ).select("run_id", "idevent", "subject", "body")


def repeated_alerts(outbox: DataFrame) -> DataFrame:
    """Matches alerted in two or more distinct runs, with the first and last run."""
    per_run = outbox.select("idevent", "run_id").distinct()
    return (
        per_run.groupBy("idevent")
        .agg(F.count("*").alias("runs"), F.min("run_id").alias("first_run"), F.max("run_id").alias("last_run"))
        .where(F.col("runs") >= 2)
    )


def any_losses(batch: DataFrame, run_id: str) -> DataFrame:
    """One row: how many batch rows are losses (repeats counted) and whether there are any."""
    return batch.agg(F.count_if(F.col("result") == "L").alias("losses")).select(
        F.lit(run_id).alias("run_id"),
        F.col("losses").cast("bigint").alias("losses"),
        (F.col("losses") > 0).alias("has_loss"),
    )
