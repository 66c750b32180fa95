"""Reports over the landed requests and responses: runs, batches, observations and drift.

A run's batch is the typed, accepted records of the responses answering that run's
requests. An observation is an accepted record with its response's ``fetched_at``;
observations of one match order by ``(fetched_at, response_id, pos)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchledger.functions.scores import date_from_text, int_from_text, is_blank, outcome
from matchledger.functions.text import DEFAULT_ERROR_TEMPLATE, DEFAULT_URL_PREFIX, build_url, render_error
from matchledger.operators.conform import CHECKED_FIELDS, accepted, accepted_record, conform_records, record_key, rejected
from matchledger.operators.keys import dedupe_history, least_row_per_key, stored_keys
from matchledger.sources.responses import (
    exploded_records,
    is_number,
    json_type,
    parse_responses,
    raw_record_text,
    record_members,
    response_errors,
    with_envelope,
)
from matchledger.schema import FEED_FIELDS, HISTORY_NAMES, KEY


def latest_run_id(requests: DataFrame) -> str | None:
    """The most recent run id (run ids sort in time order)."""
    return requests.agg(F.max("run_id")).first()[0]


def run_responses(requests: DataFrame, responses: DataFrame, run_id: str) -> DataFrame:
    """Responses answering a request of ``run_id``.

    The run filter reaches the requests scan; the semi-join side is one run's request
    ids, which adaptive execution broadcasts when it is small.
    """
    ids = requests.where(F.col("run_id") == run_id).select("request_id")
    return responses.join(ids, "request_id", "left_semi")


def conformed(responses: DataFrame, keep: tuple[str, ...] = (), columns: list[str] | None = None) -> DataFrame:
    """Every record typed, with its ``reason`` (null when accepted); only the history ``columns`` asked for."""
    fields = None if columns is None else [f for f in FEED_FIELDS if f in columns or f in CHECKED_FIELDS]
    return conform_records(parse_responses(responses, keep, fields), keep, columns)


def run_batch(requests: DataFrame, responses: DataFrame, run_id: str) -> DataFrame:
    """The accepted, typed records of one run, repeats kept: ``response_id, pos`` + 46 columns."""
    return accepted(conformed(run_responses(requests, responses, run_id)))


def observations(responses: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Accepted records of all responses with the response's ``fetched_at``."""
    return accepted(conformed(responses, ("fetched_at",), columns))


def _ordering(*cols: str):
    return F.struct(F.col("fetched_at"), F.col("response_id"), F.col("pos"), *[F.col(c) for c in cols])


# ---------------------------------------------------------------- requests and responses


def build_urls(requests: DataFrame, prefix: str = DEFAULT_URL_PREFIX) -> DataFrame:
    """The feed address of every planned request."""
    return requests.select("request_id", "team_id", build_url("team_id", prefix).alias("url"))


def render_errors(responses: DataFrame, template: str = DEFAULT_ERROR_TEMPLATE) -> DataFrame:
    """Failure text of every response with a status other than 200."""
    return responses.where(F.col("status").isNotNull() & (F.col("status") != 200)).select(
        "response_id", "status", render_error("status", "body", template).alias("message")
    )


class RejectedResponse(RuntimeError):
    """Raised by the strict response gate; the message is the rendered failure text."""


def response_gate(responses: DataFrame, strict: bool = False,
                  template: str = DEFAULT_ERROR_TEMPLATE) -> DataFrame:
    """Mark each response accepted exactly when its status is 200.

    In strict mode any rejected response fails the run with the failure text of the
    rejected response with the least id (found with one aggregate, not a collect).
    """
    gated = responses.select(
        "response_id", "request_id", "status", F.col("status").eqNullSafe(200).alias("accepted")
    )
    if strict:
        first = (
            responses.where(~F.col("status").eqNullSafe(200))
            .agg(F.min_by(render_error("status", "body", template), F.col("response_id")).alias("m"),
                 F.count("*").alias("n"))
            .first()
        )
        if first["n"]:
            raise RejectedResponse(first["m"])
    return gated


def with_result(responses: DataFrame) -> DataFrame:
    """Every parsed record's scores as received and the home side's outcome."""
    recs = parse_responses(responses, fields=["inthomescore", "intawayscore"])
    return recs.select(
        "response_id", "pos", "inthomescore", "intawayscore",
        outcome(int_from_text("inthomescore"), int_from_text("intawayscore")).alias("result"),
    )


def reject_quarantine(responses: DataFrame) -> DataFrame:
    """Refused records with their reason, the id as sent and the record's JSON text."""
    recs = parse_responses(responses, ("body",), list(CHECKED_FIELDS)).withColumn("_idevent_raw", F.col(KEY))
    typed = conform_records(recs, ("body", "_idevent_raw"), [KEY])
    return rejected(typed).select(
        "response_id", "pos", F.col("_idevent_raw").alias("idevent"), "reason",
        raw_record_text("body", "pos").alias("raw"),
    )


def run_summary(requests: DataFrame, responses: DataFrame, history: DataFrame) -> DataFrame:
    """Per run: requests, responses, failed responses, records, distinct matches, unstored.

    Bodies are decoded once: each response explodes (outer, so record-less responses keep
    one row) into rows carrying its failure flag and each record's acceptance and key;
    one aggregate per (run, key) then one per run produce every count.
    """
    req = requests.select("request_id", "run_id")
    per_req = req.groupBy("run_id").agg(F.count("*").alias("requests"))
    env = with_envelope(responses.select("request_id", "status", "body").join(req, "request_id"))
    rows = env.select(
        "run_id", F.col("error_reason").isNotNull().alias("_failed"),
        F.posexplode_outer("_records").alias("pos", "_rec"),
    )
    first_of_response = F.col("pos").isNull() | (F.col("pos") == 0)
    ok = F.col("_rec").isNotNull() & accepted_record(F.col("_rec"))
    per_key = rows.select(
        "run_id", first_of_response.alias("_first"), (first_of_response & F.col("_failed")).alias("_fail"),
        ok.alias("_ok"), F.when(ok, record_key(F.col("_rec"))).alias(KEY),
    ).groupBy("run_id", KEY).agg(
        F.count_if("_first").alias("_responses"), F.count_if("_fail").alias("_failed"),
        F.count_if("_ok").alias("_records"),
    )
    stored = stored_keys(history)
    marked = per_key.join(stored, per_key[KEY] == stored["_key"], "left")
    per_run = marked.groupBy("run_id").agg(
        F.sum("_responses").alias("responses"), F.sum("_failed").alias("failed"),
        F.sum("_records").alias("records"), F.count(KEY).alias("matches"),
        F.count_if(F.col(KEY).isNotNull() & F.col("_key").isNull()).alias("unstored"),
    )
    out = per_req.join(per_run, "run_id", "left")
    return out.select(
        "run_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("requests", "responses", "failed", "records", "matches", "unstored")],
    )


def retry_stats(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Per run: retried requests, requests never answered with 200, failures by status class."""
    s = F.col("status")
    per_request = responses.groupBy("request_id").agg(
        F.count("*").alias("_attempts"),
        F.count_if(s == 200).alias("_ok"),
        F.count_if(s == 429).alias("_429"),
        F.count_if((s >= 500) & (s <= 599)).alias("_5xx"),
        F.count_if((s >= 400) & (s <= 499) & (s != 429)).alias("_4xx"),
        F.count_if(s.isNull()).alias("_transport"),
    )
    joined = requests.select("request_id", "run_id").join(per_request, "request_id", "left")

    def z(c):
        return F.coalesce(F.col(c), F.lit(0))

    return joined.groupBy("run_id").agg(
        F.count_if(z("_attempts") >= 2).cast("bigint").alias("retried"),
        F.count_if(z("_ok") == 0).cast("bigint").alias("never_ok"),
        F.sum(z("_429")).cast("bigint").alias("s429"),
        F.sum(z("_5xx")).cast("bigint").alias("s5xx"),
        F.sum(z("_4xx")).cast("bigint").alias("s4xx_other"),
        F.sum(z("_transport")).cast("bigint").alias("transport"),
    )


def utc_date(ts):
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def scheduled_time(run_id):
    """The scheduled instant inside a run id such as 'scheduled__2025-01-05T22:00:00+00:00'."""
    text = F.regexp_extract(run_id, r"__(.+)$", 1)
    return F.to_timestamp(text, "yyyy-MM-dd'T'HH:mm:ssXXX")


def late_landings(requests: DataFrame, responses: DataFrame, hours: float = 24.0) -> DataFrame:
    """Responses landing more than ``hours`` after their run's scheduled time."""
    joined = responses.select("response_id", "request_id", "fetched_at").join(
        requests.select("request_id", "run_id"), "request_id"
    )
    delay = (F.unix_micros(F.col("fetched_at")) - F.unix_micros(scheduled_time(F.col("run_id")))) / 3.6e9
    return joined.select("response_id", "run_id", "fetched_at", delay.alias("delay_hours")).where(
        F.col("delay_hours") > hours
    )


def schema_variants_by_run(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Per run: records, records spelled all in lower case, numeric scores, unknown fields.

    Bodies are decoded into variant values, which tell a score sent as a JSON number from text.
    """
    runs = responses.join(requests.select("request_id", "run_id"), "request_id")
    rec = exploded_records(runs, ("run_id",), values="VARIANT")
    keys = F.map_keys("_rec")
    known = F.array(*[F.lit(f) for f in FEED_FIELDS])
    number = F.exists(F.map_entries("_rec"), lambda e: F.lower(e["key"]).isin("inthomescore", "intawayscore")
                      & is_number(json_type(e["value"])))
    return rec.groupBy("run_id").agg(
        F.count("*").alias("records"),
        F.count_if(F.forall(keys, lambda k: k == F.lower(k))).cast("bigint").alias("lower_names"),
        F.count_if(number).cast("bigint").alias("numeric_scores"),
        F.count_if(F.exists(keys, lambda k: ~F.array_contains(known, F.lower(k)))).cast("bigint").alias("with_unknown"),
    )


def unknown_fields_report(responses: DataFrame) -> DataFrame:
    """Fields outside the history's columns: records and responses carrying them, first/last seen."""
    recs = parse_responses(responses, ("fetched_at",))
    per = recs.select("response_id", "fetched_at", F.explode("extra_fields").alias("field"))
    return per.groupBy("field").agg(
        F.count("*").alias("records"),
        F.count_distinct("response_id").alias("responses"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )


def score_corrections(responses: DataFrame) -> DataFrame:
    """Matches whose (home, away) score changed between polls: first and last seen score.

    One decode: observations aggregate per (match, score pair) keeping the pair's first
    and last sighting, then per match.
    """
    obs = observations(responses, [KEY, "inthomescore", "intawayscore"]).select(
        KEY, "fetched_at", "response_id", "pos",
        int_from_text("inthomescore").alias("_h"), F.col("intawayscore").alias("_a"),
    )
    per_pair = obs.groupBy(KEY, "_h", "_a").agg(
        F.min(_ordering("_h", "_a")).alias("_f"), F.max(_ordering("_h", "_a")).alias("_l")
    )
    ends = per_pair.groupBy(KEY).agg(
        F.count("*").alias("versions"), F.min("_f").alias("_first"), F.max("_l").alias("_last")
    )
    return ends.where(F.col("versions") >= 2).select(
        KEY,
        F.col("_first._h").alias("first_home"), F.col("_first._a").alias("first_away"),
        F.col("_last._h").alias("last_home"), F.col("_last._a").alias("last_away"),
        "versions",
        F.col("_first.fetched_at").alias("first_seen"), F.col("_last.fetched_at").alias("last_seen"),
    )


def late_arrivals(responses: DataFrame, history: DataFrame) -> DataFrame:
    """Matches seen in the feed but missing from the stored history, with the lag in days."""
    obs = observations(responses, [KEY, "dateevent", "idhometeam"])
    first = obs.groupBy(KEY).agg(F.min(_ordering("dateevent", "idhometeam")).alias("_f"))
    stored = history.select(F.trim(KEY).alias("_k"))
    missing = first.join(stored, first[KEY] == stored["_k"], "left_anti")
    first_seen = F.col("_f.fetched_at")
    return missing.select(
        KEY, F.col("_f.dateevent").alias("dateevent"), F.col("_f.idhometeam").alias("idhometeam"),
        first_seen.alias("first_seen"),
        F.date_diff(utc_date(first_seen), F.col("_f.dateevent")).cast("int").alias("lag_days"),
    )


def unplayed(prefix: str = ""):
    """True for a record that has no score and isn't finished; ``prefix`` names its struct."""
    return (is_blank(f"{prefix}inthomescore") & is_blank(f"{prefix}intawayscore")
            & ~F.coalesce(F.col(f"{prefix}strstatus") == "Match Finished", F.lit(False)))


FIXTURE_FIELDS = [KEY, "inthomescore", "intawayscore", "strstatus", "dateevent", "idhometeam", "idawayteam"]


def upcoming_fixtures(responses: DataFrame) -> DataFrame:
    """Fixtures whose latest poll shows no score and a status other than 'Match Finished'."""
    recs = parse_responses(responses, ("fetched_at",), FIXTURE_FIELDS).where(~is_blank(KEY))
    latest = recs.groupBy(F.trim(KEY).alias(KEY)).agg(
        F.max(F.struct("fetched_at", "response_id", "pos", *FIXTURE_FIELDS[1:])).alias("_l")
    )
    return latest.where(unplayed("_l.")).select(
        KEY, date_from_text("_l.dateevent").alias("dateevent"), F.col("_l.idhometeam").alias("idhometeam"),
        F.col("_l.idawayteam").alias("idawayteam"), F.col("_l.fetched_at").alias("seen_at"),
    )


def video_link_updates(responses: DataFrame, history: DataFrame) -> DataFrame:
    """Stored matches without a link for which a later poll published one."""
    one = dedupe_history(history, [KEY, "strvideo"]).where(is_blank("strvideo")).select(KEY, F.col("strvideo").alias("stored_video"))
    obs = observations(responses, [KEY, "strvideo"]).where(~is_blank("strvideo"))
    newest = obs.groupBy(KEY).agg(F.max(_ordering("strvideo")).alias("_l"))
    return one.join(newest, KEY).select(
        KEY, "stored_video", F.col("_l.strvideo").alias("new_video"), F.col("_l.fetched_at").alias("seen_at")
    )


_DRIFTING = [KEY, "inthomescore", "intawayscore", "strvideo", "strstatus"]


def feed_vs_history_drift(responses: DataFrame, history: DataFrame) -> DataFrame:
    """Stored matches whose latest feed version differs in score, link or status."""
    one = dedupe_history(history, _DRIFTING)
    obs = observations(responses, _DRIFTING)
    newest = obs.groupBy(KEY).agg(
        F.max(_ordering(*_DRIFTING[1:])).alias("_l")
    )
    j = one.join(newest, KEY)
    checks = [
        ("inthomescore", ~F.trim(F.col("inthomescore")).eqNullSafe(F.trim(F.col("_l.inthomescore")))),
        ("intawayscore", ~F.col("intawayscore").eqNullSafe(F.col("_l.intawayscore"))),
        ("strstatus", ~F.col("strstatus").eqNullSafe(F.col("_l.strstatus"))),
        ("strvideo", ~F.col("strvideo").eqNullSafe(F.col("_l.strvideo"))),
    ]
    changed = F.array_sort(F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in checks]), lambda x: x.isNotNull()))
    return j.select(KEY, changed.alias("changed"), F.col("_l.fetched_at").alias("seen_at")).where(
        F.size("changed") > 0
    )


def latest_history(responses: DataFrame, history: DataFrame) -> DataFrame:
    """Every match once: in the latest version the feed delivered, else as stored.

    The latest observation is taken whole, nulls included. Of rows stored under one trimmed
    id, the least by the other columns counts.
    """
    newest = observations(responses).groupBy(KEY).agg(F.max(_ordering(*HISTORY_NAMES[1:])).alias("_l")).select(
        KEY, *[F.col(f"_l.{c}").alias(c) for c in HISTORY_NAMES[1:]])
    stored = dedupe_history(history.withColumn(KEY, F.trim(KEY)))
    # One outer join reads the feed once; looking the newest ids up a second time would decode it all again.
    both = newest.select(KEY, F.struct(*HISTORY_NAMES).alias("_new")).join(
        stored.select(KEY, F.struct(*HISTORY_NAMES).alias("_old")), KEY, "full_outer")
    return both.select(F.coalesce("_new", "_old").alias("_row")).select("_row.*")


def feed_field_types(responses: DataFrame) -> DataFrame:
    """The column type that each feed field needs, from the values it had in all records.

    A field is an 'int' or a 'date' column if all its non-blank values are such, else 'string'.
    """
    members = record_members(exploded_records(responses, values="VARIANT"))
    kind, text = json_type(F.col("value")), F.trim(F.col("value").cast("string"))
    typed = members.select(F.lower("field").alias("field"), kind.alias("type"), text.alias("text"))
    filled = (F.col("type") != "null") & (F.col("text") != "")
    whole = F.col("type").isin("integer", "string") & F.col("text").rlike("^-?[0-9]+$") & F.col("text").try_cast("int").isNotNull()
    date = (F.col("type") == "string") & date_from_text("text").isNotNull()
    counted = typed.groupBy("field").agg(
        F.count("*").alias("members"),
        F.array_sort(F.collect_set(F.when(is_number(F.col("type")), "number").otherwise(F.col("type")))).alias("json_types"),
        F.count_if(filled).alias("filled"), F.count_if(whole).alias("ints"), F.count_if(date).alias("dates"))
    return counted.withColumn("column_type", F.when((F.col("filled") > 0) & (F.col("filled") == F.col("ints")), "int")
                              .when((F.col("filled") > 0) & (F.col("filled") == F.col("dates")), "date").otherwise("string"))


def backfill_rows(responses: DataFrame, history: DataFrame) -> DataFrame:
    """One row per match seen in accepted records of any response but never stored."""
    rows = accepted(conformed(responses)).select(*HISTORY_NAMES)
    stored = history.select(F.trim(KEY).alias("_k"))
    unseen = rows.join(stored, rows[KEY] == stored["_k"], "left_anti")
    return least_row_per_key(unseen, KEY, HISTORY_NAMES)


def approx_distinct_matches_per_run(requests: DataFrame, responses: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per run, an estimate of its distinct matches from mergeable HLL sketches.

    Sketches in their small-cardinality modes count exactly, so small runs are exact;
    larger runs carry a relative error of about 0.8% at ``lg_k=14``.
    """
    recs = accepted(conformed(responses.join(requests.select("request_id", "run_id"), "request_id"), ("run_id",), [KEY]))
    return recs.groupBy("run_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(KEY, lg_k)).cast("bigint").alias("est_matches")
    )


def approx_busiest_teams(requests: DataFrame, min_share: float = 0.05, slack: float = 0.01) -> DataFrame:
    """Teams whose share of all requests is at least ``min_share - slack``, with their counts.

    Counts are exact grouped counts (partially aggregated in every task), so the answer
    holds every team at or above ``min_share`` and none below ``min_share - slack``.
    """
    total = requests.count()
    per_team = requests.groupBy(F.trim("team_id").alias("team_id")).agg(F.count("*").alias("est_requests"))
    return per_team.where(F.col("est_requests") >= F.lit(total * (min_share - slack / 2)))
