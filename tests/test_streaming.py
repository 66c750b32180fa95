"""Streaming jobs over landed response files: results equal batch ones, restarts add nothing."""

from __future__ import annotations

import datetime as dt

from feed_fixtures import RUN1, RUN2, T0, body, responses_df
from pyspark.sql import functions as F

from matchledger.operators.conform import accepted_values
from matchledger.plans import loads
from matchledger.plans.feed_reports import observations
from matchledger.schema import OUTBOX_SCHEMA, REQUESTS_SCHEMA
from matchledger.sources.responses import record_maps
from matchledger.sources.tables import read_history
from matchledger.streaming import feed_stream


def _land(spark, folder, rows):
    responses_df(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def _rows(first_id):
    # Made-up landings: run 1's body, a failed attempt, run 2's body, and a repeat of it.
    return [
        [(first_id, 1, 200, body(RUN1), None, T0)],
        [(first_id + 1, 2, 503, "<html>busy</html>", None, T0), (first_id + 2, 2, 200, body(RUN2), None, T0)],
        [(first_id + 3, 3, 200, body(RUN2), None, T0)],
    ]


def test_ingest_restart_adds_nothing_twice(spark, workdir):
    landing = f"{workdir}/landing"
    t = loads.LoadTables(*(f"{workdir}/{n}" for n in ("history", "stage", "outbox", "quarantine", "errors")))
    batches = _rows(100)
    _land(spark, landing, batches[0])
    stream = feed_stream.landed_responses(spark, landing, max_files_per_trigger=1)
    feed_stream.start_ingest(spark, stream, t, f"{workdir}/ckpt").awaitTermination()
    assert read_history(spark, t.history).count() == 3
    for b in batches[1:]:
        _land(spark, landing, b)
    stream = feed_stream.landed_responses(spark, landing, max_files_per_trigger=1)
    feed_stream.start_ingest(spark, stream, t, f"{workdir}/ckpt").awaitTermination()
    history = read_history(spark, t.history)
    assert sorted(r.idevent for r in history.collect()) == ["1001", "1002", "1003", "1004", "1005"]
    # Run 2's body landed in two responses: two refused records in each.
    assert spark.read.parquet(t.quarantine).count() == 4
    assert spark.read.parquet(t.errors).count() == 1


def _plan(spark, workdir, requests):
    rows = [(i, run, "7", T0) for i, run in requests]
    spark.createDataFrame(rows, REQUESTS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{workdir}/requests")


def _follow(spark, workdir):
    asked = feed_stream.landed_responses(spark, f"{workdir}/requests", max_files_per_trigger=1, schema=REQUESTS_SCHEMA)
    answers = feed_stream.landed_responses(spark, f"{workdir}/landing", max_files_per_trigger=1)
    feed_stream.start_request_progress(spark, asked, answers, f"{workdir}/progress", f"{workdir}/ck1").awaitTermination()


def test_requests_may_land_after_their_responses(spark, workdir):
    for b in _rows(500):
        _land(spark, f"{workdir}/landing", b)
    _plan(spark, workdir, [(1, "r1"), (9, "r9")])
    _follow(spark, workdir)
    answers = lambda: {r.request_id: (r.run_id, r.attempts, r.last_status, r.answered_at)
                       for r in feed_stream.read_request_answers(spark, f"{workdir}/progress").collect()}
    assert answers() == {1: ("r1", 1, 200, T0), 9: ("r9", 0, None, None)}
    _plan(spark, workdir, [(2, "r2")])  # after a restart, long after its two responses
    _land(spark, f"{workdir}/landing", [(590, 9, None, None, "reset", T0)])
    _follow(spark, workdir)
    assert answers() == {1: ("r1", 1, 200, T0), 2: ("r2", 2, 200, T0), 9: ("r9", 1, None, None)}


def test_only_losses_that_stand_alert(spark, workdir):
    # Made-up polls: match 1 is corrected a week later, 2 stands, 3 is lost too late to tell, 4 isn't the club's.
    day = lambda n: T0 + dt.timedelta(days=n)
    match = lambda i, h, a, team="7": {"idEvent": i, "intHomeScore": h, "intAwayScore": a, "idHomeTeam": team}
    polls = [[(1, 1, 200, body([match("1", "0", "1"), match("2", "0", "1"), match("4", "0", "1", "8")]), None, day(0))],
             [(2, 2, 200, body([match("1", "1", "1"), match("2", "0", "2"), match("3", "0", "1")]), None, day(7))],
             [(3, 3, 503, "busy", None, day(8))]]

    def run():
        stream = feed_stream.landed_responses(spark, f"{workdir}/landing", max_files_per_trigger=1)
        feed_stream.start_settled_loss_alerts(spark, stream, f"{workdir}/outbox", f"{workdir}/seen", f"{workdir}/ck", ["7"]).awaitTermination()
        return [(r.idevent, r.settled_at) for r in feed_stream.read_settled_alerts(spark, f"{workdir}/outbox").collect()]

    for poll in polls[:2]:
        _land(spark, f"{workdir}/landing", poll)
    assert run() == []
    _land(spark, f"{workdir}/landing", polls[2])
    assert run() == [("2", day(8))]
    assert run() == [("2", day(8))]


def test_monitors_equal_batch_results(spark, workdir):
    landing = f"{workdir}/landing"
    rows = [r for b in _rows(200) for r in b]
    for b in _rows(200):
        _land(spark, landing, b)
    _plan(spark, workdir, [(1, "r1"), (2, "r2"), (3, "r2")])
    _follow(spark, workdir)
    got = {r.run_id: (r.responses, r.failed, r.records) for r in feed_stream.read_run_metrics(spark, f"{workdir}/progress").collect()}
    assert got == {"r1": (1, 0, 3), "r2": (3, 1, 10)}

    stream = feed_stream.landed_responses(spark, landing, max_files_per_trigger=1)
    feed_stream.start_distinct_matches(spark, stream, f"{workdir}/register", f"{workdir}/ck2").awaitTermination()
    register = {r.idevent: r.polls for r in feed_stream.read_register(spark, f"{workdir}/register").collect()}
    batch = observations(responses_df(spark, rows)).groupBy("idevent").agg(F.countDistinct("response_id"))
    assert register == {r[0]: r[1] for r in batch.collect()}


def test_loss_alerts_once_per_match_across_restarts(spark, workdir):
    landing, outbox = f"{workdir}/landing", f"{workdir}/outbox"
    batches = _rows(300)
    _land(spark, landing, batches[0])
    stream = feed_stream.landed_responses(spark, landing, max_files_per_trigger=1)
    feed_stream.start_loss_alerts(spark, stream, outbox, f"{workdir}/ck", ["7"]).awaitTermination()
    for b in batches[1:]:
        _land(spark, landing, b)
    stream = feed_stream.landed_responses(spark, landing, max_files_per_trigger=1)
    feed_stream.start_loss_alerts(spark, stream, outbox, f"{workdir}/ck", ["7"]).awaitTermination()
    sent = spark.read.schema(OUTBOX_SCHEMA).parquet(outbox)
    assert sorted(r.idevent for r in sent.collect()) == ["1003", "1005"]


def test_accepted_records_have_their_fields_looked_up_once(spark):
    # Made-up records: names in any case, a name that comes twice, refused ones, and an entry that is no object.
    good = {"IDEVENT": " 5 ", "intHomeScore": "1", "intAwayScore": "2", "dateEvent": "2024-01-01"}
    refused = [{**good, "dateEvent": "soon"}, {**good, "IDEVENT": " "}, {**good, "intAwayScore": None}, {}]
    twice = '{"idEvent":"6","intHomeScore":"1","intAwayScore":"x","intawayscore":"2"}'
    text = body([good, *refused, 7])[:-2] + f", {twice}]}}"
    rows = responses_df(spark, [(1, 1, 200, text, None, T0)])
    found = rows.select(accepted_values(record_maps("body")).alias("v"))
    assert [v["idevent"] for v in found.first()["v"]] == [" 5 ", "6"]
    # The text of the expression grows with every repeated lookup.
    assert found._jdf.queryExecution().analyzed().toString().count("map_keys") <= 3


def test_register_survives_restart(spark, workdir):
    landing, register = f"{workdir}/landing", f"{workdir}/register"
    assert feed_stream.read_register(spark, register).count() == 0
    batches = _rows(400)
    _land(spark, landing, batches[0])
    stream = feed_stream.landed_responses(spark, landing, max_files_per_trigger=1)
    feed_stream.start_distinct_matches(spark, stream, register, f"{workdir}/ck").awaitTermination()
    for b in batches[1:]:
        _land(spark, landing, b)
    stream = feed_stream.landed_responses(spark, landing, max_files_per_trigger=1)
    feed_stream.start_distinct_matches(spark, stream, register, f"{workdir}/ck").awaitTermination()
    got = {r.idevent: r.polls for r in feed_stream.read_register(spark, register).collect()}
    rows = [r for b in batches for r in b]
    want = observations(responses_df(spark, rows)).groupBy("idevent").agg(F.countDistinct("response_id"))
    assert got == {r[0]: r[1] for r in want.collect()}
