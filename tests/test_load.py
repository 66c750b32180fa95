"""The weekly load on hand-written runs: appends, rejects, alerts, reruns and crashes."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from feed_fixtures import RUN1, RUN2, T0, body, requests_df, responses_df
from pyspark.sql import functions as F

from matchledger.plans import loads
from matchledger.plans.feed_reports import latest_history
from matchledger.schema import HISTORY_NAMES, OUTBOX_SCHEMA, history_schema
from matchledger.sources import tables

R1, R2, R3 = "scheduled__2024-01-07T22:00:00+00:00", "scheduled__2024-01-14T22:00:00+00:00", \
    "scheduled__2024-01-21T22:00:00+00:00"


@pytest.fixture()
def feed(spark):
    req = requests_df(spark, [R1, R2, R3])
    resp = responses_df(spark, [
        (10, 1, 200, body(RUN1), None, T0),
        (20, 2, 500, "<html>busy</html>", None, T0),
        (21, 2, 200, body(RUN2), None, T0),
        (30, 3, 200, body(RUN2), None, T0),
    ])
    return req, resp


def _tables(workdir):
    return loads.LoadTables(*(f"{workdir}/{n}" for n in ("history", "stage", "outbox", "quarantine", "errors")))


def _keys(df):
    return sorted((r.idevent, r.result) for r in df.collect())


def test_golden_runs(spark, feed, workdir):
    req, resp = feed
    t = _tables(workdir)
    first = loads.weekly_load(spark, req, resp, t, R1)
    assert _keys(first) == [("1001", "W"), ("1002", "T"), ("1003", "L")]
    second = loads.weekly_load(spark, req, resp, t, R2)
    assert _keys(second) == [("1004", "W"), ("1005", "L")]
    history = tables.read_history(spark, t.history)
    assert history.count() == 5
    # First write wins: the corrected score and link of 1002 are not picked up.
    row = history.where("idevent = '1002'").first()
    assert (row.result, row.strvideo) == ("T", "")
    outbox = spark.read.schema(OUTBOX_SCHEMA).parquet(t.outbox)
    assert sorted((r.run_id, r.idevent) for r in outbox.collect()) == [(R1, "1003"), (R2, "1005")]
    alert = json.loads(outbox.where("idevent = '1005'").first().body.split("Details: ", 1)[1])
    assert alert["intawayscore"] == 2 and alert["dateevent"] == "2023-12-23"
    quarantine = spark.read.parquet(t.quarantine).where(F.col("run_id") == R2)
    got = sorted(((r.idevent, r.reason) for r in quarantine.collect()), key=lambda x: (x[0] or "", x[1]))
    assert got == [(None, "null_key"), ("1006", "unscored")]
    raw = json.loads(quarantine.where("reason = 'unscored'").first().raw)
    assert raw["idEvent"] == "1006"
    errors = spark.read.parquet(t.errors)
    assert [(r.response_id, r.reason) for r in errors.collect()] == [(20, "status")]


def test_rerun_and_new_run_add_nothing(spark, feed, workdir):
    req, resp = feed
    t = _tables(workdir)
    loads.weekly_load(spark, req, resp, t, R1)
    loads.weekly_load(spark, req, resp, t, R2)
    again = loads.weekly_load(spark, req, resp, t, R2)
    later = loads.weekly_load(spark, req, resp, t, R3)
    assert again.count() == 0 and later.count() == 0
    assert tables.read_history(spark, t.history).count() == 5
    assert spark.read.schema(OUTBOX_SCHEMA).parquet(t.outbox).count() == 2
    assert spark.read.parquet(t.quarantine).where(F.col("run_id") == R2).count() == 2
    assert spark.read.parquet(t.errors).count() == 1


def test_crash_before_history_append_then_rerun(spark, feed, workdir, monkeypatch):
    req, resp = feed
    t = _tables(workdir)
    loads.weekly_load(spark, req, resp, t, R1)

    def crash(*args, **kwargs):
        raise RuntimeError("stopped between writes")

    monkeypatch.setattr(loads, "append_clustered_by_name", crash)
    with pytest.raises(RuntimeError):
        loads.weekly_load(spark, req, resp, t, R2)
    monkeypatch.undo()
    # The stopped run staged its rows and sent its alert; finishing it adds each once.
    resumed = loads.resume_interrupted_load(spark, t.stage, t.history)
    assert _keys(resumed) == [("1004", "W"), ("1005", "L")]
    assert loads.resume_interrupted_load(spark, t.stage, t.history).count() == 0
    assert loads.weekly_load(spark, req, resp, t, R2).count() == 0
    history = tables.read_history(spark, t.history)
    assert history.count() == 5 and history.select("idevent").distinct().count() == 5
    assert spark.read.schema(OUTBOX_SCHEMA).parquet(t.outbox).count() == 2


def test_history_files_are_date_clustered(spark, feed, workdir):
    import pyarrow.parquet as pq
    import glob

    req, resp = feed
    t = _tables(workdir)
    loads.weekly_load(spark, req, resp, t, R1)
    loads.weekly_load(spark, req, resp, t, R2)
    for f in glob.glob(f"{t.history}/*.parquet"):
        dates = pq.read_table(f, columns=["dateevent"]).column(0).to_pylist()
        assert dates == sorted(dates, key=lambda d: (d is not None, d))


def test_original_rules(spark, workdir):
    # Made-up run: '10' against '2' is a loss as text, 1006 has no score, 1003 is stored already.
    req = requests_df(spark, [R1, R2])
    resp = responses_df(spark, [(10, 1, 200, body(RUN1), None, T0), (20, 2, 200, body(RUN2), None, T0)])
    t = _tables(workdir)
    loads.original_rules_load(spark, req, resp, t, R1)
    added = loads.original_rules_load(spark, req, resp, t, R2)
    assert _keys(added) == [("1004", "L"), ("1005", "L"), ("1006", "T")]
    assert loads.original_rules_load(spark, req, resp, t, R2).count() == 0
    sent = spark.read.schema(OUTBOX_SCHEMA).parquet(t.outbox)
    assert sorted((r.run_id, r.idevent) for r in sent.collect()) == [(R1, "1003"), (R2, "1003"), (R2, "1004"), (R2, "1005")]


def test_strict_original_rules_fail_before_any_write(spark, feed, workdir):
    from matchledger.plans.feed_reports import RejectedResponse, response_gate

    t = _tables(workdir)
    with pytest.raises(RejectedResponse, match="busy"):
        loads.original_rules_load(spark, *feed, t, R2, strict=True)
    assert not any(tables.table_exists(spark, p) for p in (t.history, t.outbox, t.stage))
    with pytest.raises(RejectedResponse, match="Status code: 500"):
        response_gate(feed[1], strict=True)
    assert response_gate(feed[1].where("status = 200"), strict=True).count() == 3


def test_merging_twice_changes_nothing(spark, feed, workdir):
    from matchledger.plans.feed_reports import feed_vs_history_drift

    req, resp = feed
    t = _tables(workdir)
    loads.weekly_load(spark, req, resp, t, R1)
    once = sorted(map(tuple, loads.merge_latest_history(spark, resp, t.history).collect()))
    assert {r[0]: r[-1] for r in once} == {"1001": "W", "1002": "W", "1003": "L", "1004": "W", "1005": "L"}
    twice = loads.merge_latest_history(spark, resp, t.history)
    assert sorted(map(tuple, twice.collect())) == once
    assert feed_vs_history_drift(resp, twice).count() == 0


def test_a_failed_merge_leaves_the_history(spark, feed, workdir, monkeypatch):
    req, resp = feed
    t = _tables(workdir)
    loads.weekly_load(spark, req, resp, t, R1)

    def crash(*args, **kwargs):
        raise RuntimeError("stopped while writing")

    monkeypatch.setattr(tables, "write_clustered", crash)
    with pytest.raises(RuntimeError):
        loads.merge_latest_history(spark, resp, t.history)
    assert tables.read_history(spark, t.history).count() == 3


def test_compacted_landing_tells_the_same_past(spark, feed, workdir):
    from matchledger.plans.feed_reports import latest_history
    from matchledger.plans.versions import match_version_timeline

    _, resp = feed
    decided = loads.compact_landing(spark, resp, f"{workdir}/kept")
    assert sorted((r.response_id, r.records, r.new_records, r.kept) for r in decided.collect()) == [
        (10, 3, 3, True), (20, 0, 0, False), (21, 6, 4, True), (30, 6, 0, False)]
    kept = spark.read.parquet(f"{workdir}/kept")
    for past in (match_version_timeline, lambda r: latest_history(r, tables.create_history(spark, f"{workdir}/none"))):
        assert sorted(map(str, past(kept).collect())) == sorted(map(str, past(resp).collect()))
    assert loads.compact_landing(spark, kept, f"{workdir}/again").where("NOT kept").count() == 0


def test_the_latest_history_decodes_the_feed_once(spark):
    responses = responses_df(spark, [(1, 1, 200, body(RUN1), None, T0), (2, 2, 200, body(RUN2), None, T0 + dt.timedelta(days=7))])
    stored = spark.createDataFrame([(" 1001 ", "old"), ("9", "kept")], "idevent string, strvideo string")
    history = tables.align_by_name(stored.select("*", *[F.lit(None).alias(c) for c in HISTORY_NAMES if c not in stored.columns]), history_schema())
    found = latest_history(responses, history)
    assert {r.idevent: r.strvideo for r in found.collect()} == {
        "1001": "https://video.example/1001", "1002": "https://video.example/1002", "1003": None, "1004": None, "1005": None, "9": "kept"}
    assert found._jdf.queryExecution().optimizedPlan().toString().count("posexplode") == 1
