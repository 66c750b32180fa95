"""Table maintenance: create, reset, append by name, clustered and partitioned writes, JDBC, fetch."""

from __future__ import annotations

import glob
import os
import time
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from compare import data_dir
from pyspark.sql import functions as F

from matchledger.operators.keys import dedupe_history
from matchledger.plans import loads
from matchledger.schema import HISTORY_NAMES, history_schema
from matchledger.sources import landing, tables


@pytest.fixture()
def history(spark):
    return spark.read.parquet(f"{data_dir('odd')}/match_history.parquet").select(*HISTORY_NAMES)


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_create_history_keeps_rows_and_declares_key(spark, history, workdir):
    path = f"{workdir}/h"
    created = tables.create_history(spark, path)
    assert created.count() == 0 and created.columns == HISTORY_NAMES
    footer = pq.read_schema(glob.glob(f"{path}/*.parquet")[0])
    assert not footer.field("idevent").nullable
    tables.append_by_name(history, path)
    assert tables.create_history(spark, path).count() == history.count()


def test_reset_stage_and_append_by_name(spark, history, workdir):
    stage = f"{workdir}/stage"
    history.limit(5).write.parquet(stage)
    empty = tables.reset_stage(spark, stage, history_schema())
    assert empty.count() == 0 and empty.schema == tables.read_history(spark, stage).schema
    tables.append_by_name(history.select(*reversed(HISTORY_NAMES)), stage, history_schema())
    assert _multiset(tables.read_history(spark, stage)) == _multiset(history)
    with pytest.raises(ValueError):
        tables.append_by_name(history.drop("result"), stage, history_schema())


def test_clustered_copy_has_disjoint_sorted_files(spark, history, workdir):
    out = loads.date_clustered_copy(spark, history, f"{workdir}/by_date")
    assert _multiset(out) == _multiset(history)
    ranges = []
    for f in glob.glob(f"{workdir}/by_date/*.parquet"):
        dates = pq.read_table(f, columns=["dateevent"]).column(0).to_pylist()
        key = [(d is not None, d) for d in dates]
        assert key == sorted(key)
        if key:
            ranges.append((key[0], key[-1]))
    ranges.sort()
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


def test_partition_by_season(spark, history, workdir):
    empty = history.limit(3).withColumn("strseason", F.lit(""))
    history = history.union(empty).union(empty.withColumn("strseason", F.lit(None).cast("string")))
    out = loads.partition_by_season(spark, history, f"{workdir}/by_season")
    assert _multiset(out) == _multiset(history)
    seasons = {os.path.basename(p) for p in glob.glob(f"{workdir}/by_season/season=*")}
    # Rows without a season and with an empty one share a folder.
    assert len(seasons) == history.select(F.nullif("strseason", F.lit(""))).distinct().count()


def test_fetch_lands_every_attempt(spark, workdir):
    class Flaky:
        """Made-up feed: a 503 on the first call for each URL, then a fixed body."""

        def __init__(self):
            self.seen = set()

        def __call__(self, url):
            if url not in self.seen:
                self.seen.add(url)
                return 503, "<html>busy</html>", None
            return 200, '{"results":[]}', None

    req = spark.createDataFrame(
        [(1, "r", "10 ", None), (2, "r", "11", None)], "request_id bigint, run_id string, team_id string, requested_at timestamp")
    landed = landing.fetch_and_land(req, Flaky(), f"{workdir}/landed", partitions=2)
    rows = sorted((r.request_id, r.status) for r in landed.collect())
    assert rows == [(1, 200), (1, 503), (2, 200), (2, 503)]
    assert landed.where(F.col("url").endswith("id=10")).count() == 2
    again = landing.fetch_and_land(req.where("request_id = 1"), Flaky(), f"{workdir}/landed", partitions=2)
    assert sorted(r.response_id for r in again.collect()) == [100, 101, 102, 103, 200, 201]


def test_file_transport_replays_recorded_bodies(spark, workdir):
    resp = spark.read.parquet(f"{data_dir('sf0.001')}/feed_responses.parquet")
    landing.write_recorded_feed(landing.recorded_feed(resp), f"{workdir}/feed")
    req = spark.read.parquet(f"{data_dir('sf0.001')}/feed_requests.parquet")
    landed = landing.fetch_and_land(req, landing.FileTransport(f"{workdir}/feed"), f"{workdir}/landed")
    assert landed.select("request_id").distinct().count() == req.count()


def _history(spark):
    return spark.read.parquet(f"{data_dir('sf0.01')}/match_history.parquet").select(*HISTORY_NAMES)


def _same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_finding_unseen_matches_leaves_bucketed_rows_in_place(spark, workdir):
    history = _history(spark)
    name = f"by_event_{uuid4().hex}"
    tables.write_bucketed_by_event(history, name, f"{workdir}/{name}", buckets=4)
    assert _same_rows(spark.table(name).select(*HISTORY_NAMES), history)
    batch = spark.createDataFrame([(history.first()["idevent"] + " ",), ("new",)], "idevent string")
    unseen = tables.unseen_in_bucketed(batch.hint("merge"), name)
    assert [r.idevent for r in unseen.collect()] == ["new"]
    plan = unseen._jdf.queryExecution().executedPlan().toString()
    stored = plan[plan.index("SortMergeJoin"):].split("FileScan")[1]
    assert plan.count("Exchange hashpartitioning") == plan.count("Exchange hashpartitioning(trim(idevent")
    assert "Bucketed: true" in stored


def test_team_and_date_layout_reads_fewer_files(spark, workdir):
    history = _history(spark)
    tables.write_by_team_and_date(history, f"{workdir}/curve", files=16)
    history.repartitionByRange(16, "dateevent").write.parquet(f"{workdir}/dates")
    assert _same_rows(tables.read_history(spark, f"{workdir}/curve"), history)

    def files(layout, condition):
        """Files whose minima and maxima don't rule the condition out."""
        kept = spark.read.parquet(f"{workdir}/{layout}").groupBy(F.input_file_name()).agg(
            F.min("idhometeam").alias("t0"), F.max("idhometeam").alias("t1"), F.min("dateevent").alias("d0"), F.max("dateevent").alias("d1"))
        return kept.where(condition).count()

    for team in history.select("idhometeam").distinct().limit(5).collect():
        one = f"'{team[0]}' BETWEEN t0 AND t1"
        assert files("curve", one) < files("dates", one)
    assert files("curve", "d1 >= '2022-03-01' AND d0 < '2022-04-01'") < 16


def test_team_and_date_layout_is_written_quickly(spark, workdir):
    teams = F.when(F.col("id") % 11 > 0, (F.hash("id") % 300).cast("string"))
    matches = spark.range(0, 150_000, 1, 4).select(
        F.col("id").cast("string").alias("idevent"), teams.alias("idhometeam"),
        F.date_add(F.lit("2019-07-01").cast("date"), (F.col("id") % 2500).cast("int")).alias("dateevent"))
    began = time.monotonic()
    tables.write_by_team_and_date(matches, f"{workdir}/curve")
    assert time.monotonic() - began < 30
    assert spark.read.parquet(f"{workdir}/curve").exceptAll(matches).isEmpty()


def test_repeated_ids_are_found_without_shuffling_the_history(spark):
    # A table too large for the planner to take its repeated ids for few.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        history = _history(spark)
        twice = history.union(history.where("strvenue IS NOT NULL").limit(3).withColumn("strvenue", F.lit("\U0010ffff")))
        one = dedupe_history(twice)
        assert "SortMergeJoin" not in one._jdf.queryExecution().executedPlan().toString()
        assert _same_rows(one, dedupe_history(history))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
