"""Column functions: score and date parsing, outcome rules, addresses and messages."""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from matchledger.functions import (
    alert_body,
    build_url,
    date_from_text,
    int_from_text,
    outcome,
    outcome_literal,
    render_error,
)


def test_int_from_text(spark):
    rows = [("12",), (" 7 ",), ("+3",), ("-2",), ("",), ("  ",), (None,), ("R12",), ("12,345",), ("5.0",),
            ("99999999999",), ("1e3",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(int_from_text("t")).collect()]
    assert got == [12, 7, 3, -2, None, None, None, None, None, None, None, None]


def test_date_from_text(spark):
    rows = [("2024-01-05",), (" 2024-01-05 ",), ("2024-1-5",), ("2024-02-30",), ("TBD",), ("",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(date_from_text("t")).collect()]
    assert [str(x) if x else None for x in got] == ["2024-01-05", "2024-01-05", None, None, None, None, None]


def test_outcome_literal_rule(spark):
    rows = [("10", 2), ("2", 10), ("", 0), (None, 1), ("3", None), ("1", 1)]
    got = [r[0] for r in spark.createDataFrame(rows, "h string, a int").select(outcome_literal("h", "a")).collect()]
    assert got == ["L", "W", "L", "T", "T", "T"]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 15), st.integers(0, 15)), min_size=1, max_size=20))
def test_swapping_scores_swaps_wins_and_losses(spark, pairs):
    df = spark.createDataFrame(pairs, "h int, a int")
    got = df.select(outcome("h", "a").alias("x"), outcome("a", "h").alias("y")).collect()
    swap = {"W": "L", "L": "W", "T": "T"}
    assert all(swap[r.x] == r.y for r in got)


def test_build_url_form_encodes_trimmed_id(spark):
    df = spark.createDataFrame([("240817 ",), ("a b/é",)], "team_id string")
    got = [r[0] for r in df.select(build_url("team_id", "https://feeds.example.org/e?id=")).collect()]
    assert got == ["https://feeds.example.org/e?id=240817", "https://feeds.example.org/e?id=a+b%2F%C3%A9"]


def test_render_error_null_body(spark):
    df = spark.createDataFrame([(500, "<html>"), (204, None)], "status int, body string")
    got = [r[0] for r in df.select(render_error("status", "body")).collect()]
    assert got[0].endswith("Status code: 500, Content: <html>")
    assert got[1].endswith("Status code: 204, Content: ")


def test_alert_body_round_trips_the_row(spark):
    df = spark.createDataFrame([("1", None, 3)], "idevent string, strvideo string, intawayscore int").withColumn(
        "dateevent", F.lit("2024-01-05").cast("date"))
    text = df.select(alert_body(["idevent", "strvideo", "intawayscore", "dateevent"], "Lead.")).first()[0]
    lead, details = text.split("\n", 1)
    assert lead == "Lead." and details.startswith("Details: ")
    assert json.loads(details[len("Details: "):]) == {
        "idevent": "1", "strvideo": None, "intawayscore": 3, "dateevent": "2024-01-05"}
