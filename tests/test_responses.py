"""Decoding response bodies: records, field names, and the kinds of bad responses."""

from __future__ import annotations

import re

from feed_fixtures import T0, responses_df

from matchledger.operators.conform import accepted, conform_records
from matchledger.sources.responses import parse_responses, record_fields_long, response_errors

# Made-up bodies covering the envelope cases.
CASES = [
    (1, 200, '{"results":[{"idEvent":"1","intHomeScore":10,"x":1}]}', None),
    (2, 200, '{"results":[]}', None),
    (3, 200, '{"results":null}', None),
    (4, 200, '{"events":[]}', "no_results"),
    (5, 200, '{"results":"none"}', "malformed"),
    (6, 200, "<html>", "malformed"),
    (7, 204, "", "status"),
    (8, 404, "<html>nope</html>", "status"),
    (9, 500, None, "status"),
    (10, None, None, "transport"),
    (11, 200, '{"results":[{"idevent":"2"}, 5, "text", null, {"IDEVENT":" 3 ","Extra":[1, 2]}]}', None),
    (12, 200, '{"results":[{"idEvent":"4"}', "malformed"),
    (13, 200, "", "malformed"),
    (14, 200, '{"results":[{"idEvent":"5"}]} and more', "malformed"),
    (15, 200, "{'results':[{'idEvent':'6'}]}", "malformed"),
    (16, 200, '{"results":[{"idEvent":"7"}]}' + " " * 70 + "\n", None),
    (17, 200, '{"results":[{"idEvent":"8"}]} junk}', "malformed"),
    (18, 200, '{"results":[]}{"results":[{"idEvent":"9"}]}', "malformed"),
    (19, 200, '{"results":[]},{"results":[]}', "malformed"),
    (20, 200, '[{"results":[]}]', "malformed"),
]


def _responses(spark):
    return responses_df(spark, [(i, i, s, b, "connection reset" if s is None else None, T0) for i, s, b, _ in CASES])


def test_error_reasons(spark):
    got = {r.response_id: (r.reason, r.message) for r in response_errors(_responses(spark)).collect()}
    want = {i: reason for i, _, _, reason in CASES if reason}
    assert {k: v[0] for k, v in got.items()} == want
    assert got[8][1].endswith("Status code: 404, Content: <html>nope</html>")
    assert got[10][1] == "connection reset"
    assert got[4][1] is None


def test_records_and_fields(spark):
    rows = parse_responses(_responses(spark)).orderBy("response_id", "pos").collect()
    got = [(r.response_id, r.pos, r.idevent, r.inthomescore, r.extra_fields) for r in rows]
    assert got == [
        (1, 0, "1", "10", ["x"]),
        (11, 0, "2", None, []),
        (11, 4, " 3 ", None, ["extra"]),
        (16, 0, "7", None, []),
    ]


def test_conform_reasons_and_types(spark):
    # Made-up records exercising each refusal reason.
    records = [
        {"idEvent": " 9 ", "intHomeScore": "2", "intAwayScore": " 1", "intRound": "R12", "dateEvent": "2024-01-05"},
        {"idEvent": "", "intHomeScore": "1", "intAwayScore": "0"},
        {"idEvent": "8", "intHomeScore": "", "intAwayScore": "", "dateEvent": "TBD"},
        {"idEvent": "7", "intHomeScore": "", "intAwayScore": ""},
        {"idEvent": "6", "intHomeScore": "10", "intAwayScore": "2", "intSpectators": "", "dateEvent": " "},
    ]
    import json

    resp = responses_df(spark, [(1, 1, 200, json.dumps({"results": records}), None, T0)])
    rows = conform_records(parse_responses(resp)).orderBy("pos").collect()
    assert [r.reason for r in rows] == ["bad_value", "null_key", "bad_value", "unscored", None]
    assert rows[0].idevent == "9" and rows[0].intround is None and rows[0].intawayscore == 1
    assert rows[4].result == "W" and rows[4].intspectators is None and rows[4].dateevent is None


def test_record_fields_long_last_name_wins(spark):
    resp = responses_df(spark, [
        (1, 1, 200, '{"results":[{"a":"1","b":2,"a":"3","c":{"d":[1,2]},"e":null}, 7]}', None, T0)])
    got = sorted((r.pos, r.field, r.value) for r in record_fields_long(resp).collect())
    assert got == [(0, "a", "3"), (0, "b", "2"), (0, "c", '{"d":[1,2]}'), (0, "e", None)]


def test_numbers_keep_their_spelling(spark):
    # A made-up record with numbers that a parser would write differently, alone, nested and inside text.
    resp = responses_df(spark, [(1, 1, 200, r'{"results":[{"a":1.10,"b":-0,"c":1e2,"d":{"x":[2.50]},"e":"t: 1.10, \"2.0","f":7}]}', None, T0)])
    got = {r.field: r.value for r in record_fields_long(resp).collect()}
    assert got == {"a": "1.10", "b": "-0", "c": "1e2", "d": '{"x":[2.50]}', "e": 't: 1.10, "2.0', "f": "7"}


def test_only_a_records_own_score_counts_as_numeric(spark):
    from matchledger.plans.feed_reports import schema_variants_by_run

    # Made-up records: a nested score, a score as text, a score as a number; then a body that isn't one object.
    records = '{"results":[{"idEvent":"1","x":{"intHomeScore":3}},{"intHomeScore":"3"},{"INTAWAYSCORE":2.0}]}'
    resp = responses_df(spark, [(1, 1, 200, records, None, T0), (2, 1, 200, records + "x", None, T0)])
    runs = spark.createDataFrame([(1, "r")], "request_id bigint, run_id string")
    row = schema_variants_by_run(runs, resp).first()
    assert (row.records, row.lower_names, row.numeric_scores, row.with_unknown) == (3, 0, 1, 1)


def test_typing_records_runs_in_code_that_the_jvm_compiles(spark, capsys):
    """The JVM interprets methods of more than 8000 bytes, which made every load several times slower."""
    responses = spark.createDataFrame([(1, 200, '{"results":[]}')], "response_id long, status int, body string")
    accepted(conform_records(parse_responses(responses))).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000
