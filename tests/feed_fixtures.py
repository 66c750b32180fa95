"""Small hand-written feed responses for tests.

All team names, ids, links and scores here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from matchledger.schema import REQUESTS_SCHEMA, RESPONSES_SCHEMA

T0 = dt.datetime(2024, 1, 7, 22, 5)


def body(records) -> str:
    return json.dumps({"results": records})


# Run 1 and run 2 of the golden load (camelCase fields, values as JSON strings).
RUN1 = [
    {"idEvent": "1001", "intHomeScore": "2", "intAwayScore": "0", "dateEvent": "2023-12-03",
     "strVideo": "https://video.example/1001", "idHomeTeam": "7"},
    {"idEvent": "1002", "intHomeScore": "1", "intAwayScore": "1", "dateEvent": "2023-12-10", "strVideo": "",
     "idHomeTeam": "7"},
    {"idEvent": "1003", "intHomeScore": "0", "intAwayScore": "3", "dateEvent": "2023-12-17",
     "strAwayTeam": "Unión Ñandú", "idHomeTeam": "7"},
]
RUN2 = [
    {"idEvent": "1002", "intHomeScore": "2", "intAwayScore": "1", "dateEvent": "2023-12-10",
     "strVideo": "https://video.example/1002", "idHomeTeam": "7"},
    {"idEvent": "1003", "intHomeScore": "0", "intAwayScore": "3", "dateEvent": "2023-12-17",
     "strAwayTeam": "Unión Ñandú", "idHomeTeam": "7"},
    {"idEvent": "1004", "intHomeScore": "10", "intAwayScore": "2", "dateEvent": "2023-12-20", "idHomeTeam": "7"},
    {"idEvent": "1005", "intHomeScore": "1", "intAwayScore": "2", "dateEvent": "2023-12-23", "idHomeTeam": "7"},
    {"idEvent": "1005", "intHomeScore": "1", "intAwayScore": "2", "dateEvent": "2023-12-23", "idHomeTeam": "7"},
    {"idEvent": "1006", "intHomeScore": None, "intAwayScore": None, "dateEvent": "2023-12-24", "idHomeTeam": "7"},
    {"idEvent": None, "intHomeScore": "1", "intAwayScore": "0", "dateEvent": "2023-12-24", "idHomeTeam": "7"},
]


def requests_df(spark: SparkSession, runs: list[str]) -> DataFrame:
    rows = [(i + 1, run, "7", T0 + dt.timedelta(days=7 * i)) for i, run in enumerate(runs)]
    return spark.createDataFrame(rows, REQUESTS_SCHEMA)


def responses_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (response_id, request_id, status, body, error, fetched_at)."""
    full = [(rid, req, "7", "https://feeds.example.org/x?id=7", status, b, err, at)
            for rid, req, status, b, err, at in rows]
    return spark.createDataFrame(full, RESPONSES_SCHEMA)
