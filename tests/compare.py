"""Helpers that compare a Spark DataFrame with a DuckDB query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb


def data_dir(sf: str) -> str:
    """The folder of one test scale, under the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``base`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(base)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{base}/{f}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if math.isfinite(v) else v
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall()), key=_key)


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    """Empty when equal; otherwise a short description of the differences."""
    if spark_rows == duck_rows:
        return ""
    from collections import Counter

    a, b = Counter(spark_rows), Counter(duck_rows)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (f"spark rows {len(spark_rows)}, sql rows {len(duck_rows)}\n"
            f"only in spark: {only_a}\nonly in sql: {only_b}")
