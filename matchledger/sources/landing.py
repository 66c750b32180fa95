"""Issuing the planned GETs of a run and landing each attempt's outcome once.

Requests are spread over ``partitions`` tasks (which bounds the concurrent connections);
each task fetches its requests with ``mapInPandas`` and returns one row per attempt:
status and body, or the transport error. The rows are written to the landing table once,
so later jobs, retries of a stage and re-reads never fetch again.
"""

from __future__ import annotations

import datetime as dt
import time
import hashlib
import os
import urllib.error
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchledger.functions.text import DEFAULT_URL_PREFIX, build_url
from matchledger.schema import RESPONSES_SCHEMA
from matchledger.sources.tables import table_exists

RETRY_STATUSES = (429, 500, 502, 503, 504)


class HttpTransport:
    """GET over HTTP(S) with a timeout; returns ``(status, body, error)``."""

    def __init__(self, timeout: float = 30.0):
        self.timeout = timeout

    def __call__(self, url: str):
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as r:
                return r.status, r.read().decode("utf-8", "replace"), None
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", "replace"), None
        except Exception as e:  # connection refused, DNS failure, timeout, ...
            return None, None, str(e) or type(e).__name__


class FileTransport:
    """Serves bodies from a folder on shared storage, one file per URL (see ``file_name``).

    A missing file answers 404; useful to replay a recorded feed.
    """

    def __init__(self, folder: str):
        self.folder = folder

    @staticmethod
    def file_name(url: str) -> str:
        return hashlib.sha1(url.encode("utf-8")).hexdigest() + ".json"

    def __call__(self, url: str):
        path = os.path.join(self.folder, self.file_name(url))
        if not os.path.exists(path):
            return 404, "", None
        with open(path, encoding="utf-8") as f:
            return 200, f.read(), None


def _fetcher(transport, max_attempts: int, wait: float):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for req_id, team, url, earlier in zip(pdf["request_id"], pdf["team_id"], pdf["url"], pdf["earlier"]):
                if earlier + max_attempts > 100:
                    raise ValueError(f"request {req_id} has {earlier} landed attempts; ids are left for 100")
                for attempt in range(max_attempts):
                    if attempt:
                        time.sleep(wait * 2 ** (attempt - 1))
                    status, body, error = transport(url)
                    out.append((int(req_id) * 100 + int(earlier) + attempt, int(req_id), team, url, status, body, error,
                                pd.Timestamp(dt.datetime.now(dt.timezone.utc))))
                    if status is not None and status not in RETRY_STATUSES:
                        break
            frame = pd.DataFrame(out, columns=[f.name for f in RESPONSES_SCHEMA.fields])
            frame["status"] = frame["status"].astype("Int32")
            yield frame

    return fetch


def fetch_requests(requests: DataFrame, transport, prefix: str = DEFAULT_URL_PREFIX,
                   partitions: int = 8, max_attempts: int = 3, wait: float = 1.0,
                   landed: DataFrame | None = None) -> DataFrame:
    """One row per attempt for every planned request: the ``feed_responses`` layout.

    A request is retried after a 429, a 5xx or a transport error, up to ``max_attempts``,
    after ``wait`` seconds and twice as long each further time;
    response ids are ``request_id * 100 + attempt``. Attempts are counted on from those that
    ``landed`` responses hold, so that asking again never repeats an id.
    """
    planned = requests.select("request_id", "team_id", build_url("team_id", prefix).alias("url"))
    if landed is None:
        planned = planned.withColumn("earlier", F.lit(0))
    else:
        attempts = landed.groupBy("request_id").agg((F.max(F.col("response_id") % 100) + 1).alias("earlier"))
        planned = planned.join(attempts, "request_id", "left").fillna(0, ["earlier"])
    return planned.repartition(partitions, "request_id").mapInPandas(
        _fetcher(transport, max_attempts, wait), RESPONSES_SCHEMA
    )


def land(responses: DataFrame, landing_path: str) -> DataFrame:
    """Write fetched responses to the landing table once and read them back from it."""
    responses.write.mode("append").parquet(landing_path)
    return responses.sparkSession.read.schema(RESPONSES_SCHEMA).parquet(landing_path)


def fetch_and_land(requests: DataFrame, transport, landing_path: str, **kwargs) -> DataFrame:
    """Fetch every planned request and land the attempts beside those landed before (see ``fetch_requests``)."""
    spark = requests.sparkSession
    landed = spark.read.schema(RESPONSES_SCHEMA).parquet(landing_path) if table_exists(spark, landing_path) else None
    return land(fetch_requests(requests, transport, landed=landed, **kwargs), landing_path)


def write_recorded_feed(recorded: DataFrame, folder: str) -> None:
    """Write ``url, body`` rows as one file per URL under ``folder`` (for ``FileTransport``).

    Every task writes its own rows; ``folder`` must be on storage the executors share.
    """
    name = FileTransport.file_name

    def write(rows) -> None:
        os.makedirs(folder, exist_ok=True)
        for r in rows:
            with open(os.path.join(folder, name(r["url"])), "w", encoding="utf-8") as f:
                f.write(r["body"])

    recorded.foreachPartition(write)


def recorded_feed(responses: DataFrame) -> DataFrame:
    """The last successful body per URL of landed responses, for a ``FileTransport`` replay."""
    ok = responses.where(F.col("status") == 200)
    return ok.groupBy("url").agg(F.max_by("body", F.struct("fetched_at", "response_id")).alias("body"))
