"""Calls to the air-pollution API, spread over Spark tasks.

Each request row becomes one HTTP call inside ``mapInPandas``; the per-row
Python here is only the call itself. The transport is an argument: the
default speaks HTTP with a timeout, tests pass a stub. A pause after each
call keeps each task under the API's rate limit, so the overall rate is
the number of tasks divided by the pause.
"""

from __future__ import annotations

import datetime as _dt
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airstar.operators import requests as rq

# A transport takes one request (its columns as a dict, with ``url``,
# ``params`` and ``timeout``) and returns (HTTP status, None on timeout or
# UNREACHABLE; response text or None).
Transport = Callable[[dict], tuple]

TIMEOUT_SECONDS = 15.0
PAUSE_SECONDS = 1.0
ANSWERS_AT_ONCE = 8  # answers that a task holds before it passes them on
UNREACHABLE = -1  # status of a call that found no server: refused, or no such host


def http_transport(api_key: str) -> Transport:
    """Plain HTTP GET with the API key added to the query parameters."""

    def call(request: dict) -> tuple:
        query = urllib.parse.urlencode({**request["params"], "appid": api_key})
        try:
            with urllib.request.urlopen(f"{request['url']}?{query}", timeout=request["timeout"]) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
        except TimeoutError:
            return None, None
        except urllib.error.URLError as err:
            return (None if isinstance(err.reason, TimeoutError) else UNREACHABLE), None

    return call


RESPONSE_FIELDS = [
    T.StructField("endpoint_kind", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
]


def answer_groups(requests: pd.DataFrame, transport: Transport, pause_seconds: float,
                  timeout_seconds: float) -> Iterator[pd.DataFrame]:
    """Call for each request in turn and hand the answers on in small groups, so few are held at a time."""
    for at in range(0, len(requests), ANSWERS_AT_ONCE):
        group = requests.iloc[at:at + ANSWERS_AT_ONCE]
        answers = []
        for record in group.to_dict("records"):
            request = dict(record, params=json.loads(record["params_json"]), timeout=timeout_seconds)
            fetched = pd.Timestamp(_dt.datetime.now(_dt.timezone.utc))
            answers.append((*transport(request), fetched))
            if pause_seconds:
                time.sleep(pause_seconds)
        statuses, bodies, times = zip(*answers)
        yield group.drop(columns=["url", "params_json"]).assign(
            status=pd.array(statuses, dtype="Int32"), body=list(bodies), fetched_at=pd.to_datetime(list(times), utc=True))


def fetch_responses(requests: DataFrame, transport: Transport, pause_seconds: float = PAUSE_SECONDS,
                    timeout_seconds: float = TIMEOUT_SECONDS, parallel_calls: int = 1) -> DataFrame:
    """One response per request row: its columns plus ``status``, ``body`` and ``fetched_at``.

    Requests carry ``latitude``, ``longitude`` and optional ``window_start``
    and ``window_end``; both bounds set and non-zero pick the history
    endpoint. ``parallel_calls`` tasks call at once. Calls have side
    effects, so callers should materialize the result once before using it
    twice.
    """
    routed = rq.route(requests).withColumn("params_json", F.to_json("params")).drop("params")
    passthrough = [f for f in routed.schema.fields if f.name not in ("url", "params_json", "endpoint_kind")]
    out_schema = T.StructType(passthrough + RESPONSE_FIELDS)

    names = [f.name for f in out_schema.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for answers in answer_groups(batch, transport, pause_seconds, timeout_seconds):
                yield answers[names]

    return routed.repartition(max(1, parallel_calls)).mapInPandas(run, out_schema)
