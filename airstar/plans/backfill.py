"""Backfill and hourly collection: plan the calls, make them, land the answers.

Backfill asks the history endpoint for every registry city over twelve
30-day windows back from ``as_of``; the hourly collection asks the current
endpoint once per city. Responses are materialized once (calls have side
effects), accepted ones are landed under their city folders and failures
are returned as a table.

A backfill keeps a ledger of its attempts next to the landed documents, and both become
current together. So a backfill that stopped goes on where it was, asks again only
for what has not landed, and lands each answer once.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airstar.operators import dedup as dd
from airstar.operators import readings as rd
from airstar.operators import requests as rq
from airstar.operators.keys import max_id, number_rows
from airstar.session import Scratch
from airstar.sources import api, landing
from airstar.sources.versions import VersionedTables

CALL = ["ville", "window_start", "window_end"]  # what tells one planned call from another
ATTEMPT = T.StructType([
    T.StructField("call_id", T.LongType()),
    T.StructField("ville", T.StringType()),
    T.StructField("window_start", T.LongType()),
    T.StructField("window_end", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
])
ATTEMPTS = 3
CALLS_AT_ONCE = 1000

# Answers planned calls: adds ``status``, ``body`` and ``fetched_at`` to each of them.
Service = Callable[[DataFrame], DataFrame]


@dataclass
class CollectRun:
    responses: DataFrame
    failures: DataFrame
    landed: int


def call_and_land(spark: SparkSession, requests: DataFrame, transport: api.Transport, landed_root: str,
                  pause_seconds: float = api.PAUSE_SECONDS, timeout_seconds: float = api.TIMEOUT_SECONDS,
                  parallel_calls: int = 1) -> CollectRun:
    """Call the API for every request and land each accepted answer."""
    # The answers stay in this folder, as the run's result reads them.
    responses = Scratch(spark, "calls").put(
        api.fetch_responses(requests, transport, pause_seconds, timeout_seconds, parallel_calls), "responses")
    already = landing.read_landed(spark, landed_root)
    keyed = number_rows(responses, ["fetched_at", "ville", "latitude", "longitude", "window_start"], "call_id",
                        max_id(already, "call_id"))
    docs = rq.land_documents(keyed)
    landed = docs.count()
    if landed:
        landing.append_landed(docs, landed_root)
    return CollectRun(responses=keyed, failures=_failures(keyed), landed=landed)


def _failures(responses: DataFrame) -> DataFrame:
    reason = F.when(F.col("status") == api.UNREACHABLE, "unreachable").otherwise(F.col("reason")).alias("reason")
    return rq.failed_responses(responses).select("call_id", "ville", "fetched_at", "status", reason)


def due_calls(plan: DataFrame, attempts: DataFrame, most: int) -> DataFrame:
    """Planned calls without an accepted answer and with fewer than ``most`` attempts, with the number of the next one."""
    made = attempts.groupBy(*CALL).agg(F.count(F.lit(1)).alias("made"), F.max(F.col("status").eqNullSafe(200)).alias("landed"))
    return (plan.join(made, CALL, "left").where(~F.coalesce("landed", F.lit(False)))
            .withColumn("attempt", (F.coalesce("made", F.lit(0)) + 1).cast("int"))
            .where(F.col("attempt") <= most).drop("made", "landed"))


def make_calls(spark: SparkSession, plan: DataFrame, service: Service, landed_root: str,
               most_attempts: int = ATTEMPTS, calls_at_once: int = CALLS_AT_ONCE) -> CollectRun:
    """Make the calls of ``plan`` until each has landed or was tried ``most_attempts`` times, over all runs.

    After every ``calls_at_once`` calls their answers land and the ledger is brought up to date.
    """
    store, landed = VersionedTables(spark, landed_root), 0
    while True:
        draft = store.draft()
        attempts = draft.read("attempts", ATTEMPT)
        with Scratch(spark, "backfill") as scratch:
            due = scratch.put(due_calls(plan, attempts, most_attempts).orderBy("attempt", *CALL).limit(calls_at_once), "due")
            if due.isEmpty():
                break
            answers = scratch.put(service(due), "answers")
            used = attempts.select("call_id").unionByName(draft.read("documents", landing.LANDED).select("call_id"))
            keyed = scratch.put(number_rows(answers, CALL, "call_id", max_id(used, "call_id")), "numbered")
            landed += keyed.where("status = 200").count()
            draft.extend("attempts", keyed, ATTEMPT)
            landing.add_landed(draft, rq.land_documents(keyed))
            draft.publish()
    attempts = store.version().read("attempts", ATTEMPT).join(plan.select(*CALL), CALL, "left_semi")
    last = dd.keep_last(attempts, CALL, ["attempt"])
    return CollectRun(responses=attempts, failures=_failures(last), landed=landed)


def run_backfill(spark: SparkSession, registry: DataFrame, transport: api.Transport, landed_root: str,
                 as_of: _dt.datetime, n: int = rq.BACKFILL_WINDOWS, pause_seconds: float = api.PAUSE_SECONDS,
                 timeout_seconds: float = api.TIMEOUT_SECONDS, parallel_calls: int = 1, **options) -> CollectRun:
    """About a year of history: every city over ``n`` 30-day windows ending at ``as_of``."""
    def service(due: DataFrame) -> DataFrame:
        return api.fetch_responses(due, transport, pause_seconds, timeout_seconds, parallel_calls)

    return make_calls(spark, rq.plan_requests(registry, as_of, n), service, landed_root, **options)


def recorded_service(recorded: DataFrame) -> Service:
    """A service that answers from a recording instead of the network.

    ``recorded`` holds ``ville, window_start, window_end, attempt, status, body, fetched_at``. A call
    that was not recorded gets no answer, as after a timeout.
    """
    def service(due: DataFrame) -> DataFrame:
        answers = recorded.select(*CALL, "attempt", "status", "body", F.col("fetched_at").alias("answered_at"))
        # The few due calls go to the recording, so that only their answers are moved.
        answers = answers.join(F.broadcast(due.select(*CALL, "attempt")), [*CALL, "attempt"], "left_semi")
        return due.join(answers, [*CALL, "attempt"], "left").withColumn(
            "fetched_at", F.coalesce("answered_at", F.current_timestamp())).drop("answered_at")

    return service


def landed_windows(spark: SparkSession, landed_root: str) -> DataFrame:
    """What each landed call of a backfill brought: ``slug, window_start, window_end, n_entries, first_at, last_at``."""
    calls = VersionedTables(spark, landed_root).version().read("attempts", ATTEMPT).select("call_id", *CALL)
    docs = rd.landed_documents(landing.read_landed(spark, landed_root), 0).join(calls, F.col("doc_id") == F.col("call_id"))
    times = F.transform("entries", lambda e: F.timestamp_seconds(e["dt"]))
    return rd.parse_documents(docs).select(
        F.col("folder").alias("slug"), "window_start", "window_end",
        F.coalesce(F.array_size("entries"), F.lit(0)).cast("long").alias("n_entries"),
        F.array_min(times).alias("first_at"), F.array_max(times).alias("last_at"))


def collect_current(spark: SparkSession, registry: DataFrame, transport: api.Transport, landed_root: str,
                    **options) -> CollectRun:
    """The hourly collect task: one current-reading call per registry city."""
    requests = rq.plan_requests(registry, _dt.datetime.now(_dt.timezone.utc), 0)
    return call_and_land(spark, requests, transport, landed_root, **options)


def landed_documents(spark: SparkSession, landed_root: str) -> DataFrame:
    return landing.read_landed(spark, landed_root).select(
        "call_id", "slug", "doc_name", "fetched_at", F.col("body"))
