"""The backfill's ledger: refused calls are repeated, answered ones never, also after a stop."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from airstar.operators import requests as rq
from airstar.plans import backfill
from tests.builders import body, entry, registry, ts

END = dt.datetime(2026, 8, 1, tzinfo=dt.timezone.utc)


def _recording(plan):
    """Made-up answers: the first attempt is refused, one city is always refused, one window of another was never recorded."""
    found = plan.withColumn("attempt", F.explode(F.array(F.lit(1), F.lit(2), F.lit(3)))).where(
        "not (ville = 'Port Brume' and window_no = 1)")
    accepted = (F.col("attempt") > 1) & (F.col("ville") != "Céris")
    return found.select(*backfill.CALL, "attempt", F.when(accepted, 200).otherwise(429).alias("status"),
                        F.when(accepted, F.lit(body(entry(5), entry(7)))).alias("body"), F.lit(ts(2026, 8, 1)).alias("fetched_at"))


def test_only_answers_of_due_calls_are_moved(spark):
    recording = _recording(rq.plan_requests(registry(spark), END, 3))
    due = rq.plan_requests(registry(spark), END, 3).where("ville = 'Aubeville'").withColumn("attempt", F.lit(2))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        answers = backfill.recorded_service(recording)(due)
        plan = answers._jdf.queryExecution().executedPlan().toString()
        assert [r["status"] for r in answers.collect()] == [200] * 3
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert any("BroadcastHashJoin" in line and "LeftSemi" in line for line in plan.splitlines())
