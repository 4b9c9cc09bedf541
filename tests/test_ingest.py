"""Planning, calling and landing: windows, routing, failures, document names."""

from __future__ import annotations

import datetime as dt
import json
import os

from airstar import schemas
from airstar.operators import requests as rq
from airstar.plans import backfill
from airstar.sources import landing
from tests.builders import REGISTRY_ROWS, registry, ts

AS_OF = ts(2026, 12, 1)


def test_twelve_windows_cover_360_contiguous_days(spark):
    w = rq.backfill_windows(spark, AS_OF).orderBy("window_no").collect()
    assert len(w) == 12
    assert w[-1]["window_end"] == int(AS_OF.timestamp())
    assert w[0]["window_start"] == int(AS_OF.timestamp()) - 360 * 86400
    assert all(a["window_end"] == b["window_start"] for a, b in zip(w, w[1:]))
    plan = rq.plan_requests(registry(spark), AS_OF).collect()
    assert len(plan) == 12 * len(REGISTRY_ROWS)
    assert {r["endpoint"] for r in plan} == {"history"}
    hourly = rq.plan_requests(registry(spark), AS_OF, 0).collect()
    assert len(hourly) == len(REGISTRY_ROWS) and {r["endpoint"] for r in hourly} == {"current"}


def _log(spark, rows):
    return spark.createDataFrame(rows, schemas.API_RESPONSES)


def test_zero_bound_routes_to_current_and_copies_count_once(spark):
    rows = [
        (1, "Aubeville", 1.0, 2.0, 0, 100, 200, "{}", ts(2026, 12, 1, 0, 0, 1)),
        (2, "Aubeville", 1.0, 2.0, 50, 100, 200, "{}", ts(2026, 12, 1, 0, 0, 2)),
        (2, "Aubeville", 1.0, 2.0, 50, 100, 200, "{}", ts(2026, 12, 1, 0, 0, 2)),
        (3, "Aubeville", 1.0, 2.0, None, None, 200, "{}", ts(2026, 12, 1, 0, 0, 3)),
    ]
    got = {r["call_id"]: r for r in rq.route_requests(_log(spark, rows)).collect()}
    assert len(got) == 3
    assert (got[1]["endpoint"], got[1]["window_start"]) == ("current", None)
    assert (got[2]["endpoint"], got[2]["window_start"], got[2]["window_end"]) == ("history", 50, 100)
    assert got[3]["endpoint"] == "current"


def test_failures_are_reported_not_landed(spark):
    rows = [
        (1, "Aubeville", 1.0, 2.0, None, None, 200, '{"list": []}', ts(2026, 12, 1, 0, 0, 1)),
        (2, "Aubeville", 1.0, 2.0, None, None, 401, '{"cod": 401}', ts(2026, 12, 1, 0, 0, 2)),
        (3, "Port Brume", 1.0, 2.0, None, None, 429, "Too many requests", ts(2026, 12, 1, 0, 0, 3)),
        (4, "Port Brume", 1.0, 2.0, None, None, None, None, ts(2026, 12, 1, 0, 0, 4)),
    ]
    split = {r["call_id"]: r for r in rq.split_responses(_log(spark, rows)).collect()}
    assert [split[i]["reason"] for i in (1, 2, 3, 4)] == [None, "http_401", "http_429", "timeout"]
    assert [split[i]["accepted"] for i in (1, 2, 3, 4)] == [True, False, False, False]
    assert [r["call_id"] for r in rq.land_documents(_log(spark, rows)).collect()] == [1]


def test_landing_keeps_same_second_calls_and_exact_bodies(spark, scratch):
    text = '{\n  "list": [ ]\n}'
    rows = [
        (1, "Port Brume", 1.0, 2.0, None, None, 200, text, ts(2026, 12, 1, 14, 58, 31, 120000)),
        (2, "PORT BRUME", 1.0, 2.0, None, None, 200, text, ts(2026, 12, 1, 14, 58, 31, 990000)),
        (3, "Port Brume ", 1.0, 2.0, None, None, 200, text, ts(2026, 12, 1, 14, 58, 32)),
    ]
    docs = rq.land_documents(_log(spark, rows))
    root = os.path.join(scratch, "raw")
    landing.append_landed(docs, root)
    got = {r["call_id"]: r for r in landing.read_landed(spark, root).collect()}
    assert got[1]["doc_name"] == got[2]["doc_name"] == "port_brume_20261201T145831.json"
    assert got[3]["slug"] == "port_brume_"
    assert got[1]["body"] == text
    assert got[2]["fetched_at"] == dt.datetime(2026, 12, 1, 14, 58, 31, 990000)


def test_backfill_calls_every_city_and_window_through_a_transport(spark, scratch):
    def stub():
        # Made-up answers: one reading per call, failures for one city.
        def call(request):
            if request["ville"] == "Céris":
                return 429, "slow down"
            p = request["params"]
            return 200, json.dumps({"coord": {"lon": float(p["lon"]), "lat": float(p["lat"])},
                                    "list": [{"main": {"aqi": 1}, "components": {"co": 1.0},
                                              "dt": int(p.get("start", 0))}]})
        return call

    root = os.path.join(scratch, "raw")
    run = backfill.run_backfill(spark, registry(spark), stub(), root, AS_OF, pause_seconds=0.0, parallel_calls=3)
    assert run.landed == 24
    assert run.failures.count() == 12
    landed = backfill.landed_documents(spark, root)
    assert {r["slug"] for r in landed.collect()} == {"aubeville", "port_brume"}
    assert landed.select("call_id").distinct().count() == 24
