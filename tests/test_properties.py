"""Properties: keep-last equals a brute-force pass, whatever the partitioning."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from airstar.operators import dedup as dd
from airstar.operators import readings as rd
from tests.builders import body, doc, documents, entry, registry, ts

BASE = int(ts(2026, 7, 29).timestamp())

# Made-up documents: a folder, a call minute, an optional stored call time,
# and entries at a few seconds of two hours, with small AQI values.
docs_strategy = st.lists(
    st.tuples(
        st.sampled_from(["aubeville", "ceris", "nowhere"]),
        st.integers(0, 5),
        st.booleans(),
        st.lists(st.tuples(st.sampled_from([0, 60, 3599, 3600, 5400]), st.integers(1, 5)), min_size=0, max_size=3),
    ),
    min_size=1, max_size=8,
)


def _rows(spec):
    rows = []
    for doc_id, (folder, minute, stored, entries) in enumerate(spec, start=1):
        called = ts(2026, 7, 29, 12, minute)
        text = body(*[entry(BASE + sec, aqi=aqi) for sec, aqi in entries])
        rows.append(doc(doc_id, folder, called if stored else None, text, name_time=called.replace(tzinfo=None)))
    return rows


def _brute_force(rows):
    slugs = {"aubeville": "Aubeville", "ceris": "Céris"}
    best = {}
    for doc_id, path, fetched, text in rows:
        folder = path.split("/")[1]
        if folder not in slugs:
            continue
        when = fetched or dt.datetime.strptime(path[-20:-5], "%Y%m%dT%H%M%S").replace(tzinfo=dt.timezone.utc)
        for pos, e in enumerate(json.loads(text)["list"]):
            key = (slugs[folder], e["dt"])
            rank = (when, doc_id, pos)
            if key not in best or rank > best[key][0]:
                best[key] = (rank, e["main"]["aqi"])
    per_second = {k: v[1] for k, v in best.items()}
    per_hour = {}
    for (ville, sec), aqi in per_second.items():
        h = (ville, sec // 3600)
        if h not in per_hour or sec > per_hour[h][0]:
            per_hour[h] = (sec, aqi)
    return per_second, {k: v[1] for k, v in per_hour.items()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(spec=docs_strategy, parts=st.integers(1, 5))
def test_keep_last_matches_brute_force(spark, spec, parts):
    rows = _rows(spec)
    docs = rd.documents(documents(spark, rows).repartition(parts))
    clean = dd.dedup_readings(rd.readings(docs, registry(spark)))
    got_second = {(r["ville"], int(r["date_heure"].replace(tzinfo=dt.timezone.utc).timestamp())): r["aqi"]
                  for r in clean.collect()}
    got_hour = {(r["ville"], int(r["date_heure"].replace(tzinfo=dt.timezone.utc).timestamp()) // 3600): r["aqi"]
                for r in dd.latest_per_hour(clean).collect()}
    want_second, want_hour = _brute_force(rows)
    assert got_second == want_second
    assert got_hour == want_hour
