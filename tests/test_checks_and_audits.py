"""Checks find planted violations; audits find planted anomalies."""

from __future__ import annotations

import datetime as dt
from airstar.operators import audits as au
from airstar.operators import readings as rd
from tests.builders import body, doc, documents, entry, epoch, registry, ts


def _star(spark):
    cities = spark.createDataFrame(
        [(1, "Aubeville", "Norland", 45.0, 3.0), (1, "Port Brume", "Sudmark", 1.0, 2.0),
         (2, "Port Brume", "Sudmark", 1.0, 2.0)],
        "id_city long, name string, country string, latitude double, longitude double")
    hours = spark.createDataFrame(
        [(10, dt.date(2026, 7, 29), 10), (11, dt.date(2026, 7, 29), 10)], "id_time long, date date, hour int")
    facts = spark.createDataFrame(
        [(100, 10, 1), (100, 11, 1), (101, 10, 1), (102, 99, 7)], "id_fact long, id_time long, id_city long")
    return cities, hours, facts


def test_duplicates_are_byte_exact_and_same_second_names_are_found(spark):
    text = body(entry(epoch(2026, 7, 29, 10)))
    rows = [
        doc(1, "aubeville", ts(2026, 7, 29, 10, 0, 1), text),
        doc(2, "aubeville", ts(2026, 7, 29, 10, 0, 1, 500), text),
        doc(3, "aubeville", ts(2026, 7, 29, 11), text + " "),
        doc(4, "ceris", ts(2026, 7, 29, 12), text),
    ]
    docs = rd.documents(documents(spark, rows))
    dups = [tuple(r) for r in au.duplicate_documents(docs).collect()]
    assert dups == [("aubeville", 2, 1, 2, len(text))]
    names = au.same_second_names(docs).collect()
    assert [(r["n_docs"], r["first_fetched_at"], r["last_fetched_at"]) for r in names] == [
        (2, dt.datetime(2026, 7, 29, 10, 0, 1), dt.datetime(2026, 7, 29, 10, 0, 1, 500))]


def test_late_readings_and_conflicts(spark):
    h = epoch(2026, 7, 29, 10)
    rows = [
        doc(1, "aubeville", ts(2026, 7, 29, 11), body(entry(h + 3000, aqi=3))),
        doc(2, "aubeville", ts(2026, 7, 29, 12), body(entry(h + 300, aqi=2), entry(h + 3000, aqi=4))),
        doc(3, "aubeville", ts(2026, 7, 29, 9), body(entry(h + 3000, aqi=3))),
    ]
    readings = rd.readings(rd.documents(documents(spark, rows)), registry(spark))
    late = [(r["doc_id"], r["position"]) for r in au.late_readings(readings).collect()]
    assert late == [(2, 0)]
    conflicts = au.reading_conflicts(readings).collect()
    assert [(r["n_readings"], r["n_versions"], r["winner_doc_id"]) for r in conflicts] == [(3, 2, 2)]


def test_history_coverage_counts_missing_hours(spark):
    h = epoch(2026, 7, 29, 0)
    rows = [doc(1, "aubeville", ts(2026, 7, 30), body(entry(h), entry(h + 3600), entry(h + 3600),
                                                    entry(h + 4 * 3600 + 59)))]
    parsed = rd.parse_documents(rd.known_documents(rd.documents(documents(spark, rows)), registry(spark)), strict=False)
    row = au.backfill_window_coverage(parsed).collect()[0]
    assert (row["n_entries"], row["n_distinct"], row["expected_hours"], row["missing_hours"]) == (4, 3, 5, 2)


def test_coordinate_drift_uses_a_strict_decimal_bound(spark):
    t = epoch(2026, 7, 29, 10)
    rows = [doc(1, "aubeville", ts(2026, 7, 29, 10), body(entry(t), lon=3.5679, lat=45.1234)),
            doc(2, "aubeville", ts(2026, 7, 29, 10), body(entry(t), lon=3.5680, lat=45.1234))]
    parsed = rd.parse_documents(rd.known_documents(rd.documents(documents(spark, rows)), registry(spark)), strict=False)
    got = [(r["doc_id"], round(r["max_delta"], 6)) for r in au.coord_drift(parsed).collect()]
    assert got == [(2, 0.0002)]
