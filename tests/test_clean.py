"""The clean step: parsing, registry lookup, keep-last rules, UTC calendar, CSV."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from airstar.operators import dedup as dd
from airstar.operators import dimensions as dims
from airstar.operators import readings as rd
from airstar.plans import clean as clean_plan
from airstar.session import Scratch
from airstar.sources import csv as csv_io
from tests.builders import body, doc, documents, entry, epoch, registry, ts


def _readings(spark, rows):
    return rd.readings(rd.documents(documents(spark, rows)), registry(spark))


def test_later_fetch_wins_and_whole_row_is_kept(spark):
    t = epoch(2026, 7, 29, 10, 0, 0)
    rows = [
        doc(1, "aubeville", ts(2026, 7, 29, 10, 1), body(entry(t, aqi=1, co=5.0))),
        doc(2, "aubeville", ts(2026, 7, 29, 10, 2), body(entry(t, aqi=3, co="absent"))),
        # Same document time as doc 2 but a greater doc_id: it wins.
        doc(3, "aubeville", ts(2026, 7, 29, 10, 2), body(entry(t, aqi=4, co="absent"), entry(t, aqi=5))),
    ]
    clean = dd.dedup_readings(_readings(spark, rows)).collect()
    assert len(clean) == 1
    winner = clean[0]
    assert (winner["doc_id"], winner["position"], winner["aqi"]) == (3, 1, 5)
    assert winner["co"] == 1.0


def test_name_time_orders_documents_without_fetched_at(spark):
    t = epoch(2026, 7, 29, 10, 0, 0)
    rows = [
        doc(5, "aubeville", None, body(entry(t, aqi=1)), name_time=dt.datetime(2026, 7, 29, 11, 0, 0)),
        doc(6, "aubeville", None, body(entry(t, aqi=2)), name_time=dt.datetime(2026, 7, 29, 10, 30, 0)),
    ]
    clean = dd.dedup_readings(_readings(spark, rows)).collect()
    assert [r["aqi"] for r in clean] == [1]


def test_latest_reading_of_the_hour_wins_with_its_nulls(spark):
    rows = [
        doc(1, "aubeville", ts(2026, 7, 29, 11), body(
            entry(epoch(2026, 7, 29, 10, 5), aqi=1, pm10=7.0),
            entry(epoch(2026, 7, 29, 10, 50), aqi=3, pm10="absent"))),
    ]
    clean = dd.dedup_readings(_readings(spark, rows))
    assert clean.count() == 2
    facts = dd.latest_per_hour(clean).collect()
    assert len(facts) == 1
    assert facts[0]["aqi"] == 3 and facts[0]["pm10"] is None
    assert facts[0]["hour"] == 10


def test_registry_coordinates_and_exact_folder_match(spark):
    t = epoch(2026, 7, 29, 10)
    rows = [
        doc(1, "aubeville", ts(2026, 7, 29, 10), body(entry(t), lon=99.0, lat=-9.0)),
        doc(2, "Aubeville", ts(2026, 7, 29, 10), body(entry(t))),
        doc(3, "aubeville_", ts(2026, 7, 29, 10), "{truncated"),
    ]
    got = _readings(spark, rows).collect()
    assert len(got) == 1
    assert (got[0]["latitude"], got[0]["longitude"]) == (45.1234, 3.5678)
    unknown = rd.unknown_documents(rd.documents(documents(spark, rows)), registry(spark))
    assert sorted(r["doc_id"] for r in unknown.collect()) == [2, 3]


def test_missing_null_or_empty_list_gives_no_readings(spark):
    rows = [
        doc(1, "aubeville", ts(2026, 7, 29, 10), '{"coord": {"lon": 1, "lat": 2}}'),
        doc(2, "aubeville", ts(2026, 7, 29, 10), '{"list": null}'),
        doc(3, "aubeville", ts(2026, 7, 29, 10), '{"list": []}'),
    ]
    assert _readings(spark, rows).count() == 0


@pytest.mark.parametrize("text", [
    '{"list": [{"main": {"aqi": 1}, "components": {"co": 1.0}, "dt": 1',  # truncated
    'not json at all',
    '{"list": [{"main": {"aqi": 1}, "components": {"co": 1.0}}]}',  # entry without dt
    '{"list": [{"main": {"aqi": 1}, "dt": 100}]}',  # entry without components
])
def test_bad_document_in_known_folder_fails_the_run(spark, text):
    rows = [doc(1, "aubeville", ts(2026, 7, 29, 10), text)]
    with pytest.raises(PySparkException):
        _readings(spark, rows).collect()


def test_extra_keys_reach_clean_table_only_and_outliers_stay(spark, scratch):
    t = epoch(2026, 7, 29, 10)
    rows = [doc(1, "aubeville", ts(2026, 7, 29, 10), body(entry(t, aqi=9, pm1=4.5, co=612)))]
    run = clean_plan.build_clean(rd.documents(documents(spark, rows)), registry(spark), Scratch(spark),
                                 csv_path=os.path.join(scratch, "clean"))
    published = run.published()
    assert published.columns[-1] == "pm1"
    row = published.collect()[0]
    assert (row["aqi"], row["pm1"], row["co"]) == (9, 4.5, 612.0)
    assert "pm1" not in clean_plan.clean_readings(
        rd.documents(documents(spark, rows)), registry(spark)).columns[:14]


def test_calendar_is_utc_whatever_the_session_zone(spark):
    rows = [doc(1, "aubeville", ts(2026, 8, 1), body(
        entry(epoch(2026, 7, 31, 23, 59, 59)), entry(epoch(2026, 8, 1, 0, 0, 0))))]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        hours = dims.time_dimension(dd.dedup_readings(_readings(spark, rows))).orderBy("date").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [(str(h["date"]), h["hour"], h["day_of_week"], h["is_weekend"]) for h in hours] == [
        ("2026-07-31", 23, "Friday", False), ("2026-08-01", 0, "Saturday", True)]


def test_csv_round_trip_and_empty_input_keeps_output(spark, scratch):
    t = epoch(2026, 7, 29, 10)
    rows = [doc(1, "aubeville", ts(2026, 7, 29, 10), body(entry(t, no2=0.0001, pm10=None))),
            doc(2, "ceris", ts(2026, 7, 29, 10), body(entry(t + 60, so2=1e-7)))]
    path = os.path.join(scratch, "clean")
    run = clean_plan.build_clean(rd.documents(documents(spark, rows)), registry(spark), Scratch(spark), csv_path=path)
    assert run.wrote_csv
    back = csv_io.read_clean_csv(spark, path)
    assert sorted(back.collect()) == sorted(run.published().select(*back.columns).collect())
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert "2026-07-29 10:00:00+00:00" in text
    lines = [ln for ln in text.splitlines() if not ln.startswith("ville,")]
    assert [ln.split(",")[0] for ln in lines] == ["Aubeville", "Céris"]
    before = sorted(os.listdir(path))
    empty = clean_plan.build_clean(rd.documents(documents(spark, rows[:0])), registry(spark), Scratch(spark), csv_path=path)
    assert not empty.wrote_csv and sorted(os.listdir(path)) == before


def test_utc_date_of_naive_input_stays_fixed(spark):
    df = spark.createDataFrame([(ts(2026, 7, 31, 23, 59, 59),)], "t timestamp")
    from airstar.functions import columns as fc
    row = df.select(fc.utc_date("t").alias("d"), fc.utc_hour("t").alias("h"),
                    F.date_format(fc.utc_date("t"), "yyyy-MM-dd").alias("s")).collect()[0]
    assert (str(row["d"]), row["h"]) == ("2026-07-31", 23)


def test_one_file_per_call_layout_reads_whole_pretty_files(spark, scratch):
    from airstar.sources import landing

    t = epoch(2026, 7, 29, 14, 59)
    for folder, stamp, aqi in [("aubeville", "20260729T151500", 2), ("aubeville", "20260729T160001", 3),
                               ("tmp", "20260729T150000", 1)]:
        os.makedirs(os.path.join(scratch, folder), exist_ok=True)
        with open(os.path.join(scratch, folder, f"{folder}_{stamp}.json"), "w") as fh:
            fh.write(body(entry(t, aqi=aqi), indent=2))
    docs = landing.read_document_files(spark, scratch)
    assert docs.count() == 3
    clean = dd.dedup_readings(rd.readings(rd.documents(docs), registry(spark))).collect()
    assert [(r["ville"], r["aqi"]) for r in clean] == [("Aubeville", 3)]
    scanned = {r["slug"]: r for r in rd.scan_documents(rd.documents(docs)).collect()}
    assert scanned["tmp"]["parsed"] and scanned["tmp"]["n_entries"] == 1
    assert scanned["aubeville"]["fetched_at"].year == 2026
