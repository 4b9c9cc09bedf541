"""Jobs over a folder of small tables with expected rows, and what must make them fail."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import pandas as pd
import pytest

from airstar import schemas
from airstar.jobs import clean, star
from airstar.plans import clean as clean_plan
from airstar.sources import api
from airstar.sources import csv as csv_io
from tests.builders import REGISTRY_ROWS, body, doc, documents, entry, epoch, ts

H10, H11, H12 = (epoch(2026, 7, 29, h) for h in (10, 11, 12))
DAY = dt.date(2026, 7, 29)
CITIES = [(7, "Aubeville", "Norland", decimal.Decimal("45.000000"), decimal.Decimal("3.000000"))]
HOURS = [(40, DAY, 10, "Wednesday", False, 7, 2026), (41, DAY, 9, "Wednesday", False, 7, 2026)]
DOCS = [doc(1, "aubeville", ts(2026, 7, 29, 12), body(entry(H10, aqi=3, co=2.5), entry(H11, aqi=4))),
        doc(2, "port_brume", ts(2026, 7, 29, 12), body(entry(H10 + 60, aqi=1)))]


def _fact(id_fact, id_time, id_city, aqi, value):
    return (id_fact, id_time, id_city, aqi, *[decimal.Decimal(value)] * 8)


FACTS = [_fact(900, 40, 7, 1, "9.0000"), _fact(901, 41, 7, 2, "8.0000")]


@pytest.fixture()
def tables(spark, scratch):
    """Write a folder of tables; arguments replace the documents or the stored cities."""

    def write(docs=DOCS, cities=CITIES):
        for name, rows, schema in (
                ("raw_documents", docs, schemas.RAW_DOCUMENTS), ("city_registry", REGISTRY_ROWS, schemas.REGISTRY),
                ("wh_city", cities, schemas.DIM_CITY), ("wh_hour", HOURS, schemas.DIM_TIME), ("wh_fact", FACTS, schemas.FACT)):
            spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{scratch}/{name}.parquet")
        return scratch
    return write


def test_merged_dimensions_and_resolved_keys(spark, tables):
    folder = tables()
    cities = {r["name"]: r for r in star.merge_dim_city(spark, folder).collect()}
    assert tuple(cities["Aubeville"]) == CITIES[0]
    assert tuple(cities["Port Brume"])[1:] == ("Port Brume", "Sudmark", decimal.Decimal("-12.5"), decimal.Decimal("101.25"))
    assert len(cities) == 2 and cities["Port Brume"]["id_city"] > 7
    hours = {(r["date"], r["hour"]): r for r in star.merge_dim_time(spark, folder).collect()}
    assert [tuple(hours[DAY, h]) for h in (10, 9)] == HOURS
    assert tuple(hours[DAY, 11])[1:] == (DAY, 11, "Wednesday", False, 7, 2026) and len(hours) == 3
    by_city = {(r["ville"], r["date_heure"].hour): r["id_city"] for r in star.resolve_city_key(spark, folder).collect()}
    assert by_city == {("Aubeville", 10): 7, ("Aubeville", 11): 7, ("Port Brume", 10): cities["Port Brume"]["id_city"]}
    by_hour = {(r["ville"], r["hour"]): r["id_time"] for r in star.resolve_time_key(spark, folder).collect()}
    assert by_hour == {("Aubeville", 10): 40, ("Port Brume", 10): 40, ("Aubeville", 11): hours[DAY, 11]["id_time"]}


def test_upserted_facts_say_what_happened(spark, tables):
    folder = tables()
    got = {(r["name"], r["hour"]): r for r in star.upsert_facts(spark, folder).collect()}
    assert {k: r["change"] for k, r in got.items()} == {
        ("Aubeville", 10): "updated", ("Aubeville", 9): "kept", ("Aubeville", 11): "inserted", ("Port Brume", 10): "inserted"}
    assert (got["Aubeville", 10]["id_fact"], got["Aubeville", 9]["id_fact"]) == (900, 901)
    assert got["Aubeville", 10]["co"] == decimal.Decimal("2.5") and got["Aubeville", 10]["nh3"] == 1
    assert got["Aubeville", 9]["co"] == 8
    assert len({r["id_fact"] for r in got.values()}) == 4
    report = {r["table_name"]: tuple(r)[1:] for r in star.load_report(spark, folder).collect()}
    assert report == {"dim_city": (2, 1, 0), "dim_time": (2, 1, 0), "fact_aqi": (3, 2, 1)}


FAR = 10**12  # ids of a warehouse that numbers its rows in another range


def _ids(df):
    facts = {(r["name"], r["hour"]): r["id_fact"] for r in df.collect()}
    assert (facts["Aubeville", 10], facts["Aubeville", 9]) == (FAR + 900, FAR + 901)
    assert min(set(facts.values()) - {FAR + 900, FAR + 901}) > FAR + 901 and len(set(facts.values())) == len(facts)
    return len(facts)


def _readings(df):
    return sorted((r["name"], r["hour"], r["aqi"]) for r in df.collect())


LOADED_TWICE = [("Aubeville", 9, 2)] * 2 + [("Aubeville", 10, 3)] * 2 + [("Aubeville", 11, 4), ("Port Brume", 10, 1)]


def test_clean_run_report_counts_the_run(spark, tables):
    folder = tables([*DOCS, doc(3, "aubeville", ts(2026, 7, 29, 13), body(entry(H10))), doc(4, "tmp", ts(2026, 7, 29, 13), "{")])
    got = {(r["metric"], r["ville"]): r["value"] for r in star.clean_run_report(spark, folder).collect()}
    assert got == {("files", None): 4, ("entries", None): 4, ("rows_before_dedup", None): 4, ("rows_after_dedup", None): 3,
                   ("city_rows", "Aubeville"): 2, ("city_rows", "Port Brume"): 1}


def test_clashing_and_many_component_keys_survive_the_csv(spark, tables, scratch):
    keys = {"PM10": 3.5, "ville": 4.5, "bc": 5.5, "BC": 6.5, "pm2.5": 7.5}
    keys |= {f"k{i:04}": float(i) for i in range(1001)}
    folder = tables([doc(1, "aubeville", ts(2026, 7, 29, 12), body(entry(H10, **keys)))])
    row = star.write_clean_csv(spark, folder).collect()[0].asDict()
    assert len(row) == 14 + len(keys)
    assert (row["ville"], row["pm10"]) == ("Aubeville", 1.0)
    names = clean_plan.column_names(sorted(keys))
    assert {k: row[names[k]] for k in keys} == keys
    assert len({n.lower() for n in names.values()}) == len(keys)
    assert csv_io.read_clean_csv(spark, glob.glob(f"{spark.sparkContext.getCheckpointDir()[5:]}/airstar-clean-csv-*/aqi_clean")[0]
                                 ).columns == schemas.CLEAN_COLUMNS


# Deliberately damaged documents.
GOOD = body(entry(H10))
BROKEN = {"text behind": GOOD + " trailing", "two objects": GOOD + GOOD, "two with a comma": f"{GOOD},{GOOD}", "cut": GOOD[:-4],
          "empty": "", "a number": "5", "a list": "[1]"}


def test_unexpected_value_types_are_no_json_errors(spark, tables):
    text = body(entry(H10, aqi=3.0)).replace('"co": 1.0', '"co": 612')
    row = clean.flatten_readings(spark, tables([doc(1, "aubeville", ts(2026, 7, 29, 12), text)])).collect()[0]
    assert (row["aqi"], row["co"]) == (3, 612.0)


def test_a_load_leaves_no_intermediate_tables(spark, tables):
    folder, root = tables(), spark.sparkContext.getCheckpointDir()[5:]
    before = set(os.listdir(root))
    star.mean_aqi_after_load(spark, folder).collect()
    assert {n.rsplit("-", 1)[0] for n in set(os.listdir(root)) - before} == {"airstar-star"}


def test_answers_arrive_before_the_last_call(spark):
    called = []

    def transport(request):
        called.append(request["n"])
        return 200, "{}"

    requests = pd.DataFrame({"n": range(30), "url": "u", "params_json": "{}"})
    groups = api.answer_groups(requests, transport, 0, 1)
    assert len(next(groups)) == len(called) < 30
    assert sum(len(g) for g in groups) == 30 - api.ANSWERS_AT_ONCE
