"""Small hand-built inputs: a registry, landed documents and star tables.

All cities, coordinates and readings here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from airstar import schemas

UTC = dt.timezone.utc

REGISTRY_ROWS = [
    ("aubeville", "Aubeville", "Norland", 45.1234, 3.5678),
    ("port_brume", "Port Brume", "Sudmark", -12.5, 101.25),
    ("ceris", "Céris", "Norland", 60.0, -20.0),
]


def ts(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=UTC)


def epoch(*args) -> int:
    return int(ts(*args).timestamp())


def registry(spark: SparkSession, rows=REGISTRY_ROWS) -> DataFrame:
    return spark.createDataFrame(rows, schemas.REGISTRY)


def entry(dt_epoch, aqi=2, lon=None, **components) -> dict:
    comps = {p: 1.0 for p in schemas.POLLUTANTS}
    comps.update(components)
    comps = {k: v for k, v in comps.items() if v != "absent"}
    e = {"main": {"aqi": aqi} if aqi != "absent" else {}, "components": comps, "dt": dt_epoch}
    return e


def body(*entries, lon=3.5678, lat=45.1234, indent=None) -> str:
    return json.dumps({"coord": {"lon": lon, "lat": lat}, "list": list(entries)}, indent=indent)


def doc(doc_id, folder, fetched, text, name_time=None) -> tuple:
    """A raw_documents row; the name carries ``name_time`` (else ``fetched``) to the second."""
    stamp = (name_time or fetched).strftime("%Y%m%dT%H%M%S")
    return (doc_id, f"raw/{folder}/{folder}_{stamp}.json", fetched, text)


def documents(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, schemas.RAW_DOCUMENTS)
