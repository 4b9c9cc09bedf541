"""Loading the star: insert-only dimensions, upserted facts, stable keys, refusals."""

from __future__ import annotations

import decimal
import os

import pytest
from pyspark.sql import functions as F

from airstar import schemas
from airstar.functions import columns as fc
from airstar.operators import reports as rp
from airstar.operators import readings as rd
from airstar.operators.keys import number_rows
from airstar.plans import clean as clean_plan
from airstar.session import Scratch
from airstar.sources import tables
from tests.builders import REGISTRY_ROWS, documents, entry, registry


def _clean(spark, rows, reg_rows=REGISTRY_ROWS):
    return clean_plan.build_clean(rd.documents(documents(spark, rows)), registry(spark, reg_rows), Scratch(spark)).clean


def _snapshot(wh):
    return (sorted(wh.dim_city().collect()), sorted(wh.dim_time().collect()), sorted(wh.fact_aqi().collect()))


def test_exact_means_round_half_away_from_zero(spark):
    star = spark.createDataFrame(
        [("A", 1), ("A", 1), ("A", 1), ("A", 2), ("A", 2), ("A", 1), ("A", 2), ("A", 1)] +
        [("B", None)], "name string, aqi smallint")
    star = star.withColumn("country", F.lit("X"))
    got = {r["ville"]: r["aqi_moyen"] for r in rp.mean_aqi_by_city(star).collect()}
    assert got["A"] == decimal.Decimal("1.38")
    assert got["B"] is None
    assert rp.mean_aqi_by_city(star).collect()[0]["ville"] == "B"
    vals = spark.createDataFrame([("C", decimal.Decimal("1.0050")), ("C", decimal.Decimal("1.0050"))],
                                 "name string, no2 decimal(10,4)")
    got = vals.groupBy("name").agg(fc.exact_mean("no2").alias("m")).collect()[0]["m"]
    assert got == decimal.Decimal("1.01")


def test_new_ids_are_unique_after_the_base_and_independent_of_partitioning(spark):
    df = spark.range(0, 500).select(F.col("id").cast("string").alias("k"))
    a = {r["k"]: r["x"] for r in number_rows(df, ["k"], "x", 1000).collect()}
    b = {r["k"]: r["x"] for r in number_rows(df.repartition(7), ["k"], "x", 1000).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1001, 1501))


def _four_places(x):
    if x is None:
        return None
    return decimal.Decimal(repr(float(x))).quantize(decimal.Decimal("0.0001"), rounding=decimal.ROUND_HALF_UP)


def test_load_matches_a_brute_force_upsert(spark, tiny):
    """Stored facts, overwritten by the latest reading of each city-hour, computed independently."""
    from airstar.jobs import clean as clean_jobs
    from airstar.jobs import reports as report_jobs
    from airstar.jobs import star as star_jobs
    from tests.compare import duckdb_rows

    cols, stored = duckdb_rows(tiny, report_jobs.STAR_JOIN_SQL)
    expected = {}
    for r in stored:
        row = dict(zip(cols, r))
        expected[(row["name"], row["country"], row["date"], row["hour"])] = tuple(
            row[m] for m in schemas.MEASURES)
    cols, latest = duckdb_rows(tiny, clean_jobs.LATEST_PER_HOUR_SQL)
    for r in latest:
        row = dict(zip(cols, r))
        key = (row["ville"], row["pays"], row["date"], row["hour"])
        expected[key] = (row["aqi"],) + tuple(_four_places(row[p]) for p in schemas.POLLUTANTS)
    got = star_jobs.load_warehouse(spark, tiny).collect()
    actual = {(r["name"], r["country"], r["date"], r["hour"]): tuple(r[m] for m in schemas.MEASURES) for r in got}
    assert actual == expected
    assert len({r["id_fact"] for r in got}) == len(got)


def test_new_keys_are_the_same_on_every_rerun(spark, tiny):
    from airstar.jobs import star as star_jobs

    first = sorted(tuple(r) for r in star_jobs.assign_keys(spark, tiny).collect())
    second = sorted(tuple(r) for r in star_jobs.assign_keys(spark, tiny).collect())
    assert first == second
    stored = {r["id_city"] for r in tables.wh_city(spark, tiny).collect()}
    new_city_ids = [r[2] for r in first if r[0] == "city" and r[3]]
    assert new_city_ids and not stored & set(new_city_ids)
    assert len({(r[0], r[2]) for r in first}) == len(first)


def test_rebuilt_star_holds_exactly_the_projected_hourly_facts(spark, tiny):
    from airstar.jobs import star as star_jobs
    from tests.compare import assert_same_rows, duckdb_rows

    cols, want = duckdb_rows(tiny, star_jobs.PROJECT_FACTS_SQL)
    got = star_jobs.rebuild_star(spark, tiny).select(*cols).collect()
    assert_same_rows(got, want, "rebuild_star")
