"""Episodes, drivers, revisions, gap plans and imports on small tables with expected rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

from airstar import schemas
from airstar.operators import facts as fx
from airstar.operators import reports as rp
from airstar.operators import requests as rq
from tests.builders import  documents, entry, epoch, registry, ts


def _star(spark, rows):
    """Rows (name, date, hour, aqi, pm2_5)."""
    return spark.createDataFrame(
        [(n, "X", d, h, a, None if p is None else decimal.Decimal(p)) for n, d, h, a, p in rows],
        "name string, country string, date date, hour short, aqi short, pm2_5 decimal(10,4)")


def test_episodes_cross_midnight_and_end_at_gaps(spark):
    last, first = dt.date(2026, 12, 31), dt.date(2027, 1, 1)
    rows = [("A", last, 22, 4, "1"), ("A", last, 23, 5, None), ("A", first, 0, 4, "7"), ("A", first, 1, 3, "9"),
            ("A", first, 2, 4, None), ("A", first, 4, 4, "2"), ("A", first, 5, None, "8"), ("B", first, 5, 4, "3")]
    got = {tuple(r) for r in rp.pollution_episodes(_star(spark, rows)).collect()}
    at = lambda d, h: dt.datetime.combine(d, dt.time(h))
    assert got == {
        ("A", "X", at(last, 22), at(first, 0), 3, 5, decimal.Decimal(7)), ("A", "X", at(first, 2), at(first, 2), 1, 4, None),
        ("A", "X", at(first, 4), at(first, 4), 1, 4, decimal.Decimal(2)), ("B", "X", at(first, 5), at(first, 5), 1, 4, decimal.Decimal(3))}


def test_correlations_use_only_complete_pairs(spark):
    rows = [("A", i, v) for i, v in ((1, 2.0), (2, 3.0), (3, 7.0), (None, 90.0), (5, None))] + [("B", 2, 1.0), ("B", 2, 5.0)]
    star = spark.createDataFrame([(n, a, *[v] * 8) for n, a, v in rows],
                                 "name string, aqi short, " + ", ".join(f"{p} double" for p in schemas.POLLUTANTS))
    got = {(r["ville"], r["pollutant"]): (r["n_hours"], r["correlation"]) for r in rp.pollutant_drivers(star).collect()}
    assert len(got) == 16
    assert got["A", "co"][0] == 3 and math.isclose(got["A", "co"][1], 5 / math.sqrt(2 * 14))
    assert got["B", "nh3"] == (2, None)


def test_revisions_list_only_changed_measures(spark):
    one = decimal.Decimal("1.0000")
    before = spark.createDataFrame([(5, 1, 2, 3, *[one] * 7, None), (6, 1, 3, 3, *[one] * 8)], schemas.FACT)
    after = spark.createDataFrame([(5, 1, 2, 4, None, *[one] * 7, "updated"), (6, 1, 3, 9, *[one] * 8, "kept")],
                                  f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in schemas.FACT.fields)}, change string")
    got = {(r["id_fact"], r["measure"], r["old_value"], r["new_value"]) for r in fx.revisions(before, after).collect()}
    assert got == {(5, "aqi", 3, 4), (5, "co", one, None), (5, "nh3", None, one)}


def test_gap_plan_counts_missing_hours_per_window(spark):
    end = epoch(2026, 12, 1) // 3600
    held = [("aubeville", h) for h in range(end - 720, end)] + [("aubeville", end - 721)] * 2 + [("port_brume", end - 1), ("tmp", end - 2)]
    got = {(r["slug"], r["window_end"] // 3600 - end): r["missing_hours"] for r in rq.plan_gap_backfill(
        registry(spark), spark.createDataFrame(held, "slug string, hour long"), ts(2026, 12, 1), 2).collect()}
    assert got == {("aubeville", -720): 719, ("port_brume", 0): 719, ("port_brume", -720): 720, ("ceris", 0): 720, ("ceris", -720): 720}
