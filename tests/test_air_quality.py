"""Guideline days and index checks against a plain pass over the facts; rescue of misnamed folders."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from airstar.jobs import reports as report_jobs
from airstar.operators import air_quality as aq
from tests.builders import  documents, entry


def _guideline_days(facts):
    """``facts``: (name, country, date, hour) to a row with the pollutants."""
    found = Counter()
    days = defaultdict(set)
    for name, country, date, hour in facts:
        days[(name, country, date)].add(hour)
    for (name, country, date) in days:
        for p, limit in aq.DAILY_LIMITS.items():
            if p == "o3":
                values = []
                for h in range(24):
                    ends = dt.datetime.combine(date, dt.time(h))
                    span = [ends - dt.timedelta(hours=k) for k in range(8)]
                    held = [v for t in span if (r := facts.get((name, country, t.date(), t.hour))) and (v := r["o3"]) is not None]
                    if len(held) >= 6:
                        values.append((sum(held), len(held)))
                n, over = len(values), any(s > limit * k for s, k in values)
            else:
                held = [v for h in days[(name, country, date)] if (v := facts[(name, country, date, h)][p]) is not None]
                n, over = len(held), sum(held) > limit * len(held)
            if n >= 18:
                found[(name, country, date.year, p, "days")] += 1
                found[(name, country, date.year, p, "over")] += over
    return {(*k[:4], n, found[(*k[:4], "over")]) for k, n in found.items() if k[4] == "days"}


def test_guideline_days_equal_a_plain_pass(spark, small):
    facts = {(r["name"], r["country"], r["date"], r["hour"]): r for r in report_jobs.star_join(spark, small).collect()}
    got = report_jobs.guideline_days(spark, small).collect()
    assert len(got) > 50 and {tuple(r) for r in got} == _guideline_days(facts)


def test_ozone_reaches_into_the_night_before_and_over_gaps(spark):
    rng = random.Random(1)
    first, facts = dt.datetime(2026, 12, 30), {}
    for h in range(96):
        t = first + dt.timedelta(hours=h)
        if rng.random() < 0.88 and t.date() != dt.date(2027, 1, 1):
            row = {p: rng.choice([None] + [Decimal(limit) + rng.choice([-1, 0, 1])] * 9) for p, limit in aq.DAILY_LIMITS.items()}
            facts[("A", "X", t.date(), t.hour)] = row
    star = spark.createDataFrame([(*k, *(r[p] for p in aq.DAILY_LIMITS)) for k, r in facts.items()],
                                 "name string, country string, date date, hour short, " + ", ".join(f"{p} decimal(10,4)" for p in aq.DAILY_LIMITS))
    want = _guideline_days(facts)
    assert {tuple(r) for r in aq.guideline_days(star).collect()} == want and want
    assert aq.guideline_days(star.where("false")).count() == 0


def test_index_follows_from_the_pollutants(spark, tiny):
    want = set()
    for r in report_jobs.star_join(spark, tiny).collect():
        levels = {p: 1 + sum(r[p] >= b for b in bounds) for p, bounds in aq.LEVEL_BOUNDS.items() if r[p] is not None}
        if levels and r["aqi"] != (level := max(levels.values())):
            want.add((r["id_fact"], r["aqi"], level, ",".join(sorted(p for p, own in levels.items() if own == level))))
    got = report_jobs.recheck_aqi(spark, tiny).select("id_fact", "aqi", "level", "drivers").collect()
    assert {tuple(r) for r in got} == want and want
