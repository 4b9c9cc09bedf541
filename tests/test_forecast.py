"""The day-ahead forecast: better than yesterday's value, blind to what comes later, defined for short histories."""

from __future__ import annotations

import datetime as dt
import math
import random

from airstar.operators import forecast as fo

LAST = 494_000  # hours since 1970


def _readings(spark, days):
    """Made-up values with a daily cycle and noise, with some hours missing."""
    rng = random.Random(9)
    start = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(city, start + dt.timedelta(hours=h, minutes=7), base * (1 + 0.4 * math.sin(h * math.pi / 12)) + rng.gauss(0, 4))
            for city, base in (("A", 20.0), ("B", 60.0)) for h in range(LAST - days * 24 + 1, LAST + 1) if rng.random() < 0.95 or h == LAST]
    return spark.createDataFrame(rows + [("C", start + dt.timedelta(hours=LAST), None)], "ville string, date_heure timestamp, pm2_5 double")


def _forecasts(rows, model):
    return {(r["ville"], r["hour"]): r for r in fo.forecast(rows, model, LAST).collect()}


def test_forecast_beats_the_value_a_day_before_and_uses_nothing_later(spark, scratch):
    latest = _readings(spark, 40)
    rows = fo.day_ahead(latest)
    model = fo.learn(rows, LAST)
    error = fo.errors(fo.forecast(rows, model, LAST)).first()
    assert error["forecast_error"] < 0.95 * error["day_before_error"] and error["n_hours"] > 250

    model.write().save(f"{scratch}/model")
    found = _forecasts(rows, type(model).load(f"{scratch}/model"))
    cut = f"unix_seconds(date_heure) < {(LAST - 48) * 3600}"
    later = latest.where(cut).unionByName(latest.where(f"not {cut}").selectExpr("ville", "date_heure", "pm2_5 * 9 AS pm2_5"))
    changed_rows = fo.day_ahead(later)
    changed = _forecasts(changed_rows, fo.learn(changed_rows, LAST))
    early = [k for k in found if (k[1] - dt.datetime(1970, 1, 1)).total_seconds() / 3600 < LAST - 24]
    assert len(early) > 200 and all(abs(found[k]["forecast"] - changed[k]["forecast"]) < 1e-9 for k in early)
    assert found.keys() == changed.keys() and max(k[1] for k in found) == dt.datetime(1970, 1, 1) + dt.timedelta(hours=LAST + 24)


def test_short_history_gives_the_value_a_day_before(spark):
    rows = fo.day_ahead(_readings(spark, 3))
    assert fo.learn(rows, LAST) is None
    found = fo.forecast(rows, None, LAST).collect()
    assert found and all(r["forecast"] == max(r["day_before"], 0) for r in found)
    assert fo.forecast(rows.where("false"), None, LAST).count() == 0
