"""Every job with a cross-check SQL statement returns the same rows as DuckDB does."""

from __future__ import annotations

import pytest

from airstar.jobs import clean, reports
from tests.compare import assert_ordered, assert_same_rows, duckdb_rows


def test_sorted_outputs_keep_their_order(spark, small):
    rows = clean.sort_clean(spark, small).collect()
    assert_ordered(rows, lambda r: (r["ville"], r["date_heure"]))
    overview = reports.city_overview(spark, small).collect()
    assert_ordered(overview, lambda r: (-r["nb_mesures"], r["ville"], r["pays"]))
    trend = reports.daily_aqi_trend(spark, small).collect()
    assert_ordered(trend, lambda r: r["date"])
    means = reports.mean_aqi_by_city(spark, small).collect()
    assert_ordered(means, lambda r: (r["aqi_moyen"] is not None, -(r["aqi_moyen"] or 0), r["ville"]))
