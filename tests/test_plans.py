"""Plan shape: JVM-side evaluation, partitioned windows, pruned scans, broadcast dimensions."""

from __future__ import annotations

from airstar.jobs import audits, clean, reports, star


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_clean_load_or_reports(spark, small):
    for df in [clean.dedup_readings(spark, small), clean.latest_per_hour(spark, small),
               star.project_facts(spark, small), reports.mean_aqi_by_city(spark, small),
               audits.late_readings(spark, small), audits.validate_raw_documents(spark, small)]:
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_windows_over_readings_are_partitioned_by_city_and_time(spark, small):
    plan = _plan(clean.latest_per_hour(spark, small))
    assert "SinglePartition" not in plan
    assert "WindowGroupLimit" in plan  # the partial limit runs before the shuffle


def test_report_scans_read_only_needed_columns_and_broadcast_dimensions(spark, small):
    plan = _plan(reports.daily_aqi_trend(spark, small))
    assert "BroadcastHashJoin" in plan
    fact_scan = [ln for ln in plan.splitlines() if "wh_fact.parquet" in ln][0]
    assert "co:" not in fact_scan and "aqi" in fact_scan
    city_scan = [ln for ln in plan.splitlines() if "wh_city.parquet" in ln][0]
    assert "EqualTo(name,Velmarra)" in city_scan


def test_each_body_is_parsed_once(spark, small):
    for df in [clean.explode_entries(spark, small), audits.coord_drift(spark, small),
               audits.validate_raw_documents(spark, small), clean.flatten_readings(spark, small)]:
        assert _plan(df).count("from_json(") <= 1
