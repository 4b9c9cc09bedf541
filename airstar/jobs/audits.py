"""Audit jobs over the landed documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airstar.operators import audits as au
from airstar.operators import checks as ck
from airstar.operators import readings as rd
from airstar.plans import clean as clean_plan
from airstar.session import Scratch, prepare, work_dir
from airstar.sources import tables


def _docs(spark: SparkSession, folder: str):
    prepare(spark)
    return rd.documents(tables.raw_documents(spark, folder)), tables.city_registry(spark, folder)


def _parsed_known(spark: SparkSession, folder: str) -> DataFrame:
    docs, registry = _docs(spark, folder)
    return rd.parse_documents(rd.known_documents(docs, registry), strict=False)


def extra_component_keys(spark: SparkSession, folder: str) -> DataFrame:
    return au.extra_component_keys(rd.readings(*_docs(spark, folder)))


def coord_drift(spark: SparkSession, folder: str) -> DataFrame:
    return au.coord_drift(_parsed_known(spark, folder))


def reading_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return au.reading_conflicts(rd.readings(*_docs(spark, folder)))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    docs, _ = _docs(spark, folder)
    return au.duplicate_documents(docs)


def same_second_names(spark: SparkSession, folder: str) -> DataFrame:
    docs, _ = _docs(spark, folder)
    return au.same_second_names(docs)


def late_readings(spark: SparkSession, folder: str) -> DataFrame:
    return au.late_readings(rd.readings(*_docs(spark, folder)))


def backfill_window_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return au.backfill_window_coverage(_parsed_known(spark, folder))


def validate_raw_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents a clean run cannot use or uses with gaps, written to quarantine, one reason each."""
    docs, registry = _docs(spark, folder)
    problems = ck.document_problems(docs, registry)
    path = f"{work_dir(spark, 'quarantine')}/documents"
    ck.write_quarantine(problems.select("doc_id", "path", "folder", "fetched_at", "body",
                                        "problem", "severity"), path)
    return spark.read.parquet(path).select("doc_id", "path", "problem", "severity")


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """What each stage of a clean-and-load run saw, from files to rows offered to each table."""
    from airstar.operators import dedup as dd
    from airstar.operators import dimensions as dims

    docs, registry = _docs(spark, folder)
    files = docs.count()
    unknown = rd.unknown_documents(docs, registry).count()
    run = clean_plan.build_clean(docs, registry, Scratch(spark, "stage-counts"))
    counts = {
        "files": files,
        "unknown_files": unknown,
        "known_files": files - unknown,
        "entries": run.counts["entries"],
        "clean_rows": run.counts["clean_rows"],
        "facts": dd.latest_per_hour(run.clean).count(),
        "dim_city_rows": dims.city_dimension(run.clean).count(),
        "dim_time_rows": dims.time_dimension(run.clean).count(),
    }
    rows = [(k, int(v)) for k, v in counts.items()]
    return spark.createDataFrame(rows, "metric string, value bigint")


# Cross-check SQL (DuckDB) over the same tables, used by the tests.
def _readings_sql() -> str:
    from airstar.jobs.clean import READINGS_SQL

    return READINGS_SQL


COORD_DRIFT_SQL = """
WITH known AS (
  SELECT d.doc_id, r.slug, r.longitude, r.latitude,
         CASE WHEN json_valid(d.body) THEN json_extract(d.body, '$.coord.lon')::DOUBLE END AS lon,
         CASE WHEN json_valid(d.body) THEN json_extract(d.body, '$.coord.lat')::DOUBLE END AS lat
  FROM raw_documents d JOIN city_registry r ON split_part(d.path, '/', 2) = r.slug),
deltas AS (
  SELECT *, abs(lon::DECIMAL(24,12) - longitude::DECIMAL(24,12)) AS d_lon,
            abs(lat::DECIMAL(24,12) - latitude::DECIMAL(24,12)) AS d_lat
  FROM known WHERE lon IS NOT NULL AND lat IS NOT NULL)
SELECT doc_id, slug, lon, lat, longitude, latitude, greatest(d_lon, d_lat)::DOUBLE AS max_delta
FROM deltas WHERE d_lon > 0.0001 OR d_lat > 0.0001
"""

READING_CONFLICTS_SQL = f"""
WITH readings AS ({_readings_sql()}),
keyed AS (
  SELECT *, concat_ws('|', coalesce(aqi::VARCHAR, '-'), coalesce(co::VARCHAR, '-'), coalesce(no::VARCHAR, '-'),
                      coalesce(no2::VARCHAR, '-'), coalesce(o3::VARCHAR, '-'), coalesce(so2::VARCHAR, '-'),
                      coalesce(pm2_5::VARCHAR, '-'), coalesce(pm10::VARCHAR, '-'), coalesce(nh3::VARCHAR, '-')) AS v,
         row_number() OVER (PARTITION BY ville, date_heure ORDER BY doc_time DESC, doc_id DESC, position DESC) AS rk
  FROM readings)
SELECT ville, date_heure, count(*) AS n_readings, count(DISTINCT v) AS n_versions,
       max(CASE WHEN rk = 1 THEN doc_id END) AS winner_doc_id
FROM keyed GROUP BY ville, date_heure HAVING count(DISTINCT v) >= 2
"""

DUPLICATE_DOCUMENTS_SQL = """
SELECT split_part(path, '/', 2) AS folder, count(*) AS n_docs, min(doc_id) AS first_doc_id,
       max(doc_id) AS last_doc_id, length(body)::INTEGER AS body_length
FROM raw_documents GROUP BY split_part(path, '/', 2), body HAVING count(*) >= 2
"""

SAME_SECOND_NAMES_SQL = """
SELECT path, count(*) AS n_docs, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM raw_documents GROUP BY path HAVING count(*) >= 2
"""

LATE_READINGS_SQL = f"""
WITH readings AS ({_readings_sql()}),
per_doc AS (
  SELECT ville, epoch(date_heure)::BIGINT // 3600 AS h, doc_id, max(date_heure) AS m
  FROM readings GROUP BY ALL),
earlier AS (
  SELECT ville, h, doc_id,
         max(m) OVER (PARTITION BY ville, h ORDER BY doc_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newer
  FROM per_doc)
SELECT r.doc_id, r.position, r.ville, r.date_heure, e.newer AS newer_date_heure
FROM readings r JOIN earlier e
  ON r.ville = e.ville AND epoch(r.date_heure)::BIGINT // 3600 = e.h AND r.doc_id = e.doc_id
WHERE e.newer > r.date_heure
"""

BACKFILL_WINDOW_COVERAGE_SQL = f"""
WITH readings AS ({_readings_sql()})
SELECT doc_id, any_value(folder) AS slug, to_timestamp(min(dt)) AS first_dt, to_timestamp(max(dt)) AS last_dt,
       count(*)::INTEGER AS n_entries, count(DISTINCT dt)::INTEGER AS n_distinct,
       max(dt) // 3600 - min(dt) // 3600 + 1 AS expected_hours,
       max(dt) // 3600 - min(dt) // 3600 + 1 - count(DISTINCT dt // 3600) AS missing_hours
FROM readings GROUP BY doc_id HAVING count(*) > 1
"""

EXTRA_COMPONENT_KEYS_SQL = f"""
WITH readings AS ({_readings_sql()}),
keys AS (SELECT folder, date_heure, unnest(component_keys) AS key_name FROM readings)
SELECT key_name, count(*) AS n_entries, count(DISTINCT folder) AS n_cities,
       min(date_heure) AS first_seen, max(date_heure) AS last_seen
FROM keys WHERE key_name NOT IN ('co', 'no', 'no2', 'o3', 'so2', 'pm2_5', 'pm10', 'nh3')
GROUP BY key_name
"""


def _stage_sql() -> tuple[str, str]:
    from airstar.jobs.clean import DEDUP_READINGS_SQL, LATEST_PER_HOUR_SQL

    return DEDUP_READINGS_SQL, LATEST_PER_HOUR_SQL


_DEDUP_SQL, _LATEST_SQL = _stage_sql()

STAGE_COUNTS_SQL = f"""
WITH readings AS ({_readings_sql()}),
clean AS ({_DEDUP_SQL}),
latest AS ({_LATEST_SQL}),
folders AS (SELECT split_part(path, '/', 2) AS folder FROM raw_documents)
SELECT 'files' AS metric, count(*)::BIGINT AS value FROM folders
UNION ALL SELECT 'unknown_files', count(*) FROM folders WHERE folder NOT IN (SELECT slug FROM city_registry)
UNION ALL SELECT 'known_files', count(*) FROM folders WHERE folder IN (SELECT slug FROM city_registry)
UNION ALL SELECT 'entries', count(*) FROM readings
UNION ALL SELECT 'clean_rows', count(*) FROM clean
UNION ALL SELECT 'facts', count(*) FROM latest
UNION ALL SELECT 'dim_city_rows', count(*) FROM (SELECT DISTINCT ville, pays, latitude, longitude FROM clean)
UNION ALL SELECT 'dim_time_rows', count(*) FROM (SELECT DISTINCT date, hour FROM latest)
"""

_KNOWN_POLLUTANTS = "['co', 'no', 'no2', 'o3', 'so2', 'pm2_5', 'pm10', 'nh3']"

VALIDATE_RAW_DOCUMENTS_SQL = f"""
WITH docs AS (
  SELECT doc_id, path, split_part(path, '/', 2) AS folder, body,
         CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_object
  FROM raw_documents),
known AS (
  SELECT d.*, CASE WHEN d.is_object THEN d.body END AS doc FROM docs d
  WHERE d.folder IN (SELECT slug FROM city_registry)),
entries AS (
  SELECT k.doc_id, json_extract(k.doc, '$.list[' || p.position || ']') AS e
  FROM known k,
       LATERAL (SELECT unnest(range(coalesce(json_array_length(k.doc, '$.list'), 0)::BIGINT)) AS position) p),
flags AS (
  SELECT doc_id,
         bool_or(coalesce(json_type(e, '$.dt'), 'NULL') = 'NULL') AS no_dt,
         bool_or(coalesce(json_type(e, '$.components'), 'NULL') = 'NULL') AS no_components,
         bool_or(coalesce(json_type(e, '$.main.aqi'), 'NULL') = 'NULL') AS no_aqi,
         bool_or(NOT list_has_all(coalesce(json_keys(e, '$.components'), []), {_KNOWN_POLLUTANTS})) AS missing,
         bool_or(len(list_filter(coalesce(json_keys(e, '$.components'), []),
                                 lambda k: NOT list_contains({_KNOWN_POLLUTANTS}, k))) > 0) AS extra
  FROM entries GROUP BY doc_id),
classified AS (
  SELECT k.doc_id, k.path,
         CASE WHEN NOT k.is_object THEN 'not_json'
              WHEN f.no_dt THEN 'entry_without_dt'
              WHEN f.no_components THEN 'entry_without_components'
              WHEN coalesce(json_type(k.doc, '$.list'), 'NULL') = 'NULL' THEN 'no_list'
              WHEN json_array_length(k.doc, '$.list') = 0 THEN 'empty_list'
              WHEN f.no_aqi THEN 'aqi_missing'
              WHEN f.missing THEN 'missing_pollutant'
              WHEN f.extra THEN 'extra_key' END AS problem
  FROM known k LEFT JOIN flags f ON k.doc_id = f.doc_id)
SELECT doc_id, path, 'unknown_folder' AS problem, 'skip' AS severity FROM docs
WHERE folder NOT IN (SELECT slug FROM city_registry)
UNION ALL
SELECT doc_id, path, problem,
       CASE WHEN problem IN ('not_json', 'entry_without_dt', 'entry_without_components') THEN 'error'
            ELSE 'warning' END
FROM classified WHERE problem IS NOT NULL
"""
