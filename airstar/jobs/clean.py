"""Jobs of the clean stage: landed documents to the deduplicated clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstar import schemas
from airstar.operators import dedup as dd
from airstar.operators import readings as rd
from airstar.session import prepare
from airstar.sources import tables


def _inputs(spark: SparkSession, folder: str):
    prepare(spark)
    return rd.documents(tables.raw_documents(spark, folder)), tables.city_registry(spark, folder)


def readings(spark: SparkSession, folder: str) -> DataFrame:
    docs, registry = _inputs(spark, folder)
    return rd.readings(docs, registry)


def scan_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed document with folder, name, call time and what its payload holds."""
    docs, _ = _inputs(spark, folder)
    return rd.scan_documents(docs)


def explode_entries(spark: SparkSession, folder: str) -> DataFrame:
    """One row per list entry of every known-folder document, with its position."""
    docs, registry = _inputs(spark, folder)
    parsed = rd.parse_documents(rd.known_documents(docs, registry))
    return rd.explode_entries(parsed).select("doc_id", "position", "dt", "aqi", "components")


def flatten_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Each entry's time, AQI and the eight known pollutants as typed columns."""
    return readings(spark, folder).select(
        "doc_id", "position", F.col("folder").alias("slug"), F.col("doc_time").alias("fetched_at"),
        "date_heure", "aqi", *schemas.POLLUTANTS)


def enrich_city(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with the registry's name, country and coordinates; unknown folders drop out."""
    return readings(spark, folder).select(
        "doc_id", "position", F.col("doc_time").alias("fetched_at"), "ville", "pays",
        "latitude", "longitude", "date_heure", "aqi", *schemas.POLLUTANTS)


def unknown_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Documents skipped because their folder is no registry slug."""
    docs, registry = _inputs(spark, folder)
    return rd.unknown_documents(docs, registry).select("doc_id", "folder", "path")


def dedup_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The last whole reading per city and exact second."""
    return dd.dedup_readings(readings(spark, folder)).select(
        *schemas.CLEAN_COLUMNS, "doc_id", "position")


def latest_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """The latest reading per city and UTC hour."""
    clean = dd.dedup_readings(readings(spark, folder))
    return dd.latest_per_hour(clean).select(
        "ville", "pays", "date", "hour", "date_heure", "aqi", *schemas.POLLUTANTS)


def sort_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows ordered by city, then time."""
    clean = dd.dedup_readings(readings(spark, folder))
    return dd.sort_clean(clean.select(*schemas.CLEAN_COLUMNS))


def rows_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows per city."""
    return dd.rows_per_city(dd.dedup_readings(readings(spark, folder)))


# Cross-check SQL (DuckDB) over the same tables, used by the tests to check
# the jobs above. Readings of known-folder documents, one per list entry:
READINGS_SQL = r"""
WITH docs AS (
  SELECT doc_id, path, split_part(path, '/', 2) AS folder,
         coalesce(fetched_at, to_timestamp(epoch(
           try_strptime(regexp_extract(path, '(\d{8}T\d{6})\.json$', 1), '%Y%m%dT%H%M%S')))) AS doc_time,
         body
  FROM raw_documents),
known AS (
  SELECT d.*, r.ville, r.pays, r.latitude, r.longitude
  FROM docs d JOIN city_registry r ON d.folder = r.slug),
entries AS (
  SELECT k.*, p.position, json_extract(k.body, '$.list[' || p.position || ']') AS entry
  FROM known k,
       LATERAL (SELECT unnest(range(coalesce(json_array_length(k.body, '$.list'), 0)::BIGINT)) AS position) p)
SELECT doc_id, position::INTEGER AS position, folder, doc_time, ville, pays, latitude, longitude,
       json_extract(entry, '$.dt')::BIGINT AS dt,
       to_timestamp(json_extract(entry, '$.dt')::BIGINT) AS date_heure,
       json_extract(entry, '$.main.aqi')::INTEGER AS aqi,
       json_extract(entry, '$.components.co')::DOUBLE AS co,
       json_extract(entry, '$.components.no')::DOUBLE AS no,
       json_extract(entry, '$.components.no2')::DOUBLE AS no2,
       json_extract(entry, '$.components.o3')::DOUBLE AS o3,
       json_extract(entry, '$.components.so2')::DOUBLE AS so2,
       json_extract(entry, '$.components.pm2_5')::DOUBLE AS pm2_5,
       json_extract(entry, '$.components.pm10')::DOUBLE AS pm10,
       json_extract(entry, '$.components.nh3')::DOUBLE AS nh3,
       json_keys(entry, '$.components') AS component_keys
FROM entries
"""

CLEAN_VALUE_COLUMNS = "ville, pays, latitude, longitude, date_heure, aqi, co, no, no2, o3, so2, pm2_5, pm10, nh3"

FLATTEN_READINGS_SQL = f"""
WITH readings AS ({READINGS_SQL})
SELECT doc_id, position, folder AS slug, doc_time AS fetched_at, date_heure, aqi,
       co, no, no2, o3, so2, pm2_5, pm10, nh3
FROM readings
"""

ENRICH_CITY_SQL = f"""
WITH readings AS ({READINGS_SQL})
SELECT doc_id, position, doc_time AS fetched_at, {CLEAN_VALUE_COLUMNS}
FROM readings
"""

SCAN_RAW_SQL = r"""
WITH docs AS (
  SELECT doc_id, split_part(path, '/', 2) AS slug, regexp_extract(path, '[^/]*$') AS doc_name,
         coalesce(fetched_at, to_timestamp(epoch(
           try_strptime(regexp_extract(path, '(\d{8}T\d{6})\.json$', 1), '%Y%m%dT%H%M%S')))) AS fetched_at,
         body, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS parsed
  FROM raw_documents)
SELECT doc_id, slug, doc_name, fetched_at, parsed,
       CASE WHEN parsed THEN coalesce(json_array_length(json_body, '$.list'), 0)::INTEGER END AS n_entries,
       json_extract(json_body, '$.coord.lon')::DOUBLE AS lon,
       json_extract(json_body, '$.coord.lat')::DOUBLE AS lat
FROM (SELECT *, CASE WHEN parsed THEN body END AS json_body FROM docs)
"""

UNKNOWN_CITIES_SQL = """
SELECT doc_id, split_part(path, '/', 2) AS folder, path
FROM raw_documents
WHERE split_part(path, '/', 2) NOT IN (SELECT slug FROM city_registry)
"""

DEDUP_READINGS_SQL = f"""
WITH readings AS ({READINGS_SQL})
SELECT {CLEAN_VALUE_COLUMNS}, doc_id, position
FROM readings
QUALIFY row_number() OVER (PARTITION BY ville, date_heure
                           ORDER BY doc_time DESC, doc_id DESC, position DESC) = 1
"""

LATEST_PER_HOUR_SQL = f"""
WITH clean AS ({DEDUP_READINGS_SQL})
SELECT ville, pays, CAST(to_timestamp(epoch(date_heure)::BIGINT // 86400 * 86400) AT TIME ZONE 'UTC' AS DATE) AS date,
       ((epoch(date_heure)::BIGINT // 3600) % 24)::INTEGER AS hour,
       date_heure, aqi, co, no, no2, o3, so2, pm2_5, pm10, nh3
FROM clean
QUALIFY row_number() OVER (PARTITION BY ville, pays, epoch(date_heure)::BIGINT // 3600
                           ORDER BY date_heure DESC) = 1
"""

SORT_CLEAN_SQL = f"""
WITH clean AS ({DEDUP_READINGS_SQL})
SELECT {CLEAN_VALUE_COLUMNS} FROM clean ORDER BY ville, date_heure
"""

ROWS_PER_CITY_SQL = f"""
WITH clean AS ({DEDUP_READINGS_SQL})
SELECT ville, count(*) AS n_rows FROM clean GROUP BY ville
"""

CITY_DIMENSION_SQL = f"""
WITH clean AS ({DEDUP_READINGS_SQL})
SELECT DISTINCT ville AS name, pays AS country, latitude::DECIMAL(9,6) AS latitude,
       longitude::DECIMAL(9,6) AS longitude
FROM clean
"""

TIME_DIMENSION_SQL = f"""
WITH clean AS ({DEDUP_READINGS_SQL}),
hours AS (
  SELECT DISTINCT CAST(to_timestamp(epoch(date_heure)::BIGINT // 86400 * 86400) AT TIME ZONE 'UTC' AS DATE) AS date,
         ((epoch(date_heure)::BIGINT // 3600) % 24)::SMALLINT AS hour
  FROM clean)
SELECT date, hour, dayname(date) AS day_of_week, isodow(date) >= 6 AS is_weekend,
       month(date)::SMALLINT AS month, year(date)::SMALLINT AS year
FROM hours
"""

EXPLODE_ENTRIES_SQL = f"""
WITH readings AS ({READINGS_SQL.replace("json_keys(entry, '$.components') AS component_keys",
                                        "CAST(json_extract(entry, '$.components') AS MAP(VARCHAR, DOUBLE))"
                                        " AS components")})
SELECT doc_id, position, dt, aqi, components FROM readings
"""

READ_CLEAN_CSV_SQL = SORT_CLEAN_SQL
