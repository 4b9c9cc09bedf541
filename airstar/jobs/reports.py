"""Report jobs over the stored star (wh_city, wh_hour, wh_fact)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airstar.operators import air_quality as aq
from airstar.operators import checks as ck
from airstar.operators import facts as fx
from airstar.operators import reports as rp
from airstar.session import prepare
from airstar.sources import tables
from airstar.sources.warehouse import read_warehouse as register_warehouse

# The city the daily trend job reports on.
TREND_CITY = "Velmarra"


def _star(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return fx.star_join(tables.wh_city(spark, folder), tables.wh_hour(spark, folder),
                        tables.wh_fact(spark, folder))


def star_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each fact joined to its city and hour."""
    return _star(spark, folder)


def city_overview(spark: SparkSession, folder: str) -> DataFrame:
    return rp.city_overview(_star(spark, folder))


def pollution_episodes(spark: SparkSession, folder: str, min_aqi: int = 4) -> DataFrame:
    """Each city's episodes of poor air, with their length and worst values."""
    return rp.pollution_episodes(_star(spark, folder), min_aqi)


def pollutant_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """The correlation of each pollutant with the air-quality index, by city."""
    return rp.pollutant_drivers(_star(spark, folder))


def guideline_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which each city's air broke the health guidelines, by pollutant and year."""
    return aq.guideline_days(_star(spark, folder))


def recheck_aqi(spark: SparkSession, folder: str) -> DataFrame:
    """Facts whose air-quality index is missing or does not follow from their pollutants."""
    return aq.recheck_aqi(_star(spark, folder))


def mean_aqi_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return rp.mean_aqi_by_city(_star(spark, folder))


def daily_aqi_trend(spark: SparkSession, folder: str, city: str = TREND_CITY) -> DataFrame:
    return rp.daily_aqi_trend(_star(spark, folder), city)


def pollutant_means(spark: SparkSession, folder: str) -> DataFrame:
    return rp.pollutant_means(_star(spark, folder))


def city_hour_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return rp.city_hour_coverage(_star(spark, folder), tables.wh_hour(spark, folder))


def collection_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return rp.collection_gaps(_star(spark, folder))


def weekday_aqi(spark: SparkSession, folder: str) -> DataFrame:
    return rp.weekday_aqi(_star(spark, folder))


def monthly_aqi(spark: SparkSession, folder: str) -> DataFrame:
    return rp.monthly_aqi(_star(spark, folder))


def latest_aqi_per_city(spark: SparkSession, folder: str) -> DataFrame:
    return rp.latest_aqi_per_city(_star(spark, folder))


def aqi_level_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return rp.aqi_level_distribution(_star(spark, folder))


def hourly_aqi_profile(spark: SparkSession, folder: str) -> DataFrame:
    return rp.hourly_aqi_profile(_star(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return ck.check_foreign_keys(tables.wh_city(spark, folder), tables.wh_hour(spark, folder),
                                 tables.wh_fact(spark, folder))


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return ck.check_unique_keys(tables.wh_city(spark, folder), tables.wh_hour(spark, folder),
                                tables.wh_fact(spark, folder), tables.city_registry(spark, folder))


def read_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """The stored fact table with declared types; dim_city, dim_time, fact_aqi become SQL views."""
    prepare(spark)
    return register_warehouse(spark, tables.wh_city(spark, folder), tables.wh_hour(spark, folder),
                              tables.wh_fact(spark, folder))


# Cross-check SQL (DuckDB) over the same tables, used by the tests to check
# the jobs above. Means are exact: with S the sum in units of 0.0001 and n
# the count of non-NULL values, a non-negative mean rounded half away from
# zero to 2 decimals is ((2 S + 100 n) // (200 n)) / 100.
STAR_JOIN_SQL = """
SELECT f.id_fact, c.name, c.country, t.date, t.hour, t.day_of_week, t.is_weekend, t.month, t.year,
       f.aqi, f.co, f.no, f.no2, f.o3, f.so2, f.pm2_5, f.pm10, f.nh3
FROM wh_fact f JOIN wh_city c ON f.id_city = c.id_city JOIN wh_hour t ON f.id_time = t.id_time
"""


def _exact_mean_sql(col: str, scale_type: str) -> str:
    s = f"(sum({col}::DECIMAL(18,4)) * 10000)::HUGEINT"
    n = f"count({col})"
    return (f"CASE WHEN {n} = 0 THEN NULL ELSE "
            f"(((2 * {s} + 100 * {n}) // (200 * {n}))::DECIMAL(38,0) / 100)::{scale_type} END")


CITY_OVERVIEW_SQL = f"""
WITH star AS ({STAR_JOIN_SQL})
SELECT name AS ville, country AS pays, count(*) AS nb_mesures, min(date) AS premiere_date,
       max(date) AS derniere_date
FROM star GROUP BY name, country
ORDER BY nb_mesures DESC, ville, pays
"""

MEAN_AQI_BY_CITY_SQL = f"""
WITH star AS ({STAR_JOIN_SQL})
SELECT name AS ville, {_exact_mean_sql('aqi', 'DECIMAL(10,2)')} AS aqi_moyen
FROM star GROUP BY name
ORDER BY aqi_moyen DESC NULLS FIRST, ville
"""

DAILY_AQI_TREND_SQL = f"""
WITH star AS ({STAR_JOIN_SQL})
SELECT date, avg(aqi)::DOUBLE AS aqi_moyen
FROM star WHERE name = 'Velmarra' GROUP BY date ORDER BY date
"""

POLLUTANT_MEANS_SQL = f"""
WITH star AS ({STAR_JOIN_SQL})
SELECT name AS ville, {_exact_mean_sql('pm2_5', 'DECIMAL(14,2)')} AS pm2_5,
       {_exact_mean_sql('pm10', 'DECIMAL(14,2)')} AS pm10,
       {_exact_mean_sql('no2', 'DECIMAL(14,2)')} AS no2
FROM star GROUP BY name
"""

CITY_HOUR_COVERAGE_SQL = f"""
WITH star AS ({STAR_JOIN_SQL}),
span AS (SELECT count(*) AS span_hours FROM wh_hour)
SELECT name AS ville, country AS pays, count(*) AS n_facts, any_value(span.span_hours) AS span_hours,
       to_timestamp(min(epoch(date)::BIGINT + hour::BIGINT * 3600)) AS first_hour,
       to_timestamp(max(epoch(date)::BIGINT + hour::BIGINT * 3600)) AS last_hour,
       count(*) / any_value(span.span_hours)::DOUBLE AS coverage
FROM star, span GROUP BY name, country
"""

COLLECTION_GAPS_SQL = f"""
WITH star AS ({STAR_JOIN_SQL}),
hours AS (SELECT DISTINCT name, country, epoch(date)::BIGINT // 3600 + hour AS h FROM star),
runs AS (SELECT name, country, h, lag(h) OVER (PARTITION BY name, country ORDER BY h) AS prev FROM hours)
SELECT name AS ville, country AS pays, to_timestamp((prev + 1) * 3600) AS gap_start,
       to_timestamp((h - 1) * 3600) AS gap_end, h - prev - 1 AS n_hours
FROM runs WHERE h - prev > 1
"""

WEEKDAY_AQI_SQL = f"""
WITH star AS ({STAR_JOIN_SQL})
SELECT name AS ville, day_of_week, bool_or(is_weekend) AS is_weekend, count(*) AS n_facts,
       {_exact_mean_sql('aqi', 'DECIMAL(10,2)')} AS aqi_moyen
FROM star GROUP BY name, day_of_week
"""

MONTHLY_AQI_SQL = f"""
WITH star AS ({STAR_JOIN_SQL})
SELECT name AS ville, year, month, count(*) AS n_facts,
       {_exact_mean_sql('aqi', 'DECIMAL(10,2)')} AS aqi_moyen,
       {_exact_mean_sql('pm2_5', 'DECIMAL(14,2)')} AS pm2_5
FROM star GROUP BY name, year, month
"""

LATEST_AQI_PER_CITY_SQL = f"""
WITH star AS ({STAR_JOIN_SQL})
SELECT name AS ville, country AS pays, date, hour, aqi, pm2_5, pm10
FROM star
QUALIFY row_number() OVER (PARTITION BY name, country ORDER BY date DESC, hour DESC) = 1
"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT id_fact, 'city' AS missing, id_city AS dangling_id FROM wh_fact
WHERE id_city NOT IN (SELECT id_city FROM wh_city)
UNION ALL
SELECT id_fact, 'time' AS missing, id_time AS dangling_id FROM wh_fact
WHERE id_time NOT IN (SELECT id_time FROM wh_hour)
"""

READ_WAREHOUSE_SQL = """
SELECT id_fact, id_time, id_city, aqi, co, no, no2, o3, so2, pm2_5, pm10, nh3 FROM wh_fact
"""

AQI_LEVEL_DISTRIBUTION_SQL = f"""
WITH star AS ({STAR_JOIN_SQL}),
counts AS (SELECT name AS ville, aqi AS level, count(*) AS n_facts FROM star GROUP BY name, aqi)
SELECT ville, level,
       CASE level WHEN 1 THEN 'Good' WHEN 2 THEN 'Fair' WHEN 3 THEN 'Moderate' WHEN 4 THEN 'Poor'
                  WHEN 5 THEN 'Very Poor' END AS label,
       n_facts, n_facts / sum(n_facts) OVER (PARTITION BY ville) AS share
FROM counts
"""

HOURLY_AQI_PROFILE_SQL = f"""
WITH star AS ({STAR_JOIN_SQL})
SELECT name AS ville, hour, count(*) AS n_facts, {_exact_mean_sql('aqi', 'DECIMAL(10,2)')} AS aqi_moyen
FROM star GROUP BY name, hour
"""

CHECK_UNIQUE_KEYS_SQL = """
SELECT 'wh_city' AS table_name, 'id_city' AS key_name, id_city::VARCHAR AS key_value, count(*) AS n
FROM wh_city GROUP BY id_city HAVING count(*) > 1
UNION ALL
SELECT 'wh_city', 'name,country', concat_ws('|', name, country), count(*)
FROM wh_city GROUP BY name, country HAVING count(*) > 1
UNION ALL
SELECT 'wh_hour', 'id_time', id_time::VARCHAR, count(*) FROM wh_hour GROUP BY id_time HAVING count(*) > 1
UNION ALL
SELECT 'wh_hour', 'date,hour', strftime(date, '%Y-%m-%d') || '|' || hour::VARCHAR, count(*)
FROM wh_hour GROUP BY date, hour HAVING count(*) > 1
UNION ALL
SELECT 'wh_fact', 'id_fact', id_fact::VARCHAR, count(*) FROM wh_fact GROUP BY id_fact HAVING count(*) > 1
UNION ALL
SELECT 'wh_fact', 'id_time,id_city', id_time::VARCHAR || '|' || id_city::VARCHAR, count(*)
FROM wh_fact GROUP BY id_time, id_city HAVING count(*) > 1
UNION ALL
SELECT 'names', 'name', name, count(DISTINCT country)
FROM (SELECT name, country FROM wh_city UNION ALL SELECT ville, pays FROM city_registry)
GROUP BY name HAVING count(DISTINCT country) > 1
"""
