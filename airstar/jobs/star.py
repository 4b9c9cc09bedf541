"""Jobs that build and load the star schema from the landed documents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstar import schemas
from airstar.functions import columns as fc
from airstar.operators import checks as ck
from airstar.operators import dedup as dd
from airstar.operators import dimensions as dims
from airstar.operators import facts as fx
from airstar.operators import forecast as fo
from airstar.operators import reports as rp
from airstar.operators import readings as rd
from airstar.plans import clean as clean_plan
from airstar.plans import load as load_plan
from airstar.plans import refresh
from airstar.plans.clean_table import CleanTable
from airstar.session import Scratch, prepare, work_dir
from airstar.sources import csv as csv_io
from airstar.sources import landing, tables
from airstar.sources.warehouse import Warehouse


def _docs(spark: SparkSession, folder: str):
    prepare(spark)
    return rd.documents(tables.raw_documents(spark, folder)), tables.city_registry(spark, folder)


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated readings, lazily (for jobs that run a single action)."""
    docs, registry = _docs(spark, folder)
    return clean_plan.clean_readings(docs, registry)


def build_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the clean table from every landed document and write it as CSV.

    Returns the published rows (fourteen columns, then extra component keys)
    in city and time order. The run's counts are reported next to the CSV.
    """
    docs, registry = _docs(spark, folder)
    out = work_dir(spark, "clean")
    run = clean_plan.build_clean(docs, registry, Scratch(spark, "clean"), csv_path=f"{out}/aqi_clean")
    run.report(docs.count()).write.parquet(f"{out}/run_report")
    return dd.sort_clean(run.published())


def refresh_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Bring a stored clean table up to date with the call log's accepted answers; returns what changed in it."""
    docs, registry = _docs(spark, folder)
    out = work_dir(spark, "clean-table")
    clean = CleanTable(spark, f"{out}/clean")
    with Scratch(spark, "clean-table") as scratch:
        clean.refresh(docs, registry, scratch)
        refresh.land_new_calls(spark, tables.api_responses(spark, folder), f"{out}/raw")
        answers = rd.landed_documents(landing.read_landed(spark, f"{out}/raw"), batch=1)
        return clean.refresh(answers, registry, scratch)


def clean_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Files, entries, rows before and after deduplication, and rows per city of one clean run."""
    docs, registry = _docs(spark, folder)
    files = docs.count()
    with Scratch(spark, "clean-report") as scratch:
        run = clean_plan.build_clean(docs, registry, scratch, csv_path=f"{work_dir(spark, 'clean')}/aqi_clean")
        return Scratch(spark, "clean-report").put(run.report(files), "counts")


def write_clean_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean table as CSV and return the rows read back from the files."""
    return _clean_csv(spark, folder, extra_columns=True)


def read_clean_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the clean CSV back: fourteen typed columns, extras dropped."""
    return _clean_csv(spark, folder, extra_columns=False)


def _clean_csv(spark: SparkSession, folder: str, extra_columns: bool) -> DataFrame:
    docs, registry = _docs(spark, folder)
    path = f"{work_dir(spark, 'clean-csv')}/aqi_clean"
    with Scratch(spark, "clean-csv") as scratch:
        if clean_plan.build_clean(docs, registry, scratch, csv_path=path).wrote_csv:
            return csv_io.read_clean_csv(spark, path, extra_columns)
    return spark.createDataFrame([], schemas.CLEAN)


def city_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return dims.city_dimension(_clean(spark, folder))


def time_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return dims.time_dimension(_clean(spark, folder))


def project_facts(spark: SparkSession, folder: str) -> DataFrame:
    facts = fx.project_facts(dd.latest_per_hour(_clean(spark, folder)))
    return facts.select("name", "country", "date", "hour", *schemas.MEASURES)


def check_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Rule violations among the rows a load would write."""
    clean = clean_plan.build_clean(*_docs(spark, folder), Scratch(spark, "check-columns")).clean
    return ck.check_columns(dims.city_candidates(clean), dims.time_dimension(clean),
                            dd.latest_per_hour(clean))


def _city_hours(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct cities and hours of the clean rows, written once: bodies are parsed a single time."""
    hours = rd.readings(*_docs(spark, folder)).select(
        "ville", "pays", "latitude", "longitude", fc.hour_start("date_heure").alias("date_heure")).distinct()
    return Scratch(spark, "city-hours").put(hours, "distinct")


def _merged_cities(spark: SparkSession, folder: str, clean: DataFrame) -> DataFrame:
    """dim_city with the clean rows' cities; refused if a name would map to more than one country."""
    cities, stored = dims.city_dimension(clean), tables.wh_city(spark, folder)
    conflicts = dims.name_conflicts(stored, cities).select(
        F.concat(F.lit("city name mapped to more than one country: "), F.col("name")).alias("reason"))
    if not conflicts.isEmpty():
        raise load_plan.LoadRefused(conflicts)
    return dims.merge_dim_city(stored, cities)


def assign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Merged dimension keys: stored ids kept, new rows numbered after them."""
    hours = _city_hours(spark, folder)
    return dims.assign_keys(tables.wh_city(spark, folder), dims.city_dimension(hours),
                            tables.wh_hour(spark, folder), dims.time_dimension(hours))


def merge_dim_city(spark: SparkSession, folder: str) -> DataFrame:
    """dim_city after inserting unseen cities, written and read back."""
    path = f"{work_dir(spark, 'dim-city')}/dim_city"
    _merged_cities(spark, folder, _city_hours(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.schema(schemas.DIM_CITY).parquet(path)


def merge_dim_time(spark: SparkSession, folder: str) -> DataFrame:
    """dim_time after inserting unseen hours, written and read back."""
    path = f"{work_dir(spark, 'dim-time')}/dim_time"
    dims.merge_dim_time(tables.wh_hour(spark, folder), dims.time_dimension(_city_hours(spark, folder))
                        ).write.mode("overwrite").parquet(path)
    return spark.read.schema(schemas.DIM_TIME).parquet(path)


def resolve_city_key(spark: SparkSession, folder: str) -> DataFrame:
    """The clean rows' cities with the ids that they have in the merged dim_city."""
    clean = clean_plan.build_clean(*_docs(spark, folder), Scratch(spark, "city-keys")).clean
    return fx.resolve_city_key(clean, _merged_cities(spark, folder, clean)).select("ville", "pays", "date_heure", "id_city")


def resolve_time_key(spark: SparkSession, folder: str) -> DataFrame:
    """The clean rows' hours with the ids that they have in the merged dim_time."""
    clean = clean_plan.build_clean(*_docs(spark, folder), Scratch(spark, "time-keys")).clean
    dim_time = dims.merge_dim_time(tables.wh_hour(spark, folder), dims.time_dimension(clean))
    return fx.resolve_time_key(clean, dim_time).select("ville", "date_heure", "date", "hour", "id_time")


def upsert_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table after upserting this run's candidates, with what happened to each fact.

    The existing star is copied, dimensions merged, and the candidate facts
    upserted into it; only the months holding candidates are rewritten.
    """
    wh = _existing_warehouse(spark, folder)
    scratch = Scratch(spark, "upsert")  # the result reads the rewritten months in it
    run = clean_plan.build_clean(*_docs(spark, folder), scratch)
    changed = load_plan.load_warehouse(run.clean, wh, scratch=scratch).touched
    facts = wh.stored_facts().withColumn("change", F.lit("kept"))
    if changed is not None:
        months = [r[0] for r in changed.select(schemas.FACT_PARTITION).distinct().collect()]
        month = F.col(schemas.FACT_PARTITION)
        facts = facts.where(month.isNull() | ~month.isin(months)).unionByName(changed)
    keys = fx.facts_with_keys(wh.dim_city(), wh.dim_time(), facts, "change")
    return keys.select("id_fact", "name", "country", "date", "hour", "change", *schemas.MEASURES)


def _existing_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    wh = Warehouse(spark, f"{work_dir(spark, 'star')}/warehouse")
    return wh.import_star(tables.wh_city(spark, folder), tables.wh_hour(spark, folder),
                          tables.wh_fact(spark, folder))


def load_into(spark: SparkSession, folder: str, wh: Warehouse) -> load_plan.LoadReport:
    """Clean every landed document and load it into ``wh``; only counts are left of the run's own tables."""
    with Scratch(spark, "load") as scratch:
        run = clean_plan.build_clean(*_docs(spark, folder), scratch)
        return load_plan.load_warehouse(run.clean, wh, scratch=scratch)


def fact_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Load into the existing star and keep the stored measures that the load overwrites with another value."""
    wh = _existing_warehouse(spark, folder)
    with Scratch(spark, "revisions") as scratch:
        run = clean_plan.build_clean(*_docs(spark, folder), scratch)
        changed = load_plan.load_warehouse(run.clean, wh, scratch=scratch).touched
        if changed is None:
            changed = wh.stored_facts().limit(0).withColumn("change", F.lit("kept"))
        fx.revisions(tables.wh_fact(spark, folder), changed).write.mode("append").parquet(wh.path("fact_revisions"))
    kept = spark.read.parquet(wh.path("fact_revisions"))
    return kept.join(wh.dim_city(), "id_city").join(wh.dim_time(), "id_time").select(
        "id_fact", "name", "country", "date", "hour", "measure", "old_value", "new_value")


def load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows offered to, inserted into and updated in each star table by one load into the existing star."""
    return load_plan.report_rows(spark, load_into(spark, folder, _existing_warehouse(spark, folder)))


def load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load every landed document into a copy of the existing star; return its facts."""
    wh = _existing_warehouse(spark, folder)
    load_into(spark, folder, wh)
    return load_plan.loaded_facts(wh)


def rebuild_star(spark: SparkSession, folder: str) -> DataFrame:
    """Load every clean row into an empty star; return its facts. The rows offered to each table are reported next to it."""
    out = work_dir(spark, "star")
    wh = Warehouse(spark, f"{out}/warehouse")
    with Scratch(spark, "rebuild") as scratch:
        report = load_plan.rebuild_star(clean_plan.build_clean(*_docs(spark, folder), scratch).clean, wh, scratch)
    load_plan.report_rows(spark, report).write.parquet(f"{out}/load_report")
    return load_plan.loaded_facts(wh)


def forecast_pm2_5(spark: SparkSession, folder: str) -> DataFrame:
    """Each city's fine particles a day ahead, for the last week and the next day. The model and its error are stored."""
    latest = dd.latest_per_hour(_clean(spark, folder)).select("ville", "date_heure", "pm2_5")
    latest = Scratch(spark, "forecast").put(latest, "latest")
    last = latest.agg(F.max(fc.epoch_hour("date_heure"))).first()[0] or 0
    rows = Scratch(spark, "forecast").put(fo.day_ahead(latest), "features")
    model, out = fo.learn(rows, last), work_dir(spark, "forecast")
    if model:
        model.write().save(f"{out}/model")
    found = fo.forecast(rows, model, last)
    fo.errors(found).write.parquet(f"{out}/errors")
    return found.select("ville", "hour", "forecast", "actual")


def mean_aqi_after_load(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, load into the existing star and report mean AQI per city, in one run."""
    wh = _existing_warehouse(spark, folder)
    load_into(spark, folder, wh)
    return rp.mean_aqi_by_city(fx.star_join(wh.dim_city(), wh.dim_time(), wh.fact_aqi()))


def hourly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """One hourly run: land the call log's accepted answers, rebuild clean, load the star.

    The failed calls are reported in a table next to the star.
    """
    wh = _existing_warehouse(spark, folder)
    _refresh_into(spark, folder, wh)
    return load_plan.loaded_facts(wh)


def _refresh_into(spark: SparkSession, folder: str, wh: Warehouse) -> None:
    out = work_dir(spark, "refresh")
    with Scratch(spark, "refresh") as scratch:
        run = refresh.hourly_refresh(
            spark, tables.raw_documents(spark, folder), tables.api_responses(spark, folder),
            tables.city_registry(spark, folder), wh, f"{out}/raw", f"{out}/aqi_clean", scratch)
        run.failures.write.parquet(f"{out}/failed_calls")


def star_versions(spark: SparkSession, folder: str) -> DataFrame:
    """What each city held in every version of the star: as stored, after a full load, and after an hourly run on top.

    All versions are read back from storage after the last load.
    """
    wh = _existing_warehouse(spark, folder)
    load_into(spark, folder, wh)
    _refresh_into(spark, folder, wh)
    summaries = [rp.city_state(fx.star_join(star.dim_city(), star.dim_time(), star.fact_aqi()))
                 .select(F.lit(number).cast("int").alias("version"), "*")
                 for number, star in ((n, wh.at(n)) for n in sorted(wh.store.numbers()))]
    return reduce(DataFrame.unionByName, summaries)


# Cross-check SQL (DuckDB) over the same tables, used by the tests.
def _clean_sql():
    from airstar.jobs.clean import DEDUP_READINGS_SQL, LATEST_PER_HOUR_SQL, TIME_DIMENSION_SQL

    return DEDUP_READINGS_SQL, LATEST_PER_HOUR_SQL, TIME_DIMENSION_SQL


_DEDUP_SQL, _LATEST_SQL, _TIME_SQL = _clean_sql()
_POLLUTANT_COLUMNS = ("co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3")

PROJECT_FACTS_SQL = f"""
WITH latest AS ({_LATEST_SQL})
SELECT ville AS name, pays AS country, date, hour::SMALLINT AS hour, aqi::SMALLINT AS aqi,
       {", ".join(f"round({p}, 4)::DECIMAL(10,4) AS {p}" for p in _POLLUTANT_COLUMNS)}
FROM latest
"""


def _rule(table: str, column: str, rule: str, bad: str, source: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, "
            f"count_if(coalesce({bad}, false))::BIGINT AS n_bad FROM {source}")


CHECK_COLUMNS_SQL = f"""
WITH clean AS ({_DEDUP_SQL}),
latest AS ({_LATEST_SQL}),
cities AS (SELECT DISTINCT ville AS name, pays AS country, latitude, longitude FROM clean),
hours AS ({_TIME_SQL})
""" + "\nUNION ALL\n".join([
    _rule("dim_city", "name", "not_null", "name IS NULL", "cities"),
    _rule("dim_city", "name", "max_length", "length(name) > 100", "cities"),
    _rule("dim_city", "country", "not_null", "country IS NULL", "cities"),
    _rule("dim_city", "country", "max_length", "length(country) > 100", "cities"),
    _rule("dim_city", "latitude", "not_null", "latitude IS NULL", "cities"),
    _rule("dim_city", "latitude", "fits_type", "abs(round(latitude, 6)) >= 1000", "cities"),
    _rule("dim_city", "longitude", "not_null", "longitude IS NULL", "cities"),
    _rule("dim_city", "longitude", "fits_type", "abs(round(longitude, 6)) >= 1000", "cities"),
    _rule("dim_time", "date", "not_null", "date IS NULL", "hours"),
    _rule("dim_time", "hour", "not_null", "hour IS NULL", "hours"),
    _rule("dim_time", "hour", "range", "hour NOT BETWEEN 0 AND 23", "hours"),
    _rule("dim_time", "day_of_week", "not_null", "day_of_week IS NULL", "hours"),
    _rule("dim_time", "day_of_week", "max_length", "length(day_of_week) > 10", "hours"),
    _rule("dim_time", "is_weekend", "not_null", "is_weekend IS NULL", "hours"),
    _rule("dim_time", "month", "not_null", "month IS NULL", "hours"),
    _rule("dim_time", "month", "range", "month NOT BETWEEN 1 AND 12", "hours"),
    _rule("dim_time", "year", "not_null", "year IS NULL", "hours"),
    _rule("fact_aqi", "aqi", "fits_type", "aqi NOT BETWEEN -32768 AND 32767", "latest"),
] + [_rule("fact_aqi", p, "fits_type", f"abs(round({p}, 4)) >= 1000000", "latest") for p in _POLLUTANT_COLUMNS])

MEAN_AQI_AFTER_LOAD_SQL = f"""
WITH stored AS (
  SELECT c.name, c.country, t.date, t.hour, f.aqi
  FROM wh_fact f JOIN wh_city c ON f.id_city = c.id_city JOIN wh_hour t ON f.id_time = t.id_time),
latest AS ({PROJECT_FACTS_SQL}),
loaded AS (
  SELECT s.name, CASE WHEN l.name IS NULL THEN s.aqi ELSE l.aqi END AS aqi
  FROM stored s LEFT JOIN latest l ON l.name = s.name AND l.country = s.country AND l.date = s.date AND l.hour = s.hour
  UNION ALL
  SELECT l.name, l.aqi FROM latest l
  WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE l.name = s.name AND l.country = s.country
                                             AND l.date = s.date AND l.hour = s.hour))
SELECT name AS ville,
       CASE WHEN count(aqi) = 0 THEN NULL ELSE
         (((2 * (sum(aqi::DECIMAL(18,4)) * 10000)::HUGEINT + 100 * count(aqi)) // (200 * count(aqi)))::DECIMAL(38,0)
          / 100)::DECIMAL(10,2) END AS aqi_moyen
FROM loaded GROUP BY name
ORDER BY aqi_moyen DESC NULLS FIRST, ville
"""
