"""Candidate dimension rows from the clean table, and insert-only merges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstar import schemas
from airstar.functions import columns as fc
from airstar.operators.keys import max_id, number_rows


def city_candidates(clean: DataFrame) -> DataFrame:
    """Distinct ``(name, country, latitude, longitude)`` of the clean rows, uncast."""
    return clean.select(F.col("ville").alias("name"), F.col("pays").alias("country"),
                        "latitude", "longitude").distinct()


def city_dimension(clean: DataFrame) -> DataFrame:
    """Distinct cities of the clean rows, with registry coordinates as decimal(9,6)."""
    return city_candidates(clean).select(
        "name", "country",
        F.col("latitude").cast(schemas.COORD_DECIMAL).alias("latitude"),
        F.col("longitude").cast(schemas.COORD_DECIMAL).alias("longitude"),
    )


def calendar(hours: DataFrame) -> DataFrame:
    """Calendar attributes of distinct ``(date, hour)`` rows, all in UTC."""
    return hours.select(
        "date",
        F.col("hour").cast("short").alias("hour"),
        fc.weekday_name("date").alias("day_of_week"),
        fc.is_weekend("date").alias("is_weekend"),
        F.month("date").cast("short").alias("month"),
        F.year("date").cast("short").alias("year"),
    )


def time_dimension(clean: DataFrame) -> DataFrame:
    """Distinct UTC hours of the clean rows with weekday, weekend flag, month and year.

    Hours are made distinct first, so the calendar is computed once per hour.
    """
    hours = clean.select(fc.utc_date("date_heure").alias("date"),
                         fc.utc_hour("date_heure").alias("hour")).distinct()
    return calendar(hours)


def name_conflicts(stored_cities: DataFrame, candidates: DataFrame) -> DataFrame:
    """City names that stored and candidate rows together map to more than one country."""
    pairs = stored_cities.select("name", "country").unionByName(candidates.select("name", "country"))
    return (
        pairs.groupBy("name").agg(F.count_distinct("country").alias("n"))
        .where(F.col("n") > 1)
    )


def new_cities(stored: DataFrame, candidates: DataFrame) -> DataFrame:
    """Candidate cities not yet stored, with fresh ids after the greatest stored one."""
    fresh = candidates.join(stored.select("name", "country"), ["name", "country"], "left_anti")
    return number_rows(fresh, ["name", "country"], "id_city", max_id(stored, "id_city")).select(
        *[f.name for f in schemas.DIM_CITY.fields])


def new_hours(stored: DataFrame, candidates: DataFrame) -> DataFrame:
    """Candidate hours not yet stored, with fresh ids after the greatest stored one."""
    fresh = candidates.join(stored.select("date", "hour"), ["date", "hour"], "left_anti")
    return number_rows(fresh, ["date", "hour"], "id_time", max_id(stored, "id_time")).select(
        *[f.name for f in schemas.DIM_TIME.fields])


def merge_dim_city(stored: DataFrame, candidates: DataFrame) -> DataFrame:
    """Stored cities unchanged, plus the new ones."""
    return stored.select(*[f.name for f in schemas.DIM_CITY.fields]).unionByName(new_cities(stored, candidates))


def merge_dim_time(stored: DataFrame, candidates: DataFrame) -> DataFrame:
    """Stored hours unchanged, plus the new ones."""
    return stored.select(*[f.name for f in schemas.DIM_TIME.fields]).unionByName(new_hours(stored, candidates))


def assign_keys(stored_cities: DataFrame, city_candidates: DataFrame,
                stored_hours: DataFrame, hour_candidates: DataFrame) -> DataFrame:
    """Merged dimension rows as ``(kind, natural_key, id, is_new)``."""
    cities_new = new_cities(stored_cities, city_candidates)
    hours_new = new_hours(stored_hours, hour_candidates)

    def city_rows(df, is_new):
        return df.select(F.lit("city").alias("kind"),
                         F.concat_ws("|", "name", "country").alias("natural_key"),
                         F.col("id_city").alias("id"), F.lit(is_new).alias("is_new"))

    def hour_rows(df, is_new):
        key = F.concat(F.date_format("date", "yyyy-MM-dd"), F.lit(" "),
                       F.lpad(F.col("hour").cast("string"), 2, "0"))
        return df.select(F.lit("time").alias("kind"), key.alias("natural_key"),
                         F.col("id_time").alias("id"), F.lit(is_new).alias("is_new"))

    return (city_rows(stored_cities, False).unionByName(city_rows(cities_new, True))
            .unionByName(hour_rows(stored_hours, False)).unionByName(hour_rows(hours_new, True)))
