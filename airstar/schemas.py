"""Declared schemas for every layer: payload, readings, clean table, star."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight pollutant components of a reading, in micrograms per cubic metre,
# in the order the clean table and the fact table list them.
POLLUTANTS = ["co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3"]

# The nine measures of a fact: the air-quality index and the pollutants.
MEASURES = ["aqi"] + POLLUTANTS

# One landed API document: coordinates and a list of hourly entries.
# ``components`` stays an open map so unknown keys survive parsing.
PAYLOAD = T.StructType([
    T.StructField("coord", T.StructType([
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
    ])),
    T.StructField("list", T.ArrayType(T.StructType([
        T.StructField("main", T.StructType([T.StructField("aqi", T.DoubleType())])),
        T.StructField("components", T.MapType(T.StringType(), T.DoubleType())),
        T.StructField("dt", T.LongType()),
    ]))),
])

REGISTRY = T.StructType([
    T.StructField("slug", T.StringType()),
    T.StructField("ville", T.StringType()),
    T.StructField("pays", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

RAW_DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

API_RESPONSES = T.StructType([
    T.StructField("call_id", T.LongType()),
    T.StructField("ville", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("window_start", T.LongType()),
    T.StructField("window_end", T.LongType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

# The published clean table: one row per city and second.
CLEAN = T.StructType(
    [
        T.StructField("ville", T.StringType()),
        T.StructField("pays", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("date_heure", T.TimestampType()),
        T.StructField("aqi", T.IntegerType()),
    ]
    + [T.StructField(p, T.DoubleType()) for p in POLLUTANTS]
)
CLEAN_COLUMNS = [f.name for f in CLEAN.fields]

POLLUTANT_DECIMAL = T.DecimalType(10, 4)
COORD_DECIMAL = T.DecimalType(9, 6)

DIM_CITY = T.StructType([
    T.StructField("id_city", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("latitude", COORD_DECIMAL),
    T.StructField("longitude", COORD_DECIMAL),
])

DIM_TIME = T.StructType([
    T.StructField("id_time", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("hour", T.ShortType()),
    T.StructField("day_of_week", T.StringType()),
    T.StructField("is_weekend", T.BooleanType()),
    T.StructField("month", T.ShortType()),
    T.StructField("year", T.ShortType()),
])

FACT = T.StructType(
    [
        T.StructField("id_fact", T.LongType()),
        T.StructField("id_time", T.LongType()),
        T.StructField("id_city", T.LongType()),
        T.StructField("aqi", T.ShortType()),
    ]
    + [T.StructField(p, POLLUTANT_DECIMAL) for p in POLLUTANTS]
)
FACT_COLUMNS = [f.name for f in FACT.fields]

# Columns the stored fact table carries beyond the logical ones: the
# reading a fact came from (its timestamp and arrival order), so a later
# batch can tell whether its reading is newer, and the month partition.
FACT_SOURCE = T.StructType([
    T.StructField("src_date_heure", T.TimestampType()),
    T.StructField("src_doc_time", T.TimestampType()),
    T.StructField("src_batch", T.LongType()),
    T.StructField("src_doc_id", T.LongType()),
    T.StructField("src_position", T.IntegerType()),
])
FACT_PARTITION = "fact_month"
STORED_FACT = T.StructType(
    FACT.fields + FACT_SOURCE.fields + [T.StructField(FACT_PARTITION, T.IntegerType())]
)
# A fact in a month that a load rewrote, with what the load did to it.
CHANGED_FACT = T.StructType(STORED_FACT.fields + [T.StructField("change", T.StringType())])

# Output of a load: the fact table with each fact's city and hour.
LOADED_FACT_COLUMNS = ["id_fact", "id_time", "id_city", "name", "country", "date", "hour"] + MEASURES
