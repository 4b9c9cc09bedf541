"""Read the collector's tables from a folder of Parquet files.

Each table is ``<folder>/<name>.parquet``. Columns are selected by name and
cast to the declared types, so extra or reordered columns are harmless and
Parquet column pruning and filter pushdown still apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airstar import schemas


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    if schema is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def city_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Cities the clean step knows, keyed by folder slug."""
    return read_table(spark, folder, "city_registry", schemas.REGISTRY)


def raw_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Landed API documents, one row per landed file."""
    return read_table(spark, folder, "raw_documents", schemas.RAW_DOCUMENTS)


def incoming_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that another collector delivered and nobody has taken over yet."""
    return read_table(spark, folder, "incoming_documents", schemas.RAW_DOCUMENTS)


def api_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Log of API calls, one row per call written at least once."""
    return read_table(spark, folder, "api_responses", schemas.API_RESPONSES)


def wh_city(spark: SparkSession, folder: str) -> DataFrame:
    """dim_city as a previous load left it."""
    return read_table(spark, folder, "wh_city", schemas.DIM_CITY)


def wh_hour(spark: SparkSession, folder: str) -> DataFrame:
    """dim_time as a previous load left it."""
    return read_table(spark, folder, "wh_hour", schemas.DIM_TIME)


def wh_fact(spark: SparkSession, folder: str) -> DataFrame:
    """fact_aqi as a previous load left it."""
    return read_table(spark, folder, "wh_fact", schemas.FACT)
