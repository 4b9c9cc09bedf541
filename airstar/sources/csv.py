"""The clean table as CSV: header line, no index, UTC times ending in +00:00."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstar import schemas

# How date_heure is written and read: 2026-07-29 15:00:00+00:00
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ssxxx"

_CSV_OPTIONS = {
    "header": "true",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timeZone": "UTC",
    "nullValue": "",
}


def write_clean_csv(clean: DataFrame, path: str) -> bool:
    """Replace the CSV output at ``path`` with ``clean``, sorted by city and time.

    With no rows nothing is written and earlier output stays; returns
    whether anything was written. The output is a folder of part files, each
    with its header, whose order follows the sort.
    """
    if clean.isEmpty():
        return False
    ordered = clean.orderBy(F.col("ville").asc(), F.col("date_heure").asc())
    ordered.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
    return True


def read_clean_csv(spark: SparkSession, path: str, extra_columns: bool = False) -> DataFrame:
    """Read clean CSV output back with declared types.

    The fourteen columns are picked by header name and cast, so extra
    component columns and column order do not matter; with
    ``extra_columns`` the extra columns are kept as doubles after them.
    """
    raw = spark.read.options(**_CSV_OPTIONS).option("inferSchema", "false").csv(path)
    typed = []
    for f in schemas.CLEAN.fields:
        if f.name == "date_heure":
            typed.append(F.to_timestamp(F.col(f.name), TIMESTAMP_FORMAT).alias(f.name))
        else:
            typed.append(F.col(f.name).cast(f.dataType).alias(f.name))
    extras = []
    if extra_columns:
        extras = [raw[f"`{c}`"].cast("double").alias(c) for c in raw.columns if c not in schemas.CLEAN_COLUMNS]
    return raw.select(*typed, *extras)
