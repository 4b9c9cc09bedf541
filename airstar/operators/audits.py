"""Audits of the landed data: drift, conflicts, copies, late arrivals, coverage.

Each one aggregates before it shuffles, so a hot city or a large group of
copied documents is cut down inside each task first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstar import schemas
from airstar.functions import columns as fc

# Coordinates that differ from the registry by more than this many degrees drift.
DRIFT_TOLERANCE = "0.0001"


def extra_component_keys(readings: DataFrame) -> DataFrame:
    """Component keys beyond the eight known pollutants: how often, in how many cities, when."""
    keys = readings.select(
        "folder", "date_heure", F.explode(F.map_keys("components")).alias("key_name")
    ).where(~F.col("key_name").isin(schemas.POLLUTANTS))
    return keys.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.count_distinct("folder").alias("n_cities"),
        F.min("date_heure").alias("first_seen"),
        F.max("date_heure").alias("last_seen"),
    )


def coord_drift(parsed_known: DataFrame) -> DataFrame:
    """Known documents whose payload coordinates differ from the registry's.

    Compared as decimals, so a difference of exactly 0.0001 degrees is not drift.
    """
    lon, lat = F.col("payload.coord.lon"), F.col("payload.coord.lat")

    def delta(a, b):
        return F.abs(a.cast("decimal(24,12)") - b.cast("decimal(24,12)"))

    d_lon, d_lat = delta(lon, F.col("longitude")), delta(lat, F.col("latitude"))
    tol = F.lit(DRIFT_TOLERANCE).cast("decimal(24,12)")
    return (
        parsed_known.where(lon.isNotNull() & lat.isNotNull())
        .where((d_lon > tol) | (d_lat > tol))
        .select("doc_id", F.col("folder").alias("slug"), lon.alias("lon"), lat.alias("lat"),
                "longitude", "latitude",
                F.greatest(d_lon, d_lat).cast("double").alias("max_delta"))
    )


def reading_conflicts(readings: DataFrame) -> DataFrame:
    """City-seconds where documents disagree on the values of one reading.

    NULL equals NULL in the comparison; the winner is the reading the clean
    step keeps.
    """
    values = F.struct(*[F.col(m) for m in schemas.MEASURES])
    order = F.struct(*[F.col(c) for c in ("doc_time", "batch", "doc_id", "position")])
    return (
        readings.groupBy("ville", "date_heure").agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.count_distinct(values).alias("n_versions"),
            F.max_by("doc_id", order).alias("winner_doc_id"),
        )
        .where(F.col("n_versions") >= 2)
    )


def duplicate_documents(docs: DataFrame) -> DataFrame:
    """Documents landed more than once with identical bodies in one folder.

    Bodies are compared by their SHA-256 digest and length, so they never move.
    """
    return (
        docs.groupBy("folder", F.sha2("body", 256).alias("digest"), F.length("body").alias("body_length")).agg(
            F.count(F.lit(1)).alias("n_docs"),
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
        )
        .where(F.col("n_docs") >= 2)
        .select("folder", "n_docs", "first_doc_id", "last_doc_id", F.col("body_length").cast("int"))
    )


def same_second_names(docs: DataFrame) -> DataFrame:
    """Document names held by two or more landed documents (calls in the same second)."""
    return (
        docs.groupBy("path").agg(
            F.count(F.lit(1)).alias("n_docs"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
        .where(F.col("n_docs") >= 2)
    )


def late_readings(readings: DataFrame) -> DataFrame:
    """Readings that landed after a newer reading of the same city and UTC hour.

    Landing order is doc_id order: each reading is compared with the newest one of its
    city and hour in earlier documents.
    """
    earlier = (Window.partitionBy("ville", "hour_start").orderBy("doc_id")
               .rangeBetween(Window.unboundedPreceding, -1))
    return (
        readings.select("doc_id", "position", "ville", "date_heure", fc.hour_start("date_heure").alias("hour_start"))
        .withColumn("newer_date_heure", F.max("date_heure").over(earlier))
        .where(F.col("newer_date_heure") > F.col("date_heure"))
        .select("doc_id", "position", "ville", "date_heure", "newer_date_heure")
    )


def backfill_window_coverage(parsed_known: DataFrame) -> DataFrame:
    """Hourly completeness of each history document (a list of more than one entry).

    Computed per document with array functions, so it needs no shuffle.
    """
    dts = F.filter(F.transform(F.col("payload.list"), lambda e: e["dt"]), lambda x: x.isNotNull())
    hours = F.array_distinct(F.transform(dts, lambda x: F.floor(x / 3600)))
    first, last = F.array_min(dts), F.array_max(dts)
    expected = F.floor(last / 3600) - F.floor(first / 3600) + 1
    return (
        parsed_known.where(F.size(F.col("payload.list")) > 1)
        .select(
            "doc_id", F.col("folder").alias("slug"),
            F.timestamp_seconds(first).alias("first_dt"),
            F.timestamp_seconds(last).alias("last_dt"),
            F.size(F.col("payload.list")).cast("int").alias("n_entries"),
            F.size(F.array_distinct(dts)).cast("int").alias("n_distinct"),
            expected.cast("long").alias("expected_hours"),
            (expected - F.size(hours)).cast("long").alias("missing_hours"),
        )
    )
