"""Requests and responses of the collector: backfill windows, routing, outcomes, landing."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstar.functions import columns as fc

WINDOW_DAYS = 30  # a backfill "month"
WINDOW_SECONDS = WINDOW_DAYS * 86400
BACKFILL_WINDOWS = 12

# Endpoints of the air-pollution API.
CURRENT_URL = "http://api.openweathermap.org/data/2.5/air_pollution"
HISTORY_URL = "http://api.openweathermap.org/data/2.5/air_pollution/history"


def epoch_seconds(as_of: _dt.datetime) -> int:
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=_dt.timezone.utc)
    return int(as_of.timestamp())


def backfill_windows(spark: SparkSession, as_of: _dt.datetime, n: int = BACKFILL_WINDOWS) -> DataFrame:
    """``n`` adjacent 30-day windows ending at ``as_of``, oldest first (window_no 1).

    Neighbours share a bound. The clock is an argument, read once.
    """
    end = epoch_seconds(as_of)
    back = F.lit(n) - F.col("id") + 1
    return spark.range(1, n + 1).select(
        F.col("id").cast("int").alias("window_no"),
        (F.lit(end) - back * WINDOW_SECONDS).alias("window_start"),
        (F.lit(end) - (back - 1) * WINDOW_SECONDS).alias("window_end"),
    )


def plan_requests(registry: DataFrame, as_of: _dt.datetime, n: int = BACKFILL_WINDOWS) -> DataFrame:
    """Every registry city with every backfill window; with ``n = 0`` one current call per city.

    Windows are generated per city row (no join), so the plan scales with
    the registry alone.
    """
    cities = registry.select("ville", "latitude", "longitude")
    if n <= 0:
        return cities.select(
            "ville", "latitude", "longitude",
            F.lit(None).cast("int").alias("window_no"),
            F.lit(None).cast("long").alias("window_start"),
            F.lit(None).cast("long").alias("window_end"),
            F.lit("current").alias("endpoint"),
        )
    end = epoch_seconds(as_of)
    per_city = cities.withColumn("window_no", F.explode(F.sequence(F.lit(1), F.lit(n))))
    back = F.lit(n) - F.col("window_no") + 1
    return per_city.select(
        "ville", "latitude", "longitude",
        F.col("window_no").cast("int").alias("window_no"),
        (F.lit(end) - back * WINDOW_SECONDS).cast("long").alias("window_start"),
        (F.lit(end) - (back - 1) * WINDOW_SECONDS).cast("long").alias("window_end"),
        F.lit("history").alias("endpoint"),
    )


def plan_gap_backfill(registry: DataFrame, held: DataFrame, as_of: _dt.datetime, n: int = BACKFILL_WINDOWS) -> DataFrame:
    """The history calls that can fill missing hours, and how many hours each would fill.

    ``held`` has a row (slug, hour) for each UTC hour, in hours since 1970, that a city
    holds; repeated rows count once. A call covers one of ``n`` 30-day windows that end at
    ``as_of``, a full hour. Windows without a missing hour are left out.
    """
    end, hours = epoch_seconds(as_of) // 3600, WINDOW_DAYS * 24
    counts = (held.where(F.col("hour").between(end - n * hours, end - 1)).distinct()
              .groupBy("slug", F.floor((F.col("hour") - (end - n * hours)) / hours).cast("int").alias("window"))
              .agg(F.count("*").alias("held")))
    windows = registry.select("slug", "ville", "latitude", "longitude", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("window"))
    start = (F.lit(end - n * hours) + F.col("window") * hours) * 3600
    return windows.join(counts, ["slug", "window"], "left").select(
        "slug", "ville", "latitude", "longitude", start.cast("long").alias("window_start"),
        (start + WINDOW_SECONDS).cast("long").alias("window_end"),
        (hours - F.coalesce("held", F.lit(0))).cast("long").alias("missing_hours")).where("missing_hours > 0")


def is_history(start, end) -> F.Column:
    """History when both bounds are set and non-zero; a bound of 0 counts as unset."""
    s, e = F.col(start), F.col(end)
    return F.coalesce(s.isNotNull() & e.isNotNull() & (s != 0) & (e != 0), F.lit(False))


def route(requests: DataFrame, lat: str = "latitude", lon: str = "longitude",
          start: str = "window_start", end: str = "window_end") -> DataFrame:
    """Add ``endpoint``, ``url`` and the query parameters of each request."""
    hist = is_history(start, end)
    params = F.when(
        hist,
        F.create_map(F.lit("lat"), F.col(lat).cast("string"), F.lit("lon"), F.col(lon).cast("string"),
                     F.lit("start"), F.col(start).cast("string"), F.lit("end"), F.col(end).cast("string")),
    ).otherwise(F.create_map(F.lit("lat"), F.col(lat).cast("string"), F.lit("lon"), F.col(lon).cast("string")))
    return requests.select(
        "*",
        F.when(hist, F.lit("history")).otherwise(F.lit("current")).alias("endpoint_kind"),
        F.when(hist, F.lit(HISTORY_URL)).otherwise(F.lit(CURRENT_URL)).alias("url"),
        params.alias("params"),
    )


def distinct_calls(responses: DataFrame) -> DataFrame:
    """One row per call id: rows the log repeats are whole copies, so any one stands for all."""
    return responses.dropDuplicates(["call_id"])


def route_requests(responses: DataFrame) -> DataFrame:
    """Endpoint and bounds of each logged call."""
    hist = is_history("window_start", "window_end")
    return distinct_calls(responses).select(
        "call_id",
        F.when(hist, F.lit("history")).otherwise(F.lit("current")).alias("endpoint"),
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"),
        F.when(hist, F.col("window_start")).alias("window_start"),
        F.when(hist, F.col("window_end")).alias("window_end"),
    )


def failure_reason(status) -> F.Column:
    s = F.col(status)
    return (F.when(s == 200, F.lit(None).cast("string"))
            .when(s.isNull(), F.lit("timeout"))
            .otherwise(F.concat(F.lit("http_"), s.cast("string"))))


def split_responses(responses: DataFrame) -> DataFrame:
    """Each call once, marked accepted (status 200) or failed with its reason."""
    return distinct_calls(responses).select(
        "call_id", "ville", "fetched_at", "status",
        F.coalesce(F.col("status") == 200, F.lit(False)).alias("accepted"),
        failure_reason("status").alias("reason"),
    )


def failed_responses(responses: DataFrame) -> DataFrame:
    return split_responses(responses).where(~F.col("accepted"))


def fetch_failures(responses: DataFrame) -> DataFrame:
    """Failed calls per city as passed and reason, with when they happened."""
    return (
        failed_responses(responses).groupBy("ville", "reason").agg(
            F.count(F.lit(1)).alias("n_calls"),
            F.min("fetched_at").alias("first_at"),
            F.max("fetched_at").alias("last_at"),
        )
    )


def land_documents(responses: DataFrame) -> DataFrame:
    """Accepted calls as documents: slug, name from the UTC call time, body untouched."""
    # Copies of a call are equal in every column, so failed ones can go before the shuffle.
    ok = distinct_calls(responses.where(F.coalesce(F.col("status") == 200, F.lit(False))))
    slug = fc.slug_of("ville")
    return ok.select(
        "call_id",
        slug.alias("slug"),
        fc.document_name(slug, F.col("fetched_at")).alias("doc_name"),
        "fetched_at",
        "body",
    )
