"""Keep-last deduplication: one reading per city and second, one per city and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstar import schemas
from airstar.functions import columns as fc
from airstar.operators.readings import READING_ORDER


def keep_last(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The whole row with the greatest ``order`` tuple per ``keys``.

    Planned as ``row_number() = 1``: Spark runs a partial group limit in each
    task before the shuffle, so a key repeated across many rows (a group of
    copies) is cut down to one row per task before it moves.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def dedup_readings(readings: DataFrame) -> DataFrame:
    """One reading per ``(ville, date_heure)``: the last to arrive wins, whole.

    Last means greatest document time, then batch, then doc_id, then list
    position, so the winner never depends on file listing order.
    """
    return keep_last(readings, ["ville", "date_heure"], READING_ORDER)


def with_utc_hour(df: DataFrame) -> DataFrame:
    return df.withColumn("date", fc.utc_date("date_heure")).withColumn("hour", fc.utc_hour("date_heure"))


def latest_per_hour(clean: DataFrame) -> DataFrame:
    """The latest whole reading per city and UTC hour, without averaging.

    Rows hold ``ville, pays, date, hour`` and the reading; 10:05 and 10:50
    give the 10:50 reading even when its measures are NULL.
    """
    return keep_last(with_utc_hour(clean), ["ville", "pays", "date", "hour"], ["date_heure"])


def sort_clean(clean: DataFrame) -> DataFrame:
    """Clean rows in ascending ``(ville, date_heure)`` order, by code point."""
    return clean.orderBy(F.col("ville").asc(), F.col("date_heure").asc())


def rows_per_city(clean: DataFrame) -> DataFrame:
    """Clean rows per city, as the clean step reports them."""
    return clean.groupBy("ville").agg(F.count(F.lit(1)).alias("n_rows"))


def extra_component_names(readings: DataFrame) -> DataFrame:
    """Distinct component keys beyond the eight known pollutants."""
    return (
        readings.select(F.explode(F.map_keys("components")).alias("key_name"))
        .where(~F.col("key_name").isin(schemas.POLLUTANTS))
        .distinct()
    )
