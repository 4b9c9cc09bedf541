"""Reports over the star join: coverage, mean AQI, daily trend, pollutant levels.

All of them read ``star_join`` rows (facts with their city and hour), so a
fact lacking a dimension row is left out. Means skip NULLs and are computed
exactly from the stored decimals before rounding half away from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstar import schemas
from airstar.functions import columns as fc

DEFAULT_POLLUTANTS = ("pm2_5", "pm10", "no2")


def city_overview(star: DataFrame) -> DataFrame:
    """Fact count and first and last date per city and country, largest count first."""
    return (
        star.groupBy(F.col("name").alias("ville"), F.col("country").alias("pays"))
        .agg(F.count(F.lit(1)).alias("nb_mesures"),
             F.min("date").alias("premiere_date"), F.max("date").alias("derniere_date"))
        .orderBy(F.col("nb_mesures").desc(), F.col("ville").asc(), F.col("pays").asc())
    )


def city_state(star: DataFrame) -> DataFrame:
    """Facts, latest hour and exact mean AQI per city and country."""
    return star.groupBy(F.col("name").alias("ville"), F.col("country").alias("pays")).agg(
        F.count(F.lit(1)).alias("n_facts"), F.max(fc.timestamp_of_hour("date", "hour")).alias("last_hour"),
        fc.exact_mean("aqi").cast("decimal(10,2)").alias("aqi_moyen"))


def mean_aqi_by_city(star: DataFrame) -> DataFrame:
    """Mean AQI per city name to 2 decimals, highest first, a NULL mean first of all."""
    return (
        star.groupBy(F.col("name").alias("ville"))
        .agg(fc.exact_mean("aqi").cast("decimal(10,2)").alias("aqi_moyen"))
        .orderBy(F.col("aqi_moyen").desc_nulls_first(), F.col("ville").asc())
    )


def daily_aqi_trend(star: DataFrame, city: str) -> DataFrame:
    """Unrounded mean AQI per UTC day for one city name, by date; empty days are not filled."""
    return (
        star.where(F.col("name") == F.lit(city))
        .groupBy("date").agg(F.avg(F.col("aqi").cast("double")).alias("aqi_moyen"))
        .orderBy("date")
    )


def pollutant_means(star: DataFrame, pollutants=DEFAULT_POLLUTANTS) -> DataFrame:
    """Mean of each pollutant per city name, each rounded to 2 decimals."""
    return star.groupBy(F.col("name").alias("ville")).agg(
        *[fc.exact_mean(p).cast("decimal(14,2)").alias(p) for p in pollutants])


def city_hour_coverage(star: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Share of the observed hours (``dim_time`` rows) that hold a fact, per city."""
    span = dim_time.select(F.count(F.lit(1))).scalar()
    hour_ts = fc.timestamp_of_hour("date", "hour")
    return (
        star.groupBy(F.col("name").alias("ville"), F.col("country").alias("pays"))
        .agg(F.count(F.lit(1)).alias("n_facts"), F.min(hour_ts).alias("first_hour"),
             F.max(hour_ts).alias("last_hour"))
        .select("ville", "pays", "n_facts", span.cast("long").alias("span_hours"),
                "first_hour", "last_hour",
                (F.col("n_facts") / span.cast("double")).alias("coverage"))
    )


def collection_gaps(star: DataFrame) -> DataFrame:
    """Each run of missing UTC hours between two facts of a city.

    The window partitions by city: a city holds at most one fact per hour,
    so a partition is bounded by the hours in the span, whatever the data
    volume. Facts are first reduced to distinct hours.
    """
    hours = star.select(F.col("name").alias("ville"), F.col("country").alias("pays"),
                        (F.unix_date("date").cast("long") * 24 + F.col("hour")).alias("h")).distinct()
    w = Window.partitionBy("ville", "pays").orderBy("h")
    gaps = hours.withColumn("prev", F.lag("h").over(w)).where(F.col("h") - F.col("prev") > 1)
    return gaps.select(
        "ville", "pays",
        F.timestamp_seconds((F.col("prev") + 1) * 3600).alias("gap_start"),
        F.timestamp_seconds((F.col("h") - 1) * 3600).alias("gap_end"),
        (F.col("h") - F.col("prev") - 1).cast("long").alias("n_hours"),
    )


def weekday_aqi(star: DataFrame) -> DataFrame:
    """Mean AQI per city and stored weekday, with the weekend flag and fact count."""
    return star.groupBy(F.col("name").alias("ville"), "day_of_week").agg(
        F.max("is_weekend").alias("is_weekend"),
        F.count(F.lit(1)).alias("n_facts"),
        fc.exact_mean("aqi").cast("decimal(10,2)").alias("aqi_moyen"),
    )


def monthly_aqi(star: DataFrame) -> DataFrame:
    """Monthly mean AQI and pm2_5 per city, from the stored month and year."""
    return star.groupBy(F.col("name").alias("ville"), "year", "month").agg(
        F.count(F.lit(1)).alias("n_facts"),
        fc.exact_mean("aqi").cast("decimal(10,2)").alias("aqi_moyen"),
        fc.exact_mean("pm2_5").cast("decimal(14,2)").alias("pm2_5"),
    )


# Names of the air-quality index levels 1 to 5 the API reports.
AQI_LEVELS = ["Good", "Fair", "Moderate", "Poor", "Very Poor"]


def aqi_level_distribution(star: DataFrame) -> DataFrame:
    """Facts per city and AQI level, with the level's name and share of the city's facts.

    Levels outside 1 to 5 keep their number with no name; a NULL AQI counts
    as its own level. One aggregation, then a window over the (at most a
    few) levels of each city.
    """
    counts = star.groupBy(F.col("name").alias("ville"), F.col("aqi").alias("level")).agg(
        F.count(F.lit(1)).alias("n_facts"))
    names = F.array(*[F.lit(n) for n in AQI_LEVELS])
    label = F.when(F.col("level").between(1, len(AQI_LEVELS)),
                   F.element_at(names, F.col("level").cast("int")))
    total = F.sum("n_facts").over(Window.partitionBy("ville"))
    return counts.select("ville", "level", label.alias("label"), "n_facts",
                         (F.col("n_facts") / total).alias("share"))


def hourly_aqi_profile(star: DataFrame) -> DataFrame:
    """Mean AQI per city and UTC hour of day (0 to 23): the daily cycle."""
    return star.groupBy(F.col("name").alias("ville"), "hour").agg(
        F.count(F.lit(1)).alias("n_facts"),
        fc.exact_mean("aqi").cast("decimal(10,2)").alias("aqi_moyen"),
    )


def latest_aqi_per_city(star: DataFrame) -> DataFrame:
    """The most recent fact per city, measures as stored (an older value never fills a NULL).

    A max over a struct led by ``(date, hour)`` keeps the whole latest row
    and aggregates partially before the shuffle.
    """
    latest = star.groupBy(F.col("name").alias("ville"), F.col("country").alias("pays")).agg(
        F.max(F.struct("date", "hour", "aqi", "pm2_5", "pm10")).alias("f"))
    return latest.select("ville", "pays", "f.date", "f.hour", "f.aqi", "f.pm2_5", "f.pm10")


def pollution_episodes(star: DataFrame, min_aqi: int = 4) -> DataFrame:
    """Runs of consecutive hours in which a city's air-quality index is at least ``min_aqi``."""
    hour = (F.unix_date("date") * 24 + F.col("hour")).alias("at")
    poor = (star.groupBy("name", "country", hour).agg(F.max("aqi").alias("aqi"), F.max("pm2_5").alias("pm2_5"))
            .where(F.col("aqi") >= min_aqi))
    # Consecutive hours keep the same distance to their rank; a city has one row per hour at most.
    rank = F.row_number().over(Window.partitionBy("name", "country").orderBy("at"))
    return poor.withColumn("episode", F.col("at") - rank).groupBy("name", "country", "episode").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("n_hours"),
        F.max("aqi").cast("short").alias("max_aqi"), F.max("pm2_5").alias("max_pm2_5")).select(
        F.col("name").alias("ville"), F.col("country").alias("pays"), F.timestamp_seconds(F.col("first") * 3600).alias("start_hour"),
        F.timestamp_seconds(F.col("last") * 3600).alias("end_hour"), "n_hours", "max_aqi", "max_pm2_5")


def pollutant_drivers(star: DataFrame) -> DataFrame:
    """How closely each pollutant follows the air-quality index in each city: their Pearson correlation.

    It is NULL where fewer than two facts hold both values, or where either never changes.
    """
    measures = []
    for p in schemas.POLLUTANTS:
        value = F.when(F.col("aqi").isNotNull(), F.col(p)).cast("double")
        index = F.when(F.col(p).isNotNull(), F.col("aqi")).cast("double")
        varies = (F.min(value) < F.max(value)) & (F.min(index) < F.max(index))
        together = F.try_divide(F.covar_pop(index, value), F.stddev_pop(index) * F.stddev_pop(value))
        together = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), together))
        measures.append(F.struct(F.lit(p).alias("pollutant"), F.count(value).alias("n_hours"),
                                 F.when(varies, together).alias("correlation")).alias(p))
    return (star.groupBy(F.col("name").alias("ville")).agg(*measures)
            .select("ville", F.explode(F.array(*schemas.POLLUTANTS)).alias("m")).select("ville", "m.*"))
