"""Check facts against published limits: daily health guidelines and the levels of the air-quality index.

Values are compared as sums of the stored decimals, so no mean is rounded before it meets its limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Greatest healthy daily value of each pollutant, in micrograms per cubic metre.
DAILY_LIMITS = {"pm2_5": 15, "pm10": 45, "no2": 25, "so2": 40, "co": 4000, "o3": 100}
MIN_DAY_HOURS = 18  # hours with a value that a day needs to count
OZONE_HOURS, MIN_OZONE_HOURS = 8, 6  # ozone is averaged over so many hours, of which so many need a value

# Values from which each pollutant reaches levels 2 to 5 of the air-quality index, in micrograms per cubic metre.
LEVEL_BOUNDS = {
    "so2": (20, 80, 250, 350),
    "no2": (40, 70, 150, 200),
    "pm10": (20, 50, 100, 200),
    "pm2_5": (10, 25, 50, 75),
    "o3": (60, 100, 140, 180),
    "co": (4400, 9400, 12400, 15400),
}


def _mean_over(total: Column, count: Column, limit: int) -> Column:
    return total > count * F.lit(limit)


def guideline_days(star: DataFrame, limits: dict[str, int] = DAILY_LIMITS) -> DataFrame:
    """Days with enough values per city, year and pollutant, and how many of them were above the limit.

    A day's value is the mean of its hours; for ozone it is the greatest mean of the eight hours
    that end with one of the day's hours, which may begin on the day before.
    """
    others = [p for p in limits if p != "o3"]
    hours = F.array(*[F.max(F.when(F.col("hour") == h, F.col("o3"))) for h in range(24)])
    days = star.groupBy("name", "country", "date").agg(
        hours.alias("o3"), *[F.sum(p).alias(f"{p}_sum") for p in others], *[F.count(p).alias(f"{p}_n") for p in others])
    # One row per city and day, so a city's window stays small.
    before = Window.partitionBy("name", "country").orderBy("date")
    reach = OZONE_HOURS - 1
    night = F.when(F.date_add(F.lag("date").over(before), 1) == F.col("date"), F.slice(F.lag("o3").over(before), 25 - reach, reach))
    days = days.withColumn("around", F.concat(F.coalesce(night, F.array_repeat(F.lit(None).cast("decimal(10,4)"), reach)), "o3"))
    spans = F.transform(F.sequence(F.lit(1), F.lit(24)), lambda h: F.filter(F.slice("around", h, OZONE_HOURS), lambda v: v.isNotNull()))
    days = days.withColumn("spans", F.filter(spans, lambda s: F.size(s) >= MIN_OZONE_HOURS))

    def total(span: Column) -> Column:
        return F.aggregate(span, F.lit(0).cast("decimal(20,4)"), lambda a, v: (a + v).cast("decimal(20,4)"))

    found = [F.struct(F.lit(p).alias("pollutant"), F.col(f"{p}_n").alias("n"),
                      _mean_over(F.col(f"{p}_sum"), F.col(f"{p}_n"), limits[p]).alias("over")) for p in others]
    if "o3" in limits:
        found.append(F.struct(F.lit("o3").alias("pollutant"), F.size("spans").cast("long").alias("n"),
                              F.exists("spans", lambda s: _mean_over(total(s), F.size(s), limits["o3"])).alias("over")))
    return (days.select("name", "country", F.year("date").cast("short").alias("year"), F.explode(F.array(*found)).alias("day"))
            .where(F.col("day.n") >= MIN_DAY_HOURS)
            .groupBy(F.col("name").alias("ville"), F.col("country").alias("pays"), "year", F.col("day.pollutant").alias("pollutant"))
            .agg(F.count(F.lit(1)).alias("n_days"), F.count_if("day.over").alias("n_over")))


def recheck_aqi(star: DataFrame) -> DataFrame:
    """Facts whose air-quality index is missing or is not the greatest level of their pollutants, with the pollutants at that level."""
    levels = {p: F.when(F.col(p).isNotNull(), sum(((F.col(p) >= b).cast("int") for b in bounds), F.lit(1)))
              for p, bounds in sorted(LEVEL_BOUNDS.items())}
    level = F.greatest(*levels.values())
    drivers = F.array_join(F.array(*[F.when(own == F.col("level"), F.lit(p)) for p, own in levels.items()]), ",")
    return star.withColumn("level", level.cast("short")).where(
        F.col("level").isNotNull() & ~F.col("aqi").eqNullSafe(F.col("level"))).select(
        "id_fact", F.col("name").alias("ville"), F.col("country").alias("pays"), "date", "hour", "aqi", "level", drivers.alias("drivers"))
