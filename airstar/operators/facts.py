"""Fact rows: key lookup, projection to warehouse types, upsert and star join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstar import schemas
from airstar.functions import columns as fc
from airstar.operators.keys import first_ids, one_id

FACT_KEYS = ["id_time", "id_city"]
SOURCE_COLUMNS = [f.name for f in schemas.FACT_SOURCE.fields]

# Largest absolute pollutant value decimal(10,4) holds after rounding.
POLLUTANT_LIMIT = 1_000_000


def fact_month(date) -> F.Column:
    """Partition value of a fact: year * 100 + month of its UTC date."""
    d = F.col(date) if isinstance(date, str) else date
    return (F.year(d) * 100 + F.month(d)).cast("int")


def _hours(dim_time: DataFrame) -> DataFrame:
    return dim_time.select("id_time", "date", F.col("hour").cast("short").alias("hour"))


def resolve_city_key(clean: DataFrame, dim_city: DataFrame) -> DataFrame:
    """Attach ``id_city`` by exact name and country, never by name alone."""
    cities = one_id(dim_city.select("id_city", F.col("name").alias("ville"),
                                    F.col("country").alias("pays")), "id_city", "ville", "pays")
    return clean.join(cities, ["ville", "pays"], "inner")


def resolve_time_key(clean: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Attach ``id_time`` by the UTC date and hour of ``date_heure``."""
    hours = one_id(_hours(dim_time), "id_time", "date", "hour")
    keyed = clean.withColumn("date", fc.utc_date("date_heure")).withColumn(
        "hour", fc.utc_hour("date_heure").cast("short"))
    return keyed.join(hours, ["date", "hour"], "inner")


def _pollutant(name: str) -> F.Column:
    rounded = F.round(F.col(name), 4)
    return (
        F.when(F.abs(rounded) >= POLLUTANT_LIMIT,
               F.raise_error(F.concat(F.lit(f"{name} does not fit decimal(10,4): "), F.col(name).cast("string"))))
        .otherwise(rounded)
        .cast(schemas.POLLUTANT_DECIMAL)
        .alias(name)
    )


def project_facts(latest: DataFrame) -> DataFrame:
    """Latest readings per city and hour shaped as fact rows with the warehouse types.

    Pollutants are rounded half away from zero to 4 decimals; one that does
    not fit decimal(10,4) fails the job. The reading's timestamp and arrival
    order ride along (NULL when unknown) so later loads can compare versions,
    as does an ``id_fact`` given to the row.
    """
    cols = set(latest.columns)

    def src(name, alias, dtype):
        return (F.col(name) if name in cols else F.lit(None)).cast(dtype).alias(alias)

    return latest.select(
        F.col("ville").alias("name"),
        F.col("pays").alias("country"),
        "date",
        F.col("hour").cast("short").alias("hour"),
        F.col("aqi").cast("short").alias("aqi"),
        *[_pollutant(p) for p in schemas.POLLUTANTS],
        *[c for c in ("id_fact",) if c in cols],
        src("date_heure", "src_date_heure", "timestamp"),
        src("doc_time", "src_doc_time", "timestamp"),
        src("batch", "src_batch", "long"),
        src("doc_id", "src_doc_id", "long"),
        src("position", "src_position", "int"),
    )


def fact_candidates(projected: DataFrame, dim_city: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Projected facts keyed through the (merged) dimensions, with their month partition.

    Each fact gets one key, also where a dimension holds its city or hour under several ids.
    """
    cities = one_id(dim_city, "id_city", "name", "country")
    hours = one_id(_hours(dim_time), "id_time", "date", "hour")
    return (
        projected.join(cities, ["name", "country"], "inner")
        .join(hours, ["date", "hour"], "inner")
        .withColumn(schemas.FACT_PARTITION, fact_month("date"))
    )


def repeated_ids(dim_city: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Ids of cities and hours that a dimension also holds under a lesser id."""
    cities = first_ids(dim_city, "id_city", "name", "country").where("id_city > first_id_city")
    hours = first_ids(_hours(dim_time), "id_time", "date", "hour").where("id_time > first_id_time")
    return cities.select(F.col("id_city").alias("id")).unionByName(hours.select(F.col("id_time").alias("id")))


def meet_stored(candidates: DataFrame, stored: DataFrame, dim_city: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Candidates under the key of every stored fact of their city and hour, or their own if there is none.

    Only needed where a dimension holds a city or hour under several ids.
    """
    first = [f"first_{k}" for k in FACT_KEYS]
    keys = (stored.select(*FACT_KEYS).distinct()
            .join(first_ids(dim_city, "id_city", "name", "country"), "id_city")
            .join(first_ids(_hours(dim_time), "id_time", "date", "hour"), "id_time"))
    return (candidates.withColumnsRenamed(dict(zip(FACT_KEYS, first))).join(keys, first, "left")
            .withColumns({k: F.coalesce(k, f) for k, f in zip(FACT_KEYS, first)}).drop(*first))


def _source_order(prefix: str) -> F.Column:
    return F.struct(*[F.col(f"{prefix}.{c}") for c in SOURCE_COLUMNS])


def upsert_facts(stored: DataFrame, candidates: DataFrame, newest_wins: bool = False) -> DataFrame:
    """Stored facts merged with candidates, one row per ``(id_time, id_city)``.

    A candidate with no stored fact is inserted under its own id. A candidate with a stored fact replaces all nine measures,
    NULLs included, and keeps the stored id. A stored fact without candidate
    is kept. With ``newest_wins`` a stored fact whose source reading is newer
    than the candidate's (by timestamp, then arrival order) is kept instead;
    a fact with no recorded source always loses. ``change`` tells which.
    """
    keep = schemas.MEASURES + SOURCE_COLUMNS
    s = stored.select(*FACT_KEYS, "id_fact", *keep, schemas.FACT_PARTITION).alias("s")
    c = candidates.select(*FACT_KEYS, "id_fact", *keep, schemas.FACT_PARTITION).alias("c")
    both = s.join(c, FACT_KEYS, "full_outer")
    has_s = F.col("s.id_fact").isNotNull()
    # Every candidate carries its month partition; a stored-only row has none.
    has_c = F.col("c.fact_month").isNotNull()
    if newest_wins:
        stored_wins = has_s & F.col("s.src_date_heure").isNotNull() & (
            _source_order("s") >= _source_order("c"))
    else:
        stored_wins = F.lit(False)
    take_c = has_c & ~stored_wins
    change = (F.when(~has_c, F.lit("kept")).when(~has_s, F.lit("inserted"))
              .when(stored_wins, F.lit("kept")).otherwise(F.lit("updated")))
    return both.select(
        F.coalesce("s.id_fact", "c.id_fact").alias("id_fact"),
        *FACT_KEYS,
        *[F.when(take_c, F.col(f"c.{m}")).otherwise(F.col(f"s.{m}")).alias(m) for m in keep],
        F.coalesce(F.col("c.fact_month"), F.col("s.fact_month")).alias(schemas.FACT_PARTITION),
        change.alias("change"),
    )


def latest_facts(facts: DataFrame) -> DataFrame:
    """One fact per ``(id_time, id_city)`` from several loads: the newest source reading, under the id given first.

    Newest is the order of ``upsert_facts`` with ``newest_wins``; later loads give greater ids.
    """
    newest = F.max(F.struct(*SOURCE_COLUMNS, *schemas.MEASURES, schemas.FACT_PARTITION)).alias("f")
    return facts.groupBy(*FACT_KEYS).agg(F.min("id_fact").alias("id_fact"), newest).select(
        *[c if c in ("id_fact", *FACT_KEYS) else f"f.{c}" for c in schemas.STORED_FACT.names])


def revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Measures of stored facts that a load overwrote with another value: (id_fact, measure, old_value, new_value).

    ``after`` are rewritten facts with their ``change``; a NULL that gets a value, or the reverse, is a change.
    """
    changes = [F.struct(F.lit(m).alias("measure"), F.col(f"b.{m}").cast(schemas.POLLUTANT_DECIMAL).alias("old_value"),
                        F.col(f"a.{m}").cast(schemas.POLLUTANT_DECIMAL).alias("new_value")) for m in schemas.MEASURES]
    updated = after.where("change = 'updated'").alias("a")
    return (updated.join(before.alias("b"), F.col("a.id_fact") == F.col("b.id_fact"))
            .select(F.col("a.id_fact"), F.col("a.id_city"), F.col("a.id_time"), F.explode(F.array(*changes)).alias("c"))
            .select("id_fact", "id_city", "id_time", "c.*").where(~F.col("old_value").eqNullSafe(F.col("new_value"))))


def star_join(dim_city: DataFrame, dim_time: DataFrame, fact: DataFrame) -> DataFrame:
    """Each fact with its city and hour; facts lacking either dimension row drop out."""
    cities = dim_city.select("id_city", "name", "country")
    hours = dim_time.select("id_time", "date", "hour", "day_of_week",
                                              "is_weekend", "month", "year")
    return (
        fact.join(cities, "id_city", "inner").join(hours, "id_time", "inner")
        .select("id_fact", "name", "country", "date", "hour", "day_of_week", "is_weekend",
                "month", "year", *schemas.MEASURES)
    )


def facts_with_keys(dim_city: DataFrame, dim_time: DataFrame, fact: DataFrame, *more: str) -> DataFrame:
    """Every fact with its city's name and country and its UTC date and hour.

    Left joins, so a fact whose dimension row is missing still appears. ``more`` names
    further columns of ``fact`` to keep.
    """
    cities = dim_city.select("id_city", "name", "country")
    hours = dim_time.select("id_time", "date", "hour")
    return (
        fact.join(cities, "id_city", "left").join(hours, "id_time", "left")
        .select(*schemas.LOADED_FACT_COLUMNS, *more)
    )
