"""The stored clean table: kept up to date without being rebuilt.

Rows lie in a folder for each UTC day and keep the arrival order of their reading. A refresh
parses only documents that the table has not seen, merges their readings into the days that
they fall on, and publishes these days as the next version. The result is the same as a clean
run over all documents, also when an answer brings year-old readings. What changed is read off
the two versions, so nothing is written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airstar import schemas
from airstar.functions import columns as fc
from airstar.operators import dedup as dd
from airstar.operators import readings as rd
from airstar.session import Scratch
from airstar.sources.versions import VersionedTables

_DAY = "day"
STORED = T.StructType(schemas.CLEAN.fields + [
    T.StructField("doc_time", T.TimestampType()),
    T.StructField("batch", T.LongType()),
    T.StructField("doc_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("components", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField(_DAY, T.DateType()),
])
SEEN = T.StructType([T.StructField("batch", T.LongType()), T.StructField("doc_id", T.LongType())])


class CleanTable:
    """The clean table under ``root``, one reading per city and second."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = VersionedTables(spark, root)

    def rows(self) -> DataFrame:
        """The current clean rows, with the provenance and components of their readings."""
        return self.store.version().read("clean", STORED).drop(_DAY)

    def refresh(self, docs: DataFrame, registry: DataFrame, scratch: Scratch) -> DataFrame:
        """Take in those of ``docs`` that the table has not seen; returns what changed (see ``changes``).

        Invalid JSON in a known folder fails the run and leaves the table as it was.
        Stored rows keep the registry's values of the time when they came in.
        """
        draft = self.store.draft()
        new = docs.join(draft.read("seen", SEEN), ["batch", "doc_id"], "left_anti")
        found = scratch.put(dd.dedup_readings(rd.readings(new, registry)).withColumn(_DAY, fc.utc_date("date_heure"))
                            .select(*STORED.names), "new-readings")
        days = {f"{_DAY}={r[0]}" for r in found.select(_DAY).distinct().collect()}
        seen = scratch.put(new.select(*SEEN.names), "new-documents")
        if seen.isEmpty():
            return self.changes(draft.number - 1, draft.number - 1)
        stored = draft.read("clean", STORED, lambda day, loads: day in days)
        draft.replace("clean", dd.dedup_readings(stored.unionByName(found)), _DAY, ("ville", "date_heure"))
        draft.extend("seen", seen, SEEN)
        return self.changes(draft.publish().number, draft.number - 1)

    def changes(self, number: int, since: int) -> DataFrame:
        """Rows of a version that an earlier one lacks, or holds with another index or pollutant.

        Columns: ``ville, date_heure, change`` (inserted or updated) and the measures in the later
        version. Only days that were rewritten in between are read.
        """
        after, before = self.store.version(number), self.store.version(since)

        def rewritten(version, other) -> DataFrame:
            return version.read("clean", STORED, lambda day, loads: other.parts("clean").get(day) != loads)

        new, old = rewritten(after, before).alias("n"), rewritten(before, after).alias("o")
        same = F.lit(True)
        for measure in schemas.MEASURES:
            same &= F.col(f"n.{measure}").eqNullSafe(F.col(f"o.{measure}"))
        is_new = F.col("o.ville").isNull()
        both = new.join(old, [F.col(f"n.{c}") == F.col(f"o.{c}") for c in ("ville", "date_heure", _DAY)], "left")
        return both.where(is_new | ~same).select(
            "n.ville", "n.date_heure", F.when(is_new, "inserted").otherwise("updated").alias("change"),
            *[f"n.{m}" for m in schemas.MEASURES])
