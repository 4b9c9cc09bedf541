"""The clean run: every landed document of a registry city to the clean table.

One lazy plan from the documents to the deduplicated readings, written
once as Parquet to the run's scratch folder (so the JSON is parsed once and
the lineage is cut), then written as CSV sorted by city and time.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from airstar import schemas
from airstar.operators import dedup as dd
from airstar.operators import readings as rd
from airstar.session import Scratch
from airstar.sources import csv as csv_io


def column_names(keys: list[str]) -> dict[str, str]:
    """A column name for each extra component key: the key itself, unless a column of that name exists.

    Names are compared without case, as tables and CSV readers do; a key that clashes gets
    ``_component`` behind it.
    """
    taken, names = {c.lower() for c in schemas.CLEAN_COLUMNS}, {}
    for key in keys:
        name = key
        while name.lower() in taken:
            name += "_component"
        taken.add(name.lower())
        names[key] = name
    return names


@dataclass
class CleanRun:
    """What a clean run produced and saw."""

    clean: DataFrame  # materialized deduplicated readings, with provenance and components
    counts: dict[str, int] = field(default_factory=dict)
    wrote_csv: bool = False
    _extra_keys: list[str] | None = None

    @property
    def extra_keys(self) -> list[str]:
        """Component keys beyond the eight known ones, in name order (found on first use)."""
        if self._extra_keys is None:
            self._extra_keys = sorted(r["key_name"] for r in dd.extra_component_names(self.clean).collect())
        return self._extra_keys

    def published(self) -> DataFrame:
        """The clean table as published: fourteen columns, then one column per extra key."""
        extras = [F.try_element_at(F.col("components"), F.lit(k)).alias(name)
                  for k, name in column_names(self.extra_keys).items()]
        return self.clean.select(*schemas.CLEAN_COLUMNS, *extras)

    def report(self, files: int) -> DataFrame:
        """The run's counts as rows (metric, ville, value); ``files`` is how many documents it was given."""
        rows = [("files", None, files), ("entries", None, self.counts["entries"]),
                ("rows_before_dedup", None, self.counts["entries"]), ("rows_after_dedup", None, self.counts["clean_rows"])]
        cities = dd.rows_per_city(self.clean).select(F.lit("city_rows").alias("metric"), "ville", F.col("n_rows").alias("value"))
        return self.clean.sparkSession.createDataFrame(rows, "metric string, ville string, value long").unionByName(cities)


def clean_readings(docs: DataFrame, registry: DataFrame) -> DataFrame:
    """Deduplicated readings (lazy), with provenance and the components map."""
    return dd.dedup_readings(rd.readings(docs, registry))


def build_clean(docs: DataFrame, registry: DataFrame, scratch: Scratch, csv_path: str | None = None) -> CleanRun:
    """Rebuild the clean table from ``docs`` and write it to ``csv_path``.

    Unknown folders are skipped before parsing; invalid JSON or an entry
    without ``dt`` or ``components`` in a known folder fails the run. With
    no reading the earlier CSV output is left as it was. The clean rows are
    kept in ``scratch`` until the caller releases it.
    """
    seen = Observation("readings")
    kept = Observation("clean_rows")
    observed = rd.readings(docs, registry).observe(seen, F.count(F.lit(1)).alias("entries"))
    deduped = dd.dedup_readings(observed)
    deduped = scratch.put(deduped.observe(kept, F.count(F.lit(1)).alias("clean_rows")), "clean-rows")
    entries = int(seen.get.get("entries", 0) or 0)
    counts = {"entries": entries, "clean_rows": int(kept.get.get("clean_rows", 0) or 0)}
    run = CleanRun(clean=deduped, counts=counts)
    if csv_path is not None and counts["clean_rows"] > 0:
        run.wrote_csv = csv_io.write_clean_csv(run.published(), csv_path)
    return run
