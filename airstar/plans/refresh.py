"""One scheduled hourly run: land, clean, load, in that order.

1. Land this run's accepted API responses under their city folders (calls
   already landed are skipped, so a rerun lands nothing twice) and report
   the failed calls.
2. Rebuild the clean table from every document, the new ones ranking after
   all stored documents with an equal document time, and rewrite the CSV.
3. Load the clean rows into the star.

A failing stage raises, so later stages do not run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstar.operators import readings as rd
from airstar.operators import requests as rq
from airstar.plans import clean as clean_plan
from airstar.plans import load as load_plan
from airstar.session import Scratch
from airstar.sources import landing
from airstar.sources.versions import VersionedTables
from airstar.sources.warehouse import Warehouse


@dataclass
class RefreshRun:
    failures: DataFrame
    clean: clean_plan.CleanRun
    load: load_plan.LoadReport


def land_new_calls(spark: SparkSession, responses: DataFrame, landed_root: str) -> int:
    """Append accepted calls not landed yet; returns how many landed now."""
    with Scratch(spark, "landing") as scratch:
        offered = scratch.put(rq.land_documents(responses), "offered-calls")
        # A repeated call has the same call time, so only calls of the batch's time span can have landed before.
        first, last = offered.agg(F.min("fetched_at"), F.max("fetched_at")).first()
        if first is None:
            return 0
        landed = landing.landed_calls(VersionedTables(spark, landed_root).version())
        already = landed.where(F.col("fetched_at").between(first, last)).select("slug", "call_id")
        docs = scratch.put(offered.join(already, ["slug", "call_id"], "left_anti"), "new-calls")
        n = docs.count()
        if n:
            landing.append_landed(docs, landed_root)
        return n


def hourly_refresh(spark: SparkSession, stored_docs: DataFrame, responses: DataFrame,
                   registry: DataFrame, warehouse: Warehouse, landed_root: str,
                   csv_path: str, scratch: Scratch) -> RefreshRun:
    """Run the three stages over ``stored_docs`` (raw_documents rows) and this run's ``responses``.

    The clean rows and the load's changes can be read until the caller releases ``scratch``.
    """
    failures = rq.fetch_failures(responses)
    land_new_calls(spark, responses, landed_root)
    docs = rd.documents(stored_docs, batch=0).unionByName(
        rd.landed_documents(landing.read_landed(spark, landed_root), batch=1))
    run = clean_plan.build_clean(docs, registry, scratch, csv_path=csv_path)
    report = load_plan.load_warehouse(run.clean, warehouse, scratch=scratch)
    return RefreshRun(failures=failures, clean=run, load=report)
