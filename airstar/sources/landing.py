"""Landed documents: accepted API answers, in folders by city slug.

Each document keeps its call id, name, call time to the microsecond and the response body
untouched. A landing only ever appends, so two calls of one city in the same second both
stay, and it appears whole or not at all. Hourly landings are put together into fewer, larger
files now and then, in the same step, so that their number does not grow with the hours.
What has landed is also listed in a small table of its own, so that a new landing does not have
to open the folders of all cities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airstar.sources.versions import Draft, Version, VersionedTables

LANDED = T.StructType([
    T.StructField("call_id", T.LongType()),
    T.StructField("slug", T.StringType()),
    T.StructField("doc_name", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

CALLS = T.StructType([LANDED[c] for c in ("call_id", "slug", "fetched_at")])


def landed_calls(version: Version) -> DataFrame:
    """``(call_id, slug, fetched_at)`` of every landed document; areas without the list are read through."""
    table, schema = ("calls", CALLS) if version.parts("calls") else ("documents", LANDED)
    return version.read(table, schema).select(*CALLS.names)


def add_landed(draft: Draft, docs: DataFrame) -> None:
    """Add ``(call_id, slug, doc_name, fetched_at, body)`` rows to the next version of a landing area."""
    calls = docs.select(*CALLS.names)
    if draft.parts("documents") and not draft.parts("calls"):
        calls = landed_calls(draft).unionByName(calls)
    draft.extend("calls", calls, CALLS)
    draft.extend("documents", docs, LANDED, sort=("fetched_at",), within="slug")


def append_landed(docs: DataFrame, root: str) -> None:
    """Land ``(call_id, slug, doc_name, fetched_at, body)`` rows under ``root``."""
    draft = VersionedTables(docs.sparkSession, root).draft()
    add_landed(draft, docs)
    draft.publish()


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """Every document landed under ``root``; none before the first landing."""
    return VersionedTables(spark, root).version().read("documents", LANDED)


def read_document_files(spark: SparkSession, root: str) -> DataFrame:
    """Documents stored one file per call as ``<root>/<folder>/<name>.json``.

    Each file is read whole (pretty-printed JSON spans many lines) with its
    path; the layout has no landing id, so a hash of the path stands in as
    a deterministic tie-break. Returns ``raw_documents`` rows: ``doc_id``,
    ``path`` (``raw/<folder>/<name>``), ``fetched_at`` (NULL: the time is in
    the name) and ``body``.
    """
    files = spark.read.text(f"{root.rstrip('/')}/*/*.json", wholetext=True)
    full = F.col("_metadata.file_path")
    parts = F.split(full, "/")
    rel = F.concat(F.lit("raw/"), F.element_at(parts, -2), F.lit("/"), F.element_at(parts, -1))
    return files.select(
        F.xxhash64(full).alias("doc_id"),
        rel.alias("path"),
        F.lit(None).cast("timestamp").alias("fetched_at"),
        F.col("value").alias("body"),
    )
