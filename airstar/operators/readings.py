"""From landed documents to typed readings.

A document is one landed API answer. Its folder (the second segment of its
path) names the city; only folders that equal a registry slug are read, and
they are matched before any JSON is parsed. Each entry of the payload's
``list`` is one reading.

Arrival order of a document is ``(doc_time, batch, doc_id)``: the call time
(``fetched_at``, else the time in the document name), then the landing batch
(stored documents are batch 0, documents landed by a later run rank after
them), then the landing id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airstar import schemas
from airstar.functions import columns as fc

DOCUMENT_COLUMNS = ["doc_id", "batch", "path", "folder", "doc_name", "fetched_at", "doc_time", "body"]
READING_ORDER = ["doc_time", "batch", "doc_id", "position"]


def documents(raw: DataFrame, batch: int = 0) -> DataFrame:
    """Landed documents ``(doc_id, path, fetched_at, body)`` with folder, name and time."""
    return raw.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.lit(batch).cast("long").alias("batch"),
        "path",
        fc.folder_of("path").alias("folder"),
        fc.doc_name_of("path").alias("doc_name"),
        F.col("fetched_at"),
        fc.doc_time("fetched_at", "path").alias("doc_time"),
        "body",
    )


def landed_documents(landed: DataFrame, batch: int) -> DataFrame:
    """Documents landed from API responses ``(call_id, slug, doc_name, fetched_at, body)``.

    Their call id is their landing id and their call time their document
    time; ``batch`` ranks them after every document landed before.
    """
    return landed.select(
        F.col("call_id").cast("long").alias("doc_id"),
        F.lit(batch).cast("long").alias("batch"),
        F.concat(F.lit("raw/"), F.col("slug"), F.lit("/"), F.col("doc_name")).alias("path"),
        F.col("slug").alias("folder"),
        "doc_name",
        "fetched_at",
        F.col("fetched_at").alias("doc_time"),
        "body",
    )


def known_documents(docs: DataFrame, registry: DataFrame) -> DataFrame:
    """Documents whose folder equals a registry slug, exactly, with the city's registry row."""
    reg = registry.select("slug", "ville", "pays", "latitude", "longitude")
    return docs.join(reg, docs["folder"] == reg["slug"], "inner").drop(reg["slug"])


def unknown_documents(docs: DataFrame, registry: DataFrame) -> DataFrame:
    """Documents whose folder is no registry slug; their bodies are never read."""
    reg = registry.select("slug")
    return docs.join(reg, docs["folder"] == reg["slug"], "left_anti")


def _with_payload(docs: DataFrame) -> DataFrame:
    """Add ``payload``, which is NULL unless the body is exactly one JSON object.

    The body is parsed as the only element of an array: text behind the object, or a
    second object, then breaks the array instead of being ignored. Values of an
    unexpected type are NULL.

    The parse sits behind a generator: filters that test the payload later cannot be
    pushed below it, so each body is parsed exactly once.
    """
    wrapped = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), T.ArrayType(schemas.PAYLOAD),
                          {"mode": "PERMISSIVE"})
    parsed = docs.select("*", F.explode_outer(F.array(wrapped)).alias("_objects"))
    return parsed.select(*docs.columns, F.when(F.size("_objects") == 1, F.get("_objects", F.lit(0))).alias("payload"))


def is_parsed(payload) -> Column:
    """True when the body was exactly one JSON object."""
    return (F.col(payload) if isinstance(payload, str) else payload).isNotNull()


def parse_documents(docs: DataFrame, strict: bool = True) -> DataFrame:
    """Add the parsed ``payload``; with ``strict`` a bad document fails the job.

    Bad means: a body that is present but not exactly one JSON object, a ``list``
    that is no array, or an entry without ``dt`` or ``components``; a NULL body
    gives no readings. The check is folded into the ``entries`` column that every
    reading comes from, so the optimizer can never prune it away. It
    also names the registry's ``ville``, which only known documents carry,
    so no inferred filter can move it below the registry join and run it on
    documents of unknown folders.
    """
    parsed = _with_payload(docs)
    entries = F.col("payload.list")
    if strict:
        # A NULL body (an accepted call that returned nothing) holds no
        # readings; a body that is present must be a valid document.
        known = F.col("ville").isNotNull() & F.col("body").isNotNull()
        broken_entry = F.exists(entries, lambda e: e["dt"].isNull() | e["components"].isNull())
        entries = (
            F.when(known & ~is_parsed("payload"),
                   F.raise_error(F.concat(F.lit("invalid JSON in landed document "), F.col("path"))))
            .when(known & entries.isNull() & F.get_json_object("body", "$.list").isNotNull(),
                  F.raise_error(F.concat(F.lit("list is no array in "), F.col("path"))))
            .when(known & F.coalesce(broken_entry, F.lit(False)),
                  F.raise_error(F.concat(F.lit("entry without dt or components in "), F.col("path"))))
            .otherwise(entries)
        )
    return parsed.withColumn("entries", entries)


def scan_documents(docs: DataFrame) -> DataFrame:
    """Every document with its folder, name and time, and what its payload holds.

    ``parsed`` tells whether the body is exactly one JSON object. ``n_entries`` is 0
    for an absent, null or empty list and NULL when the body is not an object; ``lon``
    and ``lat`` come from the payload's ``coord``.
    """
    payload, is_object = F.col("payload"), is_parsed("payload")

    def coord(name):
        as_text = F.get_json_object("body", f"$.coord.{name}").try_cast("double")
        return F.when(is_object, F.coalesce(payload["coord"][name], as_text))

    return _with_payload(docs).select(
        "doc_id", F.col("folder").alias("slug"), "doc_name", F.col("doc_time").alias("fetched_at"),
        is_object.alias("parsed"),
        F.when(is_object, F.greatest(F.coalesce(F.size(payload["list"]), F.lit(0)), F.lit(0))).cast("int").alias("n_entries"),
        coord("lon").alias("lon"), coord("lat").alias("lat"),
    )


def explode_entries(parsed: DataFrame) -> DataFrame:
    """One row per list entry, with its 0-based position; absent, null or empty lists give none."""
    keep = [c for c in parsed.columns if c not in ("payload", "entries", "body")]
    # The outer form plus a filter on the position: a plain explode makes the
    # optimizer infer a size filter on its input and push it into the join,
    # which would parse every body a second time there.
    exploded = parsed.select(*keep, F.posexplode_outer("entries").alias("position", "entry"))
    return exploded.where(F.col("position").isNotNull()).select(
        *keep,
        F.col("position").cast("int").alias("position"),
        F.col("entry.dt").alias("dt"),
        F.col("entry.main.aqi").cast("int").alias("aqi"),
        F.col("entry.components").alias("components"),
    )


def flatten(entries: DataFrame) -> DataFrame:
    """Lift the entry time and the eight known pollutants into typed columns.

    Other component keys stay only in ``components``; they never replace a
    base column.
    """
    return entries.select(
        *[c for c in entries.columns if c not in ("dt",)],
        F.timestamp_seconds(F.col("dt")).alias("date_heure"),
        *[F.try_element_at(F.col("components"), F.lit(p)).alias(p) for p in schemas.POLLUTANTS],
    )


def readings(docs: DataFrame, registry: DataFrame, strict: bool = True) -> DataFrame:
    """Every reading of a known-folder document, typed and carrying its city.

    Columns: the document's ``doc_id, batch, path, folder, doc_name,
    fetched_at, doc_time``, the registry's ``ville, pays, latitude,
    longitude``, then ``position, aqi, components, date_heure`` and the
    eight pollutants.
    """
    return flatten(explode_entries(parse_documents(known_documents(docs, registry), strict)))


def union_readings(raw_readings: DataFrame, response_readings: DataFrame) -> DataFrame:
    """Concatenate the readings of two batches, matching columns by name."""
    return raw_readings.unionByName(response_readings, allowMissingColumns=True)
