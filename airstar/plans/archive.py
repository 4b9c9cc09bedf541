"""Keep the landing area small: set aside documents that no clean row needs, and put the others together.

A reading that lost to another document's can never win later, as later documents only bring
more rivals. So a document without a single winning reading is no longer needed for a clean run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstar import schemas
from airstar.operators import dedup as dd
from airstar.operators import readings as rd
from airstar.session import Scratch
from airstar.sources.versions import VersionedTables


def superseded(docs: DataFrame, registry: DataFrame) -> DataFrame:
    """Each of ``docs`` (``raw_documents`` rows) as ``doc_id, folder, n_rows, archived``.

    ``n_rows`` counts the clean rows that come from the document. It is archived when there are
    none and its folder is a registry slug; documents of unknown folders are not read and stay.
    """
    named = rd.documents(docs)
    winners = dd.dedup_readings(rd.readings(named, registry)).groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"))
    known = registry.select(F.col("slug").alias("folder"), F.lit(True).alias("known"))
    rows = F.coalesce("n", F.lit(0))
    return (named.select("doc_id", "folder").join(known, "folder", "left").join(winners, "doc_id", "left")
            .select("doc_id", "folder", rows.alias("n_rows"), (F.col("known").isNotNull() & (rows == 0)).alias("archived")))


def archive_superseded(area: VersionedTables, registry: DataFrame, scratch: Scratch) -> DataFrame:
    """Move superseded documents from ``documents`` to ``archive`` and write the others as few files.

    Both tables of ``area`` hold ``raw_documents`` rows and change in one step, so a run that
    stops loses and doubles nothing. Returns what became of each document (see ``superseded``).
    """
    draft = area.draft()
    docs = draft.read("documents", schemas.RAW_DOCUMENTS)
    found = scratch.put(superseded(docs, registry), "superseded")
    marked = docs.join(found.where("archived").select("doc_id"), "doc_id", "left_semi")
    if marked.isEmpty() and len(draft.parts("documents").get("", [])) <= 1:
        return found
    draft.extend("archive", marked, schemas.RAW_DOCUMENTS)
    # Without columns to deal by, this asks for files of an even size, however many rows there are.
    kept = docs.join(found.where("archived").select("doc_id"), "doc_id", "left_anti").hint("rebalance")
    draft.replace("documents", kept.select(*schemas.RAW_DOCUMENTS.names))
    draft.publish()
    return found
