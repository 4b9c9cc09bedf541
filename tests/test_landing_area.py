"""The landing area: few files however many landings, and superseded documents archived without loss."""

from __future__ import annotations

import glob

import pytest
from airstar.plans import archive
from airstar.plans import refresh
from airstar.sources import landing
from tests.builders import body, doc, documents, entry, epoch, registry, ts


def test_unknown_folders_are_never_archived(spark):
    t = epoch(2026, 7, 29, 10)
    rows = [doc(1, "aubeville", ts(2026, 7, 29, 10), body(entry(t))), doc(2, "aubeville", ts(2026, 7, 29, 11), body(entry(t))),
            doc(3, "aubeville", ts(2026, 7, 29, 12), body()), doc(4, "Aubeville", ts(2026, 7, 29, 12), body(entry(t))), doc(5, "tmp", None, "{", ts(2026, 7, 1))]
    found = archive.superseded(documents(spark, rows), registry(spark)).orderBy("doc_id").collect()
    assert [(r["n_rows"], r["archived"]) for r in found] == [(0, True), (1, False), (0, True), (0, False), (0, False)]
