"""Source divergence: equal to SQL over whole tables and over odd rows."""

from __future__ import annotations

import duckdb
import pyarrow as pa

from airstar.llm import source_divergence as sd
from airstar.session import Scratch

_SCHEMA = "doc_id long, text string, lang string, source string, term string, value int, rank int"


def _by_sql(documents):
    con = duckdb.connect()
    con.register("documents", documents)
    return sorted(con.execute(sd.SOURCE_DIVERGENCE_SQL).fetchall())


def test_equals_sql_over_a_table(spark, tiny):
    want = _by_sql(duckdb.read_parquet(f"{tiny}/documents.parquet").to_arrow_table())
    assert sorted(tuple(r) for r in sd.document_sources(spark, tiny).collect()) == want


def test_odd_rows_and_many_shards(spark):
    texts = ["Été-été ÉTÉ été", "", None, "a1a_A\u0000a", "straße STRASSE 12 中文 中文", "...", "x" * 5000 + " a"]
    rows = [(i, texts[i % 7], [None, "en", ""][i % 3], ["s", None, "t", "ü"][i % 4], "clash", 1, 2) for i in range(700)]
    rows += [(900, "rare words only", "fr", "s", None, None, None), (901, None, "fr", "t", None, None, None)] + rows[:5]
    docs = spark.createDataFrame(rows, _SCHEMA)
    want = _by_sql(docs.toArrow())
    for cells in (1, 4, sd.SHARD_CELLS):
        got = sd.source_divergence(docs, Scratch(spark, "test"), shard_cells=cells)
        assert sorted(tuple(r) for r in got.collect()) == want
    assert [r[3:] for r in want if r[0] == "fr"] == [("t", 0, 1), ("s", 0, 1)]
    assert sd.source_divergence(docs.where("false"), Scratch(spark, "test")).count() == 0


def test_partial_counts_are_merged_without_loss(spark, monkeypatch, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet").select("text", "lang", "source").toArrow()
    batches = docs.to_batches(max_chunksize=20)

    def counts():
        found = sd._merged([pa.Table.from_batches([b]) for b in sd._count_batches(iter(batches))])
        return sorted(tuple(r.values()) for r in found.to_pylist())

    want = counts()
    monkeypatch.setattr(sd, "MERGE_ROWS", 500)
    assert counts() == want
