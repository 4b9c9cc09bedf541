"""Compare the vocabulary of a corpus's sources, to find sources that write unlike the others.

Terms are runs of letters. Each language keeps the terms that enough of its documents
hold. A source's share of a term, smoothed, is a whole number of billionths, so every
result is exact. Two sources diverge by the sum of their differences over all kept terms,
and a source's own terms are those that it uses more than its language does.

Tasks cut, lower and count the terms with Arrow's compute functions, so texts never become
Python strings. The merged counts are dealt by language and term into shards of bounded
size, each a dense table of terms by sources, whose partial differences Spark adds up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airstar.llm import words
from airstar.session import Scratch

NO_TERM = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"  # what stands between terms: ASCII that is no letter
MIN_DOCUMENTS = 30
TOP_TERMS = 50
UNIT = 1_000_000_000
SMOOTHING = 5
SHARD_CELLS = 1 << 21  # terms times sources in one shard
MERGE_ROWS = 1_000_000  # partial counts that a task holds before it merges them

_KEYS = ["lang", "source", "term"]


def _merged(tables: list[pa.Table]) -> pa.Table:
    sums = pa.concat_tables(tables).group_by(_KEYS, use_threads=False).aggregate([("n", "sum"), ("docs", "sum")])
    return sums.rename_columns({"n_sum": "n", "docs_sum": "docs"}).select([*_KEYS, "n", "docs"])


def _term_counts(part: pa.RecordBatch) -> pa.Table:
    """Occurrences and documents of each term, by language and source."""
    # Not as large_string: split_pattern_regex returns broken strings for that type.
    split = pc.split_pattern_regex(pc.ascii_lower(part.column("text").cast(pa.string())), NO_TERM)
    terms = pc.list_flatten(split)
    found = pc.not_equal(terms, "")  # a text that starts or ends between terms gives an empty one
    coded = terms.filter(found).dictionary_encode()
    owner = pc.list_parent_indices(split).filter(found)
    in_text = (pa.table({"row": owner, "code": coded.indices}).group_by(["row", "code"], use_threads=False)
               .aggregate([([], "count_all")]))
    by_group = pa.table({
        "lang": part.column("lang").take(in_text["row"]).combine_chunks(),
        "source": part.column("source").take(in_text["row"]).combine_chunks(),
        "code": in_text["code"], "n": in_text["count_all"],
    }).group_by(["lang", "source", "code"], use_threads=False).aggregate([("n", "sum"), ("n", "count")])
    return pa.table({"lang": by_group["lang"], "source": by_group["source"],
                     "term": coded.dictionary.take(by_group["code"]),
                     "n": by_group["n_sum"], "docs": by_group["n_count"]})


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts of a task's documents, merged whenever many have gathered."""
    held, rows = [], 0
    for batch in batches:
        for part in words.slices(batch):
            held.append(_term_counts(part))
            rows += held[-1].num_rows
            if rows > MERGE_ROWS:
                held = [_merged(held)]
                rows = held[0].num_rows
                if rows > MERGE_ROWS // 2:
                    yield from held[0].to_batches()
                    held, rows = [], 0
    if held:
        yield from _merged(held).to_batches()


def _share(count: str, total: str, kept: str) -> F.Column:
    """The smoothed share of a term in billionths, from 1 on."""
    above = (F.col(count).cast("decimal(20,0)") + SMOOTHING) * F.lit(UNIT).cast("decimal(10,0)")
    below = F.col(total).cast("decimal(20,0)") + F.col(kept).cast("decimal(17,0)") * SMOOTHING
    return F.lit(1).cast("long") + F.call_function("div", above, below)


def _shard_differences(key: tuple, shard: pa.Table) -> pa.Table:
    """For every two sources of a shard, the sum of their differences over the shard's terms.

    Rows without a term name a source of the language and its share of terms that it lacks.
    """
    is_source = pc.is_null(shard["term"])
    sources = shard.filter(is_source)
    cells = shard.filter(pc.invert(is_source))
    names = sources["source"].combine_chunks()
    terms = cells["term"].combine_chunks().dictionary_encode()
    share = np.repeat(sources["share"].to_numpy()[:, None], len(terms.dictionary), axis=1)
    share[pc.index_in(cells["source"].combine_chunks(), names).to_numpy(), terms.indices.to_numpy()] = cells["share"].to_numpy()
    first, second, value = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i in range(len(names) - 1):
        first.append(np.full(len(names) - 1 - i, i))
        second.append(np.arange(i + 1, len(names)))
        value.append(np.abs(share[i + 1:] - share[i]).sum(axis=1))
    first, second = pa.array(np.concatenate(first)), pa.array(np.concatenate(second))
    return pa.table({"lang": pa.repeat(key[0], len(first)).cast(pa.string()), "source": names.take(first),
                     "item": names.take(second), "value": np.concatenate(value).astype(np.int64)})


def source_divergence(docs: DataFrame, scratch: Scratch, min_documents: int = MIN_DOCUMENTS,
                      top_terms: int = TOP_TERMS, shard_cells: int = SHARD_CELLS) -> DataFrame:
    """How far the sources of each language lie apart, and each source's own terms.

    ``docs`` needs ``text``, ``lang`` and ``source``; NULLs in them count as empty, other
    columns are ignored, and repeated rows count again. Columns of the result: ``lang, source,
    part, item, value, rank``. Part ``pair`` ranks the other sources of the language by
    distance; it holds every pair, with value 0 where the language keeps no term. Part ``term``
    ranks up to ``top_terms`` terms whose share in the source exceeds that in the language.
    Equal values rank by ``item``. An empty table gives no rows.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counted = (docs.mapInArrow(_count_batches, "lang string, source string, term string, n long, docs long")
               .groupBy(*_KEYS).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    counted = scratch.put(counted, "terms")
    kept = (counted.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
            .where(F.col("docs") >= min_documents).drop("docs"))
    counts = scratch.put(counted.drop("docs").join(kept, ["lang", "term"]), "kept-terms")

    groups = docs.select("lang", "source").distinct()
    totals = (groups.join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
              .withColumn("total", F.coalesce("total", F.lit(0))))
    terms = counts.groupBy("lang").agg(F.count_distinct("term").alias("kept"))
    every = Window.partitionBy("lang")
    totals = scratch.put(totals.join(terms, "lang", "left").select(
        "lang", "source", "total", F.coalesce("kept", F.lit(0)).alias("kept"), F.sum("total").over(every).alias("lang_total"),
        (F.floor(F.coalesce("kept", F.lit(0)) * F.count("*").over(every) / shard_cells) + 1).cast("int").alias("shards")),
        "sources")

    shares = counts.join(totals, ["lang", "source"]).select(
        *_KEYS, "shards", _share("n", "total", "kept").alias("share"), _share("lang_n", "lang_total", "kept").alias("lang_share"))
    absent = totals.withColumn("none", F.lit(0)).select(
        "lang", "source", F.lit(None).cast("string").alias("term"),
        F.when(F.col("kept") > 0, _share("none", "total", "kept")).otherwise(0).alias("share"),
        F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"))
    cells = shares.select(*_KEYS, "share", F.pmod(F.xxhash64("term"), F.col("shards")).cast("int").alias("shard"))
    one_way = (cells.unionByName(absent).groupBy("lang", "shard")
               .applyInArrow(_shard_differences, "lang string, source string, item string, value long")
               .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    one_way = scratch.put(one_way, "pairs")
    pairs = one_way.unionByName(one_way.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), F.asc("item"))
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    own = shares.where("share > lang_share").select(
        "lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"))
    return ranked(pairs, "pair").unionByName(ranked(own, "term").where(F.col("rank") <= top_terms))


def document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The divergence of the sources of all documents of a folder of tables."""
    return source_divergence(spark.read.parquet(f"{folder}/documents.parquet"), Scratch(spark, "source-divergence"))


SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS row, coalesce(text, '') AS text, coalesce(lang, '') AS lang, coalesce(source, '') AS source
  FROM documents),
found AS (
  SELECT row, lang, source,
         unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                   '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM docs),
kept AS (
  SELECT lang, term, count(*)::HUGEINT AS n FROM found GROUP BY lang, term HAVING count(DISTINCT row) >= 30),
sizes AS (SELECT lang, count(*)::HUGEINT AS v, sum(n)::HUGEINT AS total FROM kept GROUP BY lang),
groups AS (SELECT DISTINCT lang, source FROM docs),
counts AS (SELECT lang, source, term, count(*)::HUGEINT AS n FROM found SEMI JOIN kept USING (lang, term) GROUP BY ALL),
totals AS (SELECT lang, source, coalesce(sum(n), 0)::HUGEINT AS total FROM groups LEFT JOIN counts USING (lang, source) GROUP BY ALL),
shares AS (
  SELECT t.lang, t.source, k.term, coalesce(c.n, 0) AS n,
         1 + (1000000000 * (coalesce(c.n, 0) + 5)) // (t.total + 5 * s.v) AS p,
         1 + (1000000000 * (k.n + 5)) // (s.total + 5 * s.v) AS q
  FROM totals t JOIN kept k USING (lang) JOIN sizes s USING (lang) LEFT JOIN counts c USING (lang, source, term)),
pairs AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(d.value, 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN (SELECT x.lang, x.source, y.source AS other, sum(abs(x.p - y.p)) AS value
             FROM shares x JOIN shares y ON x.lang = y.lang AND x.term = y.term GROUP BY ALL) d
  ON d.lang = a.lang AND d.source = a.source AND d.other = b.source),
terms AS (SELECT lang, source, 'term' AS part, term AS item, p - q AS value FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM (SELECT * FROM pairs UNION ALL SELECT * FROM terms)
QUALIFY part = 'pair' OR rank <= 50
"""
