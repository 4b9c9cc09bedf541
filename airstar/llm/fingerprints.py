"""Fingerprint texts with threshold-scaled sketches.

A sketch keeps every five-word shingle hash below a fixed share of the hash range, so
its size follows the text. Two sketches hold the same hashes wherever their texts agree.
The share is a half for every text: a text of a dozen words has only eight shingles, and
a smaller share would leave too few to compare. Four bytes of each kept hash are stored,
so a sketch takes about 40 % of its text's size.
They merge by union, and they estimate containment as well as similarity, also between a
short and a very long text.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstar.llm import words

ONE_IN = 2  # one shingle hash of so many is kept

_RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
           " near_edited double, near_next double, edited_contained double")


class Sketch:
    """The kept hashes of one text, with the count and the sum of all its shingle hashes.

    Count and sum tell texts apart that are too short for any hash to be kept. Whether a
    hash is kept depends on its high bits; its low 32 bits are what is stored.
    """

    __slots__ = ("kept", "size", "total")

    def __init__(self, shingles: np.ndarray, one_in: int = ONE_IN):
        self.kept = np.unique(shingles[shingles <= np.uint64(((1 << 64) - 1) // one_in)].astype(np.uint32))
        self.size, self.total = len(shingles), int(shingles.sum(dtype=np.uint64))

    def text(self) -> str:
        """``<shingles>.<sum>.<kept hashes, ascending, 4 bytes each in base64>``"""
        return f"{self.size}.{self.total:x}.{base64.b64encode(self.kept.astype('>u4').tobytes()).decode()}"

    def shared(self, other: Sketch) -> int:
        return len(np.intersect1d(self.kept, other.kept, assume_unique=True))

    def likeness(self, other: Sketch) -> float:
        """Estimated Jaccard similarity of the two shingle sets."""
        if (self.size, self.total) == (other.size, other.total):
            return 1.0
        shared = self.shared(other)
        return shared / max(len(self.kept) + len(other.kept) - shared, 1)

    def contained_in(self, other: Sketch) -> float:
        """Estimated share of this text's shingles that the other text holds."""
        if (self.size, self.total) == (other.size, other.total):
            return 1.0
        return self.shared(other) / max(len(self.kept), 1)


def sketches(texts: list[str], one_in: int = ONE_IN) -> list[Sketch]:
    return [Sketch(s, one_in) for s in words.shingle_sets(pa.array(texts, pa.large_string()))]


def edited_text(text: str, following: str) -> str:
    """The text with its second half replaced by as much of the beginning of the following text."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def _runs(batches: Iterator[pa.RecordBatch], limit: int = 4 << 20):
    """Rows (bucket, visitor, doc_id, text) in runs of limited size; each run begins with the last row of the one before."""
    run, size = [], 0
    for batch in batches:
        for row in zip(*(batch.column(n).to_pylist() for n in ("bucket", "visitor", "doc_id", "text"))):
            run.append(row)
            size += len(row[3])
            if size >= limit and len(run) > 1:
                yield run
                run, size = run[-1:], len(row[3])
    if len(run) > 1:
        yield run


def _compare(batches: Iterator[pa.RecordBatch], one_in: int) -> Iterator[pa.RecordBatch]:
    names = [f.split()[0] for f in _RESULT.split(",")]
    for run in _runs(batches):
        pairs = [(a, b) for a, b in zip(run, run[1:]) if not a[1] and a[0] == b[0]]
        if not pairs:
            continue
        own = dict(zip(map(id, run), sketches([r[3] for r in run], one_in)))
        edits = [edited_text(a[3], b[3]) for a, b in pairs]
        columns = [[] for _ in names]
        for (a, b), edit, after in zip(pairs, edits, sketches(edits, one_in)):
            before = own[id(a)]
            for column, value in zip(columns, (
                    a[2], len(a[3]), hashlib.sha256(edit.encode()).hexdigest(), before.text(), after.text(),
                    before.likeness(after), before.likeness(own[id(b)]), after.contained_in(before))):
                column.append(value)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 2 + [pa.string()] * 3 + [pa.float64()] * 3)], names)


def fingerprint_edits(docs: DataFrame, buckets: int | None = None, one_in: int = ONE_IN) -> DataFrame:
    """Fingerprint every text, and the text as edited with its successor's beginning.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A document's
    successor is the next by ascending doc_id (NULL first, ties by text), and the first
    document after the last. The edited text replaces the last half of the code points by
    as many of the successor's first, or all it has. NULL text counts as empty.
    near_edited and near_next compare the text with the edited text and with the
    successor; edited_contained is the share of the edited text found in the original. They
    are estimates from one shingle hash in ``one_in``, and exact when that is 1.

    Texts move once: to one of ``buckets`` ranges of doc_id, four times the shuffle
    partitions by default. The first document of a range also visits the range before
    it, so no task needs more than the rows at hand.
    """
    spark = docs.sparkSession
    buckets = buckets or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                       F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("at"))
    shares = [i / buckets for i in range(buckets)]
    cuts = rows.agg(F.min("at"), F.percentile_approx("at", shares, 10 * buckets)).first()
    if cuts[0] is None:
        return spark.createDataFrame([], _RESULT)
    starts = np.array(sorted({cuts[0], *cuts[1]}), np.int64)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Put each row in its range; the first document of a range also goes to the range before."""
        for batch in batches:
            at = batch.column("at").to_numpy(zero_copy_only=False)
            bucket = np.searchsorted(starts, at, side="right") - 1
            first = np.flatnonzero(starts[bucket] == at)
            take = np.concatenate([np.arange(len(at)), first])
            to = np.concatenate([bucket, (bucket[first] - 1) % len(starts)]).astype(np.int32)
            visitor = np.arange(len(take)) >= len(at)
            yield pa.RecordBatch.from_arrays(
                [pa.array(to), pa.array(visitor), *(batch.column(n).take(pa.array(take)) for n in ("doc_id", "text"))],
                ["bucket", "visitor", "doc_id", "text"])

    return (rows.mapInArrow(place, "bucket int, visitor boolean, doc_id long, text string")
            .repartition("bucket").sortWithinPartitions("bucket", "visitor", "doc_id", "text")
            .mapInArrow(lambda batches: _compare(batches, one_in), _RESULT))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents of a folder of tables, and of their edited texts."""
    return fingerprint_edits(spark.read.parquet(f"{folder}/documents.parquet"))
