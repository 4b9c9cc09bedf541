"""Group near-duplicate documents with SetSketch registers.

A document is the set of its distinct five-word shingles. Two documents are linked
when their sets' Jaccard similarity reaches a threshold, and a group is everything
that links connect. The steps:

1. Each distinct set gets a SetSketch: per register the least of exponentially
   distributed hash values over the set, rounded down on a logarithmic scale.
   Sketches of two sets merge into that of their union by taking each register's
   maximum, and similar sets agree in many registers.
2. Runs of registers ("bands") are keys. Sets that share a key form a family; a pair
   at similarity 0.85 shares none of the 36 keys less than once in a million times.
3. Inside a family, the registers of two sets estimate their similarity by maximum
   likelihood. Pairs that may reach the threshold are then confirmed on the full sets.
4. Confirmed links are joined into groups.

Copies with equal sets are one set from step 1 on. A large family is dealt out as pairs
of bounded blocks, and a task emits no more than the links that hold its blocks together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstar.llm import words
from airstar.llm.components import connected_components
from airstar.session import Scratch

BANDS, ROWS = 36, 7
REGISTERS = BANDS * ROWS
SCALE = 1.05  # ratio between neighbouring register values
BLOCK_SETS, BLOCK_SHINGLES = 1000, 1_000_000
_SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, registers binary"


def set_sketches(sets: list[np.ndarray], registers: int = REGISTERS, scale: float = SCALE) -> np.ndarray:
    """SetSketch registers, one row for each non-empty set of 64-bit hashes.

    Each element throws points at random registers, at exponentially distributed
    distances; a register keeps its nearest point. Points beyond a reach within which
    all registers are almost surely hit are never made; the few sets with a register
    that stayed empty are done again with twice the reach.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    nearest = np.full((len(sets), registers), np.inf)
    todo, reach = np.arange(len(sets)), (math.log(registers) + 3) / np.maximum(sizes, 1)
    while len(todo):
        element = np.concatenate([sets[i] for i in todo]) if len(todo) else np.zeros(0, np.uint64)
        owner, distance, throw = np.repeat(todo, sizes[todo]), np.zeros(len(element)), 0
        flat = nearest.reshape(-1)
        while len(element):
            throw += 1
            draw = words.mix(element + np.uint64(throw * 0x9E3779B97F4A7C15 % (1 << 64)))
            distance = distance - np.log(words.uniform(draw)) / registers
            near = distance <= reach[owner]
            element, owner, distance = element[near], owner[near], distance[near]
            to = (words.mix(draw[near] + np.uint64(0x632BE59BD9B4E019)) % np.uint64(registers)).astype(np.int64)
            np.minimum.at(flat, owner * registers + to, distance)
        todo = todo[np.isinf(nearest[todo]).any(axis=1)]
        reach[todo] *= 2
    return np.floor(1 - np.log(nearest) / math.log(scale)).astype(np.int16)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of registers, for each sketch."""
    bands = registers.astype(np.int64).astype(np.uint64).reshape(len(registers), BANDS, ROWS)
    keys = np.zeros(bands.shape[:2], np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        keys = words.mix(keys * np.uint64(0xD6E8FEB86659FD93) + bands[:, :, k])
    return keys


def likely_similarity(above: np.ndarray, below: np.ndarray, n_a: np.ndarray, n_b: np.ndarray,
                      registers: int = REGISTERS, scale: float = SCALE) -> np.ndarray:
    """The Jaccard similarity under which the register comparisons are likeliest.

    ``above`` and ``below`` count the registers where the first sketch is greater or
    smaller. With set shares u and v, a register is greater with probability
    p(u - v J), smaller with p(v - u J), p(x) = -log_b(1 - x (b - 1) / b), and equal
    otherwise. The log-likelihood has one peak in J; it is found by bisecting its slope.
    """
    u, v, part = n_a / (n_a + n_b), n_b / (n_a + n_b), (scale - 1) / scale
    low, high = np.zeros(len(u)), np.minimum(n_a, n_b) / np.maximum(n_a, n_b)
    log_scale, equal = math.log(scale), registers - above - below
    for _ in range(12):
        j = (low + high) / 2
        x, y = np.maximum(u - v * j, 1e-12), np.maximum(v - u * j, 1e-12)
        p, q = -np.log1p(-x * part) / log_scale, -np.log1p(-y * part) / log_scale
        dp, dq = -v * part / (1 - x * part) / log_scale, -u * part / (1 - y * part) / log_scale
        slope = above * dp / p + below * dq / q - equal * (dp + dq) / np.maximum(1 - p - q, 1e-12)
        low, high = np.where(slope > 0, j, low), np.where(slope > 0, high, j)
    return (low + high) / 2


def _sketch_batches(percent: int):
    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch):
                sets = words.shingle_sets(part.column("text"))
                # A set of n can only link with an unequal one if n / (n + 1) reaches the threshold.
                wide = [i for i, s in enumerate(sets) if 100 * len(s) >= percent * (len(s) + 1)]
                registers = [None] * len(sets)
                for i, row in zip(wide, set_sketches([sets[i] for i in wide])):
                    registers[i] = row.tobytes()
                digest = [np.array([s.sum(), words.mix(s ^ np.uint64(0x1B873593)).sum()], np.uint64).tobytes()
                          if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(digest, pa.binary()), pa.array(registers, pa.binary())],
                    ["doc_id", "n_shingles", "digest", "registers"])
    return sketches


def _key_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            registers = np.frombuffer(b"".join(batch.column("registers").to_pylist()), np.int16)
            keys = band_keys(registers.reshape(batch.num_rows, REGISTERS)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch.column("doc_id").to_numpy(zero_copy_only=False), BANDS)),
                 pa.array(keys.reshape(-1))], ["doc_id", "key"])


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in words.slices(batch):
            sets = [s.tobytes() for s in words.shingle_sets(part.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(sets, pa.binary()) if name == "text" else part.column(name) for name in part.schema.names],
                ["shingles" if name == "text" else name for name in part.schema.names])


class _Union:
    """Which of n items are joined so far."""

    def __init__(self, n: int):
        self.root = list(range(n))

    def find(self, i: int) -> int:
        while self.root[i] != i:
            self.root[i] = self.root[self.root[i]]
            i = self.root[i]
        return i

    def join(self, i: int, j: int) -> bool:
        i, j = self.find(i), self.find(j)
        self.root[max(i, j)] = min(i, j)
        return i != j


def linked_pairs(sets: list[np.ndarray], registers: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """A spanning forest of all pairs whose sets reach the similarity, by positions.

    The likelihood estimate clears pairs far below the threshold (six standard
    deviations of a register count); every link that is returned was confirmed on the
    full sets. Pairs that are already joined need no confirmation.
    """
    sizes, joined, links = np.array([len(s) for s in sets], np.int64), _Union(len(sets)), []
    threshold = percent / 100
    margin = 6 * math.sqrt(threshold * (1 - threshold) / registers.shape[1])
    for i in range(len(sets) - 1):
        later = np.arange(i + 1, len(sets))
        ratio = 100 * np.minimum(sizes[later], sizes[i]) >= percent * np.maximum(sizes[later], sizes[i])
        later = later[ratio]
        if not len(later):
            continue
        above = (registers[i] > registers[later]).sum(axis=1)
        below = (registers[i] < registers[later]).sum(axis=1)
        likely = likely_similarity(above, below, np.full(len(later), sizes[i]), sizes[later])
        order = np.argsort(-likely, kind="stable")
        own = None
        for k in later[order[likely[order] >= threshold - margin]].tolist():
            if joined.find(i) == joined.find(k):
                continue
            own = sets[i] if own is None else own
            at = np.searchsorted(own, sets[k])
            shared = int((own[np.minimum(at, len(own) - 1)] == sets[k]).sum())
            if 100 * shared >= percent * (len(own) + len(sets[k]) - shared):
                joined.join(i, k)
                links.append((i, k))
    return links


def _link_batches(percent: int):
    """Link the sets of each (family, block, other) that arrives in sorted order, one at a time."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, sets, registers = None, [], [], []

        def done():
            pairs = linked_pairs(sets, np.stack(registers), percent) if len(ids) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([ids[i] for i, _ in pairs], pa.int64()),
                                               pa.array([ids[j] for _, j in pairs], pa.int64())], ["a", "b"])

        for batch in batches:
            columns = [batch.column(n).to_pylist() for n in ("family", "block", "other", "doc_id", "shingles", "registers")]
            for family, block, other, doc_id, shingles, register in zip(*columns):
                if key != (family, block, other):
                    if len(ids) > 1:
                        yield done()
                    key, ids, sets, registers = (family, block, other), [], [], []
                ids.append(doc_id)
                sets.append(np.frombuffer(shingles, np.uint64))
                registers.append(np.frombuffer(register, np.int16))
        if len(ids) > 1:
            yield done()
    return links


def near_duplicate_groups(docs: DataFrame, scratch: Scratch, percent: int = 85) -> DataFrame:
    """Each document's group: (doc_id, n_shingles, component_id, kept).

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored. Documents
    link when 100 * |A and B| >= ``percent`` * |A or B|; 80 or more is meant, as the bands
    are laid out for similar sets. component_id is the smallest doc_id that links reach.
    A NULL or blank text has no shingles and is its own component. Rows that repeat a
    doc_id are answered one by one, and share a component only if their texts link.
    Rows without a doc_id are left out, as nothing could be linked with them.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
                        ).where(F.col("doc_id").isNotNull())
    sketches = scratch.put(texts.mapInArrow(_sketch_batches(percent), _SKETCH_SCHEMA), "sketches")
    classes = scratch.put(
        sketches.where(F.col("digest").isNotNull()).groupBy("digest", "n_shingles")
        .agg(F.min("doc_id").alias("first_id")), "classes")
    firsts = (sketches.where(F.col("registers").isNotNull())
              .join(classes.withColumnRenamed("first_id", "doc_id"), ["digest", "n_shingles", "doc_id"])
              .dropDuplicates(["doc_id", "digest"]))
    keys = scratch.put(firsts.select("doc_id", "registers").mapInArrow(_key_batches, "doc_id long, key long"), "keys")
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).where("b < last")
    # A set has 36 hubs at most. It and they all link to the least of them, which is fewer links than hubs.
    hubs = keys.join(shared.select("key", "b"), "key").groupBy("doc_id").agg(F.collect_set("b").alias("hubs"))
    edges = hubs.select(F.explode(F.array_union("hubs", F.array("doc_id"))).alias("a"), F.array_min("hubs").alias("b")
                        ).where("a != b").distinct()
    families = connected_components(edges, scratch)

    members = firsts.select("doc_id", "digest", "n_shingles", "registers").join(
        families.select(F.col("id").alias("doc_id"), F.col("component").alias("family")), "doc_id")
    blocks = members.groupBy("family").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("n_blocks"))
    placed = members.join(blocks, "family").withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("n_blocks")).cast("int"))
    sets = texts.join(placed.hint("shuffle_hash"), "doc_id").select(
        "doc_id", "text", "digest", "registers", "family", "n_blocks", "own").mapInArrow(
        _set_batches, "doc_id long, shingles binary, digest binary, registers binary, family long, n_blocks int, own int")
    dealt = (sets.select("*", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("with"))
             .select("family", F.least("own", "with").alias("block"), F.greatest("own", "with").alias("other"),
                     "doc_id", "shingles", "registers"))
    links = (dealt.repartition("family", "block", "other").sortWithinPartitions("family", "block", "other", "doc_id")
             .mapInArrow(_link_batches(percent), "a long, b long"))
    groups = connected_components(scratch.put(links, "confirmed"), scratch)

    answered = classes.join(groups.withColumnRenamed("id", "first_id"), "first_id", "left").select(
        "digest", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))
    return sketches.select("doc_id", "n_shingles", "digest").join(answered, ["digest", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.coalesce("component_id", "doc_id") == F.col("doc_id")).alias("kept"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents of a folder of tables, at a similarity of 0.85."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return near_duplicate_groups(docs, Scratch(spark, "near-duplicates"))
