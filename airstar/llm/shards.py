"""Deal documents to shards that agree in bytes, tokens and rows at once.

Equal texts form a group, and a group is a vector of its bytes, tokens and rows. Each group
goes to the shard where the dot product of its vector with the shard's free room is greatest.

Packing is a chain of choices, so it is split up. The few groups that are large against a
shard are placed first, and divided if no shard has room for them. All others are dealt to
buckets of groups alike in size. Each bucket fills its own part of the room that is left, so
buckets are packed in parallel, and what one leaves uneven is no more than one of its groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airstar.session import Scratch

SHARDS = 16
LARGE = 1 / 8192  # share of all bytes, tokens or rows from which a group is placed first
TOLERANCE = 0.005  # part of a shard that a group may go over before it is divided
BUCKET_GROUPS = 100_000
SLOT_ROWS = 100_000  # rows that are numbered together
_SIZES = ["size", "tokens", "n_rows"]
_WEIGHTS = np.array([200.0, 2.0, 1.0])  # of bytes, tokens and rows in the dot product: bytes come out nearest to equal


def pack(items: np.ndarray, room: np.ndarray) -> np.ndarray:
    """The shard of every item, greatest items first; a row of ``items`` or ``room`` is one item's or shard's vector."""
    room, placed, weighted = room.copy(), np.zeros(len(items), np.int32), items * _WEIGHTS
    for i in np.argsort(-weighted.sum(axis=1), kind="stable").tolist():
        placed[i] = (room @ weighted[i]).argmax()
        room[placed[i]] -= items[i]
    return placed


def pack_large(groups: list[np.ndarray], room: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The shards of each group's parts, and the room that is left.

    A group stays whole if a shard has room for it, in the best of those; otherwise its parts are packed one by one.
    """
    room, slack, placed = room.copy(), TOLERANCE / len(room), [np.zeros(0, np.int32)] * len(groups)
    wholes = [parts.sum(axis=0) for parts in groups]
    for i in sorted(range(len(groups)), key=lambda i: -wholes[i] @ _WEIGHTS):
        fits = np.flatnonzero((room + slack >= wholes[i]).all(axis=1))
        placed[i] = (np.full(len(groups[i]), fits[(room[fits] @ (wholes[i] * _WEIGHTS)).argmax()], np.int32)
                     if len(fits) else pack(groups[i], room))
        np.subtract.at(room, placed[i], groups[i])
    return placed, room


def _pack_bucket(room: np.ndarray, totals: np.ndarray):
    """Place the groups of one bucket in its part of the shards' room."""
    free = np.maximum(room, 0)
    free = free / np.maximum(free.sum(axis=0), 1e-300)

    def place(key: tuple, groups: pa.Table) -> pa.Table:
        groups = groups.sort_by("text_hash")
        items = np.stack([groups[c].to_numpy() for c in _SIZES], axis=1) / totals
        # Buckets begin at different shards, so that what they leave uneven evens out.
        turn = np.roll(np.arange(len(free)), key[0].as_py() + key[1].as_py())
        shards = turn[pack(items, (free * items.sum(axis=0))[turn])]
        return pa.table({"text_hash": groups["text_hash"], "part": np.zeros(len(shards), np.int32), "shard": shards.astype(np.int32)})
    return place


def pack_documents(docs: DataFrame, scratch: Scratch, shards: int = SHARDS) -> DataFrame:
    """Every row of ``docs`` with its shard and its place in it.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A row's ``size`` is its
    text's UTF-8 bytes plus one; NULL text counts as empty. Equal texts share a shard unless
    together they are too large for one. ``slot`` numbers the rows of a shard from 0 without
    gaps, by position of written rows, so rows with equal or missing ids all get a slot.
    An empty table gives no rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = scratch.put(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.regexp_count(text, F.lit(r"\S+")).cast("long").alias("tokens"), F.crc32(text).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("text_hash"), F.monotonically_increasing_id().alias("row")), "rows")
    groups = scratch.put(rows.groupBy("text_hash").agg(
        F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("n_rows")), "groups")
    totals = np.maximum(np.array(groups.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in _SIZES]).first(), float), 1)
    share = F.greatest(*[F.col(c) / float(t) for c, t in zip(_SIZES, totals)])

    # At most 3 / LARGE groups and as many more parts: few enough for the driver and a broadcast.
    large = groups.where(share >= LARGE).select("text_hash", F.ceil(share / LARGE).cast("int").alias("parts"))
    in_parts = rows.join(F.broadcast(large), "text_hash", "left").withColumn(
        "part", F.pmod(F.xxhash64("row"), F.coalesce("parts", F.lit(1))).cast("int"))
    parts = (in_parts.where("parts is not null").groupBy("text_hash", "part")
             .agg(F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("n_rows"))
             .toPandas().sort_values(["text_hash", "part"]))
    begins = np.flatnonzero(~parts["text_hash"].duplicated().to_numpy())
    vectors = parts[_SIZES].to_numpy(float) / totals
    placed, room = pack_large(np.split(vectors, begins[1:]) if len(begins) else [], np.full((shards, 3), 1 / shards))
    of_large = docs.sparkSession.createDataFrame(pa.table({
        "text_hash": pa.array(parts["text_hash"].tolist(), pa.binary()), "part": pa.array(parts["part"], pa.int32()),
        "shard": pa.array(np.concatenate([*placed, np.zeros(0, np.int32)]), pa.int32())}))

    alike = groups.where(share < LARGE).withColumn("class", F.floor(F.log2(share)).cast("int"))
    buckets = alike.groupBy("class").agg((F.floor(F.count("*") / BUCKET_GROUPS) + 1).alias("buckets"))  # a row per doubling
    of_others = (alike.join(F.broadcast(buckets), "class")
                 .withColumn("bucket", F.pmod(F.xxhash64("text_hash"), F.col("buckets"))).groupBy("class", "bucket")
                 .applyInArrow(_pack_bucket(room, totals), "text_hash binary, part int, shard int"))
    dealt = scratch.put(in_parts.join(of_large.unionByName(of_others), ["text_hash", "part"]).select(
        "doc_id", "size", "tokens", "text_crc32", "shard", "row",
        F.pmod(F.xxhash64("row"), F.lit(int(totals[2]) // SLOT_ROWS + 1)).alias("run")), "dealt")

    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = dealt.groupBy("shard", "run").agg(F.count("*").alias("n")).select(
        "shard", "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy("shard", "run").orderBy("row")) - 1
    return dealt.withColumn("place", place).join(runs, ["shard", "run"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", (F.col("first") + F.col("place")).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "tokens")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shards of all documents of a folder of tables."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), Scratch(spark, "shards"))
