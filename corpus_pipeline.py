"""From raw documents to training data: filter, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, folder)``, with the documents that the stage before kept
and the folder of the other tables. Every stage but the last returns the columns of
``documents``. ``run`` writes each stage's result as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstar.llm import decontamination, line_chunks, near_duplicates, piece_sampling, quality_rules
from airstar.session import Scratch


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents whose quality score is below 0.3."""
    rules = quality_rules.learn_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = quality_rules.score_quality(docs, rules, "quality_score")
    return scored.where(F.col("quality_score") >= quality_rules.REJECT_BELOW).select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take passages that an earlier document holds out of the texts; texts that lose all they had go."""
    shorter = line_chunks.remove_repeated_passages(docs, Scratch(spark, "passages"))
    left = shorter.where((F.col("removed_chunks") == 0) | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.when(F.col("removed_chunks") > 0, F.length("text").cast("long"))
                           .otherwise(F.col("n_chars"))).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group; rows that share a doc_id stay or go together."""
    groups = near_duplicates.near_duplicate_groups(docs, Scratch(spark, "near-duplicates"))
    return docs.join(groups.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold a benchmark item's question and answer."""
    found = decontamination.find_benchmark_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts as sampled pieces, next to the texts decoded from them."""
    vocabulary = piece_sampling.default_vocabulary()
    return piece_sampling.decode(piece_sampling.encode(docs, vocabulary), vocabulary)


STAGES = [
    ("quality", keep_good_quality),
    ("repeated passages", remove_repeated_passages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", remove_benchmark_leaks),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    written = Scratch(spark, "corpus")
    for name, stage in STAGES:
        docs = written.put(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
