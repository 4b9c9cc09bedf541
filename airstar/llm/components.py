"""Connected components of a graph that only Spark holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstar.session import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """The smallest id that each id of ``edges`` (columns a, b) can reach, as (id, component).

    Every round takes the least label among the neighbours and then the label of that
    label, so a chain of n ids needs about log n rounds. Each round is written to the
    run's scratch folder: its lineage stays short, and a lost executor repeats one
    round at most. An id linked only with itself is its own component.
    """
    edges = edges.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    both = scratch.put(
        edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = scratch.put(both.groupBy(F.col("a").alias("id"))
                         .agg(F.least("id", F.min("b")).alias("component"), F.lit(True).alias("changed")), "labels")
    while not labels.where("changed").isEmpty():
        near = (both.join(labels.select(F.col("id").alias("b"), "component"), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near")))
        closer = labels.select("id", F.col("component").alias("was")).join(near, "id").select(
            "id", "was", F.least("was", "near").alias("component"))
        jump = labels.select(F.col("id").alias("component"), F.col("component").alias("further"))
        labels = scratch.put(closer.join(jump, "component").select(
            "id", F.least("component", "further").alias("component"),
            (F.least("component", "further") < F.col("was")).alias("changed")), "labels")
    return labels.select("id", "component")
