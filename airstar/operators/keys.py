"""Surrogate keys that never change and are the same on every rerun.

New rows of a dimension are numbered after the
greatest stored id. The numbering is computed in parallel: rows are spread
over a fixed number of hash buckets, numbered within each bucket in key
order, and each bucket is shifted by the sizes of the buckets before it.
The result depends only on the set of new keys, never on partitioning or
timing, and no step gathers the rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Number of hash buckets the numbering is spread over. Ids depend on it, so
# it is a constant rather than a tuning knob.
ID_BUCKETS = 1024


def max_id(df: DataFrame, id_col: str) -> Column:
    """Greatest stored id (0 for an empty table), as a scalar subquery.

    It is evaluated once inside the job that uses it, not on the driver.
    """
    return df.select(F.coalesce(F.max(id_col), F.lit(0)).cast("long")).scalar()


def one_id(dim: DataFrame, id_col: str, *natural_key: str) -> DataFrame:
    """The id of each natural key of a dimension: the least one where a row is stored under several ids."""
    return dim.groupBy(*natural_key).agg(F.min(id_col).alias(id_col))


def first_ids(dim: DataFrame, id_col: str, *natural_key: str) -> DataFrame:
    """Every id of a dimension, with the one that ``one_id`` gives its natural key as ``first_<id_col>``."""
    return dim.select(id_col, F.min(id_col).over(Window.partitionBy(*natural_key)).alias(f"first_{id_col}"))


def number_rows(df: DataFrame, key_cols: list[str], id_col: str, after: int | Column) -> DataFrame:
    """Give each row of ``df`` (unique on ``key_cols``) an id greater than ``after``.

    Ids are ``after + 1`` up to ``after + n``, each used once.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in key_cols]), F.lit(ID_BUCKETS))
    ranked = df.withColumn("_bucket", bucket).withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_bucket").orderBy(*key_cols)))
    # One row per non-empty bucket: at most ID_BUCKETS rows, so this window
    # over a single partition and the broadcast below are bounded.
    sizes = ranked.groupBy("_bucket").agg(F.count("*").alias("_n"))
    offsets = sizes.select(
        "_bucket",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    base = after if isinstance(after, Column) else F.lit(after).cast("long")
    return (
        ranked.join(F.broadcast(offsets), "_bucket")
        .withColumn(id_col, (base + F.col("_offset") + F.col("_rank")).cast("long"))
        .drop("_bucket", "_rank", "_offset")
    )
