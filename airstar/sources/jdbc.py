"""Frames to and from a relational database over JDBC.

For teams that keep the star (or a copy of it) in a database. Writing
replaces the target table in bulk; reading can be split over a numeric
column so large tables load in parallel. The JDBC driver jar must be on
the Spark classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               batch_size: int = 10_000, truncate: bool = False) -> None:
    """Bulk-write ``df`` to ``table``, replacing whatever it held.

    With ``truncate`` the table is emptied and kept (its indexes and grants
    stay); otherwise it is dropped and recreated from the frame's schema.
    """
    (df.write.mode("overwrite")
     .option("batchsize", batch_size)
     .option("truncate", "true" if truncate else "false")
     .jdbc(url, table, properties=properties or {}))


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              split_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int = 1) -> DataFrame:
    """Read ``table`` (or a parenthesized query), split over ``split_column`` when given."""
    if split_column is None:
        return spark.read.jdbc(url, table, properties=properties or {})
    return spark.read.jdbc(url, table, column=split_column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})
