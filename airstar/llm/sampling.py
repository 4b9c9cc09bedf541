"""A bounded sample of rows to fit a model on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PARTS = 1 << 30


def sample_rows(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df`` and never more than 1.2 times as many, chosen by a hash of ``key``.

    The same rows are chosen on every run, however the table is partitioned. A table
    that is no larger is returned whole.
    """
    total = df.count()
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(_PARTS)) < int(_PARTS * rows / total)).limit(rows * 6 // 5)
