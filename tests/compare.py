"""Compare Spark results with expected rows, as multisets of normalized values."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

TABLES = ["city_registry", "raw_documents", "api_responses", "wh_city", "wh_hour", "wh_fact"]


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp(), 6))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def normalized(rows):
    return [tuple(norm(v) for v in r) for r in rows]


def assert_same_rows(spark_rows, ref_rows, context: str = ""):
    got, want = Counter(normalized(spark_rows)), Counter(normalized(ref_rows))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{context}: {sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:3]} unexpected {list(extra)[:3]}")


def assert_ordered(rows, key):
    keys = [key(r) for r in rows]
    assert keys == sorted(keys), "rows are out of order"
