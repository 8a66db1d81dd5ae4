"""Shared helpers: DuckDB reference runs and order-insensitive comparison."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("site_visits", "purchases", "transaction_files", "retried_files", "api_responses", "upload_events")


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows(df):
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, Counter(tuple(norm(v) for v in r) for r in rel.fetchall())


def assert_same(df, folder: str, sql: str):
    cols, expected = duck(folder, sql)
    assert df.columns == cols
    got = rows(df)
    assert got == expected, (list((got - expected).elements())[:3], list((expected - got).elements())[:3])
