"""Compare a Spark result with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("outcome_feed", "intake_feed", "feed_batches", "animal_registry", "specimen_sheet", "specimen_measures")


def duckdb_result(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_same(df, data_dir: str, sql: str, ordered: bool = False):
    cols, expected = duckdb_result(data_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = rows_of(df)
    exp = [tuple(_norm(x) for x in r) for r in expected]
    if not ordered:
        def key(r):
            return tuple((x is None, str(x)) for x in r)

        got, exp = sorted(got, key=key), sorted(exp, key=key)
    assert len(got) == len(exp), (len(got), len(exp))
    diff = [(a, b) for a, b in zip(got, exp) if a != b]
    assert not diff, diff[:5]
