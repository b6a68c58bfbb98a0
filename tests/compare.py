"""Comparing Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("specimens", "predict_requests", "request_feedback", "specimen_files", "field_pages", "sites", "model_releases", "request_routing")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, places)) for k, x in v.items()))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of(records, places: int = 6) -> list[tuple]:
    out = [tuple(norm(x, places) for x in r) for r in records]
    return sorted(out, key=repr)


def duck_rows(con, sql: str):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def assert_same(spark_df, con, sql: str, places: int = 6):
    names, drows = duck_rows(con, sql)
    assert spark_df.columns == names, f"columns differ: {spark_df.columns} vs {names}"
    srows = rows_of([tuple(r) for r in spark_df.collect()], places)
    drows = rows_of(drows, places)
    assert len(srows) == len(drows), f"row counts differ: spark {len(srows)} vs duckdb {len(drows)}"
    diff = [(a, b) for a, b in zip(srows, drows) if a != b]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
