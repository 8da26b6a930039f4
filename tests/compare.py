"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

SOURCES = ("users", "venues", "checkins", "ratings", "socialgraph")


def duckdb_result(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of a statement over the source tables of ``source_dir``."""
    con = duckdb.connect()
    for name in SOURCES:
        path = os.path.join(source_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    return v


def normalised_rows(rows) -> list[tuple]:
    rows = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def mismatch(spark_df, source_dir: str, sql: str) -> str | None:
    """None when the Spark rows equal the statement's rows as a multiset (floats to 6 places)."""
    got = [tuple(r) for r in spark_df.collect()]
    columns, want = duckdb_result(source_dir, sql)
    if spark_df.columns != columns:
        return f"columns differ: {spark_df.columns} vs {columns}"
    a, b = normalised_rows(got), normalised_rows(want)
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if x != y]
    if bad:
        return f"{len(bad)} rows differ, first: {bad[0][0]} vs {bad[0][1]}"
    return None
