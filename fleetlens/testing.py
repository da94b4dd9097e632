"""Helpers to compare a job's result with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from fleetlens.sources.tables import COLLECTED_TABLES, FOLLOW_UP_TABLES, table_path


def duckdb_connection(root: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with one view per collected table."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in COLLECTED_TABLES + FOLLOW_UP_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duckdb_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def diff_multisets(left: list[tuple], right: list[tuple], limit: int = 5) -> str:
    """Empty when both are equal as multisets, else a short description."""
    a, b = Counter(left), Counter(right)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (f"rows {len(left)} vs {len(right)}; only in first: {only_a}; "
            f"only in second: {only_b}")
