"""Helpers to compare a Spark result with a DuckDB result as a multiset of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

INPUT_TABLES = (
    "order_lines",
    "order_files",
    "customer_master",
    "product_catalog",
    "market_regions",
    "session_logs",
    "monthly_sales_feed",
    "discount_updates",
)


def duckdb_result(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return Decimal(repr(round(v, 6))).normalize()
    if isinstance(v, int):
        return Decimal(v)
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def diff_rows(left: list[tuple], right: list[tuple], limit: int = 5) -> str:
    from collections import Counter

    lc, rc = Counter(left), Counter(right)
    only_l = list((lc - rc).elements())
    only_r = list((rc - lc).elements())
    if not only_l and not only_r:
        return ""
    return (
        f"{len(only_l)} rows only in spark, {len(only_r)} only in oracle\n"
        f"spark:  {only_l[:limit]}\noracle: {only_r[:limit]}"
    )
