"""Helpers that compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLE_NAMES = (
    "merchants", "crm_credentials", "merchant_status", "landing_snapshots", "order_versions", "mirror_orders",
    "enriched_orders", "staging_rows", "feed_responses", "dispute_events", "billing_subscriptions",
    "account_records",
)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def spark_rows(df, cols: list[str]) -> list[tuple]:
    """Collected rows as tuples in ``cols`` order, matching names exactly (Spark resolves them without case)."""
    names = df.columns
    idx = [names.index(c) for c in cols]
    return [tuple(_norm(r[i]) for i in idx) for r in df.collect()]


def diff(df, sql: str, folder: str, limit: int = 5) -> list[str]:
    """Rows present on one side only; empty when the results agree as multisets."""
    cols, rows = duckdb_rows(sql, folder)
    missing_cols = [c for c in cols if c not in df.columns]
    if missing_cols:
        return [f"columns missing from the Spark result: {missing_cols}"]
    left = sorted(spark_rows(df, cols), key=_key)
    right = sorted([tuple(_norm(x) for x in r) for r in rows], key=_key)
    if left == right:
        return []
    from collections import Counter

    lc, rc = Counter(left), Counter(right)
    only_spark = list((lc - rc).elements())[:limit]
    only_sql = list((rc - lc).elements())[:limit]
    return [
        f"spark rows {len(left)}, sql rows {len(right)}; cols {cols}",
        *[f"spark only: {r}" for r in only_spark],
        *[f"sql only:   {r}" for r in only_sql],
    ]
