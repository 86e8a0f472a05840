"""Helpers to compare a Spark result with a DuckDB reference query."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["raw_pages", "auction_state", "lots", "lot_prices", "bid_observations", "watchlist"]


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        try:
            ts = pd.Timestamp(v)
        except (TypeError, ValueError):
            return str(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if v is pd.NA:
        return None
    return v


def rows(df: pd.DataFrame, columns: list[str], digits: int = 6) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x, digits) for x in rec))
    return sorted(out, key=lambda r: repr(r))


def spark_rows(sdf, digits: int = 6) -> list[tuple]:
    pdf = pd.DataFrame([r.asDict(recursive=True) for r in sdf.collect()], columns=sdf.columns)
    return rows(pdf, sdf.columns, digits)


def assert_same(sdf, folder: str, sql: str, digits: int = 6) -> int:
    """Assert the Spark DataFrame and the DuckDB query give the same multiset of rows."""
    expected_df = duckdb_result(folder, sql)
    got = spark_rows(sdf, digits)
    expected = rows(expected_df, list(sdf.columns), digits)
    assert len(got) == len(expected), f"{len(got)} rows vs {len(expected)} expected"
    if got != expected:
        for a, b in zip(got, expected):
            if a != b:
                raise AssertionError(f"first difference:\n got      {a}\n expected {b}")
    return len(got)
