"""Helpers to compare Spark results with DuckDB results or with expected rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ["hits", "report_log", "table_log", "daily_history", "report_responses", "watchings",
          "users", "user_subscriptions", "contents", "programs", "lake_listing", "landed_bronze",
          "purge_log", "user_fav", "user_like", "category_category"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``root`` registered as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if hasattr(v, "item"):
        return _value(v.item())
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].astype(object).itertuples(index=False, name=None):
        out.append(tuple(_value(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df, columns: list[str] | None = None) -> list[tuple]:
    cols = columns or df.columns
    return rows_of(df.select(*cols).toPandas(), cols)


def close(a, b) -> bool:
    if isinstance(a, str) and isinstance(b, str) and a != b:
        # A DATE read through pandas may come back as midnight of that day.
        return a + "T00:00:00" == b or b + "T00:00:00" == a
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(left: list[tuple], right: list[tuple], label: str = "") -> None:
    assert len(left) == len(right), f"{label}: {len(left)} rows vs {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b) and all(close(x, y) for x, y in zip(a, b)), \
            f"{label}: row {i} differs:\n  {a}\n  {b}"
