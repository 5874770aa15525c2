"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb

TABLES = ["users", "refresh_tokens", "vehicles", "stations", "connectors", "tariffs", "home_banners", "bookings",
          "sessions", "invoices", "payments", "api_requests"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def same_rows(spark_df, con, sql: str) -> tuple[bool, str]:
    cols = spark_df.columns
    got = normalise(tuple(r[c] for c in cols) for r in spark_df.collect())
    rel = con.sql(sql)
    want_cols = rel.columns
    want = normalise(tuple(r[want_cols.index(c)] for c in cols) for r in rel.fetchall())
    if got == want:
        return True, ""
    extra = [r for r in got if r not in want][:5]
    missing = [r for r in want if r not in got][:5]
    return False, f"{len(got)} vs {len(want)} rows; only in spark: {extra}; only in sql: {missing}"
