"""Row comparison between Spark results and DuckDB reference SQL."""

from __future__ import annotations

import contextlib
import datetime as dt
import decimal
import io
import math
from collections import Counter

import duckdb

TABLES = (
    "crime_reports",
    "district_counts",
    "risk_profile_entries",
    "risk_profile_exports",
    "lookup_requests",
    "region_registry",
    "saved_queries",
    "scaler_stats",
    "cluster_centers",
)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 6) if abs(f) < 1e6 else float(f"{f:.9e}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def diff(spark_rows: list[tuple], sql_rows: list[tuple]) -> tuple[Counter, Counter]:
    a, b = Counter(spark_rows), Counter(sql_rows)
    return a - b, b - a


def physical_plan(df) -> str:
    """The formatted physical plan of df, as printed by explain()."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()
