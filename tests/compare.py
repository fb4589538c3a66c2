"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ["advertiser_ids", "ads_views", "product_views", "recommendations", "staged_scores", "lookup_requests"]


def duckdb_rows(tables_dir: str, sql: str, tables: list[str] = TABLES) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with each table registered as a view of its Parquet file."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int = 9):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, dict):
        return tuple((k, _norm(x, digits)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x, digits)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_result, duck_result) -> str | None:
    """None when both results hold the same columns and the same multiset of rows."""
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    if list(s_cols) != list(d_cols):
        return f"columns differ: {s_cols} vs {d_cols}"
    s = Counter(_norm(tuple(r)) for r in s_rows)
    d = Counter(_norm(tuple(r)) for r in d_rows)
    if s == d:
        return None
    only_s = list((s - d).elements())[:5]
    only_d = list((d - s).elements())[:5]
    return f"{len(s_rows)} vs {len(d_rows)} rows; only spark: {only_s}; only duckdb: {only_d}"
