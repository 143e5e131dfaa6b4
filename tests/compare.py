"""Row comparison between Spark results and DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["order_extracts", "crm_customers", "order_changes", "order_events", "source_records",
          "kg_triples", "edge_lines", "feature_requests", "nation", "match_reviews"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return norm(float(v), digits)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    return v


def spark_rows(df, columns=None):
    cols = columns or df.columns
    out = []
    for r in df.select(*cols).collect():
        out.append(tuple(norm(r[c]) for c in cols))
    return out


def duck_rows(con, sql, columns=None):
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    if columns:
        idx = [names.index(c) for c in columns]
        rows = [tuple(r[i] for i in idx) for r in rows]
    return [tuple(norm(x) for x in r) for r in rows]


def key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same_rows(actual, expected, ordered: bool = False):
    if not ordered:
        actual = sorted(actual, key=key)
        expected = sorted(expected, key=key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert a == e, f"row differs:\n  got      {a}\n  expected {e}"


def check_against_sql(df, con, sql, columns=None, ordered=False):
    cols = columns or df.columns
    assert_same_rows(spark_rows(df, cols), duck_rows(con, sql, cols), ordered)
