"""Compare a Spark result with DuckDB running reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import decimal

import pandas as pd

TABLES = ["subscriber_feed", "subscribers", "service_lines", "billing_accounts", "risk_scores"]


def duckdb_result(sql: str, tables_dir: str):
    """(column names, rows) of `sql` over the tables of `tables_dir`."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _rows(records):
    return [tuple(_norm(v) for v in r) for r in records]


def _key(row):
    return tuple((0, "") if v is None else (1, repr(type(v).__name__), v) if not isinstance(v, (int, float))
                 else (1, "num", float(v)) for v in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if a == "NaN" or b == "NaN":
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    return a == b


def assert_same(spark_df, sql: str, tables_dir: str, ordered: bool = False, rel: float = 1e-9):
    columns, expected = duckdb_result(sql, tables_dir)
    got = spark_df.collect()
    assert list(spark_df.columns) == columns, (spark_df.columns, columns)
    got_rows = _rows([tuple(r) for r in got])
    exp_rows = _rows(expected)
    assert len(got_rows) == len(exp_rows), (len(got_rows), len(exp_rows))
    if not ordered:
        got_rows = sorted(got_rows, key=_key)
        exp_rows = sorted(exp_rows, key=_key)
    for g, e in zip(got_rows, exp_rows):
        assert len(g) == len(e)
        assert all(_close(a, b, rel) for a, b in zip(g, e)), (g, e)
