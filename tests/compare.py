"""Helpers that compare a Spark result with a DuckDB result row for row."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["editions", "ebook_daily", "kenp_daily", "paperback_daily", "monthly_royalties", "ad_rows"]


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, int, float)) and not isinstance(v, bool):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x).__name__), x if x is not None else 0) for x in row)


def rows_of_spark(df, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.collect()), key=_key)


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()), key=_key)


def same(a, b, rel_tol=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel_tol, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_rows, duck_rows, columns):
    assert len(spark_rows) == len(duck_rows), f"row counts differ: spark {len(spark_rows)} vs sql {len(duck_rows)}"
    for i, (x, y) in enumerate(zip(spark_rows, duck_rows)):
        for c, a, b in zip(columns, x, y):
            assert same(a, b), f"row {i} column {c}: spark {a!r} vs sql {b!r}\nspark row {x}\nsql row {y}"
