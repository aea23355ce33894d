"""Compare a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "price_observations",
    "product_catalogue",
    "search_terms",
    "result_pages",
    "observation_csv_lines",
    "embeddings",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(round(x, 3) if isinstance(x, float) else x)) for x in row)


def _same(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        if x == "nan" or y == "nan":
            return x == y
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_same(a, b) for a, b in zip(x, y))
    return x == y


def rows_of_spark(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_rows, duck_rows, digits: int = 6, ordered: bool = False):
    a = [tuple(_norm(v, digits) for v in r) for r in spark_rows]
    b = [tuple(_norm(v, digits) for v in r) for r in duck_rows]
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    if not ordered:
        a = sorted(a, key=_key)
        b = sorted(b, key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        assert _same(x, y), f"row {i} differs:\n spark  {x}\n duckdb {y}"


def check(spark_df, sql: str, tables_dir: str, digits: int = 6, ordered: bool = False):
    con = duck(tables_dir)
    expected = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    assert spark_df.columns == cols, f"columns differ: {spark_df.columns} vs {cols}"
    assert_same_rows(rows_of_spark(spark_df), expected, digits=digits, ordered=ordered)
