"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = ["person_landing", "page_fetches", "extract_spans", "scan_spans", "scan_fetches", "country_codes", "quality_rules"]


def normalize(v):
    """Plain, comparable Python values: rows and dicts to tuples, UTC-naive times, rounded floats."""
    if isinstance(v, Row):
        return tuple(normalize(x) for x in v)
    if isinstance(v, dict):
        return tuple(normalize(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    return v


def _key(row):
    return repr(row)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = [normalize(r) for r in cur.fetchall()]
    con.close()
    return cols, rows


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [normalize(r) for r in df.collect()]


def assert_same(df: DataFrame, data_dir: str, sql: str) -> None:
    """Same column names and the same multiset of rows."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(data_dir, sql)
    assert s_cols == d_cols, f"columns differ: spark={s_cols} duckdb={d_cols}"
    assert len(s_rows) == len(d_rows), f"row counts differ: spark={len(s_rows)} duckdb={len(d_rows)}"
    s_sorted, d_sorted = sorted(s_rows, key=_key), sorted(d_rows, key=_key)
    for a, b in zip(s_sorted, d_sorted):
        assert a == b, f"first differing row:\n spark ={a}\n duckdb={b}"
