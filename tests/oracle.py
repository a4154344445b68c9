"""Helpers that compare a Spark result with DuckDB running reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math

import duckdb
import pandas as pd

from churnwise.sources.schemas import TABLE_NAMES


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with one view per bank table of ``folder``, session time zone UTC."""
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if value is pd.NaT:
        return None
    if isinstance(value, (decimal.Decimal, float, int)) and not isinstance(value, bool):
        return round(float(value), 6)
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "tolist"):
        return [_norm(v) for v in value.tolist()]
    if isinstance(value, (list, tuple)):
        return [_norm(v) for v in value]
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(_norm(v) for v in r) for r in rows]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def _sort_key(row):
    return tuple((v is None, json.dumps(v, default=str)) for v in row)


def assert_same(spark_df, con, sql: str, ordered: bool = False) -> int:
    """Assert Spark and DuckDB return the same rows (as a bag unless ``ordered``)."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duck_rows(con, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    if not ordered:
        s_rows = sorted(s_rows, key=_sort_key)
        d_rows = sorted(d_rows, key=_sort_key)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    for a, b in zip(s_rows, d_rows):
        assert a == b, (a, b)
    return len(s_rows)
