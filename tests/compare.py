"""Multiset comparison of a Spark DataFrame with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["poll_configs", "locations", "raw_responses", "landing_lines", "observations", "events"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value.to_integral_value() else value.normalize()
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return value.astimezone(dt.timezone.utc)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    return value


def spark_rows(df) -> list[tuple]:
    table = df.toArrow()
    cols = table.column_names
    return [tuple(_norm(r[c]) for c in cols) for r in table.to_pylist()]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    table = con.sql(sql).to_arrow_table()
    cols = table.column_names
    return cols, [tuple(_norm(r[c]) for c in cols) for r in table.to_pylist()]


def diff(spark_df, sql: str, data_dir: str, limit: int = 5) -> str:
    """Empty string when both sides hold the same rows (as multisets), else a report."""
    cols, expected = duckdb_rows(sql, data_dir)
    if list(spark_df.columns) != cols:
        return f"columns differ: spark {spark_df.columns} vs sql {cols}"
    got = spark_rows(spark_df)
    a, b = Counter(got), Counter(expected)
    if a == b:
        return ""
    extra = list((a - b).elements())[:limit]
    missing = list((b - a).elements())[:limit]
    return (f"spark rows {len(got)}, sql rows {len(expected)}\n"
            f"only in spark: {extra}\nonly in sql: {missing}")
