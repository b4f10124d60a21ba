"""Helpers for comparing job results with plain-SQL statements run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["ad_log", "ad_log_lines", "app_dict", "app_lookup", "stop_words", "geo_cells",
          "geo_responses", "profile_history"]


def data_root() -> str:
    """The folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with each stored table registered as a view."""
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables, f"{name}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    """A comparable, hashable form of a result value."""
    if v is None:
        return None
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(norm(x) for x in r) for r in rel.fetchall()]


def compare(df, con, sql: str, ordered: bool = False) -> str | None:
    """None when ``df`` and ``sql`` give the same columns and rows (as multisets, or in order
    when ``ordered``); else a short description of the first difference."""
    cols, expected = sql_rows(con, sql)
    if list(df.columns) != list(cols):
        return f"columns differ: {df.columns} vs {cols}"
    got = spark_rows(df)
    if not ordered:
        got, expected = sorted(got, key=_key), sorted(expected, key=_key)
    if len(got) != len(expected):
        extra = set(got) - set(expected)
        missing = set(expected) - set(got)
        return (f"{len(got)} rows vs {len(expected)}; extra {list(extra)[:3]}; "
                f"missing {list(missing)[:3]}")
    for a, b in zip(got, expected):
        if a != b:
            return f"row differs: {a} vs {b}"
    return None


def make_log(spark, rows: list[dict]):
    """A typed log DataFrame from partial rows; unlisted columns are '' or 0."""
    from adtrail.schema import LOG_FIELDS, LOG_SCHEMA

    defaults = {"s": "", "i": 0, "d": 0.0}
    full = [tuple(r.get(name, defaults[kind]) for name, kind in LOG_FIELDS) for r in rows]
    return spark.createDataFrame(full, LOG_SCHEMA)
