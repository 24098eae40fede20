"""Helpers to compare a job's DataFrame with the rows of a reference SQL statement."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame, Row

EXPORT_TABLES = ("ga_events", "ga_events_intraday", "channel_rules")


def normalize(value):
    """Comparable form of a value from Spark or DuckDB: nested rows and lists as tuples."""
    if isinstance(value, Row):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def spark_rows(df: DataFrame) -> list[tuple]:
    return [normalize(r) for r in df.collect()]


def sql_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    try:
        con.execute("SET TimeZone = 'UTC'")
        for name in EXPORT_TABLES:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
        result = con.execute(sql)
        columns = [d[0] for d in result.description]
        return columns, [normalize(r) for r in result.fetchall()]
    finally:
        con.close()


def _coarse(value):
    """Sort key part that tolerates float noise from summation order."""
    if isinstance(value, float):
        return ("f", round(value, 2))
    if isinstance(value, tuple):
        return ("t", tuple(_coarse(v) for v in value))
    return ("v", repr(value))


def _key(row: tuple):
    return repr(_coarse(row))


def same(a, b) -> bool:
    """Equality with a relative tolerance on floats."""
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
    return a == b


def diff(df: DataFrame, data_dir: str, sql: str, ordered: bool = False, limit: int = 5) -> list[str]:
    """Differences between a job's rows and the statement's rows (empty when equal)."""
    problems = []
    columns, expected = sql_rows(data_dir, sql)
    if columns != df.columns:
        problems.append(f"columns differ: job {df.columns} vs sql {columns}")
    actual = spark_rows(df)
    if not ordered:
        actual = sorted(actual, key=_key)
        expected = sorted(expected, key=_key)
    if len(actual) != len(expected):
        problems.append(f"row counts differ: job {len(actual)} vs sql {len(expected)}")
    mismatches = [(a, e) for a, e in zip(actual, expected) if not same(a, e)]
    for a, e in mismatches[:limit]:
        problems.append(f"job {a}\n     sql {e}")
    return problems
