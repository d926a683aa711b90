"""Helpers to compare a Spark result with a DuckDB statement as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("city_lines", "country_lines", "country_language_lines")


def normalise(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.10g}")
    if isinstance(value, Decimal):
        return value.normalize() if value == value.to_integral() else value
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def rows_of(records) -> Counter:
    return Counter(tuple(normalise(v) for v in r) for r in records)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rows_of(rel.fetchall())


def spark_rows(df) -> tuple[list[str], Counter]:
    return df.columns, rows_of(df.collect())


def diff(expected: Counter, actual: Counter, limit: int = 5) -> str:
    missing = list((expected - actual).items())[:limit]
    extra = list((actual - expected).items())[:limit]
    return f"missing={missing} extra={extra}"
