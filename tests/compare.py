"""Comparison of Spark results with DuckDB results over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLES = ("matches", "deliveries", "ball_feed", "source_lines", "team_aliases")


def duckdb_rows(folder: Path, query: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = folder / f"{name}.parquet"
        if path.is_dir():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/*.parquet')")
        elif path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(query)
    columns = [d[0] for d in result.description]
    return columns, result.fetchall()


def _norm(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, list):
        return tuple(value)
    return value


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(df: DataFrame, folder: Path, query: str) -> None:
    """The DataFrame and the SQL give the same columns and the same multiset of rows."""
    columns, expected = duckdb_rows(folder, query)
    assert df.columns == columns, f"columns differ: {df.columns} vs {columns}"
    got = normalise(df.collect())
    want = normalise(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"


def assert_same_order(df: DataFrame, folder: Path, query: str) -> None:
    """Same rows in the same order."""
    _, expected = duckdb_rows(folder, query)
    assert [tuple(_norm(v) for v in r) for r in df.collect()] == [tuple(_norm(v) for v in r) for r in expected]
