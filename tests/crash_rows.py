"""Helpers for comparing rows, and a DuckDB connection over the same tables."""

from __future__ import annotations

import datetime

import duckdb

from crashlens.schema import CRASH_TABLES


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in CRASH_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'")
    return con


def duck_frames(frames: dict) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each Spark DataFrame registered as a view."""
    con = duckdb.connect()
    for name, df in frames.items():
        con.register(name, df.toPandas())
    return con


def norm(value):
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, datetime.date):
        return value.isoformat()
    return value


def rows(records) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in records]


def _sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def as_bag(records) -> list[tuple]:
    return sorted(rows(records), key=_sort_key)
