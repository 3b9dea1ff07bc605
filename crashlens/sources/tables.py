"""Loading the crash tables from a folder.

A table folder holds one entry per table, ``<name>.parquet`` (a file or a folder of
part files).  Parquet keeps the declared types, so the scan stays vectorized and
Catalyst pushes filters and column pruning into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.schema import TABLE_COLUMNS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` as Parquet."""
    if name not in TABLE_COLUMNS:
        raise KeyError(f"unknown crash table: {name}")
    return spark.read.parquet(table_path(tables_dir, name))


def load_tables(spark: SparkSession, tables_dir: str, names: list[str]) -> dict[str, DataFrame]:
    return {name: load_table(spark, tables_dir, name) for name in names}
