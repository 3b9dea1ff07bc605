"""Exact aggregations with the NULL handling the crash questions need.

All of these are hash aggregations that Spark splits into a map-side partial step and
a final step after the shuffle, so a hot key (one value holding a large share of the
rows) is collapsed on every mapper before it crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _list(cols: str | list[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def row_count(df: DataFrame, alias: str) -> DataFrame:
    """One row, one column: the number of rows (0 for an empty table, never NULL)."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def count_distinct_with_null(df: DataFrame, cols: str | list[str], alias: str) -> DataFrame:
    """One row: the number of distinct values of ``cols``, NULL counted as one value.

    ``count(DISTINCT c)`` skips NULL, so this deduplicates the projection (a grouping,
    where NULLs are equal) and counts the groups.
    """
    return row_count(df.select(*_list(cols)).distinct(), alias)


def global_sum(df: DataFrame, col: str, alias: str) -> DataFrame:
    """One row: the sum of ``col`` as a bigint, NULLs skipped; NULL when no value."""
    return df.agg(F.sum(col).cast("bigint").alias(alias))


def group_count(df: DataFrame, keys: str | list[str], alias: str = "count") -> DataFrame:
    """Rows per key; NULL is a group of its own."""
    return df.groupBy(*_list(keys)).agg(F.count(F.lit(1)).alias(alias))


def group_count_non_null(df: DataFrame, keys: str | list[str], col: str, alias: str) -> DataFrame:
    """Non-NULL values of ``col`` per key (0 when all are NULL)."""
    return df.groupBy(*_list(keys)).agg(F.count(col).alias(alias))


def group_sums(df: DataFrame, keys: str | list[str], sums: dict[str, str]) -> DataFrame:
    """Several sums per key, each as a bigint that skips NULLs and is NULL when the
    group has no value; ``sums`` maps output name to input column."""
    return df.groupBy(*_list(keys)).agg(*[F.sum(c).cast("bigint").alias(name) for name, c in sums.items()])
