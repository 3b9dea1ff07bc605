"""Ranking operators: sorted lists, top-k, arg-max, rank slices and per-group modes.

Every ranked answer orders by its measure descending (NULL measures last) and breaks
ties by its key ascending with NULL keys last, so answers are deterministic.  Text
order is Spark's binary order of UTF-8 bytes, which is Unicode code point order.

Top-k and slices are ``orderBy(...).limit(k)``, which Spark runs as a per-partition
top-k followed by a merge of k rows per partition (``TakeOrderedAndProject``): no full
sort and no single-task window over the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _keys(keys: str | list[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def ranking_order(measure: str, keys: str | list[str]) -> list[Column]:
    """Measure descending with NULLs last, then keys ascending with NULLs last."""
    return [F.col(measure).desc_nulls_last(), *[F.col(k).asc_nulls_last() for k in _keys(keys)]]


def sort_by_measure(df: DataFrame, measure: str, keys: str | list[str]) -> DataFrame:
    """Every row, sorted by ``measure`` descending (NULLs last), ties by key."""
    return df.orderBy(*ranking_order(measure, keys))


def top_k(df: DataFrame, measure: str, keys: str | list[str], k: int) -> DataFrame:
    """The ``k`` rows with the largest ``measure``, in ranking order."""
    return df.orderBy(*ranking_order(measure, keys)).limit(k)


def arg_max(df: DataFrame, measure: str, keys: str | list[str]) -> DataFrame:
    """The key(s) of the row with the largest measure; no row for an empty input."""
    return top_k(df, measure, keys, 1).select(*_keys(keys))


def rank_slice(df: DataFrame, measure: str, keys: str | list[str], first: int, last: int,
               position: str = "position") -> DataFrame:
    """Rows at ranking positions ``first`` to ``last`` (numbered from 1), with their
    position; only the positions that exist when there are fewer rows.

    The numbering window runs over the ``last`` rows the top-k keeps, never over the
    input, so it is bounded whatever the table size.
    """
    head = top_k(df, measure, keys, last)
    numbered = head.withColumn(position, F.row_number().over(Window.orderBy(*ranking_order(measure, keys))))
    return numbered.where(F.col(position) >= first)


def rank_within(df: DataFrame, partition: str | list[str], measure: str,
                rank_col: str = "rank") -> DataFrame:
    """Rank rows within each partition by ``measure`` descending; ties share a rank and
    the next rank skips (SQL ``rank``).  No tie-break: tied rows are equals."""
    w = Window.partitionBy(*_keys(partition)).orderBy(F.col(measure).desc())
    return df.withColumn(rank_col, F.rank().over(w).cast("bigint"))


def top_per_group_with_ties(df: DataFrame, group: str | list[str], measure: str) -> DataFrame:
    """Every row whose measure equals its group's largest measure (all modes, ties kept).

    Spark turns the rank filter into a per-partition group limit before the shuffle,
    so each group sends at most its tied leaders across the network.
    """
    ranked = rank_within(df, group, measure, "_rank")
    return ranked.where(F.col("_rank") == 1).drop("_rank")
