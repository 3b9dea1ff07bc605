"""Join operators: counting join combinations without building them, and membership in
a top-N list.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.operators.ranking import top_k


def count_combinations(fact: DataFrame, others: list[DataFrame], keys: list[str],
                       by: list[str], name: str,
                       others_by: list[list[str]] | None = None) -> DataFrame:
    """Count the rows an inner join of ``fact`` with every table of ``others`` on
    ``keys`` would produce, per ``by`` columns of ``fact`` (and per ``others_by[i]``
    columns of ``others[i]``, when given).

    Equivalent to ``fact.join(o1, keys).join(o2, keys)...groupBy(...).count()``, but each
    of ``others`` is first reduced to its row count per key (eager aggregation), and a
    fact row's combinations are the product of those counts.  Join output stays at one
    row per fact row (per distinct ``others_by`` value) whatever the fan-out, a hot key
    collapses to a single row on the mappers, and when ``others_by`` is empty the
    per-key aggregation's shuffle is the one the join reuses.
    """
    others_by = others_by or [[] for _ in others]
    weights = [
        other.groupBy(*keys, *extra).agg(F.count(F.lit(1)).alias(f"_w{i}"))
        for i, (other, extra) in enumerate(zip(others, others_by))
    ]
    joined = reduce(lambda acc, w: acc.join(w, keys), weights, fact.select(*keys, *by))
    product: Column = reduce(lambda a, b: a * b, [F.col(f"_w{i}") for i in range(len(others))])
    group = [*by, *[c for extra in others_by for c in extra]]
    return joined.groupBy(*group).agg(F.sum(product).alias(name))


def top_values(population: DataFrame, col: str, n: int, count_alias: str = "count") -> DataFrame:
    """The ``n`` commonest values of ``col`` with their row counts, ties by value."""
    counts = population.groupBy(col).agg(F.count(F.lit(1)).alias(count_alias))
    return top_k(counts, count_alias, col, n)


def keep_top_n_members(df: DataFrame, population: DataFrame, col: str, n: int) -> DataFrame:
    """Rows of ``df`` whose ``col`` is among the ``n`` commonest values of ``population``.

    The list holds at most ``n`` rows, so broadcasting it is safe at any scale; the
    membership test is a left semi-join, so ``df`` rows never multiply.  A NULL value
    never matches, even when NULL is on the list.
    """
    members = top_values(population, col, n).select(col)
    return df.join(F.broadcast(members), col, "left_semi")
