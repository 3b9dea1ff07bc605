"""Reusable table operators, free of crash column names."""

from crashlens.operators.aggregates import (
    count_distinct_with_null,
    global_sum,
    group_count,
    group_count_non_null,
    group_sums,
    row_count,
)
from crashlens.operators.dedup import fold_latest_rows, latest_rows
from crashlens.operators.graph import connected_components
from crashlens.operators.joins import count_combinations, keep_top_n_members, top_values
from crashlens.operators.ranking import (
    arg_max,
    rank_slice,
    rank_within,
    ranking_order,
    sort_by_measure,
    top_k,
    top_per_group_with_ties,
)
from crashlens.operators.sketches import approx_distinct_with_null

__all__ = [
    "approx_distinct_with_null",
    "arg_max",
    "connected_components",
    "count_combinations",
    "count_distinct_with_null",
    "fold_latest_rows",
    "global_sum",
    "group_count",
    "group_count_non_null",
    "group_sums",
    "keep_top_n_members",
    "latest_rows",
    "rank_slice",
    "rank_within",
    "ranking_order",
    "row_count",
    "sort_by_measure",
    "top_k",
    "top_per_group_with_ties",
    "top_values",
]
