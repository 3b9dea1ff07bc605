"""Ranking operators against a plain-Python ordering on random rows with NULL keys and ties."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from crashlens.operators import rank_slice, sort_by_measure, top_k, top_per_group_with_ties

KEYS = st.one_of(st.none(), st.sampled_from(["A", "B", "b", " A", "Ä", "Z9"]))
ROWS = st.lists(st.tuples(KEYS, st.one_of(st.none(), st.integers(0, 4))), min_size=0, max_size=12, unique_by=lambda r: r[0])


def _python_order(rows):
    # Measure descending with NULLs last, then key ascending (code point order) with NULLs last.
    return sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0] is None, r[0] or ""))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, k=st.integers(1, 6))
def test_top_k_and_slices_follow_the_ranking_order(spark, rows, k):
    df = spark.createDataFrame(rows, "key string, n int")
    expected = _python_order(rows)
    assert [tuple(r) for r in sort_by_measure(df, "n", "key").collect()] == expected
    assert [tuple(r) for r in top_k(df, "n", "key", k).collect()] == expected[:k]
    sliced = [(r.key, r.n, r.position) for r in rank_slice(df, "n", "key", 2, k + 1).collect()]
    assert sliced == [(key, n, i + 1) for i, (key, n) in enumerate(expected) if 2 <= i + 1 <= k + 1]


GROUPED = st.lists(st.tuples(st.sampled_from(["g1", "g2", None]), KEYS, st.integers(1, 3)), max_size=15,
                   unique_by=lambda r: (r[0], r[1]))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=GROUPED)
def test_modes_keep_every_tied_leader(spark, rows):
    df = spark.createDataFrame(rows, "g string, v string, n int")
    best = {}
    for g, _, n in rows:
        best[g] = max(best.get(g, n), n)
    expected = sorted((r for r in rows if r[2] == best[r[0]]), key=str)
    got = sorted((tuple(r) for r in top_per_group_with_ties(df, "g", "n").collect()), key=str)
    assert got == expected
