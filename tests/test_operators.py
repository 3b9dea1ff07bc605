"""Operators checked against brute-force versions on small rows the tests build."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from crash_rows import as_bag
from crashlens.operators import (
    approx_distinct_with_null,
    arg_max,
    connected_components,
    count_combinations,
    count_distinct_with_null,
    latest_rows,
    rank_slice,
    top_k,
    top_per_group_with_ties,
)
from crashlens.plans import analyses, approximate, vehicles
from crashlens.sources import load_table


def _components_brute(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


def test_connected_components_match_union_find(spark):
    rng = random.Random(11)
    for trial in range(3):
        nodes = list(range(1, 120))
        edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(90)]
        # A hub linked to many nodes and a long chain, the two hard shapes.
        edges += [(500, n) for n in range(200, 260)] + [(n, n + 1) for n in range(300, 340)]
        nodes += [500] + list(range(200, 260)) + list(range(300, 341))
        node_df = spark.createDataFrame([(n,) for n in nodes], "id bigint")
        edge_df = spark.createDataFrame(edges, "a bigint, b bigint")
        got = {r.node: r.component for r in connected_components(node_df, "id", edge_df, "a", "b").collect()}
        assert got == _components_brute(nodes, edges), trial


def test_vin_groups_match_brute_force(spark, odd):
    units = load_table(spark, odd, "units")
    pairs = vehicles.real_vin_crashes(units).collect()
    by_vin = {}
    for r in pairs:
        by_vin.setdefault(r.VIN, []).append(r.CRASH_ID)
    edges = [(crashes[0], c) for crashes in by_vin.values() for c in crashes[1:]]
    nodes = sorted({r.CRASH_ID for r in pairs})
    label = _components_brute(nodes, edges)
    sizes = {}
    for n, g in label.items():
        sizes[g] = sizes.get(g, 0) + 1
    expected = [(n, label[n], sizes[label[n]]) for n in nodes]
    assert as_bag(vehicles.vin_linked_crash_groups(units).collect()) == as_bag(expected)


def test_count_combinations_equals_join_count(spark):
    rng = random.Random(5)
    fact = [(rng.randint(1, 6), rng.choice(["a", "b", None])) for _ in range(40)]
    left = [(rng.randint(1, 6),) for _ in range(30)] + [(None,)]
    right = [(rng.randint(1, 6), rng.choice(["x", "y"])) for _ in range(30)]
    f = spark.createDataFrame(fact, "k int, g string")
    o1 = spark.createDataFrame(left, "k int")
    o2 = spark.createDataFrame(right, "k int, h string")
    naive = f.join(o1, "k").join(o2, "k").groupBy("g", "h").count()
    fast = count_combinations(f, [o1, o2], ["k"], ["g"], "count", [[], ["h"]])
    assert as_bag(fast.collect()) == as_bag(naive.collect())


def test_latest_rows_law(spark, odd):
    units = load_table(spark, odd, "units")
    merged = latest_rows(units, ["CRASH_ID", "UNIT_NBR"], "RPT_TS")
    keys = units.select("CRASH_ID", "UNIT_NBR").distinct()
    assert merged.select("CRASH_ID", "UNIT_NBR").distinct().count() == keys.count()
    assert merged.count() == merged.distinct().count()
    # Merging again with any subset of the input changes nothing.
    again = latest_rows(merged.unionByName(units.sample(0.3, seed=3)), ["CRASH_ID", "UNIT_NBR"], "RPT_TS")
    assert as_bag(again.collect()) == as_bag(merged.collect())


def test_ranking_ties_and_short_inputs(spark):
    df = spark.createDataFrame([("b", 3), ("a", 3), (None, 3), ("c", 1)], "k string, n long")
    assert [r.k for r in top_k(df, "n", "k", 3).collect()] == ["a", "b", None]
    assert [r.k for r in arg_max(df, "n", "k").collect()] == ["a"]
    assert arg_max(df.limit(0), "n", "k").collect() == []
    assert [(r.k, r.position) for r in rank_slice(df, "n", "k", 3, 5).collect()] == [(None, 3), ("c", 4)]
    groups = spark.createDataFrame([("s", "x", 2), ("s", "y", 2), ("s", "z", 1), ("t", None, 5)],
                                   "g string, v string, n long")
    assert as_bag(top_per_group_with_ties(groups, "g", "n").collect()) == as_bag(
        [("s", "x", 2), ("s", "y", 2), ("t", None, 5)])


def test_count_distinct_counts_null_once(spark):
    df = spark.createDataFrame([("a",), (None,), (None,), ("a",), ("b",)], "v string")
    assert count_distinct_with_null(df, "v", "n").collect()[0].n == 3
    assert approx_distinct_with_null(df, "v", "n").collect()[0].n == 3
    assert approx_distinct_with_null(df.limit(0), "v", "n").collect()[0].n == 0


def test_approx_answers_within_bounds(spark, sf001):
    units, people = load_table(spark, sf001, "units"), load_table(spark, sf001, "primary_person")
    exact = analyses.licensed_hit_and_run(units, people).collect()[0][0]
    approx = approximate.approx_distinct_hit_and_run_vins(units, people).collect()[0][0]
    assert abs(approx - exact) <= 0.05 * exact
    counts = {r.DRVR_ZIP: r.Num_Crashes for r in analyses.alcohol_zip_pairs(units, people).collect()}
    fifth = sorted(counts.values(), reverse=True)[4]
    top = approximate.approx_top_alcohol_zips(units, people).collect()
    assert len(top) == 5 and len({r.DRVR_ZIP for r in top}) == 5
    for r in top:
        assert counts[r.DRVR_ZIP] >= 0.99 * fifth
        assert abs(r.Num_Crashes - counts[r.DRVR_ZIP]) <= 0.01 * counts[r.DRVR_ZIP]


def test_label_level_never_fails(spark):
    from crashlens.functions import first_digits, label_level

    # Made-up damage labels, including an overflowing digit run.
    labels = [("DAMAGED 05",), ("damaged 5",), ("NO DAMAGE",), (None,), ("DAMAGED 99999999999999",), ("7 HIGHEST",)]
    df = spark.createDataFrame(labels, "l string")
    got = df.select(first_digits("l").alias("t"), label_level("l").alias("n")).collect()
    assert [(r.t, r.n) for r in got] == [("05", 5), ("5", 5), ("", None), (None, None),
                                         ("99999999999999", None), ("7", 7)]
    assert df.select(F.upper("l")).count() == len(labels)


def test_hot_key_on_both_sides_counts_exactly(spark):
    # One made-up unit key holds a third of the rows on both sides of the pair count.
    fact_rows = [(0, "HOT")] * 300 + [(k, f"M{k % 7}") for k in range(1, 601)]
    other_rows = [(0,)] * 400 + [(k,) for k in range(1, 801)]
    fact = spark.createDataFrame(fact_rows, "k int, make string").repartition(5)
    other = spark.createDataFrame(other_rows, "k int").repartition(5)
    got = {r.make: r.n for r in count_combinations(fact, [other], ["k"], ["make"], "n").collect()}
    assert got["HOT"] == 300 * 400
    assert sum(got.values()) == 300 * 400 + 600


def test_latest_rows_with_a_hot_key(spark):
    import datetime

    base = datetime.datetime(2024, 1, 1)
    rows = [(0, base + datetime.timedelta(days=i % 50), f"v{i % 3}") for i in range(900)]
    rows += [(k, base, "only") for k in range(1, 301)]
    df = spark.createDataFrame(rows, "k int, ts timestamp, v string").repartition(4)
    got = latest_rows(df, ["k"], "ts").collect()
    hot = sorted(r.v for r in got if r.k == 0)
    latest_day = base + datetime.timedelta(days=49)
    assert hot == sorted({r[2] for r in rows if r[0] == 0 and r[1] == latest_day})
    assert len([r for r in got if r.k != 0]) == 300


def test_folding_deliveries_equals_merging_everything(spark, odd):
    from crashlens.operators import fold_latest_rows

    units = load_table(spark, odd, "units")
    keys = ["CRASH_ID", "UNIT_NBR"]
    # Split the table into three deliveries by report time, re-sending some rows.
    first = units.where("RPT_TS < '2024-01-01'")
    second = units.where("RPT_TS >= '2024-01-01' AND RPT_TS < '2024-09-01'")
    third = units.where("RPT_TS >= '2024-09-01'").unionByName(first.sample(0.05, seed=1))
    merged = latest_rows(first, keys, "RPT_TS")
    merged = fold_latest_rows(merged, second, keys, "RPT_TS")
    merged = fold_latest_rows(merged, third, keys, "RPT_TS")
    assert as_bag(merged.collect()) == as_bag(latest_rows(units, keys, "RPT_TS").collect())


def test_latest_rows_shuffles_whole_rows_once(spark):
    rows = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (1, 2, "b"), (None, 3, "c"), (None, None, "d"), (2, None, "e")], "k int, ts int, text string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = latest_rows(rows, ["k"], "ts")
        plan = got._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange ") == 3  # whole rows once; keys with their times twice
        assert sorted(map(str, map(tuple, got.collect()))) == ["(1, 2, 'b')", "(2, None, 'e')", "(None, 3, 'c')"]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
