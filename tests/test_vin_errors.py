"""VINs one character apart, against all pairs; the numbers are made up for the test."""

from __future__ import annotations

import random

from crashlens.plans.vin_errors import VIN_CHARACTERS, VIN_VALUES, VIN_WEIGHTS, check_digit, vin_typing_errors
from pyspark.sql import functions as F


def plain_check_digit(vin: str) -> str:
    rest = sum(int(VIN_VALUES[VIN_CHARACTERS.index(c)]) * w for c, w in zip(vin, VIN_WEIGHTS, strict=True)) % 11
    return "X" if rest == 10 else str(rest)


def test_vins_are_not_gathered_in_lists(spark):
    vins = spark.createDataFrame([("1M8GDM9AXKP042788",)], "VIN string")
    plan = vin_typing_errors(vins)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "collect_list" not in plan


def test_known_check_digits(spark):
    vins = ["1M8GDM9AXKP042788", "11111111111111111"]
    got = spark.createDataFrame([(v,) for v in vins], "vin string").select(check_digit(F.col("vin"))).collect()
    assert [r[0] for r in got] == ["X", "1"] == [plain_check_digit(v) for v in vins]


def test_pairs_equal_brute_force(spark):
    rng = random.Random(8)
    vins = ["".join(rng.choices(VIN_CHARACTERS, k=17)) for _ in range(40)]
    vins = [v[:8] + plain_check_digit(v) + v[9:] for v in vins]
    for vin in vins[:15] + vins[:10]:
        at = rng.randrange(17)
        vins.append(vin[:at] + rng.choice(VIN_CHARACTERS) + vin[at + 1:])
    odd = [None, "", "0" * 17, "UNKNOWN", vins[0].lower(), vins[0] + "\n", vins[1], vins[1]]
    got = vin_typing_errors(spark.createDataFrame([(v,) for v in vins + odd], "VIN string")).collect()
    want = []
    for a in set(vins):
        for b in set(vins):
            places = [i for i in range(17) if a[i] != b[i]]
            if a < b and len(places) == 1:
                valid = [v for v in (a, b) if v[8] == plain_check_digit(v)]
                want.append((a, b, places[0] + 1, valid[0] if len(valid) == 1 else None))
    assert len(want) >= 15 and sorted(map(tuple, got), key=str) == sorted(want, key=str)
