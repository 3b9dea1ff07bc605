"""Record linkage on people that are made up for the test, with errors put in."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from crashlens.operators.linkage import CLOSE, DIFFERENT, EQUAL, LARGEST_BLOCK, MISSING, _compared_pairs, link_records, match_chances

SCHEMA = "id long, name string, town string, born string, code string, person int"


def _people(n: int, seed: int = 3) -> list[tuple]:
    rng = random.Random(seed)
    names, towns = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(150)], ["".join(rng.choices("klmnopqrst", k=7)) for _ in range(300)]

    def spoil(value: str) -> str | None:
        chance, at = rng.random(), rng.randrange(len(value))
        return None if chance < 0.05 else value[:at] + "x" + value[at + 1:] if chance < 0.15 else value

    rows = []
    for person in range(n):
        values = [rng.choice(names), rng.choice(towns), f"19{rng.randrange(100):02}-{rng.randrange(1, 13):02}-{rng.randrange(1, 29):02}",
                  f"{rng.randrange(5000):05}"]
        rows.append((*values, person))
        rows += [(*map(spoil, values), person) for _ in range(person % 3)]
    rng.shuffle(rows)
    return [(i, *row) for i, row in enumerate(rows)]


def _pairs(groups) -> int:
    return sum(n * (n - 1) // 2 for n in Counter(groups).values())


def test_records_of_one_person_are_linked(spark):
    rows = _people(1500)
    got = link_records(spark.createDataFrame(rows, SCHEMA), "id", ["name", "town", "born", "code"]).collect()
    assert len(got) == len(rows) and all(r["person_no"] <= r["id"] for r in got)
    linked, true = _pairs(r["person_no"] for r in got), _pairs(r["person"] for r in got)
    right = _pairs((r["person_no"], r["person"]) for r in got)
    assert right / linked >= 0.97 and right / true >= 0.93


def test_odd_records(spark):
    same = ("anna", "oslo", "1990-01-01", "12345")
    rows = [(i, *row, 0) for i, row in enumerate([*[same] * 3, *[(None,) * 4] * 3, *[("anna", None, None, None)] * 2])]
    rows += [(row[0] + 100, *row[1:]) for row in _people(200)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["id"]: r["person_no"] for r in link_records(df, "id", ["name", "town", "born", "code"]).collect()}
    assert [got[i] for i in range(8)] == [0, 0, 0, 3, 4, 5, 6, 7]
    assert link_records(df.limit(0), "id", ["name", "town", "born", "code"]).collect() == []


def test_chances_follow_from_the_comparisons():
    patterns = np.array([[EQUAL, EQUAL, EQUAL], [EQUAL, EQUAL, CLOSE], [EQUAL, DIFFERENT, DIFFERENT], [EQUAL, MISSING, MISSING]])
    by_chance = np.array([[0, 0.98, 0.01, 0.01]] * 3)
    chances = match_chances(patterns, np.array([500.0, 100, 4000, 10]), by_chance, 1000)
    assert chances[0] > 0.99 and chances[1] > 0.9 and chances[2] < 0.1 and chances[3] < 0.5


def test_only_large_blocks_are_listed_by_larger_sets(spark):
    fields, sets = ["name", "town", "born"], [("name",), ("name", "town"), ("name", "born")]
    few = [(i, "ann", "oslo", "1990") for i in range(3)]
    many = [(100 + i, "eve", f"town {i // 2}", None) for i in range(LARGEST_BLOCK + 2)]  # too many of one name, two in each town
    frame = spark.createDataFrame(few + many, "node long, name string, town string, born string")
    got = {(r["a"], r["b"]) for r in _compared_pairs(frame, fields, sets).collect()}
    towns = {(100 + i, 101 + i) for i in range(0, len(many), 2)}
    assert got == {(0, 1), (0, 2), (1, 2)} | towns | {(100, 100 + i) for i in range(1, len(many))}
    plan = _compared_pairs(frame.limit(3), fields, sets)._jdf.queryExecution().optimizedPlan().toString()
    assert "xxhash64(0, name" in plan and "xxhash64(1, " not in plan
