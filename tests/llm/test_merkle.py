"""Merkle proofs against a tree built by plain loops over the same rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from crashlens.llm import merkle

SCHEMA = "doc_id long, text string, lang string, root string, hash string, place string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([sha("".join(below[i:i + 8])) for i in range(0, len(below), 8)])
    return levels


def proof(levels: list[list[str]], place: int) -> list[tuple[str, str]]:
    steps = []
    for nodes in levels[:-1]:
        first = place // 8 * 8
        run = nodes[first:first + 8]
        steps.append(("".join(run[:place - first]), "".join(run[place - first + 1:])))
        place //= 8
    return steps


def expected(rows: list[tuple]) -> list[tuple]:
    groups: dict = {}
    for doc_id, text, lang, *_ in rows:
        groups.setdefault(lang, []).append((doc_id is not None, doc_id or 0, sha(text or "-"), doc_id))
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: tree([leaf for _, _, leaf, _ in sorted(groups[lang], key=lambda r: r[:3])]) for lang in order}
    top = tree([trees[lang][-1][0] for lang in order])
    return [
        (doc_id, leaf, trees[lang][-1][0], top[-1][0], proof(trees[lang], i) + proof(top, order.index(lang)))
        for lang in order for i, (_, _, leaf, doc_id) in enumerate(sorted(groups[lang], key=lambda r: r[:3]))]


@pytest.mark.parametrize("block_levels", [1, 2, 4])
def test_proofs_equal_a_plain_tree(spark, block_levels):
    # groups of 1, 8, 9, 65 and 600 rows, an unnamed group, repeated rows, and NULL ids and texts
    sizes = [("é", 1), ("a", 8), ("b", 9), (None, 65), ("Z", 600)]
    rows = [(i * 7 % 1000, f"text {i % 50}", lang, "r", "h", "p") for lang, n in sizes for i in range(n)]
    rows += [(3, None, "b", "r", "h", "p"), (None, "x", "b", "r", "h", "p"), rows[0]]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    leaf = merkle.digest(F.coalesce("text", F.lit("-")))
    got = merkle.merkle_proofs(df, leaf, "lang", "doc_id", keep={"root_": F.col("root")}, block_levels=block_levels)
    assert got.columns == ["doc_id", "leaf", "root_", "subroot", "root", "steps"]
    found = [(r["doc_id"], r["leaf"], r["subroot"], r["root"], [tuple(s) for s in r["steps"]]) for r in got.collect()]
    assert sorted(found, key=str) == sorted(expected(rows), key=str)
    folded = got.select(merkle.refolded(F.col("leaf"), F.col("steps")).alias("folded"), "root")
    assert folded.where("folded <> root").count() == 0
    assert got.where(merkle.refolded(F.sha2("leaf", 256), F.col("steps")) == F.col("root")).count() == 0


def test_row_digest_tells_null_from_text(spark):
    df = spark.createDataFrame([("a", None), ("a", "-"), ("a1", ""), ("é", "1:")], "x string, y string")
    got = [r[0] for r in df.select(merkle.row_digest(F.col("x"), F.col("y"))).collect()]
    assert got == [sha(text) for text in ("1:a-", "1:a1:-", "2:a10:", "2:é2:1:")]


def test_single_row_and_empty_table(spark):
    one = spark.createDataFrame([(1, "x", "en", "", "", "")], SCHEMA)
    row, = merkle.merkle_proofs(one, merkle.digest(F.col("text")), "lang", "doc_id").collect()
    assert row["root"] == row["subroot"] == row["leaf"] == sha("x") and row["steps"] == []
    assert merkle.merkle_proofs(one.limit(0), merkle.digest(F.col("text")), "lang", "doc_id").count() == 0
