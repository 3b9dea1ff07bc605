"""Fill-in-the-middle texts against a plain version, and back to the original text."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from crashlens.llm import fill_middle

TEXTS = [
    "Hello, wörld 1\n", None, "", "a", " ", "one two three four five", "has <S> inside", "ends with <S", "<", "日本 ab\t\x00é",
    "a\u0300 combined \U0001f600 sign", "x" * 200_000, "long words and, marks. " * 20_000, "\u00ff\u00fe", "one two three four five",
]


def draws(doc_id: int | None) -> list[int]:
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]


def plain_version(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    one, two, stays, first = draws(doc_id)
    a, b = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or stays % 100 >= 90:
        return len(units), "plain", None, None, text
    if first % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_pieces_and_round_trip(spark):
    rows = [(i if i < 100 else None, TEXTS[i % len(TEXTS)], 1, "x") for i in range(105)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n int, form string").repartition(4)
    got = fill_middle.fill_in_middle(df)
    want = sorted(((doc_id, *plain_version(doc_id, text)) for doc_id, text, *_ in rows), key=str)
    assert sorted(map(tuple, got.collect()), key=str) == want
    assert {r["form"] for r in got.select("form").distinct().collect()} == {"plain", "psm", "spm"}
    texts = [r[0] for r in got.select(fill_middle.original_text(F.col("output"), F.col("form"))).collect()]
    assert sorted(texts) == sorted(text or "" for _, text, *_ in rows)
    assert fill_middle.fill_in_middle(df.limit(0)).count() == 0
