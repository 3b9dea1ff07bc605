"""The corpus pipeline over small tables with NULLs and repeated rows; all texts are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def _text(seed: int, words: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 7))) for _ in range(words))


def _tables(spark, folder, rows: list[tuple]) -> str:
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 0) for i in range(50)] + [(i, 1) for i in range(70, 90)] + [(55, None)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_nulls_repeated_rows_and_copies(spark, tmp_path):
    rows = [(i, _text(i), "en", ["a", "b", None][i % 3], 1) for i in range(60)]
    rows += [(60, _text(1), None, "a", None), (61, None, None, None, None), (62, "", "en", "b", 0), (None, _text(99), "en", "a", 1)]
    rows += [(i, f"you idiot {_text(i)}", "en", "b", 1) for i in range(70, 95)]
    rows += [(63, f"{_text(63)} token = 'abcdefghijkl'", "en", "a", 1), rows[5], rows[5]]
    found = corpus_pipeline.run(spark, _tables(spark, tmp_path, rows)).toPandas()
    assert set(found["doc_id"].dropna().astype(int)) <= set(range(64)) - {60, 62}
    assert len(found) > 50 and found["draw"].nunique() == len(found)
    texts = {row[0]: row[1] for row in rows}
    for row in found[found["doc_id"].between(0, 59)].itertuples():
        assert texts[int(row.doc_id)].startswith(row.text) and row.length == len(row.text.split())
    secret = found[found["doc_id"] == 63]["text"]
    assert not secret.str.contains("abcdefghijkl").any()
    assert not found.duplicated(["bucket", "batch", "batch_row"]).any()


def test_empty_tables_give_no_batches(spark, tmp_path):
    assert corpus_pipeline.run(spark, _tables(spark, tmp_path, [])).count() == 0
