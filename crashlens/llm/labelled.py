"""Labelled documents for fitting: a bounded sample, drawn the same way in every run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, most: int,
                    where: Column | None = None) -> DataFrame:
    """Texts of up to ``most`` documents with a label, as columns (doc_id, label, text).

    The sample takes the smallest hashes of doc_id among the label rows that pass
    ``where``, so only its ids (at most ``most``) are broadcast to the scan of the texts.
    Rows with a NULL id or label don't count; of several labels for one id the largest holds.
    """
    rows = labels if where is None else labels.where(where)
    chosen = (
        rows.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    )
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text")
