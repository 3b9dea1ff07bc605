"""From raw documents to padded training batches, in five stages.

Toxic documents go, one document of each near-duplicate group stays, secrets are masked,
sources are mixed to their target weights, and what is left is packed into batches.  Each
stage's result is written as Parquet to the shared checkpoint folder and read by the next,
so a lost executor costs no earlier stage.

A NULL text counts as an empty one; all documents without words are one group of duplicates.
Of repeated rows one stays.  Documents without doc_id are never taken for duplicates.  An empty
table gives no batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm import mixing, near_dedup, packing, secrets, toxicity
from crashlens.llm.jobs import held_out
from crashlens.llm.numbering import written
from crashlens.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model fitted on the labelled ones doesn't call toxic."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    return toxicity.without_toxic(docs, toxicity.toxicity_model(docs, labels, ~held_out()))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each near-duplicate group."""
    return near_dedup.without_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, secrets replaced by their kind."""
    return secrets.without_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as their source's target asks, shuffled."""
    return mixing.mixed_documents(docs, mixing.mix_sources(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The batches, with their texts.

    The mix may take a document several times, the last time cut short.  Each time is a ``draw``
    with a number of its own, and the draws of one document go to different batches."""
    draws = written(docs.withColumn("draw", F.monotonically_increasing_id()).select("draw", "doc_id", "text"), "draws")
    places = packing.pack_documents(draws, draw="draw", draws=mixing.MOST_PASSES).drop("doc_id")
    return draws.join(places, "draw")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source_mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``; returns the packed batches."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
