"""One function per corpus query: ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm import (
    fill_middle, merkle, mixing, near_dedup, neighbours, packing, personal_data, quality, secrets, sharding,
    substring_dedup, toxicity, url_filter,
)
from crashlens.llm.labelled import labelled_sample
from crashlens.llm.spans import listed, number_of

URL_RULES = {"net/": url_filter.BLOCK, "example.net/en/": url_filter.ALLOW, "example.com/de/": url_filter.BLOCK,
             "org/fr/": url_filter.ALLOW}
TRUSTED_TEXTS = 20_000  # labelled good texts that the trusted model is fitted on, at most


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document, trusting texts that were labelled good."""
    documents, labels = (_table(spark, tables_dir, name) for name in ("documents", "labels"))
    trusted = labelled_sample(documents, labels, "quality", TRUSTED_TEXTS, F.col("quality") == 1)
    return quality.quality_verdicts(documents, trusted)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix by source weights takes, and its draws."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents"))


def held_out() -> Column:
    """Rows kept for measuring a classifier: a fifth, by the checksum of doc_id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; no label of a held-out document is learned from."""
    documents, labels = (_table(spark, tables_dir, name) for name in ("documents", "labels"))
    model = toxicity.toxicity_model(documents, labels, ~held_out())
    return toxicity.toxicity_scores(documents, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def byte_balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, 16 shards of nearly equal bytes."""
    shards = sharding.shard_documents(_table(spark, tables_dir, "documents"))
    return shards.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def padded_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length bucket, batch and row of every document."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return neighbours.nearest_vectors(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def _span_columns(found: DataFrame, kinds: tuple[str, ...], every: str) -> DataFrame:
    return found.select(
        "doc_id", *(number_of("patterns", kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(listed("patterns").cast("binary"), 256).alias("base_sha256"), listed(every).alias("spans"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by form, a digest of their places, and all spans."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return _span_columns(secrets.find_secrets(documents), ("assign", "access", "hex"), "secrets")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of their places, and all spans."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return _span_columns(personal_data.find_personal_data(documents), personal_data.BASE_KINDS, "personal")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_dedup.near_duplicates(_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats an earlier one, and a digest of what stays."""
    return substring_dedup.without_repeated_passages(_table(spark, tables_dir, "documents"))


def fill_in_middle_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document rearranged for fill-in-the-middle training, and of the text rebuilt from it."""
    found = fill_middle.fill_in_middle(_table(spark, tables_dir, "documents"))
    restored = fill_middle.original_text(F.col("output"), F.col("form"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", merkle.digest(F.col("output")).alias("output_sha256"),
                        merkle.digest(restored).alias("restored_sha256"))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every page's URL is allowed, by rules for hosts and paths and by unwanted words."""
    return url_filter.url_verdicts(_table(spark, tables_dir, "pages"), URL_RULES)


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A Merkle proof for every document, tried on the document itself or, for every third one,
    on a copy whose text was put in lower case, which the proof must refuse."""
    def leaf(text: Column) -> Column:
        return merkle.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    lowered = F.when(altered, leaf(F.translate("text", string.ascii_uppercase, string.ascii_lowercase)))
    proofs = merkle.merkle_proofs(
        _table(spark, tables_dir, "documents"), leaf(F.col("text")), "lang", "doc_id", keep={"shown": lowered})
    folded = proofs.withColumn("folded_root", merkle.refolded(F.coalesce("shown", "leaf"), F.col("steps")))
    return folded.select("doc_id", "leaf", "subroot", "root", merkle.siblings_digest(F.col("steps")).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
