"""Mixing sources to target weights.

Every source's documents are permuted and cut into BLOCKS blocks of equal size.  A source is
read in whole passes over its blocks, and a last pass until its target is met; the document
at the target is cut there.  A splitting tree deals the block draws to output shards: each node
halves its shards and draws, without replacement, which source's draws go left
(multivariate hypergeometric), so every shard gets an exact quota of each source, close to
the mix as a whole, and no draw lands twice.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.numbering import PARTS, WORD, kept, running_totals, word_count

WEIGHTS = (1.0, 2.0, 3.0)
MOST_PASSES = 3
BLOCKS = 1024  # of each source
SHARDS = 16
SEED = 20_240_607


def source_targets(sizes: Sequence[int], weights: Sequence[float], most: float = MOST_PASSES) -> np.ndarray:
    """Share the sum of all sizes by weight; no target exceeds ``most`` times its source's size.

    What a capped source leaves is shared among the others by weight, until none is above.
    """
    sizes, weights = np.asarray(sizes, dtype=float), np.asarray(weights, dtype=float)
    targets, free, left = np.zeros(len(sizes)), sizes > 0, sizes.sum()
    while free.any():
        share = np.where(free, weights * left / weights[free].sum(), 0)
        over = free & (share > most * sizes)
        if not over.any():
            return np.where(free, share, targets)
        targets[over] = most * sizes[over]
        left -= targets[over].sum()
        free &= ~over
    return targets


def shard_quotas(draws: np.ndarray, shards: int, seed: int = SEED) -> np.ndarray:
    """Split each source's block draws among shards by a hypergeometric tree (sources x shards)."""
    rng = np.random.default_rng(seed)
    quotas = np.zeros((len(draws), shards), dtype=np.int64)

    def split(own: np.ndarray, low: int, high: int) -> None:
        if high - low == 1:
            quotas[:, low] = own
            return
        middle = (low + high) // 2
        size = int(own.sum()) * (middle - low) // (high - low)
        left = rng.multivariate_hypergeometric(own, size, method="marginals") if size else np.zeros_like(own)
        split(left, low, middle)
        split(own - left, middle, high)

    if len(draws):
        split(np.asarray(draws, dtype=np.int64), 0, shards)
    return quotas


def mix_sources(documents: DataFrame, weights: Sequence[float] = WEIGHTS, shards: int = SHARDS) -> DataFrame:
    """Say how much of every document the mix takes, and where it goes.

    Sources are ordered by code point, NULL last, and weighted by ``weights`` in turn; they
    share the corpus's number of words.  Returns one row per document: doc_id, source, size
    (its words), source_size, target (its source's words in the mix), taken (its words in the
    mix, repeats counted) and draws, an array of (pass, words, shard, place): each time it is
    drawn, how many of its words from the start, its shard, and its place in the shard's
    shuffled order.

    A NULL text has no words; a document without words is drawn as often as its source is
    read.  Repeated rows are drawn as documents of their own, at the same place.  The driver
    holds one row per source.
    """
    spark = documents.sparkSession
    sizes = kept(documents.select("doc_id", "source", word_count("text").alias("size")))
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("size")).toPandas()
    names = per_source["source"].where(per_source["source"].notna(), None)
    order = sorted(range(len(names)), key=lambda i: (names.iloc[i] is None, names.iloc[i] or ""))
    totals = per_source["size"].to_numpy(np.int64)[order]
    targets = source_targets(totals, [weights[i % len(weights)] for i in range(len(order))])
    words = np.rint(targets).astype(np.int64)
    passes = words // np.maximum(totals, 1)
    rest = words - passes * totals
    quotas = shard_quotas(passes * BLOCKS + -(-rest * BLOCKS // np.maximum(totals, 1)), shards).cumsum(axis=1)
    plan = spark.createDataFrame(
        [(names.iloc[k], int(totals[i]), float(targets[i]), int(passes[i]), int(rest[i]),
          quotas[i].tolist()) for i, k in enumerate(order)],
        "name string, source_size long, target double, passes long, rest long, quotas array<long>")

    placed = running_totals(sizes, ["source"], "doc_id", F.col("size"), "start")
    placed = placed.join(plan, F.col("source").eqNullSafe(F.col("name")))
    block = F.least(F.lit(BLOCKS - 1), F.floor(F.col("start") * BLOCKS / F.greatest("source_size", F.lit(1))))

    def draw(number: Column) -> Column:
        part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - F.col("start")))
        turn = number * BLOCKS + block
        return F.struct(
            number.alias("pass"), F.when(number < F.col("passes"), F.col("size")).otherwise(part).alias("words"),
            F.least(F.lit(shards - 1), F.size(F.filter("quotas", lambda edge: edge <= turn))).alias("shard"),
            F.xxhash64("doc_id", number, F.lit(SEED)).alias("place"))

    draws = F.filter(F.transform(F.sequence(F.lit(0).cast("long"), F.col("passes")), draw),
                     lambda d: (d["pass"] < F.col("passes")) | (d["words"] > 0))
    return placed.withColumn("draws", draws).select(
        "doc_id", "source", "size", "source_size", "target",
        F.aggregate("draws", F.lit(0).cast("long"), lambda sum_, d: sum_ + d["words"]).alias("taken"), "draws")


def mixed_documents(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """The mixed corpus: a row of ``documents`` for each draw, shuffled inside its shard.

    A document that is cut keeps its first words.  Rows with the same doc_id are drawn alike.
    """
    draws = mix.dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("id"), "size", F.explode("draws").alias("draw"))
    rows = documents.select(F.struct("*").alias("row"))
    first = F.concat(F.lit(r"^(?:[\x20\x09-\x0D]*+" + WORD + "+){"), F.col("draw.words"), F.lit("}+"))
    cut = F.when(F.col("draw.words") < F.col("size"), F.regexp_substr("row.text", first)).otherwise(F.col("row.text"))
    return (
        rows.join(draws, F.col("row.doc_id").eqNullSafe(F.col("id"))).withColumn("cut", cut)
        .repartition("draw.shard", F.pmod(F.col("draw.place"), F.lit(PARTS)))
        .sortWithinPartitions("draw.shard", "draw.place")
        .select(*(F.col("cut" if c == "text" else f"row.`{c}`").alias(c) for c in documents.columns))
    )
