"""Removing passages that an earlier document already has.

A window of WINDOW words is repeated if the same words also stand in a document with a
smaller doc_id.  Windows are grouped by their anchor, the smallest hash of any SHINGLE words
in them: equal windows have equal anchors, and neighbouring windows mostly share theirs, so a
document falls into overlapping passages, one per anchor.  A passage whose anchor only one
document has repeats nothing, and equal passages are told by a digest.  Only where passages
with one anchor differ are their words needed: these are dealt to shards by anchor, each shard
is indexed by a compressed FM-index, and backward search of its passages reports where they
match an earlier document for WINDOW words or more.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.fm_index import FMIndex, earlier_matches
from crashlens.llm.numbering import written
from crashlens.llm.words import mix64, run_hashes, run_starts, sliced, texts_of

WINDOW = 50
SHINGLE = 8
SHARD_WORDS = 600_000  # a shard is closed at the first new anchor after so many words


def _lists(values: np.ndarray, row: np.ndarray, rows: int) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(rows + 1)).astype(np.int32)), pa.array(values))


def _least_in_reach(hashes: np.ndarray, reach: int) -> np.ndarray:
    """The least of every ``reach`` neighbours, by doubling."""
    width = 1
    while width * 2 <= reach:
        hashes, width = np.minimum(hashes[:-width], hashes[width:]), width * 2
    return np.minimum(hashes[:len(hashes) - (reach - width)], hashes[reach - width:])


def _contents(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A digest of the words in each [start, end), from running sums; stretches may overlap."""
    base = 0x9FB21C651E98DF25
    powers, inverses = (np.cumprod(np.append(np.uint64(1), np.full(len(hashes), factor, dtype=np.uint64)))
                        for factor in (base, pow(base, -1, 1 << 64)))
    sums = np.append(np.uint64(0), np.cumsum(hashes * powers[:-1]))
    return mix64((sums[end] - sums[start]) * inverses[start] + (end - start).astype(np.uint64)).view(np.int64)


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: its number of words, their digest, and its passages by anchor."""
    for batch in sliced(batches):
        texts = texts_of(batch.column("text"))
        words = texts.words()
        anchor = content = start = end = row = np.zeros(0, np.int64)
        if len(words) >= WINDOW and len(at := run_starts(words.first, WINDOW)):
            hashes = words.hashes()
            least = _least_in_reach(run_hashes(hashes, SHINGLE), WINDOW - SHINGLE + 1)[at]
            row = words.row[at]
            new = np.append(True, (least[1:] != least[:-1]) | (row[1:] != row[:-1]))
            # text that repeats itself keeps one anchor for long; its passages are cut short
            runs = np.flatnonzero(new)
            begin = np.flatnonzero((np.arange(len(at)) - runs[np.cumsum(new) - 1]) % WINDOW == 0)
            last = np.append(begin[1:], len(at)) - 1
            row, anchor, start, end = row[begin], least[begin].view(np.int64), at[begin], at[last] + WINDOW
            content = _contents(hashes, start, end)
            start, end = start - words.first[row], end - words.first[row]
        digests = [hashlib.sha256(b" ".join(texts.buf[a:b].tobytes().split())).hexdigest()
                   for a, b in zip(texts.offsets[:-1], texts.offsets[1:], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(words.counts), pa.array(digests, pa.string()),
             _lists(anchor, row, texts.rows), _lists(content, row, texts.rows), _lists(start.astype(np.int32), row, texts.rows),
             _lists(end.astype(np.int32), row, texts.rows)],
            ["doc_id", "n_words", "digest", "anchors", "contents", "starts", "ends"])


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each wanted passage, as hashes."""
    for batch in sliced(batches):
        words = texts_of(batch.column("text")).words()
        hashes = words.hashes()
        found = []
        for row, passages in enumerate(batch.column("passages").to_pylist()):
            for p in passages:
                own = hashes[words.first[row] + p["start"]:words.first[row] + p["end"]]
                found.append((p["anchor"], p["content"], row, own.tobytes()))
        if found:
            anchor, content, row, own = zip(*found, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor, pa.int64()), pa.array(content, pa.int64()), batch.column("doc_id").take(pa.array(row)),
                 pa.array(own, pa.binary())], ["anchor", "content", "first", "words"])


def _searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated stretches of each distinct passage, from one index per shard; rows come by anchor."""
    def search(shard: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
        anchor, content, first, words = zip(*shard, strict=True)
        hashes = [np.frombuffer(own, np.uint64) for own in words]
        lengths = np.array([len(h) for h in hashes])
        _, symbols = np.unique(np.concatenate(hashes), return_inverse=True)
        starts = np.cumsum(lengths + 1) - lengths - 1
        text = np.zeros(int((lengths + 1).sum()), dtype=np.int64)  # 0 ends each passage
        text[np.arange(len(symbols)) + np.repeat(np.arange(len(shard)), lengths)] = symbols + 1
        owners = np.array(first, dtype=np.int64)
        index = FMIndex(text, np.repeat(owners, lengths + 1))
        passage, start, end = earlier_matches(index, text, starts, starts + lengths, owners, WINDOW)
        order = np.argsort(passage, kind="stable")
        passage, start, end = passage[order], start[order], end[order]
        return pa.RecordBatch.from_arrays(
            [pa.array(anchor, pa.int64()), pa.array(content, pa.int64()), pa.array(owners),
             _lists((start - starts[passage]).astype(np.int32), passage, len(shard)),
             _lists((end - starts[passage]).astype(np.int32), passage, len(shard))],
            ["anchor", "content", "first", "froms", "tos"])

    shard, size = [], 0
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "content", "first", "words")), strict=True):
            if size >= SHARD_WORDS and row[0] != shard[-1][0]:
                yield search(shard)
                shard, size = [], 0
            shard.append(row)
            size += len(row[3]) // 8
    if shard:
        yield search(shard)


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of each text without its repeated stretches."""
    for batch in batches:
        removed, digests = [], []
        for text, stretches in zip(batch.column("text").to_pylist(), batch.column("stretches").to_pylist(), strict=True):
            words = text.encode().split()
            keep = np.ones(len(words), dtype=bool)
            for stretch in stretches:
                keep[stretch["start"]:stretch["end"]] = False
            removed.append(int((~keep).sum()))
            digests.append(hashlib.sha256(b" ".join([words[i] for i in np.flatnonzero(keep)])).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(removed, pa.int64()), pa.array(digests, pa.string())],
            ["id", "removed", "left"])


def repeated_stretches(documents: DataFrame, scanned: DataFrame) -> DataFrame:
    """(doc_id, text, stretches) of the documents with words to remove, copies of whole texts aside.

    Texts are shuffled once, by doc_id, for both joins that need them."""
    passages = scanned.select("doc_id", F.explode(F.arrays_zip(*(
        F.col(f"{name}s").alias(name) for name in ("anchor", "content", "start", "end")))).alias("p")).select("doc_id", "p.*")
    contents = written(passages.groupBy("anchor", "content").agg(
        F.min(F.struct("doc_id", "start", "end")).alias("first"), F.max("doc_id").alias("last")), "passages")
    shared = contents.groupBy("anchor").agg(F.min("first.doc_id").alias("low"), F.max("last").alias("high"), F.count(F.lit(1)).alias("contents"))
    shared = written(shared.where("low < high").select("anchor", (F.col("contents") > 1).alias("differ")), "shared-anchors")
    # equal passages are searched once, for the first document that has them
    wanted = contents.join(shared.where("differ"), "anchor").groupBy(F.col("first.doc_id").alias("doc_id")).agg(
        F.collect_list(F.struct("anchor", "content", "first.start", "first.end")).alias("passages"))
    found = documents.join(wanted, "doc_id").mapInArrow(_passages, "anchor long, content long, first long, words binary")
    matches = found.repartition("anchor").sortWithinPartitions("anchor", "content").mapInArrow(
        _searched, "anchor long, content long, first long, froms array<int>, tos array<int>").where(F.size("froms") > 0)
    known = contents.join(shared.select("anchor"), "anchor").select("anchor", "content", F.col("first.doc_id").alias("first"))
    places = passages.join(known, ["anchor", "content"]).join(matches.drop("first"), ["anchor", "content"], "left")
    whole = F.array(F.struct("start", "end"))
    parts = F.transform(F.arrays_zip("froms", "tos"), lambda m: F.struct(
        (F.col("start") + m["froms"]).alias("start"), (F.col("start") + m["tos"]).alias("end")))
    stretches = (
        places.select("doc_id", F.when(F.col("first") < F.col("doc_id"), whole).otherwise(parts).alias("own"))
        .where(F.size("own") > 0).groupBy("doc_id").agg(F.flatten(F.collect_list("own")).alias("stretches"))
    )
    return documents.join(stretches, "doc_id")


def without_repeated_passages(documents: DataFrame) -> DataFrame:
    """Remove each word that a repeated window covers; windows are judged on the input.

    Returns one row per document: doc_id, n_words, n_removed and kept_sha256, the digest of the
    words that stay, joined by single spaces.  A document with the words of an earlier one
    loses all of them, if there are WINDOW or more.  A NULL or empty text has no words.  Rows
    without doc_id aren't compared and keep all words.  Repeated rows with one doc_id are one
    document, which doesn't repeat itself.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    scanned = written(documents.mapInArrow(
        _scanned, "doc_id long, n_words long, digest string, anchors array<long>, contents array<long>, starts array<int>, ends array<int>"),
        "scanned-texts")
    named = scanned.where(F.col("doc_id").isNotNull() & (F.col("n_words") >= WINDOW))
    copies = written(named.groupBy("digest").agg(F.min("doc_id").alias("first")), "first-copies")
    distinct = named.join(copies.select(F.col("first").alias("doc_id")), "doc_id").dropDuplicates(["doc_id"])
    edited = written(repeated_stretches(documents, distinct).mapInArrow(_removed, "id long, removed long, left string"), "edited-texts")
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    copy = F.col("first") < F.col("doc_id")
    return (
        scanned.select("doc_id", "n_words", "digest").join(copies, "digest", "left")
        .join(edited, F.col("doc_id") == F.col("id"), "left")
        .select("doc_id", "n_words",
                F.when(copy, F.col("n_words")).otherwise(F.coalesce("removed", F.lit(0))).cast("long").alias("n_removed"),
                F.when(copy, nothing).otherwise(F.coalesce("left", "digest")).alias("kept_sha256"))
    )
