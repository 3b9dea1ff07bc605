"""Near-duplicate documents by Order MinHash.

A text is its sequence of five-word shingles, each labelled with how often it occurred
before.  Every sketch of a text takes the smallest labelled shingles under its own hash and
keeps them in text order, so texts that share a sketch have the same shingles in the same
order; it tells edits from mere word overlap.  Texts that meet in a sketch and whose coarse
signatures agree are candidates, and a banded alignment of their word pairs decides.  A changed
word breaks five shingles but only two pairs, so texts with many small edits stay near.

Equal texts are one text from the start.  Texts that meet in a sketch are linked to one
leader each, never all with all: the text nearest to what most of them have in common, such
as the original among its edited copies.  A text can be near to a follower and not to its
leader, so where texts of different groups share a sketch after that, every pair across
groups whose finer signatures agree is aligned, until the groups are one.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.numbering import kept, written
from crashlens.llm.words import Texts, in_row, mix64, repeats, sliced, texts_of, windows
from crashlens.operators.graph import connected_components

SHINGLE = 5  # words that are sampled together
ALIGNED = 2  # words that are aligned together
SIMILARITY = 0.8  # aligned pairs / (pairs of both texts - aligned); one word in twenty may change
SKETCHES = 16  # texts that differ in one word in twenty share none with a chance of 1 in 100
SAMPLED = 3  # shingles per sketch
# Signature places, and the agreement from which a pair is aligned (four deviations below
# SIMILARITY): for texts and their leaders, and for pairs across groups.
COARSE = (64, 0.6)
FINE = (512, 0.73)
# Texts of one sketch, and bytes of them, that a task compares with as many others at once.
PART_TEXTS = 1000
PART_BYTES = 16 << 20
_CHUNK = 1 << 15
_FACTORS = mix64(np.arange(1, SKETCHES + 1, dtype=np.uint64)) | np.uint64(1)


def labelled_shingles(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of ``width`` words in text order, labelled by occurrence, and
    where rows start.  A text of fewer words is one shingle."""
    words = texts.words()
    hashes, row = words.hashes(), words.row
    keys, starts = windows(hashes, words.first, width)
    short = np.flatnonzero((words.counts > 0) & (words.counts < width))
    whole = np.array([mix64(np.bitwise_xor.reduce(mix64(hashes[a:b] + np.arange(b - a, dtype=np.uint64)), keepdims=True))[0]
                      for a, b in zip(words.first[short], words.first[short + 1], strict=True)], dtype=np.uint64)
    keys, rows = np.concatenate([keys, whole]), np.concatenate([row[starts], short])
    order = np.argsort(rows, kind="stable")
    keys, rows = keys[order], rows[order]
    ordinal, _ = repeats(in_row(keys, rows))
    return mix64(keys + ordinal.astype(np.uint64)), np.searchsorted(rows, np.arange(texts.rows + 1))


def order_sketches(shingles: np.ndarray) -> np.ndarray:
    """SKETCHES hashes, each of the SAMPLED smallest shingles under its own hash, in text order."""
    smallest = np.zeros((SKETCHES, 0), dtype=np.int64)
    for start in range(0, len(shingles), _CHUNK):
        part = np.arange(start, min(start + _CHUNK, len(shingles)))
        places = np.concatenate([smallest, np.broadcast_to(part, (SKETCHES, len(part)))], axis=1)
        if places.shape[1] > SAMPLED:
            ranked = shingles[places] * _FACTORS[:, None]
            chosen = np.argpartition(ranked, SAMPLED - 1, axis=1)[:, :SAMPLED]
            places = np.take_along_axis(places, chosen, axis=1)
        smallest = np.sort(places, axis=1)
    sketch = _FACTORS.copy()
    for k in range(smallest.shape[1]):
        sketch = mix64(sketch + shingles[smallest[:, k]])
    return sketch


def signature(shingles: np.ndarray, places: int) -> np.ndarray:
    """A byte for each equal part of the hash range: its smallest shingle there, or 0 without one."""
    shift = np.uint64(65 - places.bit_length())
    parts = np.arange(places, dtype=np.uint64)
    ordered = np.append(np.sort(shingles), np.uint64(0))
    at = np.searchsorted(ordered[:-1], parts << shift)
    lowest = ordered[at]
    held = (at < len(shingles)) & (lowest >> shift == parts)
    return np.where(held, lowest % np.uint64(255) + np.uint64(1), 0).astype(np.uint8)


def agreement(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimated share of shingles in common, from signatures."""
    return ((others == one) & (one > 0)).sum(axis=1) / np.maximum(((others > 0) | (one > 0)).sum(axis=1), 1)


def central(marks: np.ndarray) -> int:
    """The text whose signature agrees best with the commonest byte of every place."""
    if len(marks) < 3:
        return 0
    places = marks.shape[1]
    counts = np.bincount((marks + np.arange(places) * 256).ravel(), minlength=places * 256).reshape(places, 256)
    return int(agreement(counts.argmax(axis=1), marks).argmax())


def aligned_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shingles matched in both orders, over all shingles of both texts.

    Only matches near the diagonal count: at SIMILARITY at most a ninth of all shingles is
    unmatched, and a match can't be shifted further than that.
    """
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(i - j) <= (len(a) + len(b)) * (1 - SIMILARITY) / (1 + SIMILARITY) + 1
    i, j = i[near], j[near]
    j = j[np.argsort(i)]
    matched = len(j)
    if matched and (np.diff(j) < 0).any():  # the longest rising run of places
        ends: list[int] = []
        for place in j.tolist():
            at = bisect_left(ends, place)
            ends[at:at + 1] = [place]
        matched = len(ends)
    return matched / max(len(a) + len(b) - matched, 1)


def _per_text(texts: Texts, width: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Each row's labelled shingles, and their numbers."""
    shingles, first = labelled_shingles(texts, width)
    return [shingles[a:b] for a, b in zip(first[:-1], first[1:], strict=True)], np.diff(first)


def _sketched(documents: DataFrame) -> DataFrame:
    """Per document: a hash of its word sequence, its sketches, and its word pairs' signature and size."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            texts = texts_of(batch.column("text"))
            words = texts.words()
            hashes = mix64(words.hashes() + (np.arange(len(words)) - words.first[words.row]).astype(np.uint64))
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes, dtype=np.uint64)])
            twice = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix64(hashes), dtype=np.uint64)])
            total = [(s[words.first[1:]] - s[words.first[:-1]]).astype(np.int64) for s in (sums, twice)]
            (own, _), (pairs, sizes) = (_per_text(texts, width) for width in (SHINGLE, ALIGNED))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(total[0]), pa.array(total[1]),
                 pa.array([order_sketches(s).view(np.int64) if len(s) else [] for s in own], pa.list_(pa.int64())),
                 pa.array([signature(s, COARSE[0]).tobytes() for s in pairs], pa.binary()), pa.array(sizes * 8)],
                ["doc_id", "words1", "words2", "sketches", "signature", "bytes"])

    return documents.mapInArrow(
        sketch, "doc_id long, words1 long, words2 long, sketches array<long>, signature binary, bytes long")


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link texts that share a sketch to a leader whose signature agrees; rows come sorted by sketch.

    What is kept of a sketch from batch to batch is its leaders.
    """
    places, near = COARSE
    last, ids, marks = None, np.zeros(0, np.int64), np.zeros((0, places), np.uint8)
    for batch in batches:
        sketch, doc = (batch.column(c).to_numpy() for c in ("sketch", "doc_id"))
        marked = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint8).reshape(-1, places)
        edges = np.flatnonzero(np.diff(sketch)) + 1
        begins, ends = np.append(0, edges), np.append(edges, len(sketch))
        out: list[tuple[np.ndarray, np.ndarray]] = []
        several = (ends - begins > 1) | (begins == 0) | (ends == len(sketch))
        for a, b in zip(begins[several].tolist(), ends[several].tolist(), strict=True):
            if a == b:
                continue
            if sketch[a] != last:
                last, ids, marks = sketch[a], np.zeros(0, np.int64), np.zeros((0, places), np.uint8)
            rest, known, new = np.arange(a, b), 0, []
            while len(rest):
                if known < len(ids):
                    leader, mark = ids[known], marks[known]
                    known += 1
                else:
                    chosen = central(marked[rest])
                    leader, mark = doc[rest[chosen]], marked[rest[chosen]]
                    new.append(rest[chosen])
                    rest = np.delete(rest, chosen)
                agreed = agreement(mark, marked[rest]) >= near
                if agreed.any():
                    found = doc[rest[agreed]]
                    out.append((np.full(len(found), leader), found))
                    rest = rest[~agreed]
            ids, marks = np.append(ids, doc[new]), np.concatenate([marks, marked[new]])
        if out:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], ["leader", "doc_id"])


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whether the two texts of each pair are near duplicates."""
    for batch in batches:
        for part in sliced(sliced(iter([batch]), "text"), "leader_text"):
            sides = (_per_text(texts_of(part.column(c)), ALIGNED)[0] for c in ("leader_text", "text"))
            near = [aligned_similarity(a, b) >= SIMILARITY for a, b in zip(*sides, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [part.column("leader"), part.column("doc_id"), pa.array(near, pa.bool_())], ["leader", "doc_id", "near"])


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches):
        own = [pairs.tobytes() for pairs in _per_text(texts_of(batch.column("text")), ALIGNED)[0]]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(own, pa.binary())], ["doc_id", "shingles"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each sketch and block, which come sorted."""
    held, last = [], None
    for batch in batches:
        keys = list(zip(*(batch.column(c).to_pylist() for c in ("sketch", "block")), strict=True))
        begins = [i for i in range(len(keys)) if i == 0 or keys[i] != keys[i - 1]]
        for a, b in zip(begins, [*begins[1:], len(keys)], strict=True):
            if held and keys[a] != last:
                yield pa.Table.from_batches(held)
                held = []
            last = keys[a]
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def bridges(shingles: list[np.ndarray], group: np.ndarray, part: np.ndarray, earlier: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of near texts that join all groups which near pairs connect.

    Texts of two parts are compared across the parts only.  A pair that agrees in a column of
    ``earlier``, the sketches before the one these texts share, is left to that sketch.
    """
    places, near = FINE
    marks = np.stack([signature(s, places) for s in shingles])
    group, found = group.copy(), []
    names, sizes = np.unique(group, return_counts=True)
    main, at, across = group == names[sizes.argmax()], np.arange(len(group)), part.min() != part.max()
    for i in np.flatnonzero(~main):
        others = (group != group[i]) & (main | (at > i))
        if across:
            others &= part != part[i]
        others = np.flatnonzero(others)
        others = others[~(earlier[others] == earlier[i]).any(axis=1)]
        agreed = agreement(marks[i], marks[others])
        for j in others[np.argsort(-agreed, kind="stable")[:(agreed >= near).sum()]]:
            if group[j] != group[i] and aligned_similarity(shingles[i], shingles[j]) >= SIMILARITY:
                found.append((i, j))
                group[group == group[j]] = group[i]
    return found


def _bridged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _blocks(batches):
        group, part, doc = (block[c].to_numpy() for c in ("component", "part", "doc_id"))
        if (group == group[0]).all():
            continue
        sketches = np.array(block["sketches"].to_pylist(), dtype=np.int64)
        found = bridges([np.frombuffer(s, np.uint64) for s in block["shingles"].to_pylist()], group, part,
                        sketches[:, :block["place"][0].as_py()])
        if found:
            one, other = np.array(found).T
            yield pa.RecordBatch.from_arrays([pa.array(doc[one]), pa.array(doc[other])], ["node", "component"])


def _across_groups(documents: DataFrame, distinct: DataFrame, groups: DataFrame) -> DataFrame:
    """Links (node, component) between near texts that share a sketch but no group yet.

    The texts of a sketch are dealt into parts, and each pair of parts is a block of its own,
    so that no task holds a large sketch.
    """
    sketched = distinct.join(groups, F.col("doc_id") == F.col("node")).select(
        "doc_id", "component", "bytes", "sketches", F.posexplode("sketches").alias("place", "sketch"))
    mixed = sketched.groupBy("sketch").agg(
        F.min("component").alias("least"), F.max("component").alias("most"),
        F.ceil(F.greatest(F.count("*") / PART_TEXTS, F.sum("bytes") / PART_BYTES)).cast("int").alias("parts"),
    ).where("least < most").select("sketch", "parts")
    met = kept(sketched.join(mixed, "sketch"))
    texts = documents.join(met.select("doc_id").distinct(), "doc_id").dropDuplicates(["doc_id"])
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    block = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: (
        F.least("part", other) * F.col("parts") + F.greatest("part", other)))
    rows = met.withColumn("part", part).withColumn("block", F.explode(block)).join(
        texts.mapInArrow(_shingled, "doc_id long, shingles binary"), "doc_id")
    return kept(rows.repartition("sketch", "block").sortWithinPartitions("sketch", "block", "doc_id").select(
        "sketch", "block", "part", "place", "doc_id", "component", "sketches", "shingles",
    ).mapInArrow(_bridged, "node long, component long"))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Group documents that are the same but for small edits: about one word in twenty, anywhere.

    Returns doc_id and class_id, the smallest doc_id of its group, for every document.  Groups
    are closed under links: two texts of a group may differ by more than one link allows.
    Texts with the same words are copies, whatever their white space; so are all texts
    without words, NULL among them.  A NULL doc_id gets a NULL class.  Repeated rows give
    repeated rows; columns other than doc_id and text are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    rows = written(_sketched(documents), "sketched-texts")
    copies = ["words1", "words2"]
    firsts = kept(rows.where(F.col("doc_id").isNotNull()).groupBy(*copies).agg(F.min("doc_id").alias("first")))
    distinct = rows.join(firsts.select(F.col("first").alias("doc_id")), "doc_id").dropDuplicates(["doc_id"])
    met = kept(
        distinct.select("doc_id", "signature", F.explode("sketches").alias("sketch"))
        .repartition("sketch").sortWithinPartitions("sketch", "doc_id").mapInArrow(_linked, "leader long, doc_id long")
        .distinct())
    ids = met.select("doc_id").union(met.select("leader")).distinct()
    texts = written(documents.join(ids, "doc_id").dropDuplicates(["doc_id"]), "texts-with-candidates")
    leaders = texts.select(F.col("doc_id").alias("leader"), F.col("text").alias("leader_text"))
    links = kept(met.join(texts, "doc_id").join(leaders, "leader").mapInArrow(
        _aligned, "leader long, doc_id long, near boolean")).where("near")
    groups = kept(connected_components(firsts, "first", links, "leader", "doc_id"))
    links = groups.union(_across_groups(documents, distinct, groups))
    found = connected_components(firsts, "first", links, "node", "component")
    classes = kept(firsts.join(found, F.col("first") == F.col("node")).select(
        *copies, F.col("component").alias("class_id")))
    return rows.join(classes, copies, "left").select(
        "doc_id", F.when(F.col("doc_id").isNotNull(), F.col("class_id")).alias("class_id"))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """The documents less all but one of each group; rows without doc_id stay."""
    classes = near_duplicates(documents)
    first = classes.where(F.col("doc_id") == F.col("class_id")).select("class_id").distinct()
    rows = documents.select(F.struct("*").alias("row"))
    named = rows.join(first, F.col("row.doc_id") == F.col("class_id")).select("row.*").dropDuplicates(["doc_id"])
    return named.unionByName(documents.where(F.col("doc_id").isNull()))
