"""Nearest vectors through an inverted multi-index.

The two halves of each unit vector are quantised separately; a pair of centroids is a cell.
A query visits cells by the sum of its distances to the two centroids, taken from a heap,
until they hold enough vectors, and every vector in them is ranked by its exact cosine.
How many are enough is measured on a sample by brute force, so that the wanted share of
true neighbours is found on any kind of data.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.numbering import kept

CENTROIDS = 32  # of each half, at least; of the second always, so that a query's visits to a list fit one mask
MOST_CENTROIDS = 512  # of the first half, in tables of four million vectors and more
FIT_VECTORS = 20_000  # the codebooks are fitted on at most so many
FIT_QUERIES = 400
RECALL = 0.97  # share of the sample's true neighbours that the visited cells must hold
LIST_VECTORS = 20_000  # longer lists are dealt over several tasks
ENTRY = "list int, part int, query boolean, id long, cells long, vector array<double>"


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = _scaled(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _scaled(vectors: np.ndarray) -> np.ndarray:
    """Each vector times a power of two that brings its largest number near 1: squares neither
    overflow nor vanish, and cosines stay the same to the last bit."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def centroids_for(vectors: int) -> int:
    """Centroids of the first half: they grow with the square root of the table."""
    return int(min(max(CENTROIDS, vectors**0.5 / 4), MOST_CENTROIDS))


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances, less the points' own norms."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


@dataclass
class MultiIndex:
    """Centroids of both halves, vectors per cell, and the share of vectors a query visits."""

    first: np.ndarray
    second: np.ndarray
    share: float
    cells: np.ndarray | None = None  # vectors per pair of centroids

    def halves(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        middle = self.first.shape[1]
        return _distances(unit[:, :middle], self.first), _distances(unit[:, middle:], self.second)

    def visits(self, near1: np.ndarray, near2: np.ndarray) -> dict[int, int]:
        """The cells one query visits, as a mask of second centroids for each first centroid."""
        order1, order2 = np.argsort(near1, kind="stable"), np.argsort(near2, kind="stable")
        wanted, found, masks = max(self.share * self.cells.sum(), 1000), 0, {}
        heap, seen = [(near1[order1[0]] + near2[order2[0]], 0, 0)], {(0, 0)}
        while heap and found < wanted:
            _, i, j = heapq.heappop(heap)
            a, b = int(order1[i]), int(order2[j])
            if self.cells[a, b]:
                found += self.cells[a, b]
                masks[a] = masks.get(a, 0) | 1 << b
            for i, j in ((i + 1, j), (i, j + 1)):
                if i < len(order1) and j < len(order2) and (i, j) not in seen:
                    seen.add((i, j))
                    heapq.heappush(heap, (near1[order1[i]] + near2[order2[j]], i, j))
        return masks


def _centroids(points: np.ndarray, number: int, rng: np.random.Generator) -> np.ndarray:
    distinct = np.unique(points, axis=0)
    centroids = distinct[rng.permutation(len(distinct))[:number]]
    for _ in range(12):
        nearest = _distances(points, centroids).argmin(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        n = np.bincount(nearest, minlength=len(centroids))
        centroids = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], centroids)
    return centroids


def fit_index(vectors: np.ndarray, neighbours: int, first_centroids: int = CENTROIDS) -> MultiIndex:
    """Fit both codebooks, and measure which share of vectors holds RECALL of the true neighbours."""
    rng, unit = np.random.default_rng(11), _unit(vectors)
    middle = (unit.shape[1] + 1) // 2
    index = MultiIndex(_centroids(unit[:, :middle], first_centroids, rng), _centroids(unit[:, middle:], CENTROIDS, rng), 1.0)
    near1, near2 = index.halves(unit)
    cell = near1.argmin(axis=1) * len(index.second) + near2.argmin(axis=1)
    sizes = np.bincount(cell, minlength=len(index.first) * len(index.second))
    needed = []
    for q in rng.permutation(len(unit))[:FIT_QUERIES]:
        cosine = unit @ unit[q]
        cosine[q] = -2
        best = np.argsort(-cosine)[:neighbours]
        order = np.argsort((near1[q][:, None] + near2[q]).ravel(), kind="stable")
        needed += (np.cumsum(sizes[order])[np.argsort(order)[cell[best]]] / len(unit)).tolist()
    index.share = float(np.quantile(needed, RECALL)) if needed else 1.0
    return index


def _nearest(query: np.ndarray, query_ids: np.ndarray, masks: np.ndarray, ids: np.ndarray, seconds: np.ndarray,
             vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's k best (query id, id, cosine) among the vectors in its visited cells."""
    norms, query_norms = np.linalg.norm(vectors, axis=1), np.linalg.norm(query, axis=1)
    rough = (query / query_norms[:, None]) @ (vectors / norms[:, None]).T
    visited = (masks[:, None] >> seconds.astype(np.int64)) & 1 == 1
    rough[~visited | (query_ids[:, None] == ids)] = -np.inf
    if len(ids) > k:  # keep all within rounding of the k-th best, so that ties are seen
        rough[rough < np.partition(rough, -k, axis=1)[:, -k:].min(axis=1, keepdims=True) - 1e-9] = -np.inf
    q, v = np.nonzero(rough > -np.inf)
    cosine = (query[q] * vectors[v]).sum(axis=1) / (query_norms[q] * norms[v])
    order = np.lexsort((ids[v], -cosine, q))
    q, v, cosine = q[order], v[order], cosine[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    top = rank < k
    return query_ids[q[top]], ids[v[top]], cosine[top]


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """Each query row's k nearest other rows by cosine.

    ``vectors`` has vec_id and embedding (an array of numbers); ``is_query`` picks the query
    rows.  Returns query_id, rank (from 1), vec_id and score, the cosine in double precision,
    nearest first, ties to the smaller vec_id.  Vectors that are NULL, zero or hold a NULL or
    non-finite number take no part.  A query's neighbours are of its own length.  Rows with
    the query's own vec_id are no candidates.  Repeated rows are found once each.
    """
    numbers = F.col("embedding").cast("array<double>")
    # infinite and NaN numbers fail the comparison with the largest double
    sound = F.forall(numbers, lambda x: x.isNotNull() & (F.abs(x) <= 1.7976931348623157e308)) & F.exists(
        numbers, lambda x: x != 0)
    rows = vectors.where(F.col("vec_id").isNotNull() & sound).select(
        F.col("vec_id").cast("long").alias("id"), numbers.alias("vector"), is_query.alias("query"))
    asked = rows.groupBy(F.size("vector").alias("size")).agg(F.max("query").alias("query")).where("query")
    found = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    for size in sorted(r["size"] for r in asked.collect()):
        found = found.union(_nearest_of_one_length(rows.where(F.size("vector") == size), k))
    return found


def _nearest_of_one_length(rows: DataFrame, k: int) -> DataFrame:
    """The result of nearest_vectors for rows (id, vector, query) whose vectors have the same length."""
    result = "query_id long, vec_id long, score double"
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(FIT_VECTORS).select("vector").toArrow()
    index = fit_index(_matrix(sample["vector"].combine_chunks()), k, centroids_for(rows.count()))

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _scaled(_matrix(batch.column("vector")))
            near1, near2 = index.halves(_unit(vectors))
            places = pa.array(np.arange(len(vectors) + 1, dtype=np.int32) * vectors.shape[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("query"), pa.ListArray.from_arrays(places, pa.array(vectors.ravel())),
                 pa.array(near1.argmin(axis=1).astype(np.int32)), pa.array(near2.argmin(axis=1).astype(np.int64))],
                ["id", "query", "vector", "list", "second"])

    # a written table: the lists' sizes and the search both read it
    placed = kept(rows.mapInArrow(cells, "id long, query boolean, vector array<double>, list int, second long"))
    sizes = placed.groupBy("list", "second").count().toPandas()
    index.cells = np.zeros((len(index.first), len(index.second)), dtype=np.int64)
    index.cells[sizes["list"], sizes["second"]] = sizes["count"]
    parts = -(-index.cells.sum(axis=1) // LIST_VECTORS)

    def routes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near1, near2 = index.halves(_unit(_matrix(batch.column("vector"))))
            for start in range(0, batch.num_rows, 256):
                found = [(i, part, row, mask) for row in range(start, min(start + 256, batch.num_rows))
                         for i, mask in index.visits(near1[row], near2[row]).items() for part in range(parts[i])]
                lists, part, row, mask = (np.array(x, dtype=np.int64) for x in zip(*found, strict=True))
                at = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lists.astype(np.int32)), pa.array(part.astype(np.int32)), pa.array(np.ones(len(row), bool)),
                     batch.column("id").take(at), pa.array(mask), batch.column("vector").take(at)],
                    ["list", "part", "query", "id", "cells", "vector"])

    of_list = F.array(*(F.lit(max(1, int(n))) for n in parts))[F.col("list")]
    entries = placed.select("list", F.pmod(F.xxhash64("id"), of_list).cast("int").alias("part"),
                            F.lit(False).alias("query"), "id", F.col("second").alias("cells"), "vector")
    asked = placed.where("query").select("id", "vector").mapInArrow(routes, ENTRY)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, entries_of = [], None  # the entries of the list that is being read
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64)
                             for c in ("list", "part", "query")], axis=1)
            edges = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start, end in zip([0, *edges], [*edges, len(keys)], strict=True):
                if start == end:
                    continue
                own, key = batch.slice(start, end - start), tuple(keys[start, :2])
                part = [own.column("id").to_numpy(), own.column("cells").to_numpy(), _matrix(own.column("vector"))]
                if key != entries_of:
                    held, entries_of = [], key
                if not keys[start, 2]:
                    held.append(part)
                    continue
                if len(held) > 1 or held and len(held[0]) == 3:
                    ids, seconds, matrix = (np.concatenate(x) for x in zip(*held, strict=True))
                    # equal vectors score alike and the smaller ids win: later copies can't be among the best
                    _, group = np.unique(matrix, axis=0, return_inverse=True)
                    order = np.lexsort((ids, group))
                    rank = np.arange(len(ids)) - np.searchsorted(group[order], group[order])
                    keep = order[rank <= k]
                    held = [(ids[keep], seconds[keep], matrix[keep], None)]
                for at in range(0, len(part[0]), 256) if held else ():
                    ids, masks, queries = (x[at:at + 256] for x in part)
                    found = _nearest(queries, ids, masks, *held[0][:3], k)
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])

    found = (
        entries.unionByName(asked).repartition("list", "part")
        .sortWithinPartitions("list", "part", "query", "id").mapInArrow(search, result)
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
