"""Packing documents into training batches with little padding.

A batch pads its texts to one length.  Dynamic programming over the histogram of all text
lengths picks the bucket boundaries that minimise padding over the whole corpus; inside a
bucket, batches take as many texts as the token budget holds at the bucket's length.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.numbering import kept, running_totals, word_count

BUCKETS = 16
BATCH_TOKENS = 65_536


def length_buckets(histogram: list[tuple[int, int]], buckets: int) -> list[int]:
    """The at most ``buckets`` lengths to pad to that need the least padding in total.

    ``histogram`` has (length, texts) by rising length; the largest length is always a boundary.
    best[j] is the least cost of padding the first j lengths; padding lengths i to j to the
    longest costs length_j * (texts up to j - texts up to i), a line in the texts up to i, so
    the best i is found on the lower hull of lines, in linear time per bucket.
    """
    lengths, texts = [0], [0]
    for length, n in histogram:
        lengths.append(length)
        texts.append(texts[-1] + n)
    size = len(lengths)
    best = [0] + [lengths[j] * texts[j] for j in range(1, size)]
    came_from = [[0] * size]
    for _ in range(min(buckets, size - 1) - 1):
        new, origin = [0] * size, [0] * size
        hull: list[int] = []  # candidates i; their lines best[i] - x * texts[i] fall ever steeper
        at = 0
        for j in range(1, size):
            i = j - 1
            while len(hull) >= 2:
                a, b = hull[-2], hull[-1]
                if (best[i] - best[b]) * (texts[b] - texts[a]) > (best[b] - best[a]) * (texts[i] - texts[b]):
                    break
                hull.pop()
            hull.append(i)
            at = min(at, len(hull) - 1)
            x = lengths[j]
            while at + 1 < len(hull) and best[hull[at + 1]] - x * texts[hull[at + 1]] <= best[hull[at]] - x * texts[hull[at]]:
                at += 1
            origin[j] = hull[at]
            new[j] = best[hull[at]] + x * (texts[j] - texts[hull[at]])
        best = new
        came_from.append(origin)
    found, j = [], size - 1
    for origin in reversed(came_from):
        if j:
            found.append(lengths[j])
            j = origin[j]
    return found[::-1]


def pack_documents(documents: DataFrame, length: Column | None = None, *, draw: str | None = None, draws: int = 1,
                   buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Give every document a length bucket, a batch and a row in the batch.

    ``length`` is the number of tokens of a row's text, its words unless stated.  Returns
    doc_id, length, padded_length (the bucket's), bucket, batch (gapless from 0 in its
    bucket) and batch_row.  A batch has at most batch_tokens // padded_length rows, and all of a
    bucket are nearly equally full; a text longer than the budget is a batch of its own and is
    not cut.

    Where documents are repeated on purpose, name in ``draw`` a column that numbers the rows
    uniquely, which is returned as well, and in ``draws`` how often one occurs at most.  A
    bucket's documents are dealt to its batches in turn, at least ``draws`` of them, so rows
    with the same doc_id never share a batch.  A NULL or empty text has length 0 and takes one token's
    room.  Repeated rows each get a place.  An empty table gives no rows.
    """
    ids = ["doc_id", *([draw] if draw else [])]
    rows = kept(documents.select(*ids, (word_count("text") if length is None else length).cast("long").alias("length")))
    counts = rows.groupBy(F.greatest("length", F.lit(1)).alias("length")).count()
    histogram = sorted((r["length"], r["count"]) for r in counts.toLocalIterator())
    ends = length_buckets(histogram, buckets) or [1]
    texts = [0] * len(ends)
    for size, count in histogram:
        texts[bisect_left(ends, size)] += count
    batches = [max(draws, -(-n // max(1, batch_tokens // end))) for n, end in zip(texts, ends, strict=True)]
    edges, of_bucket = (F.array(*(F.lit(value).cast("long") for value in values)) for values in (ends, batches))
    bucketed = rows.withColumn("bucket", F.size(F.filter(edges, lambda end: end < F.col("length"))))
    return (
        running_totals(bucketed, ["bucket"], "doc_id", F.lit(1), "place", tuple(ids[1:]))
        .withColumns({"padded_length": edges[F.col("bucket")], "batches": of_bucket[F.col("bucket")]})
        .select(*ids, "length", "padded_length", "bucket", (F.col("place") % F.col("batches")).alias("batch"),
                F.floor(F.col("place") / F.col("batches")).alias("batch_row"))
    )
