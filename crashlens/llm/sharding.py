"""Sharding by best-fit-decreasing bin packing.

Documents with equal texts form a group that stays in one shard.  Groups enter by falling
size, each into the shard with the least room that still holds it.  Groups of equal size
are interchangeable, so the packing runs over the histogram of sizes, not over groups: the
driver holds one number per distinct size (fewer than the square root of twice the bytes),
and executors number the groups of each size to find their shard.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.numbering import kept, running_totals

GROUP = ["_hash", "_crc", "_bytes"]


@dataclass
class _Node:
    key: tuple[int, int]
    priority: float
    left: _Node | None = None
    right: _Node | None = None


@dataclass
class RoomTree:
    """Shards ordered by the room they have left, in a balanced search tree (a treap)."""

    root: _Node | None = None
    _random: Random = field(default_factory=lambda: Random(7))

    def add(self, room: int, shard: int) -> None:
        node = _Node((room, shard), self._random.random())
        low, high = self._split(self.root, node.key)
        self.root = self._merge(self._merge(low, node), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the (room, shard) with the least room of at least ``size``."""
        low, high = self._split(self.root, (size, -1))
        if high is None:
            self.root = low
            return None
        node = high
        while node.left:
            node = node.left
        _, rest = self._split(high, (node.key[0], node.key[1] + 1))
        self.root = self._merge(low, rest)
        return node.key

    def _split(self, node: _Node | None, key: tuple[int, int]) -> tuple[_Node | None, _Node | None]:
        if node is None:
            return None, None
        if node.key < key:
            node.right, high = self._split(node.right, key)
            return node, high
        low, node.left = self._split(node.left, key)
        return low, node

    def _merge(self, low: _Node | None, high: _Node | None) -> _Node | None:
        if low is None or high is None:
            return low or high
        if low.priority > high.priority:
            low.right = self._merge(low.right, high)
            return low
        high.left = self._merge(low, high.left)
        return high


def best_fit_decreasing(histogram: list[tuple[int, int]], capacity: int) -> tuple[list[list[tuple[int, int]]], int]:
    """Pack ``count`` groups of each ``size``; returns what each entry places and how many shards it took.

    ``histogram`` has (size, count) by falling size, no size above ``capacity``.  The result
    has a list of (shard, groups) for each entry, in order.
    """
    tree, shards, placed = RoomTree(), 0, []
    for size, count in histogram:
        own: list[tuple[int, int]] = []
        while count:
            room, shard = tree.take_tightest(size) or (capacity, shards)
            shards = max(shards, shard + 1)
            n = min(count, room // size)
            own.append((shard, n))
            tree.add(room - n * size, shard)
            count -= n
        placed.append(own)
    return placed, shards


def smallest_capacity(histogram: list[tuple[int, int]], shards: int) -> list[list[tuple[int, int]]]:
    """The packing into at most ``shards`` shards of the least capacity for which one is found."""
    total = sum(size * count for size, count in histogram)
    low = max(-(-total // shards), histogram[0][0]) if histogram else 1
    step, (placed, used) = max(1, low // 1000), best_fit_decreasing(histogram, low)
    high = low
    while used > shards:  # the first capacity that is enough, then halve the range below it
        low, high, step = high + 1, high + step, step * 4
        placed, used = best_fit_decreasing(histogram, high)
    while low < high and high - low > low // 100_000:
        middle = (low + high) // 2
        tried, used = best_fit_decreasing(histogram, middle)
        if used <= shards:
            placed, high = tried, middle
        else:
            low = middle + 1
    return placed


def evened_out(histogram: list[tuple[int, int]], placed: list[list[tuple[int, int]]], shards: int) -> list[list[tuple[int, int]]]:
    """Move whole groups from the fullest shard to the emptiest for as long as that brings them closer."""
    held: list[dict[int, int]] = [{} for _ in range(shards)]  # groups of each histogram entry
    loads = [0] * shards
    for entry, ((size, _), own) in enumerate(zip(histogram, placed, strict=True)):
        for shard, n in own:
            held[shard][entry] = held[shard].get(entry, 0) + n
            loads[shard] += size * n
    while True:
        full, free = loads.index(max(loads)), loads.index(min(loads))
        gap = loads[full] - loads[free]
        movable = [entry for entry in held[full] if histogram[entry][0] < gap]
        if not movable:
            break
        entry = min(movable, key=lambda e: abs(gap - 2 * histogram[e][0]))
        size = histogram[entry][0]
        n = min(held[full][entry], max(1, gap // (2 * size)))
        held[full][entry] -= n
        if not held[full][entry]:
            del held[full][entry]
        held[free][entry] = held[free].get(entry, 0) + n
        loads[full], loads[free] = loads[full] - n * size, loads[free] + n * size
    return [[(shard, own[entry]) for shard, own in enumerate(held) if entry in own] for entry in range(len(histogram))]


def shard_documents(documents: DataFrame, shards: int = 16) -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal bytes.

    Returns doc_id, size (UTF-8 bytes of the text plus one), text_crc32, shard and slot, the
    document's place in its shard, gapless from 0.  Documents with equal texts share a
    shard, unless they are more than a shard's fair share together: no shard could hold
    such a group beside equal ones, so its copies are packed one by one.  A NULL text counts
    as an empty one.  Repeated rows each get a slot; doc_id should be unique for reruns to agree.
    """
    text = F.coalesce("text", F.lit(""))
    rows = kept(documents.select(
        "doc_id", F.xxhash64(text).alias("_hash"), F.crc32(text.cast("binary")).alias("_crc"),
        (F.octet_length(text) + 1).cast("long").alias("_bytes")))
    groups = rows.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("_n"), F.min("doc_id").alias("_first"))
    groups = kept(groups.withColumn("_size", F.col("_bytes") * F.col("_n")))
    share = (groups.agg(F.sum("_size")).first()[0] or 0) / shards

    # fewer than ``shards`` groups can be larger than the fair share
    large = groups.where(F.col("_size") > share).select(*GROUP)
    whole = groups.where(F.col("_size") <= share).select(*GROUP, "_first", F.col("_size").alias("_item"))
    copies = rows.join(F.broadcast(large), GROUP).select("doc_id", *GROUP, F.col("_bytes").alias("_item"))
    counts = whole.groupBy("_item").count().withColumn("_single", F.lit(False)).unionByName(
        copies.groupBy("_item").count().withColumn("_single", F.lit(True)))
    histogram = sorted(((r["_item"], r["_single"], r["count"]) for r in counts.toLocalIterator()), reverse=True)
    sizes = [(size, n) for size, _, n in histogram]
    placed = evened_out(sizes, smallest_capacity(sizes, shards), shards)

    plan = []
    for (size, single, _), own in zip(histogram, placed, strict=True):
        edges, last = [], 0
        for _, n in own:
            last += n
            edges.append(last)
        plan.append((size, single, edges, [shard for shard, _ in own]))
    plan = documents.sparkSession.createDataFrame(
        plan, "_item long, _single boolean, _edges array<long>, _shards array<int>")

    def assigned(items: DataFrame, order: str, single: bool) -> DataFrame:
        at = F.size(F.filter("_edges", lambda edge: edge <= F.col("_rank")))
        ranked = running_totals(items, ["_item"], order, F.lit(1), "_rank")
        return ranked.join(plan.where(F.col("_single") == single), "_item").withColumn("shard", F.col("_shards")[at])

    # written first, so that Spark can split a group that many rows join
    homes = kept(assigned(whole, "_first", False).select(*GROUP, "shard"))
    columns = ["doc_id", "_crc", "_bytes", "shard"]
    result = kept(rows.join(homes, GROUP).select(columns).unionByName(
        assigned(kept(copies), "doc_id", True).select(columns)))
    return running_totals(result, ["shard"], "doc_id", F.lit(1), "slot").select(
        "doc_id", F.col("_bytes").alias("size"), F.col("_crc").alias("text_crc32"), "shard", "slot")
