"""A Merkle tree over a dataset, with a proof for every row.

Anyone who holds the root digest can check a single row with the few digests of its proof,
without the rest of the dataset.  Rows are the leaves.  In each group (such as a language) they
stand in a fixed order, and every eight consecutive nodes become one, until one is left; the
groups' roots are joined in the same way.

The tree is built by grouping.  A row's rank in its group, written in base eight, names its
place on every level, so dropping the last digit groups the children of a node.  Children are
nested in their parent's struct, up to blocks of a fixed number of leaves, so that each
row of the nested table stays small.  All groupings of a block share one shuffle, and unfolding
a block gives the proofs inside it without a join.  The roots of blocks are leaves of the tree
above them and get their proofs in the same way.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.numbering import written

FANOUT = 8
BLOCK_LEVELS = 4  # a nested block has up to 8**4 leaves
_STEPS = "array<struct<left: string, right: string>>"


def digest(text: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of a text's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value's length in bytes, a colon and the value, ``-`` for NULL."""
    texts = [value.cast("string") for value in values]
    return digest(F.concat(*(
        F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts)))


def refolded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and the digests beside its path lead to."""
    return F.aggregate(steps, leaf, lambda node, step: digest(F.concat(step["left"], node, step["right"])))


def siblings_digest(steps: Column) -> Column:
    """Digest of all digests in a proof, from the leaf's level up, each level left to right."""
    return digest(F.array_join(F.transform(steps, lambda step: F.concat(step["left"], step["right"])), ""))


def _ranked(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add ``rank``, from 0 in each group, and ``n``, the group's size.

    Rows are dealt by range and numbered where they lie, so a group of any size is ranked
    by all tasks; only the number of rows per range and group is summed up.
    """
    placed = written(nodes.repartitionByRange("group", *order).sortWithinPartitions("group", *order).withColumn(
        "at", F.monotonically_increasing_id()), "ranked-leaves")
    part = F.shiftright("at", 33)
    by_group = Window.partitionBy("group_")
    ranges = placed.groupBy(F.col("group").alias("group_"), part.alias("part")).agg(
        F.min("at").alias("first"), F.count(F.lit(1)).alias("rows"))
    starts = ranges.select(
        "group_", "part", F.sum("rows").over(by_group).alias("n"),
        (F.sum("rows").over(by_group.orderBy("part")) - F.col("rows") - F.col("first")).alias("shift"))
    same = F.col("group").eqNullSafe(F.col("group_")) & (part == F.col("part"))
    return placed.join(starts, same).select(*nodes.columns, (F.col("at") + F.col("shift")).alias("rank"), "n")


def _rolled_up(nodes: DataFrame, levels: int) -> DataFrame:
    """Nest the ranked nodes of a group in blocks of FANOUT ** levels."""
    digits = [f"digit_{level}" for level in range(1, levels + 1)]
    payload = [c for c in nodes.columns if c not in ("group", "rank", "n", "hash")]
    nested = nodes.select(
        "group", "n", F.floor(F.col("rank") / FANOUT**levels).alias("block"),
        *(F.floor(F.col("rank") / FANOUT**level % FANOUT).cast("int").alias(name) for level, name in enumerate(digits)),
        F.struct("hash", *payload).alias("node"),
    ).repartition("group", "block")
    for level, name in enumerate(digits):
        children = F.transform(F.array_sort(F.collect_list(F.struct(name, "node"))), lambda child: child["node"])
        nested = nested.groupBy("group", "n", "block", *digits[level + 1:]).agg(children.alias("children"))
        hashes = F.transform("children", lambda child: child["hash"])
        merged = F.when(F.col("n") > FANOUT**level, digest(F.array_join(hashes, ""))).otherwise(F.get(hashes, F.lit(0)))
        nested = nested.withColumn("node", F.struct(merged.alias("hash"), "children")).drop("children")
    return nested


def _nested_blocks(nodes: DataFrame, order: list[str], levels: int) -> DataFrame:
    """The blocks of all groups, with their group's ``root`` and the ``steps`` from the block to it."""
    blocks = written(_rolled_up(_ranked(nodes, order), levels), "tree-blocks")
    tops = blocks.select("group", F.col("block").alias("place"), F.col("node")["hash"].alias("hash"))
    if tops.where(F.col("place") > 0).isEmpty():
        return blocks.select("*", F.col("node")["hash"].alias("root"), F.array().cast(_STEPS).alias("steps"))
    return _joined_to(blocks, _unfolded(_nested_blocks(tops, ["place"], levels), levels), F.col("block"))


def _joined_to(blocks: DataFrame, above: DataFrame, place: Column) -> DataFrame:
    """Give blocks the root and steps of the node that stands for them in the tree above."""
    above = above.select(F.col("group").alias("group_"), F.col("node")["place"].alias("place"), "root", "steps")
    same = F.col("group").eqNullSafe(F.col("group_")) & place.eqNullSafe(F.col("place"))
    return blocks.join(above, same).select(*blocks.columns, "root", "steps")


def _with_steps(hashes: Column, merged: Column) -> Callable[[Column, Column], Column]:
    """Pair a child with its steps: the digests beside it, if its level is merged, then its parent's."""
    def paired(child: Column, place: Column) -> Column:
        step = F.struct(F.array_join(F.slice(hashes, F.lit(1), place), "").alias("left"),
                        F.array_join(F.slice(hashes, place + 2, F.lit(FANOUT)), "").alias("right"))
        steps = F.when(merged, F.concat(F.array(step), F.col("steps"))).otherwise(F.col("steps"))
        return F.struct(child.alias("node"), steps.alias("steps"))

    return paired


def _unfolded(blocks: DataFrame, levels: int) -> DataFrame:
    """The nodes nested in blocks, each with the steps from it to the root."""
    others = [c for c in blocks.columns if c not in ("node", "steps")]
    for level in reversed(range(levels)):
        children = F.col("node")["children"]
        hashes = F.transform(children, lambda child: child["hash"])
        pairs = F.transform(children, _with_steps(hashes, F.col("n") > FANOUT**level))
        blocks = blocks.select(*others, F.explode(pairs).alias("child")).select(*others, "child.*")
    return blocks


def merkle_proofs(rows: DataFrame, leaf: Column, group: str, order: str, *, keep: dict[str, Column] | None = None,
                  block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Build a Merkle tree over all rows and return a proof for each.

    Leaves are the digests ``leaf``.  Those of one ``group`` stand by rising ``order``, ties by
    digest; groups are ordered by value, NULL first in both.  Nodes are joined in runs of eight,
    of which a level's last may be shorter, until one is left.

    Returns ``order``, leaf, the columns of ``keep``, subroot (the group's root), root, and steps:
    from the leaf up, the joined digests left and right of the row's path on each level.
    ``refolded(leaf, steps)`` equals the root for an unchanged row.  Repeated rows are leaves of
    their own.  An empty table gives no rows.  Other columns are ignored.
    """
    keep = keep or {}
    leaves = written(rows.select(
        F.col(group).alias("group"), F.col(order).alias("place"), leaf.alias("hash"),
        *(column.alias(f"kept_{i}") for i, column in enumerate(keep.values()))), "leaves")
    blocks = _nested_blocks(leaves, ["place", "hash"], block_levels)
    groups = blocks.where(F.col("block") == 0).select(F.lit(0).alias("group"), F.col("group").alias("place"), F.col("root").alias("hash"))
    tops = _unfolded(_nested_blocks(groups, ["place"], block_levels), block_levels).select(
        F.col("node")["place"].alias("group_"), F.col("root").alias("whole_root"), F.col("steps").alias("last_steps"))
    joined = blocks.join(tops, F.col("group").eqNullSafe(F.col("group_"))).select(
        "n", "node", F.concat("steps", "last_steps").alias("steps"), F.col("root").alias("subroot"), F.col("whole_root").alias("root"))
    return _unfolded(joined, block_levels).select(
        F.col("node")["place"].alias(order), F.col("node")["hash"].alias("leaf"),
        *(F.col("node")[f"kept_{i}"].alias(name) for i, name in enumerate(keep)), "subroot", "root", "steps")
