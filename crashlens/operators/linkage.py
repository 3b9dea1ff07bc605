"""Probabilistic record linkage: records of one person, found although values are mistyped or missing.

Two records are compared field by field: equal, close (one edit apart), different or missing.
How often fields agree by chance is counted from the records; how often they agree in records of
one person is learned from the comparisons themselves by expectation maximisation (Fellegi and
Sunter's model), so no labelled pairs are needed.  Together they give the chance that a pair
belongs to one person, and linked records are joined transitively.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.operators.graph import connected_components
from crashlens.session import checkpoint_root

MISSING, DIFFERENT, CLOSE, EQUAL = range(4)
LEAST_CHANCE = 0.9  # of a pair to belong to one person, for a link
CHANCE_PARTNERS = 10  # records are compared if they share fields that a record shares with so few by chance
LARGEST_BLOCK = 200  # in a larger one, records are compared with its first only


def compared(a: Column, b: Column) -> Column:
    """How well two values agree."""
    edits = F.levenshtein(a, b, 1)
    return F.when(a.isNull() | b.isNull(), MISSING).when(edits == 0, EQUAL).when(edits == 1, CLOSE).otherwise(DIFFERENT)


def match_chances(patterns: np.ndarray, pairs: np.ndarray, by_chance: np.ndarray, records: int, rounds: int = 200) -> np.ndarray:
    """The chance that a pair of each pattern belongs to one person.

    ``patterns`` has a level per field, ``pairs`` how many pairs show each, and ``by_chance``, per
    field, the share of random pairs at each level (MISSING is left out of account)."""
    fields = np.arange(patterns.shape[1])
    by_chance = np.maximum(by_chance, 1e-12)
    in_person = np.tile([1.0, 0.05, 0.1, 0.85], (len(fields), 1))
    by_chance[:, MISSING] = 1
    every_pair = max(records * (records - 1) / 2, 1)
    matches = min(records / 10 + 1, every_pair / 2)
    chance = np.zeros(len(patterns))
    for _ in range(rounds):
        odds = matches / (every_pair - matches) * (in_person[fields, patterns] / by_chance[fields, patterns]).prod(axis=1)
        before, chance = chance, odds / (1 + odds)
        if np.abs(chance - before).max(initial=0) < 1e-9:
            break
        weights = chance * pairs
        matches = np.clip(weights.sum(), 1e-6, every_pair / 2)
        for field in fields:
            seen = np.array([weights[patterns[:, field] == level].sum() for level in (DIFFERENT, CLOSE, EQUAL)]) + 1e-3
            in_person[field, 1:] = seen / seen.sum()
    return chance


def _chance_levels(nodes: DataFrame, fields: list[str], records: int) -> np.ndarray:
    """Share of random pairs at each level per field: equal ones from the values' frequencies,
    close ones from records that a hash throws together."""
    shares = np.zeros((len(fields), 4))
    for i, field in enumerate(fields):
        known = nodes.where(F.col(field).isNotNull()).groupBy(field).agg(F.sum("copies").cast("double").alias("n"))
        same, every = known.agg(F.sum(F.col("n") * F.col("n")), F.sum("n")).first()
        shares[i, EQUAL] = same / every**2 if every else 1
    record = F.struct("node", *fields)
    thrown = nodes.groupBy(F.pmod(F.xxhash64("node"), F.lit(max(records // 2, 1)))).agg(F.min(record).alias("a"), F.max(record).alias("b"))
    levels = [compared(F.col("a")[field], F.col("b")[field]) for field in fields]
    sums = thrown.where(F.col("a")["node"] != F.col("b")["node"]).agg(
        *(F.count_if(level == CLOSE) for level in levels), *(F.count_if(level != MISSING) for level in levels)).first()
    for i in range(len(fields)):
        shares[i, CLOSE] = (sums[i] + 0.5) / (sums[len(fields) + i] + 1)
        shares[i, DIFFERENT] = max(1 - shares[i, EQUAL] - shares[i, CLOSE], 1e-6)
    return shares


def _blocking_sets(fields: list[str], equal: np.ndarray, records: int) -> list[tuple[str, ...]]:
    """The smallest sets of fields that few records share by chance, and all larger ones up to
    one field short of all, which part blocks that are large nevertheless."""
    sets: list[tuple[str, ...]] = []
    for size in range(min(2, len(fields)), max(len(fields), 2)):
        for chosen in combinations(range(len(fields)), size):
            if records * equal[list(chosen)].prod() <= CHANCE_PARTNERS:
                sets.append(tuple(fields[i] for i in chosen))
    return sets or [tuple(fields)]


def _pattern(levels: list[Column]) -> Column:
    """The levels of all fields as one number, in base four."""
    return reduce(lambda code, level: code * 4 + level, levels, F.lit(0))


def _smallest(sets: list[tuple[str, ...]]) -> list[tuple[str, ...]]:
    """The sets that contain no other one."""
    return [chosen for chosen in sets if not any(set(other) < set(chosen) for other in sets)]


def _compared_pairs(nodes: DataFrame, fields: list[str], sets: list[tuple[str, ...]]) -> DataFrame:
    """Pairs of nodes ``a`` and ``b`` that share the fields of a set, each with its ``pattern`` of agreement.

    Records are first listed by the smallest sets only: a larger set finds no new pair unless the
    block of a smaller one was too large to compare all its records.  Only those are listed again."""
    first_sets = _smallest(sets)
    keys = F.filter(F.array(*(
        F.when(reduce(Column.__and__, [F.col(f).isNotNull() for f in chosen]), F.xxhash64(F.lit(i), *chosen)) for i, chosen in enumerate(first_sets)
    )), lambda key: key.isNotNull())
    listed = nodes.select(F.struct("node", *fields).alias("record"), F.explode(keys).alias("key"))
    blocks = listed.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1").checkpoint()
    pattern = _pattern([compared(F.col("a")[f], F.col("b")[f]) for f in fields]).alias("pattern")
    pair = [F.col("a")["node"].alias("a"), F.col("b")["node"].alias("b"), pattern]
    small = listed.join(blocks.where(F.col("size") <= LARGEST_BLOCK).select("key"), "key")
    pairs = small.withColumnRenamed("record", "a").join(small.withColumnRenamed("record", "b"), "key").where(
        F.col("a")["node"] < F.col("b")["node"]).select(*pair)
    large = blocks.where(F.col("size") > LARGEST_BLOCK).select("key")
    if large.isEmpty():
        return pairs.distinct()
    crowded = listed.join(large, "key").checkpoint()
    firsts = crowded.groupBy("key").agg(F.min("record").alias("a"))
    pairs = pairs.unionByName(crowded.withColumnRenamed("record", "b").join(firsts, "key").where(
        F.col("a")["node"] != F.col("b")["node"]).select(*pair))
    if larger := [chosen for chosen in sets if chosen not in first_sets]:
        pairs = pairs.unionByName(_compared_pairs(crowded.select("record.*").distinct(), fields, larger))
    return pairs.distinct()


def link_records(records: DataFrame, record_id: str, fields: list[str], *, least_chance: float = LEAST_CHANCE) -> DataFrame:
    """Add ``person_no``: equal for records that are linked, the smallest ``record_id`` among them.

    ``record_id`` is a unique number and ``fields`` are texts, at least two.  Records that agree
    in every field are compared once for all of them.  Only records that share some fields
    exactly are compared, and never all of a large block with each other.  A record with too few
    values to tell people apart stays alone.  An empty table gives no rows.

    The driver sees only how many pairs show each pattern of agreement, at most 4 ** fields.
    """
    checkpoint_root(records.sparkSession)
    nodes = records.groupBy(*fields).agg(F.min(record_id).alias("node"), F.count(F.lit(1)).alias("copies")).checkpoint()
    total = records.count()
    levels = _chance_levels(nodes, fields, total)
    pairs = _compared_pairs(nodes, fields, _blocking_sets(fields, levels[:, EQUAL], total)).checkpoint()
    alike = _pattern([F.when(F.col(f).isNull(), MISSING).otherwise(EQUAL) for f in fields]).alias("pattern")
    copies = nodes.groupBy(alike).agg(F.sum(F.col("copies") - 1).alias("count"))
    seen = pairs.groupBy("pattern").count().unionByName(copies).groupBy("pattern").agg(F.sum("count")).collect()
    codes = np.array([row[0] for row in seen], dtype=int)
    digits = codes[:, None] // 4 ** np.arange(len(fields))[::-1] % 4
    chances = match_chances(digits, np.array([row[1] for row in seen], dtype=float), levels, total)
    linked = [int(code) for code, chance in zip(codes, chances, strict=True) if chance >= least_chance]
    groups = connected_components(nodes, "node", pairs.where(F.col("pattern").isin(linked)), "a", "b").where("component != node")
    # A record without copies that is alone or the first of its person has its own number.
    shared = nodes.join(groups, "node", "left").where("copies > 1 OR component IS NOT NULL")
    numbers = shared.select(*(F.col(f).alias(f"_{f}") for f in fields), F.when(alike.isin(linked), F.coalesce("component", "node")).alias("_person"))
    same = reduce(Column.__and__, [F.col(f).eqNullSafe(F.col(f"_{f}")) for f in fields])
    return records.join(numbers, same, "left").select(*records.columns, F.coalesce("_person", F.col(record_id)).alias("person_no"))
