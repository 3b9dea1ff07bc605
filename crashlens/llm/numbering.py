"""Counts of words, and running totals inside groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.session import checkpoint_root, scratch_path

WORD = r"[^\x20\x09-\x0D]+"
# Parts that every group is cut into, so that no task holds a group: a group of a billion
# rows has about a million rows in each.
PARTS = 1024


def word_count(text: str) -> Column:
    """Runs of characters other than ASCII white space; a NULL text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def kept(df: DataFrame) -> DataFrame:
    """The rows, written once to the shared checkpoint folder, where a lost executor takes none."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, label: str) -> DataFrame:
    """The rows, written once as Parquet to the shared scratch folder and read from there.

    Unlike a checkpoint, this computes every row once, and later reads take only the columns
    they need."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_totals(df: DataFrame, group: list[str], order: str, amount: Column, total: str, ties: tuple[str, ...] = ()) -> DataFrame:
    """Add column ``total``: the sum of ``amount`` over the rows before this one in its group.

    Rows stand in a pseudo-random order that depends only on ``order`` (an id, which ``ties``
    make unique); rows with one id stand side by side.  Each
    group is dealt into PARTS by the id's hash; a part's start is the sum of the parts before
    it, so only sums of parts, never the rows of a group, meet in one task.  NULL is a group
    like any other.  ``df`` is read twice: pass a written table.
    """
    rows = df.withColumns({"_part": F.pmod(F.xxhash64(order), F.lit(PARTS)).cast("int"), "_amount": amount.cast("long")})
    keys = [F.col(c) for c in group]
    parts = rows.groupBy(*group, "_part").agg(F.sum("_amount").alias("_sum"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        *(F.col(c).alias(f"_g{i}") for i, c in enumerate(group)), F.col("_part").alias("_p"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    same = F.col("_part") == F.col("_p")
    for i, c in enumerate(group):
        same &= F.col(c).eqNullSafe(F.col(f"_g{i}"))
    before = Window.partitionBy(*keys, "_part").orderBy(F.xxhash64(order, F.lit(1)), order, *ties).rowsBetween(
        Window.unboundedPreceding, -1)
    inside = rows.withColumn("_before", F.coalesce(F.sum("_amount").over(before), F.lit(0)))
    return inside.join(starts, same).select(*df.columns, (F.col("_start") + F.col("_before")).alias(total))
