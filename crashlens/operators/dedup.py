"""Merging repeated and amended rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _key_match(left: DataFrame, right: DataFrame, keys: list[str]):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def latest_rows(df: DataFrame, keys: list[str], ts: str) -> DataFrame:
    """Keep, for each key, the distinct rows whose ``ts`` equals the key's latest ``ts``.

    Exact copies collapse into one row; distinct rows sharing the latest time all stay.
    Keys and times compare NULL-safely, so no key is lost.  The latest time per key comes
    from the key and time columns alone, and a semi-join drops older rows before whole rows
    are compared, so a key with very many rows is neither gathered into one task nor sorted.
    Key and time are joined as one struct, whose NULL fields are equal; rows dealt out by it
    are compared where they are, so whole rows are shuffled once.
    """
    latest = df.groupBy(*keys).agg(F.max(ts).alias("_latest")).select(F.struct(*keys, F.col("_latest").alias(ts)).alias("_last_report"))
    rows = df.withColumn("_report", F.struct(*keys, ts))
    return rows.join(latest, F.col("_report") == F.col("_last_report"), "left_semi").distinct().drop("_report")


def fold_latest_rows(merged: DataFrame, arriving: DataFrame, keys: list[str], ts: str) -> DataFrame:
    """Fold newly arrived rows into a table already merged by :func:`latest_rows`.

    Only keys that occur in ``arriving`` are merged again (their merged rows plus the
    new ones); every other merged row passes through untouched, so a delivery costs
    work in proportion to the keys it touches plus one anti-join over the merged table
    (shuffle-free when the table is bucketed on the keys).  The result equals merging
    everything from scratch.
    """
    touched = arriving.select(*keys).distinct()
    untouched = merged.join(touched, _key_match(merged, touched, keys), "left_anti")
    again = merged.join(touched, _key_match(merged, touched, keys), "left_semi").unionByName(arriving)
    return untouched.unionByName(latest_rows(again, keys, ts).select(*merged.columns))
