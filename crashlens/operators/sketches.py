"""Approximate aggregates with bounded error."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# DataSketches HLL with 2^14 buckets: relative standard error about 0.8%.
DEFAULT_LG_K = 14


def approx_distinct_with_null(df: DataFrame, col: str, alias: str, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """One row: an estimate of the distinct values of ``col``, NULL counted as one value.

    Each task builds a compact HyperLogLog sketch (Apache DataSketches, ``2**lg_k``
    buckets) and only the sketches cross the network to be merged, so no value list is
    shuffled.  Small cardinalities are counted exactly by the sketch.  NULL and empty
    text, which the sketch skips, add exactly one each when present.
    """
    return df.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).alias("_estimate"),
        F.max(F.col(col).isNull().cast("int")).alias("_has_null"),
        F.max((F.col(col).cast("string") == "").cast("int")).alias("_has_empty"),
    ).select(
        (F.coalesce(F.col("_estimate"), F.lit(0)) + F.coalesce(F.col("_has_null"), F.lit(0))
         + F.coalesce(F.col("_has_empty"), F.lit(0))).cast("bigint").alias(alias)
    )
