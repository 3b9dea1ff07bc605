"""Exposing crash tables to SQL under their names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Pairs per make, written as SQL over the registered views: every combination of a
# units row and a primary_person row on (CRASH_ID, UNIT_NBR) counts, without being built.
PERSONS_PER_MAKE_SQL = """
SELECT u.VEH_MAKE_ID, CAST(sum(p.persons) AS BIGINT) AS persons
FROM units u
JOIN (SELECT CRASH_ID, UNIT_NBR, count(*) AS persons FROM primary_person GROUP BY CRASH_ID, UNIT_NBR) p
  ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
GROUP BY u.VEH_MAKE_ID
"""


def register_views(tables: dict[str, DataFrame]) -> None:
    """Register each DataFrame as a session temporary view under its table name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def persons_per_make_sql(spark: SparkSession, units: DataFrame, primary_person: DataFrame) -> DataFrame:
    """Register the two tables and answer the persons-per-make question in SQL."""
    register_views({"units": units, "primary_person": primary_person})
    return spark.sql(PERSONS_PER_MAKE_SQL)
