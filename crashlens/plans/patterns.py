"""Circumstances that often occur together in a unit."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.operators import latest_rows
from crashlens.schema import NOT_AVAILABLE, UNIT_KEY

LEAST_PERCENT = 1  # of all units, for a set to count as frequent
UNKNOWN = "UNKNOWN"


def _label(kind: str, column: str) -> Column:
    """``kind=VALUE``; NULL where the value says nothing."""
    return F.when(~F.col(column).isin(NOT_AVAILABLE, UNKNOWN), F.concat(F.lit(f"{kind}="), column))


def unit_labels(units: DataFrame, primary_person: DataFrame) -> DataFrame:
    """The distinct factors, damage level (by the unit's latest report) and restraints (of all
    its people) of every unit, as an array that may be empty."""
    latest = latest_rows(units.select(*UNIT_KEY, "RPT_TS", "CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID", "VEH_DMAG_SCL_1_ID"), UNIT_KEY, "RPT_TS")
    found = F.array(_label("factor", "CONTRIB_FACTR_1_ID"), _label("factor", "CONTRIB_FACTR_2_ID"), _label("damage", "VEH_DMAG_SCL_1_ID"))
    reported = latest.select(*UNIT_KEY, F.lit(True).alias("reported"), F.explode(found).alias("label"))
    worn = primary_person.select(*UNIT_KEY, F.lit(None).cast("boolean").alias("reported"), _label("restraint", "PRSN_REST_ID").alias("label"))
    both = reduce(DataFrame.unionByName, [reported, worn])
    return both.groupBy(*UNIT_KEY).agg(F.max("reported").alias("reported"), F.collect_set("label").alias("labels")).where(
        "reported").select(*UNIT_KEY, "labels")


def frequent_factor_sets(units: DataFrame, primary_person: DataFrame) -> DataFrame:
    """Sets of two or more labels that at least one percent of all units have together.

    Frequent sets are mined by parallel FP-growth: every label's units are searched in a part
    of their own, so no task sees all units.  The threshold is compared in whole numbers.
    """
    baskets = unit_labels(units, primary_person)
    total = baskets.count()
    if not total:
        return units.sparkSession.createDataFrame([], "labels array<string>, unit_count bigint")
    least = -(-total * LEAST_PERCENT // 100)
    mined = FPGrowth(itemsCol="labels", minSupport=(least - 0.5) / total).fit(baskets).freqItemsets
    return mined.where(F.size("items") >= 2).select(F.array_sort("items").alias("labels"), F.col("freq").alias("unit_count"))


FREQUENT_FACTOR_SETS_SQL = """
WITH RECURSIVE latest AS (
  SELECT * FROM units u WHERE RPT_TS = (SELECT max(RPT_TS) FROM units l WHERE l.CRASH_ID = u.CRASH_ID AND l.UNIT_NBR = u.UNIT_NBR)),
every_unit AS (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM units),
labels AS (
  SELECT CRASH_ID, UNIT_NBR, 'factor=' || CONTRIB_FACTR_1_ID AS label FROM latest WHERE CONTRIB_FACTR_1_ID NOT IN ('NA', 'UNKNOWN')
  UNION SELECT CRASH_ID, UNIT_NBR, 'factor=' || CONTRIB_FACTR_2_ID FROM latest WHERE CONTRIB_FACTR_2_ID NOT IN ('NA', 'UNKNOWN')
  UNION SELECT CRASH_ID, UNIT_NBR, 'damage=' || VEH_DMAG_SCL_1_ID FROM latest WHERE VEH_DMAG_SCL_1_ID NOT IN ('NA', 'UNKNOWN')
  UNION SELECT CRASH_ID, UNIT_NBR, 'restraint=' || PRSN_REST_ID FROM primary_person JOIN every_unit USING (CRASH_ID, UNIT_NBR)
  WHERE PRSN_REST_ID NOT IN ('NA', 'UNKNOWN')),
baskets AS (SELECT list(label ORDER BY label) AS labels FROM labels GROUP BY CRASH_ID, UNIT_NBR),
subsets AS (
  SELECT labels, []::VARCHAR[] AS chosen, 0 AS seen FROM baskets
  UNION ALL
  SELECT labels, CASE WHEN take THEN list_append(chosen, labels[seen + 1]) ELSE chosen END, seen + 1
  FROM subsets, (VALUES (true), (false)) t(take) WHERE seen < len(labels))
SELECT chosen AS labels, count(*) AS unit_count FROM subsets
WHERE seen = len(labels) AND len(chosen) >= 2
GROUP BY chosen HAVING count(*) * 100 >= (SELECT count(*) FROM every_unit)
"""
