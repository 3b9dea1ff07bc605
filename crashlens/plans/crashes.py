"""A crash-level table derived from the four crash tables.

The extract has no table of crashes: a crash is only a CRASH_ID shared by units,
people, charges and damages rows.  This plan derives one row per crash, so analysts
can count and filter crashes directly.  Each table is reduced to at most one row per
CRASH_ID first (map-side partial aggregation), and the four reduced tables are stacked
and grouped once more by CRASH_ID: no table's rows multiply, and unlike a chain of
outer joins, which re-shuffles its growing result before every join, the final grouping
sees only reduced rows (Spark keeps their shared CRASH_ID partitioning through the
union, so it usually needs no shuffle at all).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import any_contains
from crashlens.schema import ALCOHOL, HIT_AND_RUN, NO_PROPERTY, SPEED

KILLED = "KILLED"


def crash_summary(units: DataFrame, primary_person: DataFrame, charges: DataFrame, damages: DataFrame) -> DataFrame:
    """One row per CRASH_ID found in any of the four tables: ``units`` (distinct unit
    numbers), ``persons`` (distinct (unit, person) numbers), ``killed`` (distinct persons
    with injury severity exactly KILLED), ``hit_and_run`` (a units row flagged exactly
    Y), ``alcohol`` (a units row citing ALCOHOL), ``speeding_charges`` (charges rows
    mentioning SPEED) and ``property_damaged`` (a damages entry other than NULL and
    NONE).  Counts are 0 and flags false where a table has no row for the crash."""
    per_units = units.groupBy("CRASH_ID").agg(
        F.count_distinct("UNIT_NBR").alias("units"),
        F.bool_or(F.col("VEH_HNR_FL") == HIT_AND_RUN).alias("hit_and_run"),
        F.bool_or(any_contains(["CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID"], ALCOHOL)).alias("alcohol"),
    )
    persons = primary_person.groupBy("CRASH_ID", "UNIT_NBR", "PRSN_NBR").agg(
        F.bool_or(F.col("PRSN_INJRY_SEV_ID") == KILLED).alias("killed"))
    per_people = persons.groupBy("CRASH_ID").agg(
        F.count(F.lit(1)).alias("persons"), F.count_if("killed").alias("killed"))
    per_charges = charges.groupBy("CRASH_ID").agg(
        F.count_if(F.col("CHARGE").contains(SPEED)).alias("speeding_charges"),
    )
    per_damages = damages.groupBy("CRASH_ID").agg(
        F.bool_or(F.col("DAMAGED_PROPERTY") != NO_PROPERTY).alias("property_damaged"),
    )
    columns = ["units", "hit_and_run", "alcohol", "persons", "killed", "speeding_charges", "property_damaged"]
    flags = {"hit_and_run", "alcohol", "property_damaged"}

    def widened(df: DataFrame) -> DataFrame:
        return df.select("CRASH_ID", *[
            F.col(c) if c in df.columns else F.lit(None).cast("boolean" if c in flags else "bigint").alias(c)
            for c in columns
        ])

    stacked = reduce(lambda a, b: a.unionByName(b), [widened(t) for t in (per_units, per_people, per_charges, per_damages)])
    combined = stacked.groupBy("CRASH_ID").agg(
        *[F.bool_or(c).alias(c) if c in flags else F.max(c).alias(c) for c in columns]
    )
    return combined.select(
        "CRASH_ID",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("units", "persons", "killed")],
        *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("hit_and_run", "alcohol")],
        F.coalesce(F.col("speeding_charges"), F.lit(0)).cast("bigint").alias("speeding_charges"),
        F.coalesce(F.col("property_damaged"), F.lit(False)).alias("property_damaged"),
    )


CRASH_SUMMARY_SQL = """
WITH u AS (
  SELECT CRASH_ID, count(DISTINCT UNIT_NBR) AS units,
         coalesce(bool_or(VEH_HNR_FL = 'Y'), false) AS hit_and_run,
         coalesce(bool_or(contains(CONTRIB_FACTR_1_ID, 'ALCOHOL') OR contains(CONTRIB_FACTR_2_ID, 'ALCOHOL')), false)
           AS alcohol
  FROM units GROUP BY CRASH_ID),
p AS (
  SELECT CRASH_ID, count(*) AS persons, count(*) FILTER (WHERE killed) AS killed
  FROM (SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, bool_or(PRSN_INJRY_SEV_ID = 'KILLED') AS killed
        FROM primary_person GROUP BY CRASH_ID, UNIT_NBR, PRSN_NBR) d
  GROUP BY CRASH_ID),
c AS (SELECT CRASH_ID, count(*) FILTER (WHERE contains(CHARGE, 'SPEED')) AS speeding_charges
      FROM charges GROUP BY CRASH_ID),
d AS (SELECT CRASH_ID, coalesce(bool_or(DAMAGED_PROPERTY <> 'NONE'), false) AS property_damaged
      FROM damages GROUP BY CRASH_ID),
ids AS (SELECT CRASH_ID FROM u UNION SELECT CRASH_ID FROM p UNION SELECT CRASH_ID FROM c
        UNION SELECT CRASH_ID FROM d)
SELECT ids.CRASH_ID, CAST(coalesce(u.units, 0) AS BIGINT) AS units, CAST(coalesce(p.persons, 0) AS BIGINT) AS persons,
       CAST(coalesce(p.killed, 0) AS BIGINT) AS killed, coalesce(u.hit_and_run, false) AS hit_and_run,
       coalesce(u.alcohol, false) AS alcohol, CAST(coalesce(c.speeding_charges, 0) AS BIGINT) AS speeding_charges,
       coalesce(d.property_damaged, false) AS property_damaged
FROM ids LEFT JOIN u USING (CRASH_ID) LEFT JOIN p USING (CRASH_ID) LEFT JOIN c USING (CRASH_ID)
     LEFT JOIN d USING (CRASH_ID)
"""
