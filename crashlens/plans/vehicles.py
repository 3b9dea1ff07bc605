"""Vehicle-level analyses: repeat vehicles, crashes linked by shared vehicles, and
merging amended unit reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions import is_real_vin
from crashlens.operators import connected_components, latest_rows
from crashlens.schema import UNIT_KEY
from crashlens.session import checkpoint_root

SAME_EVENT_MICROS = 7 * 86_400_000_000  # first reports of one event lie at most this far apart


def real_vin_crashes(units: DataFrame) -> DataFrame:
    """Distinct (VIN, CRASH_ID) pairs for well-formed VINs (not the zero placeholder)."""
    return units.where(is_real_vin("VIN")).select("VIN", "CRASH_ID").distinct()


def repeat_crash_vins(units: DataFrame) -> DataFrame:
    """Real VINs seen in at least two distinct crashes, with their crash count.

    Deduplicating (VIN, CRASH_ID) first and counting per VIN second keeps both
    shuffles map-side combined, so a VIN on a large share of rows is no hot spot.
    """
    per_vin = real_vin_crashes(units).groupBy("VIN").agg(F.count(F.lit(1)).alias("crashes"))
    return per_vin.where(F.col("crashes") >= 2)


def vin_linked_crash_groups(units: DataFrame) -> DataFrame:
    """Crashes grouped by shared real VINs, transitively: each crash with a real VIN,
    its group's smallest CRASH_ID and the number of crashes in the group.

    Each VIN links its crashes to the VIN's smallest crash (a star, never all pairs);
    connected components of those links give the groups.  The (VIN, crash) pairs are
    checkpointed once, since both the links and the list of crashes are built from them.
    The grouped sides are checkpointed before their joins: adaptive execution splits a hot
    VIN or a giant group only where both sides of the join come straight from a shuffle.
    """
    checkpoint_root(units.sparkSession)
    pairs = real_vin_crashes(units).checkpoint()
    first = pairs.groupBy("VIN").agg(F.min("CRASH_ID").alias("first_crash")).checkpoint()
    links = pairs.join(first, "VIN").where(F.col("CRASH_ID") != F.col("first_crash"))
    labels = connected_components(pairs, "CRASH_ID", links, "CRASH_ID", "first_crash")
    labels = labels.checkpoint()
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size")).checkpoint()
    return labels.join(sizes, "component").select(
        F.col("node").alias("CRASH_ID"), F.col("component").alias("group_id"), "group_size"
    )


def double_reported_crashes(units: DataFrame) -> DataFrame:
    """Pairs of crashes that may be one event: they share a real VIN and their first reports
    lie at most seven days apart.  ``shared_vins`` is the number of VINs in both.

    Crashes of a VIN meet only within the same or a neighbouring week, so a VIN seen in very
    many crashes over the years doesn't pair all of them."""
    micros = F.unix_micros("RPT_TS")
    first = units.groupBy("CRASH_ID").agg(F.min(micros).alias("at"))
    seen = real_vin_crashes(units).join(first, "CRASH_ID")
    week = F.floor(F.col("at") / SAME_EVENT_MICROS)
    a = seen.select("VIN", F.col("CRASH_ID").alias("crash_a"), F.col("at").alias("at_a"), week.alias("week"))
    b = seen.select("VIN", F.col("CRASH_ID").alias("crash_b"), F.col("at").alias("at_b"),
                    F.explode(F.array(week - 1, week, week + 1)).alias("week"))
    near = F.abs(F.col("at_a") - F.col("at_b")) <= SAME_EVENT_MICROS
    pairs = a.join(b, ["VIN", "week"]).where((F.col("crash_a") < F.col("crash_b")) & near)
    return pairs.groupBy("crash_a", "crash_b").agg(F.count(F.lit(1)).alias("shared_vins"))


def unit_report_history(units: DataFrame) -> DataFrame:
    """Every distinct units row with the time it was superseded: ``valid_to`` is the unit's
    next later report time, NULL for its latest rows, which ``is_latest`` marks.

    Only the distinct report times of a unit are sorted, not its rows."""
    by_time = Window.partitionBy(*UNIT_KEY).orderBy("RPT_TS")
    times = units.select(*UNIT_KEY, "RPT_TS").distinct().withColumn("valid_to", F.lead("RPT_TS").over(by_time))
    return units.distinct().join(times, [*UNIT_KEY, "RPT_TS"]).select(
        *units.columns, "valid_to", F.col("valid_to").isNull().alias("is_latest"))


def write_unit_report_history(units: DataFrame, target: str) -> DataFrame:
    """Write the history of unit reports as Parquet to ``target`` (replacing it) and return
    the table read back from there."""
    unit_report_history(units).write.mode("overwrite").parquet(target)
    return units.sparkSession.read.parquet(target)


def merge_latest_unit_reports(units: DataFrame) -> DataFrame:
    """For each unit (CRASH_ID, UNIT_NBR), its rows received last (latest RPT_TS);
    exact copies collapse, distinct rows sharing the latest time all stay."""
    return latest_rows(units, UNIT_KEY, "RPT_TS").select(*units.columns)


def write_latest_unit_reports(units: DataFrame, target: str) -> DataFrame:
    """Merge amended unit reports, write the merged table as Parquet to ``target``
    (replacing it) and return the table read back from there."""
    merge_latest_unit_reports(units).write.mode("overwrite").parquet(target)
    return units.sparkSession.read.parquet(target)


REPEAT_CRASH_VINS_SQL = """
SELECT VIN, count(DISTINCT CRASH_ID) AS crashes FROM units
WHERE regexp_full_match(VIN, '[0-9A-HJ-NPR-Z]{17}') AND VIN <> '00000000000000000'
GROUP BY VIN HAVING count(DISTINCT CRASH_ID) >= 2
"""

LATEST_UNIT_REPORTS_SQL = """
SELECT DISTINCT u.* FROM units u
WHERE u.RPT_TS = (SELECT max(RPT_TS) FROM units l WHERE l.CRASH_ID = u.CRASH_ID AND l.UNIT_NBR = u.UNIT_NBR)
"""

UNIT_REPORT_HISTORY_SQL = """
SELECT u.*, valid_to, valid_to IS NULL AS is_latest
FROM (SELECT DISTINCT * FROM units) u
JOIN (SELECT CRASH_ID, UNIT_NBR, RPT_TS, lead(RPT_TS) OVER (PARTITION BY CRASH_ID, UNIT_NBR ORDER BY RPT_TS) AS valid_to
      FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR, RPT_TS FROM units) d) t
  ON u.CRASH_ID = t.CRASH_ID AND u.UNIT_NBR = t.UNIT_NBR AND u.RPT_TS = t.RPT_TS
"""

DOUBLE_REPORTED_CRASHES_SQL = """
WITH seen AS (
  SELECT DISTINCT VIN, CRASH_ID, first_report
  FROM units JOIN (SELECT CRASH_ID, min(RPT_TS) AS first_report FROM units GROUP BY CRASH_ID) f USING (CRASH_ID)
  WHERE regexp_full_match(VIN, '[0-9A-HJ-NPR-Z]{17}') AND VIN <> '00000000000000000')
SELECT a.CRASH_ID AS crash_a, b.CRASH_ID AS crash_b, count(*) AS shared_vins
FROM seen a JOIN seen b ON a.VIN = b.VIN AND a.CRASH_ID < b.CRASH_ID
WHERE abs(epoch_us(a.first_report) - epoch_us(b.first_report)) <= 604800000000
GROUP BY a.CRASH_ID, b.CRASH_ID
"""

VIN_LINKED_CRASH_GROUPS_SQL = """
WITH RECURSIVE pairs AS (
  SELECT DISTINCT VIN, CRASH_ID FROM units
  WHERE regexp_full_match(VIN, '[0-9A-HJ-NPR-Z]{17}') AND VIN <> '00000000000000000'),
links AS (
  SELECT a.CRASH_ID AS src, b.CRASH_ID AS dst FROM pairs a JOIN pairs b ON a.VIN = b.VIN),
reach(src, dst) USING KEY (src, dst) AS (
  SELECT src, dst FROM links
  UNION
  SELECT r.src, l.dst FROM reach r JOIN links l ON r.dst = l.src),
groups AS (SELECT src AS CRASH_ID, min(dst) AS group_id FROM reach GROUP BY src)
SELECT CRASH_ID, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups
"""
