"""Rows with the unit report that was valid when they were received."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.schema import UNIT_KEY

PERIOD_MICROS = 3_600_000_000  # an hour; a unit's rows are searched one period at a time


def rows_with_report_as_of(units: DataFrame, primary_person: DataFrame, charges: DataFrame) -> DataFrame:
    """Every charge and person row with its unit's latest report not received after it: the
    report's time and the largest death and injury counts among its rows, NULL if there is none.

    Reports and rows are put in one order of time, and each row takes the last report before
    it, so no pair of rows and versions is built.  A unit is cut into periods: each begins with
    the last report of those before it, so a unit with a large share of all rows is spread over
    many tasks.
    """
    reports = units.groupBy(*UNIT_KEY, "RPT_TS").agg(F.max("DEATH_CNT").alias("unit_deaths"), F.max("TOT_INJRY_CNT").alias("unit_injuries"))
    report = F.struct(F.col("RPT_TS").alias("report_ts"), "unit_deaths", "unit_injuries")
    nothing = F.lit(None).cast("struct<report_ts: timestamp, unit_deaths: int, unit_injuries: int>")
    columns = [*UNIT_KEY, "PRSN_NBR", "RPT_TS"]
    events = reduce(DataFrame.unionByName, [
        reports.select(F.lit(None).cast("string").alias("source_table"), *UNIT_KEY, F.lit(None).cast("int").alias("PRSN_NBR"),
                       "RPT_TS", report.alias("report")),
        charges.select(F.lit("charges").alias("source_table"), *columns, nothing.alias("report")),
        primary_person.select(F.lit("primary_person").alias("source_table"), *columns, nothing.alias("report")),
    ]).withColumn("period", F.floor(F.unix_micros("RPT_TS") / PERIOD_MICROS))
    before = Window.partitionBy(*UNIT_KEY).orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy(*UNIT_KEY, "period").agg(F.max("report").alias("report")).withColumn("report", F.max("report").over(before))
    starts = carried.where(F.col("report").isNotNull()).select(
        F.lit(None).cast("string").alias("source_table"), *UNIT_KEY, F.lit(None).cast("int").alias("PRSN_NBR"),
        F.col("report")["report_ts"].alias("RPT_TS"), "report", "period")
    until_now = Window.partitionBy(*UNIT_KEY, "period").orderBy("RPT_TS").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    valid = events.unionByName(starts).withColumn("report", F.max("report").over(until_now))
    return valid.where(F.col("source_table").isNotNull()).select("source_table", *columns, "report.*")


ROWS_WITH_REPORT_AS_OF_SQL = """
WITH reports AS (
  SELECT CRASH_ID, UNIT_NBR, RPT_TS AS report_ts, max(DEATH_CNT) AS unit_deaths, max(TOT_INJRY_CNT) AS unit_injuries
  FROM units GROUP BY CRASH_ID, UNIT_NBR, RPT_TS),
received AS (
  SELECT 'charges' AS source_table, CRASH_ID, UNIT_NBR, PRSN_NBR, RPT_TS FROM charges
  UNION ALL SELECT 'primary_person', CRASH_ID, UNIT_NBR, PRSN_NBR, RPT_TS FROM primary_person)
SELECT r.*, report_ts, unit_deaths, unit_injuries
FROM received r ASOF LEFT JOIN reports u ON r.CRASH_ID = u.CRASH_ID AND r.UNIT_NBR = u.UNIT_NBR AND r.RPT_TS >= u.report_ts
"""
