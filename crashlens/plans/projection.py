"""How each month's death count grows as late and amended reports come in, and where it will end.

New figures are always too low.  How much earlier months grew at the same age tells how much the
latest ones still will (the chain-ladder method of insurers).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions import utc_day
from crashlens.schema import UNIT_KEY


def monthly_death_changes(units: DataFrame) -> DataFrame:
    """By how much the deaths of each month's crashes changed in each month of reporting.

    A unit's deaths are the largest count among its rows of the latest report time, 0 if none is
    given; a crash belongs to the month (UTC) of its first report.  Units are reduced to one row per
    month of reporting before they are ordered, and so are crashes, so no group is longer than the
    months that the reports span."""
    latest = F.max(F.struct("RPT_TS", "DEATH_CNT"))["DEATH_CNT"]
    per_unit = units.groupBy(*UNIT_KEY, F.trunc(utc_day("RPT_TS"), "month").alias("reported")).agg(
        F.coalesce(latest, F.lit(0)).cast("bigint").alias("deaths"))
    before = F.lag("deaths", 1, 0).over(Window.partitionBy(*UNIT_KEY).orderBy("reported"))
    per_crash = per_unit.withColumn("change", F.col("deaths") - before).groupBy("CRASH_ID", "reported").agg(
        F.sum("change").alias("change"))
    crash_month = F.min("reported").over(Window.partitionBy("CRASH_ID"))
    return per_crash.withColumn("crash_month", crash_month).groupBy("crash_month", "reported").agg(
        F.sum("change").alias("change"))


def project_deaths(changes: DataFrame) -> DataFrame:
    """Deaths known at each age of a month, and the number expected in the end.

    ``changes`` has a row per month of crashes and month of reporting; everything here is as
    small as that table.  ``expected_deaths`` is the known number times the growth from each later
    age to the next, as seen over all months old enough."""
    def months(later, earlier):
        return F.months_between(later, earlier).cast("int")

    last = changes.agg(F.max("reported").alias("last"))
    spans = changes.groupBy("crash_month").agg(F.collect_list(F.struct("reported", "change")).alias("changes"))
    # the last month reaches every row through the one-row table, as a scalar subquery
    ages = spans.withColumn("age", months(last.scalar(), F.col("crash_month")))
    known_at = F.aggregate(
        F.filter("changes", lambda c: months(c["reported"], F.col("crash_month")) <= F.col("months_later")),
        F.lit(0).cast("bigint"), lambda total, c: total + c["change"])
    known = ages.withColumn("months_later", F.explode(F.sequence(F.lit(0), "age"))).select(
        "crash_month", "months_later", "age", known_at.alias("known_deaths"))

    following = F.lead("known_deaths").over(Window.partitionBy("crash_month").orderBy("months_later"))
    growth = known.withColumn("following", following).where(F.col("age") > F.col("months_later")).groupBy("months_later").agg(
        F.sum("known_deaths").alias("now"), F.sum("following").alias("then"))
    growth = growth.select("months_later", F.when(F.col("now") == 0, 1.0).otherwise(F.col("then") / F.col("now")).alias("growth"))
    steps = growth.agg(F.array_sort(F.collect_list(F.struct("months_later", "growth"))).alias("steps"))
    rest = steps.select("steps", F.explode("steps.months_later").alias("months_later")).select("months_later", F.aggregate(
        F.filter("steps", lambda s: s["months_later"] >= F.col("months_later")), F.lit(1.0), lambda all_, s: all_ * s["growth"]
    ).alias("rest"))
    return known.join(rest, "months_later", "left").select(
        "crash_month", "months_later", "known_deaths",
        (F.col("known_deaths") * F.coalesce("rest", F.lit(1.0))).alias("expected_deaths"))


def late_death_projection(units: DataFrame) -> DataFrame:
    """Per month of crashes and number of months later: the deaths known then, and the number
    expected once all late and amended reports are in."""
    return project_deaths(monthly_death_changes(units))


LATE_DEATH_PROJECTION_SQL = """
WITH reports AS (
  SELECT CRASH_ID, UNIT_NBR, RPT_TS, DEATH_CNT, date_trunc('month', RPT_TS AT TIME ZONE 'UTC') AS reported,
         min(date_trunc('month', RPT_TS AT TIME ZONE 'UTC')) OVER (PARTITION BY CRASH_ID) AS crash_month
  FROM units),
ages AS (
  SELECT crash_month, unnest(range(0, 1 + datediff('month', crash_month, (SELECT max(reported) FROM reports)))) AS months_later
  FROM (SELECT DISTINCT crash_month FROM reports)),
seen AS (
  SELECT crash_month, months_later, CRASH_ID, UNIT_NBR, DEATH_CNT
  FROM reports JOIN ages USING (crash_month) WHERE datediff('month', crash_month, reported) <= months_later
  QUALIFY rank() OVER (PARTITION BY months_later, CRASH_ID, UNIT_NBR ORDER BY RPT_TS DESC) = 1),
per_unit AS (
  SELECT crash_month, months_later, coalesce(max(DEATH_CNT), 0) AS deaths
  FROM seen GROUP BY crash_month, months_later, CRASH_ID, UNIT_NBR),
known AS (SELECT crash_month, months_later, CAST(sum(deaths) AS BIGINT) AS known_deaths FROM per_unit GROUP BY ALL),
growth AS (
  SELECT a.months_later, CASE WHEN sum(a.known_deaths) = 0 THEN 1 ELSE sum(b.known_deaths) / sum(a.known_deaths) END AS growth
  FROM known a JOIN known b ON a.crash_month = b.crash_month AND b.months_later = a.months_later + 1
  GROUP BY a.months_later)
SELECT CAST(crash_month AS DATE) AS crash_month, CAST(months_later AS INT) AS months_later, known_deaths,
       known_deaths * coalesce((SELECT product(growth) FROM growth g WHERE g.months_later >= k.months_later), 1) AS expected_deaths
FROM known k
"""
