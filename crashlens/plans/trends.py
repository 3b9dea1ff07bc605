"""Standing road-safety tables in which every unit counts once, by its latest report.

Repeated rows and superseded reports add nothing here, unlike in the established answers,
which count rows.  Each table reduces ``units`` to one row per unit, then to one per crash,
with map-side partial aggregation.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions import utc_day
from crashlens.schema import DRIVER, FEMALE, MALE, NOT_AVAILABLE, UNIT_KEY

UNBELTED = "NONE"
BELTED = "SHOULDER & LAP BELT"
NOT_INJURED = "NOT INJURED"
UNKNOWN = "UNKNOWN"
UNKNOWN_AGES = (0, 999)
RISK_TERMS = ("unbelted", "driver", "male", "age_decades")


def crash_casualties(units: DataFrame) -> DataFrame:
    """Per crash: its units, their deaths and injuries, and the time of its first report.

    A unit's deaths (and injuries) are the largest count among its rows of the latest
    report time, 0 if none is given."""
    def latest(count: str):
        return F.coalesce(F.max(F.struct("RPT_TS", count))[count], F.lit(0)).cast("bigint")

    per_unit = units.groupBy(*UNIT_KEY).agg(
        latest("DEATH_CNT").alias("deaths"), latest("TOT_INJRY_CNT").alias("injuries"), F.min("RPT_TS").alias("first_report"))
    return per_unit.groupBy("CRASH_ID").agg(
        F.count(F.lit(1)).alias("unit_count"), F.sum("deaths").alias("deaths"), F.sum("injuries").alias("injuries"),
        F.min("first_report").alias("first_report"))


def crash_severity_by_unit_count(units: DataFrame) -> DataFrame:
    """Crashes, deaths and injuries by the number of units involved."""
    return crash_casualties(units).groupBy("unit_count").agg(
        F.count(F.lit(1)).alias("crashes"), F.sum("deaths").alias("deaths"), F.sum("injuries").alias("injuries"))


def monthly_casualty_trend(units: DataFrame) -> DataFrame:
    """Crashes, deaths and injuries per month of the crash's first report (UTC), beside the
    crashes and deaths of the same month a year before.

    Months without crashes have zeros; the year before is NULL where it lies before the
    first month.  All joins are between tables of one row per month."""
    month = F.trunc(utc_day("first_report"), "month")
    found = crash_casualties(units).groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("crashes"), F.sum("deaths").alias("deaths"), F.sum("injuries").alias("injuries"))
    months = found.agg(F.min("month").alias("first"), F.max("month").alias("last")).select(
        "first", F.explode(F.expr("sequence(first, last, INTERVAL 1 MONTH)")).alias("month"))
    before = found.select(F.add_months("month", 12).alias("month"), F.col("crashes").alias("_crashes"), F.col("deaths").alias("_deaths"))
    has_before = F.add_months("month", -12) >= F.col("first")
    return months.join(found, "month", "left").join(before, "month", "left").select(
        "month", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("crashes", "deaths", "injuries")),
        *(F.when(has_before, F.coalesce(f"_{c}", F.lit(0))).alias(f"{c}_year_before") for c in ("crashes", "deaths")))


def restraint_use_by_seat_position(primary_person: DataFrame) -> DataFrame:
    """Person rows per seat position and restraint used, and their share of the position's rows."""
    counts = primary_person.groupBy("PRSN_OCCPNT_POS_ID", "PRSN_REST_ID").agg(F.count(F.lit(1)).alias("person_rows"))
    total = F.sum("person_rows").over(Window.partitionBy("PRSN_OCCPNT_POS_ID"))
    return counts.withColumn("position_share", F.col("person_rows") / total)


def injury_odds(groups: list[tuple], rounds: int = 100) -> list[tuple[str, float, float, float]]:
    """Odds ratios with 95% bounds from (unbelted, driver, male, age, persons, injured) groups.

    Newton's method for logistic regression without penalty; where the data have no unique
    finite maximum the values are not meaningful, and without rows they are NaN."""
    table = np.array(groups, dtype=float).reshape(-1, 6)
    x = np.column_stack([np.ones(len(table)), table[:, :3], table[:, 3] / 10])
    persons, injured = table[:, 4], table[:, 5]
    weights, information = np.zeros(5), np.zeros((5, 5))
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        information = (x * (persons * chance * (1 - chance))[:, None]).T @ x
        step = np.linalg.pinv(information) @ (x.T @ (injured - persons * chance))
        weights = weights + step
        if np.abs(step).max() < 1e-10:
            break
    error = 1.96 * np.sqrt(np.maximum(np.diag(np.linalg.pinv(information)), 0))
    if not len(table):
        weights = weights + np.nan
    low, middle, high = (np.exp(np.clip(w, -700, 700)).tolist() for w in (weights - error, weights, weights + error))
    return [(term, middle[i], low[i], high[i]) for i, term in enumerate(RISK_TERMS, 1)]


def adjusted_injury_odds(primary_person: DataFrame) -> DataFrame:
    """How much going unbelted, driving, being male and ten years of age each raise the odds
    of injury, the others held equal.

    Spark counts persons per combination of terms; the driver fits the model on those
    counts, at most eight for each age that occurs."""
    severity, age = F.col("PRSN_INJRY_SEV_ID"), F.col("PRSN_AGE")
    people = primary_person.where(
        F.col("PRSN_REST_ID").isin(UNBELTED, BELTED) & F.col("PRSN_GNDR_ID").isin(MALE, FEMALE)
        & ~age.isin(*UNKNOWN_AGES) & ~severity.isin(NOT_AVAILABLE, UNKNOWN)).distinct()
    groups = people.groupBy(
        (F.col("PRSN_REST_ID") == UNBELTED).cast("int").alias("unbelted"),
        F.coalesce((F.col("PRSN_TYPE_ID") == DRIVER).cast("int"), F.lit(0)).alias("driver"),
        (F.col("PRSN_GNDR_ID") == MALE).cast("int").alias("male"), age,
    ).agg(F.count(F.lit(1)), F.count_if(severity != NOT_INJURED))
    odds = injury_odds([tuple(g) for g in groups.collect()])
    return primary_person.sparkSession.createDataFrame(odds, "term string, odds_ratio double, lower_95 double, upper_95 double")


_CRASH_CASUALTIES_SQL = """
WITH latest AS (SELECT CRASH_ID, UNIT_NBR, max(RPT_TS) AS last_report, min(RPT_TS) AS first_report FROM units GROUP BY ALL),
per_unit AS (
  SELECT u.CRASH_ID, u.UNIT_NBR, coalesce(max(DEATH_CNT), 0) AS deaths, coalesce(max(TOT_INJRY_CNT), 0) AS injuries,
         min(first_report) AS first_report
  FROM units u JOIN latest l ON u.CRASH_ID = l.CRASH_ID AND u.UNIT_NBR = l.UNIT_NBR AND RPT_TS = last_report
  GROUP BY u.CRASH_ID, u.UNIT_NBR),
crashes AS (
  SELECT CRASH_ID, count(*) AS unit_count, sum(deaths) AS deaths, sum(injuries) AS injuries, min(first_report) AS first_report
  FROM per_unit GROUP BY CRASH_ID)
"""

CRASH_SEVERITY_BY_UNIT_COUNT_SQL = _CRASH_CASUALTIES_SQL + """
SELECT unit_count, count(*) AS crashes, CAST(sum(deaths) AS BIGINT) AS deaths, CAST(sum(injuries) AS BIGINT) AS injuries
FROM crashes GROUP BY unit_count
"""

MONTHLY_CASUALTY_TREND_SQL = _CRASH_CASUALTIES_SQL + """,
months AS (
  SELECT CAST(date_trunc('month', first_report AT TIME ZONE 'UTC') AS DATE) AS month, count(*) AS crashes,
         sum(deaths) AS deaths, sum(injuries) AS injuries
  FROM crashes GROUP BY month),
spine AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM months),
filled AS (
  SELECT month, coalesce(crashes, 0) AS crashes, CAST(coalesce(deaths, 0) AS BIGINT) AS deaths,
         CAST(coalesce(injuries, 0) AS BIGINT) AS injuries
  FROM spine LEFT JOIN months USING (month))
SELECT f.*, b.crashes AS crashes_year_before, b.deaths AS deaths_year_before
FROM filled f LEFT JOIN filled b ON b.month = f.month - INTERVAL 1 YEAR
"""

RESTRAINT_USE_BY_SEAT_POSITION_SQL = """
SELECT PRSN_OCCPNT_POS_ID, PRSN_REST_ID, count(*) AS person_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY PRSN_OCCPNT_POS_ID) AS position_share
FROM primary_person GROUP BY PRSN_OCCPNT_POS_ID, PRSN_REST_ID
"""
