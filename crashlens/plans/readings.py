"""The road-safety questions read as they are asked.

The established answers count rows where the questions speak of crashes, vehicles
and drivers (see :mod:`crashlens.plans.analyses`).  These plans answer the questions
as worded: deaths are added up per crash, units and crashes are counted once, a
"car" excludes every motorcycle style whatever its case, and a driver is a person row
of type ``DRIVER``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import any_contains, level_above, names_motorcycle
from crashlens.operators import count_distinct_with_null, row_count, top_k
from crashlens.plans.analyses import top_colour_units
from crashlens.schema import (
    ALCOHOL,
    DRIVER,
    FEMALE,
    LICENSED_TYPES,
    MALE,
    NO_PROPERTY,
    NOT_AVAILABLE,
    NOT_DEPLOYED,
    SPEED,
    UNIT_KEY,
)


def car_units(units: DataFrame) -> DataFrame:
    """Units with a body style that, upper-cased, does not contain MOTORCYCLE."""
    style = F.col("VEH_BODY_STYL_ID")
    return units.where(style.isNotNull() & ~names_motorcycle(style))


def male_deaths_summed_per_crash(primary_person: DataFrame) -> DataFrame:
    """Crashes whose male death counts, added over the crash's distinct male person
    rows (exact copies once, amended rows as they are), exceed two.  Rows without a death
    add nothing and go before copies are removed."""
    males = primary_person.where((F.col("PRSN_GNDR_ID") == MALE) & (F.col("DEATH_CNT") != 0)).distinct()
    per_crash = males.groupBy("CRASH_ID").agg(F.sum("DEATH_CNT").cast("bigint").alias("male_deaths"))
    return per_crash.where(F.col("male_deaths") > 2)


def two_wheeler_unit_count(units: DataFrame) -> DataFrame:
    """Distinct units (crash, unit number) with a motorcycle-type style, any case."""
    return count_distinct_with_null(units.where(names_motorcycle("VEH_BODY_STYL_ID")), UNIT_KEY, "two_wheelers")


def fatal_driver_car_makes(units: DataFrame, primary_person: DataFrame) -> DataFrame:
    """Top five makes by car units whose driver died with an undeployed airbag.

    A unit counts once per make its car rows show."""
    dead_drivers = primary_person.where(
        (F.col("PRSN_TYPE_ID") == DRIVER) & (F.col("DEATH_CNT") > 0) & (F.col("PRSN_AIRBAG_ID") == NOT_DEPLOYED)
    ).select(*UNIT_KEY).distinct()
    unit_makes = car_units(units).select(*UNIT_KEY, "VEH_MAKE_ID").distinct()
    qualifying = unit_makes.join(dead_drivers, UNIT_KEY, "left_semi")
    counts = qualifying.groupBy("VEH_MAKE_ID").agg(F.count(F.lit(1)).alias("car_units"))
    return top_k(counts, "car_units", "VEH_MAKE_ID", 5)


def crashes_without_females_by_state(primary_person: DataFrame) -> DataFrame:
    """Per licence state, the distinct crashes with no FEMALE person row that show a
    row of that state (a crash counts once per state it shows)."""
    with_female = primary_person.where(F.col("PRSN_GNDR_ID") == FEMALE).select("CRASH_ID").distinct()
    kept = primary_person.join(with_female, "CRASH_ID", "left_anti")
    states = kept.select("DRVR_LIC_STATE_ID", "CRASH_ID").distinct()
    return states.groupBy("DRVR_LIC_STATE_ID").agg(F.count(F.lit(1)).alias("crashes"))


def alcohol_car_driver_zips(units: DataFrame, primary_person: DataFrame) -> DataFrame:
    """Top five driver ZIPs by distinct crashes with an alcohol-related car unit whose
    driver row carries that ZIP."""
    alcohol_cars = car_units(units).where(
        any_contains(["CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID"], ALCOHOL)
    ).select(*UNIT_KEY).distinct()
    drivers = primary_person.where((F.col("PRSN_TYPE_ID") == DRIVER) & F.col("DRVR_ZIP").isNotNull())
    pairs = drivers.select(*UNIT_KEY, "DRVR_ZIP").join(alcohol_cars, UNIT_KEY, "left_semi")
    crashes = pairs.select("DRVR_ZIP", "CRASH_ID").distinct()
    counts = crashes.groupBy("DRVR_ZIP").agg(F.count(F.lit(1)).alias("crashes"))
    return top_k(counts, "crashes", "DRVR_ZIP", 5)


def insured_severe_no_property_crashes(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Distinct crashes with an insured unit damaged above level four on either scale
    and no damaged-property entry other than NONE (no entry at all qualifies)."""
    fin = F.col("FIN_RESP_TYPE_ID")
    insured_severe = units.where(
        fin.isNotNull() & (fin != NOT_AVAILABLE)
        & ((level_above("VEH_DMAG_SCL_1_ID", 4)) | (level_above("VEH_DMAG_SCL_2_ID", 4)))
    ).select("CRASH_ID").distinct()
    damaged = damages.where(F.col("DAMAGED_PROPERTY") != NO_PROPERTY).select("CRASH_ID").distinct()
    return row_count(insured_severe.join(damaged, "CRASH_ID", "left_anti"), "crashes")


def offences_by_plate_state(units: DataFrame, charges: DataFrame) -> DataFrame:
    """Per non-NULL plate state: distinct charges rows belonging to a units row of that
    state (a charge belongs to every units row of its crash and unit)."""
    unit_states = units.where(F.col("VEH_LIC_STATE_ID").isNotNull()).select(*UNIT_KEY, "VEH_LIC_STATE_ID").distinct()
    distinct_charges = charges.distinct()
    owned = distinct_charges.join(unit_states, UNIT_KEY)
    return owned.groupBy("VEH_LIC_STATE_ID").agg(F.count(F.lit(1)).alias("offences"))


def speeding_driver_units_by_make(units: DataFrame, primary_person: DataFrame, charges: DataFrame) -> DataFrame:
    """Top five makes by distinct units whose licensed driver was charged with
    speeding, among units in the ten commonest colours and the 25 plate states with
    the most offences."""
    top_states = top_k(offences_by_plate_state(units, charges), "offences", "VEH_LIC_STATE_ID", 25)
    eligible = top_colour_units(units).join(F.broadcast(top_states.select("VEH_LIC_STATE_ID")),
                                            "VEH_LIC_STATE_ID", "left_semi")
    licensed_drivers = primary_person.where(
        (F.col("PRSN_TYPE_ID") == DRIVER) & F.col("DRVR_LIC_TYPE_ID").isin(LICENSED_TYPES)
    ).select(*UNIT_KEY).distinct()
    speeding = charges.where(F.col("CHARGE").contains(SPEED)).select(*UNIT_KEY).distinct()
    qualifying = (
        eligible.select(*UNIT_KEY, "VEH_MAKE_ID").distinct()
        .join(licensed_drivers, UNIT_KEY, "left_semi")
        .join(speeding, UNIT_KEY, "left_semi")
    )
    counts = qualifying.groupBy("VEH_MAKE_ID").agg(F.count(F.lit(1)).alias("driver_units"))
    return top_k(counts, "driver_units", "VEH_MAKE_ID", 5)


MALE_DEATHS_SUMMED_PER_CRASH_SQL = """
SELECT CRASH_ID, CAST(sum(DEATH_CNT) AS BIGINT) AS male_deaths
FROM (SELECT DISTINCT * FROM primary_person WHERE PRSN_GNDR_ID = 'MALE') m
GROUP BY CRASH_ID HAVING sum(DEATH_CNT) > 2
"""

TWO_WHEELER_UNIT_COUNT_SQL = """
SELECT count(*) AS two_wheelers
FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM units
      WHERE contains(upper(VEH_BODY_STYL_ID), 'MOTORCYCLE')) t
"""

FATAL_DRIVER_CAR_MAKES_SQL = """
SELECT VEH_MAKE_ID, count(*) AS car_units
FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_MAKE_ID FROM units u
      WHERE VEH_BODY_STYL_ID IS NOT NULL AND NOT contains(upper(VEH_BODY_STYL_ID), 'MOTORCYCLE')
        AND EXISTS (SELECT 1 FROM primary_person p
                    WHERE p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR AND p.PRSN_TYPE_ID = 'DRIVER'
                      AND p.DEATH_CNT > 0 AND p.PRSN_AIRBAG_ID = 'NOT DEPLOYED')) t
GROUP BY VEH_MAKE_ID ORDER BY car_units DESC, VEH_MAKE_ID ASC NULLS LAST LIMIT 5
"""

CRASHES_WITHOUT_FEMALES_BY_STATE_SQL = """
SELECT DRVR_LIC_STATE_ID, count(DISTINCT CRASH_ID) AS crashes
FROM primary_person p
WHERE NOT EXISTS (SELECT 1 FROM primary_person f WHERE f.CRASH_ID = p.CRASH_ID AND f.PRSN_GNDR_ID = 'FEMALE')
GROUP BY DRVR_LIC_STATE_ID
"""

ALCOHOL_CAR_DRIVER_ZIPS_SQL = """
SELECT DRVR_ZIP, count(DISTINCT p.CRASH_ID) AS crashes
FROM primary_person p
WHERE p.PRSN_TYPE_ID = 'DRIVER' AND p.DRVR_ZIP IS NOT NULL
  AND EXISTS (SELECT 1 FROM units u
              WHERE u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
                AND u.VEH_BODY_STYL_ID IS NOT NULL AND NOT contains(upper(u.VEH_BODY_STYL_ID), 'MOTORCYCLE')
                AND (contains(u.CONTRIB_FACTR_1_ID, 'ALCOHOL') OR contains(u.CONTRIB_FACTR_2_ID, 'ALCOHOL')))
GROUP BY DRVR_ZIP ORDER BY crashes DESC, DRVR_ZIP ASC LIMIT 5
"""

INSURED_SEVERE_NO_PROPERTY_CRASHES_SQL = """
SELECT count(DISTINCT CRASH_ID) AS crashes
FROM units u
WHERE FIN_RESP_TYPE_ID <> 'NA'
  AND (TRY_CAST(regexp_extract(VEH_DMAG_SCL_1_ID, '[0-9]+', 0) AS INT) > 4
       OR TRY_CAST(regexp_extract(VEH_DMAG_SCL_2_ID, '[0-9]+', 0) AS INT) > 4)
  AND NOT EXISTS (SELECT 1 FROM damages d WHERE d.CRASH_ID = u.CRASH_ID AND d.DAMAGED_PROPERTY <> 'NONE')
"""

SPEEDING_DRIVER_UNITS_BY_MAKE_SQL = """
WITH top_colours AS (
  SELECT VEH_COLOR_ID FROM units WHERE VEH_COLOR_ID <> 'NA'
  GROUP BY VEH_COLOR_ID ORDER BY count(*) DESC, VEH_COLOR_ID ASC LIMIT 10),
unit_states AS (
  SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_LIC_STATE_ID FROM units WHERE VEH_LIC_STATE_ID IS NOT NULL),
offences AS (
  SELECT s.VEH_LIC_STATE_ID, count(*) AS offences
  FROM (SELECT DISTINCT * FROM charges) c
  JOIN unit_states s ON c.CRASH_ID = s.CRASH_ID AND c.UNIT_NBR = s.UNIT_NBR
  GROUP BY s.VEH_LIC_STATE_ID),
top_states AS (
  SELECT VEH_LIC_STATE_ID FROM offences ORDER BY offences DESC, VEH_LIC_STATE_ID ASC LIMIT 25),
qualifying AS (
  SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_MAKE_ID FROM units u
  WHERE VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM top_colours)
    AND VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM top_states)
    AND EXISTS (SELECT 1 FROM primary_person p WHERE p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
                AND p.PRSN_TYPE_ID = 'DRIVER'
                AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.'))
    AND EXISTS (SELECT 1 FROM charges c WHERE c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR
                AND contains(c.CHARGE, 'SPEED')))
SELECT VEH_MAKE_ID, count(*) AS driver_units FROM qualifying
GROUP BY VEH_MAKE_ID ORDER BY driver_units DESC, VEH_MAKE_ID ASC NULLS LAST LIMIT 5
"""
