"""The measures and identifiers behind the ranked and counted answers.

A ranked answer returns labels only and a counted answer a single number; these
plans expose what stands behind them (every make's pair count, the VINs counted, the
crash numbers counted), so an answer can be audited and a wrong count cannot hide
behind a right label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators import top_values
from crashlens.plans import analyses
from crashlens.schema import NOT_AVAILABLE


def fatal_no_airbag_make_counts(units: DataFrame, primary_person: DataFrame) -> DataFrame:
    """Every make with its fatal, airbag-not-deployed pair count.  The first five by
    pairs descending, make ascending, are the fatal no-airbag answer."""
    return analyses.fatal_no_airbag_make_pairs(units, primary_person)


def speeding_make_counts(units: DataFrame, primary_person: DataFrame, charges: DataFrame) -> DataFrame:
    """Every make with its speeding triple count within the top colours and states."""
    return analyses.speeding_make_triples(units, primary_person, charges)


def alcohol_zip_counts(units: DataFrame, primary_person: DataFrame) -> DataFrame:
    """Every driver ZIP text with its alcohol-related pair count."""
    return analyses.alcohol_zip_pairs(units, primary_person)


def hit_and_run_licensed_vins(units: DataFrame, primary_person: DataFrame) -> DataFrame:
    """The VINs the licensed hit-and-run answer counts (NULL is one value)."""
    return analyses.hit_and_run_licensed_vins(units, primary_person)


def severe_no_property_crash_ids(units: DataFrame, damages: DataFrame) -> DataFrame:
    """The crash numbers the severe-damage, no-property answer counts."""
    return analyses.severe_no_property_crash_ids(units, damages)


def male_fatality_crash_ids(primary_person: DataFrame) -> DataFrame:
    """The crash numbers the male fatality answer counts, with the largest qualifying
    death count in each."""
    return analyses.male_fatal_rows(primary_person).groupBy("CRASH_ID").agg(
        F.max("DEATH_CNT").alias("max_deaths")
    )


def top_vehicle_colors(units: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` commonest colours (NULL and NA excluded) with their unit row counts."""
    return top_values(units.where(F.col("VEH_COLOR_ID") != NOT_AVAILABLE), "VEH_COLOR_ID", n, "unit_rows")


def casualty_cube(units: DataFrame) -> DataFrame:
    """Units rows, deaths and injuries for every combination of make, body style and colour,
    and for every way to leave some of them out.

    ``all_makes``, ``all_styles`` and ``all_colors`` tell a subtotal from vehicles whose value is
    NULL.  Rows are first counted per full combination, so the subtotals are added up from
    counts and not from copies of the rows."""
    keys = {"VEH_MAKE_ID": "all_makes", "VEH_BODY_STYL_ID": "all_styles", "VEH_COLOR_ID": "all_colors"}
    measures = {"unit_rows": F.count(F.lit(1)), "deaths": F.sum("DEATH_CNT"), "injuries": F.sum("TOT_INJRY_CNT")}
    combinations = units.groupBy(*keys).agg(*(measure.alias(name) for name, measure in measures.items()))
    totals = combinations.cube(*keys).agg(
        *((F.grouping(key) == 1).alias(flag) for key, flag in keys.items()), *(F.sum(name).alias(name) for name in measures))
    return totals.select(*keys, *keys.values(), *measures)


FATAL_NO_AIRBAG_MAKE_COUNTS_SQL = """
SELECT VEH_MAKE_ID, count(*) AS pairs
FROM units u JOIN primary_person p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
WHERE u.DEATH_CNT > 0 AND p.PRSN_AIRBAG_ID = 'NOT DEPLOYED'
GROUP BY VEH_MAKE_ID
"""

SPEEDING_MAKE_COUNTS_SQL = """
SELECT VEH_MAKE_ID, count(*) AS triples
FROM units u
JOIN primary_person p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
JOIN charges c ON u.CRASH_ID = c.CRASH_ID AND u.UNIT_NBR = c.UNIT_NBR
WHERE contains(c.CHARGE, 'SPEED') AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
  AND u.VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM units WHERE VEH_COLOR_ID <> 'NA'
                         GROUP BY VEH_COLOR_ID ORDER BY count(*) DESC, VEH_COLOR_ID ASC LIMIT 10)
  AND u.VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM units GROUP BY VEH_LIC_STATE_ID
                             ORDER BY count(*) DESC, VEH_LIC_STATE_ID ASC NULLS LAST LIMIT 25)
GROUP BY VEH_MAKE_ID
"""

ALCOHOL_ZIP_COUNTS_SQL = """
SELECT DRVR_ZIP, count(*) AS Num_Crashes
FROM units u JOIN primary_person p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
WHERE NOT contains(VEH_BODY_STYL_ID, 'MOTORCYCLE') AND DRVR_ZIP IS NOT NULL
  AND (contains(CONTRIB_FACTR_1_ID, 'ALCOHOL') OR contains(CONTRIB_FACTR_2_ID, 'ALCOHOL'))
GROUP BY DRVR_ZIP
"""

HIT_AND_RUN_LICENSED_VINS_SQL = """
SELECT DISTINCT VIN FROM units u
WHERE VEH_HNR_FL = 'Y' AND EXISTS (
  SELECT 1 FROM primary_person p
  WHERE p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR AND p.PRSN_TYPE_ID = 'DRIVER'
    AND p.DRVR_LIC_TYPE_ID NOT IN ('UNLICENSED', 'UNKNOWN', 'NA'))
"""

SEVERE_NO_PROPERTY_CRASH_IDS_SQL = """
SELECT DISTINCT u.CRASH_ID
FROM units u JOIN damages d ON u.CRASH_ID = d.CRASH_ID
WHERE d.DAMAGED_PROPERTY = 'NONE'
  AND ((TRY_CAST(regexp_extract(VEH_DMAG_SCL_1_ID, '[0-9]+', 0) AS INT) > 4 AND FIN_RESP_TYPE_ID <> 'NA')
       OR TRY_CAST(regexp_extract(VEH_DMAG_SCL_2_ID, '[0-9]+', 0) AS INT) > 4)
"""

MALE_FATALITY_CRASH_IDS_SQL = """
SELECT CRASH_ID, max(DEATH_CNT) AS max_deaths
FROM primary_person WHERE PRSN_GNDR_ID = 'MALE' AND DEATH_CNT > 2
GROUP BY CRASH_ID
"""

TOP_VEHICLE_COLORS_SQL = """
SELECT VEH_COLOR_ID, count(*) AS unit_rows
FROM units WHERE VEH_COLOR_ID <> 'NA'
GROUP BY VEH_COLOR_ID ORDER BY unit_rows DESC, VEH_COLOR_ID ASC LIMIT 10
"""

CASUALTY_CUBE_SQL = """
SELECT VEH_MAKE_ID, VEH_BODY_STYL_ID, VEH_COLOR_ID, grouping(VEH_MAKE_ID) = 1 AS all_makes, grouping(VEH_BODY_STYL_ID) = 1 AS all_styles,
       grouping(VEH_COLOR_ID) = 1 AS all_colors, count(*) AS unit_rows, CAST(sum(DEATH_CNT) AS BIGINT) AS deaths,
       CAST(sum(TOT_INJRY_CNT) AS BIGINT) AS injuries
FROM units GROUP BY CUBE (VEH_MAKE_ID, VEH_BODY_STYL_ID, VEH_COLOR_ID)
"""
