"""The ten road-safety questions, as lazy plans over the crash tables.

Each answer is what the established report computes, which is sometimes narrower or
wider than its title suggests; every docstring says what is really counted.  Labels
compare exactly (case-sensitive, no trimming) except where a docstring says
otherwise, and ranked answers break ties by key ascending with NULL last.

Each ``*_SQL`` constant states the same answer in SQL over tables registered under
their names; the tests run it on DuckDB as an independent check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions import any_contains, level_above, names_motorcycle
from crashlens.operators import (
    arg_max,
    count_combinations,
    count_distinct_with_null,
    global_sum,
    group_count,
    group_sums,
    keep_top_n_members,
    rank_slice,
    row_count,
    top_k,
    top_per_group_with_ties,
)
from crashlens.schema import (
    ALCOHOL,
    BODY_STYLE_SENTINELS,
    DRIVER,
    FEMALE,
    HIT_AND_RUN,
    INVALID_LICENCE_TYPES,
    LICENSED_TYPES,
    MALE,
    MOTORCYCLE,
    NO_PROPERTY,
    NOT_AVAILABLE,
    NOT_DEPLOYED,
    SPEED,
    UNIT_KEY,
)

MAKE = "VEH_MAKE_ID"
STYLE = "VEH_BODY_STYL_ID"
ZIP = "DRVR_ZIP"

# ---------------------------------------------------------------------------
# Shared row selections
# ---------------------------------------------------------------------------


def male_fatal_rows(primary_person: DataFrame) -> DataFrame:
    """Person rows of a male (exactly ``MALE``) whose own death count exceeds two."""
    return primary_person.where((F.col("PRSN_GNDR_ID") == MALE) & (F.col("DEATH_CNT") > 2))


def licensed_driver_rows(primary_person: DataFrame) -> DataFrame:
    """Driver rows whose licence type is present and not UNLICENSED, UNKNOWN or NA."""
    lic = F.col("DRVR_LIC_TYPE_ID")
    return primary_person.where(
        (F.col("PRSN_TYPE_ID") == DRIVER) & lic.isNotNull() & ~lic.isin(INVALID_LICENCE_TYPES)
    )


def severe_damage_test() -> Column:
    """(damage level 1 above 4 AND insurance shown) OR damage level 2 above 4.

    AND binds tighter than OR, so insurance is checked on the first scale only.
    Insurance is shown when FIN_RESP_TYPE_ID is present and not exactly ``NA``.
    """
    insured = F.col("FIN_RESP_TYPE_ID").isNotNull() & (F.col("FIN_RESP_TYPE_ID") != NOT_AVAILABLE)
    return ((level_above("VEH_DMAG_SCL_1_ID", 4)) & insured) | (level_above("VEH_DMAG_SCL_2_ID", 4))


def styled_units(units: DataFrame) -> DataFrame:
    """Units whose body style is present and not one of the four sentinel labels."""
    style = F.col(STYLE)
    return units.where(style.isNotNull() & ~style.isin(BODY_STYLE_SENTINELS))


def alcohol_non_motorcycle_units(units: DataFrame) -> DataFrame:
    """Units with a style lacking upper-case MOTORCYCLE (so ``Motorcycle`` stays) and
    a contributing factor mentioning ALCOHOL (case-sensitive)."""
    style = F.col(STYLE)
    return units.where(
        style.isNotNull() & ~style.contains(MOTORCYCLE)
        & any_contains(["CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID"], ALCOHOL)
    )


def top_colour_units(units: DataFrame, n: int = 10) -> DataFrame:
    """Units whose colour is among the ``n`` commonest colours, NULL and NA excluded."""
    return keep_top_n_members(units, units.where(F.col("VEH_COLOR_ID") != NOT_AVAILABLE), "VEH_COLOR_ID", n)


def top_plate_state_units(units: DataFrame, population: DataFrame, n: int = 25) -> DataFrame:
    """Units whose plate state is among the ``n`` commonest of ``population`` (NULL
    may take a place on the list but never matches)."""
    return keep_top_n_members(units, population, "VEH_LIC_STATE_ID", n)


# ---------------------------------------------------------------------------
# Measures behind the rankings
# ---------------------------------------------------------------------------


def fatal_no_airbag_make_pairs(units: DataFrame, primary_person: DataFrame) -> DataFrame:
    """Per make: unit-person pairs (same crash and unit) where the unit had a death and
    the person's airbag did not deploy.  Repeated rows multiply pairs."""
    fatal = units.where(F.col("DEATH_CNT") > 0)
    not_deployed = primary_person.where(F.col("PRSN_AIRBAG_ID") == NOT_DEPLOYED)
    return count_combinations(fatal, [not_deployed], UNIT_KEY, [MAKE], "pairs")


def casualty_totals(units: DataFrame) -> DataFrame:
    """Per make: sum of injuries plus sum of deaths (NULL if either sum is NULL)."""
    sums = group_sums(units, MAKE, {"_injuries": "TOT_INJRY_CNT", "_deaths": "DEATH_CNT"})
    return sums.select(MAKE, (F.col("_injuries") + F.col("_deaths")).alias("total"))


def ethnicity_pairs_by_style(units: DataFrame, primary_person: DataFrame) -> DataFrame:
    """Per (body style, ethnicity): unit-person pairs, sentinel styles dropped."""
    return count_combinations(
        styled_units(units), [primary_person], UNIT_KEY, [STYLE], "pairs", [["PRSN_ETHNICITY_ID"]]
    )


def alcohol_zip_pairs(units: DataFrame, primary_person: DataFrame) -> DataFrame:
    """Per driver ZIP text: pairs of an alcohol-related non-motorcycle unit and a person
    row with a ZIP.  Counts pairs, not crashes."""
    with_zip = primary_person.where(F.col(ZIP).isNotNull())
    return count_combinations(with_zip, [alcohol_non_motorcycle_units(units)], UNIT_KEY, [ZIP], "Num_Crashes")


def speeding_make_triples(units: DataFrame, primary_person: DataFrame, charges: DataFrame) -> DataFrame:
    """Per make: unit-person-charge triples (same crash and unit) with a licence holder
    (not necessarily the driver) and a charge mentioning SPEED, for units in the ten
    commonest colours and the 25 commonest plate states of all units."""
    eligible = top_plate_state_units(top_colour_units(units), units)
    holders = primary_person.where(F.col("DRVR_LIC_TYPE_ID").isin(LICENSED_TYPES))
    speeding = charges.where(F.col("CHARGE").contains(SPEED))
    return count_combinations(eligible, [holders, speeding], UNIT_KEY, [MAKE], "triples")


# ---------------------------------------------------------------------------
# The ten answers
# ---------------------------------------------------------------------------


def male_fatality_crashes(primary_person: DataFrame) -> DataFrame:
    """Crashes with a male person row whose own death count exceeds two.

    The threshold applies to one row; deaths are never added up per crash.
    """
    return count_distinct_with_null(
        male_fatal_rows(primary_person), "CRASH_ID", "Num_Crashes_With_Male_Deaths_Greater_Than_2"
    )


def two_wheeler_total(units: DataFrame) -> DataFrame:
    """Sum of UNIT_NBR over units whose style, upper-cased, contains MOTORCYCLE.

    This sums unit numbers (a motorcycle that is unit 3 adds 3) over every row,
    repeated ones included; NULL when no row qualifies.
    """
    return global_sum(units.where(names_motorcycle(STYLE)), "UNIT_NBR", "Num_Two_Wheelers_Involved_In_Crashes")


def fatal_no_airbag_makes(units: DataFrame, primary_person: DataFrame) -> DataFrame:
    """Top five makes by fatal, airbag-not-deployed unit-person pairs."""
    return top_k(fatal_no_airbag_make_pairs(units, primary_person), "pairs", MAKE, 5).select(MAKE)


def hit_and_run_licensed_vins(units: DataFrame, primary_person: DataFrame) -> DataFrame:
    """Distinct VINs (NULL one value) of hit-and-run units (flag exactly ``Y``) that
    have a licensed driver row."""
    driver_units = licensed_driver_rows(primary_person).select(*UNIT_KEY).distinct()
    hit_and_run = units.where(F.col("VEH_HNR_FL") == HIT_AND_RUN).select(*UNIT_KEY, "VIN")
    return hit_and_run.join(driver_units, UNIT_KEY, "left_semi").select("VIN").distinct()


def licensed_hit_and_run(units: DataFrame, primary_person: DataFrame) -> DataFrame:
    """Number of distinct VINs of hit-and-run units with a licensed driver; all NULL
    VINs together count as one vehicle."""
    return row_count(hit_and_run_licensed_vins(units, primary_person),
                     "Num_Vehicles_With_Valid_Licenses_In_Hit_And_Run")


def top_state_non_female(primary_person: DataFrame) -> DataFrame:
    """Licence state with the most person rows whose gender is present and not FEMALE.

    Counts person rows, not crashes; a crash with a female still counts its other rows.
    """
    kept = primary_person.where(F.col("PRSN_GNDR_ID") != FEMALE)
    counts = group_count(kept, "DRVR_LIC_STATE_ID", "person_rows")
    return arg_max(counts, "person_rows", "DRVR_LIC_STATE_ID").select(
        F.col("DRVR_LIC_STATE_ID").alias("State_With_Highest_Num_Accidents_Not_Involving_Females")
    )


def casualty_makes_3_to_5(units: DataFrame) -> DataFrame:
    """Makes ranked 3rd to 5th by injuries plus deaths, listed 5th, 4th, 3rd."""
    sliced = rank_slice(casualty_totals(units), "total", MAKE, 3, 5)
    return sliced.orderBy(F.col("position").desc()).select(MAKE)


def top_ethnicity_by_body_style(units: DataFrame, primary_person: DataFrame) -> DataFrame:
    """For each body style, every most frequent ethnicity among unit-person pairs
    (ties kept; NULL or NA can win)."""
    pairs = ethnicity_pairs_by_style(units, primary_person)
    return top_per_group_with_ties(pairs, STYLE, "pairs").select(STYLE, "PRSN_ETHNICITY_ID")


def alcohol_top_zips(units: DataFrame, primary_person: DataFrame) -> DataFrame:
    """Top five driver ZIP texts by alcohol-related non-motorcycle unit-person pairs."""
    return top_k(alcohol_zip_pairs(units, primary_person), "Num_Crashes", ZIP, 5)


def severe_no_property_crash_ids(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Distinct crashes with a severely damaged unit (see :func:`severe_damage_test`)
    and a damages row that is exactly ``NONE``."""
    severe = units.where(severe_damage_test()).select("CRASH_ID").distinct()
    no_property = damages.where(F.col("DAMAGED_PROPERTY") == NO_PROPERTY).select("CRASH_ID").distinct()
    return severe.join(no_property, "CRASH_ID")


def severe_damage_no_property(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Number of distinct crashes with a NONE property entry and a unit damaged above
    level four (insurance checked on the first scale only)."""
    return row_count(severe_no_property_crash_ids(units, damages), "Num_Crash_IDs")


def speeding_top_makes(units: DataFrame, primary_person: DataFrame, charges: DataFrame) -> DataFrame:
    """Top five makes by speeding triples within the commonest colours and states."""
    return top_k(speeding_make_triples(units, primary_person, charges), "triples", MAKE, 5).select(MAKE)


# ---------------------------------------------------------------------------
# The same answers in SQL, for independent checking
# ---------------------------------------------------------------------------

MALE_FATALITY_CRASHES_SQL = """
SELECT count(*) AS Num_Crashes_With_Male_Deaths_Greater_Than_2
FROM (SELECT DISTINCT CRASH_ID FROM primary_person WHERE PRSN_GNDR_ID = 'MALE' AND DEATH_CNT > 2) t
"""

TWO_WHEELER_TOTAL_SQL = """
SELECT CAST(sum(UNIT_NBR) AS BIGINT) AS Num_Two_Wheelers_Involved_In_Crashes
FROM units WHERE contains(upper(VEH_BODY_STYL_ID), 'MOTORCYCLE')
"""

FATAL_NO_AIRBAG_MAKES_SQL = """
SELECT VEH_MAKE_ID
FROM units u JOIN primary_person p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
WHERE u.DEATH_CNT > 0 AND p.PRSN_AIRBAG_ID = 'NOT DEPLOYED'
GROUP BY VEH_MAKE_ID ORDER BY count(*) DESC, VEH_MAKE_ID ASC NULLS LAST LIMIT 5
"""

LICENSED_HIT_AND_RUN_SQL = """
SELECT count(*) AS Num_Vehicles_With_Valid_Licenses_In_Hit_And_Run
FROM (SELECT DISTINCT VIN FROM units u
      WHERE VEH_HNR_FL = 'Y' AND EXISTS (
        SELECT 1 FROM primary_person p
        WHERE p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR AND p.PRSN_TYPE_ID = 'DRIVER'
          AND p.DRVR_LIC_TYPE_ID NOT IN ('UNLICENSED', 'UNKNOWN', 'NA'))) t
"""

TOP_STATE_NON_FEMALE_SQL = """
SELECT DRVR_LIC_STATE_ID AS State_With_Highest_Num_Accidents_Not_Involving_Females
FROM primary_person WHERE PRSN_GNDR_ID <> 'FEMALE'
GROUP BY DRVR_LIC_STATE_ID ORDER BY count(*) DESC, DRVR_LIC_STATE_ID ASC NULLS LAST LIMIT 1
"""

CASUALTY_MAKES_3_TO_5_SQL = """
SELECT VEH_MAKE_ID
FROM (SELECT VEH_MAKE_ID, total,
             row_number() OVER (ORDER BY total DESC NULLS LAST, VEH_MAKE_ID ASC NULLS LAST) AS pos
      FROM (SELECT VEH_MAKE_ID, CAST(sum(TOT_INJRY_CNT) + sum(DEATH_CNT) AS BIGINT) AS total
            FROM units GROUP BY VEH_MAKE_ID) s) r
WHERE pos BETWEEN 3 AND 5
ORDER BY pos DESC
"""

TOP_ETHNICITY_BY_BODY_STYLE_SQL = """
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID
FROM (SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID,
             rank() OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY count(*) DESC) AS pos
      FROM units u JOIN primary_person p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
      WHERE VEH_BODY_STYL_ID NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'OTHER  (EXPLAIN IN NARRATIVE)')
      GROUP BY VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID) t
WHERE pos = 1
"""

ALCOHOL_TOP_ZIPS_SQL = """
SELECT DRVR_ZIP, count(*) AS Num_Crashes
FROM units u JOIN primary_person p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
WHERE NOT contains(VEH_BODY_STYL_ID, 'MOTORCYCLE') AND DRVR_ZIP IS NOT NULL
  AND (contains(CONTRIB_FACTR_1_ID, 'ALCOHOL') OR contains(CONTRIB_FACTR_2_ID, 'ALCOHOL'))
GROUP BY DRVR_ZIP ORDER BY Num_Crashes DESC, DRVR_ZIP ASC LIMIT 5
"""

SEVERE_DAMAGE_NO_PROPERTY_SQL = """
SELECT count(DISTINCT u.CRASH_ID) AS Num_Crash_IDs
FROM units u JOIN damages d ON u.CRASH_ID = d.CRASH_ID
WHERE d.DAMAGED_PROPERTY = 'NONE'
  AND ((TRY_CAST(regexp_extract(VEH_DMAG_SCL_1_ID, '[0-9]+', 0) AS INT) > 4 AND FIN_RESP_TYPE_ID <> 'NA')
       OR TRY_CAST(regexp_extract(VEH_DMAG_SCL_2_ID, '[0-9]+', 0) AS INT) > 4)
"""

SPEEDING_TOP_MAKES_SQL = """
SELECT VEH_MAKE_ID
FROM units u
JOIN primary_person p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
JOIN charges c ON u.CRASH_ID = c.CRASH_ID AND u.UNIT_NBR = c.UNIT_NBR
WHERE contains(c.CHARGE, 'SPEED') AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
  AND u.VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM units WHERE VEH_COLOR_ID <> 'NA'
                         GROUP BY VEH_COLOR_ID ORDER BY count(*) DESC, VEH_COLOR_ID ASC LIMIT 10)
  AND u.VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM units GROUP BY VEH_LIC_STATE_ID
                             ORDER BY count(*) DESC, VEH_LIC_STATE_ID ASC NULLS LAST LIMIT 25)
GROUP BY VEH_MAKE_ID ORDER BY count(*) DESC, VEH_MAKE_ID ASC NULLS LAST LIMIT 5
"""

# Answer name -> (function, tables it reads, SQL).
ANALYSES = {
    "male_fatality_crashes": (male_fatality_crashes, ["primary_person"], MALE_FATALITY_CRASHES_SQL),
    "two_wheeler_total": (two_wheeler_total, ["units"], TWO_WHEELER_TOTAL_SQL),
    "fatal_no_airbag_makes": (fatal_no_airbag_makes, ["units", "primary_person"], FATAL_NO_AIRBAG_MAKES_SQL),
    "licensed_hit_and_run": (licensed_hit_and_run, ["units", "primary_person"], LICENSED_HIT_AND_RUN_SQL),
    "top_state_non_female": (top_state_non_female, ["primary_person"], TOP_STATE_NON_FEMALE_SQL),
    "casualty_makes_3_to_5": (casualty_makes_3_to_5, ["units"], CASUALTY_MAKES_3_TO_5_SQL),
    "top_ethnicity_by_body_style": (top_ethnicity_by_body_style, ["units", "primary_person"],
                                    TOP_ETHNICITY_BY_BODY_STYLE_SQL),
    "alcohol_top_zips": (alcohol_top_zips, ["units", "primary_person"], ALCOHOL_TOP_ZIPS_SQL),
    "severe_damage_no_property": (severe_damage_no_property, ["units", "damages"], SEVERE_DAMAGE_NO_PROPERTY_SQL),
    "speeding_top_makes": (speeding_top_makes, ["units", "primary_person", "charges"], SPEEDING_TOP_MAKES_SQL),
}
