"""The single steps the crash answers are built from, each applied to a whole table.

Each plan isolates one operator (a projection, a filter, a join, a grouping, a
ranking, a scalar function) over a crash table, so the operator's behaviour on real
extract dirt (NULLs, sentinels, case and space variants, repeated rows) can be
inspected and checked on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import add_measures as add_counts
from crashlens.functions import any_contains, first_digits, label_level, names_motorcycle, upper_label
from crashlens.operators import (
    arg_max as arg_max_of,
    count_distinct_with_null as count_distinct_nullable,
    global_sum as sum_all,
    group_count as count_per_key,
    group_count_non_null as count_non_null_per_key,
    group_sums,
    rank_slice as slice_ranks,
    rank_within,
    row_count,
    sort_by_measure as sort_by,
    top_per_group_with_ties as modes_per_group,
    top_values,
)
from crashlens.plans.analyses import (
    casualty_totals,
    ethnicity_pairs_by_style,
    severe_damage_test,
    styled_units,
    top_colour_units,
)
from crashlens.schema import ALCOHOL, FEMALE, LICENSED_TYPES, MALE, MOTORCYCLE, SPEED, UNIT_KEY

# ----- projections and derived columns -----


def project_columns(units: DataFrame) -> DataFrame:
    """Every units row, keeping CRASH_ID, UNIT_NBR, VIN and VEH_HNR_FL."""
    return units.select("CRASH_ID", "UNIT_NBR", "VIN", "VEH_HNR_FL")


def rename_columns(primary_person: DataFrame) -> DataFrame:
    """Person rows per driver ZIP, with the count under its report name Num_Crashes."""
    return count_per_key(primary_person, "DRVR_ZIP", "count").withColumnsRenamed({"count": "Num_Crashes"})


def derive_columns(units: DataFrame) -> DataFrame:
    """Every units row with two_wheeler: whether its style names a motorcycle, any case."""
    return units.select("CRASH_ID", "UNIT_NBR", "VEH_BODY_STYL_ID",
                        names_motorcycle("VEH_BODY_STYL_ID").alias("two_wheeler"))


# ----- filters -----


def filter_equals(primary_person: DataFrame) -> DataFrame:
    """Person rows whose gender is exactly MALE."""
    return primary_person.where(F.col("PRSN_GNDR_ID") == MALE).select("CRASH_ID", "UNIT_NBR", "PRSN_NBR", "DEATH_CNT")


def filter_not_equals(primary_person: DataFrame) -> DataFrame:
    """Person rows whose gender is present and not FEMALE (a NULL test drops the row)."""
    return primary_person.where(F.col("PRSN_GNDR_ID") != FEMALE).select(
        "CRASH_ID", "UNIT_NBR", "PRSN_NBR", "PRSN_GNDR_ID", "DRVR_LIC_STATE_ID")


def filter_threshold(units: DataFrame) -> DataFrame:
    """Units rows whose death count is strictly above zero."""
    return units.where(F.col("DEATH_CNT") > 0).select("CRASH_ID", "UNIT_NBR", "VEH_MAKE_ID", "DEATH_CNT")


def filter_in(primary_person: DataFrame) -> DataFrame:
    """Person rows whose licence type is exactly one of the licensed types."""
    return primary_person.where(F.col("DRVR_LIC_TYPE_ID").isin(LICENSED_TYPES)).select(
        "CRASH_ID", "UNIT_NBR", "PRSN_NBR", "DRVR_LIC_TYPE_ID")


def filter_not_in(units: DataFrame) -> DataFrame:
    """Units rows whose body style is present and none of the four sentinels."""
    return styled_units(units).select("CRASH_ID", "UNIT_NBR", "VEH_BODY_STYL_ID")


def filter_contains(charges: DataFrame) -> DataFrame:
    """Charge rows whose text contains SPEED (case-sensitive)."""
    return charges.where(F.col("CHARGE").contains(SPEED)).select("CRASH_ID", "UNIT_NBR", "CHARGE")


def filter_not_contains(units: DataFrame) -> DataFrame:
    """Units rows whose style is present and lacks upper-case MOTORCYCLE."""
    style = F.col("VEH_BODY_STYL_ID")
    return units.where(style.isNotNull() & ~style.contains(MOTORCYCLE)).select("CRASH_ID", "UNIT_NBR", "VEH_BODY_STYL_ID")


def filter_any_contains(units: DataFrame) -> DataFrame:
    """Units rows where either contributing factor contains ALCOHOL (case-sensitive)."""
    return units.where(any_contains(["CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID"], ALCOHOL)).select(
        "CRASH_ID", "UNIT_NBR", "CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID")


def filter_compound(units: DataFrame) -> DataFrame:
    """Units rows passing the severe-damage test (AND binds tighter than OR)."""
    return units.where(severe_damage_test()).select(
        "CRASH_ID", "UNIT_NBR", "VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID", "FIN_RESP_TYPE_ID")


def drop_nulls(primary_person: DataFrame) -> DataFrame:
    """Person rows with a driver ZIP (sentinel texts stay)."""
    return primary_person.dropna(subset=["DRVR_ZIP"]).select("CRASH_ID", "UNIT_NBR", "PRSN_NBR", "DRVR_ZIP")


# ----- groupings -----


def group_count(units: DataFrame) -> DataFrame:
    """Units rows per colour, NULL one group."""
    return count_per_key(units, "VEH_COLOR_ID", "unit_rows")


def group_count_multi_key(primary_person: DataFrame) -> DataFrame:
    """Person rows per (licence state, gender)."""
    return count_per_key(primary_person, ["DRVR_LIC_STATE_ID", "PRSN_GNDR_ID"], "person_rows")


def group_count_non_null(primary_person: DataFrame) -> DataFrame:
    """Non-NULL driver ZIPs per licence state."""
    return count_non_null_per_key(primary_person, "DRVR_LIC_STATE_ID", "DRVR_ZIP", "zips")


def group_multi_sum(units: DataFrame) -> DataFrame:
    """Injuries and deaths summed per make."""
    return group_sums(units, "VEH_MAKE_ID", {"injuries": "TOT_INJRY_CNT", "deaths": "DEATH_CNT"})


def distinct_values(units: DataFrame) -> DataFrame:
    """Distinct (make, body style) combinations."""
    return units.select("VEH_MAKE_ID", "VEH_BODY_STYL_ID").distinct()


def count_distinct_with_null(units: DataFrame) -> DataFrame:
    """Distinct VINs, all NULLs together counting as one."""
    return count_distinct_nullable(units, "VIN", "distinct_vins")


def global_sum(units: DataFrame) -> DataFrame:
    """Injured counts summed over all units."""
    return sum_all(units, "TOT_INJRY_CNT", "injuries")


def scalar_result(units: DataFrame) -> DataFrame:
    """The number of units rows as a one-row, one-column table."""
    return row_count(units, "unit_rows")


# ----- rankings -----


def rank_in_group(units: DataFrame, primary_person: DataFrame) -> DataFrame:
    """Ethnicities ranked within each body style by unit-person pairs (SQL rank)."""
    return rank_within(ethnicity_pairs_by_style(units, primary_person), "VEH_BODY_STYL_ID", "pairs", "style_rank")


def top_per_group_with_ties(primary_person: DataFrame) -> DataFrame:
    """For each licence state, every most frequent gender value, ties kept."""
    counts = count_per_key(primary_person, ["DRVR_LIC_STATE_ID", "PRSN_GNDR_ID"], "person_rows")
    return modes_per_group(counts, "DRVR_LIC_STATE_ID", "person_rows")


def sort_by_measure(units: DataFrame) -> DataFrame:
    """Every make with its injuries-plus-deaths total, largest first."""
    return sort_by(casualty_totals(units), "total", "VEH_MAKE_ID")


def top_k(units: DataFrame) -> DataFrame:
    """The 25 plate states with the most units rows."""
    return top_values(units, "VEH_LIC_STATE_ID", 25, "unit_rows")


def arg_max(units: DataFrame) -> DataFrame:
    """The make with the most units rows."""
    return arg_max_of(count_per_key(units, "VEH_MAKE_ID", "unit_rows"), "unit_rows", "VEH_MAKE_ID")


def rank_slice(units: DataFrame) -> DataFrame:
    """Makes at positions 3 to 5 by units rows, with their position."""
    counts = count_per_key(units, "VEH_MAKE_ID", "unit_rows")
    return slice_ranks(counts, "unit_rows", "VEH_MAKE_ID", 3, 5).orderBy("position")


# ----- joins -----


def join_composite_key(units: DataFrame, primary_person: DataFrame) -> DataFrame:
    """Every unit-person pair on (CRASH_ID, UNIT_NBR)."""
    return units.select(*UNIT_KEY, "VEH_MAKE_ID", "VEH_BODY_STYL_ID").join(
        primary_person.select(*UNIT_KEY, "PRSN_NBR", "PRSN_ETHNICITY_ID"), UNIT_KEY)


def join_single_key(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Every unit paired with every damaged-property entry of its crash."""
    return units.select("CRASH_ID", "UNIT_NBR", "VEH_DMAG_SCL_1_ID").join(
        damages.select("CRASH_ID", "DAMAGED_PROPERTY"), "CRASH_ID")


def join_three_way(units: DataFrame, primary_person: DataFrame, charges: DataFrame) -> DataFrame:
    """Every unit-person-charge combination sharing crash and unit.

    The second join has a key more than the first, a digest of the unit, so that both sides are
    dealt anew.  Spark splits a unit with very many rows only where a join reads a shuffle of
    its own and hands its result on to another; a join on the same key would reuse the first."""
    unit = F.xxhash64(*UNIT_KEY).alias("_unit")
    pairs = units.select(*UNIT_KEY, "VEH_MAKE_ID").join(primary_person.select(*UNIT_KEY, "DRVR_LIC_TYPE_ID"), UNIT_KEY)
    return pairs.select("*", unit).join(charges.select(*UNIT_KEY, "CHARGE", unit), [*UNIT_KEY, "_unit"]).drop("_unit")


def join_top_n_membership(units: DataFrame) -> DataFrame:
    """Units rows whose colour is among the ten commonest (NULL and NA excluded)."""
    return top_colour_units(units).select("CRASH_ID", "UNIT_NBR", "VEH_COLOR_ID")


# ----- scalar functions -----


def upper_case(units: DataFrame) -> DataFrame:
    """Every units row with its body style upper-cased."""
    return units.select("CRASH_ID", "UNIT_NBR", "VEH_BODY_STYL_ID", upper_label("VEH_BODY_STYL_ID").alias("style_upper"))


def extract_digits(units: DataFrame) -> DataFrame:
    """Every units row with the first digit run of its first damage label."""
    return units.select("CRASH_ID", "UNIT_NBR", "VEH_DMAG_SCL_1_ID", first_digits("VEH_DMAG_SCL_1_ID").alias("level_text"))


def lenient_int_cast(units: DataFrame) -> DataFrame:
    """Every units row with the integer level of its second damage label, or NULL."""
    return units.select("CRASH_ID", "UNIT_NBR", "VEH_DMAG_SCL_2_ID", label_level("VEH_DMAG_SCL_2_ID").alias("level"))


def add_measures(units: DataFrame) -> DataFrame:
    """Every units row with injured plus killed, NULL if either is NULL."""
    return units.select("CRASH_ID", "UNIT_NBR", add_counts("TOT_INJRY_CNT", "DEATH_CNT").alias("casualties"))


# ----- SQL statements of the same steps -----

PROJECT_COLUMNS_SQL = "SELECT CRASH_ID, UNIT_NBR, VIN, VEH_HNR_FL FROM units"
RENAME_COLUMNS_SQL = "SELECT DRVR_ZIP, count(*) AS Num_Crashes FROM primary_person GROUP BY DRVR_ZIP"
DERIVE_COLUMNS_SQL = """
SELECT CRASH_ID, UNIT_NBR, VEH_BODY_STYL_ID, contains(upper(VEH_BODY_STYL_ID), 'MOTORCYCLE') AS two_wheeler
FROM units
"""
FILTER_EQUALS_SQL = "SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, DEATH_CNT FROM primary_person WHERE PRSN_GNDR_ID = 'MALE'"
FILTER_NOT_EQUALS_SQL = """
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, PRSN_GNDR_ID, DRVR_LIC_STATE_ID FROM primary_person
WHERE PRSN_GNDR_ID <> 'FEMALE'
"""
FILTER_THRESHOLD_SQL = "SELECT CRASH_ID, UNIT_NBR, VEH_MAKE_ID, DEATH_CNT FROM units WHERE DEATH_CNT > 0"
FILTER_IN_SQL = """
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, DRVR_LIC_TYPE_ID FROM primary_person
WHERE DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
"""
FILTER_NOT_IN_SQL = """
SELECT CRASH_ID, UNIT_NBR, VEH_BODY_STYL_ID FROM units
WHERE VEH_BODY_STYL_ID NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'OTHER  (EXPLAIN IN NARRATIVE)')
"""
FILTER_CONTAINS_SQL = "SELECT CRASH_ID, UNIT_NBR, CHARGE FROM charges WHERE contains(CHARGE, 'SPEED')"
FILTER_NOT_CONTAINS_SQL = """
SELECT CRASH_ID, UNIT_NBR, VEH_BODY_STYL_ID FROM units WHERE NOT contains(VEH_BODY_STYL_ID, 'MOTORCYCLE')
"""
FILTER_ANY_CONTAINS_SQL = """
SELECT CRASH_ID, UNIT_NBR, CONTRIB_FACTR_1_ID, CONTRIB_FACTR_2_ID FROM units
WHERE contains(CONTRIB_FACTR_1_ID, 'ALCOHOL') OR contains(CONTRIB_FACTR_2_ID, 'ALCOHOL')
"""
FILTER_COMPOUND_SQL = """
SELECT CRASH_ID, UNIT_NBR, VEH_DMAG_SCL_1_ID, VEH_DMAG_SCL_2_ID, FIN_RESP_TYPE_ID FROM units
WHERE (TRY_CAST(regexp_extract(VEH_DMAG_SCL_1_ID, '[0-9]+', 0) AS INT) > 4 AND FIN_RESP_TYPE_ID <> 'NA')
   OR TRY_CAST(regexp_extract(VEH_DMAG_SCL_2_ID, '[0-9]+', 0) AS INT) > 4
"""
DROP_NULLS_SQL = "SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, DRVR_ZIP FROM primary_person WHERE DRVR_ZIP IS NOT NULL"
GROUP_COUNT_SQL = "SELECT VEH_COLOR_ID, count(*) AS unit_rows FROM units GROUP BY VEH_COLOR_ID"
GROUP_COUNT_MULTI_KEY_SQL = """
SELECT DRVR_LIC_STATE_ID, PRSN_GNDR_ID, count(*) AS person_rows FROM primary_person
GROUP BY DRVR_LIC_STATE_ID, PRSN_GNDR_ID
"""
GROUP_COUNT_NON_NULL_SQL = """
SELECT DRVR_LIC_STATE_ID, count(DRVR_ZIP) AS zips FROM primary_person GROUP BY DRVR_LIC_STATE_ID
"""
GROUP_MULTI_SUM_SQL = """
SELECT VEH_MAKE_ID, CAST(sum(TOT_INJRY_CNT) AS BIGINT) AS injuries, CAST(sum(DEATH_CNT) AS BIGINT) AS deaths
FROM units GROUP BY VEH_MAKE_ID
"""
DISTINCT_VALUES_SQL = "SELECT DISTINCT VEH_MAKE_ID, VEH_BODY_STYL_ID FROM units"
COUNT_DISTINCT_WITH_NULL_SQL = "SELECT count(*) AS distinct_vins FROM (SELECT DISTINCT VIN FROM units) t"
GLOBAL_SUM_SQL = "SELECT CAST(sum(TOT_INJRY_CNT) AS BIGINT) AS injuries FROM units"
SCALAR_RESULT_SQL = "SELECT count(*) AS unit_rows FROM units"
RANK_IN_GROUP_SQL = """
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID, count(*) AS pairs,
       rank() OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY count(*) DESC) AS style_rank
FROM units u JOIN primary_person p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
WHERE VEH_BODY_STYL_ID NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'OTHER  (EXPLAIN IN NARRATIVE)')
GROUP BY VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID
"""
TOP_PER_GROUP_WITH_TIES_SQL = """
SELECT DRVR_LIC_STATE_ID, PRSN_GNDR_ID, person_rows
FROM (SELECT DRVR_LIC_STATE_ID, PRSN_GNDR_ID, count(*) AS person_rows,
             rank() OVER (PARTITION BY DRVR_LIC_STATE_ID ORDER BY count(*) DESC) AS pos
      FROM primary_person GROUP BY DRVR_LIC_STATE_ID, PRSN_GNDR_ID) t
WHERE pos = 1
"""
SORT_BY_MEASURE_SQL = """
SELECT VEH_MAKE_ID, CAST(sum(TOT_INJRY_CNT) + sum(DEATH_CNT) AS BIGINT) AS total
FROM units GROUP BY VEH_MAKE_ID ORDER BY total DESC NULLS LAST, VEH_MAKE_ID ASC NULLS LAST
"""
TOP_K_SQL = """
SELECT VEH_LIC_STATE_ID, count(*) AS unit_rows FROM units GROUP BY VEH_LIC_STATE_ID
ORDER BY unit_rows DESC, VEH_LIC_STATE_ID ASC NULLS LAST LIMIT 25
"""
ARG_MAX_SQL = """
SELECT VEH_MAKE_ID FROM units GROUP BY VEH_MAKE_ID
ORDER BY count(*) DESC, VEH_MAKE_ID ASC NULLS LAST LIMIT 1
"""
RANK_SLICE_SQL = """
SELECT VEH_MAKE_ID, unit_rows, position
FROM (SELECT VEH_MAKE_ID, count(*) AS unit_rows,
             CAST(row_number() OVER (ORDER BY count(*) DESC, VEH_MAKE_ID ASC NULLS LAST) AS INT) AS position
      FROM units GROUP BY VEH_MAKE_ID) t
WHERE position BETWEEN 3 AND 5 ORDER BY position
"""
JOIN_COMPOSITE_KEY_SQL = """
SELECT u.CRASH_ID, u.UNIT_NBR, u.VEH_MAKE_ID, u.VEH_BODY_STYL_ID, p.PRSN_NBR, p.PRSN_ETHNICITY_ID
FROM units u JOIN primary_person p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
"""
JOIN_SINGLE_KEY_SQL = """
SELECT u.CRASH_ID, u.UNIT_NBR, u.VEH_DMAG_SCL_1_ID, d.DAMAGED_PROPERTY
FROM units u JOIN damages d ON u.CRASH_ID = d.CRASH_ID
"""
JOIN_THREE_WAY_SQL = """
SELECT u.CRASH_ID, u.UNIT_NBR, u.VEH_MAKE_ID, p.DRVR_LIC_TYPE_ID, c.CHARGE
FROM units u
JOIN primary_person p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
JOIN charges c ON u.CRASH_ID = c.CRASH_ID AND u.UNIT_NBR = c.UNIT_NBR
"""
JOIN_TOP_N_MEMBERSHIP_SQL = """
SELECT CRASH_ID, UNIT_NBR, VEH_COLOR_ID FROM units
WHERE VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM units WHERE VEH_COLOR_ID <> 'NA'
                       GROUP BY VEH_COLOR_ID ORDER BY count(*) DESC, VEH_COLOR_ID ASC LIMIT 10)
"""
UPPER_CASE_SQL = "SELECT CRASH_ID, UNIT_NBR, VEH_BODY_STYL_ID, upper(VEH_BODY_STYL_ID) AS style_upper FROM units"
EXTRACT_DIGITS_SQL = """
SELECT CRASH_ID, UNIT_NBR, VEH_DMAG_SCL_1_ID, regexp_extract(VEH_DMAG_SCL_1_ID, '[0-9]+', 0) AS level_text FROM units
"""
LENIENT_INT_CAST_SQL = """
SELECT CRASH_ID, UNIT_NBR, VEH_DMAG_SCL_2_ID,
       TRY_CAST(regexp_extract(VEH_DMAG_SCL_2_ID, '[0-9]+', 0) AS INT) AS level FROM units
"""
ADD_MEASURES_SQL = """
SELECT CRASH_ID, UNIT_NBR, CAST(TOT_INJRY_CNT AS BIGINT) + CAST(DEATH_CNT AS BIGINT) AS casualties FROM units
"""
