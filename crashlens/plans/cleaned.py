"""The cleaned table of people with their vehicles.

It is free of what makes the raw tables awkward to query: repeated rows, superseded unit
reports, and labels that differ only in case or spaces or stand for nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import one_spelling
from crashlens.plans.vehicles import merge_latest_unit_reports
from crashlens.schema import NOT_AVAILABLE, UNIT_KEY
from crashlens.session import scratch_path

PERSON_COLUMNS = [
    "PRSN_NBR", "PRSN_TYPE_ID", "PRSN_OCCPNT_POS_ID", "PRSN_REST_ID", "PRSN_INJRY_SEV_ID", "PRSN_AGE",
    "PRSN_ETHNICITY_ID", "PRSN_GNDR_ID", "PRSN_AIRBAG_ID", "DRVR_LIC_TYPE_ID", "DRVR_LIC_STATE_ID", "DRVR_ZIP",
]
VEHICLE_COLUMNS = [
    "VIN", "VEH_MOD_YEAR", "VEH_MAKE_ID", "VEH_COLOR_ID", "VEH_BODY_STYL_ID", "VEH_LIC_STATE_ID", "VEH_HNR_FL",
]


def clean_person_vehicles(primary_person: DataFrame, units: DataFrame) -> DataFrame:
    """One row per distinct person row and latest report of its unit, every text cleaned:
    one spelling per label, and NULL for empty text, NA and UNKNOWN."""
    # Dealt out by unit, copies are found and units joined without another shuffle.
    people = primary_person.repartition(*UNIT_KEY).distinct().select(*UNIT_KEY, *PERSON_COLUMNS, F.col("DEATH_CNT").alias("PRSN_DEATH_CNT"))
    latest = merge_latest_unit_reports(units).select(*UNIT_KEY, *VEHICLE_COLUMNS, F.col("DEATH_CNT").alias("UNIT_DEATH_CNT"))
    pairs = people.join(latest, UNIT_KEY)

    def cleaned(name: str, kind: str):
        label = one_spelling(name)
        return F.when(~label.isin("", NOT_AVAILABLE, "UNKNOWN"), label).alias(name) if kind == "string" else F.col(name)

    return pairs.select(*(cleaned(*column) for column in pairs.dtypes))


def people_without_unit(primary_person: DataFrame, units: DataFrame) -> DataFrame:
    """Distinct person rows, unchanged, whose unit has no units row.

    The missing units, few as a rule, are found from the keys alone and written first; Spark
    then knows their size and need not shuffle all people to pick theirs."""
    spark = primary_person.sparkSession
    path = scratch_path(spark, "missing-units")
    primary_person.select(*UNIT_KEY).distinct().join(units.select(*UNIT_KEY), UNIT_KEY, "left_anti").write.parquet(path)
    missing = spark.read.parquet(path)
    same_unit = [primary_person[key].eqNullSafe(missing[key]) for key in UNIT_KEY]
    return primary_person.join(missing, same_unit, "left_semi").distinct()


def write_clean_person_vehicles(primary_person: DataFrame, units: DataFrame, target: str, set_aside: str) -> DataFrame:
    """Write the cleaned table to ``target`` and the people without a unit to ``set_aside``,
    both as Parquet, replacing them, and return the cleaned table read back."""
    people_without_unit(primary_person, units).write.mode("overwrite").parquet(set_aside)
    clean_person_vehicles(primary_person, units).write.mode("overwrite").parquet(target)
    return units.sparkSession.read.parquet(target)


def _cleaned_sql(name: str) -> str:
    label = f"upper(regexp_replace(trim({name}, ' '), ' +', ' ', 'g'))"
    return f"CASE WHEN {label} NOT IN ('', 'NA', 'UNKNOWN') THEN {label} END AS {name}"


def _selected_sql(columns: list[str]) -> str:
    return ", ".join(c if c in ("PRSN_NBR", "PRSN_AGE", "VEH_MOD_YEAR") else _cleaned_sql(c) for c in columns)


CLEAN_PERSON_VEHICLES_SQL = f"""
SELECT p.CRASH_ID, p.UNIT_NBR, {_selected_sql(PERSON_COLUMNS)}, p.DEATH_CNT AS PRSN_DEATH_CNT,
       {_selected_sql(VEHICLE_COLUMNS)}, u.DEATH_CNT AS UNIT_DEATH_CNT
FROM (SELECT DISTINCT * FROM primary_person) p
JOIN (SELECT DISTINCT * FROM units QUALIFY RPT_TS = max(RPT_TS) OVER (PARTITION BY CRASH_ID, UNIT_NBR)) u
  ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
"""
