"""The person table made fit for publication.

Crash numbers and times go, ages and ZIPs are coarsened, and no combination of personal traits
is left that fewer than SMALLEST_GROUP people share.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SMALLEST_GROUP = 10
TRAITS = ["age_band", "PRSN_GNDR_ID", "PRSN_ETHNICITY_ID", "zip3"]
OTHER_COLUMNS = ["PRSN_TYPE_ID", "PRSN_REST_ID", "PRSN_AIRBAG_ID", "PRSN_INJRY_SEV_ID"]


def published_traits(combinations: DataFrame, smallest: int = SMALLEST_GROUP) -> DataFrame:
    """What may be published of each combination of traits, given its ``people``.

    Rare combinations lose their ZIP; those still rare lose all four traits; if the people without
    any trait are still too few, their combinations are missing from the result.  The traits to
    publish are in the struct ``published``."""
    def people_alike(*columns):
        return F.sum("people").over(Window.partitionBy(*columns))

    zips = combinations.withColumn("zip_out", F.when(F.col("people") >= smallest, F.col("zip3")))
    shared = people_alike(*TRAITS[:-1], "zip_out")
    outs = [F.when(F.col("shared") >= smallest, F.col(c)).alias(t) for t, c in zip(TRAITS, [*TRAITS[:-1], "zip_out"])]
    published = zips.withColumn("shared", shared).select(*TRAITS, "people", F.struct(*outs).alias("published"))
    return published.withColumn("alike", people_alike("published")).where(F.col("alike") >= smallest).select(*TRAITS, "published")


def deidentified_person_release(primary_person: DataFrame, smallest: int = SMALLEST_GROUP) -> DataFrame:
    """One row per distinct person row, with ten-year age band and three-digit ZIP area.

    Every combination of traits in the result occurs in at least ``smallest`` rows; NULL is a
    value like any other.  The decisions are made on one row per combination, so a combination
    that a third of all people share is counted before it is shuffled."""
    people = primary_person.distinct().select(
        (F.floor(F.col("PRSN_AGE") / 10) * 10).cast("int").alias("age_band"), "PRSN_GNDR_ID", "PRSN_ETHNICITY_ID",
        F.substring("DRVR_ZIP", 1, 3).alias("zip3"), *OTHER_COLUMNS)
    decided = published_traits(people.groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("people")), smallest)
    same = reduce(lambda a, b: a & b, (people[t].eqNullSafe(decided[t]) for t in TRAITS))
    return people.join(decided, same).select("published.*", *OTHER_COLUMNS)


def write_person_release(primary_person: DataFrame, target: str) -> DataFrame:
    """Write the release as Parquet to ``target`` (replacing it) and return it read back."""
    deidentified_person_release(primary_person).write.mode("overwrite").parquet(target)
    return primary_person.sparkSession.read.parquet(target)


DEIDENTIFIED_PERSON_RELEASE_SQL = """
WITH people AS (
  SELECT CAST(floor(PRSN_AGE / 10) * 10 AS INT) AS age_band, PRSN_GNDR_ID, PRSN_ETHNICITY_ID, left(DRVR_ZIP, 3) AS zip3,
         PRSN_TYPE_ID, PRSN_REST_ID, PRSN_AIRBAG_ID, PRSN_INJRY_SEV_ID
  FROM (SELECT DISTINCT * FROM primary_person)),
without_rare_zips AS (
  SELECT * REPLACE (CASE WHEN count(*) OVER (PARTITION BY age_band, PRSN_GNDR_ID, PRSN_ETHNICITY_ID, zip3) >= 10 THEN zip3 END AS zip3)
  FROM people),
counted AS (
  SELECT *, count(*) OVER (PARTITION BY age_band, PRSN_GNDR_ID, PRSN_ETHNICITY_ID, zip3) >= 10 AS common FROM without_rare_zips),
hidden AS (
  SELECT CASE WHEN common THEN age_band END AS age_band, CASE WHEN common THEN PRSN_GNDR_ID END AS PRSN_GNDR_ID,
         CASE WHEN common THEN PRSN_ETHNICITY_ID END AS PRSN_ETHNICITY_ID, CASE WHEN common THEN zip3 END AS zip3,
         PRSN_TYPE_ID, PRSN_REST_ID, PRSN_AIRBAG_ID, PRSN_INJRY_SEV_ID
  FROM counted)
SELECT * FROM hidden QUALIFY count(*) OVER (PARTITION BY age_band, PRSN_GNDR_ID, PRSN_ETHNICITY_ID, zip3) >= 10
"""
