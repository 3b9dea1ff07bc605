"""Further road-safety tables over the crash extract.

* Injury severity by restraint used: the classic seat-belt effectiveness table.
* Fatality rate by age band.
* Licence endorsements and restrictions by the driver's licence type, the one use of
  the two licence tables the ten answers leave aside.
* How late report rows arrive after their unit's first report, per table.
* Each ethnicity's share of its body style's unit-person pairs, the margin behind the
  ties-kept top-ethnicity answer.
* Contributing factors ranked by the units rows that cite them.
* Fatality rate by vehicle age at report.
* Whether each unit's death and injury counts agree with its person rows.

All are groupings over whole tables; every grouping is map-side combined and its
result is bounded by the number of label combinations, not by the rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions import utc_day
from crashlens.plans.analyses import ethnicity_pairs_by_style
from crashlens.schema import DRIVER, NOT_AVAILABLE, UNIT_KEY

# Plausible ages, in years; outside it (0, 999 and the like) an age is unknown.
MIN_AGE = 1
MAX_AGE = 119
KILLED = "KILLED"

# Lateness buckets, in days after the unit's first report: (label, lower bound inclusive).
LAG_BUCKETS = [
    ("same day", 0),
    ("1-30 days", 1),
    ("31-90 days", 31),
    ("91-180 days", 91),
    ("181-365 days", 181),
    ("over 365 days", 366),
]
_MICROS_PER_DAY = 86_400_000_000


def injury_severity_by_restraint(primary_person: DataFrame) -> DataFrame:
    """Person rows per (restraint used, injury severity), with each severity's share of
    its restraint's rows.  NULL labels are groups of their own."""
    counts = primary_person.groupBy("PRSN_REST_ID", "PRSN_INJRY_SEV_ID").agg(F.count(F.lit(1)).alias("person_rows"))
    total = F.sum("person_rows").over(Window.partitionBy("PRSN_REST_ID"))
    return counts.withColumn("share", F.col("person_rows") / total)


def fatality_rate_by_age_band(primary_person: DataFrame) -> DataFrame:
    """Persons, persons killed (injury severity exactly KILLED) and their ratio per
    ten-year age band; ``age_band_start`` is NULL for unknown or implausible ages.

    A person, by crash, unit and person number, counts once, however many rows report them:
    killed if any row says so, and of the largest age given."""
    primary_person = primary_person.groupBy(*UNIT_KEY, "PRSN_NBR").agg(
        F.max(F.when(F.col("PRSN_AGE").between(MIN_AGE, MAX_AGE), F.col("PRSN_AGE"))).alias("PRSN_AGE"),
        F.max(F.when(F.col("PRSN_INJRY_SEV_ID") == KILLED, KILLED)).alias("PRSN_INJRY_SEV_ID"))
    age = F.col("PRSN_AGE")
    band = F.when(age.between(MIN_AGE, MAX_AGE), (F.floor(age / 10) * 10).cast("int"))
    per_band = primary_person.groupBy(band.alias("age_band_start")).agg(
        F.count(F.lit(1)).alias("persons"),
        F.count_if(F.col("PRSN_INJRY_SEV_ID") == KILLED).alias("killed"),
    )
    return per_band.withColumn("fatality_rate", F.col("killed") / F.col("persons"))


def licence_labels_by_type(primary_person: DataFrame, endorsements: DataFrame, restrictions: DataFrame) -> DataFrame:
    """Units per (kind, driver licence type, label): a unit counts once for each
    licence type its DRIVER rows show and each endorsement or restriction label its
    rows in the licence tables show."""
    drivers = primary_person.where(F.col("PRSN_TYPE_ID") == DRIVER).select(*UNIT_KEY, "DRVR_LIC_TYPE_ID").distinct()
    kinds = [
        ("endorsement", endorsements.select(*UNIT_KEY, F.col("DRVR_LIC_ENDORS_ID").alias("label"))),
        ("restriction", restrictions.select(*UNIT_KEY, F.col("DRVR_LIC_RESTRIC_ID").alias("label"))),
    ]
    frames = []
    for kind, labels in kinds:
        pairs = drivers.join(labels.distinct(), UNIT_KEY)
        frames.append(pairs.groupBy("DRVR_LIC_TYPE_ID", "label").agg(F.count(F.lit(1)).alias("units"))
                      .select(F.lit(kind).alias("kind"), "DRVR_LIC_TYPE_ID", "label", "units"))
    return reduce(lambda a, b: a.unionByName(b), frames)


def _lag_bucket(lag_days):
    bucket = F.when(lag_days < 0, F.lit("before first unit report"))
    for (label, low), upper in zip(LAG_BUCKETS, [b for _, b in LAG_BUCKETS[1:]] + [None]):
        cond = lag_days >= low if upper is None else (lag_days >= low) & (lag_days < upper)
        bucket = bucket.when(cond, F.lit(label))
    return bucket


def report_lag_by_table(units: DataFrame, primary_person: DataFrame, charges: DataFrame) -> DataFrame:
    """Rows of units, primary_person and charges per lateness bucket: whole days from
    the unit's first units report to the row's own RPT_TS.  Rows whose unit has no
    units row fall in ``no unit report``."""
    first_seen = units.groupBy(*UNIT_KEY).agg(F.min("RPT_TS").alias("_first"))
    frames = []
    for name, table in [("units", units), ("primary_person", primary_person), ("charges", charges)]:
        timed = table.select(*UNIT_KEY, "RPT_TS").join(first_seen, UNIT_KEY, "left")
        lag_days = F.floor((F.unix_micros("RPT_TS") - F.unix_micros("_first")) / _MICROS_PER_DAY)
        bucket = F.when(F.col("_first").isNull(), F.lit("no unit report")).otherwise(_lag_bucket(lag_days))
        frames.append(timed.groupBy(bucket.alias("lag_bucket")).agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("table_name"), "lag_bucket", "rows"))
    return reduce(lambda a, b: a.unionByName(b), frames)


def ethnicity_share_by_body_style(units: DataFrame, primary_person: DataFrame) -> DataFrame:
    """Per (body style, ethnicity): unit-person pairs, sentinel styles dropped, and the
    ethnicity's share of its style's pairs."""
    pairs = ethnicity_pairs_by_style(units, primary_person)
    return pairs.withColumn("share", F.col("pairs") / F.sum("pairs").over(Window.partitionBy("VEH_BODY_STYL_ID")))


def contributing_factor_ranking(units: DataFrame) -> DataFrame:
    """Contributing factors by the units rows citing them in either factor column (a
    row citing one factor twice counts once; NULL and NA are not factors), most cited
    first, ties by factor."""
    factors = units.select(F.array_distinct(F.array("CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID")).alias("_f"))
    cited = factors.select(F.explode("_f").alias("factor")).where(F.col("factor") != NOT_AVAILABLE)
    counts = cited.groupBy("factor").agg(F.count(F.lit(1)).alias("unit_rows"))
    return counts.orderBy(F.col("unit_rows").desc(), F.col("factor").asc())


# Plausible model years; 0, 9999 and the like are unknown.  Ages band by five years,
# with every vehicle 20 years or older in the last band (band start 20).
MIN_MODEL_YEAR = 1900
AGE_BAND_YEARS = 5
OLDEST_AGE_BAND = 20


def fatality_rate_by_vehicle_age(units: DataFrame) -> DataFrame:
    """Units rows, units rows with a death and their ratio per vehicle-age band: the
    UTC year of the report minus the model year, in five-year bands (20 and over in
    one band); ``age_band_start`` is NULL for an unknown or implausible model year."""
    report_year = F.year(utc_day("RPT_TS"))
    age = report_year - F.col("VEH_MOD_YEAR")
    plausible = F.col("VEH_MOD_YEAR").between(MIN_MODEL_YEAR, report_year + 1) & (age >= 0)
    band = F.when(plausible, F.least(F.floor(age / AGE_BAND_YEARS) * AGE_BAND_YEARS, F.lit(OLDEST_AGE_BAND)).cast("int"))
    per_band = units.groupBy(band.alias("age_band_start")).agg(
        F.count(F.lit(1)).alias("unit_rows"),
        F.count_if(F.col("DEATH_CNT") > 0).alias("fatal_unit_rows"),
    )
    return per_band.withColumn("fatality_rate", F.col("fatal_unit_rows") / F.col("unit_rows"))


def unit_count_reconciliation(units: DataFrame, primary_person: DataFrame) -> DataFrame:
    """Distinct units rows per (measure, outcome): whether the unit's DEATH_CNT (or
    TOT_INJRY_CNT) equals the sum over its distinct person rows.  Outcomes: ``agree``,
    ``disagree``, ``no person rows``, ``unit count missing`` and ``person counts
    missing`` (the unit has person rows but none gives the count)."""
    people = primary_person.distinct().groupBy(*UNIT_KEY).agg(
        F.sum("DEATH_CNT").alias("person_deaths"),
        F.sum("TOT_INJRY_CNT").alias("person_injuries"),
        F.lit(True).alias("has_people"),
    )
    joined = units.distinct().select(*UNIT_KEY, "DEATH_CNT", "TOT_INJRY_CNT").join(people, UNIT_KEY, "left")

    def outcome(unit_count: str, person_sum: str):
        return (
            F.when(F.col("has_people").isNull(), F.lit("no person rows"))
            .when(F.col(unit_count).isNull(), F.lit("unit count missing"))
            .when(F.col(person_sum).isNull(), F.lit("person counts missing"))
            .when(F.col(unit_count) == F.col(person_sum), F.lit("agree"))
            .otherwise(F.lit("disagree"))
        )

    measured = joined.select(
        F.explode(F.array(
            F.struct(F.lit("deaths").alias("measure"), outcome("DEATH_CNT", "person_deaths").alias("outcome")),
            F.struct(F.lit("injuries").alias("measure"), outcome("TOT_INJRY_CNT", "person_injuries").alias("outcome")),
        )).alias("m")
    ).select("m.*")
    return measured.groupBy("measure", "outcome").agg(F.count(F.lit(1)).alias("unit_rows"))


INJURY_SEVERITY_BY_RESTRAINT_SQL = """
SELECT PRSN_REST_ID, PRSN_INJRY_SEV_ID, count(*) AS person_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY PRSN_REST_ID) AS share
FROM primary_person GROUP BY PRSN_REST_ID, PRSN_INJRY_SEV_ID
"""

FATALITY_RATE_BY_AGE_BAND_SQL = """
SELECT age_band_start, count(*) AS persons, count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') AS killed,
       count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') / count(*) AS fatality_rate
FROM (SELECT max(CASE WHEN PRSN_INJRY_SEV_ID = 'KILLED' THEN 'KILLED' END) AS PRSN_INJRY_SEV_ID,
             CAST(floor(max(CASE WHEN PRSN_AGE BETWEEN 1 AND 119 THEN PRSN_AGE END) / 10) * 10 AS INT) AS age_band_start
      FROM primary_person GROUP BY CRASH_ID, UNIT_NBR, PRSN_NBR) p
GROUP BY age_band_start
"""

LICENCE_LABELS_BY_TYPE_SQL = """
WITH drivers AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, DRVR_LIC_TYPE_ID FROM primary_person WHERE PRSN_TYPE_ID = 'DRIVER')
SELECT 'endorsement' AS kind, d.DRVR_LIC_TYPE_ID, e.label, count(*) AS units
FROM drivers d JOIN (SELECT DISTINCT CRASH_ID, UNIT_NBR, DRVR_LIC_ENDORS_ID AS label FROM endorsements) e
  ON d.CRASH_ID = e.CRASH_ID AND d.UNIT_NBR = e.UNIT_NBR
GROUP BY d.DRVR_LIC_TYPE_ID, e.label
UNION ALL
SELECT 'restriction', d.DRVR_LIC_TYPE_ID, r.label, count(*)
FROM drivers d JOIN (SELECT DISTINCT CRASH_ID, UNIT_NBR, DRVR_LIC_RESTRIC_ID AS label FROM restrictions) r
  ON d.CRASH_ID = r.CRASH_ID AND d.UNIT_NBR = r.UNIT_NBR
GROUP BY d.DRVR_LIC_TYPE_ID, r.label
"""

REPORT_LAG_BY_TABLE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, lag_bucket, count(*) AS rows FROM (
  SELECT CASE WHEN f.first_ts IS NULL THEN 'no unit report'
              WHEN lag < 0 THEN 'before first unit report'
              WHEN lag < 1 THEN 'same day' WHEN lag < 31 THEN '1-30 days' WHEN lag < 91 THEN '31-90 days'
              WHEN lag < 181 THEN '91-180 days' WHEN lag < 366 THEN '181-365 days' ELSE 'over 365 days' END
         AS lag_bucket
  FROM (SELECT x.*, f.first_ts, floor((epoch_us(x.RPT_TS) - epoch_us(f.first_ts)) / 86400000000) AS lag
        FROM {t} x LEFT JOIN (SELECT CRASH_ID, UNIT_NBR, min(RPT_TS) AS first_ts FROM units
                              GROUP BY CRASH_ID, UNIT_NBR) f
        ON x.CRASH_ID = f.CRASH_ID AND x.UNIT_NBR = f.UNIT_NBR) f) b
GROUP BY lag_bucket"""
    for t in ["units", "primary_person", "charges"]
)

ETHNICITY_SHARE_BY_BODY_STYLE_SQL = """
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID, count(*) AS pairs,
       count(*) / sum(count(*)) OVER (PARTITION BY VEH_BODY_STYL_ID) AS share
FROM units u JOIN primary_person p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
WHERE VEH_BODY_STYL_ID NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'OTHER  (EXPLAIN IN NARRATIVE)')
GROUP BY VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID
"""

CONTRIBUTING_FACTOR_RANKING_SQL = """
SELECT factor, count(*) AS unit_rows
FROM (SELECT CONTRIB_FACTR_1_ID AS factor FROM units
      UNION ALL
      SELECT CONTRIB_FACTR_2_ID FROM units
      WHERE CONTRIB_FACTR_2_ID IS DISTINCT FROM CONTRIB_FACTR_1_ID) f
WHERE factor <> 'NA'
GROUP BY factor ORDER BY unit_rows DESC, factor ASC
"""

FATALITY_RATE_BY_VEHICLE_AGE_SQL = """
SELECT age_band_start, count(*) AS unit_rows, count(*) FILTER (WHERE DEATH_CNT > 0) AS fatal_unit_rows,
       count(*) FILTER (WHERE DEATH_CNT > 0) / count(*) AS fatality_rate
FROM (SELECT *, CASE WHEN VEH_MOD_YEAR BETWEEN 1900 AND year(RPT_TS AT TIME ZONE 'UTC') + 1
                      AND year(RPT_TS AT TIME ZONE 'UTC') - VEH_MOD_YEAR >= 0
                     THEN CAST(least(floor((year(RPT_TS AT TIME ZONE 'UTC') - VEH_MOD_YEAR) / 5) * 5, 20) AS INT)
                END AS age_band_start
      FROM units) u
GROUP BY age_band_start
"""

UNIT_COUNT_RECONCILIATION_SQL = """
WITH people AS (
  SELECT CRASH_ID, UNIT_NBR, sum(DEATH_CNT) AS person_deaths, sum(TOT_INJRY_CNT) AS person_injuries
  FROM (SELECT DISTINCT * FROM primary_person) p GROUP BY CRASH_ID, UNIT_NBR),
joined AS (
  SELECT u.DEATH_CNT, u.TOT_INJRY_CNT, p.person_deaths, p.person_injuries, p.CRASH_ID IS NOT NULL AS has_people
  FROM (SELECT DISTINCT * FROM units) u
  LEFT JOIN people p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR)
SELECT measure, outcome, count(*) AS unit_rows FROM (
  SELECT 'deaths' AS measure,
         CASE WHEN NOT has_people THEN 'no person rows' WHEN DEATH_CNT IS NULL THEN 'unit count missing'
              WHEN person_deaths IS NULL THEN 'person counts missing'
              WHEN DEATH_CNT = person_deaths THEN 'agree' ELSE 'disagree' END AS outcome
  FROM joined
  UNION ALL
  SELECT 'injuries',
         CASE WHEN NOT has_people THEN 'no person rows' WHEN TOT_INJRY_CNT IS NULL THEN 'unit count missing'
              WHEN person_injuries IS NULL THEN 'person counts missing'
              WHEN TOT_INJRY_CNT = person_injuries THEN 'agree' ELSE 'disagree' END
  FROM joined) o
GROUP BY measure, outcome
"""
