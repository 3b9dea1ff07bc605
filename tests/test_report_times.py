"""Rows with the report valid at their time, delays of charges, and label sets, worked out by hand."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from crash_rows import as_bag
from crashlens.plans import as_of, lags, patterns
from crashlens.sources import load_table


def at(hours: float) -> datetime.datetime:
    return datetime.datetime(2024, 1, 31, 20, tzinfo=datetime.timezone.utc) + datetime.timedelta(hours=hours)


def test_the_report_known_at_the_time_counts(spark):
    units = spark.createDataFrame([
        (1, 1, 0, None, at(0)), (1, 1, 1, 2, at(5)), (1, 1, None, 3, at(5)), (1, 1, 9, 9, at(500)), (2, 1, 4, 4, at(0.2)),
    ], "CRASH_ID long, UNIT_NBR int, DEATH_CNT int, TOT_INJRY_CNT int, RPT_TS timestamp")
    schema = "CRASH_ID long, UNIT_NBR int, PRSN_NBR int, RPT_TS timestamp"
    charges = spark.createDataFrame([(1, 1, 1, at(-1)), (1, 1, 1, at(0)), (1, 1, None, at(5)), (1, 1, None, at(5)), (3, 1, 1, at(9))], schema)
    people = spark.createDataFrame([(1, 1, 1, at(499)), (2, 1, 1, at(0.1)), (2, 1, 1, at(0.3))], schema)
    got = as_of.rows_with_report_as_of(units, people, charges).collect()
    assert as_bag((r[0], r["unit_deaths"], r["unit_injuries"]) for r in got) == as_bag([
        ("charges", None, None), ("charges", 0, None), ("charges", 1, 3), ("charges", 1, 3), ("charges", None, None),
        ("primary_person", 1, 3), ("primary_person", None, None), ("primary_person", 4, 4)])


def test_delays_per_month_and_any_other_span(spark, tmp_path):
    units = spark.createDataFrame([(1, 1, at(0)), (1, 1, at(50))], "CRASH_ID long, UNIT_NBR int, RPT_TS timestamp")
    charges = spark.createDataFrame([(1, 1, at(h)) for h in (-1, 1, 2, 3, 5, 6)] + [(2, 1, at(0))], "CRASH_ID long, UNIT_NBR int, RPT_TS timestamp")
    got = lags.report_lag_quantiles(charges, units, str(tmp_path / "days")).orderBy("month").collect()
    assert [tuple(r) for r in got] == [(datetime.date(2024, 1, 1), 4, 1.0, 3.0, 3.0), (datetime.date(2024, 2, 1), 2, 5.0, 6.0, 6.0)]
    days = spark.read.parquet(str(tmp_path / "days"))
    assert lags.lag_quantiles(days, F.year("day").alias("year")).first()[:3] == (2024, 6, 2.0)


def test_merged_summaries_stay_within_one_percent(spark, data_root):
    charges, units = (load_table(spark, f"{data_root}/sf0.1", name) for name in ("charges", "units"))
    days = lags.daily_lag_summaries(charges, units)
    first = units.groupBy("CRASH_ID", "UNIT_NBR").agg(F.min("RPT_TS").alias("first"))
    hours = charges.join(first, ["CRASH_ID", "UNIT_NBR"]).select(((F.unix_micros("RPT_TS") - F.unix_micros("first")) / 3.6e9).alias("h"))
    row = lags.lag_quantiles(days, F.lit(1).alias("all")).first()
    n = hours.count()
    assert n == row["charge_rows"]
    for share, value in [(0.5, row["p50_hours"]), (0.9, row["p90_hours"]), (0.99, row["p99_hours"])]:
        below, until = hours.agg(F.count_if(F.col("h") < value), F.count_if(F.col("h") <= value)).first()
        assert below / n <= share + 0.01 and until / n >= share - 0.01


def test_labels_come_from_the_latest_report_and_all_people(spark):
    units = spark.createDataFrame([
        (1, 1, "OLD", "NA", "DAMAGED 1", at(0)), (1, 1, "SPEED", "SPEED", "DAMAGED 2", at(1)), (1, 1, None, "ICE", "UNKNOWN", at(1)),
        (2, 1, "NA", None, None, at(0)),
    ], "CRASH_ID long, UNIT_NBR int, CONTRIB_FACTR_1_ID string, CONTRIB_FACTR_2_ID string, VEH_DMAG_SCL_1_ID string, RPT_TS timestamp")
    people = spark.createDataFrame([(1, 1, "BELT"), (1, 1, "NONE"), (1, 1, "NONE"), (2, 1, None), (9, 9, "BELT")], "CRASH_ID long, UNIT_NBR int, PRSN_REST_ID string")
    labels = {r["CRASH_ID"]: sorted(r["labels"]) for r in patterns.unit_labels(units, people).collect()}
    assert labels == {1: ["damage=DAMAGED 2", "factor=ICE", "factor=SPEED", "restraint=BELT", "restraint=NONE"], 2: []}
    found = patterns.frequent_factor_sets(units, people).collect()
    assert len(found) == 2**5 - 5 - 1 and {r["unit_count"] for r in found} == {1}
    assert patterns.frequent_factor_sets(units.limit(0), people).collect() == []
