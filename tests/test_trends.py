"""Tables that count each unit by its latest report, on a few made-up rows worked out by hand."""

from __future__ import annotations

import datetime
import math

import pytest

from crash_rows import as_bag
from crashlens.plans import trends, vehicles
from crashlens.sources import load_table
from crashlens.streaming.ingest import dedup_stream, start_fatal_crash_alerts

SCHEMA = "CRASH_ID long, UNIT_NBR int, VIN string, TOT_INJRY_CNT int, DEATH_CNT int, RPT_TS timestamp"
VIN = "1HGCM82633A004352"  # made up for the test


def day(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.timezone.utc)


@pytest.fixture(scope="module")
def units(spark):
    return spark.createDataFrame([
        (1, 1, VIN, 1, 2, day("2023-01-31T23:00")),
        (1, 1, VIN, 1, 0, day("2023-02-03")),  # amends the first report
        (1, 1, VIN, 1, 0, day("2023-02-03")),
        (1, 2, None, None, 1, day("2023-02-03")),
        (2, 1, VIN, 3, None, day("2023-02-07T23:00")),  # exactly seven days after crash 1
        (3, 1, VIN, 0, 1, day("2024-02-01")),
    ], SCHEMA)


def test_crashes_by_unit_count_use_latest_reports(units):
    assert as_bag(trends.crash_severity_by_unit_count(units).collect()) == [(1, 2, 1, 3), (2, 1, 1, 1)]


def test_months_without_crashes_are_listed(units):
    found = as_bag(trends.monthly_casualty_trend(units).collect())
    assert len(found) == 14
    assert found[:3] == [("2023-01-01", 1, 1, 1, None, None), ("2023-02-01", 1, 0, 3, None, None),
                         ("2023-03-01", 0, 0, 0, None, None)]
    assert found[-2:] == [("2024-01-01", 0, 0, 0, 1, 1), ("2024-02-01", 1, 1, 0, 1, 0)]
    assert trends.monthly_casualty_trend(units.limit(0)).collect() == []


def test_double_reports_lie_within_seven_days(units):
    assert as_bag(vehicles.double_reported_crashes(units).collect()) == [(1, 2, 1)]


def test_injury_odds_of_one_term():
    # 30 of 40 unbelted and 20 of 60 belted are injured: the odds ratio is 3 / 0.5
    found = {term: values for term, *values in trends.injury_odds([(1, 0, 0, 30, 40, 30), (0, 0, 0, 30, 60, 20)])}
    error = 1.96 * math.sqrt(1 / 30 + 1 / 10 + 1 / 20 + 1 / 40)
    assert found["unbelted"][0] == pytest.approx(6, rel=1e-6)
    assert found["driver"][0] == pytest.approx(1)
    assert found["unbelted"][2] == pytest.approx(6 * math.exp(error), rel=1e-2)


def test_alerts_are_raised_once_across_restarts(spark, odd, tmp_path):
    reports = load_table(spark, odd, "units")
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    for part in reports.randomSplit([1.0, 1.0], 7):
        part.write.mode("append").parquet(landing)
        start_fatal_crash_alerts(spark, landing, out, checkpoint)
    fatal = reports.where("DEATH_CNT > 0").select("CRASH_ID").distinct()
    assert as_bag(spark.read.parquet(out).collect()) == as_bag(fatal.collect())


def test_digests_tell_null_from_empty_and_microseconds(spark):
    at = day("2023-01-01")
    rows = [(1, "", at), (1, None, at), (1, None, at), (1, "", at + datetime.timedelta(microseconds=1))]
    assert dedup_stream(spark.createDataFrame(rows, "a int, b string, t timestamp")).count() == 3
