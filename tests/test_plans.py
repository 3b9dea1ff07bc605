"""Physical-plan checks: the crash answers stay on built-in JVM operators, never pair
every row with every row, push filters into the scan, and broadcast only bounded
top lists."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from crashlens import jobs
from crashlens.plans import analyses, steps


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


# Jobs that write tables or reports, or iterate, when called; their plans are checked
# through the plans they are built from.
_RUNS_WHEN_CALLED = {"latest_unit_reports", "csv_sink", "crash_report_batch", "vin_linked_crash_groups", "merged_reports_by_partition"}


def _all_jobs():
    return {
        name: job for name, job in vars(jobs).items()
        if callable(job) and not name.startswith("_") and getattr(job, "__module__", "") == jobs.__name__
        and name not in _RUNS_WHEN_CALLED
    }


@pytest.mark.parametrize("name", sorted(_all_jobs()))
def test_no_python_and_no_cartesian(spark, sf001, name):
    plan = _plan(_all_jobs()[name](spark, sf001))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, f"{name}: {banned}"


def test_filters_reach_the_scan(spark, sf001):
    df = jobs.fatal_no_airbag_makes(spark, sf001)
    formatted = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert re.search(r"PushedFilters: \[.*GreaterThan\(DEATH_CNT,0\)", formatted)
    assert re.search(r"PushedFilters: \[.*EqualTo\(PRSN_AIRBAG_ID,NOT DEPLOYED\)", formatted)
    # Column pruning: the person scan reads only the join keys and the airbag column.
    assert re.search(r"ReadSchema: struct<CRASH_ID:bigint,UNIT_NBR:int,PRSN_AIRBAG_ID:string>", formatted)


def _window_is_partitioned(line: str) -> bool:
    # Partition expressions come first in windowspecdefinition(...) and carry no sort
    # direction; an unpartitioned window starts with an ordering or the frame.
    first = line.split("windowspecdefinition(", 1)[1].split(", ", 1)[0]
    return not (first.startswith("specifiedwindowframe") or " ASC " in f"{first} " or " DESC " in f"{first} ")


def test_windows_are_partitioned_or_bounded(spark, sf001):
    for name, job in _all_jobs().items():
        lines = _plan(job(spark, sf001)).splitlines()
        for i, line in enumerate(lines):
            if "Window [" in line and "windowspecdefinition(" in line:
                # An unpartitioned window may only number the rows a top-k kept.
                assert _window_is_partitioned(line) or "TakeOrderedAndProject" in lines[i + 1], name


def test_a_unit_with_most_rows_is_split_in_any_session(spark):
    """Both joins of units, people and charges split a hot unit, without a session setting for it."""
    session = spark.newSession()
    for key, value in {"autoBroadcastJoinThreshold": "-1", "adaptive.advisoryPartitionSizeInBytes": "4k",
                       "adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k", "shuffle.partitions": "16"}.items():
        session.conf.set(f"spark.sql.{key}", value)
    unit = F.when(F.col("id") % 2 == 0, 6).otherwise(F.col("id"))  # half of all people are in unit 6
    people = session.range(0, 20_000, 1, 8).select(
        unit.alias("CRASH_ID"), (unit % 7).cast("int").alias("UNIT_NBR"), F.uuid().alias("DRVR_LIC_TYPE_ID"))
    ids = session.range(20_000).where("id % 2 = 1 OR id = 6")
    units = ids.select(F.col("id").alias("CRASH_ID"), (F.col("id") % 7).cast("int").alias("UNIT_NBR"), F.uuid().alias("VEH_MAKE_ID"))
    charges = units.withColumnRenamed("VEH_MAKE_ID", "CHARGE")
    joined = steps.join_three_way(units, people, charges)
    assert len(joined.collect()) == 20_000
    assert _plan(joined).count("SortMergeJoin(skew=true)") == 2
