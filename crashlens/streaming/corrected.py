"""Running casualty totals that count every unit once, by its latest report.

The state holds one report per unit.  When a later report arrives, the unit's old figures are
taken back and the new ones added, also if the vehicle's make was amended; older reports and
copies change nothing.  State is never dropped, since a report may be amended years later.
The units of a range of crash numbers share one entry of the state, so a micro-batch costs one
call per range that it touches, not one per unit.

Each micro-batch adds its corrections up per make and writes them to a folder of its own, so
the answer is the sum of few small rows.  A batch that is repeated after a failure writes the
same folder again, and no unit is lost or counted twice.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from crashlens.streaming.running import read_report_stream

RANGE_CRASHES = 1000
_REPORTS = "reports string"  # JSON: a list per unit, with the columns of _REPORT
_REPORT = ("crash", "unit", "at", "deaths", "injuries", "make")
_CORRECTION = "VEH_MAKE_ID string, units long, deaths long, injuries long"
MEASURES = ("units", "deaths", "injuries")


def _rank(report: tuple) -> tuple:
    """A report with a larger rank replaces another: received later, or at the same time with
    more deaths, then more injuries (NULL below any number)."""
    return tuple((value is not None, value or 0) for value in report[:3])


def _later(new: tuple, old: tuple | None) -> bool:
    """Whether a report replaces another; of equal ranks, the make that comes first wins (NULL last)."""
    if old is None:
        return True
    if new[:3] != old[:3]:
        return _rank(new) > _rank(old)
    return new[3] is not None and (old[3] is None or new[3] < old[3])


def whole_numbers(column: pd.Series) -> list[int | None]:
    """A column's values as Python numbers, None for NULL."""
    return [None if pd.isna(value) else int(value) for value in column.tolist()] if column.hasnans else column.tolist()


def _corrections(key: tuple, arriving: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What the arriving reports of a range of crashes change in the totals of their makes."""
    latest = {(crash, unit): tuple(report) for crash, unit, *report in json.loads(state.get[0])} if state.exists else {}
    replaced: dict[tuple, tuple | None] = {}
    for frame in arriving:
        numbers = [whole_numbers(frame[name]) for name in _REPORT[:-1]]
        for crash, unit, *report in zip(*numbers, frame["make"].tolist(), strict=True):
            known = latest.get((crash, unit))
            if _later(tuple(report), known):
                replaced.setdefault((crash, unit), known)
                latest[crash, unit] = tuple(report)
    if not replaced:
        return
    state.update((json.dumps([(*unit, *report) for unit, report in latest.items()]),))
    changes: dict[str | None, list[int]] = {}
    for unit, before in replaced.items():
        for report, sign in ((latest[unit], 1), (before, -1)):
            if report:
                sums = changes.setdefault(report[3], [0, 0, 0])
                for i, value in enumerate((1, report[1] or 0, report[2] or 0)):
                    sums[i] += sign * value
    yield pd.DataFrame([(make, *sums) for make, sums in changes.items()], columns=["VEH_MAKE_ID", *MEASURES])


def casualty_corrections(units: DataFrame) -> DataFrame:
    """The stream of changes to the totals per make that a stream of units rows brings."""
    reports = units.select(
        F.floor(F.col("CRASH_ID") / RANGE_CRASHES).alias("crash_range"), F.pmod("CRASH_ID", F.lit(RANGE_CRASHES)).alias("crash"),
        F.col("UNIT_NBR").alias("unit"), F.unix_micros("RPT_TS").alias("at"), F.col("DEATH_CNT").cast("long").alias("deaths"),
        F.col("TOT_INJRY_CNT").cast("long").alias("injuries"), F.col("VEH_MAKE_ID").alias("make"))
    return reports.groupBy("crash_range").applyInPandasWithState(
        _corrections, _CORRECTION, _REPORTS, "append", GroupStateTimeout.NoTimeout)


def start_corrected_casualties(spark: SparkSession, landing: str, target: str, checkpoint: str, *, once: bool = True,
                               max_files_per_trigger: int | None = None, trigger_seconds: int | None = None) -> StreamingQuery:
    """Start adding each micro-batch's corrections to ``target``, a folder of its own per batch.

    With ``once`` it processes what has arrived and stops."""
    def write(batch: DataFrame, batch_id: int) -> None:
        sums = batch.groupBy("VEH_MAKE_ID").agg(*(F.sum(name).alias(name) for name in MEASURES))
        sums.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    stream = read_report_stream(spark, landing, "units", max_files_per_trigger)
    writer = casualty_corrections(stream).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    elif trigger_seconds:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def corrected_casualties(spark: SparkSession, target: str) -> DataFrame:
    """Units, deaths and injuries per make, from the corrections written so far."""
    written = spark.read.schema(f"{_CORRECTION}, batch long").parquet(target)
    return written.groupBy("VEH_MAKE_ID").agg(*(F.sum(name).alias(name) for name in MEASURES)).where("units > 0")
