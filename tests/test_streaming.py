"""Stream jobs: final answers equal the batch answers, and a restart with the same
checkpoint neither loses nor double-counts rows."""

from __future__ import annotations

import tempfile

from crash_rows import as_bag
from crashlens.plans import analyses, steps
from crashlens.sources import load_table
from crashlens.streaming.corrected import corrected_casualties, start_corrected_casualties
from crashlens.streaming.ingest import ingest_distinct_units
from crashlens.streaming.pairs import start_unit_person_pairs
from crashlens.streaming.running import keep_alcohol_zip_counts, keep_casualty_totals
from pyspark.sql import functions as F


def _split(df, parts: int, seed: int = 7):
    return df.randomSplit([1.0] * parts, seed)


def _paths():
    root = tempfile.mkdtemp(prefix="crashlens-stream-")
    return f"{root}/landing", f"{root}/out", f"{root}/checkpoint"


def test_casualty_totals_survive_restart(spark, odd):
    units = load_table(spark, odd, "units")
    landing, out, ckpt = _paths()
    first, second, third = _split(units, 3)
    first.write.mode("append").parquet(landing)
    keep_casualty_totals(spark, landing, out, ckpt)
    second.write.mode("append").parquet(landing)
    third.write.mode("append").parquet(landing)
    # Restart: same checkpoint, two new files arrive one per micro-batch.
    got = keep_casualty_totals(spark, landing, out, ckpt, max_files_per_trigger=1)
    assert as_bag(got.collect()) == as_bag(steps.group_multi_sum(units).collect())
    # Running again with nothing new changes nothing.
    assert as_bag(keep_casualty_totals(spark, landing, out, ckpt).collect()) == as_bag(got.collect())


def test_alcohol_zip_stream_equals_batch(spark, odd):
    units = load_table(spark, odd, "units")
    people = load_table(spark, odd, "primary_person")
    landing, out, ckpt = _paths()
    people.repartition(3).write.parquet(landing)
    got = keep_alcohol_zip_counts(spark, landing, units, out, ckpt, max_files_per_trigger=1)
    assert as_bag(got.collect()) == as_bag(analyses.alcohol_zip_pairs(units, people).collect())


def test_dedup_ingest_adds_no_copy_on_restart(spark, odd):
    units = load_table(spark, odd, "units")
    landing, out, ckpt = _paths()
    first, second = _split(units, 2)
    first.write.mode("append").parquet(landing)
    ingest_distinct_units(spark, landing, out, ckpt)
    # Re-send the first half again, plus the second half.
    first.write.mode("append").parquet(landing)
    second.write.mode("append").parquet(landing)
    got = ingest_distinct_units(spark, landing, out, ckpt, max_files_per_trigger=1)
    assert as_bag(got.collect()) == as_bag(units.distinct().collect())


def test_amended_reports_take_old_figures_back(spark, tmp_path):
    columns = "CRASH_ID long, UNIT_NBR int, VEH_MAKE_ID string, TOT_INJRY_CNT int, DEATH_CNT int, day int"
    batches = [
        [(1, 1, "A", 1, 0, 3), (1, 2, "A", None, None, 1), (2, 1, None, 2, 1, 1)],
        [(1, 1, "B", 4, 1, 5), (1, 1, "A", 9, 9, 2), (2, 1, None, 2, 1, 1)],  # amended to another make; an older report; a copy
        [(1, 2, "A", 0, 0, 1), (1, 1, "B", 4, 2, 5), (2, 1, "C", 2, 1, 1)],  # same times: more deaths, then injuries, then the first make
    ]
    expected = [[(None, 1, 1, 2), ("A", 2, 0, 1)], [(None, 1, 1, 2), ("A", 1, 0, 0), ("B", 1, 1, 4)],
                [("A", 1, 0, 0), ("B", 1, 2, 4), ("C", 1, 1, 2)]]
    landing, out, ckpt = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    for rows, answer in zip(batches, expected, strict=True):
        reports = spark.createDataFrame(rows, columns).withColumn("RPT_TS", F.make_timestamp(F.lit(2024), F.lit(1), "day", F.lit(0), F.lit(0), F.lit(0)))
        reports.drop("day").write.mode("append").parquet(landing)
        start_corrected_casualties(spark, landing, out, ckpt)  # each time a restart with the same checkpoint
        assert as_bag(corrected_casualties(spark, out).collect()) == as_bag(answer)
    start_corrected_casualties(spark, landing, out, ckpt)
    assert as_bag(corrected_casualties(spark, out).collect()) == as_bag(expected[-1])


def test_units_of_a_crash_range_share_one_state_entry(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    for deaths in (0, 1):
        spark.range(5000, 5400).select(
            F.col("id").alias("CRASH_ID"), F.lit(1).alias("UNIT_NBR"), F.lit("A").alias("VEH_MAKE_ID"), F.lit(None).cast("int").alias("TOT_INJRY_CNT"),
            F.when(F.col("id") % 4 == 0, deaths).alias("DEATH_CNT"), F.timestamp_seconds(F.lit(deaths)).alias("RPT_TS")).write.mode("append").parquet(landing)
        query = start_corrected_casualties(spark, landing, out, ckpt)
        assert query.recentProgress[0].stateOperators[0].numRowsTotal == 1
        assert as_bag(corrected_casualties(spark, out).collect()) == [("A", 400, 100 * deaths, 0)]


def test_pairs_come_once_whichever_side_is_first(spark, odd, tmp_path):
    units = load_table(spark, odd, "units").where("CRASH_ID % 8 = 0")
    people = load_table(spark, odd, "primary_person").where("CRASH_ID % 8 = 0")
    first, late = _split(units, 2)
    early, last = _split(people, 2)
    roads = [str(tmp_path / name) for name in ("units", "people")]
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    for left, right in [(first, last.limit(0)), (late.limit(0), early), (late.union(first), last.union(early))]:
        left.write.mode("append").parquet(roads[0])
        right.write.mode("append").parquet(roads[1])
        start_unit_person_pairs(spark, *roads, out, ckpt)  # each time a restart with the same checkpoint
    want = units.distinct().join(people.distinct(), ["CRASH_ID", "UNIT_NBR"]).select(
        "CRASH_ID", "UNIT_NBR", "VEH_BODY_STYL_ID", "PRSN_NBR", "PRSN_INJRY_SEV_ID", units["RPT_TS"], people["RPT_TS"])
    assert as_bag(spark.read.parquet(out).collect()) == as_bag(want.collect())


def test_pairs_of_a_crash_range_share_one_state_entry(spark, tmp_path):
    landings = [str(tmp_path / name) for name in ("units", "people")]
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    crashes = spark.range(5000, 5300).select(F.col("id").alias("CRASH_ID"), F.lit(1).alias("UNIT_NBR"), F.timestamp_seconds("id").alias("RPT_TS"))
    units = crashes.select("*", F.lit(None).cast("string").alias("VEH_BODY_STYL_ID"), F.lit("X").alias("VEH_MAKE_ID"))
    swapped = crashes.select("*", F.lit("X").alias("VEH_BODY_STYL_ID"), F.lit(None).cast("string").alias("VEH_MAKE_ID"))
    people = crashes.select("*", F.lit(None).cast("int").alias("PRSN_NBR"), F.lit("A").alias("PRSN_INJRY_SEV_ID"))
    for left, right, pairs in [(units, people.limit(0), 0), (units.limit(0), people, 300), (swapped.union(units), people, 600)]:
        left.write.mode("append").parquet(landings[0])
        right.write.mode("append").parquet(landings[1])
        query = start_unit_person_pairs(spark, *landings, out, ckpt)
        assert [operator.numRowsTotal for operator in query.recentProgress[0].stateOperators] == [1]
        assert spark.read.parquet(out).count() == pairs
    assert spark.read.parquet(out).where("PRSN_NBR IS NULL AND unit_received = timestamp_seconds(CRASH_ID)").count() == 600


def test_command_line_runs_each_job_once(spark, odd):
    from crashlens.streaming.__main__ import main

    units = load_table(spark, odd, "units")
    people = load_table(spark, odd, "primary_person")
    root = tempfile.mkdtemp(prefix="crashlens-stream-cli-")
    units.repartition(2).write.parquet(f"{root}/units_landing")
    people.repartition(2).write.parquet(f"{root}/people_landing")
    units.write.parquet(f"{root}/units.parquet")
    for job, landing in [("casualty-totals", "units_landing"), ("daily-reports", "units_landing"),
                         ("alcohol-zips", "people_landing"), ("ingest-units", "units_landing"),
                         ("corrected-casualties", "units_landing"), ("unit-people", "units_landing")]:
        args = [job, "--landing", f"{root}/{landing}", "--target", f"{root}/{job}-out",
                "--checkpoint", f"{root}/{job}-ckpt", "--units", f"{root}/units.parquet",
                "--people-landing", f"{root}/people_landing"]
        assert main(args) == 0
    read = spark.read.parquet
    assert as_bag(read(f"{root}/casualty-totals-out").collect()) == as_bag(steps.group_multi_sum(units).collect())
    assert read(f"{root}/daily-reports-out").agg(F.sum("unit_rows")).collect()[0][0] == units.count()
    assert as_bag(read(f"{root}/alcohol-zips-out").collect()) == as_bag(
        analyses.alcohol_zip_pairs(units, people).collect())
    assert read(f"{root}/ingest-units-out").count() == units.distinct().count()
    pairs = units.distinct().join(people.distinct(), ["CRASH_ID", "UNIT_NBR"])
    assert read(f"{root}/unit-people-out").count() == pairs.count()
    units_counted = corrected_casualties(spark, f"{root}/corrected-casualties-out").agg(F.sum("units")).first()[0]
    assert units_counted == units.select("CRASH_ID", "UNIT_NBR").distinct().count()
