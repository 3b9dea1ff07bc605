"""The bucketed layout: same answers as the plain tables, and no shuffle of the big
tables under the unit-key joins."""

from __future__ import annotations

import tempfile

import pytest

from crash_rows import as_bag, rows
from crashlens.plans import analyses, batch, breakdowns
from crashlens.schema import CRASH_TABLES
from crashlens.sources import load_table
from crashlens.sources.layout import load_bucketed_layout, write_bucketed_layout


@pytest.fixture(scope="module")
def layout(spark, odd):
    database = "crashlens_layout_test"
    location = tempfile.mkdtemp(prefix="crashlens-layout-")
    tables = {name: load_table(spark, odd, name) for name in CRASH_TABLES}
    write_bucketed_layout(tables, database, 8, f"{location}/{database}.db")
    return database


def test_answers_equal_plain_tables(spark, odd, layout):
    bucketed = load_bucketed_layout(spark, layout)
    plain = {name: load_table(spark, odd, name) for name in CRASH_TABLES}
    for name, (fn, reads, _) in analyses.ANALYSES.items():
        got = fn(*[bucketed[t] for t in reads]).collect()
        want = fn(*[plain[t] for t in reads]).collect()
        if name == "top_ethnicity_by_body_style":
            assert as_bag(got) == as_bag(want), name
        else:
            assert rows(got) == rows(want), name


def test_unit_key_joins_do_not_shuffle_big_tables(spark, layout):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        t = load_bucketed_layout(spark, layout, ["units", "primary_person", "charges"])
        df = breakdowns.speeding_make_counts(t["units"], t["primary_person"], t["charges"])
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    # Only the per-make total and the two top lists shuffle; nothing on the unit key.
    assert exchanges and not any("CRASH_ID" in line for line in exchanges)


def test_batch_reads_the_layout(spark, odd, layout):
    inputs = {name: f"`{layout}`.`{name}`" for name in CRASH_TABLES}
    out = tempfile.mkdtemp(prefix="crashlens-layout-out-")
    got = batch.run_report_batch(spark, inputs, batch.default_outputs(out), fmt="table").collect()
    plain = batch.report_batch_from_folder(spark, odd, tempfile.mkdtemp(prefix="crashlens-plain-out-")).collect()
    assert as_bag(got) == as_bag(plain)


def test_layout_command_line(spark, odd):
    from crashlens.sources.layout import main

    location = tempfile.mkdtemp(prefix="crashlens-layout-cli-")
    assert main(["--tables-dir", odd, "--database", "crashlens_layout_cli", "--buckets", "4",
                 "--location", f"{location}/db"]) == 0
    units = spark.table("crashlens_layout_cli.units")
    assert units.count() == load_table(spark, odd, "units").count()
    bucket_spec = spark.sql("DESCRIBE TABLE EXTENDED crashlens_layout_cli.units").where("col_name = 'Num Buckets'")
    assert bucket_spec.collect()[0].data_type == "4"
