"""CSV round trips, typed loading by header name, and the report batch."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from crash_rows import as_bag, duck
from crashlens.plans import batch
from crashlens.schema import MissingColumnsError
from crashlens.sources import (
    cut_large_files,
    load_table,
    read_csv_inferred,
    read_csv_report,
    read_csv_strings,
    read_csv_table,
    write_csv,
    write_csv_report,
)


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="crashlens-test-")


def test_report_round_trip_keeps_awkward_text(spark):
    # Values made up for the test: commas, quotes, outer spaces, empty text, NA, NULL.
    data = [("a, b", '"q"'), (" padded ", ""), ("NA", None), (None, "x"), ("01234", "tab\there"),
            ("two\nlines", "Ünïcödé")]
    df = spark.createDataFrame(data, "c1 string, c2 string")
    out = f"{_fresh()}/report"
    write_csv_report(df, out)
    assert len(glob.glob(f"{out}/*.csv")) == 1
    back = read_csv_report(spark, out, ["c1", "c2"])
    assert as_bag(back.collect()) == as_bag(data)


def test_text_that_looks_like_null_or_breaks_lines_survives(spark):
    # Values made up for the test.
    data = [("\\N",), ("a\nb",), ("a\rb",), ("a\\",), ("\\n",), ("\\s",), ("",), (None,)]
    df = spark.createDataFrame(data, "v string")
    path = f"{_fresh()}/report"
    write_csv_report(df, path)
    assert as_bag(read_csv_report(spark, path, ["v"]).collect()) == as_bag(data)


def test_one_column_null_row_survives(spark):
    df = spark.createDataFrame([(None,), ("",), ("z",)], "only string")
    out = f"{_fresh()}/report"
    write_csv_report(df, out)
    assert as_bag(read_csv_report(spark, out, ["only"]).collect()) == as_bag([(None,), ("",), ("z",)])


def test_overwrite_replaces_the_folder(spark):
    out = f"{_fresh()}/report"
    write_csv_report(spark.createDataFrame([("old",)] * 3, "v string").repartition(3), out)
    write_csv_report(spark.createDataFrame([("new",)], "v string"), out)
    assert [r.v for r in read_csv_report(spark, out, ["v"]).collect()] == ["new"]


def test_text_scan_and_typed_load_round_trip(spark, odd):
    units = load_table(spark, odd, "units")
    out = f"{_fresh()}/units_csv"
    reordered = units.select(*reversed(units.columns)).withColumn("EXTRA", F.lit("x"))
    reordered = reordered.withColumnRenamed("VIN", "vin")
    write_csv(reordered.repartition(3), out)
    strings = read_csv_strings(spark, out)
    assert all(t == "string" for _, t in strings.dtypes)
    typed = read_csv_table(spark, out, "units")
    assert typed.columns == units.columns
    assert as_bag(typed.collect()) == as_bag(units.collect())


def test_typed_load_names_missing_column(spark, odd):
    out = f"{_fresh()}/units_csv"
    write_csv(load_table(spark, odd, "units").drop("VEH_MAKE_ID", "VIN"), out)
    with pytest.raises(MissingColumnsError, match="VEH_MAKE_ID.*VIN|VIN.*VEH_MAKE_ID"):
        read_csv_table(spark, out, "units")


def test_typed_load_turns_bad_numbers_into_null(spark):
    out = f"{_fresh()}/damages_csv"
    # Made-up rows: a crash number that is not a number.
    write_csv(spark.createDataFrame([("12", "NONE"), ("x1", "FENCE")], "crash_id string, DAMAGED_PROPERTY string"), out)
    got = read_csv_table(spark, out, "damages").collect()
    assert sorted(got, key=str) == sorted([(12, "NONE"), (None, "FENCE")], key=str)


def test_batch_writes_ten_reports_matching_sql(spark, sf001):
    out = _fresh()
    rows = batch.report_batch_from_folder(spark, sf001, out).collect()
    for name in batch.ANALYSES:
        assert len(glob.glob(f"{out}/{name}/*.csv")) == 1, name
    expected = duck(sf001).execute(batch.CRASH_REPORT_BATCH_SQL).fetchall()
    assert as_bag(rows) == as_bag(expected)
    # A rerun rewrites the same reports.
    again = batch.report_batch_from_folder(spark, sf001, out).collect()
    assert as_bag(again) == as_bag(rows)


def test_batch_with_cached_inputs_gives_the_same_reports(spark, odd):
    inputs = {name: f"{odd}/{name}.parquet" for name in batch.CRASH_TABLES}
    kept = spark.sparkContext._jsc.sc().getPersistentRDDs().size()
    plain = batch.run_report_batch(spark, inputs, batch.default_outputs(_fresh())).collect()
    cached = batch.run_report_batch(spark, inputs, batch.default_outputs(_fresh()), cache_inputs=True).collect()
    assert as_bag(cached) == as_bag(plain)
    assert spark.sparkContext._jsc.sc().getPersistentRDDs().size() == kept


def test_batch_refuses_clashing_paths(spark, sf001):
    inputs = {name: f"{sf001}/{name}.parquet" for name in batch.CRASH_TABLES}
    with pytest.raises(batch.PathClashError):
        batch.run_report_batch(spark, inputs, batch.default_outputs(f"{sf001}/units.parquet"))
    outputs = batch.default_outputs(_fresh())
    outputs["two_wheeler_total"] = outputs["male_fatality_crashes"]
    with pytest.raises(batch.PathClashError):
        batch.run_report_batch(spark, inputs, outputs)


def test_batch_from_csv_input(spark, odd):
    folder = _fresh()
    for name in batch.CRASH_TABLES:
        write_csv(load_table(spark, odd, name), f"{folder}/{name}")
    inputs = {name: f"{folder}/{name}" for name in batch.CRASH_TABLES}
    got = batch.run_report_batch(spark, inputs, batch.default_outputs(f"{folder}/out"), fmt="csv").collect()
    assert as_bag(got) == as_bag(duck(odd).execute(batch.CRASH_REPORT_BATCH_SQL).fetchall())


def test_batch_cli_exits_non_zero_on_missing_column(spark, odd):
    folder = _fresh()
    for name in batch.CRASH_TABLES:
        df = load_table(spark, odd, name)
        if name == "charges":
            df = df.drop("CHARGE")
        df.write.parquet(f"{folder}/{name}.parquet")
    assert batch.main(["--tables-dir", folder, "--output-dir", f"{folder}/out"]) == 1
    assert not os.path.exists(f"{folder}/out")


def test_inferred_scan_types_columns_from_data(spark):
    out = f"{_fresh()}/inferred"
    # Made-up rows: a ZIP with a leading zero, which inference turns into a number.
    write_csv(spark.createDataFrame([(1, "01234", "x"), (2, "77001", None)], "a bigint, zip string, t string"), out)
    df = read_csv_inferred(spark, out)
    assert dict(df.dtypes) == {"a": "int", "zip": "int", "t": "string"}
    assert sorted(r.zip for r in df.collect()) == [1234, 77001]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("largest", [60, 250])
def test_large_files_with_line_breaks_are_read_by_many_tasks(spark, tmp_path, line_end, largest):
    # Rows made up for the test: breaks, quotes and commas in values, and a value longer than a range.
    values = ['"a\nb"', '"say ""no"",\n""yes"""', '5" pipe', '"\n"', '""', '"""\n"""', r'"\N"', "", '"x,\n1,y"', "plain",
              '"' + "long, \n" * 40 + '"', '"id\nno"']
    for file in range(2):
        rows = [f"{file * 100 + i},{v},{i % 3}" for i, v in enumerate(values * 3)]
        text = line_end.join(['"id\nno",v,w', *rows]) + line_end
        (tmp_path / f"{file}.csv").write_text(text, encoding="utf-8", newline="")
    path = str(tmp_path)
    cut = cut_large_files(spark, path, largest)
    assert len(glob.glob(f"{cut}/part-*")) > 10
    assert cut_large_files(spark, path) == path
    whole, ranges = (read_csv_strings(spark, p, multi_line=True) for p in (path, cut))
    assert whole.columns == ranges.columns and whole.count() == 72
    assert as_bag(ranges.collect()) == as_bag(whole.collect())
