"""Typing crash tables by column name."""

from __future__ import annotations

import pytest

from crashlens.schema import REQUIRED_COLUMNS, TABLE_COLUMNS, MissingColumnsError, conform, ddl


def test_conform_binds_by_name_ignoring_case_and_drops_extras(spark):
    # Made-up rows with columns out of order, in mixed case, plus an extra column.
    df = spark.createDataFrame(
        [("x", "NONE", "17"), ("y", " none ", "not a number")],
        "note string, damaged_property string, Crash_Id string",
    )
    got = conform(df, "damages")
    assert got.columns == ["CRASH_ID", "DAMAGED_PROPERTY"]
    assert dict(got.dtypes) == {"CRASH_ID": "bigint", "DAMAGED_PROPERTY": "string"}
    assert [tuple(r) for r in got.collect()] == [(17, "NONE"), (None, " none ")]


def test_conform_names_every_missing_required_column(spark):
    df = spark.createDataFrame([(1, 2)], "CRASH_ID bigint, UNIT_NBR int")
    with pytest.raises(MissingColumnsError) as err:
        conform(df, "charges")
    assert "CHARGE" in str(err.value)
    with pytest.raises(MissingColumnsError) as err:
        conform(df, "units")
    for name in ("VIN", "VEH_MAKE_ID", "DEATH_CNT"):
        assert name in str(err.value)


def test_every_required_column_is_declared():
    for table, required in REQUIRED_COLUMNS.items():
        declared = {name for name, _ in TABLE_COLUMNS[table]}
        assert set(required) <= declared, table


def test_declared_schema_matches_the_delivered_tables(spark, odd):
    for table in TABLE_COLUMNS:
        delivered = spark.read.parquet(f"{odd}/{table}.parquet")
        assert [f"{n} {t}" for n, t in delivered.dtypes] == ddl(table).split(", "), table
