"""Single steps on a few made-up rows with NULLs, repeats, ties and spelling variants; every
expected row is worked out by hand."""

from __future__ import annotations

import pytest

from crash_rows import as_bag, rows
from crashlens.plans import steps

UNITS = [
    # crash, unit, VIN, make, style, colour, plate state, damage 1, damage 2, insurance, factor 1, factor 2, injured, killed
    (1, 1, "V1", "FORD", "PICKUP", "RED", "TX", "DAMAGED 5", None, "NA", "ALCOHOL", None, 1, 0),
    (1, 1, "V1", "FORD", "PICKUP", "RED", "TX", "DAMAGED 5", None, "NA", "ALCOHOL", None, 1, 0),
    (1, 2, None, "BMW", "Motorcycle", "red", "TX", "damaged 4 x 9", "DAMAGED 6", "LIABILITY", None, "HAD ALCOHOL", None, 2),
    (2, 1, None, None, "POLICE MOTORCYCLE", None, None, None, None, None, "alcohol", None, 3, None),
    (3, 1, "V2", "BMW", None, "NA", "LA", "NO DAMAGE", "NA", "NA", "NA", "NA", 0, 0),
    (3, 2, "", "AUDI", "NA", "BLU", "LA", "", "DAMAGED 7 HIGHEST", None, None, None, 2, 1),
]
PEOPLE = [
    # crash, unit, person, gender, licence type, licence state, ZIP, ethnicity, killed
    (1, 1, 1, "MALE", "DRIVER LICENSE", "Texas", "75001", "WHITE", 3),
    (1, 1, 2, "FEMALE", None, "Texas", None, "BLACK", 0),
    (1, 2, 1, "Male", "driver license", "Texas", "NA", "WHITE", None),
    (2, 1, 1, None, "UNLICENSED", None, "", None, 0),
    (9, 1, 1, "MALE", "COMMERCIAL DRIVER LIC.", "Iowa", "75001", "ASIAN", 0),
]
CHARGES = [(1, 1, "SPEEDING"), (1, 1, None), (2, 1, "speeding"), (2, 1, "SPEED"), (2, 1, "SPEED"), (9, 1, "")]


@pytest.fixture(scope="module")
def units(spark):
    return spark.createDataFrame(UNITS, (
        "CRASH_ID long, UNIT_NBR int, VIN string, VEH_MAKE_ID string, VEH_BODY_STYL_ID string, VEH_COLOR_ID string, VEH_LIC_STATE_ID string, "
        "VEH_DMAG_SCL_1_ID string, VEH_DMAG_SCL_2_ID string, FIN_RESP_TYPE_ID string, CONTRIB_FACTR_1_ID string, CONTRIB_FACTR_2_ID string, "
        "TOT_INJRY_CNT int, DEATH_CNT int"))


@pytest.fixture(scope="module")
def people(spark):
    return spark.createDataFrame(PEOPLE, (
        "CRASH_ID long, UNIT_NBR int, PRSN_NBR int, PRSN_GNDR_ID string, DRVR_LIC_TYPE_ID string, DRVR_LIC_STATE_ID string, DRVR_ZIP string, "
        "PRSN_ETHNICITY_ID string, DEATH_CNT int"))


@pytest.fixture(scope="module")
def charges(spark):
    return spark.createDataFrame(CHARGES, "CRASH_ID long, UNIT_NBR int, CHARGE string")


def _keys(df) -> list[tuple]:
    return sorted(tuple(r)[:2] for r in df.collect())


def test_unit_filters(units):
    assert _keys(steps.filter_threshold(units)) == [(1, 2), (3, 2)]
    assert _keys(steps.filter_not_in(units)) == [(1, 1), (1, 1), (1, 2), (2, 1)]
    assert _keys(steps.filter_not_contains(units)) == [(1, 1), (1, 1), (1, 2), (3, 2)]
    assert _keys(steps.filter_any_contains(units)) == [(1, 1), (1, 1), (1, 2)]


def test_people_and_charge_filters(people, charges):
    assert _keys(steps.filter_equals(people)) == [(1, 1), (9, 1)]
    assert _keys(steps.filter_not_equals(people)) == [(1, 1), (1, 2), (9, 1)]
    assert _keys(steps.filter_in(people)) == [(1, 1), (9, 1)]
    assert _keys(steps.drop_nulls(people)) == [(1, 1), (1, 2), (2, 1), (9, 1)]
    assert _keys(steps.filter_contains(charges)) == [(1, 1), (2, 1), (2, 1)]


def test_derived_columns_and_label_functions(units):
    def last(df) -> list:
        return [r[-1] for r in df.collect()]

    assert last(steps.derive_columns(units)) == [False, False, True, True, None, False]
    assert last(steps.upper_case(units)) == ["PICKUP", "PICKUP", "MOTORCYCLE", "POLICE MOTORCYCLE", None, "NA"]
    assert last(steps.extract_digits(units)) == ["5", "5", "4", None, "", ""]
    assert last(steps.lenient_int_cast(units)) == [None, None, 6, None, None, 7]
    assert last(steps.add_measures(units)) == [1, 1, None, None, 0, 3]


def test_groupings(units, people):
    assert as_bag(steps.group_count(units).collect()) == as_bag([("RED", 2), ("red", 1), (None, 1), ("NA", 1), ("BLU", 1)])
    assert as_bag(steps.group_count_multi_key(people).collect()) == as_bag([
        ("Texas", "MALE", 1), ("Texas", "FEMALE", 1), ("Texas", "Male", 1), (None, None, 1), ("Iowa", "MALE", 1)])
    assert as_bag(steps.group_count_non_null(people).collect()) == as_bag([("Texas", 2), (None, 1), ("Iowa", 1)])
    assert as_bag(steps.group_multi_sum(units).collect()) == as_bag([("FORD", 2, 0), ("BMW", 0, 2), (None, 3, None), ("AUDI", 2, 1)])
    assert as_bag(steps.rename_columns(people).collect()) == as_bag([("75001", 2), (None, 1), ("NA", 1), ("", 1)])


def test_single_numbers(units):
    assert steps.count_distinct_with_null(units).collect() == [(4,)]  # V1, V2, the empty text, and NULL
    assert steps.global_sum(units).collect() == [(7,)]
    assert steps.scalar_result(units).collect() == [(6,)]
    assert len(steps.distinct_values(units).collect()) == 5


def test_rankings_and_ties(units, people):
    assert rows(steps.arg_max(units).collect())[0][0] == "BMW"  # as many rows as FORD, and first by name
    assert [r[0] for r in steps.rank_slice(units).collect()] == ["AUDI", None]
    assert [r[0] for r in steps.top_k(units).collect()][:2] == ["TX", "LA"]
    assert {tuple(r)[:2] for r in steps.top_per_group_with_ties(people).collect()} == {
        ("Texas", "MALE"), ("Texas", "FEMALE"), ("Texas", "Male"), (None, None), ("Iowa", "MALE")}
    ranked = steps.rank_in_group(units, people).collect()
    assert {(r["VEH_BODY_STYL_ID"], r["PRSN_ETHNICITY_ID"], r["style_rank"]) for r in ranked if r["VEH_BODY_STYL_ID"] == "PICKUP"} == {
        ("PICKUP", "WHITE", 1), ("PICKUP", "BLACK", 1)}


def test_joins_multiply_repeated_rows(units, people, charges):
    assert _keys(steps.join_composite_key(units, people)) == [(1, 1)] * 4 + [(1, 2), (2, 1)]
    assert _keys(steps.join_three_way(units, people, charges)) == [(1, 1)] * 8 + [(2, 1)] * 3
    assert _keys(steps.join_top_n_membership(units)) == [(1, 1), (1, 1), (1, 2), (3, 2)]
