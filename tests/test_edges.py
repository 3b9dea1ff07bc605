"""The ten answers on a handful of rows whose answers were worked out by hand, and on
empty tables.  The rows are made up for the test; an empty field is NULL."""

from __future__ import annotations

import csv
import io

import pytest

from crashlens.plans import analyses

UNITS = """CRASH_ID,UNIT_NBR,VIN,VEH_BODY_STYL_ID,VEH_MAKE_ID,VEH_COLOR_ID,VEH_LIC_STATE_ID,VEH_HNR_FL,CONTRIB_FACTR_1_ID,CONTRIB_FACTR_2_ID,VEH_DMAG_SCL_1_ID,VEH_DMAG_SCL_2_ID,FIN_RESP_TYPE_ID,TOT_INJRY_CNT,DEATH_CNT
1,1,V1,"PASSENGER CAR, 4-DOOR",FORD,RED,TX,Y,ALCOHOL,NA,DAMAGED 5,NA,POLICY,4,2
1,2,V2,MOTORCYCLE,HONDA,BLK,TX,N,ALCOHOL,NA,NO DAMAGE,NA,POLICY,4,1
2,1,,PICKUP,DODGE,NA,TX,Y,,ALCOHOL,NA,DAMAGED 6,NA,3,1
3,3,V4,Police Motorcycle,BMW,BLK,,N,ALCOHOL,,DAMAGED 4,INVALID VALUE,POLICY,,3
4,1,V1,PICKUP,TOYOTA,RED,NA,Y,NA,NA,DAMAGED 7 HIGHEST,,POLICY,2,0
5,1,V6,OTHER  (EXPLAIN IN NARRATIVE),KIA,WHI,OK,Y,NA,NA,DAMAGED 5,NA,NA,1,0
6,1,V7,,AUDI,WHI,OK,Y,ALCOHOL,NA,,,,9,
7,1,V8,VAN,BMW,BLK,TX,N,NA,NA,NA,NA,POLICY,0,0
"""

PEOPLE = """CRASH_ID,UNIT_NBR,PRSN_TYPE_ID,PRSN_GNDR_ID,PRSN_ETHNICITY_ID,PRSN_AIRBAG_ID,DEATH_CNT,DRVR_LIC_TYPE_ID,DRVR_LIC_STATE_ID,DRVR_ZIP
1,1,DRIVER,MALE,WHITE,NOT DEPLOYED,1,DRIVER LICENSE,Texas,01234
1,1,PASSENGER,MALE,BLACK,NOT DEPLOYED,1,NA,Texas,01234
1,2,DRIVER,MALE,HISPANIC,NA,1,UNLICENSED,Texas,76010
2,1,DRIVER,FEMALE,WHITE,NOT DEPLOYED,0,DRIVER LICENSE,Ohio,78521
2,1,PASSENGER,MALE,WHITE,DEPLOYED,1,NA,Texas,
3,3,DRIVER,MALE,,DEPLOYED,3,COMMERCIAL DRIVER LIC.,Ohio,75067
4,1,DRIVER,UNKNOWN,BLACK,DEPLOYED,0,DRIVER LICENSE,Ohio,78130
5,1,DRIVER,,WHITE,DEPLOYED,0,ID CARD,Ohio,78542
6,1,DRIVER,,WHITE,DEPLOYED,0,,Ohio,78542
"""

CHARGES = """CRASH_ID,UNIT_NBR,CHARGE
1,1,SPEEDING
1,1,UNSAFE SPEED
1,2,SPEEDING
2,1,SPEEDING
3,3,SPEEDING
4,1,SPEEDING
4,1,SPEEDING
4,1,UNSAFE SPEED
5,1,SPEEDING
6,1,
"""

DAMAGES = """CRASH_ID,DAMAGED_PROPERTY
1,NONE
1,NONE
2,NONE
3,NONE
5,NONE
6,FENCE
"""

_INTS = {"UNIT_NBR", "TOT_INJRY_CNT", "DEATH_CNT"}


def _frame(spark, text: str):
    reader = csv.reader(io.StringIO(text))
    header = next(reader)
    data = []
    for record in reader:
        values = []
        for name, raw in zip(header, record):
            value = None if raw == "" else raw
            if value is not None and name == "CRASH_ID":
                value = int(value)
            elif value is not None and name in _INTS:
                value = int(value)
            values.append(value)
        data.append(tuple(values))
    types = {"CRASH_ID": "bigint", **{c: "int" for c in _INTS}}
    schema = ", ".join(f"{c} {types.get(c, 'string')}" for c in header)
    return spark.createDataFrame(data, schema)


@pytest.fixture(scope="module")
def edge(spark):
    return {
        "units": _frame(spark, UNITS),
        "primary_person": _frame(spark, PEOPLE),
        "charges": _frame(spark, CHARGES),
        "damages": _frame(spark, DAMAGES),
    }


def _answer(edge, name):
    fn, reads, _ = analyses.ANALYSES[name]
    return [tuple(r) for r in fn(*[edge[t] for t in reads]).collect()]


def test_male_fatality_counts_one_row_not_summed(edge):
    # Crash 1 has three dead males on separate rows; only crash 3 has one row above 2.
    assert _answer(edge, "male_fatality_crashes") == [(1,)]


def test_two_wheeler_total_sums_unit_numbers_ignoring_case(edge):
    assert _answer(edge, "two_wheeler_total") == [(5,)]


def test_fatal_no_airbag_counts_pairs(edge):
    assert _answer(edge, "fatal_no_airbag_makes") == [("FORD",), ("DODGE",)]


def test_licensed_hit_and_run_counts_null_vin_once(edge):
    assert _answer(edge, "licensed_hit_and_run") == [(3,)]


def test_top_state_counts_person_rows(edge):
    assert _answer(edge, "top_state_non_female") == [("Texas",)]


def test_casualty_makes_listed_fifth_first(edge):
    assert _answer(edge, "casualty_makes_3_to_5") == [("TOYOTA",), ("BMW",), ("DODGE",)]


def test_top_ethnicity_keeps_ties_and_null(edge):
    assert sorted(_answer(edge, "top_ethnicity_by_body_style"), key=str) == sorted([
        ("MOTORCYCLE", "HISPANIC"),
        ("PASSENGER CAR, 4-DOOR", "BLACK"),
        ("PASSENGER CAR, 4-DOOR", "WHITE"),
        ("PICKUP", "WHITE"),
        ("Police Motorcycle", None),
    ], key=str)


def test_alcohol_zips_keep_leading_zero(edge):
    assert _answer(edge, "alcohol_top_zips") == [("01234", 2), ("75067", 1), ("78521", 1)]


def test_severe_damage_checks_insurance_on_first_scale_only(edge):
    assert _answer(edge, "severe_damage_no_property") == [(2,)]


def test_speeding_makes_count_triples(edge):
    assert _answer(edge, "speeding_top_makes") == [("TOYOTA",), ("FORD",)]


def test_empty_tables(spark, edge):
    empty = {name: df.limit(0) for name, df in edge.items()}
    expected = {
        "male_fatality_crashes": [(0,)],
        "two_wheeler_total": [(None,)],
        "licensed_hit_and_run": [(0,)],
        "severe_damage_no_property": [(0,)],
    }
    for name in analyses.ANALYSES:
        assert _answer(empty, name) == expected.get(name, []), name


def test_answers_do_not_depend_on_partitioning(edge):
    spread = {name: df.repartition(7) for name, df in edge.items()}
    for name in analyses.ANALYSES:
        before, after = _answer(edge, name), _answer(spread, name)
        if name == "top_ethnicity_by_body_style":
            before, after = sorted(before, key=str), sorted(after, key=str)
        assert before == after, name


def test_measures_behind_the_answers(edge):
    from crashlens.plans import breakdowns

    u, p, c, d = edge["units"], edge["primary_person"], edge["charges"], edge["damages"]

    def bag(df):
        return sorted((tuple(r) for r in df.collect()), key=str)

    # FORD: two people in the fatal unit with airbags not deployed; DODGE: one.
    assert bag(breakdowns.fatal_no_airbag_make_counts(u, p)) == [("DODGE", 1), ("FORD", 2)]
    # TOYOTA: one licence holder times three speeding charges; FORD: one holder times two.
    assert bag(breakdowns.speeding_make_counts(u, p, c)) == [("FORD", 2), ("TOYOTA", 3)]
    assert bag(breakdowns.alcohol_zip_counts(u, p)) == [("01234", 2), ("75067", 1), ("78521", 1)]
    assert bag(breakdowns.hit_and_run_licensed_vins(u, p)) == sorted([(None,), ("V1",), ("V6",)], key=str)
    assert bag(breakdowns.severe_no_property_crash_ids(u, d)) == [(1,), (2,)]
    assert bag(breakdowns.male_fatality_crash_ids(p)) == [(3, 3)]
    assert [tuple(r) for r in breakdowns.top_vehicle_colors(u).collect()] == [("BLK", 3), ("RED", 2), ("WHI", 2)]


def test_levels_beyond_the_int_range_count_as_above(spark):
    from crashlens.functions import level_above

    # Labels made up for the test.
    labels = ["DAMAGED 99999999999", "DAMAGED 05", "DAMAGED 4", "DAMAGED 000", "NO DAMAGE", None]
    df = spark.createDataFrame([(x,) for x in labels], "l string")
    assert [r[0] for r in df.select(level_above("l", 4)).collect()] == [True, True, False, False, None, None]


def test_vin_with_a_trailing_line_break_is_not_real(spark):
    from crashlens.functions.labels import is_real_vin

    df = spark.createDataFrame([("1HGCM82633A004352",), ("1HGCM82633A004352\n",)], "v string")
    assert [r[0] for r in df.select(is_real_vin("v")).collect()] == [True, False]


def test_estimate_counts_empty_text_and_null(spark):
    from crashlens.operators.sketches import approx_distinct_with_null

    df = spark.createDataFrame([("",), ("a",), (None,), ("a",)], "v string")
    assert approx_distinct_with_null(df, "v", "n").first()[0] == 3


def test_paths_that_name_one_folder_clash(spark, tmp_path):
    import os

    import pytest

    from crashlens.plans.batch import PathClashError, check_paths

    for other in (f"file://{tmp_path}/x", f"{tmp_path}/./x", f"{tmp_path}/x/", os.path.relpath(f"{tmp_path}/x")):
        with pytest.raises(PathClashError):
            check_paths({"units": f"{tmp_path}/x"}, {"a": other})


def test_a_person_reported_twice_counts_once_in_age_bands(spark):
    from crashlens.plans.safety import fatality_rate_by_age_band

    rows = [(1, 1, 1, 25, "KILLED"), (1, 1, 1, 25, "KILLED"), (1, 1, 2, 27, "NOT INJURED"), (2, 1, 1, 0, None)]
    people = spark.createDataFrame(rows, "CRASH_ID long, UNIT_NBR int, PRSN_NBR int, PRSN_AGE int, PRSN_INJRY_SEV_ID string")
    got = {tuple(r) for r in fatality_rate_by_age_band(people).collect()}
    assert got == {(20, 2, 1, 0.5), (None, 1, 0, 0.0)}
