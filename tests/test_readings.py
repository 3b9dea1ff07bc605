"""The questions read as asked, on rows the tests build, with answers worked out by hand.
All rows are made up for the test."""

from __future__ import annotations

from crash_rows import as_bag
from crashlens.plans import readings

PEOPLE = "CRASH_ID bigint, UNIT_NBR int, PRSN_NBR int, PRSN_TYPE_ID string, PRSN_GNDR_ID string, DEATH_CNT int, DRVR_LIC_STATE_ID string"


def test_male_deaths_are_added_per_crash(spark):
    rows = [
        (1, 1, 1, "DRIVER", "MALE", 1, "Texas"), (1, 1, 2, "PASSENGER", "MALE", 1, "Texas"),
        (1, 2, 1, "DRIVER", "MALE", 1, "Texas"),                      # crash 1: 1+1+1 = 3
        (2, 1, 1, "DRIVER", "MALE", 2, "Ohio"), (2, 1, 1, "DRIVER", "MALE", 2, "Ohio"),  # exact copy counts once
        (3, 1, 1, "DRIVER", "MALE", 2, None), (3, 1, 2, "PASSENGER", "MALE", None, None),
        (3, 1, 3, "PASSENGER", "FEMALE", 5, None),                   # crash 3: 2, female deaths ignored
        (4, 1, 1, "DRIVER", "MALE", 3, "Iowa"), (4, 1, 1, "DRIVER", "Male", 3, "Iowa"),
    ]
    got = readings.male_deaths_summed_per_crash(spark.createDataFrame(rows, PEOPLE)).collect()
    assert as_bag(got) == as_bag([(1, 3), (4, 3)])


def test_crashes_without_females_count_once_per_state(spark):
    rows = [
        (1, 1, 1, "DRIVER", "MALE", 0, "Texas"), (1, 2, 1, "DRIVER", "MALE", 0, "Ohio"),
        (1, 2, 2, "PASSENGER", "MALE", 0, "Ohio"),
        (2, 1, 1, "DRIVER", "MALE", 0, "Texas"), (2, 1, 2, "PASSENGER", "FEMALE", 0, "Texas"),
        (3, 1, 1, "DRIVER", None, 0, None),
        (4, 1, 1, "DRIVER", "Female", 0, "Texas"),
    ]
    got = readings.crashes_without_females_by_state(spark.createDataFrame(rows, PEOPLE)).collect()
    assert as_bag(got) == as_bag([("Texas", 2), ("Ohio", 1), (None, 1)])


def test_two_wheeler_units_count_once(spark):
    units = spark.createDataFrame(
        [(1, 1, "MOTORCYCLE"), (1, 1, "MOTORCYCLE"), (1, 1, "Motorcycle "), (2, 1, "POLICE MOTORCYCLE"),
         (3, 1, "PICKUP"), (4, 1, None)],
        "CRASH_ID bigint, UNIT_NBR int, VEH_BODY_STYL_ID string")
    assert readings.two_wheeler_unit_count(units).collect()[0][0] == 2


def test_insured_severe_crashes_without_other_property(spark):
    units = spark.createDataFrame(
        [(1, "POLICY", "DAMAGED 5", None), (2, "POLICY", "DAMAGED 7 HIGHEST", "NA"),
         (3, "POLICY", "DAMAGED 6", None), (4, "NA", "DAMAGED 9", "DAMAGED 9"),
         (5, "BOND", None, "DAMAGED 6"), (6, "POLICY", "damaged 05", None), (7, None, "DAMAGED 7", None)],
        "CRASH_ID bigint, FIN_RESP_TYPE_ID string, VEH_DMAG_SCL_1_ID string, VEH_DMAG_SCL_2_ID string")
    damages = spark.createDataFrame(
        [(1, "NONE"), (3, "NONE"), (3, "FENCE"), (6, None), (6, "NONE")],
        "CRASH_ID bigint, DAMAGED_PROPERTY string")
    # Crashes 1, 2 (no damages rows), 5 (second scale) and 6 (a NULL entry is not other damage).
    assert readings.insured_severe_no_property_crashes(units, damages).collect()[0][0] == 4
